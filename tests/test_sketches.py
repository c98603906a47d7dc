"""Tests that approximate results stay within their error bounds and that the accompanying counts are exact."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pytest import approx

from gridpulse.operators.quality import approx_daily_quality
from gridpulse.queries import diagnostics, overview
from tests.brute_force import load_finite_readings


def is_within_rank_tolerance(estimate, quantile, values):
    sorted_values, n = np.sort(values), len(values)
    min_rank, max_rank = np.clip(
        [math.floor((quantile - 0.01) * n), math.ceil((quantile + 0.01) * n) + 1], 1, n
    )
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_iqr_fences(spark, data_dir):
    actual = {
        row.square_id: row
        for row in diagnostics.approx_iqr_fences(spark, data_dir).collect()
    }
    traffic_by_square = dict(
        list(load_finite_readings(data_dir).groupby("square_id").traffic)
    )
    assert actual.keys() == traffic_by_square.keys()
    for square_id, values in traffic_by_square.items():
        row = actual[square_id]
        assert is_within_rank_tolerance(
            row.q1, 0.25, values
        ) and is_within_rank_tolerance(row.q3, 0.75, values)
        margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (row.q1 - margin, row.q3 + margin)
        assert row.n_values == len(values)
        assert (
            row.n_outliers == (~values.between(row.lower_fence, row.upper_fence)).sum()
        )


def test_approx_daily_quality(spark, data_dir):
    actual = {
        row.reading_date: row
        for row in overview.approx_daily_quality(spark, data_dir).collect()
    }
    readings = pd.read_parquet(f"{data_dir}/readings.parquet")
    readings_by_day = dict(list(readings.groupby(readings.ts.dt.date)))
    assert actual.keys() == readings_by_day.keys()
    for day, day_readings in readings_by_day.items():
        row, values = (
            actual[day],
            day_readings.traffic[np.isfinite(day_readings.traffic)],
        )
        assert (row.n_rows, row.n_missing) == (
            len(day_readings),
            len(day_readings) - len(values),
        )
        assert row.approx_squares == approx(
            day_readings.square_id.nunique(), rel=0.05, abs=2
        )
        for estimate, quantile in [(row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)]:
            assert is_within_rank_tolerance(estimate, quantile, values)


def test_sketches_stay_accurate_when_merged_across_partitions(spark):
    n = 400_000
    readings_df = spark.range(n, numPartitions=16).select(
        F.col("id").alias("square_id"),
        F.expr("TIMESTAMP_NTZ '2013-11-01' AS ts"),
        F.expr("float(id) AS traffic"),
    )
    stats = approx_daily_quality(readings_df).first()
    assert stats.approx_squares == approx(n, rel=0.05)
    assert (stats.p05, stats.p50, stats.p95) == approx(
        (0.05 * n, 0.5 * n, 0.95 * n), abs=0.01 * n
    )
