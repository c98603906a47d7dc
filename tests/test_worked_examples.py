"""Tests on small inputs with hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pytest import approx
from gridpulse.functions.statistics import error_metrics, minmax_inverse
from gridpulse.operators import (
    anomalies,
    correlation,
    decomposition,
    distribution,
    features,
    resample,
)
from gridpulse.operators.quality import quality_report
from gridpulse.operators.splits import ONE_WEEK_SPLIT, split_series
from gridpulse.operators.totals import square_totals
from gridpulse.sources.tables import as_readings
from tests.compare import collect_sorted_rows
from tests.made_up import (
    HOURLY_SCHEMA,
    NAN,
    SPLIT_TIME,
    TOTALS_SCHEMA,
    make_train_test_rows,
    make_series_rows,
)


def column(df, col_name, order="hour_ts"):
    return [row[col_name] for row in df.orderBy(order).collect()]


@pytest.fixture
def hourly(table):
    return lambda train, test=(): table(
        HOURLY_SCHEMA, make_train_test_rows(1, train, test)
    )


def test_as_readings_maps_columns_to_readings_schema(table):
    source_df = table(
        "cell int, at string, megabytes double", [(70_000, "2013-11-01 00:10:00", 1.5)]
    )
    readings_df = as_readings(source_df, "cell", "at", "megabytes")
    assert readings_df.dtypes == [
        ("square_id", "bigint"),
        ("ts", "timestamp_ntz"),
        ("traffic", "float"),
    ]
    assert collect_sorted_rows(readings_df) == [
        (70_000, datetime(2013, 11, 1, 0, 10), 1.5)
    ]


def test_resample_drops_empty_hours_and_zero_fills_empty_days(table):
    timestamps = [
        datetime(2013, 11, 1),
        datetime(2013, 11, 1, 0, 10),
        datetime(2013, 11, 1, 1),
        datetime(2013, 11, 3),
    ]
    readings_df = table(
        "readings",
        [(1, ts, value) for ts, value in zip(timestamps, [10.5, 0.0, NAN, 2.0])],
    )
    assert column(resample.hourly_means(readings_df), "mean_traffic") == [5.25, 2.0]
    assert collect_sorted_rows(
        resample.daily_sums(readings_df), "reading_date", "daily_total"
    ) == [
        (date(2013, 11, 1), 10.5),
        (date(2013, 11, 2), 0.0),
        (date(2013, 11, 3), 2.0),
    ]


def test_n_days_counts_elapsed_days_not_calendar_dates(table):
    readings_df = table(
        "readings",
        [(1, datetime(2013, 11, 1, 23), 1.0), (1, datetime(2013, 11, 3, 22), 1.0)],
    )
    assert quality_report(square_totals(readings_df)).first().n_days == 2


def test_histogram_includes_right_edge_only_in_last_bin(table):
    histogram_df = distribution.density_histogram(
        table(TOTALS_SCHEMA, [(i, float(i)) for i in range(5)]), bins=2
    )
    assert collect_sorted_rows(histogram_df) == [
        (1, 0.0, 2.0, 2, 0.2),
        (2, 2.0, 4.0, 3, 0.3),
    ]


def test_histogram_widens_range_for_constant_values(table):
    histogram_df = distribution.density_histogram(
        table(TOTALS_SCHEMA, [(1, 7.0), (2, 7.0)]), bins=2
    )
    assert collect_sorted_rows(histogram_df) == [
        (1, 6.5, 7.0, 0, 0.0),
        (2, 7.0, 7.5, 2, 2.0),
    ]


@pytest.mark.parametrize(
    "totals, skew",
    [([1.0, 2.0, 4.0, 100.0], approx(1.152450, abs=1e-6)), ([0.1] * 3, None)],
)
def test_skewness_uses_population_formula(table, totals, skew):
    assert (
        distribution.total_skewness(table(TOTALS_SCHEMA, enumerate(totals)))
        .first()
        .skew
        == skew
    )


def test_quartiles_are_interpolated(hourly):
    assert collect_sorted_rows(anomalies.iqr_fences(hourly([1, 2, 4, 100]))) == [
        (1, 1.75, 28.0, -37.625, 67.375)
    ]
    assert collect_sorted_rows(
        anomalies.iqr_anomalies(hourly([1, 2, 4, 100])), "mean_traffic", "side"
    ) == [(100.0, "high")]


def test_value_equal_to_iqr_fence_is_not_an_anomaly(hourly):
    summary_df = anomalies.anomaly_summary(hourly([-1, 2, 3, 4, 7]))
    assert collect_sorted_rows(summary_df, "lower_fence", "upper_fence") == [(-1, 7)]
    assert collect_sorted_rows(summary_df, "n_anomalies", "peak_value", "peak_ts") == [
        (0, None, None)
    ]


@pytest.mark.parametrize(
    "season", [[3, -1, -4, 2], [2, -3, 1], [4, -4, 1, 0, 2, -3, 5, -6, 1]]
)
def test_decomposition_recovers_linear_trend_and_seasonality(hourly, season):
    period = len(season)
    half_period = len(season) // 2
    series_df = hourly(
        [t + season[t % period] for t in range(3 * period)]
    ).withColumnRenamed("mean_traffic", "observed")
    rows = (
        decomposition.seasonal_decompose(series_df, "hour_ts", period)
        .orderBy("hour_ts")
        .collect()
    )
    assert [row.trend for row in rows] == [None] * half_period + list(
        range(half_period, 3 * period - half_period)
    ) + [None] * half_period
    assert [row.seasonal for row in rows] == approx(season * 3)
    assert [row.residual for row in rows[half_period:-half_period]] == approx(
        [0] * (3 * period - 2 * half_period)
    )


@pytest.mark.parametrize(
    "values, status", [(range(7), "too_short"), ([*range(8), None], "missing_values")]
)
def test_decomposition_reports_skip_reason(hourly, values, status):
    components_df = decomposition.seasonal_decompose(
        hourly(values).withColumnRenamed("mean_traffic", "observed"), "hour_ts", 4
    )
    assert set(
        collect_sorted_rows(components_df, "status", "trend", "seasonal", "residual")
    ) == {(status, None, None, None)}


def test_acf_and_pacf_of_linear_series(hourly):
    series_df = hourly(range(1, 9))
    assert column(correlation.acf(series_df, max_lag=2), "acf", "lag_no") == approx(
        [1, 0.625, 0.273810], abs=1e-6
    )
    assert column(correlation.pacf(series_df, max_lag=2), "pacf", "lag_no") == approx(
        [1, 0.625, -0.191697], abs=1e-6
    )


@pytest.mark.parametrize(
    "train, test, scaled",
    [([10, 20, 30], [40], [0, 0.5, 1, 1.5]), ([3, 3], [5], [0, 0, 2])],
)
def test_minmax_scale_uses_training_range_and_is_invertible(
    hourly, train, test, scaled
):
    scaled_df = features.minmax_scale(hourly(train, test))
    restored_df = scaled_df.withColumn(
        "restored", minmax_inverse(F.col("scaled"), F.col("lo"), F.col("hi"))
    )
    assert column(restored_df, "scaled") == scaled
    assert column(restored_df, "restored") == train + test


def test_sequences_are_ordered_oldest_first_and_lags_newest_first(hourly):
    series_df = split_series(hourly([0, 1, 2, 3, 4]))
    assert collect_sorted_rows(
        features.sliding_sequences(series_df, width=3),
        "features",
        "target",
        "subset_name",
    ) == [
        ([0, 0.25, 0.5], 0.75, "fit"),
        ([0.25, 0.5, 0.75], 1, "validation"),
    ]
    calendar_features = [23, 6, 15, 12]
    assert column(features.lag_features(series_df, lags=3), "features")[-1] == [
        0.75,
        0.5,
        0.25,
        *calendar_features,
    ]


def test_one_week_split_ends_at_midnight_of_last_day(table):
    assert (
        split_series(
            table(HOURLY_SCHEMA, make_series_rows(1, SPLIT_TIME, range(384))),
            ONE_WEEK_SPLIT,
        )
        .first()
        .n_test
        == 145
    )


def test_error_metrics(table):
    def compute_metrics(pairs):
        return tuple(
            table("actual double, prediction double", pairs)
            .agg(*error_metrics())
            .first()
        )

    assert compute_metrics([(100.0, 110.0), (200.0, 180.0), (5.0, None)]) == approx(
        (15, 15.811388, 10)
    )
    assert compute_metrics([(0.0, 1.0)]) == approx((1, 1, 1e8))
    assert compute_metrics([(1.0, None)]) == (None, None, None)
