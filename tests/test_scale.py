"""Tests for the physical plan properties that determine how queries scale to very large tables."""

import re

import pytest
from pyspark.sql import functions as F

from gridpulse.queries.catalog import discover_queries, get_equivalent_sql
from gridpulse.sources.fact_table import write_facts
from gridpulse.sources.tables import read_table
from tests.compare import assert_matches_sql, get_executed_plan

HOT_KEY_ROWS = 300_000

READINGS_QUERIES = """
    quality_report approx_daily_quality square_day_coverage series_gaps top_squares top_squares_daily required_squares
    watched_series head_per_series first_n_days resample_hourly_mean resample_daily_sum weekend_profile
    density_histogram total_skewness spatial_grid rolling_stats seasonal_decompose seasonal_strength acf pacf
    anomaly_summary busiest_square_anomalies citywide_anomaly_hours approx_iqr_fences fit_status minmax_scale
    lag_features bridged_test_sequences baseline_scores recursive_forecast holt_winters_given_weights
    model_comparison error_on_anomalies fill_series_gaps traffic_drift
""".split()

QUERIES_WITH_SIZE_CHECKS = """
    ingest_daily_files merge_new_readings resume_ingest refresh_hourly_table required_squares watched_series
    first_n_days hotspot_regions forecast_metrics model_leaderboard error_at_peak_anomaly upsert_corrections
""".split()


@pytest.fixture(scope="module")
def hot_dir(spark, awkward, tmp_path_factory):
    """Write the edge-case tables with a hot key: a watched square that is the busiest and holds almost all readings."""
    output_dir = tmp_path_factory.mktemp("hot")
    hot_key_df = spark.range(HOT_KEY_ROWS, numPartitions=2).selectExpr(
        "4159L AS square_id",
        "TIMESTAMP_NTZ '2013-12-14' + make_dt_interval(0, 0, 0, id + 0.5) AS ts",
        "float(id % 97) AS traffic",
    )
    awkward("readings").unionByName(hot_key_df).write.parquet(
        f"{output_dir}/readings.parquet"
    )
    for name in ("watch_squares", "forecast_runs", "lag_models"):
        awkward(name).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", READINGS_QUERIES)
def test_hot_key_is_reduced_before_shuffle_or_broadcast(spark, hot_dir, name):
    plan = get_executed_plan(discover_queries()[name](spark, hot_dir))
    exchange_row_counts = [
        float(count)
        for count in re.findall(
            r"(?:Shuffle|Broadcast)QueryStage .*rowCount=([\d.E+]+)", plan
        )
    ]
    assert exchange_row_counts and max(exchange_row_counts) < HOT_KEY_ROWS / 20
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert set(re.findall(r"windowspecdefinition\((\w+)", plan)) <= {"square_id"}


@pytest.mark.parametrize("name", QUERIES_WITH_SIZE_CHECKS)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, nothing_is_small, name
):
    query = discover_queries()[name]
    assert_matches_sql(
        query(spark, awkward_dir), get_equivalent_sql(query), awkward_dir
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("forecast_metrics", r"PushedFilters: .*GreaterThanOrEqual\(ts,2013-12-16"),
        ("lag_features", r"PushedFilters: .*LessThan\(ts,2013-12-16"),
        ("top_squares", "ReadSchema: struct<square_id:bigint,traffic:float>"),
        ("hour_profile", "ReadSchema: struct<ts:timestamp_ntz,traffic:float>"),
    ],
)
def test_filters_and_projections_are_pushed_down(spark, awkward_dir, name, expected):
    assert re.search(
        expected, get_executed_plan(discover_queries()[name](spark, awkward_dir))
    )


@pytest.mark.parametrize("name", ["top_squares", "density_histogram"])
def test_shared_subplan_reuses_exchange(spark, awkward_dir, name):
    assert "ReusedExchange" in get_executed_plan(
        discover_queries()[name](spark, awkward_dir)
    )


def test_large_date_partition_is_written_by_multiple_tasks(
    spark, hot_dir, settings, tmp_path
):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    write_facts(
        read_table(spark, hot_dir, "readings").repartition(8, F.hash("ts")),
        str(tmp_path),
    )
    assert len(list(tmp_path.glob("*2013-12-15/*.parquet"))) >= 4
