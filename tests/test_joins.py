import pytest
from pyspark.sql import functions as F

from gridpulse.operators.joins import join_summary, salted_join
from tests.compare import get_executed_plan, collect_sorted_rows
from tests.made_up import SLOT, SPLIT_TIME, make_series_rows


@pytest.fixture
def skewed(table, nothing_is_small):
    """Return skewed readings in which square -7 holds half of all rows."""
    other_rows = [
        row
        for square_id in range(100)
        for row in make_series_rows(square_id, SPLIT_TIME, range(40))
    ]
    return table(
        "readings",
        [
            *make_series_rows(-7, SPLIT_TIME, range(3999), SLOT),
            (-7, None, 1.0),
            *other_rows,
        ],
    )


def summarize_readings(readings_df):
    return readings_df.groupBy("square_id").agg(
        F.count("*").alias("n_rows"), F.max("traffic").alias("peak")
    )


def test_join_summary_spreads_hot_key_across_partitions_without_broadcast(skewed):
    joined_df = join_summary(skewed, summarize_readings(skewed))
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(summarize_readings(skewed), "square_id")
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1600
    )


@pytest.mark.parametrize("missing", [-7, 3])
def test_salted_left_join_keeps_unmatched_rows_exactly_once(skewed, missing):
    lookup_df = summarize_readings(skewed).filter(F.col("square_id") != missing)
    joined_df = salted_join(
        skewed,
        lookup_df,
        summarize_readings(skewed),
        spread_by="ts",
        rows_per_lane=50,
        how="left",
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "square_id", "left")
    )
