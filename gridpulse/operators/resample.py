"""Resampling of raw readings to fixed time intervals.

Each step uses partial aggregation, so the rows of a square that reports very often are reduced before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridpulse.functions.times import (
    EPOCH,
    calendar_date,
    timestamp_ntz_literal,
    interval_start,
)
from gridpulse.functions.values import finite_or_null, is_finite


def time_ordered_window(time_column: str = "hour_ts") -> WindowSpec:
    """Return a window partitioned by square and ordered by time. Row-based frames over it span gaps in the series."""
    return Window.partitionBy("square_id").orderBy(time_column)


def interval_means(readings: DataFrame, duration: str, start_column: str) -> DataFrame:
    """Average finite traffic per square and interval, keyed by ``start_column``. Empty intervals are omitted."""
    return (
        readings.filter(is_finite("traffic"))
        .groupBy("square_id", interval_start("ts", duration).alias(start_column))
        .agg(F.avg("traffic").alias("mean_traffic"), F.count("*").alias("n_values"))
    )


def hourly_means(readings: DataFrame) -> DataFrame:
    """Build the hourly series used by diagnostics and forecasts: ``square_id, hour_ts, mean_traffic, n_values``."""
    return interval_means(readings, "1 hour", "hour_ts")


def hourly_sums(readings: DataFrame) -> DataFrame:
    """Compute ``total`` and ``n_values`` per square and hour. Unlike means, these can be merged incrementally."""
    return (
        readings.filter(is_finite("traffic"))
        .groupBy("square_id", interval_start("ts", "1 hour").alias("hour_ts"))
        .agg(F.sum("traffic").alias("total"), F.count("*").alias("n_values"))
    )


def add_hourly_sums(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge the hourly sums of two disjoint sets of readings."""
    return (
        earlier.unionByName(later)
        .groupBy("square_id", "hour_ts")
        .agg(F.sum("total").alias("total"), F.sum("n_values").alias("n_values"))
    )


def hourly_means_from_sums(sums: DataFrame) -> DataFrame:
    """Convert the output of ``hourly_sums`` to that of ``hourly_means``."""
    return sums.selectExpr(
        "square_id", "hour_ts", "total / n_values AS mean_traffic", "n_values"
    )


def hourly_buckets(readings: DataFrame) -> DataFrame:
    """Aggregate like ``hourly_means``, but count every reading in ``n_rows`` so that no square is dropped.

    ``mean_traffic`` is null for an hour without values. Null timestamps form a bucket with a null hour and mean.
    """
    has_ts = F.col("ts").isNotNull()
    hour = F.when(
        has_ts, interval_start(F.coalesce("ts", timestamp_ntz_literal(EPOCH)), "1 hour")
    )
    return readings.groupBy("square_id", hour.alias("hour_ts")).agg(
        F.avg(F.when(has_ts, finite_or_null("traffic"))).alias("mean_traffic"),
        F.count("*").alias("n_rows"),
    )


def collect_square_arrays(
    points: DataFrame,
    time_column: str = "hour_ts",
    value_column: str = "mean_traffic",
    **aggregates: Column,
) -> DataFrame:
    """Collect each square's points into time-ordered ``times`` and ``values`` arrays, plus any extra ``aggregates``.

    Computations with a long lookback are several times faster on these arrays than over a sliding window frame,
    which Spark re-aggregates for every row.
    """
    sorted_points = F.sort_array(
        F.collect_list(F.struct(time_column, value_column))
    ).alias("points")
    return (
        points.repartition("square_id")
        .groupBy("square_id")
        .agg(
            sorted_points,
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .selectExpr(
            "square_id",
            f"points.{time_column} AS times",
            f"points.{value_column} AS values",
            *aggregates,
        )
    )


def daily_sums(readings: DataFrame) -> DataFrame:
    """Sum traffic per square and date, zero-filling missing days between a square's first and last reading."""
    traffic = finite_or_null("traffic")
    daily_totals = (
        readings.filter(F.col("ts").isNotNull())
        .groupBy("square_id", calendar_date("ts").alias("day"))
        .agg(F.sum(traffic).alias("day_total"), F.count(traffic).alias("day_values"))
    )
    # Explode each observed day to cover the missing days before the next one, which avoids a calendar table join.
    fill_end = F.coalesce(
        F.date_sub(F.lead("day").over(time_ordered_window("day")), 1), "day"
    )
    filled = daily_totals.withColumn("until", fill_end).withColumn(
        "days_after", F.explode(F.sequence(F.lit(0), F.datediff("until", "day")))
    )
    is_observed = F.col("days_after") == 0
    return filled.select(
        "square_id",
        F.date_add("day", "days_after").alias("reading_date"),
        F.coalesce(F.when(is_observed, F.col("day_total")), F.lit(0.0)).alias(
            "daily_total"
        ),
        F.when(is_observed, F.col("day_values")).otherwise(0).alias("n_values"),
    )
