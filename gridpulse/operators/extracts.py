"""Subsets of the raw readings for exploratory analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.times import calendar_date
from gridpulse.functions.values import finite_or_null
from gridpulse.operators.joins import join_summary
from gridpulse.operators.resample import time_ordered_window
from gridpulse.operators.totals import busiest_square


def _timestamped_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("ts").isNotNull()).select(
        "square_id", "ts", finite_or_null("traffic").alias("traffic")
    )


def select_squares(df: DataFrame, squares: DataFrame) -> DataFrame:
    """Filter ``df`` to the given squares. Intended for tables with few rows per square."""
    return df.join(squares.select("square_id"), "square_id", "left_semi")


def watched_series(
    readings: DataFrame, totals: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return each timestamped reading of the busiest and watched squares once, flagged ``is_busiest`` and ``is_watched``."""
    watched_ids = watchlist.select("square_id", F.lit(True).alias("listed")).distinct()
    square_flags = totals.join(watched_ids, "square_id", "left").select(
        "square_id",
        "n_rows",
        (F.col("square_id") == busiest_square(totals)).alias("is_busiest"),
        F.col("listed").isNotNull().alias("is_watched"),
    )
    return join_summary(
        _timestamped_readings(readings), square_flags.filter("is_busiest OR is_watched")
    ).drop("n_rows")


def head_per_series(readings: DataFrame, n: int = 10) -> DataFrame:
    """Return each square's ``n`` earliest readings.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task keeps only its first ``n`` rows
    per square before the shuffle, so a hot key's readings are never all sent to one partition.
    """
    numbered = _timestamped_readings(readings).withColumn(
        "row_no", F.row_number().over(time_ordered_window("ts"))
    )
    return numbered.filter(F.col("row_no") <= n).select(
        "square_id", "row_no", "ts", "traffic"
    )


def first_n_days(readings: DataFrame, n: int = 14) -> DataFrame:
    """Return the readings from each square's first ``n`` dates with data, with that slice's row count and peak.

    The dates are selected from daily aggregates and joined back, to avoid ranking the raw readings.
    """
    timestamped = _timestamped_readings(readings)
    daily_stats = timestamped.groupBy(
        "square_id", calendar_date("ts").alias("day")
    ).agg(F.count("*").alias("day_rows"), F.max("traffic").alias("day_peak"))
    in_slice = F.col("day_no") <= n
    slice_stats = (
        daily_stats.withColumn(
            "day_no", F.row_number().over(time_ordered_window("day"))
        )
        .groupBy("square_id")
        .agg(
            F.sum("day_rows").alias("n_rows"),
            F.sort_array(F.collect_list(F.when(in_slice, F.col("day")))).alias("days"),
            F.sum(F.when(in_slice, F.col("day_rows"))).alias("slice_rows"),
            F.max(F.when(in_slice, F.col("day_peak"))).alias("slice_peak"),
        )
    )
    day_no = F.array_position("days", calendar_date("ts")).cast("int")
    return (
        join_summary(timestamped, slice_stats)
        .select(
            "square_id",
            "ts",
            "traffic",
            day_no.alias("day_no"),
            "slice_rows",
            "slice_peak",
        )
        .filter(F.col("day_no") > 0)
    )
