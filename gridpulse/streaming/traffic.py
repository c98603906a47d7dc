"""Incremental aggregations over a stream of readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.functions.statistics import whole_and_fractional_sums
from gridpulse.functions.values import finite_or_null
from gridpulse.operators.extracts import select_squares
from gridpulse.operators.resample import (
    add_hourly_sums,
    hourly_sums,
    hourly_means_from_sums,
)
from gridpulse.operators.totals import rank_squares
from gridpulse.sources.versioned import VersionedTable
from gridpulse.streaming.job import N_BUCKETS, StreamJob

HOURLY_SUMS_SCHEMA = (
    "square_id bigint, hour_ts timestamp_ntz, total double, n_values bigint"
)


def merge_hourly_sums(
    hourly_table: VersionedTable, readings: DataFrame, batch_id: int
) -> list[str]:
    """Idempotently merge a batch of readings into a table of hourly sums and return the affected partitions."""
    return hourly_table.merge(hourly_sums(readings), add_hourly_sums, batch_id)


class HourlyMeans(StreamJob):
    """Maintain hourly means per square, updating them when late rows arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = self.table("hours", HOURLY_SUMS_SCHEMA, "hour_ts")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        merge_hourly_sums(self.hours, batch, batch_id)

    def read(self) -> DataFrame:
        return hourly_means_from_sums(self.hours.read())


class SquareTotals(StreamJob):
    """Maintain each square's running total and latest reading timestamp, published after each batch."""

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int = N_BUCKETS):
        super().__init__(spark, folder)
        sum_fields = "whole double, fraction double, n_rows bigint, n_missing bigint"
        self.totals = self.table(
            "totals",
            f"square_id bigint, {sum_fields}, last_ts timestamp_ntz",
            n_buckets=n_buckets,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        traffic = finite_or_null("traffic")
        whole, fraction = whole_and_fractional_sums(traffic)
        batch_totals = batch.groupBy("square_id").agg(
            whole.alias("whole"),
            fraction.alias("fraction"),
            F.count("*").alias("n_rows"),
            F.count_if(traffic.isNull()).alias("n_missing"),
            F.max("ts").alias("last_ts"),
        )
        self.totals.merge(batch_totals, self._added, batch_id)

    @staticmethod
    def _added(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in ("whole", "fraction", "n_rows", "n_missing")
        ]
        return (
            existing.unionByName(incoming)
            .groupBy("square_id")
            .agg(*sums, F.max("last_ts").alias("last_ts"))
        )

    def read(self) -> DataFrame:
        totals = self.totals.read().selectExpr(
            "square_id",
            "coalesce(whole + fraction, 0D) AS total",
            "n_rows",
            "n_missing",
            "last_ts",
        )
        return rank_squares(totals)


class RollingWindows(StreamJob):
    """Maintain each square's latest ``width`` hourly points and rolling statistics as input for the next forecast.

    Only hours in the window are stored. Input hours are never deleted, so an evicted hour cannot re-enter the window.
    Each batch recomputes the squares it contains and tags them with its batch id.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width: int = 24,
        n_buckets: int = N_BUCKETS,
    ):
        super().__init__(spark, folder)
        self.width = width
        self.windows = self.table(
            "windows",
            "square_id bigint, hours array<struct<hour_ts: timestamp_ntz, total: double, n_values: bigint>>, "
            "rolling_mean double, rolling_std double, batch_id bigint",
            n_buckets=n_buckets,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        buckets = self.windows.partitions_of(batch)
        existing = self.windows.read(buckets)
        batch_squares = batch.select("square_id").distinct()
        existing_hours = select_squares(existing, batch_squares).selectExpr(
            "square_id", "inline(hours)"
        )
        recency_rank = F.row_number().over(
            Window.partitionBy("square_id").orderBy(F.desc("hour_ts"))
        )
        hourly_mean = F.col("total") / F.col("n_values")
        is_full_window = F.count("*") == self.width
        updated = (
            add_hourly_sums(existing_hours, hourly_sums(batch))
            .withColumn("age", recency_rank)
            .filter(F.col("age") <= self.width)
            .groupBy("square_id")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("hour_ts", "total", "n_values"))
                ).alias("hours"),
                F.when(is_full_window, F.avg(hourly_mean)).alias("rolling_mean"),
                F.when(is_full_window, F.stddev_samp(hourly_mean)).alias("rolling_std"),
                F.lit(batch_id).alias("batch_id"),
            )
        )
        self.windows.replace(
            existing.join(batch_squares, "square_id", "left_anti").unionByName(updated),
            buckets,
            batch_id,
        )

    def read(self, changed_since: int = 0) -> DataFrame:
        """Return the windows of squares updated in batch ``changed_since`` or later (all squares by default)."""
        return (
            self.windows.read()
            .filter(F.col("batch_id") >= changed_since)
            .selectExpr(
                "square_id",
                "array_max(hours.hour_ts) AS last_hour",
                "transform(hours, hour -> hour.total / hour.n_values) AS recent",
                "rolling_mean",
                "rolling_std",
            )
        )
