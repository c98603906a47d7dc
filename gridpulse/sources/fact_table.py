"""Fact table storage: Snappy Parquet, partitioned by day and sorted by time within each file."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.times import calendar_date, timestamp_ntz_literal
from gridpulse.functions.values import to_stored_traffic
from gridpulse.sources.files import check_safe_to_overwrite, stored_bytes
from gridpulse.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

DAY_COLUMN = "reading_date"


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with unpartitioned Parquet and read the result back."""
    check_safe_to_overwrite(frame.sparkSession, path)
    frame.write.parquet(path, mode="overwrite", compression="snappy")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_partitioned_by_day(
    frame: DataFrame, path: str, time_column: str, mode: str
) -> None:
    """Write Parquet partitioned by the calendar date of ``time_column``.

    The rebalance hint lets Spark split a large day across many tasks and files, and coalesce small days.
    """
    (
        frame.withColumn(DAY_COLUMN, calendar_date(time_column))
        .hint("rebalance", DAY_COLUMN)
        .sortWithinPartitions(DAY_COLUMN, time_column, "square_id")
        .write.option("partitionOverwriteMode", "static")
        .parquet(path, mode=mode, partitionBy=DAY_COLUMN, compression="snappy")
    )


def clean_facts(readings: DataFrame) -> DataFrame:
    """Select the three fact columns, normalizing all missing traffic values to null."""
    return readings.select(
        "square_id", "ts", to_stored_traffic("traffic").alias("traffic")
    )


def write_facts(readings: DataFrame, path: str) -> int:
    """Overwrite the fact table and return its size in bytes."""
    check_safe_to_overwrite(readings.sparkSession, path)
    write_partitioned_by_day(clean_facts(readings), path, "ts", "overwrite")
    n_bytes = stored_bytes(readings.sparkSession, path)
    log.info("Stored %d bytes of readings in %s", n_bytes, path)
    return n_bytes


def read_facts(
    spark: SparkSession,
    path: str,
    days: Sequence[date] | None = None,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Read the fact table, optionally filtered to ``days`` or a time range. Partition pruning skips all other days."""
    facts = spark.read.schema(f"{SCHEMAS['readings']}, {DAY_COLUMN} date").parquet(path)
    if days is not None:
        facts = facts.filter(F.col(DAY_COLUMN).isin(*days))
    if since is not None:
        facts = facts.filter(
            (F.col(DAY_COLUMN) >= since.date())
            & (F.col("ts") >= timestamp_ntz_literal(since))
        )
    if before is not None:
        facts = facts.filter(
            (F.col(DAY_COLUMN) <= before.date())
            & (F.col("ts") < timestamp_ntz_literal(before))
        )
    return facts.drop(DAY_COLUMN)
