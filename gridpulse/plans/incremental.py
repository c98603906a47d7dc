"""Incremental updates to stored tables as deliveries arrive.

Every job reads and rewrites only the date partitions affected by its input, commits atomically, and is idempotent,
so it can be rerun after an interruption. ``deliveries`` are rows normalised by ``operators.feeds``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.times import timestamp_ntz_literal
from gridpulse.operators import feeds
from gridpulse.operators.dedup import READING_KEY, deduplicate_readings
from gridpulse.operators.joins import filter_by_keys
from gridpulse.operators.resample import hourly_sums
from gridpulse.session import materialize, run_concurrently
from gridpulse.sources.fact_table import clean_facts
from gridpulse.sources.tables import SCHEMAS
from gridpulse.sources.versioned import VersionedTable

FACT_COLUMNS = SCHEMAS["readings"]
ROW_KEY = ["feed", "row_id"]
BATCH_KEY = ["feed", "batch_date"]


def quarantine_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the quarantine table under ``folder``, for delivered rows that lack a square id or a valid timestamp."""
    delivery_schema = "feed string, row_id bigint, batch_date date, square_id bigint, raw_time string, traffic float"
    return VersionedTable(
        spark, f"{folder}/quarantine", f"{delivery_schema}, reason string"
    )


class AppendOnlyFactTable:
    """A fact table that only inserts readings with new keys. ``origin`` records the source of each row."""

    def __init__(self, spark: SparkSession, folder: str):
        self.facts = VersionedTable(
            spark, f"{folder}/facts", f"{FACT_COLUMNS}, origin string", "ts"
        )
        self.quarantine = quarantine_table(spark, folder)

    def start_from(self, readings: DataFrame) -> None:
        self.facts.replace(clean_facts(readings).withColumn("origin", F.lit("stored")))

    def apply(self, deliveries: DataFrame) -> None:
        """Insert the first delivered row for each new square and timestamp. Existing files are not rewritten."""
        deduped = deduplicate_readings(
            feeds.usable(deliveries), feeds.feed_precedence(), keep=["traffic", "feed"]
        )
        run_concurrently(
            self.facts.spark,
            lambda: self.facts.insert_missing(
                deduped.withColumnRenamed("feed", "origin"), READING_KEY
            ),
            lambda: self.quarantine.insert_missing(
                feeds.quarantined(deliveries), ROW_KEY
            ),
        )

    def read(self) -> DataFrame:
        return self.facts.read()


class UpsertFactTable:
    """A fact table that upserts rows from a single feed, keeping the latest delivered value.

    Each row stores the ``last_row_id`` that set it, so replaying an older batch cannot overwrite a newer value.
    ``outcome`` describes a row relative to the initial load: ``untouched``, ``updated`` or ``inserted``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{FACT_COLUMNS}, outcome string, last_row_id bigint"
        self.facts = VersionedTable(spark, f"{folder}/facts", schema, "ts")

    def start_from(self, readings: DataFrame) -> None:
        self.facts.replace(
            clean_facts(readings).selectExpr(
                "*", "'untouched' AS outcome", "NULL AS last_row_id"
            )
        )

    def apply(self, deliveries: DataFrame) -> None:
        """Upsert the delivered rows with non-null traffic. A null never overwrites a stored value."""
        non_null_rows = feeds.usable(deliveries).filter("traffic IS NOT NULL")
        changes = non_null_rows.selectExpr(
            *READING_KEY, "traffic AS new_traffic", "row_id"
        )
        # Bitwise NOT reverses the order of all 64-bit ids, whereas negation would overflow on the minimum value.
        self.facts.merge(
            materialize(deduplicate_readings(changes, [F.bitwise_not("row_id")])),
            self._upsert,
        )

    @staticmethod
    def _upsert(existing: DataFrame, changes: DataFrame) -> DataFrame:
        should_apply = "row_id >= coalesce(last_row_id, row_id)"
        return existing.join(changes, READING_KEY, "full").selectExpr(
            *READING_KEY,
            f"if({should_apply}, new_traffic, traffic) AS traffic",
            f"if({should_apply} AND outcome = 'untouched', 'updated', coalesce(outcome, 'inserted')) AS outcome",
            "greatest(row_id, last_row_id) AS last_row_id",
        )

    def read(self) -> DataFrame:
        return self.facts.read()


class ResumableLoader:
    """Loads daily batches into a fact table and records completed batches in a ledger.

    Keeps the first row per square and timestamp: earliest batch, then the text feed, then the lowest row id. These
    sort keys are stored with each row, so loading a batch twice or out of order gives the same table. The ledger is
    written last.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{FACT_COLUMNS}, batch_date date, feed string, row_id bigint"
        self.facts = VersionedTable(spark, f"{folder}/facts", schema, "ts")
        self.ledger = VersionedTable(
            spark,
            f"{folder}/finished_batches",
            "feed string, batch_date date, n_rows bigint",
        )
        self.quarantine = quarantine_table(spark, folder)

    def apply(self, deliveries: DataFrame) -> int:
        """Load the batches that are not yet in the ledger, and return the number loaded."""
        incoming_batches = deliveries.groupBy(*BATCH_KEY).agg(
            F.count("*").alias("n_rows")
        )
        pending_batches = materialize(
            incoming_batches.join(self.ledger.read(), BATCH_KEY, "left_anti")
        )
        if not (n_batches := pending_batches.count()):
            return 0
        # Safe to broadcast: one row per feed and calendar day.
        pending_rows = deliveries.join(
            F.broadcast(pending_batches), BATCH_KEY, "left_semi"
        )
        run_concurrently(
            self.facts.spark,
            lambda: self.facts.keep_first(
                feeds.usable(pending_rows), ["batch_date", *feeds.feed_precedence()]
            ),
            lambda: self.quarantine.insert_missing(
                feeds.quarantined(pending_rows), ROW_KEY
            ),
        )
        self.ledger.append(pending_batches)
        return n_batches

    def read(self) -> DataFrame:
        return self.facts.read().drop(*ROW_KEY)


class HourlyTable:
    """Hourly means of a fixed set of base ``readings``, updated with late-arriving rows from a single feed.

    Late rows are first merged into a separate table. The affected hourly sums are then recomputed from it rather
    than incremented, which prevents double counting. The base readings are never re-aggregated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        sum_columns = (
            "base_total double, n_base bigint, added_total double, n_added bigint"
        )
        schema = f"square_id bigint, hour_ts timestamp_ntz, {sum_columns}"
        self.hours = VersionedTable(spark, f"{folder}/hours", schema, "hour_ts")
        self.late = VersionedTable(
            spark, f"{folder}/late_readings", f"{FACT_COLUMNS}, row_id bigint", "ts"
        )

    def start_from(self, readings: DataFrame) -> None:
        base_sums = hourly_sums(readings).withColumnsRenamed(
            {"total": "base_total", "n_values": "n_base"}
        )
        self.hours.replace(
            base_sums.withColumns({"added_total": F.lit(0.0), "n_added": F.lit(0)})
        )

    def apply(self, deliveries: DataFrame, readings: DataFrame) -> None:
        """Add the first delivered row for each square and timestamp not in ``readings``, if it has a value."""
        deduped = materialize(
            deduplicate_readings(
                feeds.usable(deliveries), ["row_id"], keep=["traffic", "row_id"]
            )
        )
        min_ts, max_ts = deduped.agg(F.min("ts"), F.max("ts")).first()
        if min_ts is None:
            return
        in_range = readings.filter(
            F.col("ts").between(
                timestamp_ntz_literal(min_ts), timestamp_ntz_literal(max_ts)
            )
        )
        existing_keys = materialize(
            filter_by_keys(in_range, deduped, READING_KEY).select(*READING_KEY)
        )
        self.late.keep_first(
            filter_by_keys(deduped, existing_keys, READING_KEY, "left_anti"), ["row_id"]
        )
        affected_partitions = self.late.partitions_of(deduped)
        refreshed = (
            self.hours.read(affected_partitions)
            .join(
                hourly_sums(self.late.read(affected_partitions)),
                ["square_id", "hour_ts"],
                "full",
            )
            .selectExpr(
                "square_id",
                "hour_ts",
                "base_total",
                "n_base",
                "total AS added_total",
                "n_values AS n_added",
            )
            .fillna(0, ["base_total", "n_base", "added_total", "n_added"])
        )
        self.hours.replace(
            refreshed.filter("n_base + n_added > 0"), affected_partitions
        )

    def read(self) -> DataFrame:
        return self.hours.read().selectExpr(
            "square_id",
            "hour_ts",
            "(base_total + added_total) / (n_base + n_added) AS mean_traffic",
            "n_base + n_added AS n_values",
            "n_added",
        )
