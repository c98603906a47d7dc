"""Streaming ingestion. Rows are stored with their deduplication ordering columns, so arrival order does not matter."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpulse.operators import daily_files, feeds
from gridpulse.plans.incremental import quarantine_table
from gridpulse.session import materialize, run_concurrently, staged
from gridpulse.sources.files import FileEntry, escape_glob, get_entry, list_entries
from gridpulse.sources.landing import (
    HIDDEN_NAME,
    LAYOUTS,
    Landing,
    Layout,
    archived,
    read_entries,
)
from gridpulse.sources.tables import SCHEMAS
from gridpulse.streaming.job import StreamJob, create_file_stream_reader

# Maximum unreadable files to retry per batch, and the number of batches between inbox scans for skipped files.
MAX_RETRY_FILES = 100
CLEANUP_INTERVAL = 100


class FeedDeduplication(StreamJob):
    """Deduplicates the epoch feed into a fact table.

    Keeps the lowest ``row_id`` per square and timestamp, however late a duplicate arrives.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.facts = self.table("facts", f"{SCHEMAS['readings']}, row_id bigint", "ts")
        self.quarantine = quarantine_table(spark, job_dir)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deliveries = feeds.epoch_deliveries(batch)
        run_concurrently(
            self.spark,
            lambda: self.facts.keep_first(
                feeds.usable(deliveries), ["row_id"], batch_id
            ),
            lambda: self.quarantine.append(feeds.quarantined(deliveries), batch_id),
        )

    def read(self) -> DataFrame:
        return self.facts.read()


class FileIngest(StreamJob):
    """Ingests the daily files that arrive in ``inbox``, accepting or rejecting each file as a whole.

    Deduplication keeps the first row by ``landed_at``, then ``line_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        inbox: str,
        layouts: Sequence[Layout] = LAYOUTS,
    ):
        super().__init__(spark, job_dir)
        self.inbox, self.layouts = inbox, layouts
        lineage_schema = "file_name string, landed_at timestamp_ntz, line_id bigint"
        self.facts = self.table(
            "facts", f"{SCHEMAS['readings']}, {lineage_schema}", "ts"
        )
        rejected_schema = (
            "file_name string, verdict string, n_bad bigint, first_bad_line bigint"
        )
        self.rejected = self.table("rejected_files", rejected_schema)

    def merge(self, landing: Landing) -> None:
        """Upsert the accepted rows, then replace any earlier rejection records for these files. Idempotent."""
        with staged(
            daily_files.parse_lines(landing, self.layouts), "parsed-lines"
        ) as parsed:
            file_results = materialize(
                daily_files.file_verdicts(landing.files, parsed, self.layouts)
            )
            readings = daily_files.accepted_readings(parsed, file_results)
            self.facts.keep_first(readings, ["landed_at", "line_id", "file_name"])
        unchanged = self.rejected.read().join(file_results, "file_name", "left_anti")
        self.rejected.replace(
            unchanged.unionByName(
                file_results.filter("verdict != 'accepted'").drop("file_id")
            )
        )

    def read(self) -> DataFrame:
        return self.facts.read().drop("landed_at", "line_id")


class LandingIngest(FileIngest):
    """Ingests CSV files, which must be fully written before being moved into the inbox.

    A file's modification time is used as ``landed_at``. The stream contains only file paths; the contents are read
    by a regular, splittable batch scan. Unreadable files are retried in later batches.
    """

    def arrivals(self, files_per_batch: int = 100) -> DataFrame:
        """Return this job's source stream of new file paths."""
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return (
            create_file_stream_reader(self.spark, files_per_batch)
            .load(self.inbox, "binaryFile", schema)
            .select("path")
        )

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self._sweep()
        return super().start(stream, trigger_interval)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        unreadable = self.rejected.read().filter(
            F.col("verdict").startswith(daily_files.UNREADABLE)
        )
        to_retry = unreadable.orderBy(F.hash("file_name", F.lit(batch_id))).take(
            MAX_RETRY_FILES
        )
        # Safe to collect: a batch has at most files_per_batch rows.
        file_names = {row.path.rpartition("/")[2] for row in batch.collect()} | {
            row.file_name for row in to_retry
        }
        self._merge_claimed(
            get_entry(self.spark, self.inbox, name) for name in sorted(file_names)
        )
        if (batch_id + 1) % CLEANUP_INTERVAL == 0:
            self._sweep()

    def _sweep(self) -> None:
        """Report the zero-byte and hidden files that Spark's file source skips."""
        entries = list_entries(self.spark, self.inbox)
        self._merge_claimed(
            e
            for e in entries
            if e.is_file and (e.n_bytes == 0 or HIDDEN_NAME.search(e.name))
        )

    def _merge_claimed(self, entries: Iterable[FileEntry]) -> None:
        if matched := [
            entry
            for entry in entries
            if any(layout.claims(entry.name) for layout in self.layouts)
        ]:
            self.merge(read_entries(self.spark, self.inbox, matched))


class BundleIngest(FileIngest):
    """Ingests bundles of files forwarded by a collector, with their original arrival times and line ids.

    A bundle is a directory with the ``landing_files`` and ``landing_lines`` tables for a set of complete files. It must
    be fully written before being moved into the inbox, and each ``file_id`` must be unique across bundles.
    """

    def arrivals(self, files_per_batch: int = 100) -> DataFrame:
        """Return this job's source stream: the rows of each bundle's ``landing_files`` table."""
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            SCHEMAS["landing_files"]
        )
        bundle_path = F.regexp_extract(
            "_metadata.file_path", r"(.*)/landing_files\.parquet", 1
        ).alias("parcel")
        return reader.parquet(
            f"{escape_glob(self.inbox)}/*/landing_files.parquet"
        ).select("*", bundle_path)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Safe to collect: a batch spans at most files_per_batch bundles.
        if bundle_paths := [
            escape_glob(unquote(row.parcel))
            for row in batch.select("parcel").distinct().collect()
        ]:
            table_paths = [
                f"{bundle_path}/landing_lines.parquet" for bundle_path in bundle_paths
            ]
            lines = self.spark.read.schema(SCHEMAS["landing_lines"]).parquet(
                *table_paths
            )
            self.merge(archived(batch.drop("parcel"), lines))
