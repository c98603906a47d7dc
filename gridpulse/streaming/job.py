"""Base class and file source helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from gridpulse.sources.tables import SCHEMAS
from gridpulse.sources.versioned import VersionedTable

# Per-square state is hash-partitioned into this many buckets; a batch reads and rewrites only the affected ones.
N_BUCKETS = 32


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader. By default, Spark would skip files more than a week older than the newest one."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``input_dir``, using the declared schema of ``table``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(input_dir, recursiveFileLookup=True)
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``job_dir`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark, self.folder = spark, job_dir

    def table(
        self, name: str, schema: str, time_column: str | None = None, n_buckets: int = 0
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, time_column, n_buckets
        )

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Must be idempotent, since a batch can be replayed after a failure at any point."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the job is running."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        writer = stream.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()
