"""Versioned Parquet tables with atomic commits, safe to update during concurrent reads.

Overwriting partitions in place loses data if the job fails midway, and a plain append can pick up files left
by an earlier, killed job. Instead, each change is written to its own directory and becomes visible only when a
single-line commit record references it::

    <table>/data/<change>/reading_date=2013-11-05/part-....parquet
    <table>/commits/0000000007.json

A table supports one writer at a time. A writer deletes the directories it created once they have been unreferenced
for more than ``READABLE_COMMITS`` commits; ``stale_folders`` lists those left by earlier runs.
"""

import json
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridpulse.functions.times import calendar_date
from gridpulse.operators.dedup import READING_KEY, deduplicate_readings
from gridpulse.operators.joins import filter_by_keys
from gridpulse.session import materialize
from gridpulse.sources.fact_table import DAY_COLUMN, write_partitioned_by_day
from gridpulse.sources.files import (
    ScratchDirectory,
    exists,
    list_names,
    publish_line,
    read_first_line,
)

# Spark's partition name for rows with a null date.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
WHOLE_TABLE = "all"

# Retention window: a reader may lag this many commits behind the writer before its files are deleted.
READABLE_COMMITS = 20

# Compaction threshold: a partition that appends have spread over this many directories is compacted on the next write.
FOLDERS_PER_DAY = 32


class Commit(NamedTuple):
    """A commit record.

    ``folders`` maps each partition to its directories under ``data``. ``batch_id`` is the last committed micro-batch.
    """

    version: int
    batch_id: int
    folders: dict[str, list[str]]

    def changes(self) -> set[str]:
        return {
            folder.partition("/")[0]
            for partition_folders in self.folders.values()
            for folder in partition_folders
        }


def square_bucket(n_buckets: int) -> Column:
    """Return the hash bucket of ``square_id``."""
    return F.pmod(F.xxhash64("square_id"), F.lit(n_buckets))


class VersionedTable:
    """A table that is updated at partition granularity, or as a whole if unpartitioned.

    It is partitioned by the date of ``time_column``, or else into ``n_buckets`` hash buckets of ``square_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_column: str | None = None,
        n_buckets: int = 0,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.time_column = time_column
        self.n_buckets = n_buckets
        self.partition_name = f"bucket_of_{n_buckets}" if n_buckets else DAY_COLUMN
        self._seen = Commit(version=0, batch_id=-1, folders={})
        self._last_used_in: dict[ScratchDirectory, int] = {}
        if n_buckets and any(
            f"/{self.partition_name}=" not in paths[0]
            for paths in self._latest().folders.values()
        ):
            raise ValueError(f"{path} was not written with {n_buckets} buckets.")

    def exists(self) -> bool:
        return self._latest().version > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally restricted to the given partitions."""
        folders = [
            f"{self.path}/data/{folder}"
            for partition, partition_folders in self._latest().folders.items()
            if partitions is None or partition in partitions
            for folder in partition_folders
        ]
        if folders:
            return self.spark.read.schema(self.schema).parquet(*folders)
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(*null_cols).limit(0)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``. The result is bounded by the number of dates or buckets."""
        if not (self.time_column or self.n_buckets):
            return [WHOLE_TABLE]
        partition_col = (
            calendar_date(self.time_column)
            if self.time_column
            else square_bucket(self.n_buckets)
        )
        partition_values = df.select(partition_col.alias("name")).distinct()
        return [
            row.name or NO_DAY
            for row in partition_values.select(F.col("name").cast("string")).collect()
        ]

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically overwrite the given partitions, or the whole table, with ``df``.

        Streaming jobs pass ``batch_id`` for idempotency: a replayed batch that is already committed is skipped.
        """
        latest = self._latest()
        if batch_id is not None and batch_id <= latest.batch_id:
            return
        change_dir = ScratchDirectory(self.spark, f"{self.path}/data", "change")
        replaced = latest.folders if partitions is None else set(partitions)
        folders = {
            name: paths
            for name, paths in latest.folders.items()
            if name not in replaced
        }
        df = df.to(self.schema)
        if partitions_to_compact := [
            name for name, paths in folders.items() if len(paths) >= FOLDERS_PER_DAY
        ]:
            df = df.unionByName(self.read(partitions_to_compact))
            folders = {
                name: paths
                for name, paths in folders.items()
                if name not in partitions_to_compact
            }
        for name, folder in self._write(df, change_dir).items():
            folders[name] = [*folders.get(name, []), folder]
        commit = Commit(
            latest.version + 1,
            latest.batch_id if batch_id is None else batch_id,
            folders,
        )
        publish_line(
            self.spark, self._commit_path(commit.version), json.dumps(commit._asdict())
        )
        self._seen, self._last_used_in[change_dir] = commit, commit.version
        self._remove_own_unused(commit)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, leaving existing rows unchanged."""
        self.replace(df, [], batch_id)

    def insert_missing(self, df: DataFrame, key: list[str]) -> None:
        """Idempotently append the rows whose key is not in the table, scanning only the affected partitions."""
        if self.exists():
            df = materialize(df)
            existing_keys = filter_by_keys(
                self.read(self.partitions_of(df)), df, key
            ).select(*key)
            df = filter_by_keys(df, materialize(existing_keys), key, "left_anti")
        self.append(df)

    def keep_first(
        self,
        df: DataFrame,
        precedence: Sequence[Column | str],
        batch_id: int | None = None,
    ) -> None:
        """Upsert readings, keeping the first row by ``precedence`` per square and timestamp, whether existing or new.

        The merge is idempotent and order-independent. New rows are appended; a partition is rewritten only if one
        of its existing rows is superseded, which never happens when data arrives in order.
        """
        df = deduplicate_readings(df.to(self.schema), precedence)
        if not self.exists():
            self.append(df, batch_id)
            return
        df = materialize(df)
        existing = filter_by_keys(self.read(self.partitions_of(df)), df, READING_KEY)
        candidates = existing.withColumn("is_new", F.lit(False)).unionByName(
            df.withColumn("is_new", F.lit(True))
        )
        upserts = materialize(
            deduplicate_readings(
                candidates, [*precedence, "is_new"], n=F.count("*")
            ).filter("is_new")
        )
        days_to_rewrite = self.partitions_of(upserts.filter("n > 1"))
        changes = upserts.drop("is_new", "n")
        if days_to_rewrite:
            changes = filter_by_keys(
                self.read(days_to_rewrite), upserts, READING_KEY, "left_anti"
            ).unionByName(changes)
        self.replace(changes, days_to_rewrite, batch_id)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> list[str]:
        """Rewrite the partitions affected by ``changes`` as ``merge_fn(existing, changes)`` and return their names."""
        affected_partitions = self.partitions_of(changes)
        if affected_partitions:
            self.replace(
                merge_fn(self.read(affected_partitions), changes),
                affected_partitions,
                batch_id,
            )
        return affected_partitions

    def stale_folders(self) -> list[str]:
        """List directories of superseded or uncommitted changes, which can be purged once no job is using the table."""
        live = self._latest().changes()
        return [
            f"{self.path}/data/{name}"
            for name in list_names(self.spark, f"{self.path}/data")
            if name not in live
        ]

    def _latest(self) -> Commit:
        """Return the latest commit. Versions are consecutive, so the log is listed only if the next version exists."""
        if exists(self.spark, self._commit_path(self._seen.version + 1)):
            latest_file = max(
                name
                for name in list_names(self.spark, f"{self.path}/commits")
                if name.endswith(".json")
            )
            self._seen = Commit(
                **json.loads(
                    read_first_line(self.spark, f"{self.path}/commits/{latest_file}")
                )
            )
        return self._seen

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _write(self, df: DataFrame, change_dir: ScratchDirectory) -> dict[str, str]:
        """Write ``df`` to a new directory and return a mapping from partition to its path relative to ``data``."""
        if self.time_column:
            write_partitioned_by_day(
                df, change_dir.path, self.time_column, "errorifexists"
            )
        elif self.n_buckets:
            name = self.partition_name
            bucketed = df.withColumn(name, square_bucket(self.n_buckets)).hint(
                "rebalance", name
            )
            bucketed.write.parquet(
                change_dir.path, partitionBy=name, compression="snappy"
            )
        else:
            df.write.parquet(change_dir.path, compression="snappy")
            return {WHOLE_TABLE: change_dir.name}
        prefix = f"{self.partition_name}="
        names = [
            name
            for name in list_names(self.spark, change_dir.path)
            if name.startswith(prefix)
        ]
        return {
            name.removeprefix(prefix): f"{change_dir.name}/{name}" for name in names
        }

    def _remove_own_unused(self, commit: Commit) -> None:
        live = commit.changes()
        for change_dir, version in list(self._last_used_in.items()):
            if change_dir.name in live:
                self._last_used_in[change_dir] = commit.version
            elif commit.version - version > READABLE_COMMITS:
                change_dir.remove()
                del self._last_used_in[change_dir]
