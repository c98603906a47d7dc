"""Spark session setup, the shared scratch directory and checkpointing helpers."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridpulse.sources.files import ScratchDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Resampled series are small but CPU-intensive to process, so spread even small shuffles across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # One job or micro-batch generates more classes than the default cache size of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression costs more than planning the query does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under ``spark-submit``, which supplies it."""
    conf = (
        SparkConf()
        .setAppName("gridpulse")
        .setAll(list((DEFAULT_SETTINGS | (settings or {})).items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without: it gets a temporary folder that lasts as long as the process.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    root = tempfile.mkdtemp(prefix="gridpulse-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return ScratchDirectory(spark, get_scratch_root(spark), label).path


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared scratch directory, so it is cheap to reuse and survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def staged(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Stage ``frame`` as temporary Parquet files for the duration of the ``with`` block.

    Prefer this to ``materialize`` for a large table whose readers benefit from column pruning.
    """
    spark = frame.sparkSession
    staging_dir = ScratchDirectory(spark, get_scratch_root(spark), label)
    try:
        frame.write.parquet(staging_dir.path)
        yield spark.read.schema(frame.schema).parquet(staging_dir.path)
    finally:
        staging_dir.remove()


def get_task_count(spark: SparkSession, waves: int = 1) -> int:
    """Return the task count for a CPU-bound stage with little data: at least ``waves`` tasks per slot.

    Adaptive query execution sizes partitions by bytes and would coalesce such a stage into very few tasks.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        waves * spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so small jobs can use the task slots that large ones leave idle."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
