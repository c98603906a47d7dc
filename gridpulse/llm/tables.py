"""Corpus table schemas and loading, the held-out split, and tokenizer path resolution."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.sources.files import get_file_size

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A single file in this size range is usually one row group, read by one task, but is large enough to use every core.
LONE_FILE_BYTES = range(4 << 20, 64 << 20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    path = f"{data_dir}/{name}.parquet"
    table = spark.read.schema(SCHEMAS[name]).parquet(path)
    if get_file_size(spark, path) in LONE_FILE_BYTES:
        return table.repartition(
            spark.sparkContext.defaultParallelism, table.columns[0]
        )
    return table


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training. It is false for a null ``doc_id``."""
    return F.expr("crc32(cast(doc_id AS string)) % 4 <=> 2")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default ``$TOKENIZER_DIR``). Only the driver reads it."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
