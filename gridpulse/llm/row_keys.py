"""Helpers for joining derived annotations back to their source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    """Build a composite join key from ``doc_id`` and a hash of ``text``, usable even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def join_by_row_key(
    docs: DataFrame, annotations: DataFrame, col_name: str
) -> DataFrame:
    """Add or replace ``col_name`` in ``docs`` by left-joining ``annotations``, which must be unique on ``row_key``."""
    annotations = annotations.select(F.col("row_key").alias("noted_key"), col_name)
    return (
        docs.drop(col_name)
        .join(annotations, row_key() == annotations["noted_key"], "left")
        .drop(annotations["noted_key"])
    )
