"""Deduplication of readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_KEY = ["square_id", "ts"]


def deduplicate_readings(
    df: DataFrame,
    order_by: Sequence[Column | str],
    keep: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Keep the first row by ``order_by`` per square and timestamp (nulls compare equal). Duplicates are never summed.

    ``keep`` lists the columns to return from that row (default: all); ``aggregates`` are computed over all duplicates.
    Uses an aggregation rather than a window, so each task shuffles one row per key regardless of the duplicate count.
    """
    keep = (
        [name for name in df.columns if name not in READING_KEY]
        if keep is None
        else keep
    )
    sort_keys = [
        key if isinstance(key, str) else key.alias(f"rank_{i}")
        for i, key in enumerate(order_by)
    ]
    sort_key_names = {key for key in sort_keys if isinstance(key, str)}
    first_row = F.min(
        F.struct(*sort_keys, *[name for name in keep if name not in sort_key_names])
    ).alias("first")
    # Spark uses a sort-based aggregate here. Grouping by ts first leaves rows nearly sorted for a downstream writer.
    deduplicated = df.groupBy("ts", "square_id").agg(
        first_row, *[column.alias(name) for name, column in aggregates.items()]
    )
    return deduplicated.select(
        *READING_KEY, *[f"first.{name}" for name in keep], *aggregates
    )
