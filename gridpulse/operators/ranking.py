"""Distributed ranks and exact quantiles that avoid the single-task bottleneck of an unpartitioned window."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.operators.joins import broadcast_if_small
from gridpulse.session import materialize


def global_rank(
    df: DataFrame, order: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Sort the rows by ``order`` and add a global row number, starting at 1, as ``rank_column``.

    The rows are range-sorted once and materialized to keep the partitioning stable. A row's rank is its position
    in its partition plus the sizes of all preceding partitions, so the driver collects only one row per partition.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
    )
    partitions = sorted(
        sorted_df.groupBy("_part").agg(F.min("_place"), F.count("*")).collect()
    )
    first_ranks = accumulate((size for _, _, size in partitions), initial=1)
    offsets = {
        part_id: first_rank - first_id
        for (part_id, first_id, _), first_rank in zip(partitions, first_ranks)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(part_id, 0)}L" for part_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        rank_column, F.expr(f"_place + array({offsets_sql})[_part]")
    ).drop("_part", "_place")


def exact_quantiles(
    df: DataFrame, column: str, levels: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``column`` per ``by`` group, one column per entry of ``levels``.

    Spark's ``percentile`` collects a whole group in one task; this selects the two values adjacent to each quantile
    from a distributed sort instead. ``df`` must have one row per square and group. ``square_id`` breaks ties so
    that a value shared by many squares does not skew the partitions.
    """
    by = list(by)
    ranked = global_rank(
        df.select(*by, column, "square_id"), [*by, column, "square_id"], "rank"
    )
    rank_ranges = ranked.groupBy(*by).agg(
        F.struct(F.min("rank").alias("first"), F.count("*").alias("n")).alias("span")
    )
    if by:
        ranked = ranked.join(broadcast_if_small(materialize(rank_ranges)), by)
    else:
        ranked = ranked.withColumn("span", rank_ranges.scalar())
    index_in_group = F.col("rank") - F.col("span.first")

    def interpolate_quantile(level: float) -> Column:
        position = (F.col("span.n") - 1) * level
        lower = F.max(F.when(index_in_group == F.floor(position), F.col(column)))
        upper = F.max(F.when(index_in_group == F.ceil(position), F.col(column)))
        weight = F.max(position - F.floor(position))
        return F.when(upper == lower, lower).otherwise(lower + weight * (upper - lower))

    return ranked.groupBy(*by).agg(
        *[interpolate_quantile(level).alias(name) for name, level in levels.items()]
    )
