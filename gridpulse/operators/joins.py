"""Join helpers that check row counts before broadcasting and salt hot keys to handle data skew."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.session import materialize, get_task_count

# Maximum row count for broadcasting a narrow table (tens of megabytes).
BROADCAST_ROWS = 250_000

# Maximum keys per task in a shuffled hash join, whose hash table cannot spill to disk.
HASHED_ROWS_PER_TASK = 1_000_000

# Only the most frequent keys need salting: any key outside the top 1,000 holds under 0.1% of the rows.
MAX_HOT_KEYS = 1000
READINGS_PER_LANE = 2_000_000
MIN_ROWS_PER_LANE = 250


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a narrow table is small enough to broadcast. Runs a count, so it should be stored or materialized."""
    return df.count() <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``is_broadcastable``. Otherwise the join shuffles and relies on AQE to handle skew."""
    return F.broadcast(df) if is_broadcastable(df) else df


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_columns: list[str], how: str = "left_semi"
) -> DataFrame:
    """Filter ``df`` with a null-safe semi join (or anti join, with ``left_anti``) to the materialized ``keys_df``.

    The key count determines the join strategy: broadcast if possible, to avoid shuffling the large ``df``; shuffled
    hash if each task's keys fit in a hash table, to avoid sorting it; otherwise sort-merge.
    """
    n_keys = keys_df.count()
    n_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n_keys <= BROADCAST_ROWS:
        strategy = "broadcast"
    else:
        strategy = (
            "shuffle_hash" if n_keys <= n_partitions * HASHED_ROWS_PER_TASK else "merge"
        )
    join_keys = keys_df.selectExpr(
        *[f"{name} AS wanted_{name}" for name in key_columns]
    ).hint(strategy)
    return df.join(
        join_keys,
        F.expr(" AND ".join(f"{name} <=> wanted_{name}" for name in key_columns)),
        how,
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    row_counts: DataFrame,
    *,
    spread_by: str,
    rows_per_lane: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has at most one row per square, salting hot keys.

    ``row_counts`` gives each square's ``n_rows`` in ``df``. A square with more than ``rows_per_lane`` rows is split
    into as many salt buckets (lanes) as needed by a hash of ``spread_by``, and its lookup row is replicated to each.
    Other squares join normally, so salting adds no cost without skew. Both sides grow with the data, so a merge hint
    stops Spark from broadcasting either based on a size estimate.
    """
    hot_keys = (
        row_counts.filter(F.col("n_rows") > rows_per_lane)
        .select("square_id", "n_rows")
        .dropna()
    )
    hot_keys = hot_keys.orderBy(F.desc("n_rows")).limit(MAX_HOT_KEYS).collect()
    if not hot_keys:
        return df.join(lookup.hint("merge"), "square_id", how)
    salt_counts_sql = ", ".join(
        f"{square_id}L, {math.ceil(n_rows / rows_per_lane)}L"
        for square_id, n_rows in hot_keys
    )
    n_salts = F.expr(f"coalesce(try_element_at(map({salt_counts_sql}), square_id), 1L)")
    salted_df = df.withColumn("lane", F.pmod(F.xxhash64(spread_by), n_salts))
    replicated_lookup = lookup.withColumn(
        "lane", F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))
    )
    return salted_df.join(
        replicated_lookup.hint("merge"), ["square_id", "lane"], how
    ).drop("lane")


def join_summary(readings: DataFrame, summary: DataFrame) -> DataFrame:
    """Join readings to a narrow per-square ``summary``, which must include each square's ``n_rows``.

    The summary is broadcast if its row count is small enough, which avoids shuffling the readings. Otherwise a
    salted join is used.
    """
    summary = materialize(summary)
    if is_broadcastable(summary):
        return readings.join(F.broadcast(summary), "square_id")
    return salted_join(
        readings, summary, summary, spread_by="ts", rows_per_lane=READINGS_PER_LANE
    )


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, key: str, *, size: str, spread_by: str
) -> DataFrame:
    """Inner join ``df`` to the materialized ``lookup``, which has one row per ``key``, salting hot keys.

    ``size`` names the lookup column holding each key's row count. A hot key's rows are split into salt buckets (lanes)
    by a hash of ``spread_by``, and its lookup row is replicated to each. Only the bucket counts of at most
    ``MAX_HOT_KEYS`` keys are broadcast.
    """
    n_salts = F.least(
        F.ceil(F.col(size) / MIN_ROWS_PER_LANE), F.lit(get_task_count(df.sparkSession))
    )
    hot_keys = (
        lookup.filter(F.col(size) > MIN_ROWS_PER_LANE)
        .select(F.xxhash64(key).alias("heavy_key"), size)
        .orderBy(F.desc(size), "heavy_key")
        .limit(MAX_HOT_KEYS)
        .groupBy("heavy_key")
        .agg(F.max(n_salts).alias("n_lanes"))
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = input_df.join(
            F.broadcast(hot_keys), F.xxhash64(key) == F.col("heavy_key"), "left"
        )
        return with_salt_counts.withColumn("lane", salt).drop("heavy_key", "n_lanes")

    salted_df = add_salt(
        df, F.pmod(F.xxhash64(spread_by), F.expr("coalesce(n_lanes, 1)"))
    )
    replicated_lookup = add_salt(
        lookup, F.expr("explode(sequence(0L, coalesce(n_lanes, 1) - 1))")
    )
    return salted_df.join(replicated_lookup.hint("merge"), [key, "lane"]).drop("lane")
