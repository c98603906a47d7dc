"""Approximate nearest-neighbour search by inner product, using random-projection forests.

A routing tree partitions the vectors into regions. Each region is hash-partitioned by id into shards of bounded size,
so dense clusters and duplicates cannot cause skew, and each shard builds its own forest. A query probes the shards of
its highest-ranked regions, scores the candidates exactly and keeps the top k. The numbers of regions and leaves to
probe for the target recall are tuned against brute-force search when the index is built.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.batches import limit_arrow_batch_size, lengths_to_offsets
from gridpulse.llm.forest import ProjectionForest, build_forest
from gridpulse.llm.regions import SAMPLE_ROWS, Router, as_matrix, drawn, fit_router
from gridpulse.session import materialize, get_task_count

N_NEIGHBOURS = 20
TARGET_RECALL = 0.96
N_TREES, LEAF_SIZE = 24, 128

# Fraction of the recall loss budget allocated to unprobed regions. The rest is allocated to the forests.
ROUTING_SHARE = 0.25

# Number of vectors used as brute-force sample queries to estimate how many regions a query must probe.
ROUTING_PILOTS = 200

# Target row counts for a shard and a query block. High-dimensional vectors give fewer rows, for shards of 32 MB.
SHARD_ROWS, BLOCK_ROWS = 16_384, 256
SHARD_VALUES = 4 << 20

# One row per forest. ``vectors`` is deduplicated, and ``id_bounds`` holds each vector's offset into ``ids``.
SHARD_KEY = ("region", "shard", "width")
SHARD_SCHEMA = (
    "region bigint, shard bigint, width bigint, n_trees bigint, n_leaves bigint, n_visits bigint, "
    "value_type string, vectors binary, ids binary, id_bounds binary, planes binary, leaves binary"
)
ROUTER_SCHEMA = "n_regions int, n_visits int, planes binary"
MATCH_SCHEMA = "query_id bigint, region bigint, vec_id bigint, score double"


class VectorIndex(NamedTuple):
    """A ``shards`` table with one row per region, shard and vector dimension, and the ``router`` for its queries."""

    shards: DataFrame
    router: Router


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = N_NEIGHBOURS,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding``; see ``usable`` for which rows are included. A query never matches
    its own id or a vector of a different dimension. Ties go to the smaller ``vec_id``.
    """
    return search(build_index(vectors, k, recall), queries, k)


def usable(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id, keeping the smallest vector.

    A row is invalid if its id is null, or its vector is null, empty, all zeros or contains a null, NaN or infinity.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    valid = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def build_index(
    vectors: DataFrame,
    k: int = N_NEIGHBOURS,
    recall: float = TARGET_RECALL,
    n_trees: int = N_TREES,
    leaf_size: int = LEAF_SIZE,
    shard_rows: int = SHARD_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> VectorIndex:
    """Index every valid vector. Only the region boundaries are fitted on a sample, of at most ``sample_rows`` rows."""

    def index_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        region, shard, width = key = [rows[name][0].as_py() for name in SHARD_KEY]
        vector_bytes = as_matrix(rows["embedding"], width).view(f"V{8 * width}").ravel()
        unique_vectors, inverse, counts = np.unique(
            vector_bytes, return_inverse=True, return_counts=True
        )
        unique_vectors = unique_vectors.view(np.float64).reshape(-1, width)
        rng = np.random.default_rng([region, shard])
        forest = build_forest(unique_vectors, n_trees, leaf_size, rng)
        arrays = {
            "vectors": unique_vectors.astype(value_type),
            "ids": rows["vec_id"].to_numpy()[np.argsort(inverse, kind="stable")],
            "id_bounds": lengths_to_offsets(counts),
            **forest._asdict(),
        }
        metadata = dict(
            zip(SHARD_KEY, key),
            n_trees=n_trees,
            n_leaves=forest.leaves.shape[1],
            value_type=value_type,
        )
        metadata["n_visits"] = forest.visits_for(
            unique_vectors, k, recall ** (1 - ROUTING_SHARE), rng
        )
        return pa.Table.from_pylist(
            [metadata | {name: array.tobytes() for name, array in arrays.items()}]
        )

    vectors = materialize(usable(vectors))
    value_type = (
        "float32" if ("embedding", "array<float>") in vectors.dtypes else "float64"
    )
    n_shards_expr = F.expr(
        f"ceil(greatest(count(*) / {shard_rows}, sum(size(embedding)) / {SHARD_VALUES})) AS n_shards"
    )
    n_rows, n_shards = vectors.agg(F.count("*"), n_shards_expr).first()
    router = fit_router(vectors, n_shards, sample_rows)
    with_region = materialize(vectors.withColumn("region", router.home()))
    # Safe to broadcast: there are at most MAX_REGIONS rows.
    with_shard = with_region.join(
        F.broadcast(with_region.groupBy("region").agg(n_shards_expr)), "region"
    ).selectExpr(
        "vec_id",
        "embedding",
        "region",
        "pmod(xxhash64(vec_id), n_shards) AS shard",
        "size(embedding) AS width",
    )
    partitioned = with_shard.repartition(
        max(2 * n_shards, get_task_count(vectors.sparkSession)), *SHARD_KEY
    )
    index = VectorIndex(
        materialize(
            partitioned.groupBy(*SHARD_KEY).applyInArrow(index_shard, SHARD_SCHEMA)
        ),
        router,
    )
    if router.n_regions == 1:
        return index
    n_visits = _estimate_regions_to_probe(
        index,
        materialize(drawn(vectors, n_rows, ROUTING_PILOTS)),
        k,
        recall**ROUTING_SHARE,
    )
    return index._replace(router=router._replace(n_visits=n_visits))


def write_index(index: VectorIndex, folder: str) -> None:
    """Write an index as two Parquet tables in a new folder."""
    shards, router = index
    shards.write.parquet(f"{folder}/shards")
    row = router.n_regions, router.n_visits, router.planes.tobytes()
    shards.sparkSession.createDataFrame([row], ROUTER_SCHEMA).write.parquet(
        f"{folder}/router"
    )


def read_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Read an index written by ``write_index``."""
    n_regions, n_visits, planes = (
        spark.read.schema(ROUTER_SCHEMA).parquet(f"{folder}/router").first()
    )
    router = Router(
        np.frombuffer(planes, np.float32).reshape(1, n_regions, -1), n_visits
    )
    return VectorIndex(
        spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards"), router
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = N_NEIGHBOURS,
    exhaustive: bool = False,
) -> DataFrame:
    """Search an index as described in ``nearest_neighbours``, using brute force if ``exhaustive`` is set."""
    return _ranked_matches(index, usable(queries), k, exhaustive).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = N_NEIGHBOURS
) -> float:
    """Return the fraction of the true ``k`` nearest neighbours that the search finds, or 1 if there are none."""
    retrieved = search(index, queries, k).selectExpr("query_id", "vec_id", "1 AS found")
    ground_truth = search(index, queries, k, exhaustive=True).join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(F.expr("coalesce(avg(coalesce(found, 0)), 1)")).first()[0]


def _estimate_regions_to_probe(
    index: VectorIndex, sample_queries: DataFrame, k: int, recall: float
) -> int:
    """Estimate how many regions ``sample_queries`` must probe to reach ``recall`` on their true ``k`` nearest."""
    routes = {
        vec_id: index.router.route(np.array(embedding, float))
        for vec_id, embedding in sample_queries.collect()
    }
    true_neighbours = (
        _ranked_matches(index, sample_queries, k, exhaustive=True)
        .select("query_id", "region")
        .collect()
    )
    probe_depths = [
        routes[query_id].index(region) + 1 for query_id, region in true_neighbours
    ]
    return (
        math.ceil(np.quantile(probe_depths, recall))
        if probe_depths
        else index.router.n_regions
    )


def _ranked_matches(
    index: VectorIndex, queries: DataFrame, k: int, exhaustive: bool
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, query_block in zip(
                batch.drop_columns("queries").to_pylist(), batch["queries"]
            ):
                yield _search_shard(shard, query_block.values, k, exhaustive)

    limit_arrow_batch_size(queries.sparkSession)
    router = index.router.everywhere() if exhaustive else index.router
    routed_queries = materialize(queries.withColumn("route", router.routes()))
    matches = _pair_shards_with_queries(index.shards, routed_queries).mapInArrow(
        search_partition, MATCH_SCHEMA
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _pair_shards_with_queries(
    shards: DataFrame, routed_queries: DataFrame
) -> DataFrame:
    """Join each shard to every block of ``queries`` whose ``route`` includes its region.

    A shard with more than one task's share of the blocks is replicated across salt values (``lane``), so a hot region
    is spread over several tasks.
    """
    probes = routed_queries.selectExpr(
        "vec_id", "embedding", "explode(cast(route AS array<bigint>)) AS region"
    )
    block_counts = probes.groupBy("region").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("n_blocks")
    )
    region_stats = materialize(
        block_counts.join(
            shards.groupBy("region").agg(F.expr("max(shard) + 1 AS n_shards")), "region"
        )
    )
    n_tasks = get_task_count(shards.sparkSession, waves=2)
    n_pairs = region_stats.selectExpr("sum(n_blocks * n_shards)").first()[0]
    # Safe to broadcast: there are at most MAX_REGIONS rows.
    region_stats = F.broadcast(
        region_stats.withColumn(
            "n_lanes", F.ceil(F.col("n_blocks") / math.ceil((n_pairs or 1) / n_tasks))
        )
    )
    query_blocks = (
        probes.join(region_stats, "region")
        .selectExpr(
            "*",
            "bigint(size(embedding)) AS width",
            "pmod(hash(vec_id), n_blocks) AS block",
        )
        .groupBy(
            "region", "width", "block", "n_shards", F.expr("block % n_lanes AS lane")
        )
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
        .selectExpr(
            "region",
            "width",
            "lane",
            "queries",
            "explode(sequence(0L, n_shards - 1)) AS shard",
        )
    )
    salted_shards = shards.join(region_stats, "region").selectExpr(
        *shards.columns, "explode(sequence(0L, n_lanes - 1)) AS lane"
    )
    join_keys = [*SHARD_KEY, "lane"]
    return query_blocks.repartition(n_tasks, *join_keys).join(
        salted_shards.repartition(n_tasks, *join_keys).hint("merge"), join_keys
    )


def _search_shard(
    shard: dict, query_block: pa.StructArray, k: int, exhaustive: bool
) -> pa.RecordBatch:
    shape = shard["n_trees"], shard["n_leaves"], -1
    planes = np.frombuffer(shard["planes"], np.float32)
    leaves = np.frombuffer(shard["leaves"], np.int32)
    forest = ProjectionForest(planes.reshape(shape), leaves.reshape(shape))
    vectors = np.frombuffer(shard["vectors"], shard["value_type"]).reshape(
        -1, shard["width"]
    )
    ids, id_bounds = (
        np.frombuffer(shard[name], np.int64) for name in ("ids", "id_bounds")
    )
    scaled_vectors = _to_scaled_float32(vectors)
    matches = []
    for query_id, query in zip(
        query_block.field("vec_id").to_numpy(),
        as_matrix(query_block.field("embedding"), shard["width"]),
    ):
        candidates = (
            np.arange(len(vectors))
            if exhaustive
            else forest.candidates(query, shard["n_visits"])
        )
        if len(candidates) > k + 1:
            candidates = _shortlist_candidates(
                scaled_vectors, candidates, _to_scaled_float32(query), k + 1
            )
        # Among duplicate vectors, only the first k + 1 ids can be in the top k.
        counts = np.minimum(id_bounds[candidates + 1] - id_bounds[candidates], k + 1)
        candidate_ids = ids[
            np.repeat(id_bounds[candidates] - lengths_to_offsets(counts)[:-1], counts)
            + np.arange(counts.sum())
        ]
        scores = np.repeat(
            np.cumsum(vectors[candidates] * query, axis=1)[:, -1], counts
        )
        order = np.lexsort([candidate_ids, -scores])
        top_k = order[candidate_ids[order] != query_id][:k]
        matches.append(
            (
                np.full(len(top_k), query_id),
                np.full(len(top_k), shard["region"]),
                candidate_ids[top_k],
                scores[top_k],
            )
        )
    columns = [np.concatenate(column) for column in zip(*matches)]
    return pa.record_batch(columns, names=["query_id", "region", "vec_id", "score"])


def _shortlist_candidates(
    scaled_vectors: np.ndarray, candidates: np.ndarray, query: np.ndarray, n_best: int
) -> np.ndarray:
    """Return the ``candidates`` that may be in the top ``n_best``, allowing for worst-case float32 rounding error."""
    approx_scores = np.concatenate(
        [
            scaled_vectors.take(candidates[start : start + 1024], 0) @ query
            for start in range(0, len(candidates), 1024)
        ]
    )
    tolerance = 2 * (len(query) + 3) * np.finfo(np.float32).eps * np.abs(query).sum()
    return candidates[
        approx_scores >= np.partition(approx_scores, -n_best)[-n_best] - tolerance
    ]


def _to_scaled_float32(values: np.ndarray) -> np.ndarray:
    return (values / np.abs(values).max()).astype(np.float32)
