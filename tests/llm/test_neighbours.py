import math
from collections import defaultdict

import numpy as np
import pytest
from pytest import approx

from gridpulse.llm import neighbours, queries
from gridpulse.llm.forest import build_forest
from gridpulse.llm.tables import SCHEMAS
from tests.compare import collect_sorted_rows
from tests.llm import brute_force, made_up


@pytest.fixture
def embeddings(spark):
    return lambda rows: spark.createDataFrame(
        made_up.make_arrow_table("embeddings", rows), SCHEMAS["embeddings"]
    )


def validate_and_compute_recall(result_df, vectors: dict, k: int = 20) -> float:
    """Validate ordering, ranks and scores for queries whose ID is divisible by 20, and return mean recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    matches_by_query, recalls = defaultdict(list), []
    for query_id, *match in collect_sorted_rows(result_df):
        matches_by_query[query_id].append(match)
    assert list(matches_by_query) == sorted(ids[ids % 20 == 0])
    for query_id, matches in matches_by_query.items():
        scores = dict(
            zip(ids.tolist(), (matrix * vectors[query_id]).sum(axis=1).tolist())
        )
        del scores[query_id]
        ranks, actual_ids, actual_scores = zip(
            *sorted(matches, key=lambda match: (-match[2], match[1]))
        )
        assert ranks == tuple(range(1, k + 1)) and actual_scores == approx(
            [scores[i] for i in actual_ids], rel=1e-12
        )
        recalls.append(
            len({*sorted(scores, key=lambda i: (-scores[i], i))[:k]} & {*actual_ids})
            / k
        )
    return np.mean(recalls)


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = dict(
        brute_force.read_rows(sample_dir, "embeddings", "vec_id", "embedding")
    )
    assert (
        validate_and_compute_recall(
            queries.approximate_neighbours(spark, sample_dir), vectors
        )
        >= 0.9
    )


def test_recall_across_shards_with_varying_norms_and_heavily_duplicated_vector(
    embeddings, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(9000, 16)) * rng.lognormal(0, 0.5, (9000, 1))).astype(
        np.float32
    )
    matrix[rng.random(len(matrix)) < 1 / 3] = 2 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = embeddings(vectors.items())
    index = neighbours.build_index(df, leaf_size=16, shard_rows=3000)
    query_df = df.filter("vec_id % 20 = 0")
    recall = validate_and_compute_recall(neighbours.search(index, query_df), vectors)
    assert recall >= 0.9 and neighbours.measure_recall(index, query_df) == approx(
        recall
    )
    ids_per_shard = [
        np.frombuffer(ids, np.int64) for (ids,) in index.shards.select("ids").collect()
    ]
    assert (
        sorted(np.concatenate(ids_per_shard)) == list(vectors)
        and max(map(len, ids_per_shard)) < 1.1 * 3000
    )
    assert len(ids_per_shard) > index.router.n_regions == 4


def make_clustered_vectors(n_rows: int, rng: np.random.Generator) -> np.ndarray:
    vectors = rng.normal(size=(150, 24))[
        rng.integers(150, size=n_rows)
    ] + 0.1 * rng.normal(size=(n_rows, 24))
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def test_persisted_index_of_clustered_vectors_probes_few_regions(
    spark, embeddings, tmp_path
):
    vectors = dict(
        enumerate(make_clustered_vectors(8000, np.random.default_rng(2)).tolist())
    )
    df = embeddings([*vectors.items(), (-1, [1, 2]), (-2, [3, 4])])
    built_index = neighbours.build_index(
        df, n_trees=4, leaf_size=16, shard_rows=300, sample_rows=2000
    )
    neighbours.write_index(built_index, f"{tmp_path}/index")
    index = neighbours.read_index(spark, f"{tmp_path}/index")
    assert index.router.n_regions == 32 and index.router.n_visits <= 6
    assert (
        validate_and_compute_recall(
            neighbours.search(index, df.filter("vec_id % 20 = 0")), vectors
        )
        >= 0.9
    )
    assert collect_sorted_rows(neighbours.search(index, df.filter("vec_id < 0"))) == [
        (-2, 1, -1, 11.0),
        (-1, 1, -2, 11.0),
    ]


def test_high_norm_outliers_increase_probed_regions(embeddings):
    matrix = make_clustered_vectors(4000, np.random.default_rng(3))
    matrix[1::80] *= 1000
    vectors = dict(enumerate(matrix.tolist()))
    df = embeddings(vectors.items())
    index = neighbours.build_index(
        df, n_trees=4, leaf_size=16, shard_rows=300, sample_rows=200
    )
    assert index.router.n_visits > index.router.n_regions / 2
    assert (
        validate_and_compute_recall(
            neighbours.search(index, df.filter("vec_id % 20 = 0")), vectors
        )
        >= 0.9
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(
    embeddings, cluttered
):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        (1, [1, 0]),
        (3, [2, 1]),
        (3, [2, 1]),
        (2, [2, -1]),
        (2, [9, 9]),
        (4, [-1, 0]),
    ]
    rows += [(5, [1, 1, 1]), (None, [5, 5])]
    df = cluttered(
        embeddings([*rows, *enumerate(invalid_vectors, 10)]),
        "score",
        "rank",
        "query_id",
    )
    result_df = neighbours.nearest_neighbours(df.filter("vec_id NOT IN (2, 3, 4)"), df)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_ranking_is_exact_for_scores_indistinguishable_in_float32(table):
    rng = np.random.default_rng(4)
    vectors = dict(
        enumerate(
            (1e100 * (rng.normal(size=8) + 1e-8 * rng.normal(size=(100, 8)))).tolist()
        )
    )
    df = table("vec_id bigint, embedding array<double>", list(vectors.items()))
    assert (
        validate_and_compute_recall(
            neighbours.nearest_neighbours(df.filter("vec_id % 20 = 0"), df), vectors
        )
        == 1
    )


def test_forest_reaches_high_recall_with_few_candidates_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 32))[
        rng.integers(200, size=16_000)
    ] + 0.2 * rng.normal(size=(16_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_vectors, vectors = np.split(vectors, [50])
    forest = build_forest(vectors, n_trees=8, leaf_size=64, rng=rng)
    assert all(set(tree.ravel()) == set(range(len(vectors))) for tree in forest.leaves)
    n_visits = forest.visits_for(vectors, 20, 0.96, rng)
    candidates = [forest.candidates(query, n_visits) for query in query_vectors]
    assert max(map(len, candidates)) < 0.1 * len(vectors)
    assert (
        np.mean(
            [
                np.isin(np.argsort(-vectors @ query)[:20], ids)
                for query, ids in zip(query_vectors, candidates)
            ]
        )
        >= 0.9
    )
