import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridpulse.llm import golay, queries, simhash
from tests.brute_force import smallest_reachable
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force, made_up


def signed(bits):
    return bits - (bits >> 63 << 64)


def flip_bits(bits, positions):
    return bits ^ sum(1 << position for position in positions)


def test_fingerprints_and_components_match_brute_force(spark, corpus_dir):
    texts = brute_force.read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = brute_force.simhash_components(
        [(doc_id, brute_force.simhash(text)) for doc_id, text in texts]
    )
    actual = collect_sorted_rows(queries.simhash_near_dedup(spark, corpus_dir))
    assert actual == sort_rows(
        (doc_id, f"{bits:016x}", component) for doc_id, bits, component in expected
    )


def test_fingerprint_supports_custom_shingle_lengths(odd_docs):
    for text, hash_1gram, hash_5gram in collect_sorted_rows(
        odd_docs.coalesce(2), "text", simhash.fingerprint(1), simhash.fingerprint(5)
    ):
        assert (hash_1gram, hash_5gram) == (
            signed(brute_force.simhash(text, 1)),
            signed(brute_force.simhash(text, 5)),
        )


def test_golay_neighbour_indices_returns_one_or_six_indices(spark):
    size_counts = (
        spark.range(2048).groupBy(F.size(golay.neighbour_indices(F.col("id")))).count()
    )
    assert collect_sorted_rows(size_counts) == [(1, 1 + 23 + 253), (6, 1771)]


def test_fingerprints_within_hamming_distance_three_share_a_blocking_key(table):
    rng = random.Random(0)
    patterns = [
        positions
        for weight in (1, 2, 3)
        for positions in combinations(range(64), weight)
    ]
    pairs = [
        (signed(bits := rng.getrandbits(64)), signed(flip_bits(bits, positions)))
        for positions in patterns
    ]
    keys_df = simhash.explode_blocking_keys(
        table(
            "fingerprint bigint", [(bits,) for pair in pairs for bits in pair]
        ).repartition(8)
    )
    grouped_keys = (
        keys_df.toArrow().group_by("fingerprint").aggregate([("key", "list")])
    )
    keys_by_hash = dict(
        zip(
            grouped_keys["fingerprint"].to_pylist(), grouped_keys["key_list"].to_numpy()
        )
    )
    assert all(
        set(keys_by_hash[left].tolist()) & set(keys_by_hash[right].tolist())
        for left, right in pairs
    )
    _, bucket_sizes = np.unique(
        np.concatenate([keys_by_hash[left] for left, _ in pairs]), return_counts=True
    )
    assert np.sum(bucket_sizes * (bucket_sizes - 1)) < 1e-6 * len(pairs) ** 2


@pytest.mark.parametrize("max_distance", [1, 3])
def test_splitting_near_duplicate_cluster_into_blocks_preserves_components(
    table, monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 8)
    monkeypatch.setattr(simhash, "SMALL_GROUP", 12)
    monkeypatch.setattr(simhash, "HELD_LINKS", 500)
    monkeypatch.setattr("gridpulse.operators.joins.MIN_ROWS_PER_LANE", 5)
    rng = random.Random(1)
    centre = 0xDEAD_BEEF_0123_4567
    cluster = [
        flip_bits(centre, rng.sample(range(0, 64, 3), rng.randint(0, 7)))
        for _ in range(500)
    ]
    chain = [flip_bits(0, range(length)) for length in range(0, 64, 3)]
    fingerprints = list(enumerate(rng.sample(cluster + chain, len(cluster + chain))))
    df = table(
        "doc_id bigint, fingerprint bigint",
        [(doc_id, signed(bits)) for doc_id, bits in fingerprints],
    )
    expected = [
        (doc_id, component)
        for doc_id, _, component in brute_force.simhash_components(
            fingerprints, max_distance
        )
    ]
    assert (
        collect_sorted_rows(
            simhash.assign_components(df, max_distance), "doc_id", "component_id"
        )
        == expected
    )


@pytest.mark.parametrize("n_splits", [1, simhash.MOST_SPLITS])
def test_splitting_hot_key_preserves_all_near_duplicate_pairs(
    table, monkeypatch, n_splits
):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 8)
    monkeypatch.setattr(simhash, "MOST_SPLITS", n_splits)
    rng = random.Random(4)
    centre = 0xDEAD_BEEF_0123_4567
    cluster = {
        flip_bits(centre, rng.sample(range(0, 64, 3), rng.randint(5, 10)))
        for _ in range(2000)
    }
    keys_df = table(
        "fingerprint bigint, key bigint", [(signed(bits), 7) for bits in cluster]
    )
    groups = simhash.candidate_groups(keys_df).toArrow()["members"].to_pylist()
    groups_by_hash = defaultdict(set)
    for group_id, members in enumerate(groups):
        for bits in members:
            groups_by_hash[bits].add(group_id)
    close_pairs = [
        pair
        for pair in combinations(cluster, 2)
        if (pair[0] ^ pair[1]).bit_count() <= 3
    ]
    assert len(close_pairs) > 1000 and all(
        groups_by_hash[signed(left)] & groups_by_hash[signed(right)]
        for left, right in close_pairs
    )
    rows_without_splitting = len(cluster) ** 2 / simhash.BLOCK_SIZE
    assert sum(map(len, groups)) < rows_without_splitting / 3


def find_links_within_distance(groups, max_distance):
    edge_batches = simhash.find_edges_within_groups(
        pa.array(groups, pa.list_(pa.int64())), max_distance
    )
    return [
        edge
        for endpoints in edge_batches
        for edge in np.transpose(endpoints).view(np.int64).tolist()
    ]


@pytest.mark.parametrize("max_distance", range(4))
def test_connectivity_matches_all_pairs_comparison_across_group_sizes(max_distance):
    rng, groups = random.Random(3), []
    for size in (0, 1, 2, 3, simhash.SMALL_GROUP, 400, simhash.SMALL_GROUP + 1, 9):
        centre = rng.getrandbits(64)
        groups.append(
            [
                flip_bits(centre, rng.sample(range(0, 64, 3), rng.randint(0, 6)))
                for _ in range(size)
            ]
        )
    pairs = [pair for group in groups for pair in combinations(group, 2)]
    close_pairs = [
        (signed(left), signed(right))
        for left, right in pairs
        if (left ^ right).bit_count() <= max_distance
    ]
    edges = find_links_within_distance(
        [list(map(signed, group)) for group in groups], max_distance
    )
    nodes = {signed(bits) for group in groups for bits in group}
    assert smallest_reachable(nodes, edges) == smallest_reachable(nodes, close_pairs)


def test_dense_cluster_yields_one_edge_per_fingerprint_except_the_first():
    assert sorted(
        dst for _, dst in find_links_within_distance([list(range(1 << 14))], 3)
    ) == list(range(1, 1 << 14))


def test_drop_near_duplicates_keeps_one_row_per_component(documents, cluttered):
    rows = [
        *made_up.make_edge_case_documents(),
        *[(-5, made_up.generate_text(70), "aa", site) for site in ("a", "a", "b")],
    ]
    docs = cluttered(documents(rows))
    expected = brute_force.simhash_components(
        [(row[0], brute_force.simhash(row[1])) for row in rows]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [
        (doc_id, brute_force.simhash(text))
        for doc_id, text in collect_sorted_rows(deduplicated_df, "doc_id", "text")
    ]
    assert sort_rows(actual) == sort_rows(
        {(doc_id, bits) for doc_id, bits, component in expected if doc_id == component}
    )


def test_rejects_unsupported_max_distance(documents):
    with pytest.raises(ValueError, match="distances"):
        simhash.near_duplicates(documents([]), max_distance=4)


def test_spanning_forest_preserves_connectivity():
    edges = np.random.default_rng(2).integers(-200, 200, (2, 300))
    roots = smallest_reachable(set(edges.ravel().tolist()), edges.T.tolist())
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert list(zip(*simhash.spanning_forest_edges(edges).tolist())) == expected
