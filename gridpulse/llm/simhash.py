"""Near-duplicate detection with SimHash (Charikar 2002), using Golay-code fuzzy hashing to generate candidates.

A fingerprint is split into three segments. If two fingerprints differ in at most three bits, then either

- every segment differs in exactly one bit, so all three share a codeword index; or
- one segment is equal and the next (in cyclic order) differs in at most two bits and so shares an index.

Blocking keys of both types, about 47 per fingerprint, therefore give no false negatives. Each key spans several
segments, so unrelated fingerprints collide about once in ten million pairs; with a single 12-bit index, one pair in a
few hundred would collide.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm import golay
from gridpulse.llm.batches import (
    limit_arrow_batch_size,
    unpack_list_array,
    apply_arrow_udf,
)
from gridpulse.llm.columns import sanitize_text
from gridpulse.operators.components import connected_components
from gridpulse.operators.joins import skew_aware_join
from gridpulse.session import materialize, get_task_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# A hash takes 64 bytes once unpacked for bit counting, so a long text's hashes are processed in chunks of this size.
VOTES_AT_ONCE = 30_000

# The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# A hot key is split into blocks of about this many fingerprints, and each pair of blocks is verified independently.
BLOCK_SIZE = 8192

# A key that would need more than MOST_BLOCKS blocks is first split into finer keys, up to MOST_SPLITS levels deep.
MOST_BLOCKS, MOST_SPLITS = 16, 8

# Candidate groups up to this size are compared pairwise, vectorized over the batch. Larger groups use flood fill.
SMALL_GROUP = 64

# A task reduces its buffered edges to a spanning forest and flushes them whenever the buffer reaches this size.
HELD_LINKS = 500_000


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts without words have
    fingerprint zero and are matched like any other. ``component_id`` is null only if all ids in the component are null.
    """
    return assign_components(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint")),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest ``doc_id``, preserving all columns.

    Null ids sort last. Ties are broken by a hash of the row's string columns.
    """
    fingerprints = docs.select(
        "doc_id",
        _row_hash(docs).alias("row_hash"),
        fingerprint(shingle_words).alias("fingerprint"),
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_hash")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    representatives = (
        _with_component_roots(distinct_fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
    )
    keys_to_keep = representatives.select(
        F.concat_ws(":", "first.doc_id", "first.row_hash").alias("identity")
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.concat_ws(":", "doc_id", _row_hash(docs)).alias("identity"),
    )
    return (
        keyed_docs.join(keys_to_keep.hint("merge"), "identity", "left_semi")
        .dropDuplicates(["identity"])
        .select("row.*")
    )


def _row_hash(docs: DataFrame) -> Column:
    return F.xxhash64(
        *[
            f"`{name.replace('`', '``')}`"
            for name, dtype in docs.dtypes
            if dtype == "string"
        ]
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text``: the bits set in over half of its XXH64 shingle hashes, counting repeats.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is one shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_simhash_bits(text: bytes) -> np.ndarray:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), VOTES_AT_ONCE):
            bits = np.unpackbits(hashes[start : start + VOTES_AT_ONCE].view(np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return bit_counts > len(hashes) // 2

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [
                compute_simhash_bits(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            bool,
        )
        return pa.array(np.packbits(bits).view("<i8"))

    return apply_arrow_udf(fingerprint_batch, sanitize_text(), "bigint")


def assign_components(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``, deduplicating fingerprints before the search."""
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    distinct_fingerprints = _min_id_and_count(
        fingerprints, "fingerprint", "doc_id", "n_rows"
    )
    with_roots = materialize(_with_component_roots(distinct_fingerprints, max_distance))
    component_ids = _min_id_and_count(
        with_roots, "root", "first", "n_prints"
    ).withColumnRenamed("first", "component_id")
    component_lookup = materialize(
        skew_aware_join(
            with_roots, component_ids, "root", size="n_prints", spread_by="fingerprint"
        )
    )
    members = skew_aware_join(
        fingerprints, component_lookup, "fingerprint", size="n_rows", spread_by="doc_id"
    )
    return members.select("doc_id", "fingerprint", "component_id")


def _min_id_and_count(df: DataFrame, key: str, ids: str, count_alias: str) -> DataFrame:
    return materialize(
        df.groupBy(key).agg(F.min(ids).alias("first"), F.count("*").alias(count_alias))
    )


def _with_component_roots(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    roots = connected_components(
        find_similarity_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots.hint("merge"), "fingerprint", "left")
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def explode_blocking_keys(fingerprints: DataFrame) -> DataFrame:
    """Return one row per ``fingerprint`` and blocking ``key``. The two lowest bits of a key encode its type."""
    segments = [
        F.expr(f"shiftrightunsigned(fingerprint, {offset}) & {(1 << width) - 1}")
        for offset, width in SEGMENTS
    ]
    index_exprs = {
        f"near_{i}": golay.neighbour_indices(segment)
        for i, segment in enumerate(segments)
    }
    decoded = fingerprints.withColumns(index_exprs)
    index_cols = list(map(F.col, index_exprs))

    def extend_keys(keys: Column, suffixes: Column) -> Column:
        shifted = F.transform(keys, lambda key: F.shiftleft(key, golay.INDEX_BITS))
        return F.flatten(
            F.transform(
                shifted, lambda key: F.transform(suffixes, lambda index: key + index)
            )
        )

    def tag_keys(keys: Column, key_type: int) -> Column:
        return F.transform(keys, lambda key: 4 * key + key_type)

    first, second, third = map(golay.indices_within_one, segments, index_cols)
    keys_by_type = [
        extend_keys(F.array(segment), next_indices)
        for segment, next_indices in zip(segments, index_cols[1:] + index_cols[:1])
    ]
    keys_by_type.append(extend_keys(extend_keys(first, second), third))
    keys = F.concat(
        *[tag_keys(keys, key_type) for key_type, keys in enumerate(keys_by_type)]
    )
    return decoded.select("fingerprint", F.explode(keys).alias("key"))


def find_similarity_edges(
    distinct_fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``node``, ``other``) that give the same components as all pairs within ``max_distance`` would.

    The input must be materialized and distinct. Fingerprints are joined on their blocking keys, and every edge is
    verified by Hamming distance. Each task emits a spanning forest of its verified edges, so a large cluster of near
    duplicates never produces all of its pairs as output.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys find all links only for distances from 0 to {MAX_DISTANCE}."
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer, buffer_size = [], 0
        for batch in batches:
            for edges in find_edges_within_groups(batch["members"], max_distance):
                edge_buffer.append(edges)
                buffer_size += len(edges[0]) + 16
                if buffer_size >= HELD_LINKS:
                    yield _build_spanning_forest_batch(edge_buffer)
                    edge_buffer, buffer_size = [], 0
        if edge_buffer:
            yield _build_spanning_forest_batch(edge_buffer)

    spark = distinct_fingerprints.sparkSession
    limit_arrow_batch_size(spark)
    keys = explode_blocking_keys(
        distinct_fingerprints.select("fingerprint").repartition(
            get_task_count(spark), "fingerprint"
        )
    )
    return candidate_groups(keys).mapInArrow(
        verify_candidates, "node bigint, other bigint"
    )


def candidate_groups(keys: DataFrame) -> DataFrame:
    """Group candidates into ``members`` lists of up to about two blocks, covering every close pair that shares a key."""
    blocks = (
        _filter_shared_keys(keys, MOST_SPLITS)
        .withColumn("n_blocks", F.ceil(F.col("n_prints") / BLOCK_SIZE))
        .withColumn("block", F.expr("pmod(hash(fingerprint), n_blocks)"))
    )
    # Replicate each fingerprint to every block pair that includes its block, which distributes a hot key across tasks.
    return (
        blocks.withColumn("partner", F.expr("explode(sequence(0L, n_blocks - 1))"))
        .filter("partner != block OR n_blocks = 1")
        .groupBy("key", F.least("block", "partner"), F.greatest("block", "partner"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )


def _filter_shared_keys(keys: DataFrame, remaining_splits: int) -> DataFrame:
    """Keep the rows whose key is shared by several fingerprints, adding their count as ``n_prints``.

    The number of block pairs is quadratic in a key's size, so oversized keys are split into finer keys. The 64 bits
    are partitioned into four sets, close fingerprints agree on at least one of them, and each set's bits extend the key.
    """
    key_counts = materialize(
        keys.groupBy("key").agg(F.count("*").alias("n_prints")).filter("n_prints > 1")
    )
    with_counts = skew_aware_join(
        keys, key_counts, "key", size="n_prints", spread_by="fingerprint"
    )
    is_oversized = F.col("n_prints") > MOST_BLOCKS * BLOCK_SIZE
    if not remaining_splits or key_counts.filter(is_oversized).isEmpty():
        return with_counts
    bit_sets = np.array_split(
        np.random.default_rng(remaining_splits).permutation(64), MAX_DISTANCE + 1
    )
    masks = [F.lit(int(np.sum(1 << bits))) for bits in bit_sets]
    subkeys = F.array(
        *[
            F.xxhash64("key", mask, F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        ]
    )
    rekeyed = materialize(with_counts.filter(is_oversized)).select(
        "fingerprint", F.explode(subkeys).alias("key")
    )
    return with_counts.filter(~is_oversized).unionByName(
        _filter_shared_keys(rekeyed, remaining_splits - 1)
    )


def find_edges_within_groups(
    groups: pa.Array, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield endpoint arrays of enough edges to connect each group of fingerprints as all its close pairs would."""
    values, offsets = unpack_list_array(groups)
    fingerprints = values.to_numpy().view(np.uint64)
    sizes = np.diff(offsets)
    for group_idx in np.flatnonzero(sizes > SMALL_GROUP):
        yield from _flood_fill_edges(
            fingerprints[offsets[group_idx] : offsets[group_idx + 1]], max_distance
        )
    indices = np.flatnonzero(np.repeat(sizes <= SMALL_GROUP, sizes))
    group_ends = np.repeat(offsets[1:], sizes)
    for shift in range(1, SMALL_GROUP):
        indices = indices[indices + shift < group_ends[indices]]
        matched = indices[
            np.bitwise_count(fingerprints[indices] ^ fingerprints[indices + shift])
            <= max_distance
        ]
        yield fingerprints[matched], fingerprints[matched + shift]


def _flood_fill_edges(
    unvisited: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield spanning forest edges by flood fill, comparing each fingerprint only with those still unvisited.

    Each fingerprint is discovered at most once, so the denser a group is, the fewer comparisons it needs.
    """
    stack = []
    while len(unvisited):
        source, unvisited = (
            (stack.pop(), unvisited) if stack else (unvisited[0], unvisited[1:])
        )
        is_close = np.bitwise_count(unvisited ^ source) <= max_distance
        if is_close.any():
            neighbours = unvisited[is_close]
            unvisited = unvisited[~is_close]
            stack.extend(neighbours)
            yield np.full(len(neighbours), source), neighbours


def _build_spanning_forest_batch(
    edge_buffer: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    edges = np.stack(
        [np.concatenate(endpoints) for endpoints in zip(*edge_buffer)]
    ).view(np.int64)
    return pa.record_batch(
        [pa.array(endpoints) for endpoints in spanning_forest_edges(edges)],
        names=["node", "other"],
    )


def spanning_forest_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a task's 2 x N edge array to at most one edge per node, preserving connectivity (union-find)."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
