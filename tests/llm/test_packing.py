import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridpulse.llm import packing, queries
from gridpulse.llm.tables import resolve_tokenizer_path
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force, made_up

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def validate_and_get_sequence_lengths(placements, capacity: int) -> list[int]:
    """Assert that sequences have no gaps or overlaps and fit within ``capacity``, and return their lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return list(sequence_lengths.values())


def test_packs_every_token_once_with_little_padding(spark, corpus_dir, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in brute_force.read_rows(
        corpus_dir, "documents", "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, piece in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (doc_id, piece_index, 2048 * piece_index, len(piece), zlib.crc32(piece))
            )
    actual = queries.best_fit_packing(spark, corpus_dir).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    seq_lengths = validate_and_get_sequence_lengths(
        sorted((row.sequence_id, row.offset, row.length) for row in actual), 2048
    )
    assert len(seq_lengths) <= math.ceil(sum(seq_lengths) / 2048 * 1.01) + 1


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_bitset_packer_matches_naive_best_fit(lengths, max_open_bins):
    packer = packing.BestFitPacker(12, max_open_bins)
    placements = []
    for length in lengths:
        placements.append((*packer.place(length), length))
        assert packer.n_open == sum(map(len, packer.by_room.values())) <= max_open_bins
    assert [offset for _, offset, _ in placements] == brute_force.best_fit_offsets(
        lengths, 12, max_open_bins
    )
    validate_and_get_sequence_lengths(placements, 12)


@pytest.mark.parametrize("by_words", [True, False])
def test_assembled_sequences_contain_each_piece_at_its_offset(
    documents, cluttered, tokenizer_path, by_words
):
    texts = [
        *made_up.EDGE_CASE_TEXTS[:-2],
        "a " * 15,
        "a " * 16,
        made_up.generate_text(0),
    ]
    docs = cluttered(documents(enumerate(texts))).coalesce(1)
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path, capacity=16, end_id=7, by_words=by_words
    )
    packed_df = packing.pack_pieces(pieces, len(texts), capacity=16)
    sequences = dict(
        collect_sorted_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    ids_by_doc = defaultdict(list)
    for doc_id, _, seq_id, offset, length in collect_sorted_rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        ids_by_doc[doc_id] += np.frombuffer(sequences[seq_id], "<u4")[
            offset : offset + length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert list(ids_by_doc.values()) == [
        [*tokenizer.encode(text or "").ids, 7] for text in texts
    ]


def test_sharded_packing_is_dense_and_independent_of_partitioning_and_row_order(
    table, settings, monkeypatch
):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_SHARD", 1000)
    lengths = np.random.default_rng(0).integers(1, 60, 6000).tolist()
    rows = [
        (n, 0, length) if n % 3 else (-1, n, length) for n, length in enumerate(lengths)
    ]
    baseline = collect_sorted_rows(
        packing.pack_pieces(
            table(PIECES_SCHEMA, rows), 6000, capacity=100, open_bins=64
        )
    )
    settings("spark.sql.shuffle.partitions", "23")
    assert (
        collect_sorted_rows(
            packing.pack_pieces(
                table(PIECES_SCHEMA, rows[::-1]), 6000, capacity=100, open_bins=64
            )
        )
        == baseline
    )
    seq_lengths = validate_and_get_sequence_lengths(
        sorted((seq_id, offset, length) for _, _, length, seq_id, offset in baseline),
        100,
    )
    assert len(seq_lengths) < 1.02 * sum(lengths) / 100


def test_handles_edge_case_pieces_and_column_name_collisions(table):
    pieces = table(
        PIECES_SCHEMA, [(None, None, 4), (1, 0, 3), (1, 0, 3), (2, 0, 0), (3, 0, None)]
    )
    packed_df = packing.pack_pieces(
        pieces.selectExpr("*", "'mine' AS shard", "'mine' AS row", "'old' AS offset"),
        5,
        capacity=10,
    )
    assert collect_sorted_rows(packed_df, "offset", "sequence_id", "shard", "row") == [
        (offset, seq_id, "mine", "mine")
        for offset, seq_id in [(None, None), (None, None), (0, 0), (4, 0), (7, 0)]
    ]
