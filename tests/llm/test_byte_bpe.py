import base64
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridpulse.llm import byte_bpe, queries, tokens
from gridpulse.llm.tables import resolve_tokenizer_path
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force, made_up


@pytest.fixture(scope="module")
def ranks_path():
    return resolve_tokenizer_path(queries.BYTE_RANKS)


def load_tiktoken_encoder(path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus_dir, ranks_path):
    encode = load_tiktoken_encoder(ranks_path)
    expected = []
    for doc_id, text in brute_force.read_rows(
        corpus_dir, "documents", "doc_id", "text"
    ):
        text = text or ""
        ids = np.array(encode(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
                len(text),
            )
        )
    assert collect_sorted_rows(
        queries.byte_bpe_round_trip(spark, corpus_dir)
    ) == sort_rows(expected)


def test_offsets_match_hf_tokenizers_and_other_columns_pass_through(
    documents, cluttered, ranks_path
):
    hf_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens = True
    docs = cluttered(
        documents(made_up.make_edge_case_documents()), "ids", "ends", "decoded_text"
    ).coalesce(2)
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks_path), ranks_path).collect()
    assert len(rows) == len(made_up.make_edge_case_documents())
    for row in rows:
        expected = hf_tokenizer.encode(row.text or "", add_special_tokens=False)
        assert (row.ids, list(zip(row.starts, row.ends))) == (
            expected.ids,
            expected.offsets,
        )
        assert (row.decoded_text, row["odd.name"]) == (row.text or "", "mine")


def test_decode_preserves_bytes_when_ids_are_split_mid_character(spark, ranks_path):
    ids = load_tiktoken_encoder(ranks_path)("a𝔘")
    id_lists = [ids[:-1], ids[-1:], [ids[0], None, -1, 10**6], [], None]
    decoded = byte_bpe.decode(
        spark.createDataFrame(enumerate(id_lists), "n int, ids array<int>").coalesce(1),
        ranks_path,
    )
    _, raw_bytes, texts = zip(
        *collect_sorted_rows(decoded, "n", "decoded_bytes", "decoded_text")
    )
    assert raw_bytes[0] + raw_bytes[1] == "a𝔘".encode()
    assert texts == ("a\ufffd", "\ufffd", "a\ufffd\ufffd\ufffd", "", "")


def test_invalid_utf8_decodes_to_replacement_character(spark, ranks_path):
    # Deliberately corrupt input: the byte 0xFF never occurs in valid UTF-8.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        byte_bpe.decode(byte_bpe.encode(docs, ranks_path), ranks_path)
        .first()
        .decoded_text
        == "a\ufffdb"
    )


@pytest.mark.parametrize(
    "name",
    ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json"],
)
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    path = resolve_tokenizer_path(name)
    tokenizer = (
        Tokenizer.from_file(path)
        if name.endswith(".json")
        else byte_bpe.load_vocabulary(path)[0]
    )
    reference_encode = (
        (lambda text: tokenizer.encode(text).ids)
        if name.endswith(".json")
        else load_tiktoken_encoder(path)
    )
    encoder = tokens.BatchEncoder(tokenizer)
    edge_case_text = st.text(
        "    \n\tab'sé1.,!Σ\u0301\u00a0\u0085\u2028\u2029\u3000\x1c🙂", max_size=30
    )

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            edge_case_text | st.text(st.characters(exclude_categories=["Cs", "Cn"])),
            max_size=6,
        )
    )
    def check_matches_reference(texts):
        assert encoder(pa.array(["skipped", *texts])[1:]).to_pylist() == [
            reference_encode(text) for text in texts
        ]

    check_matches_reference()
