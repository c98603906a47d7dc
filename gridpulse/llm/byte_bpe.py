"""Byte-level BPE (Radford et al. 2019): encode text to token ids with character offsets, and decode ids back.

The tokenizers library merges characters, so each byte is mapped to one printable character. Decoding inverts
that mapping. Neither direction requires a shuffle, and the vocabulary is shipped to the executors with the job.
"""

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from gridpulse.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    broadcast_with_cloudpickle,
    unpack_binary_array,
    unpack_list_array,
    apply_arrow_udf,
    segment_sums,
)
from gridpulse.llm.columns import sanitize_text
from gridpulse.llm.tokens import BatchEncoder

# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace. Merges never cross matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize ``text``, adding token ``ids`` and their character offsets, ``starts`` and ``ends``.

    ``ranks_path`` is a tiktoken-format file of base64 tokens and their ranks. There are no special tokens.
    If a character is split across tokens, each of them spans the whole character. Null or empty text has no tokens.
    Rows are encoded independently, so duplicate rows and nulls in other columns are preserved.
    """
    tokenizer, token_bytes = load_vocabulary(ranks_path)
    encoder = broadcast_with_cloudpickle(docs.sparkSession, BatchEncoder(tokenizer))
    data, byte_offsets = unpack_binary_array(token_bytes)
    is_lead_byte = (data & 0xC0) != 0x80
    chars_started = segment_sums(is_lead_byte.astype(np.int32), byte_offsets)
    chars_spanned = chars_started + ~is_lead_byte[byte_offsets[:-1]]

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = encoder.value(texts)
        flat_ids, row_offsets = unpack_list_array(ids)
        char_offsets = lengths_to_offsets(chars_started[flat_ids.to_numpy()])
        ends = (
            char_offsets[1:]
            - np.repeat(char_offsets[row_offsets[:-1]], np.diff(row_offsets))
        ).astype(np.int32)
        spans = [
            pa.ListArray.from_arrays(row_offsets, pos)
            for pos in (ends - chars_spanned[flat_ids.to_numpy()], ends)
        ]
        return pa.StructArray.from_arrays([ids, *spans], ["ids", "starts", "ends"])

    tokens = apply_arrow_udf(
        encode_batch,
        sanitize_text(),
        "ids array<int>, starts array<int>, ends array<int>",
    )
    return docs.withColumn("ids", tokens).withColumns(
        {name: F.col("ids")[name] for name in ("ids", "starts", "ends")}
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids``, adding ``decoded_bytes`` and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. If the ids were
    truncated mid-character, the bytes stay exact and the text contains U+FFFD. A null or unknown id decodes to U+FFFD
    in both columns, and a null list is treated as empty.
    """
    decoded_df = encoded_df.withColumn(
        "decoded_bytes", decoded_bytes("ids", ranks_path)
    )
    return decoded_df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )


def decoded_bytes(ids: Column | str, ranks_path: str) -> Column:
    """Decode an array of token ids to bytes. See ``decode`` for the handling of null and unknown ids."""
    _, token_bytes = load_vocabulary(ranks_path)
    unk_id = len(token_bytes) - 1

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        flat, row_offsets = unpack_list_array(id_lists)
        flat = flat.fill_null(-1).to_numpy()
        data, byte_offsets = unpack_binary_array(
            token_bytes.take(np.where((flat >= 0) & (flat < unk_id), flat, unk_id))
        )
        return build_binary_array(data, byte_offsets[row_offsets])

    return apply_arrow_udf(decode_batch, ids, "binary")


def byte_to_unicode_table() -> dict[int, int]:
    """Map each byte to a code point: itself if printable and not a space, otherwise the next unused one from 256."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {byte: byte for byte in range(256)} | {
        byte: 256 + i for i, byte in enumerate(remapped_bytes)
    }


@lru_cache(maxsize=2)
def load_vocabulary(ranks_path: str) -> tuple[Tokenizer, pa.Array]:
    """Load a rank file and return the tokenizer and the bytes of each token id, with a final entry for unknown ids.

    Rank files do not list merges. Any two tokens that concatenate to a third may merge, prioritized by its rank.
    """
    byte_to_unicode = byte_to_unicode_table()
    with open(ranks_path, "rb") as ranks_file:
        entries = [line.split() for line in ranks_file if line.strip()]
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_unicode): int(rank)
        for token, rank in entries
    }
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    unicode_to_byte = {code_point: byte for byte, code_point in byte_to_unicode.items()}
    bytes_by_rank = {
        rank: token.translate(unicode_to_byte).encode("latin-1")
        for token, rank in ranks.items()
    }
    token_bytes = [
        bytes_by_rank.get(rank, "\ufffd".encode())
        for rank in range(max(bytes_by_rank) + 2)
    ]
    return tokenizer, pa.array(token_bytes, pa.large_binary())
