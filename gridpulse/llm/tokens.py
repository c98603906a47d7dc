"""Encode Arrow batches of text as token ids with the tokenizers library."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridpulse.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    unpack_binary_array,
    unpack_list_array,
)

# An encoder caches the ids of this many distinct words (about 30 MB). After that, new words are encoded once per batch.
REMEMBERED_WORDS = 800_000
WORDS_PER_CALL = 256

# Delimiters that end a word when they follow a letter.
STOPS = b".,;:!?\n"


class BatchEncoder:
    """Encodes whole texts, caching token ids so that each distinct word is tokenized only once.

    The ids match the tokenizer's own output if it always splits where ``_split_into_words`` does, which holds for
    tokenizers that separate letters, punctuation and whitespace. For any other, disable ``by_words``. Broadcast the
    encoder so that each worker loads it once and reuses the cache across tasks; the cache never affects results.
    """

    def __init__(self, tokenizer: Tokenizer, by_words: bool = True):
        self.tokenizer = tokenizer
        self.by_words = by_words
        self.known = pa.array([], pa.large_binary()), pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self.by_words:
            encodings = (
                self.tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
        words, text_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        cached_words, ids = self.known
        # Arrow rehashes the value set on every call, so use the batch's words for it rather than the larger cache.
        batch_indices = (
            pc.index_in(cached_words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[cache_hits]] = cache_hits
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        ids = pa.concat_arrays([ids, self._encode_words(new_words)])
        if len(cached_words) < REMEMBERED_WORDS:
            self.known = pa.concat_arrays([cached_words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        ids = [np.zeros(0, np.int32)]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = words[start : start + WORDS_PER_CALL].tolist()
            encoding = self.tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunk))
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
        )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words of all texts, with their leading spaces, and each text's offset into it.

    A word ends before a space that follows a visible character, or a ``STOPS`` delimiter that follows an ASCII letter.
    """
    data, offsets = unpack_binary_array(texts)
    two_back = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    # A UTF-8 lead byte of 0xC3 or above, two bytes back, starts a character in U+00C0 to U+07FF, never whitespace.
    after_visible = ((previous > 0x20) & (previous < 0x7F)) | (two_back >= 0xC3)
    after_letter = (previous | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (current == ord(" ")) & after_visible
    for delimiter in STOPS:
        is_boundary[2:-1] |= (current == delimiter) & after_letter
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return build_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, offsets
    )


def as_uint32_bytes(ids: pa.ListArray) -> pa.Array:
    """Serialize each list of token ids as little-endian uint32 bytes, the format that training jobs read."""
    values, offsets = unpack_list_array(ids)
    return build_binary_array(
        values.to_numpy().astype("<u4").view(np.uint8), 4 * offsets
    )
