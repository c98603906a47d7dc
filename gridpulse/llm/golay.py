"""Fuzzy join keys based on the binary Golay code (Berkovich and El-Qawasmeh 2000).

It is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. A codeword's
top 12 bits are its index. Similar words decode to the same or neighbouring codewords, so indices serve as join keys.
"""

import json
from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS, CHECK_BITS = 23, 11
INDEX_BITS = WORD_BITS - CHECK_BITS

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def neighbour_indices(word: Column) -> Column:
    """Return the one or six codeword indices that a word and its one-bit neighbours decode to, the word's own first.

    Words within Hamming distance 2 share a neighbour, and therefore an index.
    """
    parity_masks = [
        sum((_syndrome(1 << bit) >> row & 1) << bit for bit in range(WORD_BITS))
        for row in range(CHECK_BITS)
    ]
    syndrome = sum(
        F.shiftleft(F.bit_count(word.bitwiseAND(mask)) % 2, row)
        for row, mask in enumerate(parity_masks)
    )
    corrections = F.from_json(
        F.lit(json.dumps(_build_correction_table())), "array<array<bigint>>"
    )
    return F.transform(
        corrections[syndrome],
        lambda xor_mask: F.shiftright(word, CHECK_BITS).bitwiseXOR(xor_mask),
    )


def indices_within_one(word: Column, within_two: Column) -> Column:
    """Reduce ``within_two`` to a subset that still gives words within Hamming distance 1 a common index.

    Of two words that differ in one bit, exactly one has odd weight, and only that one needs to probe its neighbours.
    """
    return F.when(F.bit_count(word) % 2 == 1, within_two).otherwise(
        F.slice(within_two, 1, 1)
    )


def _syndrome(word: int) -> int:
    while word >> CHECK_BITS:
        word ^= GENERATOR_POLYNOMIAL << (word.bit_length() - CHECK_BITS - 1)
    return word


@cache
def _build_correction_table() -> list[list[int]]:
    """Map each syndrome to the XOR masks that give the codeword indices of a word and its one-bit neighbours."""
    bit_syndromes = {
        1 << position: _syndrome(1 << position) for position in range(WORD_BITS)
    }
    errors = {
        _syndrome(sum(bits)): sum(bits)
        for weight in range(4)
        for bits in combinations(bit_syndromes, weight)
    }
    return [
        list(
            dict.fromkeys(
                (bit ^ errors[syndrome ^ delta]) >> CHECK_BITS
                for bit, delta in ({0: 0} | bit_syndromes).items()
            )
        )
        for syndrome in range(1 << CHECK_BITS)
    ]
