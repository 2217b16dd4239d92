"""Fuzzy hashing with the binary Golay code.

This is a perfect code: each 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords. Decoding a word and its 23 one-bit neighbours yields either one or six codewords. If two
words differ in at most one bit, each word's codeword is therefore among the other's nearby
codewords.
"""

from __future__ import annotations

from functools import cache, reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, shiftleft, shiftright, transform

from factmill.llm.frames import constant_array

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def nearby_codewords(word: Column) -> Column:
    """Return the 12-bit indices of the codewords near a 23-bit word, starting with the nearest."""
    syndrome_bits = [
        shiftleft(
            bit_count(word.bitwiseAND(_parity_mask(check_bit))).bitwiseAND(1), check_bit
        )
        for check_bit in range(_CHECK_BITS)
    ]
    corrections = constant_array(_build_correction_table(), "array<array<int>>")[
        reduce(add, syndrome_bits)
    ]
    return transform(
        corrections, lambda mask: shiftright(word, _CHECK_BITS).bitwiseXOR(mask)
    )


def syndrome(word: int) -> int:
    """Return ``word`` modulo the generator polynomial, which is 0 for a valid codeword."""
    for shift in reversed(range(INDEX_BITS)):
        if word >> (shift + _CHECK_BITS) & 1:
            word ^= _GENERATOR_POLYNOMIAL << shift
    return word


def _parity_mask(check_bit: int) -> int:
    """Return the mask of word bits whose parity gives bit ``check_bit`` of the syndrome."""
    return sum(
        1 << bit for bit in range(WORD_BITS) if syndrome(1 << bit) >> check_bit & 1
    )


@cache
def _build_correction_table() -> list[list[int]]:
    """Map each syndrome to XOR masks that turn a word's top 12 bits into nearby codeword indices."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = {
        syndrome(sum(bits)): sum(bits)
        for n in range(4)
        for bits in combinations(bit_masks, n)
    }
    syndrome_deltas = {mask: syndrome(mask) for mask in [0, *bit_masks]}
    return [
        [
            *dict.fromkeys(
                (error_patterns[word_syndrome ^ delta] ^ mask) >> _CHECK_BITS
                for mask, delta in syndrome_deltas.items()
            )
        ]
        for word_syndrome in range(1 << _CHECK_BITS)
    ]
