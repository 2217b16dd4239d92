"""Prefilter rows against a relatively small set of keys without shuffling the rows.

The keys of one day's changes quickly become too large to broadcast, and joining on them would then
shuffle the entire history. Instead, they are hashed into a blocked Bloom filter of bounded size.
The filter has no false negatives but allows some false positives, so an exact join must follow.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from factmill.functions.expressions import quoted
from factmill.operators.lookup_join import is_broadcastable
from factmill.operators.slices import keys_are_whole

_MAX_WORDS = 1 << 18
_BITS_PER_KEY = 3

# The false positive rate is about 1% at 4 keys per 64-bit word, and about 50% at 32.
_KEYS_PER_WORD = 4
_MAX_KEYS = 32 * _MAX_WORDS


class BloomSplit(NamedTuple):
    """Rows split into possible matches and definite non-matches."""

    candidates: DataFrame
    others: DataFrame


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> BloomSplit | None:
    """Split ``df`` by whether each row's ``on`` values may occur in ``keys_df``.

    Return None if a Bloom filter is not applicable or not worth the cost. Both DataFrames are
    counted first, so they should be cheap to scan.
    """
    if (
        keys_are_whole()
        or is_broadcastable(keys_df)
        or not _are_hash_compatible(df, keys_df, on)
    ):
        return None
    num_keys = keys_df.count()
    if num_keys > _MAX_KEYS or 2 * num_keys > df.count():
        return None
    hash_sql = f"xxhash64({', '.join(map(quoted, on))})"
    bit_positions = (
        f"int(shiftright({hash_sql}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    bit_mask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    num_words = min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = expr(f"pmod(shiftright({hash_sql}, {6 * _BITS_PER_KEY}), {num_words})")
    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    may_match = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return BloomSplit(
        df.join(bloom_df, may_match, "left_semi"),
        df.join(bloom_df, may_match, "left_anti"),
    )


def candidates(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Prefilter ``df`` to a superset of the rows whose ``on`` values occur in ``keys_df``."""
    split = split_by_bloom_filter(df, keys_df, on)
    return df if split is None else split.candidates


def _are_hash_compatible(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> bool:
    """Check that the join columns have the same types on both sides and no collation.

    Values of different types, and collated strings, can compare equal but hash differently.
    """
    df_types, key_types = (
        [dtype for _, dtype in side.select(*map(quoted, on)).dtypes]
        for side in (df, keys_df)
    )
    return df_types == key_types and not any("collate" in dtype for dtype in df_types)
