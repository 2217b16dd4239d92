"""SimHash near-duplicate detection, using Golay-code blocking keys to find candidate pairs.

Fingerprints are deduplicated before any join, then split into three segments in cyclic order. If
two are within Hamming distance 2, some segment is identical in both and the next differs in at most
one bit. Each segment is therefore combined with the Golay codewords near the next segment to form
blocking keys. Near-duplicates share at least one key; unrelated fingerprints collide about once in
a billion pairs.
"""

from __future__ import annotations

from array import array
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    inline_outer,
    min_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
)
from xxhash import xxh64_intdigest

from factmill.functions.expressions import quoted
from factmill.llm import golay
from factmill.llm.arrays import RaggedArray, stretches
from factmill.llm.components import connected_components
from factmill.llm.frames import (
    column,
    constant_array,
    join_by_id,
    make_text_udf,
    sanitize_text_column,
)
from factmill.operators.lookup_join import lookup_join
from factmill.sources.scratch import stage

HASH_SEED = 42
MAX_DISTANCE = 2

# Bit offset and width of each segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
# Buckets up to this size are compared pairwise; larger ones are linked via shared 1-bit neighbors.
_MAX_PAIRWISE_BUCKET_SIZE = 32

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, fingerprint (a 64-bit long) and component_id for each input row.

    Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set
    in more than half of the XXH64 shingle hashes, counting duplicates, so a tie gives 0. Text with
    fewer than ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0,
    which is matched like any other.

    ``component_id`` is the smallest id in the connected component, where edges join fingerprints
    within Hamming distance ``max_distance``. Rows with a null or duplicate id are matched on their
    own text; a group with only null ids gets a null ``component_id``.
    """
    fingerprints_df = _compute_fingerprints(docs, id_col, text_col, shingle_words)
    groups_df = _groups(fingerprints_df, max_distance).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints_df, groups_df, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, preserving the input schema.

    The row with the smallest id is kept. If that id is duplicated, or the group has only null ids,
    ties are broken by the lexicographically smallest text.
    """
    fingerprints_df = _compute_fingerprints(docs, id_col, text_col, shingle_words)
    groups_df = _groups(fingerprints_df, max_distance)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    is_ambiguous = (count("*") > 1) | col("doc_id").isNull()
    excluded_df = stage(
        lookup_join(fingerprints_df, groups_df, ["fingerprint"])
        .groupBy("doc_id")
        .agg(F.max(is_canonical).alias("leads"), is_ambiguous.alias("is_unclear"))
        .filter(col("is_unclear") | ~col("leads"))
    )
    id_expr = col("doc_id").alias(id_col)
    non_null_id_df = docs.filter(column(id_col).isNotNull())
    deduped_df = join_by_id(
        non_null_id_df, excluded_df.select(id_expr), id_col, "left_anti"
    )
    ambiguous_ids_df = excluded_df.filter("leads").select(id_expr)
    if ambiguous_ids_df.isEmpty():
        return deduped_df

    # Null or duplicate ids don't identify a row, so re-fingerprint these rows to find their groups.
    candidates_df = join_by_id(non_null_id_df, ambiguous_ids_df, id_col, "left_semi")
    candidates_df = candidates_df.union(docs.filter(column(id_col).isNull())).select(
        column(id_col).alias("doc_id"),
        fingerprint(
            docs.sparkSession, sanitize_text_column(text_col), shingle_words
        ).alias("fingerprint"),
        sanitize_text_column(text_col).alias("text"),
        struct(*map(quoted, docs.columns)).alias("row"),
    )
    canonical_df = lookup_join(
        stage(candidates_df), groups_df, ["fingerprint"], spread_by=["text"]
    ).filter(is_canonical)
    resolved_df = canonical_df.groupBy("component").agg(
        min_by("row", "text").alias("row")
    )
    return deduped_df.union(resolved_df.select("row.*"))


def fingerprint(spark: SparkSession, text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text column, which must not contain nulls."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    kernel = partial(_compute_simhashes, shingle_words=shingle_words)
    return make_text_udf(spark, kernel, "long", max_rows=2048)(text)


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (a, b) within Hamming distance ``max_distance``, enough to connect all such pairs.

    The fingerprints must be distinct. The number of comparisons per fingerprint is bounded
    regardless of bucket skew.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find fingerprints up to {MAX_DISTANCE} bits apart")
    simhash = col("fingerprint")
    keyed_df = fingerprints_df.select(simhash, inline_outer(_keys(simhash)))
    buckets_df = keyed_df.groupBy("key").agg(
        count("*").alias("size"),
        F.max("is_home").alias("has_home"),
        bit_or(simhash).bitwiseXOR(bit_and(simhash)).alias("varying"),
    )
    candidate_buckets_df = stage(
        buckets_df.filter((col("size") > 1) & col("has_home")).drop("has_home")
    )
    members_df = stage(lookup_join(keyed_df, candidate_buckets_df, ["key"]))
    small_buckets_df = members_df.filter(col("size") <= _MAX_PAIRWISE_BUCKET_SIZE)
    primary_df = small_buckets_df.filter("is_home").select("key", simhash.alias("a"))
    pairs_df = (
        primary_df.join(small_buckets_df.select("key", simhash.alias("b")), "key")
        .filter("a < b")
        .drop("key")
    )
    edges_df = pairs_df.union(
        _link_hot_buckets(members_df.filter(col("size") > _MAX_PAIRWISE_BUCKET_SIZE))
    )
    return edges_df.filter(
        bit_count(col("a").bitwiseXOR(col("b"))).between(1, max_distance)
    )


def _compute_fingerprints(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    simhash = fingerprint(
        docs.sparkSession, sanitize_text_column(text_col), shingle_words
    )
    return stage(
        docs.select(column(id_col).alias("doc_id"), simhash.alias("fingerprint"))
    )


def _groups(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to its connected component and that component's smallest id."""
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = connected_components(find_hamming_edges(distinct_df, max_distance))
    components_df = stage(
        distinct_df.join(components_df.toDF("fingerprint", "component"), "fingerprint")
    )
    min_ids_df = stage(
        components_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    components_df = lookup_join(
        components_df.drop("first_id"), min_ids_df, ["component"]
    )
    return stage(
        distinct_df.join(components_df, "fingerprint", "left").select(
            "fingerprint",
            coalesce("component", "fingerprint").alias("component"),
            coalesce("component_id", "first_id").alias("component_id"),
        )
    )


def _keys(bits: Column) -> Column:
    """Return up to 18 (key, is_home) structs. ``is_home`` marks keys using the segment's own codeword."""
    segments = [
        shiftrightunsigned(bits, offset).bitwiseAND((1 << width) - 1)
        for offset, width in _SEGMENTS
    ]

    def build_segment_keys(segment_index: int) -> Column:
        prefix = shiftleft(
            segments[segment_index] * len(segments) + segment_index, golay.INDEX_BITS
        )
        return transform(
            golay.nearby_codewords(segments[(segment_index + 1) % len(segments)]),
            lambda index, i: struct(
                (prefix + index).alias("key"), (i == 0).alias("is_home")
            ),
        )

    return concat(*map(build_segment_keys, range(len(segments))))


def _link_hot_buckets(members_df: DataFrame) -> DataFrame:
    """Build edges between members of hot buckets without a pairwise self-join.

    Two fingerprints are within two bits if and only if some value is within one bit of both. Each
    fingerprint probes its own value and its 1-bit neighbors, flipping only bits that vary in its
    buckets. At most 65 fingerprints share a probe value, and all are linked to one representative:
    the probe value itself if it is one of them.
    """
    simhash = col("fingerprint")
    flip_masks = F.filter(
        constant_array(
            [0, *(1 << bit for bit in range(63)), -(1 << 63)], "array<long>"
        ),
        lambda mask: col("varying").bitwiseAND(mask) == mask,
    )
    probes_df = (
        members_df.groupBy(simhash)
        .agg(bit_or("varying").alias("varying"))
        .select(simhash, explode_outer(flip_masks).alias("flip"))
    )
    probe_window = Window.partitionBy(simhash.bitwiseXOR(col("flip")))
    representative = F.min(struct(col("flip") != 0, simhash)).over(probe_window)[
        "fingerprint"
    ]
    return probes_df.select(simhash.alias("a"), representative.alias("b"))


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes_per_text = [
        _hash_shingles(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    hashes = RaggedArray.of_lengths(
        np.concatenate(hashes_per_text), [*map(len, hashes_per_text)]
    )
    bin_offsets = hashes.row_numbers() * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        .reshape(-1, 256)
        .astype(float)
        @ _BITS_OF_BYTE
        for byte in hashes.values.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > hashes.lengths[:, None]
    return pa.array(np.packbits(is_set, bitorder="little").view("<i8"))


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    hashes, words = array("Q"), []
    for chunk in stretches(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        shingles = zip(*(words[offset:] for offset in range(shingle_words)))
        hashes.fromlist(
            [xxh64_intdigest(b" ".join(shingle), HASH_SEED) for shingle in shingles]
        )
    if words and not hashes:
        hashes.append(xxh64_intdigest(b" ".join(words), HASH_SEED))
    return np.asarray(hashes, "<u8")
