"""Exact top-k search by integer inner product, using distributed histogram selection.

Queries and candidates are partitioned into blocks, and each block pair is scored in a task as one
matrix product. The score matrices are never shuffled. Instead, tasks emit histograms that are
summed to find the bin containing each query's k-th score, and the next pass subdivides that bin.
Once the k-th score is known, a final pass keeps only the rows at or above it. Neither side is
broadcast or collected, so both may be of any size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from factmill.llm.arrays import RaggedArray
from factmill.llm.frames import column, prepare_workers
from factmill.sources.scratch import stage, stage_all

_MAX_BIN_BITS = 10
# Number of queries scored against a candidate block at a time.
_STRIP_ROWS = 128
# Integers below this are exact as doubles, which multiply much faster than longs.
_MAX_EXACT_DOUBLE_INT = 1 << 53

ScoreStrip = tuple[pa.Table, np.ndarray, np.ndarray]


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    query_block: int = 2048,
    candidate_block: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as (query_id, rank, vec_id, score).

    Both inputs need integer ids and integer arrays; other columns are ignored. Ties go to the
    smaller id. Rows with a null id, vector or component are dropped. Shorter vectors are
    zero-padded. Candidates with the same id remain separate rows, while queries are deduplicated
    by id, keeping the greatest vector. If scores could exceed 2**61, a ValueError is raised
    instead of rounding them.
    """
    if min(k, query_block, candidate_block) < 1:
        raise ValueError("k and the block sizes must be positive")
    prepare_workers(queries.sparkSession)
    query_df = (
        _filter_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    # The salt distributes even identical rows across blocks. Staging keeps it stable.
    salt = xxhash64(monotonically_increasing_id()).alias("lot")
    query_df, candidate_df = stage_all(
        query_df.select("*", salt),
        _filter_valid_vectors(candidates, id_col, vector_col).select("*", salt),
    )
    (n_queries, query_norm), (n_candidates, candidate_norm) = _get_count_and_max_norm(
        query_df
    ), _get_count_and_max_norm(candidate_df)
    # By Cauchy-Schwarz, adding this offset makes every score an integer in [0, 2 * score_offset].
    score_offset = math.ceil(query_norm * candidate_norm * (1 + 1e-9)) + 1
    if score_offset >= 1 << 61:
        raise ValueError("inner products of these vectors may not fit in 64 bits")
    block_counts = max(1, -(-n_queries // query_block)), max(
        1, -(-n_candidates // candidate_block)
    )

    # `prefix` holds the leading bits of a query's k-th score, and `wanted` holds its rank among
    # the scores with that prefix.
    state = query_df.withColumns(
        {"prefix": lit(0).cast("long"), "wanted": lit(k).cast("long")}
    )
    state = state.withColumn("skips_own", lit(exclude_own_id))
    score_bits = (2 * score_offset).bit_length()
    n_passes = -(-score_bits // _MAX_BIN_BITS)
    bits = -(-score_bits // n_passes)
    for shift in range((n_passes - 1) * bits, -1, -bits):
        build_histograms = partial(_build_score_histograms, shift=shift, bits=bits)
        histograms = _score_block_pairs(
            state,
            candidate_df,
            block_counts,
            score_offset,
            build_histograms,
            ["id", "bin", "n"],
        )
        state = stage(_narrow_score_ranges(state, histograms))

    top_candidates = _score_block_pairs(
        state,
        candidate_df,
        block_counts,
        score_offset,
        _select_top_candidates,
        ["query_id", "vec_id", "score"],
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return top_candidates.select(
        "query_id",
        rank.alias("rank"),
        "vec_id",
        (col("score") - score_offset).alias("score"),
    ).filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = column(vector_col).cast("array<long>")
    df = df.select(column(id_col).cast("long").alias("id"), vector.alias("vector"))
    return df.filter(col("id").isNotNull() & forall("vector", lambda x: x.isNotNull()))


def _get_count_and_max_norm(df: DataFrame) -> tuple[int, float]:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return tuple(
        df.agg(F.count("*"), sqrt(coalesce(F.max(squared_norm), lit(0.0)))).first()
    )


def _score_block_pairs(
    state: DataFrame,
    candidate_df: DataFrame,
    block_counts: tuple[int, int],
    score_offset: int,
    summarize: Callable[[pa.Table, np.ndarray, np.ndarray], tuple[np.ndarray, ...]],
    output_cols: list[str],
) -> DataFrame:
    """Score every query block against every candidate block and return the summaries."""

    def group_by_tile(df: DataFrame, axis: int):
        tile = [explode(sequence(lit(0), lit(count - 1))) for count in block_counts]
        tile[axis] = pmod("lot", lit(block_counts[axis])).cast("int")
        df = df.select("*", tile[0].alias("across"), tile[1].alias("down")).drop("lot")
        return df.groupBy("across", "down")

    def score_tile(asked: pa.Table, candidates: pa.Table) -> pa.Table:
        empty = pa.schema(dict.fromkeys(output_cols, pa.int64())).empty_table()
        summaries = [
            pa.table([*summarize(*strip)], output_cols)
            for strip in _iter_score_strips(asked, candidates, score_offset)
        ]
        return pa.concat_tables([empty, *summaries])

    tiles = group_by_tile(state, 0).cogroup(group_by_tile(candidate_df, 1))
    return tiles.applyInArrow(
        score_tile, ", ".join(f"{name} long" for name in output_cols)
    )


def _iter_score_strips(
    asked: pa.Table, candidates: pa.Table, score_offset: int
) -> Iterator[ScoreStrip]:
    """Yield (query batch, ascending candidate ids, offset scores); excluded self-matches are -1."""
    if not asked.num_rows or not candidates.num_rows:
        return
    candidates = candidates.sort_by("id")
    dtype = np.float64 if score_offset < _MAX_EXACT_DOUBLE_INT else np.int64
    left = _to_matrix(asked["vector"], dtype)
    right = _to_matrix(candidates["vector"], dtype)
    width = min(left.shape[1], right.shape[1])
    ids = candidates["id"].to_numpy()
    for start in range(0, asked.num_rows, _STRIP_ROWS):
        query_batch = asked.slice(start, _STRIP_ROWS)
        scores = (
            left[start : start + _STRIP_ROWS, :width] @ right[:, :width].T
        ).astype(np.int64) + score_offset
        is_self_match = query_batch["id"].to_numpy()[:, None] == ids
        scores[is_self_match & query_batch["skips_own"].to_numpy()[:, None]] = -1
        yield query_batch, ids, scores


def _to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    ragged = RaggedArray.of_lists(vectors)
    matrix = np.zeros((len(vectors), ragged.lengths.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < ragged.lengths[:, None]] = ragged.values
    return matrix


def _build_score_histograms(
    asked: pa.Table, _: np.ndarray, scores: np.ndarray, shift: int, bits: int
) -> tuple[np.ndarray, ...]:
    """Return (query id, bin, count) in each query's range, from the top down to its target rank.

    Lower bins cannot contain the k-th score, because this block alone has enough rows above them.
    """
    first_bin = asked["prefix"].to_numpy() << bits
    bins = (scores >> shift) - first_bin[:, None]
    flat_indices = (bins + (np.arange(len(bins)) << bits)[:, None])[bins >> bits == 0]
    counts = np.bincount(flat_indices, minlength=len(bins) << bits).reshape(
        len(bins), -1
    )
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero(
        (counts > 0) & (n_above < asked["wanted"].to_numpy()[:, None])
    )
    return (
        asked["id"].to_numpy()[query_idx],
        first_bin[query_idx] + bin_idx,
        counts[query_idx, bin_idx],
    )


def _narrow_score_ranges(state: DataFrame, histograms: DataFrame) -> DataFrame:
    """Narrow each query's range to the bin containing its target rank, or its last candidate."""
    bin_window = Window.partitionBy("id").orderBy(desc("bin"))
    totals = histograms.groupBy("id", "bin").agg(F.sum("n").alias("n"))
    target_bins = (
        totals.select(
            "id", "bin", (F.sum("n").over(bin_window) - col("n")).alias("above")
        )
        .join(state.select("id", "wanted"), "id")
        .filter("above < wanted")
        .groupBy("id")
        .agg(
            F.min("bin").alias("prefix"), F.min(expr("wanted - above")).alias("wanted")
        )
    )
    return state.drop("prefix", "wanted").join(target_bins, "id")


def _select_top_candidates(
    asked: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (query id, candidate id, score) above the k-th score, plus ties that may qualify."""
    kth_score, target_rank = (
        asked[name].to_numpy()[:, None] for name in ("prefix", "wanted")
    )
    is_tie = scores == kth_score
    query_idx, candidate_idx = np.nonzero(
        (scores > kth_score) | is_tie & (is_tie.cumsum(axis=1) <= target_rank)
    )
    return (
        asked["id"].to_numpy()[query_idx],
        ids[candidate_idx],
        scores[query_idx, candidate_idx],
    )
