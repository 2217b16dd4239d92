"""Tests for top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import col

from factmill.llm.top_k import quantize, top_k_inner_products
from tests.llm.samples import add_conflicting_columns
from tests.support import table, collect_sorted_tuples

SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k, exclude_own_id=True) -> list[tuple]:
    def drop_nulls(records):
        return [
            (n, v)
            for n, v in records
            if n is not None and v is not None and None not in v
        ]

    results = []
    for query_id, query in drop_nulls(queries):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in drop_nulls(candidates)
            if vec_id != query_id or not exclude_own_id
        )
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(scored[:k], start=1)
        ]
    return sorted(results)


def search(spark, queries, candidates, k, **options) -> list[tuple]:
    input_dfs = (
        add_conflicting_columns(table(spark, SCHEMA, records), "id", "lot")
        for records in (queries, candidates)
    )
    return collect_sorted_tuples(top_k_inner_products(*input_dfs, k, **options))


@pytest.mark.parametrize("largest", [2, 300, 1 << 28])
def test_matches_reference_with_multiple_blocks_ties_and_edge_case_rows(spark, largest):
    rng = random.Random(largest)
    rows = [(n, [rng.randint(-largest, largest) for _ in range(4)]) for n in range(200)]
    rows += [(n, [largest] * 4) for n in range(299, 199, -1)]
    rows += [
        (300, None),
        (301, [1, None]),
        (None, [1]),
        (302, []),
        (303, [largest]),
        rows[1],
    ]
    queries = [
        row for row in rows[:-1] if row[0] is None or row[0] % 20 == 0 or row[0] > 300
    ]
    actual = search(spark, queries, rows, 5, query_block=8, candidate_block=70)
    assert actual == reference_top_k(queries, rows, 5)


@pytest.mark.parametrize("exclude_own_id", [True, False])
def test_returns_all_candidates_when_fewer_than_k(spark, exclude_own_id):
    rows = [(1, [3, -40]), (2, [-30, 4]), (3, [0, 0])]
    actual = search(spark, rows, rows, 5, exclude_own_id=exclude_own_id)
    assert actual == reference_top_k(rows, rows, 5, exclude_own_id)


def test_returns_no_rows_without_queries_or_eligible_candidates(spark):
    assert search(spark, [], [], 5) == search(spark, [(1, [1])], [(1, [1])], 5) == []


def test_rejects_scores_that_may_overflow(spark):
    with pytest.raises(ValueError, match="64 bits"):
        search(spark, [(1, [1 << 40])], [(2, [1 << 40])], 1)


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = table(spark, "n int, v array<float>", enumerate(vectors))
    quantized = collect_sorted_tuples(df.select("n", quantize(col("v"), 256)))
    assert [vector for _, vector in quantized] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
    ]
