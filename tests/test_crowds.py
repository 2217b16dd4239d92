"""Tests that reducing densely overlapping ranges preserves best matches and match counts."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import date_from_unix_date

from factmill import Keyed
from factmill.jobs.workspace import draft
from factmill.operators.blend_join import JoinRule, build_join_patch
from factmill.operators.crowds import (
    RankingCriterion,
    find_dense_overlaps,
    reduce_dense_overlaps,
)
from factmill.operators.pairing import InRange
from tests.support import table, collect_sorted_tuples

SCHEMA = "id int, k string, since int, until int, score int"
BOUNDS = {"on": ["k"], "start": "since", "end": "until"}


def make_skewed_ranges() -> list[tuple]:
    rng = random.Random(2)
    rows = []
    for range_id in range(4000):
        start = rng.choice([rng.randrange(-40, 0), rng.randrange(90, 128), 300])
        end = start + rng.choice([-1, 0, *range(38, 60)])
        key = rng.choice("aaaaaaab")
        score = rng.choice([None, *range(50)])
        rows.append((range_id, key, start, end, score))
    return [*rows, (4000, "a", None, 5, 1), (4001, "a", 5, None, 1)]


def find_covering_ranges(rows: list[tuple], point: int) -> list[tuple]:
    return [row for row in rows if None not in row[2:4] and row[2] <= point <= row[3]]


def test_reduction_preserves_best_match_and_count_at_every_point(either_spark):
    ranges = make_skewed_ranges()
    reduced_df = reduce_dense_overlaps(
        table(either_spark, SCHEMA, ranges),
        key=["id"],
        contenders=[RankingCriterion("score")],
        **BOUNDS,
    )
    segments = collect_sorted_tuples(
        reduced_df, "id", "k", "range_start", "range_end", "score", "stands_for"
    )

    def get_best_rank(rows: list[tuple]):
        return min(((r[4] is None, r[4] or 0, -r[0]) for r in rows), default=None)

    pairs_before = pairs_after = 0
    for key in "ab":
        key_ranges, key_segments = (
            [r for r in rows if r[1] == key] for rows in (ranges, segments)
        )
        for point in range(-45, 365):
            before, after = find_covering_ranges(
                key_ranges, point
            ), find_covering_ranges(key_segments, point)
            assert get_best_rank(after) == get_best_rank(before)
            assert sum(segment[-1] for segment in after) == len(before)
            pairs_before = pairs_before + len(before)
            pairs_after = pairs_after + len(after)
    assert pairs_after < pairs_before / 4


def test_targets_match_same_source_with_and_without_ranking_criteria(spark):
    ranges_df = table(spark, SCHEMA, make_skewed_ranges())
    ranges_df = ranges_df.withColumns(
        {name: date_from_unix_date(name) for name in ("since", "until")}
    )
    days_df = spark.range(-45, 365).selectExpr(
        "'a' as k", "date_from_unix_date(int(id)) as day"
    )
    pairing = InRange("target", "t.day", "s.since", "s.until", cell=64, on=["k"])

    def collect_matches(**overrides) -> list[tuple]:
        in_range = replace(pairing, **overrides)
        rule = JoinRule(
            ["s.id"], [], ["s.score"], choice="best", pairing=in_range, scope="full"
        )
        return collect_sorted_tuples(
            build_join_patch(
                Keyed(days_df, ["k", "day"]), Keyed(ranges_df, ["id"]), rule
            )
        )

    assert find_dense_overlaps(ranges_df, **BOUNDS) is not None
    assert (
        collect_matches(contenders=[RankingCriterion("s.score desc")])
        == collect_matches()
        != []
    )


@pytest.mark.parametrize("count", [50, 5000])
def test_ranking_is_consistent_below_and_above_dense_overlap_threshold(spark, count):
    ranges_df = spark.range(count).selectExpr("id", "id as since", "20000L as until")
    latest_first = [RankingCriterion("t.since desc")]
    pairing = InRange(
        "source", "s.id", "t.since", "t.until", cell=4096, contenders=latest_first
    )
    options = {
        "mapping": "best",
        "carry": "winner",
        "pairing": pairing,
        "scope": "full",
    }
    rule = JoinRule({"at": "s.id"}, preferences=["-t.id"], **options)
    patch_df = build_join_patch(
        Keyed(ranges_df, ["id"]), Keyed(spark.range(9000, 9001), ["id"]), rule
    )
    assert collect_sorted_tuples(patch_df) == [(count - 1, 9000)]


def test_sparse_overlaps_are_not_detected_as_dense(spark):
    ranges_df = spark.range(20_000).selectExpr(
        "'a' as k", "id * 10 as since", "id * 10 + 35 as until"
    )
    assert find_dense_overlaps(ranges_df, **BOUNDS) is None
