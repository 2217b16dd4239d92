"""Tests for interval operations against a reference that enumerates every covered time point."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import accumulate

import pytest

from factmill.operators.intervals import (
    OPEN_END,
    compute_active_count_deltas,
    merge_intervals,
    snapshots_to_intervals,
    with_uncovered_from,
)
from tests.support import table, collect_sorted_tuples

SCHEMA = "id int, k string, since int, until int"


def make_random_intervals() -> list[tuple]:
    rng = random.Random(6)
    starts = [rng.randrange(400) for _ in range(150)]
    lengths = [-3, 0, 1, 1, 2, 2, 3, 4, 5, 30]
    return [
        (n, rng.choice("aaaab"), start, start + rng.choice(lengths))
        for n, start in enumerate(starts)
    ]


INTERVALS = make_random_intervals()
OVERLAP_COUNTS = Counter(
    (k, ts) for _, k, start, end in INTERVALS for ts in range(start, end)
)


@pytest.mark.parametrize("gap", [0, 3])
def test_merges_intervals_within_max_gap(either_spark, gap):
    expected: list[tuple] = []
    for k, ts in sorted(OVERLAP_COUNTS):
        if expected and expected[-1][0] == k and ts - expected[-1][2] <= gap:
            _, start, _, covered = expected.pop()
            expected.append((k, start, ts + 1, covered + 1))
        else:
            expected.append((k, ts, ts + 1, 1))
    df = table(either_spark, SCHEMA, INTERVALS)
    merged = merge_intervals(df, ["k"], "since", "until", gap=gap, tie_break=["id"])
    assert collect_sorted_tuples(merged, "k", "since", "until", "covered") == expected


def test_merged_interval_can_span_multiple_slices(either_spark):
    df = either_spark.range(3000).filter("id not in (1000, 1002)")
    merged = merge_intervals(
        df.selectExpr("id as since", "id + 1 as until"), [], "since", "until"
    )
    assert collect_sorted_tuples(merged) == [
        (0, 1000, 1000, 1000),
        (1001, 1002, 1, 1),
        (1003, 3000, 1997, 1997),
    ]


def test_trimmed_intervals_cover_each_time_point_once(either_spark):
    df = table(either_spark, SCHEMA, INTERVALS)
    trimmed = with_uncovered_from(df, ["k"], "since", "until", tie_break=["id"])
    intervals = collect_sorted_tuples(trimmed, "k", "uncovered_from", "until")
    covered = [(k, ts) for k, start, end in intervals for ts in range(start, end)]
    assert sorted(covered) == sorted(OVERLAP_COUNTS)


def test_cumulative_deltas_equal_active_interval_count(spark):
    df = table(spark, SCHEMA, INTERVALS).filter("k = 'a'")
    times, deltas = zip(
        *collect_sorted_tuples(
            compute_active_count_deltas(df, [], {"n": ("since", "until")}, "at")
        )
    )
    assert list(accumulate(deltas)) == [OVERLAP_COUNTS["a", ts] for ts in times]


def test_null_and_recurring_states_start_new_intervals(spark):
    days = [dt.date(2020, 1, day) for day in range(1, 6)]
    snapshots = [
        (1, day, state) for day, state in zip(days, ["a", None, None, "a", "a"])
    ]
    df = table(spark, "k int, day date, state string", snapshots)
    assert collect_sorted_tuples(
        snapshots_to_intervals(df, ["k"], "day", ["state"])
    ) == [
        (1, days[0], days[1], "a", 1),
        (1, days[1], days[3], None, 2),
        (1, days[3], OPEN_END, "a", 2),
    ]
