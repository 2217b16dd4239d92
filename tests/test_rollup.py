"""Tests for rollups and their incremental updates."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from factmill import FactSpec, Run, Runner
from factmill.operators.changes import Upsert
from factmill.operators.rollup import Rollup, chop_rollup
from tests.support import assert_same_rows, table, collect_sorted_tuples

EVENTS = FactSpec("events", ("id",), "day")
SCHEMA = "id int, k string, day date, n int, run_id bigint"
DAY = dt.date(2020, 1, 1)


def load(runner: Runner, run_id: int, rows: list[tuple]) -> None:
    batch = table(runner.spark, SCHEMA, [(*row, run_id) for row in rows])
    runner.store.commit(Upsert(EVENTS, batch, run_id))


def make_rollup_recipe(**ingredients) -> dict:
    defaults = {"source_fact": "events", "entity": "k", "date_expression": "day"}
    return {
        "recipe_type": "chop_rollup",
        "target_fact": {"id": "totals"},
        "ingredients": defaults | ingredients,
    }


def test_recomputes_only_changed_groups_using_all_their_rows(spark):
    rows = [
        (1, "a", DAY, 1, 1),
        (2, "a", DAY, 2, 2),
        (3, "b", DAY, 4, 1),
        (4, None, DAY, 8, 2),
    ]
    rule = Rollup(["k", "s.day"], {"total": "sum(s.n)"})
    assert collect_sorted_tuples(
        chop_rollup(table(spark, SCHEMA, rows), rule, run_id=2)
    ) == [("a", DAY, 3, 2)]


def test_having_uses_input_columns_and_filters_use_output_columns(spark):
    values = {"a": [1, 3], "b": [4], "c": [1, 1], "d": [5, 9], "e": [1, 3]}
    rows = [(0, k, DAY, n, 0) for k, numbers in values.items() for n in numbers]
    rule = Rollup(
        grain={"k": "k", "day": "day", "expiry": "day + 1"},
        aggregations={"n": "sum(n)", "events": "count(*)"},
        having=["count(distinct n) > 1", "s.k <> 'e'"],
        derived={"mean": "t.n div events"},
        filters=["mean < 5"],
    )
    expected = ("a", DAY, dt.date(2020, 1, 2), 4, 2, 2, 0)
    assert collect_sorted_tuples(chop_rollup(table(spark, SCHEMA, rows), rule)) == [
        expected
    ]


def test_histogram_preaggregates_to_one_row_per_distinct_value(spark):
    df = table(spark, SCHEMA, [(0, "a", DAY, n, 0) for n in (5, 5, 5, 7)])
    rule = Rollup(
        ["k"], {"rows": "count(*)", "total": "sum(n * frequency)"}, histogram_of=["n"]
    )
    assert collect_sorted_tuples(chop_rollup(df, rule)) == [("a", 2, 22, 0)]


@pytest.mark.parametrize(
    "options, remaining",
    [
        ({}, ["a", "b"]),
        ({"retract": True}, ["b"]),
        ({"retract": True, "scope": "full"}, ["b"]),
    ],
)
def test_existing_group_failing_having_is_kept_unless_retract_is_enabled(
    spark, store, options, remaining
):
    runner = Runner(spark, store)
    recipe = make_rollup_recipe(
        aggregations={"n": "max(n)"}, having_filter=["count(*) < 2"], **options
    )
    load(runner, 1, [(1, "a", DAY, 1), (2, "b", DAY, 1)])
    runner.run(recipe, Run(1))
    load(runner, 2, [(3, "a", DAY, 9)])
    assert collect_sorted_tuples(runner.run(recipe, Run(2)), "k", "n") == [
        (k, 1) for k in remaining
    ]


def test_incremental_rollup_of_appended_rows_matches_full_recompute(spark, store):
    rng = random.Random(5)
    runner = Runner(spark, store)
    aggregations = {"middle": "median(n)", "kinds": "count(distinct n)"}
    days = [DAY, dt.date(2020, 1, 31), dt.date(2020, 3, 1)]
    for run_id in (1, 2, 3):
        ids = range(20 * run_id, 20 * run_id + 15)
        load(
            runner,
            run_id,
            [(i, rng.choice("abcd"), rng.choice(days), i % 7) for i in ids],
        )
        incremental = runner.run(
            make_rollup_recipe(aggregations=aggregations), Run(run_id)
        )
    recomputed = chop_rollup(
        store.read("events"), Rollup(["k", "day"], aggregations, scope="full")
    )
    assert_same_rows(incremental.drop("run_id"), recomputed.drop("run_id"))
    assert len(set(collect_sorted_tuples(incremental, "run_id"))) > 1
