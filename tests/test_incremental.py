"""Tests that incremental runs limit reads and writes to the affected part of a long history."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from factmill import FactSpec, Run, Runner
from factmill.jobs.incremental import run_daily_increment
from factmill.jobs.workspace import DAILY_FLOW, YEAR_2020, create_runner
from factmill.operators.blend_window import (
    WindowColumn,
    WindowRule,
    blend_window,
    build_window_patch,
)
from factmill.operators.changes import Rewrite, Update, Upsert
from factmill.sources import store as store_module
from factmill.sources.metering import MeteredStore
from factmill.streaming.merging import prepare_merge
from tests.support import instant, get_physical_plan, table, collect_sorted_tuples

EVENTS = FactSpec("events", ("id",), "at")
SCHEMA = "id int, k string, at timestamp, n int, run_id bigint"
# Ten events in each month of a year.
YEAR_ROWS = [
    (n, "ab"[n % 2], instant(f"2020-{n // 10 + 1:02}-{n % 10 + 1:02}"), 1, 1)
    for n in range(120)
]
JUNE_TIMESTAMP = YEAR_ROWS[50][2]


@pytest.fixture
def metered(store) -> MeteredStore:
    store.commit(Upsert(EVENTS, table(store.spark, SCHEMA, YEAR_ROWS), 1))
    return MeteredStore(store.spark, store.namespace)


def make_upsert(store, *rows) -> Upsert:
    return Upsert(EVENTS, table(store.spark, SCHEMA, [(*row, 2) for row in rows]), 2)


def make_rollup_recipe(grain: str, **ingredients) -> dict:
    defaults = {"source_fact": "events", "entity": "k", "aggregations": {"n": "sum(n)"}}
    return {
        "recipe_type": "chop_rollup",
        "target_fact": {"id": "totals"},
        "ingredients": defaults
        | {"date_expression": grain, "date_alias": "day"}
        | ingredients,
    }


@pytest.mark.parametrize(
    "grain, total, rows_read",
    [
        ("date(at)", 8, 11),
        ("trunc(at, 'month')", 12, 11),
        ("date_trunc('QUARTER', s.at)", 22, 31),
    ],
)
def test_rollup_reads_only_changed_periods(store, metered, grain, total, rows_read):
    store.commit(make_upsert(store, (500, "a", JUNE_TIMESTAMP, 7)))
    assert collect_sorted_tuples(
        Runner(store.spark, metered).run(make_rollup_recipe(grain), Run(2)), "n"
    ) == [(total,)]
    assert metered.traffic(2)[0][:3] == ("events", rows_read, 0)


def test_rollup_retracts_old_group_when_grouping_key_changes(metered):
    runner = Runner(metered.spark, metered)
    daily_recipe = make_rollup_recipe("date(at)", retract=True)
    runner.run(daily_recipe, Run(1))
    metered.commit(make_upsert(metered, (50, "moved", JUNE_TIMESTAMP, 7)))
    totals = runner.run(daily_recipe, Run(2)).filter("day = date '2020-06-01'")
    assert collect_sorted_tuples(totals, "k", "n") == [("moved", 7)]


def test_merge_prunes_partitions_when_key_includes_date(metered):
    revision = prepare_merge(
        metered, make_upsert(metered, (50, "a", JUNE_TIMESTAMP, 7)), EVENTS.key
    )
    assert collect_sorted_tuples(revision.before) == [YEAR_ROWS[50]]
    assert metered.traffic(2)[0].rows_read == 10


def test_lookup_without_date_reads_only_key_columns_from_other_partitions(
    metered, monkeypatch
):
    plans = []
    original_periods_in = store_module._periods_in

    def spy_periods_in(df, spec):
        plans.append(get_physical_plan(df.select(*spec.key)))
        return original_periods_in(df, spec)

    monkeypatch.setattr(store_module, "_periods_in", spy_periods_in)
    matched = metered.fact("events").matching(
        table(metered.spark, "id int", [(50,)]), ["id"]
    )
    assert collect_sorted_tuples(matched) == [YEAR_ROWS[50]]
    assert re.findall("ReadSchema: (.*)", plans[0]) == ["struct<id:int,at:timestamp>"]
    assert all("2020-06-01" in file for file in matched.inputFiles())


@pytest.mark.parametrize(
    "order_by, further", [("t", "lag"), ("t desc", "lag"), ("t", "running_max")]
)
def test_window_patch_matches_full_recompute_after_upserts_and_deletes(
    store, order_by, further
):
    rng = random.Random(9)
    spec = FactSpec("moving", (), "id")
    columns = [WindowColumn(function, "id", function) for function in ("lead", further)]
    rule = WindowRule(columns, "k", order_by)

    def upsert_batch(run_id: int, ids, **options) -> None:
        times = [None, *(JUNE_TIMESTAMP + dt.timedelta(hours=9 * n) for n in range(60))]
        rows = [
            (n, rng.choice([None, *"abcdefgh"]), rng.choice(times), run_id) for n in ids
        ]
        batch = table(store.spark, "id int, k string, t timestamp, run_id bigint", rows)
        store.commit(Upsert(spec, batch, run_id, **options))

    upsert_batch(1, range(300))
    store.commit(
        Rewrite(spec, blend_window(store.read("moving"), rule, key=["id"], run_id=1), 1)
    )
    upsert_batch(
        2, [7, 70, 170, 300], retracted=table(store.spark, "id int", [(1,), (2,)])
    )
    store.commit(Update(spec, build_window_patch(store.fact("moving"), rule, 2), 2))
    patched = store.read("moving")
    recomputed = blend_window(patched, rule, key=["id"])
    assert collect_sorted_tuples(patched.drop("run_id")) == collect_sorted_tuples(
        recomputed.drop("run_id")
    )


def test_daily_increment_does_not_reprocess_history(spark, small_dir):
    runner = create_runner(spark, small_dir)
    steps = runner.run_folder(DAILY_FLOW, YEAR_2020, fuse=True)
    assert [step.fact_id for step in steps].count("calls") == 2

    report = run_daily_increment(
        spark, runner.raw, runner.store.namespace, 2, YEAR_2020.end
    )
    io_metrics = {entry.fact_id: entry for entry in report}
    assert len(io_metrics) == 5 and io_metrics["calls"].rows_changed > 0
    assert all(entry.rows_changed < entry.rows_stored / 20 for entry in report)
    for entry in (io_metrics["crm"], io_metrics["dispositions"]):
        assert entry.rows_read <= entry.rows_written == entry.rows_changed
