"""Tests that sparse changes too large to broadcast do not shuffle unaffected rows."""

from __future__ import annotations

import pytest

from factmill import FactSpec, FactStore
from factmill.operators.changes import Rewrite, Update, Upsert
from factmill.operators.pairing import AsOf, JoinSide
from tests.support import count_shuffled_rows, collect_sorted_tuples

EVENTS = FactSpec("events", ("id",), "day", period="day")


def events(spark):
    day_expr = "date '2020-01-20' + int(id % 20) as day"
    return spark.range(4000).selectExpr("id", day_expr, "id % 500 as k", "1L as run_id")


@pytest.fixture
def history(shuffling_spark, tmp_path) -> FactStore:
    store = FactStore(shuffling_spark, str(tmp_path))
    store.commit(Upsert(EVENTS, events(shuffling_spark), 1))
    return store


def test_sparse_update_across_all_partitions_shuffles_only_changed_rows(
    history, monkeypatch
):
    shuffled_row_counts = []
    original_write = history.write_files

    def count_and_write(df, *args):
        shuffled_row_counts.append(count_shuffled_rows(df))
        original_write(df, *args)

    monkeypatch.setattr(history, "write_files", count_and_write)
    updates_df = (
        events(history.spark).filter("id < 40").selectExpr("id", "day", "-id as mark")
    )
    history.commit(Update(EVENTS, updates_df, 2))
    expected = [(n, -n, 2) if n < 40 else (n, None, 1) for n in range(4000)]
    assert (
        collect_sorted_tuples(history.read("events"), "id", "mark", "run_id")
        == expected
    )
    replaced_df = history.fact("events").displaced_by(2)
    assert collect_sorted_tuples(replaced_df, "id", "run_id") == [
        (n, 1) for n in range(40)
    ]
    assert shuffled_row_counts[0] < 400 and count_shuffled_rows(replaced_df) < 400


def test_rewrite_repartitions_monthly_fact_by_day(store):
    monthly_spec = FactSpec("events", ("id",), "day")
    store.commit(Upsert(monthly_spec, events(store.spark), 1))
    store.commit(Rewrite(monthly_spec, store.read("events"), 1, period="day"))
    fact = store.fact("events")
    assert fact.spec == EVENTS and len(fact.rows.inputFiles()) == 20
    assert collect_sorted_tuples(fact.rows) == collect_sorted_tuples(
        events(store.spark)
    )
    assert not fact.written_by(2).inputFiles()


@pytest.mark.parametrize(
    "direction, day", [("backward", "2020-01-20"), ("forward", "2020-02-08")]
)
def test_backfill_of_all_keys_does_not_shuffle_out_of_range_targets(
    shuffling_spark, direction, day
):
    target_df = events(shuffling_spark)
    backfill_df = shuffling_spark.range(500).selectExpr(
        "id as k", f"date '{day}' as day"
    )
    pairing = AsOf("source", "t.day", "s.day", on=["k"], direction=direction)
    affected_df = pairing.reached(
        JoinSide("t", target_df, ["id"]), JoinSide("s", backfill_df, ["k"]), None
    )
    assert collect_sorted_tuples(
        affected_df, *target_df.columns
    ) == collect_sorted_tuples(target_df.filter(f"day = '{day}'"))
    assert count_shuffled_rows(affected_df) < 1000
