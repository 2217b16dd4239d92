"""Tests that union keys are validated by hash, with an exact check when that is inconclusive."""

from __future__ import annotations

import pytest

from factmill import FactSpec, Run, Runner
from factmill.errors import FactKeyError
from factmill.operators.changes import Upsert
from factmill.sources import store as store_module
from tests.support import collect_sorted_tuples


def run_union(store, second_id: str):
    df = store.spark.range(3).selectExpr(
        "id", "date '2020-01-01' as day", "1L as run_id"
    )
    store.commit(Upsert(FactSpec("events", ("id",), "day"), df, 1))
    branches = [
        {"source_fact": "events", "expression_list": {"id": id_expr, "day": "day"}}
        for id_expr in ("id", second_id)
    ]
    recipe = {
        "recipe_type": "collect_union",
        "target_fact": {"id": "stacked", "entity": "id", "date": "day"},
        "ingredients": {"nested_union_all_list": branches},
    }
    return Runner(store.spark, store).run(recipe, Run(1))


def test_union_with_valid_keys_skips_exact_key_check(store, monkeypatch):
    checked_fact_ids = []
    original_checked_periods = store_module._checked_periods

    def spy_checked_periods(df, spec):
        checked_fact_ids.append(spec.id)
        return original_checked_periods(df, spec)

    monkeypatch.setattr(store_module, "_checked_periods", spy_checked_periods)
    assert collect_sorted_tuples(run_union(store, "id + 3"), "id") == [
        (n,) for n in range(6)
    ]
    assert checked_fact_ids == ["events"]


@pytest.mark.parametrize(
    "second_id, violation",
    [("id + 2", (2, "repeated_key")), ("nullif(id, 0) + 3", (None, "null_key"))],
)
def test_union_rejects_duplicate_or_null_keys(store, second_id, violation):
    with pytest.raises(FactKeyError) as exc_info:
        run_union(store, second_id)
    assert collect_sorted_tuples(exc_info.value.violations, "id", "problem") == [
        violation
    ]
    assert not store.exists("stacked")
