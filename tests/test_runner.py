"""Tests for recipe parsing and execution, using ten calls with hand-computed results."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from factmill import FactStore, RecipeError, Runner, read_recipe, read_recipe_folder
from factmill.jobs.workspace import (
    DAILY_FLOW,
    RAW_SCHEMAS,
    RECIPES,
    YEAR_2020,
    recipe,
    load_recipe_document,
)
from factmill.plans.reading import read_recipe_file
from factmill.plans.recipes import fuse_blends
from tests.support import assert_same_rows, table, collect_sorted_tuples

# Synthetic agents and calls from the worked example in FIXTURES.md, section 2.
# Times are offsets in seconds from this timestamp on 13 September 2020.
BASE_EPOCH_SECONDS = 1_600_000_000

# Input: call ID, agent, start, end, disposition code, disposition time.
# Expected output: duration in minutes, previous call time, next call time, outcome amount.
CALLS = [
    (1, "alice", 0, 45, "k", 40, 0, None, 100, 110),
    (2, "alice", 100, 145, "k", 150, 0, 0, 200, 200),
    (3, "alice", 200, 235, "m", 210, 0, 100, 100_000, None),
    (4, "bob", 0, 30, "a", 20, 0, None, 50, None),
    (5, "bob", 50, 140, "k", 40, 1, 0, 250, None),
    (6, "bob", 250, 280, "k", 270, 0, 50, None, 100),
    (7, "charlie", 10, 70, "k", 40, 1, None, 90, 100),
    (8, "charlie", 90, 120, "m", 120, 0, 10, 150, None),
    (9, "charlie", 150, 210, "a", 200, 1, 90, None, None),
    (10, "alice", 100_000, 100_060, "k", 100_020, 1, 200, None, None),
]
# customer, day of September, amount
SPEND = [(1, 14, "100"), (1, 15, "10"), (2, 15, "200"), (6, 15, "100"), (7, 17, "100")]
SPEND += [(3, 15, "n/a")]
AGENT_DAYS = [
    ("alice", dt.date(2020, 9, 13), 2, 1, 0, 3, 1),
    ("alice", dt.date(2020, 9, 14), 1, 0, 0, 1, 1),
    ("bob", dt.date(2020, 9, 13), 2, 0, 1, 3, 1),
    ("charlie", dt.date(2020, 9, 13), 1, 1, 1, 3, 1),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = {
        "calltable": [
            (str(n), BASE_EPOCH_SECONDS + start, end - start, f"c{n}", agent)
            for n, agent, start, end, *_ in CALLS
        ],
        "calldispositions": [
            (BASE_EPOCH_SECONDS + c[5], f"c{c[0]}", c[1], c[4]) for c in CALLS
        ],
        "outcomes": [
            (dt.date(2020, 9, day), f"c{n}", amount) for n, day, amount in SPEND
        ],
        "crm": [],
    }
    return lambda name: table(
        spark, RAW_SCHEMAS[name], [(*row, None) for row in rows[name]]
    )


@pytest.fixture(scope="module")
def flow(spark):
    return read_recipe_folder(spark, DAILY_FLOW)


@pytest.fixture(scope="module")
def finished(spark, raw, tmp_path_factory) -> Runner:
    runner = Runner(spark, str(tmp_path_factory.mktemp("facts")), raw)
    runner.run_folder(DAILY_FLOW, YEAR_2020)
    return runner


def assert_same_facts(actual, expected: FactStore) -> None:
    for fact_id in expected.fact_ids():
        assert_same_rows(actual.read(fact_id), expected.read(fact_id))


def test_daily_flow_produces_expected_facts(finished):
    def offset_expr(column: str) -> str:
        return f"unix_seconds({column}) - {BASE_EPOCH_SECONDS}"

    codes_expr = " || ".join(
        f"repeat('{code}', int(flg_{code}_disp_made))" for code in "kma"
    )
    assert CALLS == collect_sorted_tuples(
        finished.store.read("calls"),
        *(
            "int(call_id)",
            "agent_id",
            offset_expr("time_call_start"),
            offset_expr("time_call_end"),
            codes_expr,
        ),
        *(offset_expr("time_last_disposition_made"), "num_duration_minutes"),
        *(
            offset_expr("time_agent_prev_call"),
            offset_expr("time_agent_next_call"),
            "sum_outcome_amount",
        ),
    )
    assert collect_sorted_tuples(finished.store.read("agent_calls")) == AGENT_DAYS
    quarantined_df = finished.store.quarantined("outcomes")
    assert collect_sorted_tuples(
        quarantined_df, "outcome_code", "quarantine_reason"
    ) == [("n/a", "unreadable_amount")]


def test_run_with_fused_blends_is_idempotent(spark, raw, flow, store, finished):
    fused_recipes = fuse_blends(flow)
    assert len(fused_recipes) == len(flow) - 2
    for _ in range(2):
        Runner(spark, store, raw).run_all(fused_recipes, YEAR_2020)
        assert_same_facts(store, finished.store)
    assert store.quarantined("outcomes").count() == 1


def test_draft_produces_same_facts_without_committing(
    spark, raw, flow, store, finished
):
    assert_same_facts(
        Runner(spark, store, raw).draft(YEAR_2020).apply(*flow), finished.store
    )
    assert store.fact_ids() == []


def test_run_resumes_after_failure_in_each_write(spark, raw, flow, store, finished):
    failed_writes = set()

    class FailingWriteStore(FactStore):
        def write_files(self, rows, spec, path):
            super().write_files(rows, spec, path)
            if (write_key := (spec.id, *rows.columns)) not in failed_writes:
                failed_writes.add(write_key)
                raise InterruptedError

    reports = None
    while reports is None:
        runner = Runner(spark, FailingWriteStore(spark, store.namespace), raw)
        try:
            reports = runner.run_all(flow, YEAR_2020, resume=True)
        except InterruptedError:
            continue
    assert len(failed_writes) == 7
    assert [report.skipped for report in reports] == [True] * 7 + [False]
    assert_same_facts(store, finished.store)


def test_supports_long_form_recipes_with_sql_conditions(finished):
    attribution_recipe = {
        "recipe_type": "blend_join",
        "source_fact": "outcomes",
        "target_fact": "calls",
        "ingredients": {
            "conjunctions": [
                "t.customer_id = s.customer_id",
                "time_call_start < date_outcome + 1",
            ],
            "match_preferences": ["t.time_call_start"],
            "matched_expressions": [
                {"expression": "s.sum_outcome_amount", "alias": ""}
            ],
            "from_source_to_target_mapping": "BEST",
            "at_target_choose_sources": "Collapse",
            "target_collapse_aggregations": [{"expression": "sum(sum_outcome_amount)"}],
        },
    }
    branch_exprs = [
        {"expression": "agent_id"},
        {"expression": "date(time_call_end)"},
        {"expression": "sum", "data_type": "int"},
    ]
    best_sales_recipe = {
        "recipe_type": "collect_union",
        "target_fact": {
            "id": "best_sales",
            "entity": "agent_id",
            "date": "date",
            "expire": "",
        },
        "ingredients": {
            "nested_union_all_list": [
                {"source_fact": "calls", "expression_list": branch_exprs}
            ],
            "filter": {"conjunctions": [{"filter_expression": "sum > 0"}]},
            "deduplicate": {
                "grouping_key": "agent_id, date",
                "preference": "Arbitrary",
            },
        },
    }
    sales_df = (
        finished.draft(YEAR_2020)
        .apply(attribution_recipe, json.dumps(best_sales_recipe))
        .read("best_sales")
    )
    assert collect_sorted_tuples(sales_df, "agent_id", "sum") == [
        ("alice", 200),
        ("bob", 100),
        ("charlie", 100),
    ]


def test_supports_long_form_collect_window_and_rollup_recipes(finished):
    def make_expr_list(**expressions: str) -> list[dict]:
        return [
            {"expression": expr, "alias": alias} for alias, expr in expressions.items()
        ]

    extract_exprs = make_expr_list(
        who="agent_id", code="upper(disp_code)", at="to_timestamp(disposition_epoch)"
    )
    flags = {
        "apply": "unpivot",
        "cat_column": "code",
        "val_list": ["M"],
        "alias_prefix": "used_",
    }
    collect_recipe = {
        "recipe_type": "collect_fact",
        "target_fact": {"id": "code_days", "entity_and_dims": "who", "date": "day"},
        "ingredients": {
            "expression_extract": {
                "source_raw": "calldispositions",
                "expression_list": extract_exprs,
            },
            "expression_extract_outer": {
                "expression_list": make_expr_list(day="at::date")
            },
            "incremental_update_on": "at",
            "deduplication": {
                "grouping_key": "who, code, day",
                "preference": "at desc",
            },
            "coarsening": {
                "entity_and_dims": "who",
                "date_expression": "day",
                "aggregations": [*make_expr_list(codes="count(*)"), flags],
            },
        },
    }
    percent_expr = {
        "expression": "100 * codes div sum(codes) over (partition by who)",
        "alias": "percent",
    }
    window_recipe = {
        "recipe_type": "blend_window",
        "target_fact": "code_days",
        "ingredients": {
            "window_expression_list": [
                percent_expr | {"data_type": "int4", "ifnull": 0}
            ]
        },
    }
    rollup_recipe = {
        "recipe_type": "chop_rollup",
        "target_fact": {"id": "days", "entity": "ignored", "date": "ignored"},
        "ingredients": {
            "source_fact": "code_days",
            "entity": "used_m",
            "date_expression": "dayofmonth(day)",
            "date_alias": " Nth",
            "aggregations": make_expr_list(least="min(percent)"),
            "having_filter": [{"filter_expression": "max(codes) <> 2"}],
        },
    }
    summary = (
        finished.draft(YEAR_2020)
        .apply(collect_recipe, window_recipe, rollup_recipe)
        .fact("days")
    )
    assert summary.key == ["used_m", "nth"]
    assert collect_sorted_tuples(summary.rows) == [(0, 14, 33, 1), (1, 13, 66, 1)]


@pytest.mark.parametrize(
    "name, top, ingredients, complaint",
    [
        ("blend_outcomes", {"source_fact": None}, {}, "fact id"),
        ("blend_outcomes", {}, {"at_target_choose_sources": "any"}, "unknown choice"),
        ("blend_outcomes", {}, {"conjunctions": ["true"]}, "no other conditions"),
        ("rollup_agent_calls", {}, {"scope": "all"}, "unknown scope"),
    ],
)
def test_rejects_malformed_recipes(name, top, ingredients, complaint):
    document = load_recipe_document(name) | top
    document["ingredients"] |= ingredients
    with pytest.raises(RecipeError, match=complaint):
        read_recipe(document)


def test_bundled_recipes_are_valid_and_have_descriptions(spark):
    for path in RECIPES.rglob("*.json"):
        document = json.loads(path.read_text(encoding="utf-8"))
        assert document.get("description") or list(document) == ["same_as"]
        assert read_recipe_file(spark, str(path)).target_id
