"""Tests for window blends. Each named function must match Spark's native, unsplit window."""

from __future__ import annotations

import random
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from factmill import Keyed, RecipeError
from factmill.operators.blend_window import (
    WindowColumn,
    WindowRule,
    blend_window,
    build_window_patch,
)
from factmill.operators.slices import SLICE, slice_hot_keys
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    table,
    collect_sorted_tuples,
)

SCHEMA = "id int, k string, o int, v decimal(38,10), run_id bigint"
CUMULATIVE_FRAME = "rows between unbounded preceding and current row"
FOLLOWING_FRAME = "rows between current row and unbounded following"
WHOLE = "rows between unbounded preceding and unbounded following"


def make_skewed_fact(spark, orders=(None, *range(25), *[7] * 15)):
    rng = random.Random(4)
    keys = ["hot"] * 10 + [None] * 5 + [*"abcde"]
    amounts = [None] * 6 + [Decimal(n) + Decimal("1e-10") for n in range(-3, 4)]
    rows = [(n, *map(rng.choice, (keys, orders, amounts)), 1) for n in range(400)]
    return table(spark, SCHEMA, [*rows, (400, "alone", 1, None, 1)])


def assert_equivalent(fact_df, rule: WindowRule, native_exprs: dict[str, str]) -> None:
    native_rule = WindowRule(
        [WindowColumn(alias, F.expr(expr)) for alias, expr in native_exprs.items()]
    )
    assert_same_rows(
        blend_window(fact_df, rule, key=["id"]),
        blend_window(fact_df, native_rule, key=["id"]),
    )


@pytest.mark.parametrize(
    "partition_by, order_by, native_order",
    [
        ("k", "o", "o nulls last"),
        ("", "k desc, o nulls first", "k desc nulls first, o nulls first"),
    ],
)
def test_named_functions_match_native_windows(
    either_spark, partition_by, order_by, native_order
):
    rank_window = (
        f"{partition_by and 'partition by ' + partition_by} order by {native_order}"
    )
    row_window = f"{rank_window}, id"
    cases = {
        ("row_number", None, None): f"row_number() over ({row_window})",
        ("ntile", None, 7): f"ntile(7) over ({row_window})",
        ("lag", "v", None): f"lag(v) over ({row_window})",
        ("lead", "v", None): f"lead(v) over ({row_window})",
        ("difference", "o", None): f"o - lag(o) over ({row_window})",
        ("first_value", "v", None): f"first(v) over ({row_window} {WHOLE})",
        ("last_value", "v", None): f"last(v) over ({row_window} {WHOLE})",
        ("nth_value", "id", 90): f"nth_value(id, 90) over ({row_window} {WHOLE})",
        (
            "fill_forward",
            "v",
            None,
        ): f"last(v, true) over ({row_window} {CUMULATIVE_FRAME})",
        (
            "fill_backward",
            "v",
            None,
        ): f"first(v, true) over ({row_window} {FOLLOWING_FRAME})",
    }
    for function in ("rank", "dense_rank", "percent_rank", "cume_dist"):
        cases[function, None, None] = f"{function}() over ({rank_window})"
    for function in ("count", "sum", "min", "max"):
        cases[f"running_{function}", "v", None] = (
            f"{function}(v) over ({row_window} {CUMULATIVE_FRAME})"
        )
        cases[f"total_{function}", "v", None] = (
            f"{function}(v) over ({row_window} {WHOLE})"
        )
    cases["running_avg", "o", None] = f"avg(o) over ({row_window} {CUMULATIVE_FRAME})"

    columns = [
        WindowColumn(name, value, name, argument) for name, value, argument in cases
    ]
    native_exprs = {name: expr for (name, _, _), expr in cases.items()}
    rule = WindowRule(columns, partition_by, order_by)
    assert_equivalent(make_skewed_fact(either_spark), rule, native_exprs)


def test_trailing_aggregates_match_native_range_frames(either_spark):
    lookbacks = {"count": 0, "sum": 4, "min": 4, "max": 11}
    columns = [
        WindowColumn(f, "v", f"trailing_{f}", lookback)
        for f, lookback in lookbacks.items()
    ]
    native_exprs = {
        function: f"{function}(v) over (partition by k order by o range {lookback} preceding)"
        for function, lookback in lookbacks.items()
    }
    fact_df = make_skewed_fact(either_spark, orders=range(-9, 9))
    assert_equivalent(fact_df, WindowRule(columns, "k", "o"), native_exprs)


def test_moving_aggregates_and_offsets_match_native_row_frames(either_spark):
    row_window = "partition by k order by o desc nulls first, id"
    cases = {
        ("moving_sum", "v", 3): f"sum(v) over ({row_window} rows 3 preceding)",
        ("moving_avg", "o", 3): f"avg(o) over ({row_window} rows 3 preceding)",
        ("lag", "v", 50): f"lag(v, 50) over ({row_window})",
        ("lead", "k", 2): f"lead(k, 2) over ({row_window})",
    }
    columns = [
        WindowColumn(name, value, name, argument) for name, value, argument in cases
    ]
    native_exprs = {name: expr for (name, _, _), expr in cases.items()}
    assert_equivalent(
        make_skewed_fact(either_spark), WindowRule(columns, "k", "o desc"), native_exprs
    )


def test_sql_expressions_split_hot_keys_and_preserve_values_and_types(strained_spark):
    over = "OVER (PARTITION BY upper(k) ORDER BY o desc, id"
    exprs = [
        f"count(*) {over} rows between unbounded preceding and 1 preceding)",
        f"o - max(coalesce(o, 0)) {over} rows between 1 following and unbounded following)",
        f"avg(o) {over} rows between 3 preceding and 1 preceding)",
        f"last(v) ignore nulls {over} rows unbounded preceding)",
        f"first_value(v) {over} rows between 3 preceding and 1 preceding)",
        f"concat(') over (', lag(k) {over}), row_number() {over}))",
        "sum(v) over ()",
        "rank() over (order by o)",
    ]
    fact_df = make_skewed_fact(strained_spark)
    rules = (
        WindowRule(
            [WindowColumn(f"c{n}", convert(expr)) for n, expr in enumerate(exprs)]
        )
        for convert in (str, F.expr)
    )
    split_df, native_df = (blend_window(fact_df, rule, key=["id"]) for rule in rules)
    assert split_df.dtypes == native_df.dtypes
    assert_same_rows(split_df, native_df)
    assert all(
        "_slice" in node
        for node in re.findall(r"Window \[.*", get_physical_plan(split_df))
    )


def test_unsplittable_sql_expression_logs_warning(strained_spark, caplog):
    expr = "stddev(o) over (partition by k)"
    rule = WindowRule([WindowColumn("c", expr)])
    assert_equivalent(make_skewed_fact(strained_spark), rule, {"c": expr})
    assert "leaves a hot partition in one task" in caplog.text


@pytest.mark.parametrize("count", [100, 20_000])
def test_running_sum_preserves_decimal_precision_at_any_row_count(spark, count):
    value_expr = "cast(if(id = 0, '2e27', '1.0000000001') as decimal(38,10)) as v"
    fact_df = spark.range(count).selectExpr("id", "0 as k", value_expr)
    rule = WindowRule([WindowColumn("total", "v", "running_sum")], "k", "id")
    assert_equivalent(
        fact_df, rule, {"total": f"sum(v) over (order by id {CUMULATIVE_FRAME})"}
    )


def test_hot_keys_are_sliced_evenly_and_in_order_despite_ties(strained_spark):
    df = strained_spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id % 100)) as k",
        "if(id % 2 = 0, 5000, id) as o",
    )
    sliced_rows = collect_sorted_tuples(
        slice_hot_keys(df, ["k"], ["o", "id"]), "k = 'hot'", "o", "id", SLICE
    )
    slice_ids = [slice_id for is_hot, *_, slice_id in sliced_rows if is_hot]
    assert {slice_id for is_hot, *_, slice_id in sliced_rows if not is_hot} == {None}
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 30_000 / 16


def test_evenly_distributed_keys_are_not_sliced(strained_spark):
    df = strained_spark.range(30_000).selectExpr("id", "id % 100 as k")
    assert slice_hot_keys(df, ["k"], ["id"]) is None


def test_columns_read_original_values_and_all_rows_get_new_run_id(spark):
    fact_df = table(
        spark, "id int, n smallint, run_id bigint", [(1, 10, 1), (2, 20, 1)]
    )
    columns = [
        WindowColumn("n", "sum(n) over (order by id)", data_type="bigint"),
        WindowColumn(" Before", "n", "lag", data_type="string", ifnull="-n"),
    ]
    result_df = blend_window(
        fact_df, WindowRule(columns, order_by="id"), key=["id"], run_id=2
    )
    assert result_df.dtypes == [*fact_df.dtypes, ("before", "string")]
    assert collect_sorted_tuples(result_df) == [(1, 10, 2, "-10"), (2, 30, 2, "10")]


def test_patch_contains_only_rows_changed_by_run(spark):
    rows = [
        (1, None, 2, 1),
        (2, None, None, 1),
        (3, None, None, 2),
        (4, "untouched", -1, 1),
    ]
    fact_df = table(spark, "id int, k string, next int, run_id bigint", rows)
    rule = WindowRule(
        [WindowColumn("next", "id", "lead")], partition_by="k", order_by="id"
    )
    assert collect_sorted_tuples(
        build_window_patch(Keyed(fact_df, ["id"]), rule, run_id=2)
    ) == [(2, 3)]


@pytest.mark.parametrize(
    "column, complaint",
    [
        (
            {"alias": "x", "function": "mode", "expression": "n"},
            "unknown window function",
        ),
        ({"alias": "x", "function": "ntile"}, "takes"),
        ({"alias": "x", "function": "ntile", "argument": 0}, "too small"),
        (
            {
                "alias": "x",
                "function": "trailing_sum",
                "expression": "n",
                "argument": 1,
            },
            "ascending",
        ),
        ({"alias": "id", "expression": "1"}, "may not overwrite id"),
    ],
)
def test_rejects_invalid_columns(spark, column, complaint):
    with pytest.raises(RecipeError, match=complaint):
        rule = WindowRule([WindowColumn(**column)])
        blend_window(table(spark, "id int, n int"), rule, key=["id"])
