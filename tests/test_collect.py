"""Tests for fact collection, deduplication, aggregation to a coarser grain and unions."""

from __future__ import annotations

import datetime as dt

import pytest

from factmill import RecipeError, Run
from factmill.operators.coarsen import Coarsening, coarsen, maxima, build_presence_flags
from factmill.operators.collect import CollectRule, collect_fact, get_quarantined_rows
from factmill.operators.columns import derive, filter_to_run_range, keep, select_from
from factmill.operators.dedup import (
    Deduplication,
    dedup_max,
    dedup_preferred,
    deduplicate,
)
from factmill.operators.union import Branch, UnionRule, collect_union
from tests.support import table, collect_sorted_tuples

JANUARY_RUN = Run.between(7, "2020-01-01", "2020-02-01")


def test_dedup_max_takes_max_per_column_and_keeps_columns_named_like_key(spark):
    df = table(
        spark, "id int, call_id string, x string", [(1, "k", "z"), (9, "k", "a")]
    )
    assert collect_sorted_tuples(dedup_max(df, "call_id")) == [(9, "k", "z")]


def test_dedup_on_all_columns_returns_distinct_rows(spark):
    df = table(spark, "a int, b int", [(1, None), (1, None), (1, 2)])
    assert collect_sorted_tuples(dedup_max(df, "a, B")) == [(1, None), (1, 2)]


@pytest.mark.parametrize(
    "preference, winner",
    [("o desc", None), ("o", 1), ("o desc nulls last", 2), ("o % 2, o", 2)],
)
def test_dedup_preferred_sorts_null_as_largest(spark, preference, winner):
    df = table(spark, "k int, o int", [(0, 1), (0, 2), (0, None)])
    assert collect_sorted_tuples(dedup_preferred(df, "k", preference)) == [(0, winner)]


def test_dedup_preferred_breaks_ties_independently_of_partitioning(spark):
    df = table(spark, "k int, o int, x string", [(0, 1, x) for x in "bdac"])
    for num_partitions in (1, 3):
        assert collect_sorted_tuples(
            dedup_preferred(df.repartition(num_partitions), "k", "o")
        ) == [(0, 1, "d")]


def test_dedup_key_expression_is_added_as_column(spark):
    df = table(spark, "n int", [(-2,), (2,), (3,)])
    deduplicated_df = deduplicate(df, Deduplication("abs(n)"))
    assert deduplicated_df.columns == ["n", "abs"]
    assert collect_sorted_tuples(deduplicated_df) == [(2, 2), (3, 3)]


def test_dedup_handles_non_orderable_columns(spark):
    df = spark.sql(
        "select * from values (1, map('a', 1)), (1, map('b', 2)), (1, null) t(k, m)"
    )
    assert dedup_max(df, "k").first().m == {"b": 2}
    assert dedup_preferred(df, "k", "m is null").first().m == {"b": 2}


def test_filters_are_evaluated_as_separate_predicates(spark):
    df = table(spark, "a int, b int, c int", [(1, 0, 0), (0, 1, 1), (None, None, 1)])
    assert collect_sorted_tuples(keep(df, ["a = 1 or b = 1", "c = 1"])) == [(0, 1, 1)]


def test_run_range_includes_start_and_excludes_end_and_null(spark):
    rows = [(1, dt.datetime(2020, 1, 1)), (2, dt.datetime(2020, 2, 1)), (3, None)]
    df = table(spark, "id int, at timestamp", rows)
    for time_expr in (
        "at",
        "date(at)",
        "unix_seconds(at)",
        "cast(at as timestamp_ntz)",
    ):
        assert collect_sorted_tuples(
            filter_to_run_range(df, time_expr, JANUARY_RUN), "id"
        ) == [(1,)]


def test_filters_and_run_range_apply_before_deduplication(spark):
    raw_df = table(
        spark,
        "id string, day date, n int, ok boolean",
        [
            ("a", dt.date(2020, 1, 5), 1, True),
            (" a", dt.date(2020, 1, 4), 2, True),
            ("a", dt.date(2020, 1, 6), 8, False),
            ("a", dt.date(2020, 2, 5), 9, True),
        ],
    )
    rule = CollectRule(
        columns={"id": "trim(id)", "day": "day", "n": "n * ok"},
        derived={"twice": "t.n * 2"},
        filters=["twice > 0"],
        range_on="day",
        deduplication=Deduplication("id"),
    )
    assert collect_sorted_tuples(collect_fact(raw_df, rule, JANUARY_RUN)) == [
        ("a", dt.date(2020, 1, 5), 2, 4, 7)
    ]


def test_every_raw_row_is_either_collected_or_quarantined(spark):
    raw_df = table(spark, "text string", [("1",), ("",), ("x",), (None,)])
    reasons = {"empty": "text = ''", "garbled": "not rlike(text, '^[0-9]+$')"}
    rule = CollectRule(columns={"n": "int(text)"}, quarantine=reasons)
    assert collect_sorted_tuples(collect_fact(raw_df, rule), "n") == [(None,), (1,)]
    assert collect_sorted_tuples(get_quarantined_rows(raw_df, rule)) == [
        ("", "empty", 0),
        ("x", "garbled", 0),
    ]


def test_rejects_column_name_collisions(spark):
    with pytest.raises(RecipeError, match="named n"):
        derive(table(spark, "n int"), {"N": "n + 1"})
    with pytest.raises(RecipeError, match="named run_id"):
        collect_fact(table(spark, "n int"), CollectRule({"run_id": "n"}))


def test_coarsen_defaults_to_max_of_each_column(spark):
    df = table(spark, "call_id int, id int, x int", [(1, 5, None), (1, 4, 2)])
    assert collect_sorted_tuples(coarsen(df, Coarsening(["call_id"]))) == [(1, 5, 2)]


def test_presence_flags_match_exactly_and_are_never_null(spark):
    df = table(
        spark,
        "k int, c string, n int",
        [(1, "it's", 3), (1, "A,B", 4), (2, None, None)],
    )
    flags = build_presence_flags("c", ["4-NOT SPECIFIED", "it's", "a,b"], "p_")
    flagged_df = coarsen(df, Coarsening(["k"], [*flags, *maxima("n")]))
    assert flagged_df.columns == ["k", "p_4_not_specified", "p_it_s", "p_a_b", "n"]
    assert collect_sorted_tuples(flagged_df) == [(1, 0, 1, 0, 4), (2, 0, 0, 0, None)]


def test_rejects_presence_flag_name_collisions(spark):
    with pytest.raises(RecipeError, match="p_a_b"):
        build_presence_flags("c", ["a-b", "A b"], "p_")


def test_custom_query_supports_braces_comments_and_ctes(spark):
    query = "with big as (select * from calls where n > 1) select '{x}', n from big -- edited"
    assert collect_sorted_tuples(
        select_from(table(spark, "n int", [(1,), (2,)]), "calls", query)
    ) == [("{x}", 2)]


@pytest.fixture
def wide(spark):
    rows = [("a", 1, 2, 1), ("b", 3, None, 2)]
    return {"wide": table(spark, "k string, x int, y int, run_id bigint", rows)}


UNPIVOT = [
    Branch("wide", {"k": "k", "metric": "'x'", "value": "s.x"}),
    Branch(
        "wide", ["k", "'y'", {"expression": "y", "alias": "k", "data_type": "int8"}]
    ),
]


def test_union_resolves_columns_by_position_and_reads_only_current_run(wide):
    union_df = collect_union(wide, UnionRule(UNPIVOT), run_id=1)
    assert union_df.dtypes[:3] == [
        ("k", "string"),
        ("metric", "string"),
        ("value", "bigint"),
    ]
    assert collect_sorted_tuples(union_df) == [("a", "x", 1, 1), ("a", "y", 2, 1)]
    assert (
        collect_sorted_tuples(collect_union(wide, UnionRule(UNPIVOT), run_id=3)) == []
    )


def test_union_filters_before_deduplication(wide):
    rule = UnionRule(
        UNPIVOT, ["value is not null"], Deduplication("k", "value desc"), scope="full"
    )
    assert collect_sorted_tuples(collect_union(wide, rule, run_id=3)) == [
        ("a", "y", 2, 3),
        ("b", "x", 3, 3),
    ]
