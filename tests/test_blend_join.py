"""Tests for matching source rows to targets: modes, tie-breaking, scopes and pairing strategies."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factmill import AmbiguousMatchError, Keyed, RecipeError
from factmill.operators.blend_join import JoinRule, blend_join, build_join_patch
from factmill.operators.crowds import RankingCriterion
from factmill.operators.pairing import AsOf, InRange
from tests.support import table, collect_sorted_tuples

TARGET_SCHEMA = "id string, k int, time int, run_id bigint"
SOURCE_SCHEMA = "id string, k int, time int, value int, run_id bigint"

NEAREST_EARLIER = JoinRule(
    payload=["s.value"],
    conditions=["s.k = t.k", "s.time >= t.time"],
    preferences=["t.time - s.time"],
    mapping="best",
    choice="collapse",
    aggregations={"value": "sum(value)"},
)
BACKWARD_AS_OF = AsOf("source", "t.time", "s.time", ["k"])


def make_targets(spark, *times):
    return table(
        spark,
        TARGET_SCHEMA,
        [(f"T{n}", 0, time, 1) for n, time in enumerate(times, start=1)],
    )


def make_sources(spark, *rows):
    """Create source rows from (time, value) or (time, value, run_id). run_id defaults to 1."""
    return table(
        spark, SOURCE_SCHEMA, [(f"S{n}", 0, *row, 1)[:5] for n, row in enumerate(rows)]
    )


def key_by_id(*dfs):
    return [Keyed(df, ["id"]) for df in dfs]


def run_blend_join(target_df, source_df, run_id=1, **overrides):
    return blend_join(
        *key_by_id(target_df, source_df), replace(NEAREST_EARLIER, **overrides), run_id
    )


def values(df) -> list:
    return [value for _, value in collect_sorted_tuples(df, "id", "value")]


@pytest.mark.parametrize(
    "mapping, choice, expected",
    [
        ("best", "collapse", [12, 4]),
        ("best", "collapse_any", [7, 3]),
        ("best", "best", [5, 1]),
        ("all", "collapse", [16, 4]),
        ("all", "collapse_any", [7, 3]),
        ("all", "best", [5, 1]),
    ],
)
def test_mapping_and_choice_modes_combine_sources(spark, mapping, choice, expected):
    source_df = make_sources(spark, (2, 5), (4, 7), (11, 1), (15, 3))
    result_df = run_blend_join(
        make_targets(spark, 0, 10), source_df, mapping=mapping, choice=choice
    )
    assert values(result_df) == expected


@pytest.mark.parametrize("mapping, expected", [("best", [None, 1]), ("all", [1, 1])])
def test_single_source_is_copied(spark, mapping, expected):
    source_df = make_sources(spark, (11, 1))
    result_df = run_blend_join(
        make_targets(spark, 0, 10), source_df, mapping=mapping, choice="single"
    )
    assert values(result_df) == expected


@pytest.mark.parametrize(
    "mapping, conflicts", [("best", [("T1", 2)]), ("all", [("T1", 3)])]
)
def test_single_choice_raises_on_multiple_matches(spark, mapping, conflicts):
    source_df = make_sources(spark, (2, 5), (4, 7), (11, 1))
    with pytest.raises(AmbiguousMatchError) as exc_info:
        run_blend_join(
            make_targets(spark, 0, 10), source_df, mapping=mapping, choice="single"
        )
    assert collect_sorted_tuples(exc_info.value.conflicts) == conflicts


def test_ties_break_by_greatest_key_and_null_scores_rank_first(spark):
    target_df = make_targets(spark, 3, 5, 5).repartition(3)
    source_df = make_sources(spark, (9, 1))
    assert values(run_blend_join(target_df, source_df)) == [None, None, 1]
    assert values(
        run_blend_join(target_df, source_df, preferences=["nullif(t.time, 3)"])
    ) == [1, None, None]


@pytest.mark.parametrize("carry, lag", [("maxima", 11), ("winner", 1)])
def test_carry_mode_selects_max_or_best_match_payload(spark, carry, lag):
    target_df = make_targets(spark, 0, 10)
    source_df = make_sources(spark, (11, 0))
    result_df = run_blend_join(
        target_df, source_df, payload={"value": "s.time - t.time"}, carry=carry
    )
    assert values(result_df) == [None, lag]


def test_as_of_join_rejects_target_dependent_maxima(spark):
    input_dfs = make_targets(spark, 0, 10), make_sources(spark, (11, 0))
    overrides = {
        "payload": {"value": "s.time - t.time"},
        "conditions": [],
        "preferences": [],
    }
    with pytest.raises(RecipeError, match='carry="winner"'):
        run_blend_join(*input_dfs, pairing=BACKWARD_AS_OF, **overrides)
    assert values(
        run_blend_join(*input_dfs, pairing=BACKWARD_AS_OF, carry="winner", **overrides)
    ) == [None, 1]


def test_only_changes_skips_unchanged_targets(spark):
    first_run_df = run_blend_join(
        make_targets(spark, 1, 5), make_sources(spark, (2, 10))
    )
    second_run_df = run_blend_join(
        first_run_df, make_sources(spark, (2, 10), (6, 7, 2)), 2, only_changes=True
    )
    assert collect_sorted_tuples(second_run_df, "id", "value", "run_id") == [
        ("T1", 10, 1),
        ("T2", 7, 2),
    ]


@pytest.mark.parametrize(
    "scope, expected",
    [
        ("delta", [("T1", 110, 2), ("T2", 100, 1)]),
        ("full", [("T1", 10, 2), ("T2", 100, 2)]),
    ],
)
def test_backfill_double_counts_unless_scope_is_full(spark, scope, expected):
    first_run_df = run_blend_join(
        make_targets(spark, 1, 5), make_sources(spark, (6, 100))
    )
    second_run_df = run_blend_join(
        first_run_df, make_sources(spark, (6, 100), (2, 10, 2)), 2, scope=scope
    )
    assert collect_sorted_tuples(second_run_df, "id", "value", "run_id") == expected


@pytest.mark.parametrize("scope, expected", [("delta", [None]), ("full", [100])])
def test_late_arriving_target_matches_old_sources_only_in_full_scope(
    spark, scope, expected
):
    result_df = run_blend_join(
        make_targets(spark, 1), make_sources(spark, (6, 100)), run_id=2, scope=scope
    )
    assert values(result_df) == expected


def test_matched_null_overwrites_value_and_preserves_column_type(spark):
    target_df = make_targets(spark, 0, 10).selectExpr("*", "smallint(5) as value")
    result_df = run_blend_join(target_df, make_sources(spark, (11, None)))
    assert result_df.dtypes == target_df.dtypes
    assert values(result_df) == [5, None]


def test_self_join_adds_columns_with_normalised_types(spark):
    df = make_targets(spark, 0, 10)
    rule = JoinRule(
        {"later": "s.id", "far": "s.time > 5"}, ["s.k = t.k", "s.time > t.time"]
    )
    result_df = blend_join(*key_by_id(df, df), rule, run_id=1)
    assert result_df.dtypes[-1] == ("far", "int")
    assert collect_sorted_tuples(result_df, "id", "later", "far") == [
        ("T1", "T2", 1),
        ("T2", None, None),
    ]


@pytest.mark.parametrize(
    "changes, complaint",
    [
        ({"mapping": "bset"}, "unknown source-to-target mapping"),
        ({"choice": "first"}, "unknown choice"),
        ({"preferences": []}, "needs at least one preference"),
        ({"aggregations": {}}, "needs at least one aggregation"),
        ({"aggregations": {"id": "max(value)"}}, "may not overwrite id"),
        ({"target_grain": ["k", "time"]}, "merges targets"),
        ({"conditions": ["s.time >= t.time"], "mapping": "all"}, "every pair"),
        ({"conditions": ["s.k = t.k or s.time = t.time"]}, "every pair"),
        ({"conditions": [], "pairing": BACKWARD_AS_OF}, "would decide nothing"),
        ({"conditions": []}, "every pair"),
        (
            {
                "pairing": InRange(
                    "source", "s.time", "0", "9", 8, (), [RankingCriterion()]
                )
            },
            "contenders",
        ),
    ],
)
def test_rejects_invalid_rules(spark, changes, complaint):
    with pytest.raises(RecipeError, match=complaint):
        run_blend_join(
            make_targets(spark, 0, 10), make_sources(spark, (2, 5), (4, 7)), **changes
        )


def make_unoptimized_rule(*conditions: str, **overrides) -> JoinRule:
    """Build a baseline rule whose conditions Spark evaluates on every candidate pair.

    Appending a SQL comment prevents a condition from being analysed for optimization.
    """
    opaque_conditions = [
        f"{condition} /* as it is */" for condition in ("s.k = t.k", *conditions)
    ]
    return replace(NEAREST_EARLIER, conditions=opaque_conditions, **overrides)


def make_pairing_rule(pairing, **overrides) -> JoinRule:
    overrides["conditions"] = ["s.k = t.k"]
    if isinstance(pairing, AsOf):
        overrides |= {"conditions": [], "preferences": []}
    return replace(NEAREST_EARLIER, pairing=pairing, **overrides)


RANGE_PAIRING = InRange("source", "s.time", "t.time", "t.time + 6", cell=4)
RANGE_CONDITION = "s.time between t.time and t.time + 6"
BEST_PER_TARGET = {
    "mapping": "all",
    "choice": "best",
    "preferences": ["-abs(s.time - t.time)"],
}
EQUIVALENT_RULES = {
    "range": (make_unoptimized_rule(RANGE_CONDITION), make_pairing_rule(RANGE_PAIRING)),
    "range of the source": (
        make_unoptimized_rule(RANGE_CONDITION),
        make_pairing_rule(InRange("target", "t.time", "s.time - 6", "s.time", cell=5)),
    ),
    "grain": (
        make_unoptimized_rule(RANGE_CONDITION, mapping="all"),
        make_pairing_rule(RANGE_PAIRING, mapping="all", target_grain=["k", "time"]),
    ),
    "source looks back": (
        make_unoptimized_rule("s.time >= t.time"),
        make_pairing_rule(BACKWARD_AS_OF),
    ),
    "source looks back a little": (
        make_unoptimized_rule(RANGE_CONDITION),
        make_pairing_rule(AsOf("source", "t.time", "s.time", ["k"], within=6)),
    ),
    "target looks back": (
        make_unoptimized_rule("s.time <= t.time", **BEST_PER_TARGET),
        make_pairing_rule(AsOf("target", "t.time", "s.time", ["k"]), **BEST_PER_TARGET),
    ),
    "target looks both ways": (
        make_unoptimized_rule("abs(s.time - t.time) <= 5", **BEST_PER_TARGET),
        make_pairing_rule(
            AsOf("target", "time", "time", ["k"], None, "nearest", 5), **BEST_PER_TARGET
        ),
    ),
}


@pytest.mark.parametrize("case", EQUIVALENT_RULES)
def test_pairings_match_unoptimized_join_in_incremental_run(strained_spark, case):
    rng = random.Random(3)

    def sample_key_and_time() -> tuple:
        return rng.choice([0, 0, 0, 1, 2, None]), rng.choice([None, *range(60)])

    target_df = table(
        strained_spark,
        TARGET_SCHEMA,
        [(f"T{n}", *sample_key_and_time(), 1) for n in range(120)],
    )
    rows = [(f"S{n}", *sample_key_and_time(), n, 2 if n < 8 else 1) for n in range(100)]
    source_df = table(strained_spark, SOURCE_SCHEMA, rows)
    baseline_rule, pairing_rule = EQUIVALENT_RULES[case]
    expected = collect_sorted_tuples(
        build_join_patch(*key_by_id(target_df, source_df), baseline_rule, run_id=2)
    )
    assert 0 < len(expected) < 100
    assert (
        collect_sorted_tuples(
            build_join_patch(*key_by_id(target_df, source_df), pairing_rule, run_id=2)
        )
        == expected
    )


TIMES = st.one_of(st.none(), st.integers(-3, 3))


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.lists(TIMES, max_size=6),
    st.lists(st.tuples(TIMES, st.integers(1, 99)), max_size=6),
)
def test_full_scope_preserves_targets_and_attributes_each_amount_once(
    spark, times, amounts
):
    rule = make_pairing_rule(AsOf("source", "t.time", "s.time", ["k"]), scope="full")
    target_df = make_targets(spark, *times)
    actual = collect_sorted_tuples(
        blend_join(*key_by_id(target_df, make_sources(spark, *amounts)), rule, run_id=1)
    )
    assert [row[:-1] for row in actual] == collect_sorted_tuples(target_df)
    earliest = min((time for time in times if time is not None), default=99)
    expected_total = sum(
        amount for time, amount in amounts if time is not None and time >= earliest
    )
    assert sum(row[-1] or 0 for row in actual) == expected_total
