"""Tests that a scalable join strategy is inferred from SQL conditions without changing results."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import date_from_unix_date, expr, spark_partition_id

from factmill import Keyed
from factmill.operators.blend_join import JoinRule, _with_best_pairing, build_join_patch
from factmill.operators.pairing import AsOf, ByKey, InRange, JoinSide
from tests.support import table, collect_sorted_tuples

SCHEMA = "id int, k int, time int, day date, run_id bigint"
KEY = "s.k = t.k"
EARLIER = "t.time <= s.time"
NEAREST = ["t.time - s.time"]
GREATEST_GAP = "greatest(s.time - t.id, t.time - s.time)"
BEST_PER_TARGET = {"mapping": "all", "choice": "best"}

CASES = [
    (AsOf, [KEY, EARLIER], NEAREST, {}),
    (AsOf, ["(T.k = S.k AND s.time>=t.time)"], ["t.time", "nullif(t.id % 3, 0)"], {}),
    (AsOf, [KEY, EARLIER], ["-(s.time - t.time)", "s.id % 2"], BEST_PER_TARGET),
    (AsOf, [KEY, "s.day >= date(t.day)"], ["(date(t.day) - s.day)::int", "-t.id"], {}),
    (AsOf, [KEY, EARLIER], NEAREST, {"choice": "best", "carry": "winner"}),
    (InRange, [KEY, "s.time > t.time - 2", "t.time + 5 > s.time"], NEAREST, {}),
    (
        InRange,
        [KEY, "t.day between s.day and s.day + 3", "s.id <> t.id"],
        NEAREST,
        BEST_PER_TARGET,
    ),
    (ByKey, [KEY, "t.time < s.time"], NEAREST, {}),
    (ByKey, [KEY, EARLIER], ["s.time - t.time"], {}),
    (ByKey, [KEY, EARLIER], ["t.time", "s.id * t.id % 5"], {}),
    (ByKey, [KEY, EARLIER], NEAREST, {"payload": {"value": "s.time - t.time"}}),
    (ByKey, [KEY, "s.time not between t.time and t.time + 5"], NEAREST, {}),
    (ByKey, [KEY, f"{EARLIER} and s.time <= t.time + 2 or s.id = 3"], NEAREST, {}),
    (ByKey, [KEY, "s.time between t.time * 0.5 and t.time * 1.5"], NEAREST, {}),
]


def make_join_rule(conditions, preferences, options) -> JoinRule:
    defaults = {"payload": {"value": "s.id"}, "mapping": "best", "choice": "collapse"}
    defaults["aggregations"] = {"total": "sum(value)"}
    return JoinRule(
        conditions=conditions, preferences=preferences, **defaults | options
    )


@pytest.fixture(scope="module")
def sides(spark) -> list[Keyed]:
    rng = random.Random(6)

    def make_join_input() -> Keyed:
        key_times = zip(
            rng.choices([0, 0, 1, None], k=90), rng.choices([None, *range(25)], k=90)
        )
        df = table(
            spark,
            SCHEMA,
            [
                (n, *key_time, None, 1 + (n < 20))
                for n, key_time in enumerate(key_times)
            ],
        )
        return Keyed(df.withColumn("day", date_from_unix_date("time")), ["id"])

    return [make_join_input(), make_join_input()]


@pytest.mark.parametrize("pairing, conditions, preferences, options", CASES)
def test_inferred_join_strategy_matches_unoptimized_join(
    sides, pairing, conditions, preferences, options
):
    rule = make_join_rule(conditions, preferences, options)
    assert type(_with_best_pairing(rule, *sides).pairing) is pairing
    unoptimized_rule = replace(rule, conditions=[*map(expr, conditions)])
    assert (
        collect_sorted_tuples(build_join_patch(*sides, rule, 2))
        == collect_sorted_tuples(build_join_patch(*sides, unoptimized_rule, 2))
        != []
    )


@pytest.mark.parametrize(
    "preferences, contenders",
    [
        (["nullif(t.id % 3, 0)", "t.time - s.time"], 1),
        (
            [
                "case when s.time between t.time and t.id then 1 else 0 end",
                GREATEST_GAP,
            ],
            4,
        ),
        (["t.id % 2", GREATEST_GAP, "s.time between t.time and t.id"], 4),
        (["-abs(s.time - t.time)"], 0),
    ],
)
def test_infers_candidate_pruning_from_common_preferences(
    sides, preferences, contenders
):
    conditions = ["s.k % 2 = t.k", "s.time >= t.time - 4", "s.time <= t.id + 4"]
    rule = make_join_rule(conditions, preferences, {"scope": "full"})
    assert len(_with_best_pairing(rule, *sides).pairing.contenders) == contenders
    unoptimized_rule = replace(rule, conditions=[*map(expr, conditions)])
    assert (
        collect_sorted_tuples(build_join_patch(*sides, rule))
        == collect_sorted_tuples(build_join_patch(*sides, unoptimized_rule))
        != []
    )


def test_time_range_join_does_not_require_join_key(sides):
    range_condition = "s.time between t.time and t.time + 1"
    keyless_rule = make_join_rule([range_condition], NEAREST, {})
    constant_key_rule = replace(
        keyless_rule,
        conditions=[expr(f"s.id div 999 = t.id div 999 and {range_condition}")],
    )
    assert collect_sorted_tuples(
        build_join_patch(*sides, keyless_rule, 2)
    ) == collect_sorted_tuples(build_join_patch(*sides, constant_key_rule, 2))


@pytest.mark.parametrize(
    "further", ["s.id <> t.id", "s.time between t.time and t.time + 9"]
)
def test_hot_key_pairs_are_distributed_across_partitions(
    strained_spark, caplog, further
):
    df = strained_spark.range(1500).selectExpr(
        "id", "if(id < 500, 0, id) as k", "0 as time"
    )
    rule = make_join_rule([KEY, further], ["s.id"], {})
    pairing = _with_best_pairing(rule, Keyed(df, ["id"]), Keyed(df, ["id"])).pairing
    join_sides = (JoinSide(alias, df, ["id"]) for alias in "ts")
    pairs = pairing.pairs(*join_sides, expr(f"{KEY} and {further}"))
    partition_sizes = Counter(
        dict(collect_sorted_tuples(pairs.groupBy(spark_partition_id()).count()))
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3
    assert "250000 pairs on its busiest key" in caplog.text
