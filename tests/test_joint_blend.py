"""Tests that co-partitioned blends share one shuffle and match blends applied sequentially."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

import pytest

from factmill import configure
from factmill.model import Keyed
from factmill.operators.blend_join import JoinRule, blend_join
from factmill.operators.joint_blend import Blend, blend_jointly, build_joined_patches
from factmill.operators.pairing import AsOf, InRange
from factmill.sources.scratch import persist_copartitioned, staging_scope
from tests.support import instant, get_shuffle_keys, table, collect_sorted_tuples

ATTRIBUTION_RULE = JoinRule(
    {"v": "s.v"},
    mapping="best",
    choice="collapse",
    aggregations={"total": "sum(v)", "n": "count(*)"},
    pairing=AsOf("source", "t.at", "s.at", on=["k"]),
)
STATE_RULE = JoinRule(
    {"state": "s.v"}, pairing=AsOf("target", "t.at", "s.at", on=["k"])
)
PROXIMITY_RULE = JoinRule(
    {"near": "s.v"},
    preferences=["t.at"],
    mapping="best",
    choice="best",
    pairing=InRange("source", "s.at", "t.at", "t.at + interval 3 days", on=["k"]),
)


def events(spark, seed: int) -> Keyed:
    """Generate events with a hot key, null keys and ties. Mid-month rows belong to run 2."""
    rng = random.Random(seed)
    start = instant("2020-01-01")
    keys = ["hot"] * 8 + [None, *"abcdefghijklmnop"]
    days = [rng.randrange(30) for _ in range(200)]
    rows = [
        (
            n,
            rng.choice(keys),
            start + dt.timedelta(day),
            rng.randrange(9),
            1 + (9 < day < 20),
        )
        for n, day in enumerate(days)
    ]
    return Keyed(
        table(spark, "id int, k string, at timestamp, v int, run_id long", rows), ["id"]
    )


@pytest.mark.parametrize(
    "rules",
    [[PROXIMITY_RULE, ATTRIBUTION_RULE], [replace(STATE_RULE, scope="full")]],
    ids=["delta", "full"],
)
def test_joint_blend_matches_sequential_blends_on_skewed_data(
    spark, strained_spark, rules
):
    expected = events(spark, 1)
    for rule in rules:
        expected = Keyed(blend_join(expected, events(spark, 2), rule, 2), ["id"])
    with staging_scope():
        blends = [Blend(events(strained_spark, 2), rule) for rule in rules]
        blended = blend_jointly(events(strained_spark, 1), blends, 2)
        assert blended.dtypes == expected.rows.dtypes
        assert collect_sorted_tuples(blended) == collect_sorted_tuples(expected.rows)


def test_joint_blend_shuffles_only_by_common_join_key(shuffling_spark):
    with staging_scope():
        source = events(shuffling_spark, 2)
        blends = [
            Blend(source, replace(rule, scope="full"))
            for rule in (PROXIMITY_RULE, ATTRIBUTION_RULE, STATE_RULE)
        ]
        assert get_shuffle_keys(
            blend_jointly(events(shuffling_spark, 1), blends, 2)
        ) == {"k"}


def test_blend_reads_values_updated_by_previous_blend(shuffling_spark):
    payloads = [{"v": "s.v"}, {"gap": "t.v - s.v"}]
    with staging_scope():
        source = events(shuffling_spark, 2)
        blends = [
            Blend(source, replace(STATE_RULE, payload=p, scope="full"))
            for p in payloads
        ]
        blended = blend_jointly(events(shuffling_spark, 1), blends, 2)
        assert set(collect_sorted_tuples(blended, "gap")) == {(0,), (None,)}


def test_staging_scope_unpersists_and_restores_config_on_failure(shuffling_spark):
    with pytest.raises(InterruptedError), staging_scope():
        (persisted,) = persist_copartitioned([shuffling_spark.range(9)], ["id"])
        assert persisted.storageLevel.useMemory
        raise InterruptedError
    assert not persisted.storageLevel.useMemory
    assert (
        shuffling_spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition")
        == "true"
    )


def test_frequent_key_below_hot_key_threshold_adds_no_shuffle(shuffling_spark):
    columns = "id", "string(if(id < 4000, 0, id)) as k", "timestamp(id) as at", "1 as v"
    fact = Keyed(
        shuffling_spark.range(4800).selectExpr(*columns, "1L as run_id"), ["id"]
    )
    with staging_scope():
        blended = blend_jointly(fact, [Blend(fact, ATTRIBUTION_RULE)], 1)
        assert get_shuffle_keys(blended) == {"k"}
        assert collect_sorted_tuples(blended, "id", "total") == [
            (n, 1) for n in range(4800)
        ]


def test_persisted_rows_are_not_reshuffled_when_shuffle_partitions_increase(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact = Keyed(events(session, 1).written_by(1), ["id"])
    with staging_scope():
        patches = build_joined_patches(
            fact, [Blend(fact, STATE_RULE), Blend(fact, ATTRIBUTION_RULE)], 1
        )
        next(patches)
        session.conf.set("spark.sql.shuffle.partitions", "11")
        assert get_shuffle_keys(next(patches).after) == {"k"}
