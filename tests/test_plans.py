"""Tests for the physical plan properties that determine whether operators scale."""

from __future__ import annotations

import re

import pytest

from factmill import configure
from factmill.jobs import attribution, context, dispositions, windows
from factmill.jobs.workspace import draft
from factmill.operators.blend_window import WindowColumn, WindowRule, blend_window
from factmill.operators.dedup import dedup_preferred
from factmill.operators.intervals import merge_intervals
from tests.support import get_physical_plan


def test_dedup_preferred_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 as k", "id")
    pre_shuffle_plan = get_physical_plan(dedup_preferred(df, "k", "id")).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    "job",
    [
        attribution.click_purchase_attribution,
        context.join_crm_as_of_call,
        windows.window_customer_call_sequence,
        windows.window_global_duration_rank,
    ],
)
def test_hot_keys_are_split_across_window_partitions(strained_spark, odd_dir, job):
    plan = get_physical_plan(job(strained_spark, odd_dir))
    window_nodes = re.findall(r"Window \[.*", plan)
    assert window_nodes and all("_slice" in node for node in window_nodes)


@pytest.mark.parametrize(
    "job",
    [
        attribution.join_nearest_campaign_launch,
        context.join_campaign_in_force,
        context.join_repeat_calls,
        dispositions.join_dispositions_nearest_call,
    ],
)
def test_temporal_joins_avoid_nested_loops_and_python_udfs(
    strained_spark, odd_dir, monkeypatch, job
):
    # Disable staging so that the result's plan includes the full lineage.
    monkeypatch.setattr("factmill.operators.blend_join.stage", lambda df: df)
    plan = get_physical_plan(job(strained_spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoop|Python|InArrow", plan)


@pytest.mark.parametrize(
    "column",
    [
        WindowColumn("a", function="rank"),
        WindowColumn("a", function="cume_dist"),
        WindowColumn("a", "o", "nth_value", 2),
    ],
)
def test_ranking_shuffles_full_rows_once(strained_spark, column):
    fact = strained_spark.range(5000).selectExpr(
        "id", "id % 7 as o", "string(id) as payload"
    )
    rule = WindowRule([column, WindowColumn("b", "o", "lag")], order_by="o")
    lines = get_physical_plan(blend_window(fact, rule, key=["id"])).splitlines()
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if "- Exchange " in line
    ]
    # All other shuffles contain only totals or the single slice with the n-th row.
    full_row_inputs = [
        line
        for line in shuffle_inputs
        if "Project [id#" in line and "_carry" not in line
    ]
    assert len(full_row_inputs) == 1 and "payload" in full_row_inputs[0]


def test_merge_intervals_shuffles_full_rows_once(strained_spark):
    df = strained_spark.range(5000).selectExpr(
        "id % 2 as k", "id as since", "id + 3 as until"
    )
    lines = get_physical_plan(merge_intervals(df, ["k"], "since", "until")).splitlines()
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if "- Exchange " in line
    ]
    assert (
        len(
            [
                line
                for line in shuffle_inputs
                if "Project [" in line and "since#" in line
            ]
        )
        == 1
    )


def test_calls_are_deduplicated_per_day_before_outcome_join(strained_spark, odd_dir):
    plan = get_physical_plan(
        attribution.join_first_outcome_per_call(strained_spark, odd_dir)
    )
    assert "partial_max_by" in plan.partition("Window")[2]


def test_plan_stays_small_with_many_shuffle_partitions(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    rule = WindowRule([WindowColumn("position", function="rank")], order_by="id desc")
    plan = get_physical_plan(blend_window(session.range(100_000), rule, key=["id"]))
    assert len(plan.splitlines()) < 80
