"""Jobs that incrementally update blends, unions and rollups as their source facts change."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date, trunc

from factmill.jobs.workspace import (
    DAILY_FLOW,
    MID_YEAR,
    YEAR_2020,
    draft,
    run_for_months,
    create_runner,
    recipe,
    load_recipe_document,
    recipes,
)
from factmill.model import RUN_ID, Run
from factmill.operators.blend_join import find_affected_targets
from factmill.operators.changes import Upsert, with_keys, without_keys
from factmill.operators.lookup_join import lookup_join
from factmill.operators.stamps import stamp
from factmill.plans.reading import read_recipe_folder
from factmill.plans.recipes import fuse_blends
from factmill.plans.runner import Runner
from factmill.session import run_concurrently
from factmill.sources.metering import MeteredStore, IOMetrics
from factmill.sources.raw import RawTables, as_loaded_before
from factmill.sources.scratch import holding_scope, stage

log = logging.getLogger(__name__)

# How long a scheduled run waits for late-arriving data after the end of its date range.
GRACE_PERIOD = dt.timedelta(days=2)


def flow_quarterly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily flow once per quarter on the data loaded by then, and return the calls."""
    runner = create_runner(spark, data_dir)
    steps = fuse_blends(read_recipe_folder(spark, DAILY_FLOW))
    for quarter in range(1, 5):
        run = run_for_months(3 * quarter - 2, 3 * quarter, run_id=quarter)
        runner.reading(as_loaded_before(runner.raw, run.end + GRACE_PERIOD)).run_all(
            steps, run
        )
    calls = runner.store.read("calls")
    return calls.select(*_move_joined_columns_last(calls.columns))


def flow_daily_increment(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020, period: str = "day"
) -> DataFrame:
    """Load a year plus a one-day increment, and return each call with its agent's daily call count.

    New spend updates a few calls of any age, and each update rewrites a whole ``period`` partition,
    so the calls and their rollup are partitioned by day. Partitioning calls by day requires a
    shuffle, which is deferred to the blends because they rewrite every call anyway.
    """
    runner = create_runner(spark, data_dir)
    *collect_recipes, fused_blends, rollup = fuse_blends(
        read_recipe_folder(spark, DAILY_FLOW)
    )
    rollup = replace(rollup, target=replace(rollup.target, period=period))
    runner.run_all(
        [*collect_recipes, replace(fused_blends, period=period), rollup], run
    )
    run_daily_increment(spark, runner.raw, runner.store.namespace, run.id + 1, run.end)
    calls = runner.store.read("calls").drop(RUN_ID)
    daily_counts = runner.store.read("agent_calls").selectExpr(
        "agent_id", "date_call", "cnt_calls as cnt_agent_day_calls"
    )
    calls_with_date = calls.withColumn("date_call", to_date("time_call_start"))
    joined = lookup_join(
        calls_with_date,
        daily_counts,
        ["agent_id", "date_call"],
        "left",
        spread_by=["call_id"],
    )
    return joined.select(
        *_move_joined_columns_last(calls.columns), "cnt_agent_day_calls"
    )


def run_daily_increment(
    spark: SparkSession, raw: RawTables, namespace: str, run_id: int, day: dt.date
) -> list[IOMetrics]:
    """Apply one day's increment to the daily flow's stored facts and return the I/O metrics.

    Runs the full flow's recipes in incremental mode: blends write only calls whose values change,
    so the rollup recomputes only those calls' dates and any dates a call has moved from.
    """
    steps = [
        *recipes(
            "collect_calls", "collect_crm", "collect_dispositions", "collect_outcomes"
        ),
        recipe("blend_dispositions", only_changes=True),
        recipe("blend_outcomes", only_changes=True),
        recipe("blend_neighbour_calls", scope="delta"),
        recipe("rollup_agent_calls", retract=True),
    ]
    store = MeteredStore(spark, namespace)
    Runner(spark, store, raw).run_all(
        steps, Run(run_id, day, day + dt.timedelta(days=1))
    )
    report = store.traffic(run_id)
    for metrics in report:
        log.info("run %d: %s", run_id, metrics)
    return report


def _move_joined_columns_last(columns: list[str]) -> list[str]:
    joined_columns = (
        recipe("blend_dispositions").rule.outputs
        + recipe("blend_outcomes").rule.outputs
    )
    return [name for name in columns if name not in joined_columns] + joined_columns


def union_current_run_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union spend and customer value in runs 1 and 3 only, so the result omits run 2's rows."""
    runner = create_runner(spark, data_dir)
    collect_recipes = recipes("collect_outcomes", "collect_crm")
    union = recipe("union_customer_measures")
    runner.run_all([*collect_recipes, union], run_for_months(1, 4, run_id=1))
    runner.run_all(collect_recipes, run_for_months(5, 8, run_id=2))
    runner.run_all([*collect_recipes, union], run_for_months(8, 12, run_id=3))
    return runner.store.read(union.target_id)


def window_changed_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load December and update each agent's neighbouring calls without rewriting the whole year.

    The values match a full recompute, even when an updated call moves to another agent. Only new
    calls and existing calls whose neighbours change are stamped with the second run's id.
    """
    runner = create_runner(spark, data_dir)
    blend = recipe("blend_neighbour_calls", scope="delta")
    runner.run_all(
        recipes("collect_calls", "blend_neighbour_calls"),
        run_for_months(1, 11, run_id=1),
    )
    runner.run_all([recipe("collect_calls"), blend], run_for_months(12, 12, run_id=2))
    calls = runner.store.fact("calls")
    return calls.rows.select(*calls.key, "agent_id", *blend.rule.outputs, RUN_ID)


def join_affected_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls that the outcome blend must recompute after June's outcomes are reloaded."""
    runner = create_runner(spark, data_dir)
    runner.run_all(recipes("collect_calls", "collect_outcomes"), YEAR_2020)
    runner.run_all(recipes("collect_outcomes"), run_for_months(6, 6, run_id=2))
    calls = runner.store.fact("calls")
    outcomes = runner.store.fact("outcomes")
    affected = find_affected_targets(
        calls, outcomes, recipe("blend_outcomes").rule, run_id=2
    )
    return affected.select("call_id", "customer_id", "time_call_start")


def join_backfill_delta_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributed spend per call after an incremental backfill of January-June outcomes."""
    calls = _backfill_credits(spark, data_dir).store.read("calls")
    return calls.select("call_id", "sum_outcome_amount", RUN_ID)


def reconcile_incremental_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile backfilled spend attribution against a full refresh, by month."""
    runner = _backfill_credits(spark, data_dir)
    full_refresh_recipe = load_recipe_document(
        "blend_outcomes",
        scope="full",
        target_collapse_aggregations={"due": "sum(amount)"},
    )
    with holding_scope():
        refreshed = runner.run(full_refresh_recipe, dry_run=True)
        by_month = refreshed.groupBy(
            trunc("time_call_start", "month").alias("date_month")
        )
        totals = by_month.agg(
            expr(
                "count_if(sum_outcome_amount is distinct from due) as cnt_calls_adrift"
            ),
            expr("zeroifnull(sum(sum_outcome_amount)) as amount_stored"),
            expr("zeroifnull(sum(due)) as amount_due"),
        )
        return stage(totals)


def _backfill_credits(spark: SparkSession, data_dir: str) -> Runner:
    runner = create_runner(spark, data_dir)
    outcome_recipes = recipes("collect_outcomes", "blend_outcomes")
    runner.run_all(recipes("collect_calls"), YEAR_2020)
    runner.run_all(outcome_recipes, run_for_months(7, 12, run_id=1))
    runner.run_all(outcome_recipes, run_for_months(1, 6, run_id=2))
    return runner


def join_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attributed spend before and after loading later calls and running a full refresh."""
    runner = create_runner(spark, data_dir)
    earlier_calls, later_calls = _split_calls_at_date(spark, data_dir, MID_YEAR)
    _upsert_calls(runner, earlier_calls, run_id=1)
    runner.run_all(recipes("collect_outcomes", "blend_outcomes"), YEAR_2020)
    before = runner.store.read("calls").selectExpr(
        "call_id", "sum_outcome_amount as amount_before"
    )

    _upsert_calls(runner, later_calls, run_id=2)
    after = runner.run(load_recipe_document("blend_outcomes", scope="full"), Run(2))
    comparison = after.join(before.dropna(), "call_id", "left")
    return comparison.select("call_id", "amount_before", "sum_outcome_amount", RUN_ID)


def rollup_changed_groups(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2020, 11, 15)
) -> DataFrame:
    """Maintain exact monthly distinct customers and medians per agent as late calls arrive."""
    runner = create_runner(spark, data_dir)
    rollup = recipe("rollup_agent_reach")
    (calls,) = draft(spark, data_dir, YEAR_2020, "collect_calls").staged("calls")
    loaded_ids = (
        as_loaded_before(runner.raw, cutoff)("calltable").select("call_id").distinct()
    )
    for run_id, key_filter in enumerate((with_keys, without_keys), start=1):
        _upsert_calls(runner, key_filter(calls, loaded_ids, ["call_id"]), run_id)
        runner.run_all([rollup], Run(run_id))
    return runner.store.read(rollup.target_id)


def rollup_retract_failed_groups(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2020, 8, 15)
) -> DataFrame:
    """Roll up one-time callers per quarter over two loads, keeping or retracting repeat callers."""
    runner = create_runner(spark, data_dir)
    rollups = []
    for policy in ("keep", "retract"):
        rollups.append(
            load_recipe_document("rollup_one_time_callers", retract=policy == "retract")
        )
        rollups[-1]["target_fact"]["id"] = policy
    for run_id, batch in enumerate(
        _split_calls_at_date(spark, data_dir, cutoff), start=1
    ):
        _upsert_calls(runner, batch, run_id)
        keep_result, retract_result = run_concurrently(
            spark, partial(runner.run, run=Run(run_id)), rollups
        )
    return keep_result.selectExpr("'keep' as policy", "*").union(
        retract_result.selectExpr("'retract'", "*")
    )


def _split_calls_at_date(
    spark: SparkSession, data_dir: str, cutoff: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Split the year's calls into those starting before ``cutoff`` and those on or after it."""
    (calls,) = draft(spark, data_dir, YEAR_2020, "collect_calls").staged("calls")
    is_before_cutoff = col("time_call_start") < lit(cutoff)
    return calls.filter(is_before_cutoff), calls.filter(~is_before_cutoff)


def _upsert_calls(runner: Runner, calls: DataFrame, run_id: int) -> None:
    """Upsert already collected calls, stamping them with ``run_id``."""
    runner.store.commit(
        Upsert(recipe("collect_calls").target, stamp(calls, run_id), run_id)
    )
