"""Jobs that retract refunded spend and propagate the change to call credits and daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factmill.jobs.workspace import (
    YEAR_2020,
    create_runner,
    build_outcome_amounts_recipe,
    recipe,
    recipes,
)
from factmill.model import Keyed, Run
from factmill.operators.as_of_join import as_of_join
from factmill.operators.blend_join import blend_join
from factmill.operators.changes import Update, Upsert, filter_changed_rows, without_keys
from factmill.operators.lookup_join import lookup_join
from factmill.operators.rollup import get_distinct_groups, recompute_groups
from factmill.plans.runner import Runner
from factmill.sources.scratch import stage, stage_all, staging_scope

_CREDIT_COLUMN = "sum_outcome_amount"


def flow_withdrawn_outcomes(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Return each call's credit before and after refunds, with its agent's final daily total."""
    runner = create_runner(spark, data_dir)
    credit_calls(runner, run)
    withdraw_refunds(runner, Run(run.id + 1))
    calls = runner.store.read("calls").selectExpr(
        "*", "date(time_call_start) as date_call"
    )
    totals = runner.store.read("agent_amounts").select(
        "agent_id", "date_call", "agent_day_amount"
    )
    return lookup_join(
        calls, totals, ["agent_id", "date_call"], spread_by=["call_id"]
    ).select("call_id", "agent_id", "amount_before", _CREDIT_COLUMN, "agent_day_amount")


def credit_calls(runner: Runner, run: Run) -> None:
    """Store the outcomes, their individual amounts, the credited calls and the daily totals."""
    credit_aggregations = dict.fromkeys(
        ["amount_before", _CREDIT_COLUMN], "sum(amount)"
    )
    steps = [
        build_outcome_amounts_recipe(),
        *recipes("collect_calls", "rollup_outcome_amounts"),
        recipe("blend_outcomes", target_collapse_aggregations=credit_aggregations),
        recipe("rollup_agent_amounts"),
    ]
    runner.run_all(steps, run)


def withdraw_refunds(runner: Runner, run: Run) -> None:
    """Retract each refunded amount from the customer's latest prior day with that amount.

    Refunds are matched against the originally stored amounts, which are immutable. This makes the
    run idempotent: rerunning it or restarting after an interruption never applies a refund twice.
    """
    store = runner.store
    rollup = recipe("rollup_outcome_amounts")
    refunds = runner.run(recipe("collect_refunds"), run)
    with staging_scope():
        amounts = stage(_filter_by_customers(store.read("outcome_amounts"), refunds))
        refunded_amounts = stage(_match_refunded_amounts(amounts, refunds))
        affected_days = stage(get_distinct_groups(refunded_amounts, rollup.rule))
        remaining = Keyed.of(
            without_keys(amounts, refunded_amounts, refunded_amounts.columns)
        )
        corrected_totals = recompute_groups(
            remaining, rollup.rule, affected_days, run.id
        )
        store.commit(
            Upsert(rollup.target, corrected_totals, run.id, retracted=affected_days)
        )
        _recompute_credits(runner, affected_days, run)
    runner.run_all(recipes("rollup_agent_amounts"), run)


def _match_refunded_amounts(amounts: DataFrame, refunds: DataFrame) -> DataFrame:
    join_keys = ["customer_id", "amount"]
    matches = as_of_join(
        refunds,
        amounts,
        on=join_keys,
        left_time="date_refund",
        right_time="date_outcome",
        left_key=[*join_keys, "date_refund"],
    )
    return matches.select(*join_keys, "match.date_outcome").dropna().distinct()


def _recompute_credits(runner: Runner, customers: DataFrame, run: Run) -> None:
    """Recompute call credits for the given customers and update only the rows that changed."""
    calls = runner.store.fact("calls")
    outcomes = runner.store.fact("outcomes")
    projected_calls = calls.rows.select(
        *calls.key, "customer_id", "time_call_start", _CREDIT_COLUMN
    )
    affected_calls, spend = stage_all(
        *(
            _filter_by_customers(rows, customers)
            for rows in (projected_calls, outcomes.rows)
        )
    )
    rule = recipe("blend_outcomes", scope="full").rule
    credited = blend_join(
        Keyed(affected_calls, calls.key), Keyed(spend, outcomes.key), rule, run.id
    )
    updates = filter_changed_rows(
        credited.select(*calls.key, _CREDIT_COLUMN), affected_calls, calls.key
    )
    runner.store.commit(Update(calls.spec, updates, run.id))


def _filter_by_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    customer_ids = stage(customers.select("customer_id").distinct())
    return lookup_join(rows, customer_ids, ["customer_id"], "left_semi")
