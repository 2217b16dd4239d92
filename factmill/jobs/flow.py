"""The daily call-centre flow and its stages, from raw tables to stored, enriched facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from factmill.jobs.workspace import (
    AGENT_TRACK_RECORD,
    CUSTOMER_MONTHS,
    DAILY_FLOW,
    YEAR_2020,
    create_runner,
    get_raw_tables,
    recipe,
    recipes,
)
from factmill.model import ROW_ID, RUN_ID, Run
from factmill.operators.checks import count_non_nulls
from factmill.plans.reading import read_recipe_folder
from factmill.plans.runner import Runner
from factmill.sources.raw import RawTables
from factmill.sources.scratch import new_scratch_path
from factmill.sources.store import FactStore


def run_call_centre(
    spark: SparkSession, raw: RawTables, namespace: str, run: Run
) -> DataFrame:
    """Load the four base facts into ``namespace``, then enrich and return the calls."""
    runner = Runner(spark, namespace, raw)
    collect_recipes = recipes(
        "collect_calls", "collect_outcomes", "collect_crm", "collect_dispositions"
    )
    blend_recipes = recipes(
        "blend_neighbour_calls", "blend_dispositions", "blend_outcomes"
    )
    runner.run_all(collect_recipes + blend_recipes, run, fuse=True)
    return runner.store.read("calls")


def call_centre_flow(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Build calls with their neighbours, dispositions and attributed spend in a new namespace."""
    namespace = new_scratch_path(spark, "facts")
    return run_call_centre(spark, get_raw_tables(spark, data_dir), namespace, run)


def blend_agent_neighbour_calls(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Add the agent's next and previous call start times to each stored call, in a separate run."""
    runner = create_runner(spark, data_dir)
    blend = recipe("blend_neighbour_calls")
    runner.run_all(recipes("collect_calls"), run)
    calls = runner.run(blend, Run(run.id + 1))
    return calls.select(
        "call_id", "agent_id", "time_call_start", *blend.rule.outputs, RUN_ID
    )


def blend_dispositions_to_calls(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Enrich each stored call with the disposition codes entered during or around it."""
    runner = create_runner(spark, data_dir)
    blend = recipe("blend_dispositions")
    runner.run_all(recipes("collect_calls", "collect_dispositions"), run)
    return runner.run(blend, run).select("call_id", *blend.rule.outputs, RUN_ID)


def blend_outcomes_to_calls(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Attribute to each stored call the subsequent spend before the customer's next call date."""
    runner = create_runner(spark, data_dir)
    runner.run_all(recipes("collect_calls", "collect_outcomes"), run)
    return runner.run(recipe("blend_outcomes"), run).select(
        "call_id", "customer_id", "time_call_start", "sum_outcome_amount", RUN_ID
    )


def rollup_agent_calls(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Store daily call counts per agent, in total and by disposition code."""
    runner = create_runner(spark, data_dir)
    steps = recipes("collect_calls", "collect_dispositions", "blend_dispositions")
    runner.run_all(steps, run)
    return runner.run(recipe("rollup_agent_calls"), run)


def run_recipe_folder(
    spark: SparkSession,
    data_dir: str,
    folder: str = DAILY_FLOW,
    namespace: str | None = None,
    run: Run = YEAR_2020,
) -> DataFrame:
    """Apply a folder of recipes as one run and return a column completeness report."""
    runner = create_runner(spark, data_dir, namespace)
    runner.run_folder(folder, run)
    return build_completeness_report(runner.store)


def flow_agent_track_record(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Add agent history to date to each stored call: calls, spend, recent codes and idle time."""
    runner = create_runner(spark, data_dir)
    runner.run_all(read_recipe_folder(spark, AGENT_TRACK_RECORD), run)
    base_columns = ["call_id", "agent_id", "flg_k_disp_made", "sum_outcome_amount"]
    return runner.store.read("calls").select(
        *base_columns, *recipe("blend_agent_history").rule.outputs
    )


def flow_customer_months(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Store calls, spend, snapshot, products and history to date per customer and active month."""
    runner = create_runner(spark, data_dir)
    runner.run_all(read_recipe_folder(spark, CUSTOMER_MONTHS), run, fuse=True)
    return runner.store.read("customer_months").drop(RUN_ID)


def build_completeness_report(store: FactStore) -> DataFrame:
    """Return the row count and non-null count for each column of every stored fact."""
    reports = (
        count_non_nulls(store.read(fact_id).drop(ROW_ID)).select(
            lit(fact_id).alias("fact_id"), "*"
        )
        for fact_id in store.fact_ids()
    )
    return reduce(DataFrame.union, reports)
