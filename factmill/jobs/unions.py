"""Jobs that combine several facts into one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factmill.jobs.dialer import build_dialer_recipe, with_dialer_export
from factmill.jobs.rollups import agent_days
from factmill.jobs.workspace import (
    YEAR_2020,
    create_runner,
    get_raw_tables,
    recipe,
    recipes,
    compute_fact,
)
from factmill.model import RUN_ID, Run
from factmill.plans.draft import Draft


def union_customer_timeline(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Store one timeline of every known customer's calls, dispositions and outcomes."""
    runner = create_runner(spark, data_dir)
    runner.run_all(
        recipes("collect_calls", "collect_dispositions", "collect_outcomes"), run
    )
    return runner.run(recipe("union_customer_timeline"), run)


def union_unpivot_agent_metrics(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Unpivot the daily agent summary to long format, with one row per non-null metric."""
    facts = agent_days(spark, data_dir, run).apply(recipe("union_agent_metrics"))
    return facts.read("agent_metrics").drop(RUN_ID)


def union_customer_day_max(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Combine calls, outcomes and CRM snapshots into one row per customer and day."""
    steps = ["collect_calls", "collect_outcomes", "collect_crm", "union_customer_days"]
    return compute_fact(spark, data_dir, run, *steps)


def union_calls_preferred(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Union and deduplicate the calls from both phone systems, keeping the preferred record."""
    facts = Draft(spark, with_dialer_export(get_raw_tables(spark, data_dir)), run)
    facts.apply(
        recipe("collect_calls"), build_dialer_recipe(), recipe("union_phone_systems")
    )
    return facts.read("all_calls").drop(RUN_ID)
