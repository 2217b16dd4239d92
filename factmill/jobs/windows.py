"""Jobs that add window function columns to a fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factmill.jobs.workspace import YEAR_2020, draft, recipe, compute_fact
from factmill.model import Run


def window_customer_call_sequence(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Number each customer's calls and add the agents of their first, second and last calls."""
    return _apply_window_blend(
        spark, data_dir, run, "blend_call_sequence", "customer_id"
    )


def window_trailing_agent_load(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Compute the agent's call count and duration over the trailing hour at each call's start."""
    return _apply_window_blend(
        spark, data_dir, run, "blend_trailing_agent_load", "agent_id"
    )


def window_global_duration_rank(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Rank all calls by duration and add the cumulative talk time."""
    return _apply_window_blend(
        spark, data_dir, run, "blend_duration_ranks", "num_duration_seconds"
    )


def window_agent_monthly_ranks(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Rank agents by call count within each month."""
    recipe_names = ["collect_calls", "rollup_agent_months", "blend_monthly_ranks"]
    return compute_fact(spark, data_dir, run, *recipe_names)


def window_running_outcomes(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Add the customer's running total, moving average and share of total spend to each outcome."""
    return compute_fact(
        spark, data_dir, run, "collect_outcomes", "blend_running_outcomes"
    )


def window_fill_crm_gaps(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Forward-fill missing CRM attributes and add the previous snapshot's customer worth."""
    return compute_fact(spark, data_dir, run, "collect_crm", "blend_crm_gaps")


def _apply_window_blend(
    spark: SparkSession, data_dir: str, run: Run, recipe_name: str, context_col: str
) -> DataFrame:
    blend_recipe = recipe(recipe_name)
    calls_df = (
        draft(spark, data_dir, run, "collect_calls").apply(blend_recipe).read("calls")
    )
    return calls_df.select("call_id", context_col, *blend_recipe.rule.outputs)
