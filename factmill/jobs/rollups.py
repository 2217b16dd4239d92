"""Jobs that aggregate facts by entity and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    sequence,
    to_date,
    trunc,
    try_divide,
    xxhash64,
)

from factmill.jobs.context import with_snapshot
from factmill.jobs.workspace import YEAR_2020, draft, recipe, recipes, compute_fact
from factmill.model import RUN_ID, Run
from factmill.operators.lookup_join import lookup_join
from factmill.plans.draft import Draft
from factmill.sources.scratch import stage

# 2**14 HyperLogLog registers give a standard error of 0.8%, in sketches of at most 16 KB.
_SKETCH_LOG_SIZE = 14
TRAILING_DAYS = 28

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000


def rollup_having_frequent_callers(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Return the customer-weeks with at least three calls and multiple distinct agents."""
    return compute_fact(
        spark, data_dir, run, "collect_calls", "rollup_frequent_callers"
    )


def rollup_agent_conversion(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Compute the conversion rate and spend per hour of talk time for each agent and month."""
    steps = [
        "collect_calls",
        "collect_outcomes",
        "blend_outcomes",
        "rollup_agent_conversion",
    ]
    return compute_fact(spark, data_dir, run, *steps)


def rollup_subscription_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriptions and subscribers by product, start month and expiry month."""
    return compute_fact(
        spark, data_dir, Run(), "collect_ownership", "rollup_subscription_cohorts"
    )


def rollup_team_months(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Roll up the daily agent summary by month and by each agent's team as of that day."""
    facts = agent_days(spark, data_dir, run)
    facts.apply(*recipes("collect_roster", "blend_agent_teams", "rollup_team_months"))
    return facts.read("team_months").drop(RUN_ID)


def agent_days(spark: SparkSession, data_dir: str, run: Run) -> Draft:
    """Build a draft with the ``agent_calls`` summary, aggregated directly from the blend."""
    facts = draft(spark, data_dir, run, "collect_calls", "collect_dispositions")
    return facts.apply(
        recipe("blend_dispositions"), recipe("rollup_agent_calls", scope="full")
    )


def agent_category_performance(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Compute each agent's conversion rate and lift over all agents, per customer category."""
    facts = draft(
        spark, data_dir, run, "collect_calls", "collect_outcomes", "collect_crm"
    )
    calls, _, crm = facts.staged("calls", "outcomes", "crm")
    credited = facts.change(recipe("blend_outcomes")).applied_to(
        with_snapshot(calls, crm)
    )
    metrics = stage(
        credited.groupBy(
            "agent_id", expr("coalesce(cat_attrib, 'unknown') as category")
        ).agg(
            count("*").alias("cnt_calls"),
            count("sum_outcome_amount").alias("cnt_converted"),
            F.sum("sum_outcome_amount").alias("sum_outcome_amount"),
        )
    )
    baselines = metrics.groupBy("category").agg(
        expr("sum(cnt_converted) / sum(cnt_calls) as norm")
    )
    rate = col("cnt_converted") / col("cnt_calls")
    return lookup_join(metrics, stage(baselines), ["category"]).select(
        *metrics.columns,
        rate.alias("conversion_rate"),
        try_divide(rate, "norm").alias("lift"),
    )


def approx_distinct_callers(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Return daily call counts with approximate daily and trailing 28-day distinct caller counts.

    One HyperLogLog sketch is built per day and merged into the 28 windows that include that day.
    """
    calls = draft(spark, data_dir, run, "collect_calls").read("calls")
    # Hash the ids first, because the sketch ignores empty strings.
    caller_sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_LOG_SIZE)
    daily_sketches = calls.groupBy(to_date("time_call_start").alias("day")).agg(
        count("*").alias("calls"), caller_sketch.alias("callers")
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(TRAILING_DAYS - 1)))
        )
        .groupBy(date_add("day", "age").alias("date_call"))
        .agg(
            expr("max(calls) filter (where age = 0) as cnt_calls"),
            expr(
                "max(if(age = 0, hll_sketch_estimate(callers), null)) as approx_customers_day"
            ),
            expr("hll_sketch_estimate(hll_union_agg(callers)) as approx_customers_28d"),
        )
        .filter("cnt_calls is not null")
    )


def approx_duration_percentiles(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Return monthly call counts with approximate p50, p90 and p99 call durations."""
    calls = draft(spark, data_dir, run, "collect_calls").read("calls")
    percentiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    estimates = percentile_approx(
        "num_duration_seconds", list(percentiles.values()), _PERCENTILE_ACCURACY
    )
    return calls.groupBy(trunc("time_call_start", "month").alias("date_month")).agg(
        count("*").alias("cnt_calls"),
        *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
    )
