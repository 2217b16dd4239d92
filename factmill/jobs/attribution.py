"""Jobs that attribute spend to the call, click or campaign that led to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from factmill.jobs.workspace import YEAR_2020, draft, recipes, compute_fact
from factmill.model import Run
from factmill.operators.lookup_join import lookup_join
from factmill.plans.recipes import fuse_blends
from factmill.sources.scratch import stage

# Lookback window: calls up to this many days before an outcome share the credit for it.
ATTRIBUTION_WINDOW_DAYS = 14


def click_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks and the purchases attributed to them within a week, per web user and day."""
    recipe_names = [
        "collect_clicks",
        "collect_purchases",
        "blend_purchases",
        "rollup_click_days",
    ]
    return compute_fact(spark, data_dir, Run(), *recipe_names)


def join_first_outcome_per_call(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Join each call to its earliest attributed outcome."""
    facts = draft(
        spark, data_dir, run, "collect_calls", "collect_outcomes", "blend_first_outcome"
    )
    return facts.read("calls").select("call_id", "date_outcome", "sum_outcome_amount")


def join_outcome_lag_maxima(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Return each call's maximum outcome amount and lag in days from the customer's first call."""
    facts = draft(spark, data_dir, run, "collect_calls", "collect_outcomes")
    facts.apply(*fuse_blends(recipes("blend_first_call_day", "blend_outcome_maxima")))
    return facts.read("calls").select("call_id", "max_outcome_amount", "max_lag_days")


def join_nearest_campaign_launch(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Join each outcome to the nearest campaign launch and compute the days since that launch."""
    recipe_names = [
        "collect_outcomes",
        "collect_campaigns",
        "blend_nearest_campaign_launch",
    ]
    return compute_fact(spark, data_dir, run, *recipe_names)


def shared_outcome_credit(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Compute linear attribution per call, splitting each outcome equally among recent calls."""
    facts = draft(spark, data_dir, run, "collect_calls", "collect_outcomes")
    (calls_df,) = facts.staged("calls")
    calls_df = calls_df.selectExpr(
        "call_id", "customer_id", "unix_date(date(time_call_start)) as day"
    )
    spend_df = facts.read("outcomes").selectExpr(
        "customer_id",
        "unix_date(date_outcome) as day",
        "double(sum_outcome_amount) as amount",
    )
    # Aggregating to one row per customer and day bounds both window sizes by the number of days.
    daily_window = Window.partitionBy("customer_id").orderBy("day")
    lookback = daily_window.rangeBetween(-ATTRIBUTION_WINDOW_DAYS, 0)
    lookahead = daily_window.rangeBetween(0, ATTRIBUTION_WINDOW_DAYS)
    credits_df = (
        calls_df.unionByName(spend_df, allowMissingColumns=True)
        .groupBy("customer_id", "day")
        .agg(count("call_id").alias("cnt_calls"), F.max("amount").alias("amount"))
        .withColumn("share", try_divide("amount", F.sum("cnt_calls").over(lookback)))
        .withColumns(
            {
                "cnt_outcomes": count("share").over(lookahead),
                "shared_amount": F.sum("share").over(lookahead),
            }
        )
        .filter("cnt_calls > 0 and cnt_outcomes > 0")
        .select("customer_id", "day", "cnt_outcomes", "shared_amount")
    )
    attributed_df = lookup_join(
        calls_df, stage(credits_df), ["customer_id", "day"], "left"
    )
    return attributed_df.select("call_id", "cnt_outcomes", "shared_amount")
