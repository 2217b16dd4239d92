"""Jobs that compute subscription metrics from interval start and end events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from factmill.jobs.workspace import YEAR_2020, draft
from factmill.model import Keyed, Run
from factmill.operators.blend_join import JoinRule, blend_join
from factmill.operators.intervals import (
    UNCOVERED_FROM,
    compute_active_count_deltas,
    merge_intervals,
    with_uncovered_from,
)
from factmill.operators.pairing import AsOf
from factmill.sources.scratch import stage_all

# A customer starts a product at most once a day, so rows per key are bounded by the number of days.
_HOLDING_KEY = ["customer_id", "product_id"]

# Attribution window: a cancellation is attributed to a call up to this many days before it.
CANCELLATION_DAYS = 14


def daily_active_subscribers(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Count active subscriptions and distinct subscribers for each product and day of the run."""
    ownership = draft(spark, data_dir, run, "collect_ownership").read("ownership")
    first_day = lit(run.start)
    last_day = lit(run.end - dt.timedelta(days=1))
    intervals = with_uncovered_from(
        ownership, _HOLDING_KEY, "date_start", "date_expire", bounded=True
    )
    deltas = compute_active_count_deltas(
        intervals,
        ["product_id"],
        {
            "cnt_subscriptions": (greatest("date_start", first_day), "date_expire"),
            "cnt_customers": (greatest(UNCOVERED_FROM, first_day), "date_expire"),
        },
        "date_day",
    )
    date_series = explode(sequence(first_day, last_day)).alias("date_day")
    date_spine = ownership.select("product_id").distinct().select("*", date_series)
    cumulative_window = Window.partitionBy("product_id").orderBy("date_day")
    return date_spine.join(deltas, ["product_id", "date_day"], "left").withColumns(
        {
            name: zeroifnull(F.sum(name).over(cumulative_window))
            for name in ("cnt_subscriptions", "cnt_customers")
        }
    )


def cancellations_after_calls(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Count calls and the cancellations within two weeks after them, per agent and month."""
    facts = draft(spark, data_dir, run, "collect_calls", "collect_ownership")
    # Merge adjacent or overlapping subscriptions; the end of each merged interval is a cancellation.
    merged_intervals = merge_intervals(
        facts.read("ownership"), _HOLDING_KEY, "date_start", "date_expire", bounded=True
    )
    calls, cancellations = stage_all(
        facts.read("calls"), merged_intervals.select(*_HOLDING_KEY, "date_expire")
    )
    last_call_pairing = AsOf(
        chooser="source",
        on=["customer_id"],
        source_time="s.date_expire",
        target_time="date(t.time_call_start)",
        within=CANCELLATION_DAYS,
        prefer="t.time_call_start desc",
    )
    attribution_rule = JoinRule(
        payload=["s.product_id"],
        pairing=last_call_pairing,
        mapping="best",
        choice="collapse",
        aggregations={"cancellations": "count(*)"},
        scope="full",
    )
    return (
        blend_join(
            Keyed(calls, ["call_id"]),
            Keyed(cancellations, cancellations.columns),
            attribution_rule,
        )
        .groupBy("agent_id", trunc("time_call_start", "month").alias("date_month"))
        .agg(
            count("*").alias("cnt_calls"),
            zeroifnull(F.sum("cancellations")).alias("cnt_cancellations"),
            count("cancellations").alias("cnt_calls_with_cancellation"),
        )
    )


def compute_holding_deltas(ownership: DataFrame) -> DataFrame:
    """Compute the daily change in each customer's ``subscriptions`` and distinct ``products``."""
    intervals = with_uncovered_from(
        ownership, _HOLDING_KEY, "date_start", "date_expire", bounded=True
    )
    bounds_by_metric = {
        "subscriptions": ("date_start", "date_expire"),
        "products": (UNCOVERED_FROM, "date_expire"),
    }
    return compute_active_count_deltas(
        intervals, ["customer_id"], bounds_by_metric, "date_from"
    )


def build_holdings_history(ownership: DataFrame) -> DataFrame:
    """Build a holdings history; each row is valid from ``date_from`` until the customer's next row.

    ``date_first_subscribed`` is the start date of the oldest active subscription. It is null, as
    are ``cnt_subscriptions`` and ``cnt_products``, while the customer has no active subscriptions.
    """
    starts = ownership.groupBy("customer_id", "date_start").agg(
        F.max("date_expire").alias("end")
    )
    oldest_active_starts = (
        with_uncovered_from(starts, ["customer_id"], "date_start", "end", bounded=True)
        .filter(col(UNCOVERED_FROM) < col("end"))
        .select("customer_id", col(UNCOVERED_FROM).alias("date_from"), "date_start")
    )
    # Both inputs have at most one row per customer and day, which bounds the window partition size.
    cumulative_window = Window.partitionBy("customer_id").orderBy("date_from")
    metrics = {
        "cnt_subscriptions": F.sum("subscriptions").over(cumulative_window),
        "cnt_products": F.sum("products").over(cumulative_window),
        "date_first_subscribed": F.max("date_start").over(cumulative_window),
    }
    is_active = col("cnt_subscriptions") > 0
    return (
        compute_holding_deltas(ownership)
        .unionByName(oldest_active_starts, allowMissingColumns=True)
        .withColumns(metrics)
        .filter("subscriptions is not null")
        .select(
            "customer_id",
            "date_from",
            *(when(is_active, col(c)).alias(c) for c in metrics),
        )
    )
