"""Jobs for staffing and phone line capacity planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lit, to_date

from factmill.jobs.workspace import YEAR_2020, draft
from factmill.model import Run
from factmill.operators.effects import fit_adjusted_effects
from factmill.operators.intervals import compute_active_count_deltas, merge_intervals

# A gap between calls longer than this ends a work session.
SESSION_GAP_SECONDS = 1_800

# Regularization strength: shrinks each effect as if its agent or customer had this many
# additional calls of average duration.
EFFECT_PENALTY = 10.0


def agent_work_sessions(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Sessionize each agent's calls and compute occupancy, the share of session time on calls."""
    (calls,) = draft(spark, data_dir, run, "collect_calls").staged("calls")
    sessions = merge_intervals(
        calls,
        ["agent_id"],
        "time_call_start",
        "time_call_end",
        gap=SESSION_GAP_SECONDS,
        tie_break=["call_id"],
    )
    return sessions.selectExpr(
        "agent_id",
        "time_call_start as time_session_start",
        "time_call_end as time_session_end",
        "cnt_intervals as cnt_calls",
        "bigint(covered) as busy_seconds",
        "covered / bigint(time_call_end - time_call_start) as occupancy",
    )


def peak_concurrent_calls(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Return the peak concurrent call count and its first occurrence for each day of the year."""
    run = Run(start=dt.date(year, 1, 1), end=dt.date(year + 1, 1, 1))
    calls = draft(spark, data_dir, run, "collect_calls").read("calls")
    deltas = compute_active_count_deltas(
        calls, [], {"change": ("time_call_start", "time_call_end")}, "time"
    )
    day_starts = spark.range((run.end - run.start).days, numPartitions=1).select(
        date_add(lit(run.start), col("id").cast("int")).cast("timestamp").alias("time"),
        lit(0).alias("change"),
    )

    # Compute each day's running total from zero, so a partition has at most 86,400 timestamps.
    day_window = Window.partitionBy("date_day").orderBy("time")
    daily_stats = (
        deltas.filter(col("time") < lit(run.end))
        .union(day_starts)
        .withColumn("date_day", to_date("time"))
        .withColumn("rise", F.sum("change").over(day_window))
        .groupBy("date_day")
        .agg(
            F.sum("change").alias("net"),
            F.max("rise").alias("highest_rise"),
            expr("min_by(time, struct(-rise, time))").alias("time_peak"),
        )
    )
    # Derive the calls active at the start of each day from the daily net deltas (at most 366 rows).
    year_window = Window.partitionBy(F.year("date_day")).orderBy("date_day")
    active_at_start = F.sum("net").over(year_window) - col("net")
    peak = (active_at_start + col("highest_rise")).alias("peak_calls")
    return daily_stats.select("date_day", peak, "time_peak").filter("peak_calls > 0")


def agent_duration_effects(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Estimate each agent's multiplicative effect on call duration, adjusted for customer mix."""
    effects = fit_adjusted_effects(
        draft(spark, data_dir, run, "collect_calls").read("calls"),
        subject="agent_id",
        control="customer_id",
        measure="ln(num_duration_seconds)",
        penalty=EFFECT_PENALTY,
    )
    return effects.selectExpr(
        "agent_id", "cnt_rows as cnt_calls", "exp(effect) as duration_factor"
    )
