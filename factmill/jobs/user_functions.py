"""Jobs whose recipes call user-defined scalar, aggregate and table functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, pandas_udf

from factmill.functions.registry import register_python_function, register_sql_function
from factmill.jobs.user_rules import strip_loops, total_frequency, trimmed_mean
from factmill.jobs.workspace import YEAR_2020, compute_fact
from factmill.model import Run
from factmill.session import configure

# Splits [since, end) into hourly buckets, with the seconds of overlap in each.
CLOCK_HOURS_SQL = """
    select hour, int(least({end}, hour + interval 1 hour) - greatest(since, hour))
    from explode(
        sequence(date_trunc('hour', since), {end} - interval 1 microsecond, interval 1 hour)
    ) as hours(hour)
"""


def user_scalar_menu_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's menu step count and its menu path with loops removed."""
    register_python_function(spark, "strip_loops", pandas_udf(strip_loops, "string"))
    return compute_fact(spark, data_dir, Run(), "collect_menu_routes")


def user_aggregate_trimmed_mean(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Compute each agent's monthly mean call duration, trimming 10% from each tail."""
    register_python_function(spark, "trimmed_mean", arrow_udf(trimmed_mean, "double"))
    register_python_function(
        spark, "total_frequency", arrow_udf(total_frequency, "bigint")
    )
    return compute_fact(
        spark, data_dir, run, "collect_calls", "rollup_trimmed_durations"
    )


def user_table_call_hours(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Explode calls into hourly buckets within the run's range, with the seconds spent in each."""
    register_sql_function(
        configure(spark),
        "clock_hours(since timestamp, until timestamp)",
        "table(time_hour timestamp, seconds_in_hour int)",
        CLOCK_HOURS_SQL.format(end=f"least(until, timestamp '{run.end}')"),
    )
    return compute_fact(spark, data_dir, run, "collect_calls", "union_call_hours")
