"""Required session settings and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # Dates, run ranges and partition periods are all in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed partitions in joins and partitioned writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default, INT96, has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

MAX_CONCURRENT_ACTIONS = 4


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS`` to a running session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def build_session(
    app_name: str = "factmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            # Recording the Python call site of every column makes wide plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A run compiles hundreds of generated classes, which the next run reuses.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``action`` on independent items concurrently so that their jobs share the cluster.

    All actions finish before the first failure is raised.
    """
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
