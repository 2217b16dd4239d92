"""Sizes tasks to their available memory so that the task count scales with data volume.

Spark partitions scans and shuffles by compressed size. Narrow fact rows are many times larger in
memory, and a blend sorts them several times in one task. Without tuning, tasks grow with the data
until every one of those sorts spills to disk.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator
from statistics import median_low

from pyspark.sql import DataFrame, SparkSession

from factmill.session import shuffle_partitions

# Session setting for the target compressed input size per task, such as "16m".
TASK_BYTES = "spark.factmill.taskBytes"

# Leaves headroom for the sorts in a range blend while cached data also occupies memory.
_MEMORY_PER_TASK_BYTE = 24

# Rows compress less well in a shuffle than in Parquet.
_SHUFFLED_PER_STORED_BYTE = 3

# Above this limit, shuffle blocks get too small to compress, so task size increases instead.
_MAX_PARTITIONS = 2_000

# A file or partition is considered small if this many would fit in one task.
_PIECES_PER_TASK = 32

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_tuning_lock = threading.Lock()


def tune_task_size(df: DataFrame, growth: int = 1) -> DataFrame:
    """Tune the session for sorting and shuffling ``df``, and return ``df`` unchanged.

    Tuning only reduces task size and increases the partition count. It is a no-op for small inputs
    and inputs of unknown size. ``growth`` is the factor by which the data expands before sorting.
    """
    spark = df.sparkSession
    shuffle_bytes = input_bytes(df) * growth * _SHUFFLED_PER_STORED_BYTE
    task_size = max(task_bytes(spark), math.ceil(shuffle_bytes / _MAX_PARTITIONS))
    required_partitions = math.ceil(shuffle_bytes / task_size)
    limits = {
        "spark.sql.files.maxPartitionBytes": task_size,
        "spark.sql.files.openCostInBytes": task_size // _PIECES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_size,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": task_size
        // _PIECES_PER_TASK,
    }
    with _tuning_lock:
        current_partitions = shuffle_partitions(spark)
        if required_partitions <= min(
            current_partitions, spark.sparkContext.defaultParallelism
        ):
            return df
        for name, limit in limits.items():
            spark.conf.set(name, min(limit, _as_bytes(spark, spark.conf.get(name))))
        has_initial_partitions = spark.conf.get(_INITIAL_PARTITIONS, None) is not None
        conf_key = (
            _INITIAL_PARTITIONS
            if has_initial_partitions
            else "spark.sql.shuffle.partitions"
        )
        spark.conf.set(conf_key, max(current_partitions, required_partitions))
    return df


def task_bytes(spark: SparkSession) -> int:
    """Return the ``TASK_BYTES`` setting, defaulting to a fraction of executor memory per core."""
    if configured_size := spark.conf.get(TASK_BYTES, None):
        return _as_bytes(spark, configured_size)
    sc = spark.sparkContext
    memory_limits = [
        status._1()
        for status in _iter_jvm_collection(
            sc._jsc.sc().getExecutorMemoryStatus().values()
        )
    ]
    # The driver is also listed, but it runs tasks only if there are no other executors.
    total_memory = median_low(memory_limits) * max(1, len(memory_limits) - 1)
    return total_memory // (sc.defaultParallelism * _MEMORY_PER_TASK_BYTE)


def input_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df`` in bytes from plan statistics, ignoring unknown sizes."""
    leaves = df.select("*")._jdf.queryExecution().optimizedPlan().collectLeaves()
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = (
        int(str(leaf.stats().sizeInBytes())) for leaf in _iter_jvm_collection(leaves)
    )
    return sum(size for size in sizes if size != unknown_size)


def _as_bytes(spark: SparkSession, size: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def _iter_jvm_collection(collection) -> Iterator:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()
