"""Shared Spark helpers for text columns, ID joins, sampling and constant arrays."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_distinct,
    from_json,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from factmill.functions.expressions import quoted
from factmill.llm.arrays import CHUNK_BYTES, CHUNK_ROWS, iter_chunk_slices
from factmill.operators.lookup_join import lookup_join
from factmill.sources.scratch import stage
from factmill.sources.shipping import ship_package

# A hash table of this many IDs takes about 64 MB.
MAX_BROADCAST_IDS = 1_000_000

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SAMPLING_HASH_RANGE = 1 << 62


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or spaces."""
    return col(quoted(name))


def sanitize_text_column(name: str) -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to workers and set a small Arrow batch size unless one is configured.

    Workers hold a batch and its results in memory together, and token IDs take more space than
    the source text.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "8m")


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    returns: str,
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to chunks of non-null texts.

    The kernel is broadcast along with any model it references, so the model's size must be
    bounded. Only the text column is sent to Python; the other columns stay in the JVM.
    """
    prepare_workers(spark)
    broadcast_kernel = spark.sparkContext.broadcast(kernel)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = [
            broadcast_kernel.value(texts[row_slice])
            for row_slice in iter_chunk_slices(texts, max_bytes, max_rows)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_kernel, returns)


def join_by_id(docs: DataFrame, table: DataFrame, id_col: str, how: str) -> DataFrame:
    """Join ``docs`` to a narrow lookup table with one row per ID.

    The table is counted and, if it has at most ``MAX_BROADCAST_IDS`` rows, broadcast to avoid
    shuffling the documents. Otherwise both sides are shuffled on the join key.
    """
    table = stage(table)
    can_broadcast = table.count() <= MAX_BROADCAST_IDS
    joined_df = docs.join(broadcast(table) if can_broadcast else table, id_col, how)
    return joined_df.select(
        *map(quoted, dict.fromkeys([*docs.columns, *joined_df.columns]))
    )


def sample_per_class(labels_df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct (doc_id, label) rows per label, taking the lowest ID hashes.

    Each class is downsampled to about twice that size before ranking, so that no task has to
    process an entire class. Rows with a null ID or label are dropped.
    """
    labels_df = labels_df.select("doc_id", "label").dropna()
    class_sizes_df = stage(
        labels_df.groupBy("label").agg(count_distinct("doc_id").alias("members"))
    )
    id_hash = pmod(xxhash64("doc_id"), lit(_SAMPLING_HASH_RANGE))
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(id_hash, "doc_id")
    )
    return (
        lookup_join(labels_df, class_sizes_df, ["label"])
        .filter(id_hash / _SAMPLING_HASH_RANGE * col("members") <= 2 * size + 64)
        .select("doc_id", "label")
        .distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= size)
        .drop("place")
    )


def constant_array(values: Sequence, data_type: str) -> Column:
    """Build a large array literal that is sent to the JVM in one call and constant-folded there.

    Do not use it inside lambdas: for DataFrames created from local rows, Spark evaluates the
    expression before constant folding.
    """
    return from_json(lit(json.dumps(values, separators=(",", ":"))), data_type)


def make_unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )
