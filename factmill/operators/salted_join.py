"""A many-to-many join that salts skewed keys to distribute them across all tasks."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from factmill.functions.expressions import Expression, as_column, quoted
from factmill.functions.types import is_orderable
from factmill.operators.lookup_join import MAX_SALTS
from factmill.operators.slices import min_hot_rows
from factmill.session import shuffle_partitions

log = logging.getLogger(__name__)

# Comparing this many pairs takes about as long as shuffling one row.
_PAIRS_PER_ROW = 100


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[tuple[Expression, Expression]],
    condition: Column,
    how: str,
    advice: str,
) -> DataFrame:
    """Run an inner or semi join on ``condition``, salting any skewed keys.

    ``condition`` must imply equality of each (left, right) pair in ``join_keys``, and both
    expressions in a pair must have the same type. One scan of the key columns counts the row pairs
    per key. If a key exceeds one task's share, its left rows are salted, its right rows are
    replicated for every salt value, and ``advice`` is logged as a warning.
    """
    left_keys, right_keys = ([*map(as_column, side)] for side in zip(*join_keys))
    skewed_keys = _find_skewed_keys(
        left.select(xxhash64(*left_keys)), right.select(xxhash64(*right_keys))
    )
    if not skewed_keys:
        return left.join(right, condition, how)
    log.warning(
        "a join tests %d pairs on its busiest key; %s",
        max(skewed_keys.values()),
        advice,
    )
    num_partitions = shuffle_partitions(left.sparkSession)
    num_salts = min(4 * num_partitions, MAX_SALTS)
    row_hash = F.hash(
        *(quoted(field.name) for field in left.schema if is_orderable(field.dataType))
    )
    salt = when(
        xxhash64(*left_keys).isin(*skewed_keys), pmod(row_hash, lit(num_salts))
    ).otherwise(0)
    max_salt = when(xxhash64(*right_keys).isin(*skewed_keys), num_salts - 1).otherwise(
        0
    )
    # Repartition explicitly, or Spark would coalesce these small but compute-heavy partitions.
    left = left.withColumn("_salt", salt).repartition(
        num_partitions, *left_keys, "_salt"
    )
    right = right.withColumn("_copy", explode(sequence(lit(0), max_salt)))
    joined = left.join(right, condition & (col("_salt") == col("_copy")), how)
    return joined.drop("_salt", "_copy")


def _find_skewed_keys(
    left_hashes: DataFrame, right_hashes: DataFrame
) -> dict[int, int]:
    """Return pair counts by key hash for keys above one task's share (at most one key per task)."""
    num_partitions = shuffle_partitions(left_hashes.sparkSession)
    hashes = left_hashes.select("*", lit(True)).union(
        right_hashes.select("*", lit(False))
    )
    pair_count = expr("double(count_if(is_ours)) * count_if(not is_ours)").alias(
        "pairs"
    )
    counts_df = hashes.toDF("hash", "is_ours").groupBy("hash").agg(pair_count)
    top_counts = dict(counts_df.orderBy(desc("pairs")).limit(num_partitions).collect())
    threshold = max(
        sum(top_counts.values()) / num_partitions,
        min_hot_rows(left_hashes.sparkSession) * _PAIRS_PER_ROW,
    )
    return {
        key_hash: int(count)
        for key_hash, count in top_counts.items()
        if count > threshold
    }
