"""Run id stamping (the only change tracking mechanism) and row id assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from factmill.functions.expressions import quoted, require_unique_names
from factmill.model import ROW_ID, RUN_ID
from factmill.session import shuffle_partitions

# `delta` processes the rows written by the current run; `full` reads and recomputes everything.
SCOPES = ("delta", "full")


def run_stamp(run_id: int) -> Column:
    return lit(run_id).cast("long")


def stamp(df: DataFrame, run_id: int) -> DataFrame:
    """Set the run id column to mark the rows as last written by this run."""
    return df.withColumn(RUN_ID, run_stamp(run_id))


def add_stamp(df: DataFrame, run_id: int) -> DataFrame:
    """Add the run id column to new rows, raising an error if the column already exists."""
    require_unique_names([*df.columns, RUN_ID])
    return stamp(df, run_id)


def written_by(fact_df: DataFrame, run_id: int) -> DataFrame:
    """Return only the rows last written by ``run_id``. Skipped runs are not backfilled."""
    return fact_df.filter(col(RUN_ID) == run_id)


def assign_row_ids(df: DataFrame, key: Sequence[str], after: int = 0) -> DataFrame:
    """Add a unique ``row_id`` greater than ``after``.

    Rows are hashed by their unique key into n evenly sized buckets, and each bucket assigns every
    n-th id. The ids are therefore nearly contiguous and deterministic across task retries.
    """
    num_buckets = 4 * shuffle_partitions(df.sparkSession)
    key_cols = list(map(quoted, key))
    row_index = (
        row_number().over(Window.partitionBy("_lane").orderBy(*key_cols)).cast("long")
        - 1
    )
    return (
        df.withColumn("_lane", pmod(xxhash64(*key_cols), lit(num_buckets)))
        .withColumn(ROW_ID, row_index * num_buckets + col("_lane") + (after + 1))
        .drop("_lane")
    )
