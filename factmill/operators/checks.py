"""Data quality checks. Each returns the failing rows or values; an empty result means it passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from factmill.functions.expressions import all_not_null, quoted
from factmill.model import RUN_ID

N_RECORDS = "n_records"
PROBLEM = "problem"


def find_duplicate_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null values that occur in more than one row, with their ``n_records`` count."""
    return _count_by(rows.filter(all_not_null(columns)), columns).filter(
        col(N_RECORDS) > 1
    )


def find_missing_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, with the null column named in ``column_name``."""
    null_columns = array_compact(
        array(*(when(isnull(quoted(name)), name) for name in columns))
    )
    return rows.filter(~all_not_null(columns)).select(
        explode(null_columns).alias("column_name"), "*"
    )


def inspect_keys(batch_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each distinct key with its ``problem`` (null if valid) and ``n_records`` count."""
    violation = when(~all_not_null(key), "null_key").when(
        col(N_RECORDS) > 1, "repeated_key"
    )
    return _count_by(batch_df, key).select(
        *map(quoted, key), violation.alias(PROBLEM), N_RECORDS
    )


def find_key_violations(batch_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated."""
    return inspect_keys(batch_df, key).filter(isnotnull(PROBLEM))


def may_violate_key(batch_df: DataFrame, key: Sequence[str]) -> bool:
    """Check for possible key violations, shuffling only a hash of each key.

    False guarantees that ``find_key_violations`` returns no rows; True may be a false positive.
    """
    # Collated strings can compare equal but hash differently.
    if any(
        "collate" in dtype for _, dtype in batch_df.select(*map(quoted, key)).dtypes
    ):
        return True
    hashes_df = batch_df.select(
        when(all_not_null(key), xxhash64(*map(quoted, key))).alias("digest")
    )
    # Repartition first: most hashes are unique, so partial aggregation would only widen shuffled rows.
    return not find_key_violations(
        hashes_df.repartition("digest"), ["digest"]
    ).isEmpty()


def run_counts(fact_df: DataFrame, num_runs: int = 5) -> DataFrame:
    """Count the rows last written by each of the latest ``num_runs`` runs.

    ``run_sequence`` 1 is the most recent run.
    """
    latest_runs_df = (
        fact_df.groupBy(RUN_ID).count().orderBy(desc(RUN_ID)).limit(num_runs)
    )
    sorted_runs = sort_array(collect_list(struct(RUN_ID, "count")), asc=False)
    return latest_runs_df.select(
        posexplode(sorted_runs).alias("index", "run")
    ).selectExpr(
        "index + 1 as run_sequence", f"run.{RUN_ID}", "run.count as count_records"
    )


def count_non_nulls(fact_df: DataFrame) -> DataFrame:
    """Return each column's name, total ``n_rows`` and non-null ``n_filled`` count in one scan."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count(quoted(name)).alias("n_filled"),
        )
        for name in fact_df.columns
    ]
    return fact_df.agg(array(*counts).alias("counts")).select(inline("counts"))


def _count_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.groupBy(*map(quoted, columns)).agg(count("*").alias(N_RECORDS))
