"""Raw table readers, resolved by the name that a recipe specifies in ``source_raw``.

A raw table reader is any function that maps a table name to a DataFrame, such as ``spark.table``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StringType

from factmill.functions.expressions import quoted

RawTables = Callable[[str], DataFrame]

JDBC_FETCH_ROWS = 10_000


def file_tables(
    spark: SparkSession,
    base_dir: str,
    *,
    file_format: str = "parquet",
    schemas: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
) -> RawTables:
    """Return a reader for ``<base_dir>/<name>.<file_format>`` that applies any declared schema."""

    def read_table(name: str) -> DataFrame:
        path = f"{base_dir}/{name}.{file_format}"
        return spark.read.load(
            path, file_format, (schemas or {}).get(name), **(options or {})
        )

    return read_table


@dataclass(frozen=True)
class Split:
    """Partitions a JDBC read into equal ranges of a numeric or date column.

    Out-of-bounds rows and nulls go to the first or last partition, so each row is read once.
    """

    column: str
    lower: int | dt.date
    upper: int | dt.date
    tasks: int


def database_tables(
    spark: SparkSession,
    url: str,
    *,
    splits: Mapping[str, Split] | None = None,
    options: Mapping[str, str] | None = None,
) -> RawTables:
    """Return a reader for JDBC tables that uses the schemas reported by the database.

    Configure a ``Split`` for every large table; otherwise a single task reads it. Numeric and date
    predicates are pushed down to the database. String predicates are evaluated in Spark, so the
    database's collation and padding rules cannot affect the result.
    """

    def read_table(name: str) -> DataFrame:
        jdbc_options = {
            "url": url,
            "dbtable": name,
            "fetchsize": JDBC_FETCH_ROWS,
            **(options or {}),
        }
        if split := (splits or {}).get(name):
            jdbc_options.update(
                partitionColumn=split.column,
                lowerBound=str(split.lower),
                upperBound=str(split.upper),
                numPartitions=split.tasks,
            )
        df = spark.read.format("jdbc").options(**jdbc_options).load()
        # Predicate pushdown only applies to bare columns, so appending an empty string blocks it.
        return df.withColumns(
            {
                field.name: concat(quoted(field.name), lit(""))
                for field in df.schema
                if isinstance(field.dataType, StringType)
            }
        )

    return read_table


def overlay(
    tables: Mapping[str, DataFrame], fallback: RawTables | None = None
) -> RawTables:
    """Return a reader that resolves names from ``tables`` first, then from ``fallback``."""
    return lambda name: (
        fallback(name) if fallback and name not in tables else tables[name]
    )


def as_loaded_before(
    tables: RawTables, cutoff: dt.date, column: str = "loaded_at"
) -> RawTables:
    """Filter each table to rows loaded before the ``cutoff`` date, to replay an earlier load."""
    return lambda name: tables(name).filter(col(column) < lit(cutoff))
