"""Deduplication by key. Both strategies reduce map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, row_number
from pyspark.sql.types import StructField

from factmill.functions.expressions import (
    NamedExpressions,
    parse_column_names,
    parse_named_expressions,
    quoted,
)
from factmill.functions.ordering import Ordering, parse_ordering
from factmill.functions.types import is_orderable
from factmill.operators.columns import derive


@dataclass(frozen=True)
class Deduplication:
    """Rule that keeps the first row per key by ``preference``, or each column's max if unset.

    Expressions in ``key`` are added to the result as columns.
    """

    key: NamedExpressions
    preference: Ordering | None = None


def deduplicate(rows: DataFrame, rule: Deduplication | None) -> DataFrame:
    """Deduplicate on the rule's key, or return ``rows`` unchanged if ``rule`` is None."""
    if rule is None:
        return rows
    key_exprs = parse_named_expressions(rule.key)
    rows = derive(rows, [expr for expr in key_exprs if expr.name not in rows.columns])
    key_cols = [expr.name for expr in key_exprs]
    if rule.preference is None:
        return dedup_max(rows, key_cols)
    return dedup_preferred(rows, key_cols, rule.preference)


def dedup_max(rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Take the max of each non-key column per key. Values may come from different input rows."""
    key_cols = parse_column_names(key)
    max_exprs = [
        max_of_field(field)
        for field in rows.schema
        if field.name.lower() not in key_cols
    ]
    if not max_exprs:
        return rows.dropDuplicates(key_cols)
    return (
        rows.groupBy(*map(quoted, key_cols))
        .agg(*max_exprs)
        .select(*map(quoted, rows.columns))
    )


def dedup_preferred(
    rows: DataFrame, key: str | Sequence[str], preference: Ordering
) -> DataFrame:
    """Keep the entire first row per key in ``preference`` order, including its nulls.

    Ties are broken by the non-key columns, descending, so the result never depends on input order.
    """
    key_cols = parse_column_names(key)
    sort_cols = [term.sort_order() for term in parse_ordering(preference)]
    sort_cols += [
        _to_orderable(field).desc_nulls_first()
        for field in rows.schema
        if field.name.lower() not in key_cols
    ]
    # Spark plans this filter as a per-task top-1 before the shuffle, so even a heavily skewed key
    # shuffles only one row per task.
    row_num = row_number().over(
        Window.partitionBy(*map(quoted, key_cols)).orderBy(*sort_cols)
    )
    return (
        rows.withColumn("_position", row_num).filter("_position = 1").drop("_position")
    )


def max_of_field(field: StructField) -> Column:
    """Aggregate a column to its maximum non-null value, preserving the column name."""
    if is_orderable(field.dataType):
        return F.max(quoted(field.name)).alias(field.name)
    return max_by(quoted(field.name), _to_orderable(field)).alias(field.name)


def _to_orderable(field: StructField) -> Column:
    column = col(quoted(field.name))
    return column if is_orderable(field.dataType) else column.cast("string")
