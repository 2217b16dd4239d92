"""Change operations on a fact: upsert, update and rewrite.

A change only describes the resulting state, through ``applied_to``. The fact store persists that
state, while a dry run only inspects it. Rows written by a change are stamped with its ``run_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when
from pyspark.sql.types import StructType

from factmill.errors import RecipeError
from factmill.functions.expressions import all_of, quoted
from factmill.model import ROW_ID, RUN_ID, FactSpec
from factmill.operators.stamps import run_stamp


@dataclass(frozen=True, eq=False)
class Upsert:
    """Replace entire rows by key and insert new ones, creating the fact if it does not exist.

    Existing rows whose key is in ``retracted`` are deleted unless the batch reinserts them.
    ``quarantined`` holds the raw rows rejected by the run. ``is_grouped`` indicates that the rows
    come from a group-by on their key, so key validation needs no shuffle; it only affects
    performance.
    """

    spec: FactSpec
    rows: DataFrame
    run_id: int
    retracted: DataFrame | None = None
    quarantined: DataFrame | None = None
    is_grouped: bool = True

    def applied_to(
        self, fact_df: DataFrame | None, replacing: DataFrame | None = None
    ) -> DataFrame:
        if fact_df is None:
            return self.rows
        if self.retracted is not None:
            fact_df = without_keys(fact_df, self.retracted, self.spec.key)
        return upsert(fact_df, self.rows, self.spec.key, replacing)


@dataclass(frozen=True, eq=False)
class JoinedPatch:
    """A patch computed alongside the fact rows ``before``; applying it produces ``after``.

    ``keys`` holds one DataFrame per part of the patch, with that part's keys and partition columns.
    """

    rows: DataFrame
    keys: Sequence[DataFrame]
    before: DataFrame
    after: DataFrame


@dataclass(frozen=True, eq=False)
class Update:
    """Overwrite a subset of columns in the fact rows whose key is in ``rows``.

    ``joined`` lets the store avoid shuffling the fact, unless the fact has changed since the patch
    was computed.
    """

    spec: FactSpec
    rows: DataFrame
    run_id: int
    joined: JoinedPatch | None = None

    def applied_to(self, fact_df: DataFrame) -> DataFrame:
        return update_columns(fact_df, self.rows, self.spec.key, self.run_id)


@dataclass(frozen=True, eq=False)
class Rewrite:
    """Overwrite the values of every row, keeping the fact's existing keys.

    If ``period`` is set, the fact is partitioned by that period from this write onward.
    """

    spec: FactSpec
    rows: DataFrame
    run_id: int
    period: str | None = None

    def applied_to(self, fact_df: DataFrame) -> DataFrame:
        return cast_to_schema(self.rows, fact_df.schema)


Change = Upsert | Update | Rewrite


def upsert(
    fact_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    replacing: DataFrame | None = None,
) -> DataFrame:
    """Replace the fact rows whose key is in the batch, and insert the remaining batch rows.

    Columns are matched by name and keep the fact's types; new columns are appended. In a replaced
    row, columns missing from the batch become null, including any blended columns.

    If only a subset of the batch's keys can exist in the fact, it may be passed as ``replacing``.
    """
    batch_df = cast_to_schema(batch_df, fact_df.schema)
    unchanged_df = without_keys(
        fact_df, batch_df if replacing is None else replacing, key
    )
    return unchanged_df.unionByName(batch_df, allowMissingColumns=True)


def update_columns(
    fact_df: DataFrame,
    patch_df: DataFrame,
    join_key: Sequence[str],
    run_id: int,
    *,
    clear_unmatched: bool = False,
    join: Callable[..., DataFrame] = DataFrame.join,
) -> DataFrame:
    """Update the rows matching on ``join_key`` with the patch's non-key columns and the run stamp.

    The patch must be unique on ``join_key``. Nulls in the patch also overwrite existing values. New
    columns are added, and existing columns keep their types. With ``clear_unmatched``, unmatched
    rows have those columns set to null and are stamped too. If the join key is skewed, pass a
    salted ``join``.
    """
    value_columns = [name for name in patch_df.columns if name not in join_key]
    incoming_df = cast_to_schema(patch_df, fact_df.schema).select(
        *map(quoted, join_key), struct(*map(quoted, value_columns)).alias("_new")
    )
    assignments = {name: col(f"_new.{quoted(name)}") for name in value_columns} | {
        RUN_ID: run_stamp(run_id)
    }
    if not clear_unmatched:
        is_matched = isnotnull("_new")
        assignments = {
            name: when(is_matched, value).otherwise(
                col(quoted(name)) if name in fact_df.columns else None
            )
            for name, value in assignments.items()
        }
    updated_df = join(fact_df, incoming_df, list(join_key), "left").withColumns(
        assignments
    )
    return updated_df.select(
        *map(quoted, dict.fromkeys([*fact_df.columns, *assignments]))
    )


def filter_changed_rows(
    patch_df: DataFrame, fact_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the patch rows that would change at least one value in the fact."""
    value_columns = [quoted(name) for name in patch_df.columns if name not in key]
    existing_df = fact_df.select(
        *map(quoted, key), struct(*value_columns).alias("_old")
    )
    is_unchanged = all_of(f"{name} <=> _old.{name}" for name in value_columns)
    return (
        cast_to_schema(patch_df, fact_df.schema)
        .join(existing_df, list(key))
        .filter(~is_unchanged)
        .drop("_old")
    )


def without_keys(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``others`` (anti join)."""
    return _filter_by_key_membership(rows, others, key, "left_anti")


def with_keys(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``others`` (semi join). Keys containing null never match."""
    return _filter_by_key_membership(rows, others, key, "left_semi")


def _filter_by_key_membership(
    rows: DataFrame, others: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    keys_df = others.select(*map(quoted, key))
    return rows.join(keys_df, list(key), how).select(*map(quoted, rows.columns))


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns that also appear in ``schema`` to the types it declares."""
    current_types = dict(rows.dtypes)
    casts = {
        field.name: col(quoted(field.name)).cast(field.dataType)
        for field in schema.toNullable()
        if current_types.get(field.name) not in (None, field.dataType.simpleString())
    }
    return rows.withColumns(casts) if casts else rows


def require_writable(column_names: Iterable[str], key: Iterable[str]) -> None:
    """Raise ``RecipeError`` if a blend would overwrite a key column, the run ID or the row ID."""
    protected_columns = sorted(set(column_names) & {*key, RUN_ID, ROW_ID})
    if protected_columns:
        raise RecipeError(f"a blend may not overwrite {', '.join(protected_columns)}")
