"""Co-partitions tables so that multiple operations on the same key share a single shuffle.

The tables are co-partitioned and persisted, so joins, windows and aggregations that include the key
need no further shuffle. Hot keys do not fit in one partition. Their rows go through the same
operations separately, and each operation applies its own skew handling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame

from factmill.operators.lookup_join import is_broadcastable
from factmill.operators.slices import hot_key_test, whole_keys
from factmill.session import run_concurrently
from factmill.sizing import tune_task_size
from factmill.sources.scratch import persist_copartitioned


class KeyGroup(NamedTuple):
    """All tables filtered to a subset of keys, and their partition columns, if any."""

    tables: Sequence[DataFrame]
    held_by: Sequence[str]


def colocate_tables(tables: Sequence[DataFrame], on: Sequence[str]) -> list[KeyGroup]:
    """Split the tables into regular keys, co-partitioned by ``on``, and hot keys, if any."""
    predicates = run_concurrently(
        tables[0].sparkSession, partial(hot_key_test, key=on), tables
    )
    if not (predicates := [pred for pred in predicates if pred is not None]):
        return [KeyGroup(persist_copartitioned(tables, on), on)]
    is_hot = reduce(or_, predicates)
    regular_dfs, hot_dfs = (
        [df.filter(pred) for df in tables] for pred in (~is_hot, is_hot)
    )
    return [KeyGroup(persist_copartitioned(regular_dfs, on), on), KeyGroup(hot_dfs, ())]


def apply_per_key(
    tables: Sequence[DataFrame],
    on: Sequence[str],
    func: Callable[..., DataFrame],
    growth: int = 1,
) -> DataFrame:
    """Apply ``func(*tables, held_by=...)``, which must process each ``on`` value independently.

    The tables should be stored or staged, with matching types for the ``on`` columns. Call this and
    write the result inside a ``holding_scope``. See ``tune_task_size`` for ``growth``.
    """
    if all(map(is_broadcastable, tables)):
        return func(*tables, held_by=())
    results = []
    for key_group in colocate_tables([tune_task_size(df, growth) for df in tables], on):
        with whole_keys(bool(key_group.held_by)):
            results.append(func(*key_group.tables, held_by=key_group.held_by))
    return reduce(DataFrame.unionByName, results)
