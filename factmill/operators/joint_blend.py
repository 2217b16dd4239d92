"""Blends large sources into a target while shuffling the target only once.

A standard blend shuffles the target for the join, then again by its key to apply the updates. Here
the target and sources are co-partitioned by their common equi-join keys, so joining, ranking and
updating all happen within those partitions, for any number of blends. Hot keys do not fit in one
partition, so their rows fall back to the standard blend, which handles skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from factmill.functions.expressions import quoted
from factmill.model import RUN_ID, Keyed
from factmill.operators.blend_join import (
    JoinRule,
    choose_pairing,
    blend_join,
    compute_blended_values,
    prune_to_rule_columns,
    key_with_partition_columns,
)
from factmill.operators.changes import JoinedPatch, update_columns
from factmill.operators.colocation import colocate_tables
from factmill.operators.lookup_join import is_broadcastable
from factmill.operators.pairing import InRange, JoinSide
from factmill.operators.slices import whole_keys
from factmill.sizing import tune_task_size, input_bytes
from factmill.sources.scratch import has_persist_scope, hold

# A source below this fraction of the target's size affects too few rows to justify a full shuffle.
_MIN_SOURCE_SHARE = 1 / 64

# Types for which equal values always have the same hash.
_HASHABLE = ("string", "tinyint", "smallint", "int", "bigint", "date", "timestamp")


class Blend(NamedTuple):
    source: Keyed
    rule: JoinRule


class _Part(NamedTuple):
    """The target and all sources, filtered to a subset of keys."""

    target: Keyed
    blends: Sequence[Blend]
    held_by: Sequence[str]

    @property
    def key(self) -> list[str]:
        return key_with_partition_columns(self.target.key, self.held_by)

    def patch(self, blend: Blend, run_id: int) -> DataFrame:
        with whole_keys(bool(self.held_by)):
            return compute_blended_values(self.target, *blend, run_id, self.held_by)

    def patches(self, run_id: int) -> list[DataFrame]:
        return [self.patch(blend, run_id) for blend in self.blends]

    def patched(self, patches: Sequence[DataFrame], run_id: int) -> DataFrame:
        df = self.target.rows
        for blend, patch in zip(self.blends, patches):
            is_full_scope = blend.rule.scope == "full"
            df = update_columns(
                df, patch, self.key, run_id, clear_unmatched=is_full_scope
            )
        return df


def blend_jointly(target: Keyed, blends: Sequence[Blend], run_id: int = 0) -> DataFrame:
    """Apply the blends as if by sequential ``blend_join`` calls. The target's key must be unique.

    Inside a ``holding_scope``, the blends share one shuffle if they have a common join key column
    and none of them reads a column written by an earlier one.
    """
    if on := _choose_partition_columns(target, blends, run_id):
        # Each task holds the sort buffers for all blends at once.
        tune_task_size(target.rows, growth=len(blends))
        parts = _parts(target, blends, on, run_id)
        return _union_all(
            [part.patched(part.patches(run_id), run_id) for part in parts]
        )
    df = target.rows
    for blend in blends:
        df = blend_join(Keyed(df, target.key), *blend, run_id)
    return df


def blend_in_place(
    target: Keyed, blends: Sequence[Blend], run_id: int, held_by: Sequence[str]
) -> DataFrame:
    """Apply blends within ``apply_per_key``. They must not read each other's output columns."""
    part = _Part(target, blends, held_by)
    return part.patched(part.patches(run_id), run_id)


def build_joined_patches(
    target: Keyed, blends: Sequence[Blend], run_id: int = 0
) -> Iterator[JoinedPatch] | None:
    """Return each blend's ``build_join_patch`` result, already joined to the target.

    Patches are computed lazily, and each result includes the preceding patches. Returns None unless
    the blends qualify for a shared shuffle and every source was written entirely by this run.
    """
    on = _choose_partition_columns(target, blends, run_id)
    if not on or not all(source.wholly_written_by(run_id) for source, _ in blends):
        return None
    return _iter_joined_patches(target, blends, on, run_id)


def _iter_joined_patches(
    target: Keyed, blends: Sequence[Blend], on: Sequence[str], run_id: int
) -> Iterator[JoinedPatch]:
    parts = [(part, []) for part in _parts(target, blends, on, run_id)]
    before_df = target.rows
    for index, (_, rule) in enumerate(blends):
        patches, keys, results = [], [], []
        for part, part_patches in parts:
            part_patches.append(patch := hold(part.patch(part.blends[index], run_id)))
            patches.append(patch.select(*map(quoted, [*target.key, *rule.outputs])))
            keys.append(patch.select(*map(quoted, part.key)))
            results.append(part.patched(part_patches, run_id))
        yield JoinedPatch(
            _union_all(patches), keys, before_df, after_df := _union_all(results)
        )
        before_df = after_df


def _choose_partition_columns(
    target: Keyed, blends: Sequence[Blend], run_id: int
) -> list[str]:
    """Return the columns to co-partition by, or an empty list if not possible or worthwhile."""
    if not has_persist_scope() or not all(
        _preserves_partitioning(rule) for _, rule in blends
    ):
        return []
    if not any(_is_large_source(target, blend, run_id) for blend in blends):
        return []
    empty_target = target.without_rows()
    shared_cols = {
        name: dtype for name, dtype in empty_target.dtypes if dtype in _HASHABLE
    }
    prior_outputs = empty_target.select()
    for source, rule in blends:
        if prune_to_rule_columns(prior_outputs, (), rule).columns:
            return []
        source_types = dict(source.without_rows().dtypes)
        shared_cols = {
            name: shared_cols[name]
            for name in choose_pairing(rule, target, source).shared_columns()
            if name in shared_cols
            and source_types.get(name) == shared_cols[name]
            and name not in rule.outputs
        }
        prior_outputs = prior_outputs.withColumns(
            dict.fromkeys([RUN_ID, *rule.outputs], lit(None))
        )
    # At least one key column must remain, as a source row uses those to select its best target.
    return [] if set(target.key) <= set(shared_cols) else list(shared_cols)


def _preserves_partitioning(rule: JoinRule) -> bool:
    """Return False if the rule stages tables to merge targets or detect multiple source matches."""
    return not rule.target_grain and (
        rule.choice != "single" or rule.has_one_pair_per("target")
    )


def _is_large_source(target: Keyed, blend: Blend, run_id: int) -> bool:
    source, rule = blend
    in_scope_df = source.rows if rule.scope == "full" else source.written_by(run_id)
    if is_broadcastable(in_scope_df):
        return False
    return input_bytes(in_scope_df) >= input_bytes(target.rows) * _MIN_SOURCE_SHARE


def _parts(
    target: Keyed, blends: Sequence[Blend], on: Sequence[str], run_id: int
) -> list[_Part]:
    """Split the inputs into regular keys, co-partitioned by ``on``, and hot keys, if any."""

    def build_part(tables: Sequence[DataFrame], partition_cols: Sequence[str]) -> _Part:
        target_df, *source_dfs = tables
        part_blends = [
            Blend(Keyed(df, b.source.key), b.rule) for df, b in zip(source_dfs, blends)
        ]
        return _Part(Keyed(target_df, target.key), part_blends, partition_cols)

    tables = [target.rows, *(_prune_source(target, blend, run_id) for blend in blends)]
    return [build_part(*key_group) for key_group in colocate_tables(tables, on)]


def _prune_source(target: Keyed, blend: Blend, run_id: int) -> DataFrame:
    """Drop the source columns and historical time ranges that the blend cannot use."""
    source, rule = blend
    df = source.rows
    pairing = choose_pairing(rule, target, source)
    is_incremental = rule.scope == "delta" and not source.wholly_written_by(run_id)
    if is_incremental and isinstance(pairing, InRange):
        target_side = JoinSide("t", target.rows, target.key)
        df = pairing.sources_around(target_side, source, source.written_by(run_id))
    return prune_to_rule_columns(df, [*source.key, RUN_ID], rule)


def _union_all(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)
