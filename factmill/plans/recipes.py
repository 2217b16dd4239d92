"""The five recipe types. Each reads its inputs, calls an operator and returns a change."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from factmill.errors import RecipeError, UnknownFactError
from factmill.functions.expressions import quoted
from factmill.model import RUN_ID, Fact, FactSpec, Run
from factmill.operators.blend_join import (
    JoinRule,
    blend_join,
    build_join_patch,
    prune_to_rule_columns,
)
from factmill.operators.blend_window import WindowRule, blend_window, build_window_patch
from factmill.operators.changes import Change, JoinedPatch, Rewrite, Update, Upsert
from factmill.operators.collect import CollectRule, collect_fact, get_quarantined_rows
from factmill.operators.columns import drop_unreferenced_columns
from factmill.operators.joint_blend import Blend, blend_jointly, build_joined_patches
from factmill.operators.rollup import Rollup, find_changed_groups, recompute_groups
from factmill.operators.union import UnionRule, collect_union
from factmill.sizing import tune_task_size
from factmill.sources.raw import RawTables

FactLoader = Callable[[str], Fact]


@dataclass(frozen=True)
class Recipe(ABC):
    """One step of a run. ``digest`` is a content hash used to resume runs safely."""

    name: str
    digest: str

    @property
    @abstractmethod
    def target_id(self) -> str:
        """The ID of the fact that the recipe writes to."""

    @property
    def rereads(self) -> list[str]:
        """The IDs of the facts that the recipe reads more than once."""
        return []

    def change(self, load_fact: FactLoader, raw: RawTables, run: Run) -> Change:
        """Build the change to apply to the target in this run."""
        try:
            return self._change(load_fact, raw, run)
        except AnalysisException as error:
            raise RecipeError(
                f"{self.name}: {str(error).strip().splitlines()[0]}"
            ) from error

    @abstractmethod
    def _change(self, load_fact: FactLoader, raw: RawTables, run: Run) -> Change: ...


@dataclass(frozen=True)
class _BuildingRecipe(Recipe, ABC):
    """A recipe that produces complete rows and can therefore create its target."""

    target: FactSpec

    @property
    def target_id(self) -> str:
        return self.target.id


@dataclass(frozen=True)
class _BlendingRecipe(Recipe, ABC):
    """A recipe that adds or updates columns on existing target rows."""

    target: str

    @property
    def target_id(self) -> str:
        return self.target

    @property
    @abstractmethod
    def rewrites_all(self) -> bool:
        """Whether the recipe rewrites every row of the target."""

    @property
    def outputs(self) -> list[str]:
        """The columns that the recipe writes."""
        return self.rule.outputs


@dataclass(frozen=True)
class CollectFact(_BuildingRecipe):
    """Upserts the rows that the run extracts from the raw table ``source_raw``."""

    source_raw: str
    rule: CollectRule

    def _change(self, load_fact: FactLoader, raw: RawTables, run: Run) -> Upsert:
        raw_df = tune_task_size(raw(self.source_raw))
        quarantined_df = (
            get_quarantined_rows(raw_df, self.rule, run)
            if self.rule.quarantine
            else None
        )
        df = collect_fact(raw_df, self.rule, run)
        return Upsert(self.target, df, run.id, quarantined=quarantined_df)


@dataclass(frozen=True)
class CollectUnion(_BuildingRecipe):
    """Upserts the union of rows from other facts."""

    rule: UnionRule

    @property
    def rereads(self) -> list[str]:
        read_counts = Counter(branch.fact_id for branch in self.rule.branches)
        return [fact_id for fact_id, count in read_counts.items() if count > 1]

    def _change(self, load_fact: FactLoader, raw: RawTables, run: Run) -> Upsert:
        fact_ids = {branch.fact_id for branch in self.rule.branches}
        inputs = {fact_id: load_fact(fact_id) for fact_id in fact_ids}
        df = collect_union(inputs, self.rule, run.id)
        return Upsert(
            self.target, df, run.id, is_grouped=self.rule.deduplication is not None
        )


@dataclass(frozen=True)
class ChopRollup(_BuildingRecipe):
    """Upserts a rollup of the fact ``source_id``.

    With ``retract``, groups that lost rows are also recomputed, and the stored row is deleted for
    any recomputed group that is now empty or fails a filter.
    """

    source_id: str
    rule: Rollup
    retract: bool = False

    @property
    def rereads(self) -> list[str]:
        return [self.source_id] if self.rule.scope == "delta" else []

    def _change(self, load_fact: FactLoader, raw: RawTables, run: Run) -> Upsert:
        source = load_fact(self.source_id)
        groups = find_changed_groups(
            source, self.rule, run.id, with_vacated=self.retract
        )
        df = recompute_groups(source, self.rule, groups, run.id)
        if not self.retract:
            return Upsert(self.target, df, run.id)
        return Upsert(
            self.target,
            df,
            run.id,
            self._stored(load_fact) if groups is None else groups,
        )

    def _stored(self, load_fact: FactLoader) -> DataFrame | None:
        try:
            return load_fact(self.target_id).rows
        except UnknownFactError:
            return None


@dataclass(frozen=True)
class BlendJoin(_BlendingRecipe):
    """Enriches target rows with columns joined from the fact ``source_id``.

    ``follows`` marks the target as the unmaterialized result of another blend, which is expensive
    to scan in full more than once. If ``shared`` is set, the change uses the next patch from that
    iterator, as returned by ``build_shared_shuffle_patches``.
    """

    source_id: str
    rule: JoinRule
    follows: bool = False
    shared: Iterator[JoinedPatch] | None = None

    @property
    def rereads(self) -> list[str]:
        return [self.target_id, self.source_id]

    @property
    def rewrites_all(self) -> bool:
        return self.rule.scope == "full"

    def _change(
        self, load_fact: FactLoader, raw: RawTables, run: Run
    ) -> Update | Rewrite:
        target = load_fact(self.target_id)
        source = load_fact(self.source_id)
        if not self.follows:
            blend = Blend(source, self.rule)
            if self.rewrites_all:
                return Rewrite(
                    target.spec, blend_jointly(target, [blend], run.id), run.id
                )
            if patches := self.shared or build_joined_patches(target, [blend], run.id):
                patch = replace(next(patches), before=target.rows)
                return Update(target.spec, patch.rows, run.id, patch)
        if self.rewrites_all:
            return Rewrite(
                target.spec, blend_join(target, source, self.rule, run.id), run.id
            )
        return Update(
            target.spec, build_join_patch(target, source, self.rule, run.id), run.id
        )


@dataclass(frozen=True)
class BlendWindow(_BlendingRecipe):
    """Computes window columns over the target.

    With ``scope="delta"``, only rows whose values change are written and tagged with the run ID.
    ``is_followed`` indicates that downstream blends scan the result before it is written.
    """

    rule: WindowRule
    scope: str = "full"
    is_followed: bool = False

    @property
    def rereads(self) -> list[str]:
        single_pass = self.rewrites_all and not any(
            c.function for c in self.rule.columns
        )
        return [] if single_pass else [self.target_id]

    @property
    def rewrites_all(self) -> bool:
        return self.scope == "full"

    def _change(
        self, load_fact: FactLoader, raw: RawTables, run: Run
    ) -> Update | Rewrite:
        target = load_fact(self.target_id)
        if not self.rewrites_all:
            return Update(
                target.spec, build_window_patch(target, self.rule, run.id), run.id
            )
        df = blend_window(
            target.rows,
            self.rule,
            key=target.key,
            run_id=run.id,
            read_once=not self.is_followed,
        )
        return Rewrite(target.spec, df, run.id)


@dataclass(frozen=True)
class FusedBlends(_BlendingRecipe):
    """Chains consecutive blends of one fact into a single step, each reading the previous result.

    If ``period`` is set, the fact is partitioned by that period from this step on.
    """

    blends: tuple[_BlendingRecipe, ...]
    period: str | None = None

    @property
    def rereads(self) -> list[str]:
        return [fact_id for blend in self.blends for fact_id in blend.rereads]

    @property
    def rewrites_all(self) -> bool:
        return True

    @property
    def outputs(self) -> list[str]:
        return [name for blend in self.blends for name in blend.outputs]

    def _change(self, load_fact: FactLoader, raw: RawTables, run: Run) -> Rewrite:
        target = load_fact(self.target_id)

        def load_current_fact(fact_id: str) -> Fact:
            return target if fact_id == self.target_id else load_fact(fact_id)

        columns = [*target.columns, *self.outputs]
        leading_joins, remaining = self._joins_and_others(target)
        if joins := [
            Blend(load_fact(blend.source_id), blend.rule) for blend in leading_joins
        ]:
            target = target.changed_to(blend_jointly(target, joins, run.id))
        for position, blend in enumerate(remaining, start=1):
            if isinstance(blend, BlendWindow):
                blend = replace(blend, is_followed=position < len(remaining))
            elif isinstance(blend, BlendJoin):
                blend = replace(blend, follows=True)
            target = target.changed_to(
                blend.change(load_current_fact, raw, run).applied_to(target.rows)
            )
        df = target.rows.select(
            *map(quoted, dict.fromkeys([*columns, *target.columns]))
        )
        return Rewrite(target.spec, df, run.id, self.period)

    def _joins_and_others(
        self, target: Fact
    ) -> tuple[list[BlendJoin], list[_BlendingRecipe]]:
        """Split the blends into joins that can share a shuffle of the stored fact, and the rest."""
        joins, remaining = [], []
        for blend in self.blends:
            is_join = isinstance(blend, BlendJoin) and blend.source_id != self.target_id
            can_run_first = is_join and all(
                _are_independent(other, blend, target) for other in remaining
            )
            (joins if can_run_first else remaining).append(blend)
        return joins, remaining


def _are_independent(window: _BlendingRecipe, join: BlendJoin, target: Fact) -> bool:
    """Return True if neither the window nor the join can read or write the other's outputs."""
    if (
        not isinstance(window, BlendWindow)
        or not window.rewrites_all
        or join.rule.target_grain
    ):
        return False
    window_exprs = window.rule.expressions()
    if set(window.outputs) & set(join.outputs) or any(
        "*" in str(expr) for expr in window_exprs
    ):
        return False
    window_output_df, join_output_df = (
        target.without_rows().select(
            *(lit(None).alias(name) for name in [RUN_ID, *b.outputs])
        )
        for b in (window, join)
    )
    return (
        not prune_to_rule_columns(window_output_df, (), join.rule).columns
        + drop_unreferenced_columns(join_output_df, window_exprs).columns
    )


def build_shared_shuffle_patches(
    joins: Sequence[BlendJoin], load_fact: FactLoader, run: Run
) -> Iterator[JoinedPatch] | None:
    """Return patches for consecutive joins into one fact, or None if they cannot share a shuffle.

    Each patch is valid only if the fact has changed by exactly the preceding patches.
    """
    if any(join.rewrites_all or join.source_id == join.target_id for join in joins):
        return None
    try:
        blends = [Blend(load_fact(join.source_id), join.rule) for join in joins]
        return build_joined_patches(load_fact(joins[0].target_id), blends, run.id)
    except (AnalysisException, RecipeError, UnknownFactError):
        # Defer the error: the failing join raises it in its own step, after earlier joins commit.
        return None


def fuse_blends(recipes: Iterable[Recipe]) -> list[Recipe]:
    """Fuse consecutive blends of a fact into one write if any of them requires a full rewrite.

    Results are unchanged. This is faster when the blends do not read each other's columns, because
    Spark can then prune the earlier blends from the scans that the later ones perform.
    """
    fused = []
    for target, group in groupby(
        recipes, lambda r: isinstance(r, _BlendingRecipe) and r.target
    ):
        steps = tuple(group)
        if target and len(steps) > 1 and any(step.rewrites_all for step in steps):
            names, digests = zip(*((step.name, step.digest) for step in steps))
            steps = (FusedBlends(" + ".join(names), "+".join(digests), target, steps),)
        fused += steps
    return fused
