"""Runs recipes against a namespace of stored facts."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit

from factmill.functions.expressions import quoted
from factmill.functions.registry import register_standard_functions
from factmill.model import Run
from factmill.operators.changes import Change, Upsert
from factmill.operators.checks import run_counts
from factmill.plans.draft import Draft
from factmill.plans.reading import RecipeLike, read_recipe, read_recipe_folder
from factmill.plans.recipes import (
    BlendJoin,
    CollectFact,
    Recipe,
    fuse_blends,
    build_shared_shuffle_patches,
)
from factmill.session import run_concurrently
from factmill.sources.raw import RawTables
from factmill.sources.scratch import staging_scope
from factmill.sources.store import FactStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepReport:
    """The outcome of one recipe. ``run_counts`` is populated only for audited runs."""

    recipe: str
    fact_id: str
    skipped: bool
    run_counts: Sequence[Row] = ()


class _Step(NamedTuple):
    label: str
    recipe: Recipe


class Runner:
    """Applies recipes to the facts in ``namespace``, reading raw tables through ``raw``.

    By default, facts are stored under ``facts`` in the session's warehouse directory and raw tables
    are resolved from its catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str | FactStore | None = None,
        raw: RawTables | None = None,
    ):
        namespace = namespace or f"{spark.conf.get('spark.sql.warehouse.dir')}/facts"
        self.spark = spark
        self.store = (
            namespace
            if isinstance(namespace, FactStore)
            else FactStore(spark, namespace)
        )
        self.raw = raw or spark.table
        register_standard_functions(spark)

    def reading(self, raw: RawTables) -> Runner:
        """Return a runner that uses the same fact store with different raw tables."""
        return Runner(self.spark, self.store, raw)

    def draft(self, run: Run = Run()) -> Draft:
        """Return a sandbox copy of the facts for testing sequences of recipes."""
        return Draft(self.spark, self.raw, run, self.store)

    def change(self, recipe: RecipeLike, run: Run = Run()) -> Change:
        """Build a recipe's uncommitted change, for inspection or a later ``store.commit``."""
        return read_recipe(recipe).change(self.store.fact, self.raw, run)

    def run(
        self, recipe: RecipeLike, run: Run = Run(), *, dry_run: bool = False
    ) -> DataFrame:
        """Apply one recipe and return the stored target.

        With ``dry_run``, leave the target unchanged and return the rows that would be written, each
        with its ``action``: ``insert``, ``replace`` or ``update``. Their keys are not validated.
        """
        recipe = read_recipe(recipe)
        if dry_run:
            return self._with_actions(self.change(recipe, run))
        self.run_all([recipe], run)
        return self.store.read(recipe.target_id)

    def run_all(
        self,
        recipes: Iterable[RecipeLike],
        run: Run = Run(),
        *,
        resume: bool = False,
        audit: bool = False,
        fuse: bool = False,
    ) -> list[StepReport]:
        """Apply recipes in order as one run, with each commit visible to later recipes.

        All recipes are validated first, and each is then committed atomically. With ``resume``,
        steps committed by an interrupted attempt at the same run are skipped. With ``audit``, the
        target's rows are counted by run ID after each step. With ``fuse``, consecutive blends of
        a fact become one step with one write if any of them requires a full rewrite.
        Consecutive joins that remain separate steps still share a shuffle where possible.
        """
        recipes = [read_recipe(recipe) for recipe in recipes]
        steps = [
            _Step(f"{run.id}/{run.start}/{run.end}/{position}/{recipe.digest}", recipe)
            for position, recipe in enumerate(fuse_blends(recipes) if fuse else recipes)
        ]
        groups = list(_group_independent_steps(steps))
        completed = self._finished_steps(groups) if resume else set()

        def run_step(step: _Step) -> StepReport:
            return self._take(step, run, skip=step.label in completed, audit=audit)

        def get_pending_join_target(group: Sequence[_Step]) -> str | None:
            label, recipe = group[0]
            return (
                recipe.target_id
                if isinstance(recipe, BlendJoin) and label not in completed
                else None
            )

        reports = []
        for fact_id, consecutive_groups in groupby(groups, get_pending_join_target):
            pending = list(consecutive_groups)
            if fact_id and len(pending) > 1:
                reports += (
                    join_reports := self._take_joins(
                        [step for (step,) in pending], run, audit
                    )
                )
                pending = pending[len(join_reports) :]
            reports += [
                report
                for group in pending
                for report in run_concurrently(self.spark, run_step, group)
            ]
        return reports

    def run_folder(
        self, folder: str, run: Run = Run(), *, resume: bool = False, fuse: bool = False
    ) -> list[StepReport]:
        """Apply a folder's ``.json`` recipes in file-name order as one audited run."""
        recipes = read_recipe_folder(self.spark, folder)
        return self.run_all(recipes, run, resume=resume, audit=True, fuse=fuse)

    def _finished_steps(self, groups: Sequence[Sequence[_Step]]) -> set[str]:
        """Return the labels of steps that were committed after all of their upstream steps."""
        completed, upstream_commit_time = set(), 0.0
        for group in groups:
            commit_times = {
                label: self.store.committed_at(recipe.target_id, label)
                for label, recipe in group
            }
            completed |= {
                label
                for label, time in commit_times.items()
                if time > upstream_commit_time
            }
            if not completed.issuperset(commit_times):
                break
            upstream_commit_time = max(commit_times.values())
        return completed

    def _take(self, step: _Step, run: Run, skip: bool, audit: bool) -> StepReport:
        if not skip:
            with staging_scope():
                self.store.commit(self.change(step.recipe, run), step.label)
        return self._report(step.recipe, run, skip, audit)

    def _take_joins(
        self, steps: Sequence[_Step], run: Run, audit: bool
    ) -> list[StepReport]:
        """Commit joins into one fact sequentially while they can share a shuffle of that fact."""
        fact_id, reports = steps[0].recipe.target_id, []
        base_version = self.store.fact(fact_id).version
        with staging_scope():
            patches = build_shared_shuffle_patches(
                [step.recipe for step in steps], self.store.fact, run
            )
            for expected_version, (label, recipe) in enumerate(
                steps if patches else (), base_version
            ):
                change = self.change(replace(recipe, shared=patches), run)
                if self.store.fact(fact_id).version != expected_version:
                    break
                self.store.commit(change, label)
                reports.append(self._report(recipe, run, False, audit))
        return reports

    def _report(self, recipe: Recipe, run: Run, skip: bool, audit: bool) -> StepReport:
        counts = (
            run_counts(self.store.read(recipe.target_id)).collect() if audit else ()
        )
        report = StepReport(recipe.name, recipe.target_id, skip, counts)
        log.info("run %d: %s", run.id, report)
        return report

    def _with_actions(self, change: Change) -> DataFrame:
        df, key_columns = change.rows, change.spec.key
        if not isinstance(change, Upsert):
            return df.withColumn("action", lit("update"))
        if not self.store.exists(change.spec.id):
            return df.withColumn("action", lit("insert"))
        stored_keys_df = self.store.read(change.spec.id).selectExpr(
            *map(quoted, key_columns), "true as _known"
        )
        action = expr("if(_known, 'replace', 'insert') as action")
        return df.join(stored_keys_df, key_columns, "left").select(
            *map(quoted, df.columns), action
        )


def _group_independent_steps(steps: Sequence[_Step]) -> Iterator[list[_Step]]:
    """Group consecutive steps that can run concurrently.

    ``CollectFact`` steps with different targets are independent because they read only raw tables.
    """
    group: list[_Step] = []
    for step in steps:
        is_independent = all(
            isinstance(step.recipe, CollectFact)
            and isinstance(other.recipe, CollectFact)
            and other.recipe.target_id != step.recipe.target_id
            for other in group
        )
        if not is_independent:
            yield group
            group = []
        group.append(step)
    if group:
        yield group
