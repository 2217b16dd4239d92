"""Apply recipes without writing to the fact store, for dry runs and ad hoc reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factmill.errors import UnknownFactError
from factmill.functions.registry import register_standard_functions
from factmill.model import Fact, Run
from factmill.operators.changes import Change
from factmill.plans.reading import RecipeLike, read_recipe
from factmill.session import configure
from factmill.sources.raw import RawTables
from factmill.sources.scratch import stage_all
from factmill.sources.store import FactStore


class Draft:
    """A preview of the facts after applying recipes in one run, starting from ``store`` if given.

    Facts are evaluated lazily so Spark can optimise across recipes. A fact is materialised when a
    recipe needs to read it more than once. Keys are not validated and row ids are not assigned.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_tables: RawTables,
        run: Run = Run(),
        store: FactStore | None = None,
    ):
        register_standard_functions(configure(spark))
        self._raw = raw_tables
        self._run = run
        self._store = store
        self._changed: dict[str, Fact] = {}
        self._lazy: set[str] = set()

    def apply(self, *recipes: RecipeLike) -> Draft:
        """Apply the recipes in order, so each can read the results of earlier ones."""
        for recipe in [read_recipe(recipe) for recipe in recipes]:
            change = self.change(recipe)
            if self._knows(recipe.target_id):
                existing = self.fact(recipe.target_id)
                self._changed[recipe.target_id] = existing.changed_to(
                    change.applied_to(existing.rows)
                )
            else:
                self._changed[recipe.target_id] = Fact(
                    change.spec, change.applied_to(None)
                )
            self._lazy.add(recipe.target_id)
        return self

    def change(self, recipe: RecipeLike) -> Change:
        """Return the change a recipe would make to the draft, without applying it."""
        recipe = read_recipe(recipe)
        self.staged(*recipe.rereads)
        return recipe.change(self.fact, self._raw, self._run)

    def fact(self, fact_id: str) -> Fact:
        if not self._knows(fact_id):
            raise UnknownFactError(f"no earlier recipe builds the fact {fact_id!r}")
        return self._changed.get(fact_id) or self._store.fact(fact_id)

    def read(self, fact_id: str) -> DataFrame:
        return self.fact(fact_id).rows

    def staged(self, *fact_ids: str) -> list[DataFrame]:
        """Return the facts as DataFrames, materialising any lazy ones to avoid recomputation."""
        lazy_ids = sorted(self._lazy.intersection(fact_ids))
        for fact_id, staged_df in zip(lazy_ids, stage_all(*map(self.read, lazy_ids))):
            self._changed[fact_id] = self._changed[fact_id].changed_to(staged_df)
            self._lazy.remove(fact_id)
        return [self.read(fact_id) for fact_id in fact_ids]

    def _knows(self, fact_id: str) -> bool:
        return fact_id in self._changed or (
            self._store is not None and self._store.exists(fact_id)
        )
