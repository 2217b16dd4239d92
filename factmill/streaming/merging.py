"""Merges a batch into a stored fact so that the result does not depend on batch boundaries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from factmill.functions.expressions import quoted
from factmill.model import DayRange, Fact
from factmill.operators.changes import Upsert, with_keys, without_keys
from factmill.operators.dedup import dedup_max
from factmill.operators.stamps import stamp
from factmill.sources.scratch import stage
from factmill.sources.store import FactStore, empty_table

CombineFn = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True, eq=False)
class PendingMerge:
    """An uncommitted merge that replaces a fact's ``before`` rows with the rows of ``change``."""

    stored: Fact
    before: DataFrame
    change: Upsert

    def both_versions(self) -> DataFrame:
        """Union the old and new row versions. Anything derived from either must be recomputed."""
        after_df = self.change.rows
        return after_df.unionByName(self.before.select(*map(quoted, after_df.columns)))

    def revised_fact(self) -> DataFrame:
        """Return the full fact as it will be once the change is committed."""
        return self._revised(self.stored.rows)

    def revised_days(self, column: str, days: DayRange) -> DataFrame:
        """Return the rows of ``revised_fact`` whose ``column`` falls within ``days``."""
        merged_df = self._revised(self.stored.on_days(column, days))
        return Fact(self.stored.spec, merged_df).on_days(column, days)

    def _revised(self, stored_df: DataFrame) -> DataFrame:
        unchanged_df = without_keys(stored_df, self.before, self.change.spec.key)
        return unchanged_df.unionByName(self.change.rows, allowMissingColumns=True)


def prepare_merge(
    store: FactStore,
    batch: Upsert,
    merge_keys: Sequence[str],
    combine_fn: CombineFn = dedup_max,
) -> PendingMerge:
    """Merge a batch with the stored rows that match on ``merge_keys``, without committing.

    ``combine_fn`` reduces rows to one per merge key. If it is order-independent and idempotent,
    like max, neither late-arriving rows nor replayed batches can alter the result. If combining
    changes a row's fact key, the row with the old key is retracted.
    """
    incoming_df = stage(batch.rows)
    if not store.exists(batch.spec.id):
        empty_df = empty_table(store.spark, incoming_df.schema)
        return PendingMerge(
            Fact(batch.spec, empty_df), empty_df, replace(batch, rows=incoming_df)
        )

    stored_fact = store.fact(batch.spec.id)
    before_df = stage(stored_fact.matching(incoming_df, merge_keys))
    # Most rows in a batch are inserts, so shuffle and combine only those that match stored rows.
    versions_df = with_keys(incoming_df, before_df, merge_keys).unionByName(
        before_df.select(*map(quoted, incoming_df.columns))
    )
    combined_df = stage(stamp(combine_fn(versions_df, merge_keys), batch.run_id))
    after_df = without_keys(incoming_df, before_df, merge_keys).unionByName(combined_df)
    keys_can_change = set(merge_keys) != set(batch.spec.key)
    change = replace(
        batch, rows=after_df, retracted=before_df if keys_can_change else None
    )
    return PendingMerge(stored_fact, before_df, change)
