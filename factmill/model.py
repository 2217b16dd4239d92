"""Core data model: facts, their keys, and the runs that write them."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit

from factmill.errors import RecipeError
from factmill.functions.expressions import quoted

RUN_ID = "run_id"
ROW_ID = "row_id"

FACT_ID = re.compile(r"[^\W_]\w*")
PERIODS = ("day", "week", "month", "quarter", "year")


@dataclass(frozen=True)
class Run:
    """A single load: the id recorded on the rows it writes and its date range ``[start, end)``."""

    id: int = 0
    start: dt.date = dt.date(1900, 1, 1)
    end: dt.date = dt.date(2100, 1, 1)

    @classmethod
    def between(cls, run_id: int, start: str, end: str) -> Run:
        """Build a run from ISO dates."""
        return cls(run_id, dt.date.fromisoformat(start), dt.date.fromisoformat(end))


@dataclass(frozen=True)
class FactSpec:
    """Identity and storage layout of a fact table.

    The key consists of the entity columns, the date column and, for interval facts, the expiry
    column. It is unique and non-null. Files are partitioned by the ``period`` of the date column,
    and a change rewrites only the affected partitions. With ``row_ids``, every inserted row gets a
    ``row_id``.
    """

    id: str
    entity: tuple[str, ...]
    date: str
    expire: str | None = None
    period: str = "month"
    row_ids: bool = False

    def __post_init__(self):
        check_fact_id(self.id)
        if self.period not in PERIODS:
            raise RecipeError(
                f"unknown period {self.period!r}; use one of {', '.join(PERIODS)}"
            )
        if len(set(self.key)) != len(self.key):
            raise RecipeError(
                f"the key of fact {self.id!r} names a column twice: {self.key}"
            )

    @property
    def key(self) -> list[str]:
        return [*self.entity, self.date, *([self.expire] if self.expire else [])]


class DayRange(NamedTuple):
    """An inclusive range of days since the Unix epoch. It is empty if either bound is None."""

    first: int | None
    last: int | None

    def hold(self, time_col: Column) -> Column:
        """Build a range filter on a date or timestamp column that supports predicate pushdown."""
        if None in self:
            return lit(False)
        start, end = (
            date_from_unix_date(lit(day)) for day in (self.first, self.last + 1)
        )
        return (time_col >= start) & (time_col < end)


class Keyed:
    """A DataFrame and its key columns, for blending data that is not a fact table.

    The methods filter the DataFrame. Stored facts implement them with file pruning.
    """

    def __init__(self, rows: DataFrame | None, key: Sequence[str]):
        self._rows, self.key = rows, list(key)

    @staticmethod
    def of(rows: Keyed | DataFrame) -> Keyed:
        """Coerce to ``Keyed``, for operators that need no key and also accept a plain DataFrame."""
        return rows if isinstance(rows, Keyed) else Keyed(rows, ())

    @property
    def rows(self) -> DataFrame:
        return self._rows

    @property
    def columns(self) -> list[str]:
        return self.rows.columns

    def without_rows(self) -> DataFrame:
        """Return an empty DataFrame with the same schema, for resolving expression types."""
        return self.rows.limit(0)

    def written_by(self, run_id: int) -> DataFrame:
        """Return the rows last written by exactly this run. Skipped runs are not backfilled."""
        return self.rows.filter(col(RUN_ID) == run_id)

    def wholly_written_by(self, run_id: int) -> bool:
        """Return whether the run wrote every row, in which case change detection is unnecessary."""
        return self.rows.filter(col(RUN_ID) != run_id).isEmpty()

    def displaced_by(self, run_id: int) -> DataFrame | None:
        """Return the previous versions of rows the run updated or deleted, or None if unknown."""
        return None

    def on_days(self, time_col: str, day_range: DayRange) -> DataFrame:
        """Return the rows whose date or timestamp ``time_col`` falls within ``day_range``."""
        return self.rows.filter(day_range.hold(col(quoted(time_col))))


class Fact(Keyed):
    """The rows of a fact table together with its spec."""

    def __init__(self, spec: FactSpec, rows: DataFrame | None):
        super().__init__(rows, spec.key)
        self.spec = spec

    def changed_to(self, rows: DataFrame) -> Fact:
        """Return a fact with the given rows that retains the original for change tracking."""
        return _ChangedFact(self, rows)


class _ChangedFact(Fact):
    def __init__(self, before: Fact, rows: DataFrame):
        super().__init__(before.spec, rows)
        self._before = before

    def changed_to(self, rows: DataFrame) -> Fact:
        return _ChangedFact(self._before, rows)

    def displaced_by(self, run_id: int) -> DataFrame:
        superseded_df = get_superseded_rows(
            self._before.rows, self.rows, self.key, run_id
        )
        if (prior_superseded_df := self._before.displaced_by(run_id)) is None:
            return superseded_df
        return superseded_df.unionByName(prior_superseded_df)


def get_superseded_rows(
    before: DataFrame, after: DataFrame, key: Sequence[str], run_id: int
) -> DataFrame:
    """Return the rows of ``before`` that were deleted, or rewritten by the run, in ``after``."""
    unchanged_keys = after.filter(col(RUN_ID) != run_id).select(*map(quoted, key))
    return before.join(unchanged_keys, list(key), "left_anti").select(
        *map(quoted, before.columns)
    )


def check_fact_id(fact_id: str) -> str:
    """Validate that ``fact_id`` is safe to use as a directory name, and return it."""
    if not isinstance(fact_id, str) or not FACT_ID.fullmatch(fact_id):
        raise RecipeError(
            f"a fact id is made of letters, digits and underscores, not {fact_id!r}"
        )
    return fact_id
