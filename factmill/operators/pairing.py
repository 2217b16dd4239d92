"""Join strategies a blend uses to find candidate pairs of target (``t``) and source (``s``) rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, unix_date, when

from factmill.errors import RecipeError
from factmill.functions.expressions import all_of, validate_choice, quoted, split_list
from factmill.functions.ordering import SortTerm, parse_ordering
from factmill.functions.sql_text import bare_column
from factmill.functions.types import is_temporal
from factmill.model import Keyed
from factmill.operators.active_days import get_day_range
from factmill.operators.as_of_join import DIRECTIONS, as_of_join
from factmill.operators.crowds import (
    RANGE_END,
    RANGE_START,
    RankingCriterion,
    try_reduce_dense_overlaps,
)
from factmill.operators.lookup_join import lookup_join
from factmill.operators.range_join import range_join
from factmill.operators.salted_join import salted_join
from factmill.operators.sieve import candidates
from factmill.sources.scratch import stage

_OPPOSITE_DIRECTION = {
    "backward": "forward",
    "forward": "backward",
    "nearest": "nearest",
}

_CELL = "_cell"


class JoinSide(NamedTuple):
    """One side of a blend: its alias in expressions, its DataFrame and its unique key columns."""

    name: str
    rows: DataFrame
    key: Sequence[str]

    def aliased(self) -> DataFrame:
        return self.rows.alias(self.name)


@dataclass(frozen=True)
class ByKey:
    """Equi-join strategy: every pair that satisfies the conditions is a candidate.

    A blend first tries to interpret its conditions as ``AsOf`` or ``InRange``. Otherwise, one
    condition must be an equality, and the rest are evaluated on every pair with the same join key.
    ``equal`` lists the (target, source) expressions of that key, so that skewed keys can be salted
    across all tasks.
    """

    equal: Sequence[tuple[str, str]] = ()

    def expressions(self) -> list[str]:
        return []

    def shared_columns(self) -> list[str]:
        """Return no columns, since skewed keys must be free to span multiple tasks."""
        return []

    def pairs(self, target: JoinSide, source: JoinSide, condition: Column) -> DataFrame:
        return self._join(target, source, condition, "inner")

    def reached(
        self, target: JoinSide, source: JoinSide, condition: Column
    ) -> DataFrame:
        """Return the target rows that are candidates for at least one source row."""
        return self._join(target, source, condition, "left_semi")

    def sources_for(self, target: JoinSide, source: Keyed) -> DataFrame:
        """Prefilter the source to a superset of the rows that can match the given targets."""
        if not self.equal:
            return source.rows
        return _filter_by_source_keys(target, source.rows, *zip(*self.equal))

    def _join(
        self, target: JoinSide, source: JoinSide, condition: Column, how: str
    ) -> DataFrame:
        target_df = target.aliased()
        source_df = source.aliased()
        joined = target_df.join(source_df, condition, how)
        if _count_nested_loop_joins(joined) > _count_nested_loop_joins(
            target.rows
        ) + _count_nested_loop_joins(source.rows):
            raise RecipeError(
                "this blend has neither an equality between s and t nor a time between two bounds, "
                "and would compare every pair of rows; describe it with `in_range` or `as_of`"
            )
        if not self.equal:
            return joined
        advice = "conditions on time need none if they are described with `in_range` or `as_of`"
        return salted_join(target_df, source_df, self.equal, condition, how, advice)


@dataclass(frozen=True)
class InRange:
    """Range join strategy: candidates have equal ``on`` columns and ``start <= time <= end``.

    ``time`` is evaluated on the side named by ``time_of``, and the bounds on the other side. The
    rule's conditions filter the candidates further.

    ``contenders`` holds ranking criteria for rules that select the best range for each point. Each
    criterion shortlists its top-ranked range, and the preferences choose only from that shortlist,
    regardless of input size. Where many ranges overlap, the rest can then be left out of the join.

    ``key`` holds additional equi-join conditions. If it is set and there are no ``contenders``,
    skewed time bins are salted.
    """

    time_of: str
    time: str
    start: str
    end: str
    cell: int | None = None
    on: Sequence[str] = ()
    contenders: Sequence[RankingCriterion] = ()
    key: ByKey | None = None

    def __post_init__(self):
        validate_choice("side", self.time_of, ("source", "target"))

    def expressions(self) -> list[str]:
        exprs = [*self.on, self.time, self.start, self.end, *chain(*self._equal)]
        for criterion in self.contenders:
            exprs += [
                *split_list(criterion.prefer),
                criterion.start or "",
                criterion.end or "",
            ]
        return exprs

    def shared_columns(self) -> list[str]:
        """Return the columns that have the same name and value on both sides of every pair."""
        column_pairs = [
            (bare_column(left), bare_column(right)) for left, right in self._equal
        ]
        return [
            *self.on,
            *(left for left, right in column_pairs if left and left == right),
        ]

    def pairs(self, target: JoinSide, source: JoinSide, condition: Column) -> DataFrame:
        points, ranges = (
            (source, target) if self.time_of == "source" else (target, source)
        )
        if not self.contenders:
            return self._join(points, ranges, condition)
        range_keys = {
            f"_on{index}": F.expr(expr) for index, (_, expr) in enumerate(self._equal)
        }
        reduced_ranges = try_reduce_dense_overlaps(
            ranges.aliased().withColumns(range_keys).alias(ranges.name),
            on=[*self.on, *range_keys],
            key=ranges.key,
            start=self.start,
            end=self.end,
            contenders=self.contenders,
        )
        if reduced_ranges is None:
            return self._join(points, ranges, condition)
        segment_strategy = replace(self, start=RANGE_START, end=RANGE_END)
        return segment_strategy._join(
            points, ranges._replace(rows=reduced_ranges), condition
        )

    def reached(
        self, target: JoinSide, source: JoinSide, condition: Column
    ) -> DataFrame:
        """Return the target rows that are candidates for at least one source row."""
        if self.time_of == "source":
            matched = self._join(source, target, condition, keep="ranges")
        else:
            matched = self._join(target, source, condition, keep="points")
        return matched.dropDuplicates(list(target.key))

    def sources_for(self, target: JoinSide, source: Keyed) -> DataFrame:
        """Prefilter the source to a superset of the rows that can match the given targets."""
        if (column := self._time_column(source)) is None:
            return source.rows
        return source.on_days(
            column, get_day_range(target.aliased(), self.start, self.end)
        )

    def sources_around(
        self, target: JoinSide, source: Keyed, changed_df: DataFrame
    ) -> DataFrame:
        """Prefilter the source to a superset of the rows sharing a target with ``changed_df``."""
        if (column := self._time_column(source)) is None:
            return source.rows
        first_day, last_day = map(lit, get_day_range(changed_df, quoted(column)))
        start, end = (
            unix_date(F.expr(bound).cast("date")) for bound in (self.start, self.end)
        )
        overlapping_targets = target.aliased().filter(
            (start <= last_day) & (end >= first_day)
        )
        return self.sources_for(target._replace(rows=overlapping_targets), source)

    def nominations(self, pairs: DataFrame) -> list[Column]:
        """Return one rank per ranking criterion, null for pairs the criterion does not cover."""
        return [
            when(c.covers(F.expr(self.time)), c.rank(pairs)) for c in self.contenders
        ]

    def meeting_place(self) -> list[str]:
        """Return the partition key of the joined pairs, which all pairs of one point row share."""
        return [_CELL, *(point_key for point_key, _ in self._keys)]

    def _join(
        self, points: JoinSide, ranges: JoinSide, condition: Column, keep: str = "pairs"
    ) -> DataFrame:
        key_conditions = [
            f"({point_key}) = ({range_key})" for point_key, range_key in self._keys
        ]
        return range_join(
            points.aliased(),
            ranges.aliased(),
            time=self.time,
            start=self.start,
            end=self.end,
            cell=self.cell,
            condition=all_of([*key_conditions, condition]),
            keep=keep,
            salted_on=self._equal if self.key and not self.contenders else None,
            keyed_by=self._keys,
            cell_as=_CELL if keep == "pairs" else None,
        )

    def _time_column(self, source: Keyed) -> str | None:
        """Return the column name if ``time`` is a plain date or timestamp column of the source."""
        time_cols = {
            field.name
            for field in source.without_rows().schema
            if is_temporal(field.dataType)
        }
        column = bare_column(self.time)
        return column if self.time_of == "source" and column in time_cols else None

    @property
    def _keys(self) -> list[tuple[str, str]]:
        """All join keys, as (point, range) expression pairs."""
        point_alias, range_alias = (
            ("t", "s") if self.time_of == "target" else ("s", "t")
        )
        return [
            (f"{point_alias}.{name}", f"{range_alias}.{name}")
            for name in map(quoted, self.on)
        ] + self._equal

    @property
    def _equal(self) -> list[tuple[str, str]]:
        """The join keys from ``key``, as (point, range) expression pairs."""
        step = 1 if self.time_of == "target" else -1
        return [pair[::step] for pair in self.key.equal] if self.key else []


@dataclass(frozen=True)
class AsOf:
    """As-of join strategy: match each row on the ``chooser`` side to the nearest row on the other.

    ``direction`` is the search direction from the ``chooser`` side. Ties in distance are broken by
    ``prefer``, then by the greatest key. When an incremental run determines which targets to
    reprocess, every row in that direction and inside the ``within`` tolerance is a candidate.
    """

    chooser: str
    target_time: str
    source_time: str
    on: Sequence[str] = ()
    source_on: Sequence[str] | None = None
    direction: str = "backward"
    within: int | None = None
    prefer: str | Sequence[str] = ()

    def __post_init__(self):
        validate_choice("side", self.chooser, ("source", "target"))
        validate_choice("direction", self.direction, DIRECTIONS)

    def expressions(self) -> list[str]:
        join_keys = [*self.on, *(self.source_on or ())]
        return [
            *join_keys,
            self.target_time,
            self.source_time,
            *split_list(self.prefer),
        ]

    def shared_columns(self) -> list[str]:
        """Return the columns that have the same name and value on both sides of every pair."""
        return [
            left
            for left, right in zip(self.on, self.source_on or self.on)
            if left == right
        ]

    def pairs(self, target: JoinSide, source: JoinSide, condition: Column) -> DataFrame:
        left, right = (source, target) if self.chooser == "source" else (target, source)
        tie_breakers = [
            SortTerm(quoted(name), descending=True, nulls_first=True)
            for name in right.key
        ]
        prefer = parse_ordering(self.prefer) + tie_breakers
        return self._nearest(left, right, self.direction, prefer)

    def reached(
        self, target: JoinSide, source: JoinSide, condition: Column
    ) -> DataFrame:
        """Return the target rows that are candidates for at least one source row."""
        direction = (
            self.direction
            if self.chooser == "target"
            else _OPPOSITE_DIRECTION[self.direction]
        )
        if self.within is not None or direction == "nearest" or not self.on:
            return self._nearest(target, source, direction, []).drop(source.name)
        # With unbounded tolerance, only the latest (or earliest) source time per key matters.
        agg_func, comparison = (
            ("max", ">=") if direction == "forward" else ("min", "<=")
        )
        join_keys = zip(self.on, self.source_on or self.on)
        key_bounds = source.aliased().groupBy(
            *(col(quoted(name)).alias(alias) for alias, name in join_keys)
        )
        key_bounds = stage(
            key_bounds.agg(F.expr(f"{agg_func}({self.source_time})").alias("_limit"))
        )
        # Filter on the global bound first to avoid shuffling targets that cannot match any key.
        global_bound = key_bounds.selectExpr(f"{agg_func}(_limit) as _horizon")
        target_df = target.aliased().withColumn("_horizon", global_bound.scalar())
        target_df = target_df.filter(
            f"_horizon {comparison} ({self.target_time})"
        ).drop("_horizon")
        target_df = candidates(target_df, key_bounds, self.on)
        joined = lookup_join(
            target_df, key_bounds, self.on, spread_by=target.key
        ).alias(target.name)
        return joined.filter(f"_limit {comparison} ({self.target_time})").drop("_limit")

    def sources_for(self, target: JoinSide, source: Keyed) -> DataFrame:
        """Prefilter the source to a superset of the rows that can match the given targets."""
        join_keys = (
            [*map(quoted, names)] for names in (self.on, self.source_on or self.on)
        )
        return (
            _filter_by_source_keys(target, source.rows, *join_keys)
            if self.on
            else source.rows
        )

    def _nearest(
        self, left: JoinSide, right: JoinSide, direction: str, prefer: list[SortTerm]
    ) -> DataFrame:
        time_by_alias = {"t": self.target_time, "s": self.source_time}
        keys_by_alias = {"t": self.on, "s": self.source_on or self.on}
        matched = as_of_join(
            left.aliased(),
            right.aliased(),
            on=keys_by_alias[left.name],
            right_on=keys_by_alias[right.name],
            left_time=time_by_alias[left.name],
            right_time=time_by_alias[right.name],
            left_key=left.key,
            direction=direction,
            within=self.within,
            prefer=prefer,
            into=right.name,
        )
        return matched.filter(isnotnull(right.name)).alias(left.name)


Pairing = ByKey | InRange | AsOf


def _filter_by_source_keys(
    target: JoinSide,
    source_df: DataFrame,
    target_keys: Sequence[str],
    source_keys: Sequence[str],
) -> DataFrame:
    key_cols = [f"_key{index}" for index in range(len(target_keys))]
    keys_df = stage(
        target.aliased().selectExpr(*target_keys).toDF(*key_cols).distinct()
    )
    keyed_df = source_df.alias("s").withColumns(
        dict(zip(key_cols, map(F.expr, source_keys)))
    )
    return lookup_join(
        candidates(keyed_df, keys_df, key_cols), keys_df, key_cols, "left_semi"
    ).drop(*key_cols)


def _count_nested_loop_joins(df: DataFrame) -> int:
    """Count the Cartesian products and broadcast nested loop joins in the physical plan."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return plan.count("CartesianProduct") + plan.count("BroadcastNestedLoopJoin")
