"""Attributes source fact rows to target fact rows and adds their values as target columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, max_by, struct, when

from factmill.errors import AmbiguousMatchError, RecipeError
from factmill.functions.expressions import (
    EXACT_DECIMAL_TYPE,
    Expression,
    NamedExpressions,
    all_of,
    as_column,
    to_aliased_columns,
    parse_named_expressions,
    validate_choice,
    quoted,
)
from factmill.functions.sql_text import find_referenced_tables
from factmill.functions.types import normalize_types
from factmill.model import Keyed
from factmill.operators.changes import (
    filter_changed_rows,
    require_writable,
    update_columns,
)
from factmill.operators.columns import drop_unreferenced_columns, project
from factmill.operators.dedup import max_of_field
from factmill.operators.lookup_join import lookup_join
from factmill.operators.pairing import AsOf, ByKey, InRange, Pairing, JoinSide
from factmill.operators.plain_conditions import PlainConditions
from factmill.operators.stamps import SCOPES
from factmill.sources.scratch import hold, stage

MAPPINGS = ("all", "best")
SOURCE_SELECTION_MODES = ("single", "collapse", "collapse_any", "best")
CARRY_MODES = ("maxima", "winner")

_PROFILE = "_profile"


@dataclass(frozen=True)
class JoinRule:
    """Configuration for matching source rows ``s`` to target rows ``t``.

    ``pairing`` and ``conditions`` define the candidate pairs. ``preferences`` score each pair:
    scores are compared in order, higher wins, null ranks highest, and ties go to the highest key.
    ``payload`` defines the values computed for each pair.

    ``mapping`` assigns a source row to ``all`` its candidates or only to the ``best``. With
    ``best``, ``carry`` selects the payload and scores to use: their ``maxima`` across all
    candidates, or the values of the top-ranked pair (``winner``).

    ``choice`` controls how a target resolves its assigned source rows: apply ``aggregations``
    (``collapse``), take each column's maximum (``collapse_any``), keep the top-ranked row without
    reassigning the rest (``best``), or raise if there is more than one (``single``).

    With ``scope="delta"``, only targets that are candidates for a source row from the current run
    are recomputed. All source rows are assigned among those targets only, and other targets keep
    their values, so an older source row may be attributed twice. ``only_changes`` also skips
    targets whose values are unchanged, preserving their run stamp. With ``scope="full"``, every
    target is cleared and recomputed.

    ``target_grain`` lists the few target expressions that the rule depends on. Matching runs once
    per distinct combination of their values, and ``t`` then exposes only those columns.
    """

    payload: NamedExpressions
    conditions: Sequence[Expression] = ()
    preferences: Sequence[Expression] = ()
    mapping: str = "all"
    choice: str = "single"
    aggregations: NamedExpressions = ()
    carry: str = "maxima"
    pairing: Pairing = ByKey()
    target_grain: NamedExpressions = ()
    scope: str = "delta"
    only_changes: bool = False
    float_type: str = EXACT_DECIMAL_TYPE

    def __post_init__(self):
        validate_choice("source-to-target mapping", self.mapping, MAPPINGS)
        validate_choice("choice of sources", self.choice, SOURCE_SELECTION_MODES)
        validate_choice("carry", self.carry, CARRY_MODES)
        validate_choice("scope", self.scope, SCOPES)
        if not parse_named_expressions(self.payload):
            raise RecipeError("a blend needs at least one matched expression")
        if self.choice == "collapse" and not parse_named_expressions(self.aggregations):
            raise RecipeError("collapsing sources needs at least one aggregation")
        if self.only_changes and (self.scope == "full" or self.target_grain):
            raise RecipeError("only_changes needs the delta scope and no target grain")
        if (self.ranks_targets or self.ranks_sources) and not self.preferences:
            raise RecipeError("choosing the best match needs at least one preference")
        if (
            isinstance(self.pairing, AsOf)
            and self.preferences
            and not self.ranks_sources
        ):
            raise RecipeError(
                "an as-of blend picks the nearest row and then goes by `prefer`, "
                "so these preferences would decide nothing"
            )
        if self.target_grain and self.mapping == "best":
            raise RecipeError(
                "a target grain merges targets, so no source can pick the best one"
            )
        if isinstance(self.pairing, AsOf) and self.conditions:
            raise RecipeError(
                "an as-of blend takes its keys from `on` and no other conditions"
            )
        if isinstance(self.pairing, InRange) and self.pairing.contenders:
            if self.pairing.time_of == "source":
                uses_best_match_only = (self.mapping, self.carry) == ("best", "winner")
            else:
                uses_best_match_only = (self.mapping, self.choice) == ("all", "best")
            if self.conditions or not uses_best_match_only:
                raise RecipeError(
                    "contenders need a blend without further conditions, "
                    "in which each time takes the values of its best range alone"
                )

    @property
    def outputs(self) -> list[str]:
        """Names of the columns that the blend writes."""
        entries = self.aggregations if self.choice == "collapse" else self.payload
        return [entry.name for entry in parse_named_expressions(entries)]

    @property
    def ranks_targets(self) -> bool:
        """Whether each source row's candidate targets need ranking after the join."""
        return self.mapping == "best" and not self.has_one_pair_per("source")

    @property
    def ranks_sources(self) -> bool:
        """Whether each target's assigned source rows need ranking after the join."""
        return self.choice == "best" and not self.has_one_pair_per("target")

    def has_one_pair_per(self, side: str) -> bool:
        return isinstance(self.pairing, AsOf) and self.pairing.chooser == side


def blend_join(
    target: Keyed, source: Keyed, rule: JoinRule, run_id: int = 0
) -> DataFrame:
    """Return the target with the blended columns. Target rows are never added or removed.

    Both inputs are read more than once, so they should be stored or staged.
    """
    values_df = compute_blended_values(target, source, rule, run_id)
    is_full_refresh = rule.scope == "full"
    if not rule.target_grain:
        return update_columns(
            target.rows, values_df, target.key, run_id, clear_unmatched=is_full_refresh
        )
    target_df = _with_profile(target.rows, rule)
    join = partial(lookup_join, spread_by=target.key)
    blended_df = update_columns(
        target_df,
        values_df,
        [_PROFILE],
        run_id,
        clear_unmatched=is_full_refresh,
        join=join,
    )
    return blended_df.drop(_PROFILE)


def build_join_patch(
    target: Keyed, source: Keyed, rule: JoinRule, run_id: int = 0
) -> DataFrame:
    """Return the key and blended columns for only the targets that are assigned a source row."""
    values_df = compute_blended_values(target, source, rule, run_id)
    if not rule.target_grain:
        return values_df
    target_keys_df = _with_profile(target.rows, rule).select(
        *map(quoted, target.key), _PROFILE
    )
    return lookup_join(
        target_keys_df, values_df, [_PROFILE], spread_by=target.key
    ).drop(_PROFILE)


def find_affected_targets(
    target: Keyed, source: Keyed, rule: JoinRule, run_id: int = 0
) -> DataFrame:
    """Return the target rows that are candidates for a source row written by this run."""
    source_delta = JoinSide("s", source.written_by(run_id), source.key)
    rule = _with_best_pairing(rule, target, source)
    return rule.pairing.reached(
        JoinSide("t", target.rows, target.key), source_delta, all_of(rule.conditions)
    )


def choose_pairing(rule: JoinRule, target: Keyed, source: Keyed) -> Pairing:
    """Return the pairing strategy used to find candidate pairs for these inputs."""
    return _with_best_pairing(rule, target, source).pairing


def _with_best_pairing(rule: JoinRule, target: Keyed, source: Keyed) -> JoinRule:
    """Rewrite plain join conditions as a pairing that generates fewer pairs, where possible."""
    carried_exprs = [
        entry.expression for entry in parse_named_expressions(rule.payload)
    ]
    carried_exprs += rule.preferences if rule.choice == "best" else []
    columns_by_alias = {"t": target.columns, "s": source.columns}
    needs_every_candidate = (rule.mapping, rule.carry) == ("best", "maxima") and any(
        "t" in find_referenced_tables(expression, columns_by_alias)
        for expression in carried_exprs
    )
    if isinstance(rule.pairing, AsOf) and needs_every_candidate:
        raise RecipeError(
            "an as-of blend sees only the nearest target, so it cannot carry the maxima of values "
            'that depend on t; give carry="winner", or state the match as plain conditions'
        )
    if rule.pairing != ByKey():
        return rule
    conditions = PlainConditions(
        rule.conditions, t=target.without_rows(), s=source.without_rows()
    )
    range_pairing = conditions.in_range()
    if "best" in (rule.mapping, rule.choice) and not needs_every_candidate:
        driving_side = "source" if rule.mapping == "best" else "target"
        if as_of := conditions.as_of(driving_side, rule.preferences):
            remaining_preferences = (
                rule.preferences if rule.mapping == rule.choice else ()
            )
            return replace(
                rule, pairing=as_of, conditions=(), preferences=remaining_preferences
            )
        selects_best_range = (
            range_pairing is not None and range_pairing.time_of == driving_side
        )
        if selects_best_range and (
            pruned_pairing := conditions.with_contenders(
                range_pairing, rule.preferences
            )
        ):
            return replace(rule, pairing=pruned_pairing, conditions=(), carry="winner")
    return replace(rule, pairing=range_pairing or conditions.by_key())


def key_with_partition_columns(
    key: Sequence[str], partition_columns: Sequence[str]
) -> list[str]:
    """Return the key with the partition columns moved or appended to the end."""
    return [
        *(name for name in key if name not in partition_columns),
        *partition_columns,
    ]


def compute_blended_values(
    target: Keyed,
    source: Keyed,
    rule: JoinRule,
    run_id: int,
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute the blended columns per target key, or per ``_profile`` if a target grain is set.

    If both sides are co-partitioned by ``partition_columns``, a subset of the pairing's shared
    columns, the result preserves that partitioning and is keyed by ``key_with_partition_columns``.
    """
    require_writable(rule.outputs, target.key)
    if rule.target_grain:
        grain_df = stage(project(target.rows, rule.target_grain).distinct())
        target = Keyed(grain_df, grain_df.columns)
    rule = _with_best_pairing(rule, target, source)
    target = Keyed(prune_to_rule_columns(target.rows, target.key, rule), target.key)
    key = key_with_partition_columns(target.key, partition_columns)
    if rule.scope == "full" or source.wholly_written_by(run_id):
        target_side = JoinSide("t", target.rows, target.key)
        source_df = prune_to_rule_columns(source.rows, source.key, rule)
    elif partition_columns:
        affected_df = find_affected_targets(
            Keyed(target.rows, key), source, rule, run_id
        )
        target_side = JoinSide("t", hold(affected_df), target.key)
        source_df = prune_to_rule_columns(source.rows, source.key, rule)
    else:
        target_side = JoinSide(
            "t", stage(find_affected_targets(target, source, rule, run_id)), target.key
        )
        source_df = stage(
            prune_to_rule_columns(
                rule.pairing.sources_for(target_side, source), source.key, rule
            )
        )

    pairs = _MatchedPairs.scored(
        target_side, JoinSide("s", source_df, source.key), rule, partition_columns
    )
    if rule.ranks_targets:
        pairs = pairs.best_per_source(rule.carry)
    values_df = pairs.per_target(rule).toDF(*key, *rule.outputs)
    if rule.choice == "single" and not rule.has_one_pair_per("target"):
        values_df = _require_single_source(stage(values_df), target.key)

    values_df = normalize_types(
        values_df, rule.outputs, float_type=rule.float_type, wall_clock=False
    )
    if rule.only_changes and set(rule.outputs) <= set(target.columns):
        return filter_changed_rows(values_df, target_side.rows, key)
    if not rule.target_grain:
        return values_df
    grain_key = struct(*map(quoted, target.key)).alias(_PROFILE)
    return stage(values_df.select(grain_key, *map(quoted, rule.outputs)))


def _with_profile(target_df: DataFrame, rule: JoinRule) -> DataFrame:
    """Add the target grain as a struct column, which makes joins on it null-safe."""
    return target_df.withColumn(
        _PROFILE, struct(*to_aliased_columns(rule.target_grain))
    )


def prune_to_rule_columns(
    rows: DataFrame, key: Sequence[str], rule: JoinRule
) -> DataFrame:
    """Select only the key and the columns that the rule may reference."""
    payload = [entry.expression for entry in parse_named_expressions(rule.payload)]
    required_exprs = [
        *key,
        *rule.conditions,
        *rule.preferences,
        *payload,
        *rule.pairing.expressions(),
    ]
    return drop_unreferenced_columns(
        rows, required_exprs + (rule.outputs if rule.only_changes else [])
    )


@dataclass(frozen=True, eq=False)
class _MatchedPairs:
    """Matched source-target pairs. Keys and scores use internal aliases to support self-joins.

    Grouping by ``source_group`` is equivalent to grouping by source row. When the join leaves a
    source row's pairs co-located, it also includes their partition columns to avoid a shuffle.
    """

    rows: DataFrame
    target_key: list[str]
    source_key: list[str]
    source_group: list[str]
    scores: list[str]
    payload: list[str]

    @classmethod
    def scored(
        cls,
        target: JoinSide,
        source: JoinSide,
        rule: JoinRule,
        partition_columns: Sequence[str],
    ) -> _MatchedPairs:
        # Partition columns are equal on both sides, but after an as-of join Spark only tracks
        # the driving side's partitioning.
        side = "t" if rule.has_one_pair_per("target") else "s"
        partition_key = {
            f"_shared{i}": f"{side}.{quoted(name)}"
            for i, name in enumerate(partition_columns)
        }
        non_partition_key = [
            name for name in target.key if name not in partition_columns
        ]
        target_key = {
            f"_target{i}": f"t.{quoted(name)}"
            for i, name in enumerate(non_partition_key)
        } | partition_key
        source_key = {
            f"_source{i}": f"s.{quoted(name)}" for i, name in enumerate(source.key)
        }
        scores = {f"_score{i}": score for i, score in enumerate(rule.preferences)}
        payload = parse_named_expressions(rule.payload)
        pairs_df = rule.pairing.pairs(target, source, all_of(rule.conditions))
        ranks = (
            rule.pairing.nominations(pairs_df)
            if isinstance(rule.pairing, InRange)
            else []
        )
        rank_columns = {f"_nomination{i}": rank for i, rank in enumerate(ranks)}
        source_group = partition_key | source_key
        if isinstance(rule.pairing, InRange) and rule.pairing.time_of == "source":
            join_key = {
                f"_place{i}": expr
                for i, expr in enumerate(rule.pairing.meeting_place())
            }
            source_group = join_key | source_group
        internal_columns = target_key | source_group | scores | rank_columns
        rows = pairs_df.select(
            *(as_column(e).alias(name) for name, e in internal_columns.items()),
            *to_aliased_columns(payload),
        )
        if rank_columns:
            key_order = 1 if rule.pairing.time_of == "source" else -1
            rows = _filter_top_ranked_pairs(
                rows, [*rank_columns], *([*source_group], [*target_key])[::key_order]
            )
        payload_names = [entry.name for entry in payload]
        return cls(
            rows,
            [*target_key],
            [*source_key],
            [*source_group],
            [*scores],
            payload_names,
        )

    def best_per_source(self, carry: str) -> _MatchedPairs:
        """Keep only the pair with the top-ranked target for each source row."""
        value_columns = [*self.scores, *self.payload]
        target_only_key = [
            name for name in self.target_key if name not in self.source_group
        ]
        best_pair_columns = [
            *target_only_key,
            *(value_columns if carry == "winner" else ()),
        ]
        max_aggs = [
            max_of_field(self.rows.schema[name])
            for name in value_columns
            if name not in best_pair_columns
        ]
        best_pair = self._best(best_pair_columns, self.target_key)
        rows = self.rows.groupBy(*self.source_group).agg(best_pair, *max_aggs)
        return replace(self, rows=rows.select("*", "_best.*").drop("_best"))

    def per_target(self, rule: JoinRule) -> DataFrame:
        """Apply ``rule.choice`` and return the target key followed by the output columns."""
        grouped = self.rows.groupBy(*self.target_key)
        if rule.choice == "collapse":
            return grouped.agg(*to_aliased_columns(rule.aggregations))
        if rule.choice == "collapse_any":
            return grouped.agg(
                *(max_of_field(self.rows.schema[name]) for name in self.payload)
            )
        if rule.ranks_sources:
            best_df = grouped.agg(self._best(self.payload, self.source_key))
            return best_df.select(*self.target_key, "_best.*")
        return self.rows.select(*self.target_key, *map(quoted, self.payload))

    def _best(self, columns: Sequence[str], tie_breakers: Sequence[str]) -> Column:
        """Build an aggregate selecting ``columns`` from the top-scoring pair. Null ranks highest."""
        scores = [f"{score} is null, {score}" for score in self.scores]
        sort_key = F.expr(f"struct({', '.join([*scores, *tie_breakers])})")
        return max_by(struct(*map(quoted, columns)), sort_key).alias("_best")


def _filter_top_ranked_pairs(
    pairs_df: DataFrame,
    rank_columns: Sequence[str],
    time_key: Sequence[str],
    range_key: Sequence[str],
) -> DataFrame:
    """Keep the pairs that rank highest for their ``time_key`` in at least one rank column.

    Heavily overlapping ranges are already pruned, so each window partition has only a few pairs.
    """
    sort_keys = [
        when(isnotnull(rank), struct(rank, *range_key)) for rank in rank_columns
    ]
    top_rank_flags = [
        sort_key == F.max(sort_key).over(Window.partitionBy(*time_key))
        for sort_key in sort_keys
    ]
    return (
        pairs_df.withColumn("_leads", reduce(or_, top_rank_flags))
        .filter("_leads")
        .drop("_leads", *rank_columns)
    )


def _require_single_source(
    matches_df: DataFrame, target_key: Sequence[str]
) -> DataFrame:
    source_counts_df = matches_df.groupBy(*map(quoted, target_key)).agg(
        count("*").alias("n_sources")
    )
    conflicts_df = source_counts_df.filter("n_sources > 1")
    if example := conflicts_df.first():
        raise AmbiguousMatchError(
            f"a target receives several source rows, such as {example.asDict()}; "
            "choose how to combine them: collapse, collapse_any or best",
            matches_df,
            conflicts_df,
        )
    return matches_df
