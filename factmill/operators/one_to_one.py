"""Greedy one-to-one matching: if a row's best candidate is taken, it falls back to the next."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, row_number

from factmill.functions.clock import TimeScale, floor_to_multiple
from factmill.functions.expressions import all_not_null
from factmill.functions.ordering import Ordering, parse_ordering
from factmill.operators.changes import without_keys
from factmill.sources.scratch import stage


def match_one_to_one(
    pairs: DataFrame,
    *,
    group: Sequence[str],
    event_time: str,
    partner: str,
    preference: Ordering,
    block: int,
    pairs_per_task: int = 500_000,
) -> DataFrame:
    """Select pairs in ``preference`` order, skipping any whose event or partner is already matched.

    Within a ``group``, ``event_time`` identifies an event and ``partner`` its candidate match.
    ``preference`` must define a total order over a group's pairs.

    The result is equivalent to a single sequential pass. Mutual best pairs are matched first. The
    rest are split so that no task processes more than one time ``block`` of a group (in days for
    dates, seconds otherwise). Each block resolves all pairs that do not depend on a partner's
    higher-ranked pair in another block. The few that do are retried with shifted block boundaries.
    Each iteration resolves at least the best remaining pair of every group. Once at most
    ``pairs_per_task`` pairs remain in total, the groups are processed without splitting.
    """
    scale = TimeScale.shared_by((pairs, event_time))
    block_width = scale.span(block)
    sort_cols = [term.sort_order() for term in parse_ordering(preference)]
    window = Window.partitionBy(*group, partner).orderBy(*sort_cols)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    best_df, unresolved_df = _find_mutual_best_pairs(
        pairs, ([*group, event_time], [*group, partner]), sort_cols
    )
    matched_dfs = [best_df]
    num_remaining = unresolved_df.count()
    offsets = itertools.cycle((0, block_width // 2))
    while num_remaining:
        fits_one_task = num_remaining <= pairs_per_task
        offset = next(offsets)
        block_start = (
            lit(0)
            if fits_one_task
            else floor_to_multiple(col("_event") + offset, block_width)
        )
        partitioned_df = (
            unresolved_df.withColumn("_event", scale.ticks(event_time))
            .withColumn("_block", block_start)
            .withColumn(
                "_waits", F.min("_block").over(window) != F.max("_block").over(window)
            )
            .repartition(*group, "_block")
            .sortWithinPartitions(*group, "_block", *sort_cols)
        )
        schema = partitioned_df.withColumn("_taken", lit(None).cast("boolean")).schema
        flagged_df = partitioned_df.mapInArrow(
            _make_greedy_matcher(list(group), partner), schema
        )
        flagged_df = stage(
            flagged_df.filter("_taken is not false").select(*pairs.columns, "_taken")
        )
        matched_dfs.append(flagged_df.filter("_taken").drop("_taken"))
        deferred_df = flagged_df.filter("_taken is null").drop("_taken")
        num_remaining = deferred_df.count()
        unresolved_df = without_keys(deferred_df, matched_dfs[-1], [*group, partner])
    return reduce(DataFrame.union, matched_dfs)


def _find_mutual_best_pairs(
    pairs: DataFrame, side_keys: Sequence[Sequence[str]], sort_cols: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs ranked first on both sides, and the pairs that do not conflict with them."""
    flagged_df = pairs.withColumn(
        "_is_best", all_not_null([*itertools.chain(*side_keys)])
    )
    for index, key in enumerate(side_keys):
        window = Window.partitionBy(*key).orderBy(*sort_cols)
        flags = {
            "_is_best": col("_is_best") & (row_number().over(window) == 1),
            f"_has_rival{index}": lead(lit(True), 1, False).over(window),
        }
        flagged_df = flagged_df.withColumns(flags)
    flagged_df = stage(flagged_df)
    best_df = flagged_df.filter("_is_best")
    remaining_df = flagged_df.filter("not _is_best").select(*pairs.columns)
    for index, key in enumerate(side_keys):
        remaining_df = without_keys(
            remaining_df, best_df.filter(f"_has_rival{index}"), key
        )
    return best_df.select(*pairs.columns), stage(remaining_df)


def _make_greedy_matcher(
    group: list[str], partner: str
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a function flagging sorted pairs: matched (true), skipped (false), deferred (null)."""

    def flag_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An event or partner maps to True once matched, or None while a better pair is unresolved.
        current_block = None
        event_states = {}
        partner_states = {}
        for batch in batches:
            blocks = zip(*(batch[name].to_pylist() for name in (*group, "_block")))
            columns = (
                batch[name].to_pylist() for name in ("_event", partner, "_waits")
            )
            flags = []
            for block, event, partner_id, must_defer in zip(blocks, *columns):
                if block != current_block:
                    current_block = block
                    event_states = {}
                    partner_states = {}
                if event_states.get(event) or partner_states.get(partner_id):
                    flags.append(False)
                    continue
                state = (
                    None
                    if must_defer
                    or event in event_states
                    or partner_id in partner_states
                    else True
                )
                event_states[event] = partner_states[partner_id] = state
                flags.append(state)
            yield batch.append_column("_taken", pa.array(flags, pa.bool_()))

    return flag_matches
