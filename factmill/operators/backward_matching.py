"""One-to-one backward as-of matching, nearest first, without materializing candidate pairs.

Greedily matching the nearest pairs is equivalent to processing the left rows in time order and
assigning each the latest unmatched event. A single sweep with a stack of events is therefore
enough, as in bracket matching. Each time block is processed independently: a left row is deferred
only if the stack is empty and its lookback range starts before the block. Deferred rows are
retried in the next pass with much larger blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit

from factmill.functions.clock import TimeScale, floor_to_multiple
from factmill.functions.expressions import Expression, all_not_null
from factmill.operators.changes import without_keys
from factmill.operators.lookup_join import lookup_join
from factmill.sources.scratch import stage

_BLOCK_GROWTH_FACTOR = 32


def match_backwards(
    left_df: DataFrame,
    events_df: DataFrame,
    *,
    group: Sequence[str],
    seeker: str,
    earliest: Expression,
    latest: Expression,
    event_time: str,
    block: int,
) -> DataFrame:
    """Return the left rows matched to an event in [``earliest``, ``latest``], with the event time.

    Within a ``group``, the ``seeker`` column identifies a left row and ``event_time`` identifies an
    event. Pairs are matched in order of distance from ``latest``, with ties going to the higher
    ``seeker`` value. ``block`` is the initial block size (days for dates, otherwise seconds) and
    only affects performance. Each pass scans every row once, and the number of passes is
    logarithmic in the time span of the left rows.
    """
    time_scale = TimeScale.shared_by(
        (events_df, event_time), (left_df, earliest), (left_df, latest)
    )
    range_columns = {
        "_from": time_scale.ticks(earliest),
        "_ticks": time_scale.ticks(latest),
    }
    pending_df = stage(
        left_df.withColumns(range_columns)
        .filter(all_not_null(group))
        .filter("_from <= _ticks")
    )
    available_df = events_df.select(
        *group, time_scale.ticks(event_time).alias("_ticks")
    )
    matched_dfs = [pending_df.withColumn("_match", col("_ticks")).limit(0)]
    block_size = time_scale.span(block)
    while (origin := pending_df.agg(F.min("_from")).first()[0]) is not None:
        bounds_df = stage(
            pending_df.groupBy(*group).agg(F.min("_from"), F.max("_ticks"))
        )
        available_df = lookup_join(
            available_df, bounds_df.toDF(*group, "_first", "_last"), group
        )
        available_df = stage(
            available_df.filter("_ticks between _first and _last").select(
                *group, "_ticks"
            )
        )
        sorted_df = (
            pending_df.unionByName(available_df, allowMissingColumns=True)
            .withColumn(
                "_block", floor_to_multiple(col("_ticks") - origin, block_size) + origin
            )
            .repartition(*group, "_block")
            .sortWithinPartitions(
                *group, "_block", "_ticks", isnotnull("_from"), desc(seeker)
            )
        )
        result_columns = {
            "_match": lit(None).cast("long"),
            "_waits": lit(None).cast("boolean"),
        }
        sweep_df = sorted_df.mapInArrow(
            _make_sweep_matcher(list(group)),
            sorted_df.withColumns(result_columns).schema,
        )
        sweep_df = stage(sweep_df.filter("_match is not null or _waits"))
        matched_dfs.append(
            sweep_df.filter("not _waits").select(*matched_dfs[0].columns)
        )
        pending_df = sweep_df.filter("_waits").select(*pending_df.columns)
        available_df = without_keys(
            available_df,
            matched_dfs[-1].withColumn("_ticks", col("_match")),
            available_df.columns,
        )
        block_size *= _BLOCK_GROWTH_FACTOR
    result_df = reduce(DataFrame.union, matched_dfs)
    return result_df.select(
        *left_df.columns, time_scale.time(col("_match")).alias(event_time)
    )


def _make_sweep_matcher(
    group: list[str],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that adds each left row's match, if any, and deferral flag."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block_key, event_stack = None, []
        for batch in batches:
            block_keys = zip(*(batch[name].to_pylist() for name in (*group, "_block")))
            columns = (batch[name].to_pylist() for name in ("_ticks", "_from"))
            matches, deferred_flags = [], []
            for block_key, ticks, earliest in zip(block_keys, *columns):
                if block_key != current_block_key:
                    current_block_key, event_stack = block_key, []
                if earliest is None:
                    event_stack.append(ticks)
                has_match = (
                    earliest is not None
                    and bool(event_stack)
                    and event_stack[-1] >= earliest
                )
                deferred_flags.append(not event_stack and earliest < block_key[-1])
                matches.append(event_stack.pop() if has_match else None)
            result_batch = batch.append_column("_match", pa.array(matches, pa.int64()))
            yield result_batch.append_column(
                "_waits", pa.array(deferred_flags, pa.bool_())
            )

    return match_batches
