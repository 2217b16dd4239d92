"""Streaming jobs that incrementally maintain the same call centre facts as a single batch run.

Rows may arrive out of order, late or duplicated. Every job is safe to interrupt: merges are
idempotent, and calls are committed last because their previous versions determine what else needs
refreshing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from factmill.jobs.workspace import (
    RAW_SCHEMAS,
    YEAR_2020,
    build_outcome_amounts_recipe,
    recipe,
    load_recipe_document,
)
from factmill.model import RUN_ID, Keyed, Run
from factmill.operators.active_days import get_day_range, days_around
from factmill.operators.blend_window import blend_window
from factmill.operators.changes import Upsert, with_keys
from factmill.operators.dedup import dedup_max, dedup_preferred
from factmill.operators.joint_blend import Blend, blend_jointly
from factmill.operators.lookup_join import is_broadcastable, lookup_join
from factmill.operators.rollup import chop_rollup, get_distinct_groups
from factmill.plans.runner import Runner
from factmill.session import run_concurrently
from factmill.sources.scratch import stage, stage_all
from factmill.streaming.merging import PendingMerge, prepare_merge
from factmill.streaming.runs import StreamingInput, start_foreach_batch

_CALL_KEY = ["call_id"]
_ENTITIES = ["agent_id", "customer_id"]
_CALL_TIME = "time_call_start"
_DISPOSITION_TIME = "time_disposition_made"
_CALL_DAY = f"date({_CALL_TIME})"
_DISPOSITION_DAY = f"date({_DISPOSITION_TIME})"

# A batch with at least this share of all calls affects most of the others, so a full refresh is
# cheaper than finding the affected calls.
_LARGE_BATCH_RATIO = 1 / 3


def create_landing_feed(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str],
    checkpoint: str,
    first_run: Run = YEAR_2020,
    *,
    every: str | None = None,
    files_per_batch: int = 10_000,
) -> StreamingInput:
    """Stream the Parquet files in ``<folder>/<table>`` using the declared raw schemas."""
    streams = {
        table: spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder}/{table}")
        for table in tables
    }
    return StreamingInput(streams, checkpoint, first_run, every)


def stream_calls(runner: Runner, feed: StreamingInput) -> StreamingQuery:
    """Maintain ``calls`` from the ``calltable`` stream."""
    return start_foreach_batch(runner, feed, _process_calls_batch)


def stream_enriched_calls(runner: Runner, feed: StreamingInput) -> StreamingQuery:
    """Maintain the blended ``calls`` from ``calltable``, ``calldispositions`` and ``outcomes``."""
    return start_foreach_batch(runner, feed, _process_enriched_calls_batch)


def stream_agent_calls(runner: Runner, feed: StreamingInput) -> StreamingQuery:
    """Maintain the ``agent_calls`` summary from ``calltable`` and ``calldispositions``."""
    return start_foreach_batch(runner, feed, _process_agent_calls_batch)


def stream_latest_snapshots(runner: Runner, feed: StreamingInput) -> StreamingQuery:
    """Maintain ``crm_latest``, the latest snapshot per customer, from the ``crm`` stream."""
    return start_foreach_batch(runner, feed, _process_snapshots_batch)


def _process_calls_batch(runner: Runner, run: Run) -> None:
    runner.store.commit(_prepare_calls_upsert(runner, run).change)


def _process_snapshots_batch(runner: Runner, run: Run) -> None:
    document = load_recipe_document(
        "collect_crm", incremental_update_on=None, deduplication=None
    )
    document["ingredients"]["filter_conjunctions"].append("date_data is not null")
    document["target_fact"]["id"] = "crm_latest"
    batch = runner.change(document, run)
    merge_key = ["customer_id"]
    batch = replace(batch, rows=_get_latest_snapshots(batch.rows, merge_key))
    runner.store.commit(
        prepare_merge(runner.store, batch, merge_key, _get_latest_snapshots).change
    )


def _get_latest_snapshots(snapshots: DataFrame, identity: Sequence[str]) -> DataFrame:
    daily_snapshots = dedup_max(snapshots, [*identity, "date_data"])
    return dedup_preferred(daily_snapshots, identity, "date_data desc")


def _process_agent_calls_batch(runner: Runner, run: Run) -> None:
    """Recompute the batch's affected agent-days; a disposition only affects its own agent-day."""
    store = runner.store
    rollup = recipe("rollup_agent_calls", scope="full")
    calls, new_dispositions = run_concurrently(
        runner.spark,
        lambda step: step(runner, run),
        [_prepare_calls_upsert, _merge_dispositions],
    )
    days = stage(
        _get_affected_days(
            "agent_id", calls, new_dispositions, _DISPOSITION_DAY
        ).distinct()
    )
    day_range = get_day_range(days, "day")
    dispositions = store.fact("dispositions")
    call_columns = [*_CALL_KEY, "agent_id", "customer_id", _CALL_TIME, "time_call_end"]
    affected_calls, affected_dispositions = stage_all(
        _filter_by_agent_days(
            calls.revised_days(_CALL_TIME, day_range).select(*call_columns),
            _CALL_DAY,
            days,
        ),
        _filter_by_agent_days(
            dispositions.on_days(_DISPOSITION_TIME, day_range), _DISPOSITION_DAY, days
        ),
    )
    source = Keyed(affected_dispositions, dispositions.key)
    blended_calls = _recompute_blends(affected_calls, run, blend_dispositions=source)
    summary = chop_rollup(blended_calls, rollup.rule, run.id)
    previous_groups = get_distinct_groups(calls.before, rollup.rule)
    store.commit(Upsert(rollup.target, summary, run.id, retracted=previous_groups))
    store.commit(calls.change)


def _process_enriched_calls_batch(runner: Runner, run: Run) -> None:
    """Recompute the blends affected by the batch and commit the calls that changed."""
    steps = [_prepare_calls_upsert, _merge_dispositions, _merge_outcomes]
    calls, new_dispositions, new_outcomes = run_concurrently(
        runner.spark, lambda step: step(runner, run), steps
    )
    upsert_count = calls.change.rows.count()
    if (
        upsert_count
        and upsert_count
        >= (upsert_count + calls.stored.rows.count()) * _LARGE_BATCH_RATIO
    ):
        inputs = _get_full_refresh_inputs(runner, calls)
    else:
        inputs = _get_incremental_inputs(runner, calls, new_dispositions, new_outcomes)
    refreshed = _refresh_blends(*inputs, run).drop(
        *map(_distance_column_name, _ENTITIES)
    )
    runner.store.commit(replace(calls.change, rows=refreshed))


def _get_full_refresh_inputs(
    runner: Runner, calls: PendingMerge
) -> tuple[DataFrame, Keyed, Keyed]:
    """Return all calls, marked as affected, with all dispositions and outcomes."""
    all_calls = calls.revised_fact()
    if not is_broadcastable(calls.before):
        all_calls = stage(all_calls)
    affected_calls = all_calls.withColumns(
        {_distance_column_name(entity): lit(0) for entity in _ENTITIES}
    )
    return (
        affected_calls,
        runner.store.fact("dispositions"),
        runner.store.fact("outcomes"),
    )


def _get_incremental_inputs(
    runner: Runner,
    calls: PendingMerge,
    new_dispositions: DataFrame,
    new_outcomes: DataFrame,
) -> tuple[DataFrame, Keyed, Keyed]:
    """Return the calls on or near affected days, with their candidate dispositions and outcomes.

    A change propagates at most to the agent's or customer's previous and next active day. Calls up
    to two active days away are loaded, so that those one active day away are recomputed with all
    their neighbours present.
    """
    all_calls = calls.revised_fact()

    def get_nearby_days(entity: str, new_rows: DataFrame, day: str) -> DataFrame:
        affected_days = _get_affected_days(entity, calls, new_rows, day)
        days = days_around(all_calls, affected_days, entity, _CALL_DAY, reach=2)
        return days.withColumnRenamed("distance", _distance_column_name(entity))

    agent_days, customer_days = stage_all(
        get_nearby_days("agent_id", new_dispositions, _DISPOSITION_DAY),
        get_nearby_days("customer_id", new_outcomes, "date_outcome"),
    )
    distance_columns = [_distance_column_name(entity) for entity in _ENTITIES]
    dispositions = runner.store.fact("dispositions")
    outcomes = runner.store.fact("outcomes")
    day_range = get_day_range(
        agent_days.select("day").union(customer_days.select("day")), "day"
    )
    nearby_calls = calls.revised_days(_CALL_TIME, day_range).withColumn(
        "day", expr(_CALL_DAY)
    )
    for entity, days in (("agent_id", agent_days), ("customer_id", customer_days)):
        nearby_calls = lookup_join(
            nearby_calls, days, [entity, "day"], "left", spread_by=_CALL_KEY
        )
    nearby_calls, candidate_dispositions, candidate_outcomes = stage_all(
        nearby_calls.dropna(how="all", subset=distance_columns).drop("day"),
        _filter_by_agent_days(
            dispositions.on_days(_DISPOSITION_TIME, day_range),
            _DISPOSITION_DAY,
            agent_days,
        ),
        with_keys(outcomes.rows, customer_days, ["customer_id"]),
    )
    return (
        nearby_calls,
        Keyed(candidate_dispositions, dispositions.key),
        Keyed(candidate_outcomes, outcomes.key),
    )


def _refresh_blends(
    nearby_calls: DataFrame, dispositions: Keyed, outcomes: Keyed, run: Run
) -> DataFrame:
    """Recompute the blended columns and return only the calls that are new or changed."""
    neighbour_rule = recipe("blend_neighbour_calls").rule
    entity_by_column = {
        **dict.fromkeys(neighbour_rule.outputs, "agent_id"),
        **dict.fromkeys(recipe("blend_dispositions").rule.outputs, "agent_id"),
        **dict.fromkeys(recipe("blend_outcomes").rule.outputs, "customer_id"),
    }
    stored_columns = [name for name in entity_by_column if name in nearby_calls.columns]

    calls = nearby_calls.withColumn("_old", struct(RUN_ID, *stored_columns)).drop(
        *stored_columns
    )
    calls = _recompute_blends(
        calls, run, blend_dispositions=dispositions, blend_outcomes=outcomes
    )
    calls = blend_window(
        calls, neighbour_rule, key=_CALL_KEY, run_id=run.id, read_once=True
    )

    # Boundary calls keep their stored values: they are only context and may be missing neighbours.
    resolved_columns = {
        name: expr(
            f"if({_distance_column_name(entity_by_column[name])} <= 1, {name}, _old.{name})"
        )
        for name in stored_columns
    }
    change_conditions = [
        f"_old.{RUN_ID} = {run.id}",
        *(f"not {name} <=> _old.{name}" for name in stored_columns),
    ]
    columns = dict.fromkeys([*nearby_calls.columns, *entity_by_column])
    return (
        calls.withColumns(resolved_columns)
        .filter(" or ".join(change_conditions))
        .select(*columns)
    )


def _recompute_blends(calls: DataFrame, run: Run, **sources: Keyed) -> DataFrame:
    """Fully recompute the built-in blend recipes named by the keys of ``sources``."""
    blends = [
        Blend(source, recipe(name, scope="full").rule)
        for name, source in sources.items()
    ]
    return blend_jointly(Keyed(calls, _CALL_KEY), blends, run.id)


def _prepare_calls_upsert(runner: Runner, run: Run) -> PendingMerge:
    return prepare_merge(
        runner.store, runner.change(recipe("collect_calls"), run), _CALL_KEY
    )


def _merge_dispositions(runner: Runner, run: Run) -> DataFrame:
    """Commit the batch's dispositions and return them."""
    batch = runner.change(recipe("collect_dispositions"), run)
    change = prepare_merge(runner.store, batch, batch.spec.key).change
    runner.store.commit(change)
    return change.rows


def _merge_outcomes(runner: Runner, run: Run) -> DataFrame:
    """Commit the batch's outcomes and return them.

    A sum of distinct amounts cannot be updated incrementally from the total alone, so the amounts
    are stored in a separate fact and the affected days are re-aggregated.
    """
    runner.run_all(
        [build_outcome_amounts_recipe(), recipe("rollup_outcome_amounts")], run
    )
    return runner.store.fact("outcomes").written_by(run.id)


def _get_affected_days(
    entity: str, calls: PendingMerge, new_rows: DataFrame, day: str
) -> DataFrame:
    """Return (entity, day) pairs for ``new_rows`` and the old and new versions of changed calls."""
    call_days = calls.both_versions().selectExpr(entity, f"{_CALL_DAY} as day")
    return call_days.union(new_rows.selectExpr(entity, day))


def _filter_by_agent_days(rows: DataFrame, day: str, days: DataFrame) -> DataFrame:
    rows_with_day = rows.withColumn("day", expr(day))
    return lookup_join(rows_with_day, days, ["agent_id", "day"], "left_semi").drop(
        "day"
    )


def _distance_column_name(entity: str) -> str:
    return f"_distance_by_{entity}"
