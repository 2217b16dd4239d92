"""Processes the micro-batches of one or more streams as sequential runs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from factmill.functions.expressions import quoted
from factmill.model import Run
from factmill.plans.reading import RecipeLike, read_recipe
from factmill.plans.runner import Runner
from factmill.sources.raw import overlay
from factmill.sources.scratch import stage, staging_scope


@dataclass(frozen=True)
class StreamingInput:
    """Streaming DataFrames that override the raw tables of the same names.

    ``checkpoint`` is the shared directory where Spark records progress, so a restarted query
    resumes where it stopped. The first batch uses ``first_run``; later batches increment its id and
    keep its date range. With a trigger interval in ``every`` (such as ``"5 minutes"``), the query
    runs indefinitely; otherwise it processes the available data and stops.
    """

    streams: Mapping[str, DataFrame]
    checkpoint: str
    first_run: Run = Run(1)
    every: str | None = None


def start_foreach_batch(
    runner: Runner, source: StreamingInput, batch_fn: Callable[[Runner, Run], None]
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with a runner whose raw tables hold each micro-batch.

    The streams are unioned into one query, so runs never overlap. After a failure, Spark replays
    the incomplete batch with the same rows and run id, so ``batch_fn`` must be idempotent.
    """
    aliases = {name: f"table{index}" for index, name in enumerate(source.streams)}
    tagged_streams = (
        df.select(struct("*").alias(aliases[name]))
        for name, df in source.streams.items()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope():
            staged_df = stage(batch_df, runner.spark)
            tables = {
                name: staged_df.filter(isnotnull(alias)).select(f"{quoted(alias)}.*")
                for name, alias in aliases.items()
            }
            run = replace(source.first_run, id=source.first_run.id + batch_id)
            batch_fn(runner.reading(overlay(tables, runner.raw)), run)

    trigger = (
        {"processingTime": source.every} if source.every else {"availableNow": True}
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", source.checkpoint)
        .trigger(**trigger)
        .start()
    )


def stream_recipes(
    runner: Runner, source: StreamingInput, recipes: Sequence[RecipeLike]
) -> StreamingQuery:
    """Apply the recipes to each micro-batch, exactly as in a manually triggered run.

    Each batch replaces stored rows by key. To combine rows across batches instead, use
    ``start_foreach_batch`` with ``merging.prepare_merge``.
    """
    steps = [read_recipe(recipe) for recipe in recipes]
    return start_foreach_batch(
        runner,
        source,
        lambda batch_runner, run: batch_runner.run_all(steps, run, resume=True),
    )
