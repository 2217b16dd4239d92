"""Jobs that enrich calls with point-in-time customer state and related events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import last

from factmill.jobs.subscriptions import compute_holding_deltas, build_holdings_history
from factmill.jobs.workspace import (
    RECORDINGS_BY_TIME,
    YEAR_2020,
    draft,
    create_runner,
    recipe,
    recipes,
)
from factmill.model import FactSpec, Keyed, Run
from factmill.operators.as_of_join import as_of_join
from factmill.operators.changes import Upsert
from factmill.operators.colocation import apply_per_key
from factmill.operators.joint_blend import Blend, blend_in_place
from factmill.operators.sliding_join import sliding_join
from factmill.plans.reading import read_recipe_folder
from factmill.sources.scratch import stage, stage_all, staging_scope

CALL_CONTEXT = FactSpec("call_context", entity=("call_id",), date="time_call_start")

_SECONDS_PER_DAY = 86_400


def join_crm_as_of_call(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Join each call to the customer's CRM snapshot as of the call date."""
    calls, crm = draft(spark, data_dir, run, "collect_calls", "collect_crm").staged(
        "calls", "crm"
    )
    return with_snapshot(calls, crm).select(
        "call_id", "customer_id", "date_data", "num_attrib", "cat_attrib"
    )


def join_products_at_call(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Join each call to a summary of the customer's active subscriptions on the call date."""
    facts = draft(spark, data_dir, run, "collect_calls", "collect_ownership")
    calls, holdings = stage_all(
        facts.read("calls"), build_holdings_history(facts.read("ownership"))
    )
    summary_columns = ["cnt_subscriptions", "cnt_products", "date_first_subscribed"]
    return _join_as_of_call_day(calls, holdings, "date_from", summary_columns).select(
        "call_id", *summary_columns
    )


def join_recent_crm_maxima(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Join each call to the maximum of each CRM attribute over the customer's last 90 days."""
    facts = draft(
        spark, data_dir, run, "collect_calls", "collect_crm", "blend_recent_crm_maxima"
    )
    return facts.read("calls").select(
        "call_id", "date_data", "num_attrib", "cat_attrib"
    )


def join_recording_lookup(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Join each call to its first recording."""
    blend = recipe("blend_recordings")
    facts = draft(
        spark, data_dir, run, "collect_calls", "collect_first_recordings"
    ).apply(blend)
    return facts.read("calls").select("call_id", *blend.rule.outputs)


def join_recordings_by_time(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Match each recording to the nearest call starting within five seconds, ignoring call ids."""
    facts = draft(spark, data_dir, run).apply(
        *read_recipe_folder(spark, RECORDINGS_BY_TIME)
    )
    match_columns = recipe("match_nearest_start").rule.outputs
    recordings = facts.read("recording_times").select(
        "recording_id", *match_columns, "n_candidates"
    )
    return recordings.fillna(0, "n_candidates")


def join_campaign_in_force(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Join each call to the highest-priority campaign active on the call date."""
    facts = draft(spark, data_dir, run, "collect_calls", "collect_campaigns")
    facts.apply(recipe("blend_campaign_in_force"))
    return facts.read("calls").select(
        "call_id", "campaign_id", "campaign_name", "priority"
    )


def join_campaign_overlap(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Return each call's active campaign count and the days since the newest one launched."""
    facts = draft(spark, data_dir, run, "collect_calls", "collect_campaigns")
    facts.apply(recipe("blend_campaign_overlap"))
    return facts.read("calls").select("call_id", "cnt_campaigns", "days_since_launch")


def join_repeat_calls(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Aggregate the customer's follow-up calls in the seven days after each call ends."""
    (calls,) = draft(spark, data_dir, run, "collect_calls").staged("calls")

    def aggregate_follow_ups(
        df: DataFrame, on: list[str], **aggregates: tuple[str, str]
    ) -> DataFrame:
        return sliding_join(
            df,
            calls,
            on=on,
            left_time="time_call_end",
            right_time="time_call_start",
            left_key=["call_id"],
            between=(0, 7 * _SECONDS_PER_DAY),
            closed="right",
            aggregates=aggregates,
        )

    enriched = aggregate_follow_ups(
        calls,
        ["customer_id"],
        all_agents=("count", "1"),
        earliest=("min", "time_call_start"),
    )
    enriched = aggregate_follow_ups(
        enriched, ["customer_id", "agent_id"], same_agent=("count", "1")
    )
    return enriched.selectExpr(
        "call_id",
        "nullif(all_agents, 0) as cnt_follow_ups",
        "if(all_agents > 0, same_agent, null) as cnt_same_agent",
        "earliest as time_first_follow_up",
    )


def call_context_fact(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Upsert one wide row per call with point-in-time customer state and attributed spend."""
    runner = create_runner(spark, data_dir)
    facts = runner.draft(run).apply(
        *recipes(
            "collect_calls", "collect_outcomes", "collect_crm", "collect_ownership"
        )
    )
    tables = facts.staged("calls", "outcomes", "crm", "ownership")

    def build_context(calls, outcomes, crm, ownership, held_by) -> DataFrame:
        history = build_customer_history(crm, ownership, outcomes)
        attribution = Blend(
            Keyed(outcomes, facts.fact("outcomes").key), recipe("blend_outcomes").rule
        )
        # Join the attributed spend first, while the rows are still narrow.
        attributed = blend_in_place(
            Keyed(calls, facts.fact("calls").key), [attribution], run.id, held_by
        )
        return _join_call_context(attributed, history if held_by else stage(history))

    with staging_scope():
        # growth=3 because counting prior calls sorts three rows per call.
        call_context = apply_per_key(tables, ["customer_id"], build_context, growth=3)
        runner.store.commit(Upsert(CALL_CONTEXT, call_context, run.id))
    return runner.store.read(CALL_CONTEXT.id).drop("run_id")


def _join_call_context(calls: DataFrame, history: DataFrame) -> DataFrame:
    state_columns = ["snapshot", "cnt_products", "amount_prior_90d"]
    return _join_as_of_call_day(
        with_prior_calls(calls), history, "date_from", state_columns
    ).selectExpr(
        "call_id",
        "customer_id",
        "agent_id",
        "time_call_start",
        "snapshot.*",
        "zeroifnull(cnt_products) as cnt_products",
        "cnt_calls_prior_30d",
        "zeroifnull(amount_prior_90d) as amount_prior_90d",
        "sum_outcome_amount",
        "run_id",
    )


def with_snapshot(calls: DataFrame, crm: DataFrame) -> DataFrame:
    """Add the date and attributes of the customer's latest snapshot on or before the call date."""
    return _join_as_of_call_day(
        calls, crm, "date_data", ["date_data", "num_attrib", "cat_attrib"]
    )


def build_customer_history(
    crm: DataFrame, ownership: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Build each customer's state history, with rows valid from ``date_from`` until the next row.

    Combining the snapshot, product count and trailing 90-day spend lets a single as-of join add
    all three to the calls.
    """
    snapshots = crm.selectExpr(
        "customer_id",
        "date_data as date_from",
        "struct(num_attrib, cat_attrib) as snapshot",
    )
    # An outcome enters the trailing window the day after it occurs and expires 90 days later.
    spend_deltas = outcomes.selectExpr(
        "customer_id",
        "stack(2, date_outcome + 1, sum_outcome_amount, date_outcome + 91, -sum_outcome_amount)"
        " as (date_from, spend)",
    )
    # Spark only recognises that the union inputs can be co-partitioned if each renames the key.
    snapshots, spend_deltas, holding_deltas = (
        df.withColumnRenamed("customer_id", "_customer")
        for df in (snapshots, spend_deltas, compute_holding_deltas(ownership))
    )
    # Each input has at most two rows per customer per day, so the date range bounds the skew.
    changes = (
        snapshots.unionByName(spend_deltas, allowMissingColumns=True)
        .unionByName(holding_deltas, allowMissingColumns=True)
        .repartition("_customer")
        .withColumnRenamed("_customer", "customer_id")
        .groupBy("customer_id", "date_from")
        .agg(
            F.max("snapshot").alias("snapshot"),
            F.sum("products").alias("products"),
            F.sum("spend").alias("spend"),
        )
    )
    running_window = Window.partitionBy("customer_id").orderBy("date_from")
    return changes.select(
        "customer_id",
        "date_from",
        last("snapshot", ignorenulls=True).over(running_window).alias("snapshot"),
        F.sum("products").over(running_window).alias("cnt_products"),
        F.sum("spend").over(running_window).alias("amount_prior_90d"),
    )


def with_prior_calls(calls: DataFrame) -> DataFrame:
    """Add ``cnt_calls_prior_30d``: the customer's call count in the 30 days before call start."""
    return sliding_join(
        calls,
        calls,
        on=["customer_id"],
        left_time="time_call_start",
        right_time="time_call_start",
        left_key=["call_id"],
        between=(-30 * _SECONDS_PER_DAY, 0),
        closed="left",
        aggregates={"cnt_calls_prior_30d": ("count", "1")},
    )


def _join_as_of_call_day(
    calls: DataFrame, history: DataFrame, date_column: str, columns: list[str]
) -> DataFrame:
    joined = as_of_join(
        calls,
        history.select(*dict.fromkeys(["customer_id", date_column, *columns])),
        on=["customer_id"],
        left_time="date(time_call_start)",
        right_time=date_column,
        left_key=["call_id"],
        into="state",
    )
    return joined.select(*calls.columns, *(f"state.{name}" for name in columns))
