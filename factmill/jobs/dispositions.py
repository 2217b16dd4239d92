"""Jobs that match dispositions (wrap-up codes), which have no call id, to calls."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from factmill.errors import AmbiguousMatchError
from factmill.jobs.workspace import YEAR_2020, draft, create_runner, recipe, recipes
from factmill.model import Run
from factmill.operators.backward_matching import match_backwards
from factmill.operators.blend_join import key_with_partition_columns
from factmill.operators.changes import with_keys, without_keys
from factmill.operators.colocation import apply_per_key
from factmill.operators.crowds import (
    RANGE_END,
    RANGE_START,
    STANDS_FOR,
    RankingCriterion,
    find_dense_overlaps,
    reduce_dense_overlaps,
)
from factmill.operators.one_to_one import match_one_to_one
from factmill.operators.range_join import range_join
from factmill.operators.range_totals import compute_range_totals
from factmill.operators.split_window import WindowAggregate, Frame, SplitWindow
from factmill.sources.scratch import hold, persist_copartitioned, holding_scope, stage

DISPOSITION_KEY = ["agent_id", "time_disposition_made"]

# A disposition can match a call with the same agent and customer if it is within two minutes of it.
PARTICIPANT_KEYS = ["agent_id", "customer_id"]
_MATCH_TOLERANCE_SECONDS = 120
MATCH_WINDOW_START = f"time_call_start - interval {_MATCH_TOLERANCE_SECONDS} seconds"
MATCH_WINDOW_END = f"time_call_end + interval {_MATCH_TOLERANCE_SECONDS} seconds"

_FLAG_COLUMNS = ["flg_k_disp_made", "flg_m_disp_made", "flg_a_disp_made"]
_PAIR_COLUMNS = [
    *DISPOSITION_KEY,
    "customer_id",
    "call_id",
    "abs(bigint(time_disposition_made - time_call_end)) as distance_seconds",
]

# Criteria for picking the nearest call when a disposition falls before, during or after the call.
_NEAREST_CALL_CANDIDATES = (
    RankingCriterion(
        "time_call_start asc", end="time_call_start - interval 1 microsecond"
    ),
    RankingCriterion(start="time_call_start", end="time_call_end"),
    RankingCriterion(
        "time_call_end desc", start="time_call_end + interval 1 microsecond"
    ),
)

# If this many calls end close together, match at these tighter tolerances (in seconds) before
# generating the remaining candidate pairs.
_DENSE_GROUP_THRESHOLD = 64
_DENSE_GROUP_TOLERANCES = (0, 4, 32)

_BUCKET_SECONDS = 900
_BLOCK_SECONDS = 86_400


def join_single_source_conflicts(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Try to store one disposition per call and return the calls with ambiguous matches."""
    runner = create_runner(spark, data_dir)
    blend = recipe("blend_dispositions")
    runner.run_all(recipes("collect_calls", "collect_dispositions"), run)
    single_match_rule = replace(
        blend.rule, payload=["s.time_disposition_made"], choice="single"
    )
    try:
        matches = runner.run(replace(blend, rule=single_match_rule), run)
    except AmbiguousMatchError as error:
        matches = error.matches
    return (
        matches.groupBy("call_id")
        .agg(
            count("*").alias("n_sources"),
            F.min("time_disposition_made").alias("time_first_disposition_made"),
            F.max("time_disposition_made").alias("time_last_disposition_made"),
        )
        .filter("n_sources > 1")
    )


def join_dispositions_nearest_call(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Return each disposition's nearest call on any date, with the time gap and candidate count."""
    calls, dispositions = _load_calls_and_dispositions(spark, data_dir, run)
    gap_expr = """
        greatest(
            time_call_start - time_disposition_made,
            time_disposition_made - time_call_end,
            interval 0 seconds
        )
    """
    candidate_calls = reduce_dense_overlaps(
        calls,
        on=PARTICIPANT_KEYS,
        key=["call_id"],
        start=MATCH_WINDOW_START,
        end=MATCH_WINDOW_END,
        contenders=_NEAREST_CALL_CANDIDATES,
    )
    nearest = (
        _join_candidate_dispositions(
            candidate_calls, dispositions, RANGE_START, RANGE_END
        )
        .withColumn("gap", expr(gap_expr).cast("int"))
        .groupBy(*DISPOSITION_KEY)
        .agg(
            expr("max_by(call_id, struct(-gap, call_id))").alias("call_id"),
            F.min("gap").alias("gap_seconds"),
            F.sum(STANDS_FOR).alias("n_candidates"),
        )
    )
    joined = dispositions.select(*DISPOSITION_KEY).join(
        nearest, DISPOSITION_KEY, "left"
    )
    return joined.fillna(0, "n_candidates")


def rematch_dispositions_one_to_one(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Greedily match dispositions to calls one-to-one, by ascending distance from the call's end.

    An agent has at most one disposition per second, which bounds the number within two minutes of a
    call's end. Only those candidate pairs are generated. More distant candidates always precede the
    end and are matched by a backward sweep, so cost is linear in row count regardless of overlap.
    """
    calls, dispositions = _load_calls_and_dispositions(spark, data_dir, run)
    calls = calls.select(
        *PARTICIPANT_KEYS, "call_id", "time_call_start", "time_call_end"
    )
    dispositions = dispositions.select(*PARTICIPANT_KEYS, "time_disposition_made")
    with holding_scope():
        return apply_per_key(
            [calls, dispositions], PARTICIPANT_KEYS, _rematch_dispositions
        )


def _rematch_dispositions(
    calls: DataFrame, dispositions: DataFrame, held_by: Sequence[str]
) -> DataFrame:
    """Match dispositions near each call's end, then sweep backwards for the rest.

    The result reads only staged tables, so it stays valid after persisted rows are released.
    """
    materialize = hold if held_by else stage
    unmatched = dispositions
    tolerances = [_MATCH_TOLERANCE_SECONDS]
    matches = []
    dense_overlaps = find_dense_overlaps(
        calls,
        on=PARTICIPANT_KEYS,
        **_build_call_end_bounds(_MATCH_TOLERANCE_SECONDS),
        size=_DENSE_GROUP_THRESHOLD,
    )
    if dense_overlaps is not None:
        calls = materialize(_drop_excess_duplicate_calls(calls))
        tolerances = [*_DENSE_GROUP_TOLERANCES, *tolerances]
    for tolerance_seconds in tolerances:
        matches.append(_match_calls_one_to_one(calls, unmatched, tolerance_seconds))
        (new_matches,) = (
            persist_copartitioned(matches[-1:], held_by) if held_by else matches[-1:]
        )
        calls = materialize(
            without_keys(
                calls, new_matches, key_with_partition_columns(["call_id"], held_by)
            )
        )
        unmatched = materialize(
            without_keys(
                unmatched,
                new_matches,
                key_with_partition_columns(DISPOSITION_KEY, held_by),
            )
        )
    unmatched = stage(unmatched) if held_by else unmatched
    backward_matches = match_backwards(
        with_keys(
            calls, unmatched.select(*PARTICIPANT_KEYS).distinct(), PARTICIPANT_KEYS
        ),
        unmatched,
        group=PARTICIPANT_KEYS,
        seeker="call_id",
        earliest=MATCH_WINDOW_START,
        latest="time_call_end",
        event_time="time_disposition_made",
        block=_BLOCK_SECONDS,
    )
    *near_pairs, backward_pairs = (
        df.drop("customer_id")
        for df in (*matches, backward_matches.selectExpr(*_PAIR_COLUMNS))
    )
    remaining = unmatched.select(*DISPOSITION_KEY).join(
        backward_pairs, DISPOSITION_KEY, "left"
    )
    return reduce(DataFrame.union, near_pairs, remaining)


def join_dispositions_all_calls(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Aggregate each call's nearby same-day dispositions, which may also match other calls."""
    calls, dispositions = _load_calls_and_dispositions(spark, data_dir, run)
    range_spec = recipe("blend_dispositions").rule.pairing
    totals = compute_range_totals(
        calls.alias("t"),
        dispositions.alias("s"),
        on=range_spec.on,
        key=["call_id"],
        start=range_spec.start,
        end=range_spec.end,
        time=range_spec.time,
        sums={flag: flag for flag in _FLAG_COLUMNS},
    )
    return totals.selectExpr(
        "call_id",
        "n_events as cnt_dispositions",
        *(f"bigint({flag} > 0) as {flag}" for flag in _FLAG_COLUMNS),
        "first_time as time_first_disposition_made",
        "last_time as time_last_disposition_made",
    )


def _match_calls_one_to_one(
    calls: DataFrame, dispositions: DataFrame, tolerance_seconds: int
) -> DataFrame:
    return match_one_to_one(
        _join_candidate_dispositions(
            calls, dispositions, **_build_call_end_bounds(tolerance_seconds)
        ).selectExpr(*_PAIR_COLUMNS),
        group=PARTICIPANT_KEYS,
        event_time="time_disposition_made",
        partner="call_id",
        preference="distance_seconds, call_id desc, time_disposition_made desc",
        block=_BLOCK_SECONDS,
    )


def _build_call_end_bounds(tolerance_seconds: int) -> dict[str, str]:
    interval = f"interval {tolerance_seconds} seconds"
    return {
        "start": f"time_call_end - {interval}",
        "end": f"time_call_end + {interval}",
    }


def _drop_excess_duplicate_calls(calls: DataFrame) -> DataFrame:
    """Drop duplicate calls that can never be matched.

    Calls that differ only by id are matched in descending id order, and their match window
    contains at most one disposition per second.
    """
    duplicate_window = SplitWindow.over(
        calls, [*PARTICIPANT_KEYS, "time_call_start", "time_call_end"], ["call_id"]
    )
    ranked = duplicate_window.fold(
        place=WindowAggregate("sum", lit(1), Frame.FROM_HERE)
    ).rows()
    return ranked.filter(
        f"place <= bigint(({MATCH_WINDOW_END}) - ({MATCH_WINDOW_START})) + 1"
    ).drop("place")


def _load_calls_and_dispositions(
    spark: SparkSession, data_dir: str, run: Run
) -> list[DataFrame]:
    facts = draft(spark, data_dir, run, "collect_calls", "collect_dispositions")
    return facts.staged("calls", "dispositions")


def _join_candidate_dispositions(
    calls: DataFrame, dispositions: DataFrame, start: str, end: str
) -> DataFrame:
    """Range join calls to dispositions on agent and customer, between ``start`` and ``end``."""
    return range_join(
        dispositions.alias("d"),
        calls.alias("c"),
        time="time_disposition_made",
        start=start,
        end=end,
        cell=_BUCKET_SECONDS,
        condition=" and ".join(f"d.{name} = c.{name}" for name in PARTICIPANT_KEYS),
        keyed_by=[(f"d.{name}", f"c.{name}") for name in PARTICIPANT_KEYS],
    ).select("c.*", "time_disposition_made")
