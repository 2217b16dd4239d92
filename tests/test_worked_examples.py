"""Compare job output on small synthetic datasets to hand-computed results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from factmill.jobs import (
    context,
    dispositions,
    flow,
    incremental,
    quality,
    refunds,
    reloading,
)
from tests.support import (
    assert_same_rows,
    epoch,
    instant,
    collect_sorted_tuples,
    write_raw_tables,
)

day = dt.date.fromisoformat


def call(
    call_id, start, duration_seconds=60, customer="cu", agent="ann", loaded=None
) -> tuple:
    return (
        call_id,
        epoch(start),
        duration_seconds,
        customer,
        agent,
        instant(loaded or start),
    )


def code(entered_at, disp_code="k") -> tuple:
    return epoch(entered_at), "cu", "ann", disp_code, instant(entered_at)


def spend(date, amount, customer="cu") -> tuple:
    return day(date), customer, amount, instant(date)


def test_correction_supersedes_call_but_reused_id_does_not(spark, tmp_path):
    calls = [
        call("corrected", "2020-06-10 09:00", 60),
        call("corrected", "2020-06-10 09:00", 90, loaded="2020-08-01"),
        call("reused", "2020-02-01 09:00"),
        call("reused", "2020-10-01 09:00", customer="other", agent="bob"),
        call("reloaded as it was", "2020-06-11 09:00"),
    ]
    superseded_df = reloading.superseded_call_versions(
        spark, write_raw_tables(tmp_path, calltable=calls)
    )
    assert collect_sorted_tuples(
        superseded_df, "call_id", "time_call_end", "time_corrected_end"
    ) == [("corrected", instant("2020-06-10 09:01"), instant("2020-06-10 09:01:30"))]


def test_reassigning_call_updates_previous_and_next_call_times(spark, tmp_path):
    calls = [
        call("c0", "2020-03-01 09:00"),
        call("c1", "2020-11-30 09:00"),
        call("c2", "2020-11-30 23:59:50", 70),
        call("c2", "2020-12-01 00:00:00", 60, agent="bob"),
    ]
    result_df = incremental.window_changed_rows_only(
        spark, write_raw_tables(tmp_path, calltable=calls)
    )
    assert collect_sorted_tuples(result_df.drop("time_call_end")) == [
        ("c0", "ann", instant("2020-11-30 09:00"), None, 1),
        ("c1", "ann", None, instant("2020-03-01 09:00"), 2),
        ("c2", "bob", None, None, 2),
    ]


def test_lateness_report_includes_all_rows_across_years(spark, tmp_path):
    calls = [
        call("a", "2019-12-31 09:00"),
        call("b", "2020-05-01 23:00"),
        call("c", "2021-01-02 23:00", loaded="2021-01-05 01:00"),
        ("d", 0, 60, "cu", "ann", instant("2020-05-01")),
    ]
    ownership_rows = [("cu", "tv", day("2020-01-01"), None, instant("2020-01-02"))]
    data_dir = write_raw_tables(
        tmp_path, calltable=calls, product_ownership=ownership_rows
    )
    assert collect_sorted_tuples(quality.load_lateness(spark, data_dir)) == [
        ("calltable", None, 1, 1.0),
        ("calltable", 0, 2, 0.5),
        ("calltable", 3, 1, 0.75),
        ("product_ownership", 1, 1, 1.0),
    ]


def test_quarantined_amounts_are_counted(spark, tmp_path):
    outcomes = [spend("2020-01-01", amount) for amount in ("5", "n/a", "12,50", None)]
    report_df = quality.quarantine_report(
        spark, write_raw_tables(tmp_path, outcomes=outcomes)
    )
    assert collect_sorted_tuples(report_df) == [
        ("outcomes", "unreadable_amount", 2, "n/a")
    ]


def test_overlapping_campaigns_are_counted(spark, tmp_path):
    calls = [
        call("before", "2020-01-31"),
        call("both", "2020-02-09"),
        call("one", "2020-02-10"),
    ]
    campaigns = [
        (1, "a", day("2020-02-01"), day("2020-02-10"), 1),
        (2, "b", day("2020-02-07"), None, 1),
    ]
    data_dir = write_raw_tables(tmp_path, calltable=calls, campaigns=campaigns)
    overlap_df = context.join_campaign_overlap(spark, data_dir)
    assert collect_sorted_tuples(
        overlap_df, "call_id", "zeroifnull(cnt_campaigns)", "days_since_launch"
    ) == [
        ("before", 0, None),
        ("both", 2, 2),
        ("one", 1, 3),
    ]


def test_reconciliation_detects_spend_double_counted_by_backfill(spark, tmp_path):
    calls = [call("winter", "2020-01-05"), call("summer", "2020-08-05")]
    outcomes = [spend("2020-02-01", "10"), spend("2020-09-01", "100")]
    data_dir = write_raw_tables(tmp_path, calltable=calls, outcomes=outcomes)
    assert collect_sorted_tuples(
        incremental.reconcile_incremental_credit(spark, data_dir)
    ) == [
        (day("2020-01-01"), 1, 110, 10),
        (day("2020-08-01"), 0, 100, 100),
    ]


def test_disposition_matches_all_same_day_calls_within_tolerance(spark, tmp_path):
    calls = [
        call("long", "2020-03-01 23:00", 7200),
        call("short", "2020-03-01 23:30"),
        call("none", "2020-03-01 12:00"),
    ]
    disposition_rows = [
        code("2020-03-01 23:28"),
        code("2020-03-01 23:33:01", "m"),
        code("2020-03-02 00:00", "a"),
    ]
    data_dir = write_raw_tables(
        tmp_path, calltable=calls, calldispositions=disposition_rows
    )
    first_ts = instant("2020-03-01 23:28")
    second_ts = instant("2020-03-01 23:33:01")
    assert collect_sorted_tuples(
        dispositions.join_dispositions_all_calls(spark, data_dir)
    ) == [
        ("long", 2, 1, 1, 0, first_ts, second_ts),
        ("none", *[None] * 6),
        ("short", 1, 1, 0, 0, first_ts, first_ts),
    ]


def test_recording_join_prefers_matching_call_id_then_nearest_time(spark, tmp_path):
    calls = [
        call(call_id, f"2020-03-01 09:00:{second:02}")
        for call_id, second in zip("abcd", (0, 0, 4, 10))
    ]
    recordings = [
        (1, "a", instant("2020-03-01 09:00:05")),
        (2, "garbled", instant("2020-03-01 09:00:01.5")),
        (3, None, instant("2020-03-01 09:00:07")),
        (4, "d", instant("2020-03-01 09:00:15.000001")),
        (5, "a", None),
    ]
    data_dir = write_raw_tables(tmp_path, calltable=calls, call_recordings=recordings)
    assert collect_sorted_tuples(context.join_recordings_by_time(spark, data_dir)) == [
        (1, "a", 5, 1, 4),
        (2, "b", Decimal("1.5"), 0, 3),
        (3, "d", -3, 0, 2),
        (4, None, None, None, 0),
        (5, None, None, None, 0),
    ]


def test_agent_track_record_uses_only_prior_calls(spark, tmp_path):
    calls = [
        call("a", "2020-03-01 09:00", 3600),
        call("b", "2020-03-01 09:30"),
        call("c", "2020-03-01 11:00"),
    ]
    disposition_rows = [code("2020-03-01 09:10")]
    outcomes = [spend("2020-06-01", "8")]
    data_dir = write_raw_tables(
        tmp_path, calltable=calls, calldispositions=disposition_rows, outcomes=outcomes
    )
    expected = [
        ("a", "ann", 1, 8, 0, 0, None, None),
        ("b", "ann", None, None, 1, 8, 1.0, 0),
        ("c", "ann", None, None, 2, 8, 0.5, 3600),
    ]
    assert_same_rows(flow.flow_agent_track_record(spark, data_dir), expected)


def test_customer_summary_includes_months_with_calls_or_spend(spark, tmp_path):
    data_dir = write_raw_tables(
        tmp_path,
        calltable=[call("a", "2020-01-31 23:59", 120), call("b", "2020-01-05")],
        outcomes=[spend("2020-01-01", "3"), spend("2020-04-30", "4")],
        crm=[
            (day("2020-02-01"), "cu", "gold", Decimal(5)),
            (day("2020-04-30"), "cu", None, Decimal(6)),
        ],
        product_ownership=[
            ("cu", "tv", day("2019-01-01"), day("2020-04-30")),
            ("cu", "tv", day("2020-01-31"), day("2020-04-30")),
        ],
    )
    assert collect_sorted_tuples(flow.flow_customer_months(spark, data_dir)) == [
        ("cu", day("2020-01-01"), 2, 180, 3, None, None, 1, 3, None),
        ("cu", day("2020-04-01"), 0, 0, 4, 6, None, None, 7, 3),
    ]


def test_daily_increment_attributes_spend_to_old_call_and_corrects_daily_counts(
    spark, tmp_path
):
    calls = [
        call("old", "2020-02-01 09:00", customer="loyal"),
        call("stays", "2020-12-31 09:00"),
        call("moves", "2020-12-31 23:59:50", 70),
        call("moves", "2021-01-01 00:00:00", 60, agent="bob"),
    ]
    outcomes = [spend("2020-03-01", "1", "loyal"), spend("2021-01-01", "2", "loyal")]
    data_dir = write_raw_tables(tmp_path, calltable=calls, outcomes=outcomes)
    columns = [
        "call_id",
        "time_agent_next_call",
        "sum_outcome_amount",
        "cnt_agent_day_calls",
    ]
    assert collect_sorted_tuples(
        incremental.flow_daily_increment(spark, data_dir), *columns
    ) == [
        ("moves", None, None, 1),
        ("old", instant("2020-12-31 09:00"), 3, 1),
        ("stays", None, None, 1),
    ]


def test_withdraw_refunds_is_idempotent(spark, tmp_path, monkeypatch):
    original_withdraw = refunds.withdraw_refunds
    monkeypatch.setattr(
        refunds,
        "withdraw_refunds",
        lambda *args: (original_withdraw(*args), original_withdraw(*args)),
    )
    calls = [
        call("a", "2020-01-01"),
        call("b", "2020-05-01"),
        call("c", "2020-05-01", customer="x"),
    ]
    outcomes = [
        *(spend("2020-02-01", amount) for amount in ("15", "7")),
        spend("2020-06-01", "15.00"),
        spend("2020-06-01", "4", "x"),
        *(spend(date, "-15") for date in ("2020-07-01", "2021-03-01")),
        spend("2020-01-15", "-7"),
    ]
    data_dir = write_raw_tables(tmp_path, calltable=calls, outcomes=outcomes)
    assert collect_sorted_tuples(refunds.flow_withdrawn_outcomes(spark, data_dir)) == [
        ("a", "ann", 22, 22, 22),
        ("b", "ann", 15, None, 4),
        ("c", "ann", 4, 4, 4),
    ]
