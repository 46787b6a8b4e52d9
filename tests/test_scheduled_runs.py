"""Tests that each scheduled run builds on the state earlier runs wrote to the destination."""

import json
from datetime import date

import pytest

from clickledger import Settings
from clickledger.operators.reports import window_events
from clickledger.plans import (
    activity,
    daily,
    estimates,
    ingest,
    quality,
    trends,
    upkeep,
    weekly,
)
from clickledger.plans.all_reports import all_reports_run, landing_to_reports
from clickledger.plans.published import read_report_table
from clickledger.sources.tables import scan_events
from tests.helpers import click, rows, get_file_mtimes

WEEK_1 = [click("u@elm.example", "2024-01-01 12:00")]
WEEK_2 = [click("v@elm.example", "2024-01-08 12:00")] * 2
# Week 2 duplicates week 1, as after a rerun.
RERUN = {
    "user_week_history": [
        ("elm", "u@elm.example", 0, 0, 5, 1, 1, week) for week in (1, 2)
    ],
    "tier_week_history": [("g1", "elm", week, 0, 0, 5, 1, 1) for week in (1, 2)],
}


def make_tracker_lines(*messages):
    """Build synthetic tracker lines from (message id, day) pairs, plus one malformed line."""
    common_fields = {"userId": "w@elm.example", "receivedAt": "2024-01-10 00:00:00"}
    payloads = [
        json.dumps(
            {
                "messageId": message_id,
                "originalTimestamp": f"{day} 12:00:00",
                **common_fields,
            }
        )
        for message_id, day in messages
    ]
    return [
        (line_id, "hour-1.json", payload)
        for line_id, payload in enumerate([*payloads, "{"])
    ]


def test_future_timestamp_does_not_block_new_days_or_late_rows(
    spark, source_with, destination
):
    log = [click("qa@vendor.example", "2099-01-01")]
    for timestamp in ("2024-01-01", "2024-01-02 12:00", "2024-01-02 09:00"):
        log.append(click("u@elm.example", timestamp))
        all_reports_run(
            spark, source_with(usage_log=log), destination, jobs=["daily_report"]
        )
    stored = rows(
        read_report_table(spark, destination, "top_event"), "report_date", "total"
    )
    assert stored == [(date(2024, 1, 1), 1), (date(2024, 1, 2), 2)]


def test_downstream_queries_include_both_weeks(spark, source_with, destination):
    weekly.weekly_user_history(spark, source_with(usage_log=WEEK_1), destination)
    run_args = spark, source_with(usage_log=WEEK_2), destination
    assert rows(activity.company_run_status(*run_args), "status", "last_week") == [
        ("returning", 0)
    ]
    expected = [(0, 2, True), (1, 2, False)]
    for _ in range(2):
        result = weekly.restate_history_sizes(*run_args)
        assert rows(result, "week", "number_of_user", "restated") == expected
        assert rows(weekly.weekly_tier_reports(*run_args), "all_events") == [(1,), (2,)]
    assert rows(read_report_table(spark, destination, "user_weeks"), "week") == [
        (0,),
        (1,),
    ]
    assert read_report_table(spark, destination, "g1").count() == 2
    assert rows(activity.company_sizes(*run_args), "number_of_user") == [(2,)]
    assert rows(trends.company_week_trends(*run_args), "all_events") == [(3,)]
    assert rows(quality.history_validation(*run_args), "issue") == [("repeated_key",)]
    assert rows(quality.history_reconciliation(*run_args)) == []


def test_next_run_uses_repaired_history(spark, source_with, destination):
    run_args = spark, source_with(usage_log=WEEK_1, **RERUN), destination
    upkeep.history_rerun_repair(*run_args)
    assert rows(weekly.weekly_tier_reports(*run_args), "week", "all_events") == [
        (1, 5),
        (2, 1),
    ]


def test_repair_cycle_and_purge_are_idempotent(spark, source_with, destination):
    log = [*WEEK_1, click("frontdesk@elm.example", "2024-01-01")]
    run_args = (
        spark,
        source_with(usage_log=log, champion_routes=[], **RERUN),
        destination,
    )
    jobs = upkeep.weekly_repair_cycle, upkeep.history_account_purge
    first_results = [rows(job(*run_args)) for job in jobs]
    mtimes = get_file_mtimes(destination)
    assert [rows(job(*run_args)) for job in jobs] == first_results and get_file_mtimes(
        destination
    ) == mtimes
    next_report = weekly.weekly_tier_reports(
        spark, source_with(usage_log=WEEK_2), destination
    )
    assert rows(next_report, "week", "all_events", "number_of_user") == [
        (1, 5, 1),
        (2, 1, 1),
        (3, 2, 2),
    ]


def test_daily_sketch_counts_each_event_once(spark, source_with, destination):
    def run_load(log, **options):
        source = source_with(usage_log=log)
        result = estimates.approx_active_users(spark, source, destination, **options)
        return set(rows(result, "events", "approx_users"))

    log = [
        click(f"u{n}@elm.example", "2024-01-01", received="2024-01-03")
        for n in range(5)
    ]
    late_event = click("u5@elm.example", "2024-01-01", received="2024-01-05")
    backdated_event = click("u6@elm.example", "2024-01-02")
    assert run_load(log) == {(5, 5)}
    assert (
        run_load([late_event], load_id="friday")
        == run_load([late_event], load_id="friday")
        == {(6, 6)}
    )
    assert run_load([*log, late_event, backdated_event]) == {(7, 7)}
    # Day 2 is no longer in the log but its sketch is retained; all day 1 users are excluded.
    assert run_load(
        [*log, late_event], settings=Settings(excluded_patterns=("u[0-5]",))
    ) == {(1, 1)}


def test_reports_scan_only_required_days_of_merged_log(spark, source_with, destination):
    source = source_with(
        usage_log=WEEK_1 * 50 + WEEK_2,
        landing_lines=make_tracker_lines((2, "2024-01-09")),
    )
    merged_source = source_with(champion_routes=[])
    ingest.merge_landing_into_log(spark, source, merged_source)
    manifest = dict(
        rows(all_reports_run(spark, merged_source, destination), "table_name", "events")
    )
    assert (manifest["daily"], manifest["user_weeks"]) == (1, 3)
    window_df = window_events(scan_events(spark, merged_source))
    assert len(window_df.collect()) == 3
    scan = window_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 3


def test_landing_pipeline_resumes_after_failure(
    spark, source_with, destination, monkeypatch
):
    def crash(job):
        raise RuntimeError("cluster lost")

    lines = make_tracker_lines((1, "2024-01-08"), (2, "2024-01-01"), (2, "2024-01-01"))
    source = source_with(
        usage_log=WEEK_1 + WEEK_2, landing_lines=lines, champion_routes=[]
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="cluster lost"
    ):
        patch.setattr(daily.DailyJob, "replace_catalog_tables", crash)
        landing_to_reports(spark, source, destination)
    partition_mtimes = get_file_mtimes(f"{destination}/daily/report_date=2024-01-08")
    for rewritten in (True, False):
        tables = landing_to_reports(spark, source, destination)
        assert rows(
            tables.filter("table_name IN ('daily', 'g1')"), "events", "rewritten"
        ) == sorted([(2, rewritten), (2, False), (2, True)])
    assert (
        get_file_mtimes(f"{destination}/daily/report_date=2024-01-08")
        == partition_mtimes
        != {}
    )


def test_history_rows_are_deduplicated(spark, source_with):
    champions = [("metric_g1", "birch", 1, 0, 0, 5, 1, 1)]
    duplicated = {
        name: 2 * r
        for name, r in (RERUN | {"champion_week_history": champions}).items()
    }
    source = source_with(usage_log=WEEK_1, champion_routes=[], **duplicated)
    assert rows(weekly.weekly_user_history(spark, source), "week") == [(1,), (2,), (3,)]
    assert rows(weekly.weekly_champion_report(spark, source), "week") == [(1,), (2,)]
    assert upkeep.history_account_purge(spark, source).count() == 4
