from datetime import date
from functools import partial

from clickledger.plans import ledger
from clickledger.plans.published import read_report_table
from tests.helpers import click, run_with_injected_failure, rows, get_file_mtimes

LOG = [
    click("u@birch.example", None, received="2023-12-31"),
    click("u@birch.example", "2024-01-01 12:00"),
    # Late-arriving event, received after its week was reported.
    click("late@birch.example", "2024-01-01 11:00", received="2024-01-02"),
    click("u@birch.example", "2024-01-07 12:00"),
    click("qa@vendor.example", "2024-01-07 12:00:01", received="2024-01-08"),
]
EXPECTED_ENTRIES = [
    (date(2023, 12, 31), "no_time", 0, 0, 0, 0),
    (date(2024, 1, 1), "ran", 1, 1, 1, 1),
    (date(2024, 1, 2), "overlap", 0, 0, 0, 0),
    (date(2024, 1, 7), "overlap", 0, 0, 0, 0),
    # The tier row duplicates the one from the first run, which is also week 1.
    (date(2024, 1, 8), "ran", 1, 0, 1, 1),
]


def test_ledger_resumes_to_same_result_after_pause_and_failure(
    spark, source_with, destination, monkeypatch
):
    def run_and_collect(**options):
        return rows(run_ledger(**options).drop("window_start", "window_end"))

    source = source_with(usage_log=LOG, champion_routes=[("birch", "metric_g1")])
    run_ledger = partial(ledger.weekly_run_ledger, spark, source, destination)
    assert run_and_collect(until=date(2024, 1, 1)) == EXPECTED_ENTRIES[:2]
    report_mtimes = get_file_mtimes(f"{destination}/weekly_company_report")
    assert run_and_collect(until=date(2024, 1, 7)) == EXPECTED_ENTRIES[:4]
    assert get_file_mtimes(f"{destination}/weekly_company_report") == report_mtimes

    run_with_injected_failure(monkeypatch, ledger, "stack_tables", run_ledger)
    assert run_and_collect() == EXPECTED_ENTRIES
    mtimes = get_file_mtimes(destination)
    assert (
        run_and_collect() == EXPECTED_ENTRIES and get_file_mtimes(destination) == mtimes
    )
    assert rows(read_report_table(spark, destination, "metric_g1"), "week") == [
        (1,),
        (2,),
    ]


def test_subsequent_run_avoids_company_broadcast_and_range_partitioning(
    spark, source_with, plans_written_to
):
    days = ("2024-01-01", "2024-01-09", "2024-01-09")
    log = [click(f"u@c{n}.example", day) for n in range(5) for day in days]
    ledger_df = ledger.weekly_run_ledger(
        spark, source_with(usage_log=log, champion_routes=[])
    )
    assert rows(ledger_df, "status", "user_rows", "tier_rows") == [("ran", 5, 5)] * 2
    plans = "\n".join(plans_written_to("_report/000002_"))
    assert "rangepartitioning" not in plans
    assert plans.count("SortMergeJoin [company") >= 4
