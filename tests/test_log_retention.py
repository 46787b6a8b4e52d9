from datetime import date
from functools import partial
from pathlib import Path

from clickledger.plans import adoption, log_retention
from clickledger.plans.log_retention import log_retention_cycle
from clickledger.sources.partitioned import PartitionedTable
from clickledger.sources.stored_log import StoredLog
from clickledger.sources.tables import read_table
from tests.helpers import click, run_with_injected_failure, rows, get_file_mtimes
from tests.test_scheduled_runs import make_tracker_lines

LOG = [
    *[click("u@elm.example", "2024-01-01", "Retired")] * 2,
    click("u@oak.example", None, received="2024-01-01", message=2),
    click("u@oak.example", None, received="2024-01-09", message=3),
    click("u@oak.example", "2024-01-08", message=4),
]


def test_retention_expires_old_rows_and_preserves_usage_counts(
    spark, source_with, destination, monkeypatch
):
    lines = make_tracker_lines(
        (5, "2024-01-01"), (4, "2024-01-08"), (6, "2024-01-02"), (7, "2024-01-15")
    )
    source = source_with(usage_log=LOG, landing_lines=lines)
    run_cycle = partial(log_retention_cycle, spark, source, destination)
    log = StoredLog(spark, destination)

    run_with_injected_failure(monkeypatch, PartitionedTable, "replace", run_cycle)
    assert log.read().count() == len(LOG)
    # This failure occurs after the merge, which has advanced the report date by a week.
    run_with_injected_failure(monkeypatch, log_retention, "day_stamps", run_cycle)
    actual = rows(run_cycle())
    assert actual == [
        ("elm", "Loading_page", 0, 2, date(2024, 1, 15), False),
        ("elm", "Open", 0, 0, None, True),
        ("elm", "Retired", 2, 0, date(2024, 1, 1), False),
        ("oak", "Loading_page", 0, 0, None, True),
        ("oak", "Open", 0, 1, date(2024, 1, 8), False),
        ("oak", "Retired", 0, 0, None, True),
    ]
    assert rows(read_table(spark, destination, "usage_log"), "messageid") == [
        *zip((3, 4, 6, 7))
    ]
    assert log.expired_folders() == [f"{log.path}/event_date=2024-01-01"]
    quarantine_df = spark.read.parquet(str(max(Path(destination).rglob("quarantine"))))
    assert rows(quarantine_df, "line_id", "status") == [
        (0, "expired"),
        (4, "malformed"),
    ]

    mtimes = get_file_mtimes(destination)
    assert rows(run_cycle()) == actual and get_file_mtimes(destination) == mtimes
    coverage_df = adoption.company_catalog_coverage(
        spark, destination, destination=destination
    )
    assert {row.used_modules + row.unused_modules for row in coverage_df.collect()} == {
        3
    }

    next_cycle_df = log_retention_cycle(
        spark, source_with(usage_log=[], landing_lines=[]), destination
    )
    assert rows(
        next_cycle_df.filter("NOT unused"),
        "event_name",
        "expired_events",
        "retained_events",
    ) == [
        ("Loading_page", 1, 1),
        ("Open", 1, 0),
        ("Retired", 2, 0),
    ]


def test_expire_deletes_partitions_written_in_same_run(spark, source_with, destination):
    log = StoredLog(spark, destination)
    log.seed(read_table(spark, source_with(usage_log=LOG), "usage_log"))
    log.expire(date(2024, 1, 2))
    assert rows(spark.read.parquet(log.path), "messageid") == [(3,), (4,)]
