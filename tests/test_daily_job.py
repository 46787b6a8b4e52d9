from datetime import date
from pathlib import Path

import pytest

from clickledger.functions.times import time_literal
from clickledger.plans import daily, ingest
from clickledger.plans.job import Run
from clickledger.plans.module_use import used_modules
from clickledger.plans.published import read_report_table
from clickledger.sources.schemas import SchemaError
from tests.helpers import (
    to_datetime,
    click,
    make_df,
    corrupt_parquet_files,
    get_executed_plan,
    rows,
    get_file_mtimes,
)

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)
FIRST_DAY = [
    click("u@p.example", "2024-01-01 09:00", "y"),
    click("u@q.example", "2024-01-01", "x"),
]
SECOND_DAY = [
    click("u@p.example", "2024-01-02 09:00", "x", "Plan A-1"),
    click("u@p.example", "2024-01-02 09:00", "x", "Plan A-1"),
    click("opaque", "2024-01-02 10:00", "z"),
]
CATALOG = [("x",), ("old",)]
NINE = to_datetime("2024-01-02 09:00")
TEN = to_datetime("2024-01-02 10:00")
TABLES = {
    "daily": [
        ("opaque", TEN, "2024-01-02", "z", "None", 0, None, SECOND),
        *[("u@p.example", NINE, "2024-01-02", "x", "Plan A-1", 0, "p", SECOND)] * 2,
    ],
    "top_event": [("x", 2, "p", SECOND)],
    "p_values": [("PlanA", 2, "p", SECOND)],
    "modules": [("old",), ("x",), ("y",), ("z",)],
    "non_click_event": [("old", "p"), ("old", "q"), ("y", "q"), ("z", "p"), ("z", "q")],
}


@pytest.fixture
def source(source_with):
    return source_with(usage_log=FIRST_DAY + SECOND_DAY, module_catalog=CATALOG)


def read_stored_tables(spark, destination):
    return {
        table: rows(read_report_table(spark, destination, table)) for table in TABLES
    }


@pytest.mark.parametrize("stop_after", [1, 2, None])
def test_rerun_produces_all_tables_after_partial_or_complete_run(
    spark, source, destination, stop_after
):
    job = daily.DailyJob(Run(spark, source, destination))
    job.execute(stop_after)
    assert job.is_done() == (stop_after is None)
    daily.daily_report(spark, source, destination)
    assert read_stored_tables(spark, destination) == TABLES


def test_single_table_queries_match_job_output(spark, source, destination):
    daily.daily_events(spark, source, destination)
    daily.daily_top_events(spark, source, destination)
    daily.daily_property_values(spark, source, destination)
    daily.module_catalog_update(spark, source, destination)
    daily.unused_modules(spark, source, destination)
    assert read_stored_tables(spark, destination) == TABLES


def test_incremental_run_preserves_existing_partitions_and_catalog(
    spark, source_with, destination
):
    daily.daily_report(spark, source_with(usage_log=FIRST_DAY), destination)
    initial_mtimes = get_file_mtimes(f"{destination}/top_event/report_date={FIRST}")
    daily.daily_report(spark, source_with(usage_log=SECOND_DAY), destination)
    assert (
        get_file_mtimes(f"{destination}/top_event/report_date={FIRST}")
        == initial_mtimes
        != {}
    )
    assert rows(read_report_table(spark, destination, "modules")) == [
        ("x",),
        ("y",),
        ("z",),
    ]


def test_incremental_run_reads_only_changed_partitions(spark, source_with, destination):
    partitioned_source = source_with(module_catalog=CATALOG)
    replacement_log = [click("qa@vendor.example", "2023-12-31")]
    initial_log = FIRST_DAY + [click("u@gone.example", "2023-12-31", "x")]
    ingest.partition_log_by_day(
        spark, source_with(usage_log=initial_log), partitioned_source
    )
    daily.daily_report(spark, partitioned_source, destination)
    cutoff_run = Run(spark, partitioned_source, destination).before(
        time_literal(to_datetime("2024-01-01 08:00"))
    )
    assert rows(used_modules(cutoff_run), "company") == [("gone",), ("q",)]

    ingest.partition_log_by_day(
        spark, source_with(usage_log=replacement_log + SECOND_DAY), partitioned_source
    )
    corrupt_parquet_files(f"{partitioned_source}/usage_log.parquet/event_date={FIRST}")
    daily.daily_report(spark, partitioned_source, destination)
    tables = read_stored_tables(spark, destination).items()
    assert {
        name: [row for row in table if FIRST not in row] for name, table in tables
    } == TABLES


@pytest.mark.parametrize(
    "query", [daily.daily_events, daily.daily_top_events, daily.daily_property_values]
)
def test_single_table_query_scans_unpartitioned_log_twice(
    spark, source, monkeypatch, query
):
    df_class, scan_counts = type(spark.range(0)), []

    def track_scans(action):
        def wrapper(df):
            scan_counts.append(get_executed_plan(df).count("FileScan"))
            return action(df)

        return wrapper

    for name in ("collect", "checkpoint"):
        monkeypatch.setattr(df_class, name, track_scans(getattr(df_class, name)))
    assert query(spark, source).collect() and sum(scan_counts) == 2


def test_invalid_input_schema_fails_before_writing(spark, source_with, destination):
    source = source_with(usage_log=FIRST_DAY)
    make_df(spark, [(1,)], "event_name int").write.parquet(
        f"{source}/module_catalog.parquet"
    )
    with pytest.raises(SchemaError, match="module_catalog"):
        daily.daily_report(spark, source, destination)
    assert not Path(destination).exists()


def test_backfill_overwrites_existing_partitions(spark, source, destination):
    daily.daily_top_events(spark, source, destination)
    daily.daily_report_backfill(spark, source, destination)
    assert rows(read_report_table(spark, destination, "top_event")) == [
        ("x", 1, "q", FIRST),
        ("x", 2, "p", SECOND),
        ("y", 1, "p", FIRST),
    ]
    assert read_report_table(spark, destination, "daily").count() == 5


def test_late_event_restatement_is_idempotent(spark, source_with, destination):
    late_events = [
        click("u@p.example", "2024-01-01", name, received="2024-01-02") for name in "yw"
    ]
    daily.late_event_restatement(spark, source_with(usage_log=FIRST_DAY), destination)
    source = source_with(usage_log=FIRST_DAY + late_events)
    for _ in range(2):
        assert rows(daily.late_event_restatement(spark, source, destination)) == [
            (FIRST, "p", "w", 0, 1, "inserted"),
            (FIRST, "p", "y", 1, 2, "updated"),
            (FIRST, "q", "x", 1, 1, "unchanged"),
        ]
