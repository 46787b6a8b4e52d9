"""Tests that streaming jobs produce the same output regardless of arrival order or crashes."""

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from clickledger.plans.ingest_sql import INGEST_LANDING_LINES
from clickledger.sources.versions import Version, VersionedFolder
from clickledger.streaming import replay, replay_sql
from clickledger.streaming.companies import CompanySizes, IdleCompanies
from clickledger.streaming.ingest import DropRedeliveries, LandingIngest
from clickledger.streaming.job import IncrementalJob
from clickledger.streaming.modules import DailyEventCounts, UnusedModules
from clickledger.streaming.users import UserSessions, UserWeekActivity
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    to_datetime,
    click,
    make_events_df,
    rows,
    sql_rows,
    write_file,
)

EXPECTED_SQL_BY_JOB = {
    LandingIngest: replay_sql.LANDED_CLEAN_EVENTS,
    DropRedeliveries: replay_sql.DISTINCT_MESSAGES,
    DailyEventCounts: replay_sql.DAILY_EVENT_COUNTS,
    UnusedModules: replay_sql.UNUSED_MODULES,
    UserWeekActivity: replay_sql.ACTIVE_USER_WEEKS,
    UserSessions: replay_sql.USER_SESSIONS,
    CompanySizes: replay_sql.COMPANY_SIZES,
    IdleCompanies: replay_sql.IDLE_ALERTS,
}


def run_with_a_crash(job, inbox):
    """Stream rows in random order, crash between a batch's write and checkpoint, then restart."""
    records = generate_edge_case_tables()[job.input_table]
    random.Random(3).shuffle(records)
    boundaries = [
        0,
        len(records) // 50,
        len(records) // 5,
        len(records) // 5,
        len(records),
    ]
    for file_index, (start, end) in enumerate(pairwise(boundaries)):
        write_file(inbox / f"{file_index}.parquet", job.input_table, records[start:end])

    applied_batch_ids, original_apply = [], job.apply

    def apply_and_crash_once(batch, batch_id):
        original_apply(batch, batch_id)
        applied_batch_ids.append(batch_id)
        if applied_batch_ids == [0, 1]:
            raise RuntimeError("cluster lost")

    job.apply = apply_and_crash_once
    with pytest.raises(StreamingQueryException, match="cluster lost"):
        job.start(job.watch(str(inbox), max_files_per_batch=1)).awaitTermination()
    job.start(job.watch(str(inbox), max_files_per_batch=1)).awaitTermination()
    assert applied_batch_ids == [0, 1, 1, 2, 3]
    return job


@pytest.fixture(scope="module")
def recovered(spark, awkward, tmp_path_factory):
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            job_class: pool.submit(
                run_with_a_crash,
                job_class(spark, awkward),
                tmp_path_factory.mktemp("in"),
            )
            for job_class in EXPECTED_SQL_BY_JOB
        }


@pytest.mark.parametrize("kind", EXPECTED_SQL_BY_JOB)
def test_results_are_independent_of_order_batching_and_crashes(
    recovered, awkward, kind
):
    job = recovered[kind].result()
    assert_same_rows(
        job.result().collect(), sql_rows(awkward, EXPECTED_SQL_BY_JOB[kind])
    )


def test_each_rejected_line_is_quarantined_once(recovered, awkward):
    quarantine = recovered[LandingIngest].result().quarantine()
    expected = [
        line[:2] for line in sql_rows(awkward, INGEST_LANDING_LINES) if line[1] != "ok"
    ]
    assert rows(quarantine, "line_id", "status") == sorted(expected)


def run_batch(job, batch_id, *timestamps, user="u@x.example"):
    job.apply(
        make_events_df(job.spark, [click(user, ts) for ts in timestamps]), batch_id
    )
    return job.result()


def test_late_event_merges_two_sessions(spark, empty):
    job = UserSessions(spark, empty)
    assert run_batch(job, 0, "2024-01-01 09:00", "2024-01-01 10:00").count() == 2
    assert rows(run_batch(job, 1, "2024-01-01 09:30")) == [
        (
            "u@x.example",
            to_datetime("2024-01-01 09:00"),
            to_datetime("2024-01-01 10:00"),
            0,
            0,
            3,
        )
    ]


def test_late_event_from_same_company_renumbers_weeks(spark, empty):
    job = UserWeekActivity(spark, empty)
    assert rows(run_batch(job, 0, "2024-01-15", "2024-01-22"), "week") == [(1,), (2,)]
    assert rows(
        run_batch(job, 1, "2024-01-01", user="v@x.example"), "week", "username"
    ) == [
        (1, "v@x.example"),
        (3, "u@x.example"),
        (4, "u@x.example"),
    ]


def test_late_event_retracts_idle_alert(spark, empty):
    job = IdleCompanies(spark, empty)
    alerts = run_batch(job, 0, "2024-01-01", "2024-01-15")
    assert rows(alerts) == [
        ("x", to_datetime("2024-01-01"), to_datetime("2024-01-15"), None)
    ]
    assert rows(run_batch(job, 1, "2024-01-08")) == []


@pytest.mark.parametrize(
    "kind", [k for k in EXPECTED_SQL_BY_JOB if issubclass(k, IncrementalJob)]
)
def test_single_user_batch_touches_one_partition_per_table(
    spark, empty, monkeypatch, kind
):
    job = kind(spark, empty)
    read_paths = []
    original_parquet = DataFrameReader.parquet
    days = [f"2024-01-{day:02d}" for day in (1, 8, 15, 22)]
    log = [click(f"u@c{n}.example", day) for n in range(9) for day in days]
    job.apply(make_events_df(spark, log), 0)

    def record_parquet_read(reader, *paths):
        read_paths.extend(paths)
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", record_parquet_read)
    monkeypatch.setattr(
        VersionedFolder, "_attempts", lambda _: pytest.fail("versions were listed")
    )
    job.apply(make_events_df(spark, [click("u@c1.example", "2024-01-23")]), 1)
    written_paths = map(str, Path(job.folder.latest().path).glob("*/part=*"))
    partitions = {
        tuple(path.split("/")[-2:])
        for path in [*read_paths, *written_paths]
        if "part=" in path
    }
    assert partitions and len(partitions) == len({table for table, _ in partitions})


def test_batch_failure_before_commit_leaves_result_unchanged(spark, empty, monkeypatch):
    def crash(version):
        raise RuntimeError("cluster lost")

    job = UserSessions(spark, empty)
    run_batch(job, 0, "2024-01-01 09:00")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="cluster lost"
    ):
        patch.setattr(Version, "commit", crash)
        run_batch(job, 1, "2024-01-01 09:10")
    assert rows(job.result(), "all_events") == [(1,)]
    assert rows(run_batch(job, 1, "2024-01-01 09:10"), "all_events") == [(2,)]


def test_second_replay_to_same_destination_raises(spark, empty, destination):
    replay.stream_drop_redeliveries(spark, empty, destination)
    with pytest.raises(FileExistsError):
        replay.stream_drop_redeliveries(spark, empty, destination)


def test_unique_messages_are_written_without_shuffle(
    spark, source_with, plans_written_to
):
    log = [click("u@elm.example", f"2024-01-0{n}", message=n) for n in range(1, 10)]
    log.append(click("v@elm.example", "2024-01-01", received="2024-01-09"))
    redeliveries = [log[4], click("u@elm.example", "2024-01-01", received="2024-01-09")]
    result = replay.stream_drop_redeliveries(
        spark, source_with(usage_log=log + redeliveries)
    )
    assert_same_rows(result.collect(), [row[:-1] for row in log])
    plans = plans_written_to("/messages")
    assert len(plans) == 3
    assert not any("Exchange" in plan.partition("Scan")[0] for plan in plans)
