from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickledger import Settings
from clickledger.plans import recovery, upkeep, weekly
from clickledger.plans.all_reports import all_reports_run
from clickledger.plans.job import Run
from clickledger.plans.published import read_report_table
from clickledger.plans.weekly import ChampionJob, CompanyJob
from clickledger.sources.schemas import TIER_WEEKS
from tests.helpers import click, corrupt_parquet_files, rows, get_file_mtimes

ROUTES = [("birch", "metric_g2"), ("cedar", "metric_g3")]
WEEK_1 = [
    click("u1@birch.example", "2024-01-01 12:00", "Signin"),
    click("u2@birch.example", "2024-01-01 12:00"),
]
WEEK_2 = [click("u1@elm.example", "2024-01-08 12:00")]
WEEK_3 = [
    click("u3@birch.example", "2024-01-15 12:00"),
    click("u1@elm.example", "2024-01-14"),
]
WEEKLY_TABLES = ("user_weeks", "g1", "g2", "g3", "g4", *weekly.CHAMPION_REPORTS)


def read_stored_tables(spark, destination):
    return {
        table: rows(read_report_table(spark, destination, table))
        for table in WEEKLY_TABLES
    }


def test_three_consecutive_runs_match_replay(spark, source_with, destination, tmp_path):
    for log in (WEEK_1, WEEK_1 + WEEK_2, WEEK_1 + WEEK_2 + WEEK_3):
        source = source_with(usage_log=log, champion_routes=ROUTES)
        run = Run(spark, source, destination)
        CompanyJob(run).execute()
        ChampionJob(run).execute()

    tables = read_stored_tables(spark, destination)
    assert {name: table for name, table in tables.items() if table} == {
        "user_weeks": [
            ("birch", "u1@birch.example", 1, 0, 1, 2, 1, 0),
            ("birch", "u2@birch.example", 0, 0, 1, 2, 1, 0),
            ("birch", "u3@birch.example", 0, 0, 1, 3, 2, 1),
            ("elm", "u1@elm.example", 0, 0, 1, 1, 1, 0),
            ("elm", "u1@elm.example", 0, 0, 1, 1, 1, 1),
        ],
        # Both runs for elm produce identical week 1 rows, which are deduplicated.
        "g1": [("birch", 1, 1, 0, 2, 2, 1), ("elm", 1, 0, 0, 1, 1, 1)],
        "g2": [("birch", 1, 0, 0, 1, 3, 2)],
        "metric_g2": [
            ("birch", 1, 1, 0, 1, 2, 3),
            ("birch", 2, 0, 0, 0, 2, 3),
            ("birch", 3, 0, 0, 1, 2, 3),
        ],
    }
    replay_destination = str(tmp_path / "replayed")
    recovery.weekly_company_replay(spark, source, replay_destination)
    recovery.weekly_champion_replay(spark, source, replay_destination)
    assert read_stored_tables(spark, replay_destination) == tables


def test_partial_run_is_invisible_and_committed_run_is_immutable(
    spark, source_with, destination
):
    CompanyJob(Run(spark, source_with(usage_log=WEEK_1), destination)).execute()
    job = CompanyJob(Run(spark, source_with(usage_log=WEEK_3), destination))
    rows_before = rows(job.stored_rows())

    job.execute(stop_after=1)
    assert not job.is_done() and rows(job.stored_rows()) == rows_before
    job.execute()
    assert job.is_done() and len(rows(job.stored_rows())) == len(rows_before) + 4

    mtimes = get_file_mtimes(destination)
    job.execute()
    with pytest.raises(ValueError, match="newer"):
        CompanyJob(Run(spark, source_with(usage_log=WEEK_2), destination)).execute()
    assert get_file_mtimes(destination) == mtimes


def test_overlapping_window_does_not_add_week(spark, source_with, destination):
    def run_jobs(log):
        source = source_with(usage_log=log, champion_routes=ROUTES)
        for job_class in (CompanyJob, ChampionJob):
            job_class(Run(spark, source, destination)).execute()
        weekly.user_roster_upsert(spark, source, destination)
        return get_file_mtimes(destination)

    mtimes = run_jobs(WEEK_1)
    # The second window overlaps the stored window only at its start timestamp.
    for timestamp in ("2024-01-01 12:00:01", "2024-01-07 12:00"):
        assert run_jobs([*WEEK_1, click("qa@vendor.example", timestamp)]) == mtimes


def test_incremental_run_does_not_read_or_rewrite_earlier_user_rows(
    spark, source_with, destination
):
    def run_jobs(log):
        source = source_with(
            usage_log=log, champion_routes=ROUTES, user_week_history=history
        )
        run = Run(spark, source, destination)
        for job_class in (CompanyJob, ChampionJob):
            job_class(run).execute()
        return run.histories

    history = [
        ("birch", "old@birch.example", 0, 0, 1, 1, 1, 3),
        ("birch", "0", 0, 0, 0, 1, 1, 4),
    ]
    (first_version,) = run_jobs(WEEK_1).versions(CompanyJob.name)
    corrupt_parquet_files(f"{first_version.path}/user_weeks")
    mtimes = get_file_mtimes(first_version.path)
    histories = run_jobs(WEEK_3)
    assert rows(
        histories.users(last_run_only=True), "username", "week", "number_of_user"
    ) == [
        ("u1@elm.example", 0, 1),
        ("u3@birch.example", 6, 4),
    ]
    assert rows(histories.tiers(last_run_only=True), "report", "week") == [
        ("g1", 1),
        ("g2", 6),
    ]
    assert rows(histories.champions(last_run_only=True), "week") == [(2,)]
    assert get_file_mtimes(first_version.path) == mtimes


def test_duplicate_tier_row_is_detected_without_scanning_history(
    spark, source_with, destination
):
    def run_company_job(day):
        log = [click("u1@elm.example", f"2024-01-{day:02d}")]
        run = Run(spark, source_with(usage_log=log, **seed_tables), destination)
        CompanyJob(run).execute()
        return run.histories

    # The tier table already contains the same week 5 row that the fourth run will compute.
    seed_tables = {
        "user_week_history": [("elm", "u1@elm.example", 0, 0, 1, 1, 1, 1)],
        "tier_week_history": [
            ("g1", "elm", week, 0, 0, 1, 1, 1) for week in (None, 1, 5)
        ],
    }
    (first_version,) = run_company_job(1).versions(CompanyJob.name)
    second_version, _ = run_company_job(8).versions(CompanyJob.name)
    corrupt_parquet_files(f"{first_version.path}/reports")
    assert rows(run_company_job(15).tiers(last_run_only=True), "week") == [(4,)]
    corrupt_parquet_files(f"{second_version.path}/reports")
    histories = run_company_job(22)
    assert rows(histories.tiers(last_run_only=True)) == []
    assert rows(histories.users(last_run_only=True), "week") == [(5,)]
    carried_forward_tiers = histories.summary("tiers_ahead").read(
        "tiers_ahead", TIER_WEEKS
    )
    assert rows(carried_forward_tiers, "week") == [(5,)]


def test_purge_removes_roster_only_accounts(spark, source_with, destination):
    run_args = spark, source_with(
        usage_log=[*WEEK_2, click("frontdesk@elm.example", "2024-01-08")]
    )
    assert weekly.user_roster_upsert(*run_args, destination).count() == 2
    upkeep.history_account_purge(*run_args, destination)
    assert rows(weekly.user_roster_upsert(*run_args, destination), "username") == [
        ("u1@elm.example",)
    ]


def test_supports_one_based_weeks_and_size_restatement(spark, source_with, destination):
    history = [("birch", f"u{n}@birch.example", 0, 0, 1, None, 1, 9) for n in (1, 2)]
    source = source_with(usage_log=WEEK_3, user_week_history=history)
    settings = Settings(first_user_week=1, restate_sizes=True)
    weekly.weekly_company_report(spark, source, destination, settings)
    user_weeks = read_report_table(spark, destination, "user_weeks")
    assert rows(user_weeks, "company", "week", "number_of_user", "group_size") == [
        ("birch", 9, 3, 2),
        ("birch", 9, 3, 2),
        ("birch", 10, 3, 2),
        ("elm", 1, 1, 1),
    ]


def test_run_without_window_adds_all_weeks_and_fills_gaps(spark, source_with):
    source = source_with(usage_log=WEEK_1 + WEEK_3, champion_routes=ROUTES)
    report = weekly.weekly_champion_report(
        spark, source, settings=Settings(window_days=None)
    )
    assert rows(report, "week", "all_events") == [(1, 1), (2, 0), (3, 1)]


def test_stored_rows_are_ordered_by_company_and_numeric_week(
    spark, source_with, destination
):
    log = [
        click(f"u{user}@c{size}.example", day)
        for size in (1, 2, 3, 6, 7, 12, 13, 14)
        for user in range(size)
        for day in ("2024-01-01", "2024-04-01")
    ]
    recovery.weekly_first_run_backfill(spark, source_with(usage_log=log), destination)
    folders = {path.parent for path in Path(destination).rglob("part-*.parquet")}
    assert {folder.name for folder in folders} == {
        "user_weeks",
        *(f"table=g{n}" for n in "1234"),
    }
    for folder in folders:
        parts = [pq.ParquetFile(path).read() for path in sorted(folder.glob("part-*"))]
        keys = [
            (row["company"], row["week"]) for part in parts for row in part.to_pylist()
        ]
        assert keys == sorted(keys) and max(week for _, week in keys) >= 10


@pytest.mark.parametrize(
    "drill", [recovery.daily_report_restart, recovery.weekly_report_restart]
)
def test_recovery_drill_rejects_non_empty_destination(spark, empty, tmp_path, drill):
    (tmp_path / "daily").mkdir()
    with pytest.raises(FileExistsError):
        drill(spark, empty, str(tmp_path))


def test_roster_upsert_applies_each_window_once(spark, source_with, destination):
    history = [
        ("elm", "u1@elm.example", 0, 0, 5, 1, 1, 1),
        ("elm", "0", 0, 0, 0, 1, 1, 2),
    ]
    for log in (WEEK_1, WEEK_2, WEEK_2):
        source = source_with(usage_log=log, user_week_history=history)
        roster = weekly.user_roster_upsert(spark, source, destination)
    assert rows(roster) == [
        ("birch", "u1@birch.example", 1, 0, 1, "unchanged"),
        ("birch", "u2@birch.example", 1, 0, 1, "unchanged"),
        ("elm", "u1@elm.example", 5, 1, 6, "updated"),
    ]


def test_full_run_validates_all_inputs_before_writing(spark, source_with, destination):
    with pytest.raises(FileNotFoundError, match="champion_routes"):
        all_reports_run(spark, source_with(usage_log=WEEK_1), destination)
    assert not Path(destination).exists()


def test_resumed_run_executes_only_incomplete_jobs(
    spark, source_with, destination, monkeypatch
):
    def crash(job):
        raise RuntimeError("cluster lost")

    source = source_with(usage_log=WEEK_1, champion_routes=ROUTES)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="cluster lost"
    ):
        patch.setattr(ChampionJob, "steps", crash)
        all_reports_run(spark, source, destination)
    mtimes_before = get_file_mtimes(destination)
    assert mtimes_before and not Path(destination, "manifest").exists()

    manifest = all_reports_run(spark, source, destination)
    assert manifest.count() == 14
    mtimes_after = get_file_mtimes(destination)
    assert mtimes_before.items() <= mtimes_after.items()
    added = {
        path.relative_to(destination).parts[0]
        for path in mtimes_after.keys() - mtimes_before.keys()
    }
    assert added == {"weekly_champion_report", "manifest"}
