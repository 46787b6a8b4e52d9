"""Rebuild the weekly tables from the raw log alone, and simulate job restarts.

Rebuilds commit to the weekly jobs' output folders, so the next regular run continues from the
rebuilt tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.measures import COUNTS, SIZES
from clickledger.functions.times import WEEK, seconds_interval, time_literal
from clickledger.operators import periods, replay, sizing, weeks
from clickledger.operators.cleanse import cleanse_events, filter_cohort
from clickledger.operators.frames import union_reports
from clickledger.plans.daily import DailyJob
from clickledger.plans.job import Run
from clickledger.plans.weekly import (
    CHAMPION_REPORTS,
    ChampionJob,
    CompanyJob,
    WeeklyJob,
    summarize_weeks,
    write_tier_weeks,
    write_user_weeks,
)
from clickledger.session import run_concurrently
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources import files, schemas
from clickledger.sources.report_tables import write_reports
from clickledger.sources.scratch import materialize
from clickledger.sources.tables import read_table


def _store_company_tables(
    run: Run, user_weeks: DataFrame, tier_weeks: DataFrame
) -> DataFrame:
    with run.histories.recording(CompanyJob.name, run.window) as version:
        write_user_weeks(version, user_weeks)
        tier_weeks = tier_weeks.select(schemas.TIER_WEEKS.names).distinct()
        return write_tier_weeks(version, tier_weeks, run.settings)


def weekly_first_run_backfill(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the user and tier tables from the full log, using company-relative weeks."""
    run = Run(spark, source, destination, settings)
    events = cleanse_events(run.log, run.settings)
    activity = materialize(weeks.user_week_activity(events, settings))
    users = sizing.drop_placeholder_users(activity, settings.placeholder_match)
    sizes = sizing.company_user_counts(users, settings)
    user_weeks = materialize(
        sizing.attach_company_size(weeks.fill_missing_weeks(activity), sizes)
    )
    totals = weeks.company_week_totals(user_weeks, [*weeks.COMPANY_WEEK_KEYS, *SIZES])
    return _store_company_tables(run, user_weeks, sizing.split_by_tier(totals))


def weekly_company_replay(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the user and tier tables as if the job had run in every past week."""
    run = Run(spark, source, destination, settings)
    activity = replay.user_runs(
        cleanse_events(run.log, run.settings), run.end, settings
    )
    company_runs = materialize(replay.replay_company_runs(activity, settings))
    tier_rows = sizing.split_by_tier(company_runs)
    _store_company_tables(
        run, replay.replay_user_rows(activity, company_runs), tier_rows
    )
    return tier_rows.select(
        "run_end", "company", "report", "user_table_week", "week", *COUNTS, *SIZES
    )


def weekly_champion_replay(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the champion tables as if the job had run in every past week."""
    run = Run(spark, source, destination, settings)
    routes = read_table(spark, source, "champion_routes")
    champion_events = filter_cohort(cleanse_events(run.log, run.settings))
    activity = replay.user_runs(champion_events, run.end, settings)
    rows = materialize(replay.replay_champion_runs(activity, routes, run.end, settings))
    with run.histories.recording(ChampionJob.name, run.window) as version:
        write_reports(
            version, rows.select(schemas.CHAMPION_WEEKS.names), CHAMPION_REPORTS
        )
    return rows


def _build_simulation_run(
    spark: SparkSession, source: str, destination: str | None, settings: Settings
) -> Run:
    if destination and files.list_names(spark, destination):
        raise FileExistsError(
            f"a rehearsal needs an empty destination, not {destination}"
        )
    return Run(spark, source, destination, settings)


def daily_report_restart(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Simulate a crash of the daily job to show that no rows are lost or duplicated.

    The previous day's run completes normally. The latest day's run is aborted after its first
    append and restarted. Returns row and event counts per append table, day and company.
    """
    current_run = _build_simulation_run(spark, source, destination, settings)
    previous_run = current_run.before(periods.last_clean_day(current_run.log, settings))

    DailyJob(previous_run).execute()
    DailyJob(current_run).execute(stop_after=1)
    restarted_job = DailyJob(current_run)
    restarted_job.execute()

    return (
        restarted_job.stored_rows()
        .filter(F.col("table_name").isin(*schemas.APPEND_TABLE_SCHEMAS))
        .groupBy("table_name", "report_date", "company")
        .agg(F.count("*").alias("row_count"), F.sum("events").alias("events"))
    )


def weekly_report_restart(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Simulate a crash and a rerun of the weekly jobs to show that no week is duplicated.

    The previous week's run completes normally. For the current week, each job is aborted after its
    first write, restarted, and then rerun. Returns a summary of the tables.
    """
    current_run = _build_simulation_run(spark, source, destination, settings)
    previous_end = time_literal(current_run.end) - seconds_interval(WEEK)
    previous_run = current_run.before(previous_end + F.expr("INTERVAL 1 MICROSECOND"))

    def execute_jobs(run: Run, stop_after: int | None = None) -> list[WeeklyJob]:
        jobs = [CompanyJob(run), ChampionJob(run)]
        run_concurrently(spark, (partial(job.execute, stop_after) for job in jobs))
        return jobs

    if previous_run.end is not None:
        execute_jobs(previous_run)
    execute_jobs(current_run, stop_after=1)
    execute_jobs(current_run)
    rerun_jobs = execute_jobs(current_run)

    summary = summarize_weeks(union_reports(job.stored_rows() for job in rerun_jobs))
    return summary.select(
        "table_name", "company", "row_count", "last_week", "all_events"
    )
