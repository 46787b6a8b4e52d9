"""Weekly reports: company activity by size tier, and engaged-user activity for champions."""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.measures import COUNTS, rollup_count_aggs
from clickledger.operators import history, reports, sizing
from clickledger.operators.frames import sort_report, union_reports
from clickledger.operators.skew import bucket_count
from clickledger.plans.job import ReportJob, Run
from clickledger.plans.roster import Roster
from clickledger.session import run_concurrently
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources import schemas
from clickledger.sources.histories import (
    CHAMPION_FOLDER,
    COMPANY_FOLDER,
    mark_as_append,
)
from clickledger.sources.report_tables import write_reports
from clickledger.sources.scratch import materialize
from clickledger.sources.tables import read_table
from clickledger.sources.versions import Version

logger = logging.getLogger(__name__)

CHAMPION_REPORTS = ("metric_g1", "metric_g2", "metric_g3", "metric_g4")
ROWS_PER_TASK = 250_000


def tier_reports(settings: Settings) -> list[str]:
    """Return the tier table names (g1 to g4 by default)."""
    return [f"g{tier}" for tier in range(1, len(settings.tier_bounds) + 2)]


def write_user_weeks(
    version: Version, rows: DataFrame, tasks: int | None = None
) -> DataFrame:
    rows = rows.select(schemas.USER_WEEKS.names)
    return version.write("user_weeks", sort_report(rows, tasks=tasks))


def write_tier_weeks(
    version: Version, rows: DataFrame, settings: Settings, tasks: int | None = None
) -> DataFrame:
    rows = rows.select(schemas.TIER_WEEKS.names)
    return write_reports(version, rows, tier_reports(settings), tasks)


def _sort_partition_count(rows: DataFrame) -> int:
    """Return the partition count for sorting one run's output.

    The session default is sized for the much larger usage log.
    """
    return bucket_count(rows.count(), ROWS_PER_TASK)


class WeeklyJob(ReportJob):
    """Base class for jobs that append a week to the history tables without double-counting events.

    A run's rows are committed together with its window bounds. Uncommitted runs are never read as
    history, and a window that overlaps a committed one is skipped. The first run also writes the
    seed histories from the inputs; later runs write only their own rows.
    """

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self._stored()

    @abstractmethod
    def _write_tables(self, version: Version) -> Iterator[str]:
        """Write this run's rows."""

    @abstractmethod
    def _stored(self) -> list[DataFrame]:
        """Read the history tables as of the last committed run, validating their schemas."""

    def is_due(self) -> bool:
        """Return whether the run's window starts after the last committed window ends.

        Raises:
            ValueError: If the window ends before the last committed one and was never committed.
        """
        window = self.run.window
        last_window = self.run.histories.last_window(self.name)
        if self.is_done():
            return False
        if window.follows(last_window):
            return True
        if window.end is None or window.end < last_window.end:
            raise ValueError(
                f"{self._folder.root} ends at {last_window.end}, newer than {window.end}"
            )
        logger.warning(
            "%s adds no week: %s overlaps the stored %s", self.name, window, last_window
        )
        return False

    def steps(self) -> Iterator[str]:
        if self.is_due():
            with self.run.histories.recording(self.name, self.run.window) as version:
                yield from self._write_tables(version)

    def stored_rows(self) -> DataFrame:
        def select_summary_columns(rows: DataFrame) -> DataFrame:
            table_name = (
                F.col("report") if "report" in rows.columns else F.lit("user_weeks")
            )
            events = F.col("all_events").alias("events")
            return rows.select(
                table_name.alias("table_name"), "company", "week", *COUNTS, events
            )

        return union_reports(select_summary_columns(rows) for rows in self._stored())


class CompanyJob(WeeklyJob):
    """Appends a week to ``user_weeks`` and the tier tables."""

    name = COMPANY_FOLDER

    def _stored(self) -> list[DataFrame]:
        return [self.run.histories.users(), self.run.histories.tiers()]

    def _write_tables(self, version: Version) -> Iterator[str]:
        run = self.run
        histories = self.run.histories
        settings = self.run.settings
        activity = reports.window_activity(run.log, settings, run.end)
        roster = Roster(histories)
        users = roster.add_window(version, activity, run.window).select(
            *sizing.ROSTER_KEYS
        )
        yield "roster"

        users_and_last_weeks = users.unionByName(
            roster.last_weeks(), allowMissingColumns=True
        )
        companies = materialize(reports.company_state(users_and_last_weeks, settings))
        delta = reports.new_company_rows(activity, companies, settings)
        if histories.versions(self.name) and not settings.restate_sizes:
            mark_as_append(version)
            tiers_ahead = roster.write_tiers_ahead(version)
            tables = delta | {
                "reports": history.new_history_rows(tiers_ahead, delta["reports"])
            }
            tasks = _sort_partition_count(activity)
        else:
            tables = reports.extend_histories(*self._stored(), delta, settings)
            tasks = None
        writes = [
            partial(write_user_weeks, version, tables["user_weeks"], tasks),
            partial(write_tier_weeks, version, tables["reports"], settings, tasks),
            partial(roster.write_last_weeks, version, companies, delta["user_weeks"]),
        ]
        run_concurrently(run.spark, writes)
        yield "user_weeks, reports"

    def table_names(self) -> list[str]:
        return ["user_weeks", *tier_reports(self.run.settings)]


class ChampionJob(WeeklyJob):
    """Appends a week to the champion tables."""

    name = CHAMPION_FOLDER

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self._routes = read_table(run.spark, run.source, "champion_routes")

    def _stored(self) -> list[DataFrame]:
        return [self.run.histories.champions()]

    def _write_tables(self, version: Version) -> Iterator[str]:
        run, histories = self.run, self.run.histories
        # Each run writes a row for every existing company, so the last run has all the latest rows.
        latest_rows = histories.champions(last_run_only=True)
        inputs = (run.log, latest_rows, self._routes, run.settings, run.end)
        if histories.versions(self.name):
            mark_as_append(version)
            rows = materialize(reports.new_champion_rows(*inputs))
            write_reports(version, rows, CHAMPION_REPORTS, _sort_partition_count(rows))
        else:
            write_reports(
                version, reports.weekly_engagement_report(*inputs), CHAMPION_REPORTS
            )
        yield "reports"

    def table_names(self) -> list[str]:
        return list(CHAMPION_REPORTS)


def summarize_weeks(stored_rows: DataFrame) -> DataFrame:
    """Aggregate the row count, latest week and three event counts by weekly table and company."""
    return stored_rows.groupBy("table_name", "company").agg(
        F.count("*").alias("row_count"),
        F.max("week").alias("last_week"),
        *rollup_count_aggs(),
    )


def weekly_company_report(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the weekly job for all companies and summarize its five tables by company."""
    job = CompanyJob(Run(spark, source, destination, settings))
    job.execute()
    return summarize_weeks(job.stored_rows())


def weekly_champion_report(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the weekly champion job and return the rows of its four tables."""
    run = Run(spark, source, destination, settings)
    ChampionJob(run).execute()
    return run.histories.champions()


def weekly_user_history(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append this week to the history tables if it is missing, and return the user history.

    The tier tables derive their week numbers from the user history, so both are always updated
    together.
    """
    run = Run(spark, source, destination, settings)
    CompanyJob(run).execute()
    return run.histories.users()


def weekly_tier_reports(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append this week to the history tables if it is missing, and return the tier tables."""
    run = Run(spark, source, destination, settings)
    CompanyJob(run).execute()
    return run.histories.tiers()


def restate_history_sizes(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the user history through this week, backfilling each active company's current size.

    Nothing is written. If ``destination`` already contains this week, it is not added again.
    """
    run = Run(spark, source, destination, settings)
    users = run.histories.users()
    empty_tiers = schemas.empty_table(spark, schemas.TIER_WEEKS)
    if CompanyJob(run).is_due():
        restate_settings = replace(run.settings, restate_sizes=True)
        tables = reports.weekly_company_report(
            run.log, users, empty_tiers, restate_settings, run.end
        )
        return tables["user_weeks"]
    activity = reports.window_activity(run.log, run.settings, run.end)
    sizes = reports.company_state(sizing.update_user_roster(activity, users), settings)
    active_companies = activity.select("company").distinct()
    return history.restate_company_size(users, sizes.join(active_companies, "company"))


def user_roster_upsert(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert this week's users into the all-time user roster and return the roster.

    A missing roster is first bootstrapped from the last committed user history. The upsert is a
    no-op if the window overlaps the roster's last window, even one added by the weekly job.
    """
    run = Run(spark, source, destination, settings)
    roster = Roster(run.histories)
    roster.store()
    if run.window.follows(roster.last_window()):
        activity = sizing.user_event_counts(
            reports.window_events(run.log, run.settings, run.end)
        )
        with run.histories.revising() as version:
            roster.add_window(version, activity, run.window)
    return roster.read()
