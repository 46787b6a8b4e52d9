"""Standalone queries for the report stages: cleansed events, weeks, counts and company sizes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.times import week_number
from clickledger.operators import cleanse, history, periods, sizing, weeks
from clickledger.operators.frames import merge_metrics, sort_events, sort_report
from clickledger.operators.reports import window_events
from clickledger.plans.job import Run, read_events
from clickledger.plans.roster import Roster
from clickledger.session import run_concurrently
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize
from clickledger.sources.tables import scan_events
from clickledger.sources.versions import VersionedFolder


def cleanse_events(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return events with their company and cohort label, excluding anonymous and test traffic."""
    events = read_events(spark, source, settings, "messageid")
    return events.select("messageid", *cleanse.CLEAN_COLUMNS)


def trailing_window_events(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleansed events in this week's report window with date parts, sorted by time."""
    events = window_events(scan_events(spark, source, "messageid"), settings)
    events = events.select("messageid", *cleanse.CLEAN_COLUMNS).drop("properties_value")
    with_date_parts = periods.add_date_parts(materialize(events))
    return sort_events(
        periods.add_time_rank(with_date_parts).select(
            *with_date_parts.columns, "time_rank"
        )
    )


def relative_week_events(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company's events with their week number, relative to its first event."""
    events = read_events(spark, source, settings, "messageid")
    events = events.select("messageid", "company", "username", "event_time")
    return weeks.assign_relative_week(events)


def user_week_activity(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the count metrics per user and relative week, with placeholders for empty weeks."""
    events = read_events(spark, source, settings)
    return weeks.fill_missing_weeks(weeks.user_week_activity(events, settings))


def week_breadth_export(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export distinct user, module and day counts per company and week, one table per chart.

    Unlike event counts, these metrics distinguish broad usage from one highly active account.
    The tables are keyed by the labels shown in dashboards, and are returned joined in week order.
    """
    run = Run(spark, source, destination, settings)
    events = cleanse.cleanse_events(run.log, run.settings)
    events = events.select("company", "username", "event_name", "event_time")
    keys = ["company", "week_label"]
    metric_cols = {
        "active_users": F.col("username"),
        "used_modules": F.col("event_name"),
        "active_days": F.to_date("event_time"),
    }
    usage = (
        weeks.assign_relative_week(events)
        .withColumns(metric_cols)
        .select(*keys, *metric_cols)
    )
    usage = materialize(usage.distinct())
    chart_tables = {
        name: usage.groupBy(keys).agg(F.count_distinct(name).alias(name))
        for name in metric_cols
    }
    with VersionedFolder(spark, f"{run.destination}/week_breadth").writing(
        "adhoc"
    ) as version:
        exported_tables = run_concurrently(
            spark, (partial(version.write, *item) for item in chart_tables.items())
        )
    week = week_number(F.col("week_label")).alias("week")
    merged = merge_metrics(exported_tables, keys).select(*keys, week, *metric_cols)
    return sort_report(merged, weeks.COMPANY_WEEK_KEYS)


def company_sizes(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each company's all-time user count and tier, along with the legacy report count."""
    run = Run(spark, source, destination, settings)
    user_activity = sizing.user_event_counts(window_events(run.log, run.settings))
    roster = sizing.upsert_roster(Roster(run.histories).read(), user_activity)
    return sizing.compare_size_rules(roster, settings)


def company_run_status(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Classify companies as new, returning or idle this week and add their last stored state."""
    run = Run(spark, source, destination, settings)
    user_activity = sizing.user_event_counts(window_events(run.log, run.settings))
    return history.classify_companies(user_activity, run.histories.users())


def champion_company_sizes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return this week's champion companies, sized by active user count or a manual override."""
    champion_events = cleanse.filter_cohort(
        window_events(scan_events(spark, source), settings)
    )
    companies = sizing.active_user_counts(sizing.user_event_counts(champion_events))
    return sizing.override_company_size(companies, settings)
