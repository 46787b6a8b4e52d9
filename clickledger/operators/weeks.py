"""Aggregate activity by week, relative to each company's first event.

Week 1 starts at midnight on the day of that event. Another week is added only for each full
168 hours that the company's events span, so the last week includes any remaining events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.measures import (
    COUNTS,
    rollup_count_aggs,
    event_count_aggs,
    time_span_aggs,
)
from clickledger.functions.times import WEEK, week_label, periods_between
from clickledger.operators.cleanse import aggregate_per_user, filter_has_company
from clickledger.operators.skew import join_lookup
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize

# Sentinel username for the zero-filled row that represents a week without events.
PLACEHOLDER_USERNAME = "0"
COMPANY_WEEK_KEYS = ("company", "week")
USER_WEEK_KEYS = ("company", "week", "username")


def user_days(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate the count metrics and time span per user and ``day``, for users with a company.

    This is the only step that processes every event. It reduces even the most active account to
    one row per day, which is enough to compute weeks from any start date.
    """
    day = F.to_date("event_time").alias("day")
    return aggregate_per_user(
        filter_has_company(events),
        [day],
        event_count_aggs(settings) + time_span_aggs(),
        settings,
    )


def company_spans(spans: DataFrame) -> DataFrame:
    """Aggregate finer-grained time spans into each company's ``first_time`` and ``last_time``."""
    return spans.groupBy("company").agg(*time_span_aggs("first_time", "last_time"))


def company_calendars(spans: DataFrame) -> DataFrame:
    """Return each company's calendar: the ``first_day`` of week 1 and the ``last_week`` number."""
    last_week = periods_between(F.col("first_time"), F.col("last_time"), WEEK) + 1
    return company_spans(spans).select(
        "company",
        F.to_date("first_time").alias("first_day"),
        last_week.cast("int").alias("last_week"),
    )


def week_of(
    time_col: str, first_day_col: str = "first_day", last_week_col: str = "last_week"
) -> Column:
    """Return the relative week of a date or timestamp, capped at the company's last week."""
    return F.least(
        F.floor(F.datediff(time_col, first_day_col) / 7).cast("int") + 1,
        F.col(last_week_col),
    )


def apply_calendars(df: DataFrame, calendars: DataFrame, time_col: str) -> DataFrame:
    """Join each row to its company's calendar and derive ``week`` from ``time_col``."""
    return join_lookup(df, calendars, ["company"]).withColumn("week", week_of(time_col))


def days_with_changed_week(
    old_calendars: DataFrame, new_calendars: DataFrame
) -> DataFrame:
    """Return each company's days that move from ``old_week`` to ``week`` in the new calendar."""
    # The open-ended last week covers at most eight days.
    day_offsets = F.sequence(F.lit(0), F.col("old_last_week") * 7)
    return (
        old_calendars.toDF("company", "old_first_day", "old_last_week")
        .join(new_calendars, "company")
        .filter("old_first_day != first_day OR old_last_week != last_week")
        .withColumn("offset", F.explode(day_offsets))
        .withColumn("day", F.date_add("old_first_day", "offset"))
        .select(
            "company",
            "day",
            week_of("day", "old_first_day", "old_last_week").alias("old_week"),
            week_of("day").alias("week"),
        )
        .filter("old_week != week")
    )


def assign_relative_week(events: DataFrame) -> DataFrame:
    """Add ``week``, ``week_label`` and ``week_start``, dropping events without a company."""
    events = filter_has_company(events)
    users = materialize(
        aggregate_per_user(events, [], [*time_span_aggs(), F.count("*").alias("count")])
    )
    with_calendar = join_lookup(
        events, company_calendars(users), ["company"], counts=users
    )
    return with_calendar.withColumn("week", week_of("event_time")).select(
        *events.columns,
        "week",
        week_label(F.col("week")).alias("week_label"),
        F.date_add("first_day", (F.col("week") - 1) * 7).alias("week_start"),
    )


def user_week_activity(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate the count metrics per company, week and active user."""
    daily_activity = materialize(user_days(events, settings))
    daily_counts = daily_activity.select("company", "username", "day", *COUNTS)
    with_week = apply_calendars(daily_counts, company_calendars(daily_activity), "day")
    return with_week.groupBy(*USER_WEEK_KEYS).agg(*rollup_count_aggs())


def missing_weeks(user_weeks: DataFrame) -> DataFrame:
    """Return a zero-filled placeholder for each empty week between a company's first and last."""
    all_weeks = F.sequence(F.min("week"), F.max("week"))
    return (
        user_weeks.groupBy("company")
        .agg(F.array_except(all_weeks, F.collect_set("week")).alias("empty"))
        .select(
            "company",
            F.explode("empty").alias("week"),
            F.lit(PLACEHOLDER_USERNAME).alias("username"),
        )
        .withColumns({name: F.lit(0).cast("long") for name in COUNTS})
    )


def fill_missing_weeks(user_weeks: DataFrame) -> DataFrame:
    user_weeks = materialize(user_weeks)
    return user_weeks.unionByName(missing_weeks(user_weeks), allowMissingColumns=True)


def is_one_week(settings: Settings) -> bool:
    """Return whether the run's window is shorter than 7 days and so falls entirely in week 1."""
    return settings.window_days is not None and settings.window_days < 7


def window_activity(
    window_events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weekly user activity for one run's window, with missing weeks filled in."""
    if not is_one_week(settings):
        return fill_missing_weeks(user_week_activity(window_events, settings))
    users = aggregate_per_user(
        filter_has_company(window_events), [], event_count_aggs(settings), settings
    )
    return users.withColumn("week", F.lit(1)).select(*USER_WEEK_KEYS, *COUNTS)


def company_week_totals(
    user_weeks: DataFrame, keys: Sequence[str] = COMPANY_WEEK_KEYS
) -> DataFrame:
    """Sum the count metrics across users, by company and week by default."""
    return user_weeks.groupBy(*keys).agg(*rollup_count_aggs())
