"""Transformations that build the three reports from the raw log and stored state."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.times import format_date
from clickledger.operators import (
    catalog,
    counts,
    engagement,
    history,
    periods,
    sizing,
    weeks,
)
from clickledger.operators.cleanse import (
    CLEAN_COLUMNS,
    cleanse_events,
    fill_defaults,
    filter_cohort,
)
from clickledger.operators.frames import merge_metrics
from clickledger.operators.skew import materialize_lookup
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize

_REPORT_KEYS = ("report", "company")
_REPORT_ORDER = ("report", "company", "week")


def daily_detail(day_events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Map clean events to the schema of the dashboards' detail table."""
    return fill_defaults(
        day_events, {"properties_value": settings.missing_value}
    ).select(
        "username",
        F.col("event_time").alias("timestamp"),
        format_date(F.col("report_date")).alias("originalTimestamp"),
        F.col("event_name").alias("events"),
        "properties_value",
        "label",
        F.col("company").alias("group"),
        "report_date",
    )


def day_tables(
    day_events: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Build the three tables that are partitioned by report date."""
    return {
        "daily": daily_detail(day_events, settings),
        "top_event": counts.count_events_by_module(day_events),
        "p_values": counts.property_value_counts(day_events, settings),
    }


def catalog_tables(usage: DataFrame, stored_catalog: DataFrame) -> dict[str, DataFrame]:
    """Build the two tables that every run overwrites, from one row per company and module used."""
    modules = materialize(
        catalog.update_event_catalog(usage, stored_catalog).drop("is_new")
    )
    return {
        "modules": modules,
        "non_click_event": catalog.find_unused_events(usage, modules),
    }


def daily_report(
    raw: DataFrame,
    stored_catalog: DataFrame,
    settings: Settings = DEFAULTS,
    usage: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the five daily tables: the latest day's events and counts, catalog and unused modules.

    ``usage`` holds the ``last_used`` date per company and module. It also determines the latest
    day, so only that day is read from the log. If omitted, it is computed from a full scan.
    """
    events = cleanse_events(raw, settings)
    if usage is None:
        usage = counts.company_event_counts(events).drop("total", "first_used")
    usage = materialize(usage)
    day_events = periods.latest_day(events, periods.last_day(usage, "last_used"))
    return {
        **day_tables(
            materialize(day_events.select("report_date", *CLEAN_COLUMNS)), settings
        ),
        **catalog_tables(usage, stored_catalog),
    }


def window_events(
    raw: DataFrame, settings: Settings = DEFAULTS, end: datetime | None = None
) -> DataFrame:
    """Return the clean events in the trailing window, the input to the weekly reports."""
    return cleanse_events(
        periods.trailing_window(raw, settings.window_days, end), settings
    )


def window_activity(
    raw: DataFrame, settings: Settings = DEFAULTS, end: datetime | None = None
) -> DataFrame:
    """Compute and materialize weekly user activity for the trailing window."""
    return materialize(
        weeks.window_activity(window_events(raw, settings, end), settings)
    )


def company_state(roster: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each known company's latest ``stored_week``, all-time user count and resulting tier.

    ``roster`` has one row per company and ``username``. Rows without one contribute only a week.
    """
    user_count = F.nullifzero(
        F.count_if(sizing.is_real_user(settings.placeholder_match))
    )
    companies = roster.groupBy("company").agg(
        user_count.alias("number_of_user"), F.max("stored_week").alias("stored_week")
    )
    return sizing.with_tier(companies, settings)


def new_company_rows(
    activity: DataFrame, companies: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Build one run's ``user_weeks`` and ``reports``; ``company_state`` gives weeks and sizes."""
    totals = history.continue_company_weeks(
        weeks.company_week_totals(activity), companies
    )
    return {
        "user_weeks": history.continue_user_weeks(
            activity, companies, settings.first_user_week
        ),
        "reports": sizing.split_by_tier(totals),
    }


def extend_histories(
    user_history: DataFrame,
    tier_history: DataFrame,
    new_rows: dict[str, DataFrame],
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Merge the output of ``new_company_rows`` into the full user and tier histories."""
    user_weeks = history.merge_history(
        user_history, new_rows["user_weeks"], weeks.USER_WEEK_KEYS
    )
    if settings.restate_sizes:
        active_sizes = sizing.distinct_company_sizes(new_rows["user_weeks"])
        user_weeks = history.restate_company_size(user_weeks, active_sizes)
    tier_weeks = history.merge_history(tier_history, new_rows["reports"], _REPORT_ORDER)
    return {"user_weeks": user_weeks, "reports": tier_weeks}


def weekly_company_report(
    raw: DataFrame,
    user_history: DataFrame,
    tier_history: DataFrame,
    settings: Settings = DEFAULTS,
    end: datetime | None = None,
) -> dict[str, DataFrame]:
    """Return both histories extended by one run: ``user_weeks`` and ``reports`` (all tier tables).

    Both take their week numbers from the user history. A company's new row goes to the table of
    its current tier, its older rows are not moved, and an inactive company gets no row. With
    ``restate_sizes``, user rows also include a ``restated`` flag.
    """
    activity = window_activity(raw, settings, end)
    roster = sizing.update_user_roster(activity, user_history)
    new_rows = new_company_rows(
        activity, materialize_lookup(company_state(roster, settings)), settings
    )
    return extend_histories(user_history, tier_history, new_rows, settings)


def new_champion_rows(
    raw: DataFrame,
    champion_history: DataFrame,
    routes: DataFrame,
    settings: Settings = DEFAULTS,
    end: datetime | None = None,
) -> DataFrame:
    """Build one run's rows for the champion tables. Only the latest history rows are required.

    A routed company's new row sums its engaged users only. Every other stored company gets a
    zero-filled row, so that its chart shows the inactive week.
    """
    champion_events = filter_cohort(window_events(raw, settings, end))
    activity = materialize(weeks.window_activity(champion_events, settings))
    scored = engagement.score_users(activity, settings)
    totals = engagement.engaged_totals(scored, settings.engaged_score)
    if not weeks.is_one_week(settings):
        window_user_counts = sizing.active_user_counts(activity)
        totals = merge_metrics(
            [totals.drop("active_users"), window_user_counts], ["company"]
        )

    sized = sizing.override_company_size(totals, settings)
    routed = sizing.split_by_company(sized, routes).select(champion_history.columns)
    return history.carry_forward_inactive(routed, champion_history, _REPORT_KEYS)


def weekly_engagement_report(
    raw: DataFrame,
    champion_history: DataFrame,
    routes: DataFrame,
    settings: Settings = DEFAULTS,
    end: datetime | None = None,
) -> DataFrame:
    """Return all champion tables extended by one run."""
    new_rows = new_champion_rows(raw, champion_history, routes, settings, end)
    return history.merge_history(champion_history, new_rows, _REPORT_ORDER)
