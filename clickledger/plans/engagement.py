"""Engagement queries: score each user's weekly activity relative to others in their company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.measures import COUNTS, event_count_aggs
from clickledger.operators import cleanse, engagement, weeks
from clickledger.operators.reports import window_events
from clickledger.plans.activity import user_week_activity
from clickledger.plans.job import read_events
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.tables import scan_events


def _user_weeks(spark: SparkSession, source: str, settings: Settings) -> DataFrame:
    return weeks.user_week_activity(read_events(spark, source, settings), settings)


def _scored_users(spark: SparkSession, source: str, settings: Settings) -> DataFrame:
    """Score users without placeholder rows, which only fill empty weeks and so affect no score."""
    return engagement.score_users(_user_weeks(spark, source, settings), settings)


def champion_engaged_users(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most engaged users of each champion company in the current weekly window."""
    champion_events_df = cleanse.filter_cohort(
        window_events(scan_events(spark, source), settings)
    )
    user_counts_df = cleanse.aggregate_per_user(
        cleanse.filter_has_company(champion_events_df),
        [],
        event_count_aggs(settings),
        settings,
    )
    scored_df = engagement.score_users(user_counts_df, settings, ["company"])
    engaged_df = engagement.select_engaged_users(
        scored_df, settings.engaged_score, ["company"]
    )
    return engaged_df.select("company", "username", *COUNTS, "rfm_group", "rfm_score")


def company_week_quartiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact quartiles (the scoring thresholds) of each metric per company and week."""
    return engagement.quartiles_by_metric(user_week_activity(spark, source, settings))


def engagement_scores(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each user's weekly activity within their company, across the full log."""
    return engagement.score_all_weeks(
        _user_weeks(spark, source, settings), settings
    ).drop(*COUNTS)


def engaged_week_totals(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the champion metric and the engaged users' share of events per company and week."""
    scored_df = engagement.score_all_weeks(
        _user_weeks(spark, source, settings), settings
    )
    return engagement.engaged_totals(scored_df, settings.engaged_score)


def engaged_streaks(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find streaks of consecutive weeks in which a user was highly engaged."""
    return engagement.engagement_streaks(_scored_users(spark, source, settings))


def engagement_score_transitions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count week-over-week score transitions, including transitions to an inactive week."""
    return engagement.score_transitions(
        _scored_users(spark, source, settings), settings
    )
