"""Growth, retention and anomalies over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import retention, trends
from clickledger.plans.activity import user_week_activity
from clickledger.plans.job import read_events
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.histories import HistoryStore


def champion_cohort_comparison(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the weekly activity of champion users with that of all other users."""
    return trends.cohort_comparison(read_events(spark, source, settings), settings)


def company_tier_periods(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company's tier validity periods (SCD Type 2) with the event count in each."""
    return trends.tier_periods(read_events(spark, source, settings), settings)


def company_week_trends(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Combine the four tier tables into one time series per company, with week-over-week change."""
    return trends.week_trends(HistoryStore(spark, source, destination).tiers())


def usage_rollup(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up usage by month, tier and company with subtotals, for a drill-down dashboard."""
    return trends.monthly_rollup(read_events(spark, source, settings), settings)


def company_usage_anomalies(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the days when a company's activity spikes or drops against its prior six weeks."""
    return trends.usage_anomalies(read_events(spark, source, settings))


def rolling_active_users(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company's daily, 7-day and 28-day active users and its stickiness ratio."""
    return retention.rolling_users(read_events(spark, source, settings))


def user_retention_cohorts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cohort retention by first-seen week, separately for champions and other users."""
    return retention.retention_cohorts(read_events(spark, source, settings), settings)


def user_lifecycle_weeks(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count new, retained, returned and lapsed users per company and week."""
    return retention.user_lifecycle_counts(user_week_activity(spark, source, settings))
