"""Segmentation, forecasts and recommendations. Each prediction includes the actual outcome."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickledger.models import forecast, lapse, lookalikes, recommendations, segments
from clickledger.operators.counts import company_event_counts
from clickledger.plans.job import read_events
from clickledger.settings import DEFAULTS, Settings


def user_segments(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign users to four usage segments, comparable across companies unlike quartile scores."""
    return segments.segment_users(read_events(spark, source, settings), settings)


def user_lapse_model(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict two-week inactivity for recently active users, backtested on the last two weeks."""
    return lapse.predict_lapses(read_events(spark, source, settings), settings)


def company_usage_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each company's event volume one week ahead, backtested on the log's last week."""
    return forecast.forecast_last_week(read_events(spark, source, settings))


def module_recommendations(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend ten unused modules per company, backtested on the log's last two weeks."""
    counts = company_event_counts(read_events(spark, source, settings))
    return recommendations.recommend_modules(counts)


def champion_lookalikes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score all companies as candidates for the champion cohort."""
    return lookalikes.score_champion_candidates(
        read_events(spark, source, settings), settings
    )


def suspected_test_accounts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score non-excluded accounts by behavioral similarity to staff and test accounts."""
    no_exclusion_settings = replace(settings, excluded_patterns=(), excluded_users=())
    events = read_events(spark, source, no_exclusion_settings)
    return lookalikes.flag_suspect_accounts(
        lookalikes.compute_exclusion_scores(events, settings)
    )
