"""Queries for product module usage and adoption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.times import time_literal
from clickledger.operators import adoption, catalog, counts, periods
from clickledger.operators.cleanse import cleanse_events, filter_has_company
from clickledger.operators.frames import order_by_frequency
from clickledger.plans.job import read_events
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.committed import current_catalog
from clickledger.sources.scratch import materialize
from clickledger.sources.tables import scan_events


def company_event_counts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all-time event counts per company and module, ranked within each company."""
    events = filter_has_company(read_events(spark, source, settings))
    return order_by_frequency(counts.company_event_counts(events))


def event_frequencies(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each module's overall usage, with distinct user and company counts."""
    return counts.event_frequencies(read_events(spark, source, settings))


def top_values_per_module(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five most frequently entered values for each module."""
    return counts.top_values(read_events(spark, source, settings), 5, settings)


def company_catalog_coverage(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
) -> DataFrame:
    """Return each company's catalog coverage and the number of modules it adopted this week."""
    raw_events = scan_events(spark, source)
    module_usage = materialize(
        counts.company_event_counts(cleanse_events(raw_events, settings))
    )
    module_catalog = catalog.update_event_catalog(
        module_usage, current_catalog(spark, source, destination)
    )
    window_start = periods.window_start(
        time_literal(periods.latest_event_time(raw_events)), settings.window_days
    )
    return catalog.compute_catalog_coverage(module_usage, module_catalog, window_start)


def module_adoption_by_tier(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
) -> DataFrame:
    """Return each module's adoption rate and time to adoption by company size tier."""
    stored_catalog = current_catalog(spark, source, destination)
    return adoption.adoption_by_tier(
        read_events(spark, source, settings), stored_catalog, settings
    )


def unused_module_suggestions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend each company's top five unused modules by co-occurrence with those it uses."""
    return adoption.recommend_by_co_occurrence(read_events(spark, source, settings))


def abandoned_modules(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return modules that an active company used regularly but has not used for four weeks."""
    return adoption.find_abandoned_modules(read_events(spark, source, settings))
