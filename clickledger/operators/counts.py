"""Event counts by module and property value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.text import keep_thai_latin
from clickledger.operators.cleanse import (
    fill_defaults,
    aggregate_per_user,
    filter_has_company,
)
from clickledger.operators.frames import rank_within, zero_fill_ints
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize

DAY_KEYS = ("report_date", "company", "event_name")


def count_events_by_module(day_events: DataFrame) -> DataFrame:
    """Count events per report date, company and module.

    All modules are included, despite the output table's name.
    """
    return (
        filter_has_company(day_events)
        .groupBy(*DAY_KEYS)
        .agg(F.count("*").alias("total"))
    )


def with_p_value(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``p_value``, the property value normalized to letters only to group spelling variants."""
    filled = fill_defaults(events, {"properties_value": settings.missing_value})
    return filled.withColumn("p_value", keep_thai_latin(F.col("properties_value")))


def property_value_counts(
    day_events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count events per report date, company and ``p_value``, including empty values."""
    return (
        with_p_value(filter_has_company(day_events), settings)
        .groupBy("report_date", "company", "p_value")
        .agg(F.count("*").alias("total"))
    )


def company_event_counts(events: DataFrame) -> DataFrame:
    """Count events per company and module, with first and last use. Includes null companies."""
    return events.groupBy("company", "event_name").agg(
        F.count("*").alias("total"),
        F.min("event_time").alias("first_used"),
        F.max("event_time").alias("last_used"),
    )


def daily_module_use(events: DataFrame) -> DataFrame:
    """Count events per day, company and module. Includes null companies."""
    event_date = F.to_date("event_time").alias("event_date")
    return events.groupBy(event_date, "company", "event_name").agg(
        F.count("*").alias("total")
    )


def event_frequencies(events: DataFrame) -> DataFrame:
    """Compute each module's event count, distinct users and companies, and share of all events.

    Each user has one company, so rolling up from users to companies to modules gives both distinct
    counts without the row expansion of multiple distinct aggregates.
    """
    modules = materialize(
        aggregate_per_user(events, ["event_name"], [F.count("*").alias("total")])
        .groupBy("event_name", "company")
        .agg(F.sum("total").alias("total"), F.count("*").alias("users"))
        .groupBy("event_name")
        .agg(
            F.sum("total").alias("total"),
            F.sum("users").alias("users"),
            F.count("company").alias("companies"),
        )
    )
    return modules.withColumn(
        "share", F.col("total") / modules.agg(F.sum("total")).scalar()
    )


def top_values(
    events: DataFrame, top_n: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each module's ``top_n`` most frequent values, with shares and distinct value count."""
    value_counts = materialize(
        with_p_value(events, settings)
        .groupBy("event_name", "p_value")
        .agg(F.count("*").alias("total"))
    )
    module_totals = value_counts.groupBy("event_name").agg(
        F.sum("total").alias("events"), F.count("*").alias("distinct_values")
    )
    share = (F.col("total") / F.col("events")).alias("share")
    return (
        rank_within(value_counts, "event_name", "total", "p_value", top_n)
        .join(module_totals, "event_name")
        .select("event_name", "position", "p_value", "total", share, "distinct_values")
    )


def count_on_time_and_late_events(day_events: DataFrame) -> DataFrame:
    """Count ``on_time`` and ``late`` events per report date, company and module."""
    is_late = F.to_date("receivedat") > F.col("report_date")
    return (
        filter_has_company(day_events)
        .groupBy(*DAY_KEYS)
        .agg(F.count_if(~is_late).alias("on_time"), F.count_if(is_late).alias("late"))
    )


def restate_counts(stored_counts: DataFrame, late_counts: DataFrame) -> DataFrame:
    """Return the daily count rows changed by late-arriving events, ready to upsert.

    For each of its keys, ``late_counts`` must cover all events that arrived after publication. The
    new total is based on the published total rather than the stored one, so reruns are idempotent.
    """
    published = stored_counts.select(*DAY_KEYS, "published_total")
    joined = late_counts.join(published, list(DAY_KEYS), "left")
    return zero_fill_ints(joined, ["published_total"]).select(
        *DAY_KEYS,
        "published_total",
        (F.col("published_total") + F.col("late")).alias("total"),
        F.when(F.col("published_total") > 0, "updated")
        .otherwise("inserted")
        .alias("merge_action"),
    )
