"""Shared report metrics: event counts, company size tiers and quartile scores."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions.text import matches
from clickledger.settings import DEFAULTS, Settings

COUNTS = ("amount_of_signin", "amount_of_submitted", "all_events")
SIZES = ("number_of_user", "group_size")
QUARTILES = (0.25, 0.5, 0.75)


def event_count_aggs(settings: Settings = DEFAULTS) -> list[Column]:
    """Return aggregations that count sign-ins, confirmations and all events.

    An event can count as both a sign-in and a confirmation.
    """
    event_name = F.col("event_name")
    return [
        F.count_if(matches(event_name, settings.signin_keyword)).alias(
            "amount_of_signin"
        ),
        F.count_if(matches(event_name, settings.confirm_keyword)).alias(
            "amount_of_submitted"
        ),
        F.count("*").alias("all_events"),
    ]


def rollup_count_aggs() -> list[Column]:
    """Return aggregations that roll the event counts up to a coarser grain."""
    return [F.sum(name).alias(name) for name in COUNTS]


def time_span_aggs(
    start_col: str = "event_time", end_col: str = "event_time"
) -> list[Column]:
    """Return ``first_time`` and ``last_time`` aggregations over events or finer-grained spans."""
    return [F.min(start_col).alias("first_time"), F.max(end_col).alias("last_time")]


def unpivot_counts() -> Column:
    """Return a generator expression that unpivots the event counts into (metric, value) rows."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(n).alias("metric"), F.col(n).alias("value"))
                for n in COUNTS
            )
        )
    )


def _bucketize(value: Column, upper_bounds: Iterable[int | Column]) -> Column:
    """Return the 1-based bucket for ascending, inclusive upper bounds. Nulls propagate."""
    return sum(((value > bound).cast("int") for bound in upper_bounds), F.lit(1))


def size_tier(users: Column, bounds: Iterable[int] = DEFAULTS.tier_bounds) -> Column:
    """Return a company's tier: by default 1 for up to 2 users, 2 up to 6, 3 up to 12, else 4."""
    return _bucketize(users, bounds)


def quartile_score(value: Column, quartiles: Column) -> Column:
    """Score a value from 1 to 4 against an array of three quartiles. Ties get the lower score."""
    return _bucketize(value, (quartiles[i] for i in range(len(QUARTILES))))


def tier_report_name(group_size: Column) -> Column:
    """Return the report table name for a size tier."""
    return F.concat(F.lit("g"), group_size.cast("string"))
