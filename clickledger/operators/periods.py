"""Filter the event log to a reporting period.

"Now" is always the latest event time, never wall-clock time. Each bound is collected first and
then applied as a literal, which enables partition pruning on a log partitioned by day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.times import (
    DAY,
    WEEK,
    date_literal,
    seconds_interval,
    time_literal,
    time_bucket,
    periods_between,
)
from clickledger.operators.cleanse import cleanse_events
from clickledger.operators.skew import count_below, join_lookup
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.tables import DAY_PARTITION

RECENT_DAYS = 3


def latest_event_time(raw: DataFrame) -> datetime | None:
    """Return the latest raw event time. If partitioned by day, only the last day is scanned."""
    if DAY_PARTITION in raw.columns:
        raw = raw.filter(F.col(DAY_PARTITION) == last_day(raw, DAY_PARTITION))
    return raw.agg(F.max("originaltimestamp")).first()[0]


def last_day(df: DataFrame, column: str) -> Column:
    """Return the latest date in a date or timestamp column as a literal."""
    return date_literal(df.agg(F.max(column).cast("date")).first()[0])


def filter_since(df: DataFrame, column: str, start: Column) -> DataFrame:
    """Return the rows where ``column`` is at or after ``start``."""
    if DAY_PARTITION in df.columns:
        df = df.filter(F.col(DAY_PARTITION) >= start.cast("date"))
    return df.filter(F.col(column) >= start)


def before(raw: DataFrame, cutoff: Column) -> DataFrame:
    """Return the raw rows whose event time is strictly before ``cutoff``."""
    if DAY_PARTITION in raw.columns:
        raw = raw.filter(F.col(DAY_PARTITION) <= cutoff.cast("date"))
    return raw.filter(F.col("originaltimestamp") < cutoff.cast("timestamp_ntz"))


def window_start(end: Column, days: int | None) -> Column:
    """Return the inclusive start of a window of ``days``; None means unbounded."""
    return (
        time_literal(datetime.min)
        if days is None
        else end - seconds_interval(days * DAY)
    )


def trailing_window(
    raw: DataFrame, days: int | None, end: datetime | None = None
) -> DataFrame:
    """Return the raw rows within ``days`` of the latest event; pass its time as ``end`` if known.

    The window is applied before cleansing, so an anonymous or excluded row can set its bounds.
    """
    if days is None:
        return raw
    start = window_start(time_literal(end or latest_event_time(raw)), days)
    return filter_since(raw, "originaltimestamp", start)


def last_clean_day(raw: DataFrame, settings: Settings = DEFAULTS) -> Column:
    """Return the latest date with a clean event. An unpartitioned log is scanned once.

    If partitioned by day, older partitions are scanned only if recent ones have no clean events.
    """
    recent = [trailing_window(raw, RECENT_DAYS)] if DAY_PARTITION in raw.columns else []
    for df in (*recent, raw):
        day = (
            cleanse_events(df, settings)
            .agg(F.max("event_time").cast("date"))
            .first()[0]
        )
        if day:
            break
    return date_literal(day)


def latest_day(events: DataFrame, day: Column | None = None) -> DataFrame:
    """Return the clean events of the latest non-empty day; pass that ``day`` if it is known."""
    day = last_day(events, "event_time") if day is None else day
    return with_report_date(
        filter_since(events, "event_time", day.cast("timestamp_ntz"))
    )


def with_report_date(events: DataFrame) -> DataFrame:
    """Add ``report_date`` based on event time, even for late-arriving events."""
    return events.withColumn("report_date", F.to_date("event_time"))


def add_date_parts(events: DataFrame) -> DataFrame:
    """Add the day of the month, the month and the year of each event."""
    return events.withColumns(
        {
            "event_day": F.dayofmonth("event_time"),
            "event_month": F.month("event_time"),
            "event_year": F.year("event_time"),
        }
    )


def add_time_rank(events: DataFrame) -> DataFrame:
    """Add ``time_rank``: 1 plus the number of earlier events. Sorts within one-minute buckets."""
    timestamp_counts = events.groupBy("event_time").count()
    ranks = count_below(
        timestamp_counts, [], "event_time", time_bucket(F.col("event_time"), 60)
    )
    ranks = ranks.select("event_time", (F.col("below") + 1).alias("time_rank"))
    return join_lookup(events, ranks, ["event_time"])


def assign_weekly_runs(
    events: DataFrame, end: datetime | None, days: int | None
) -> DataFrame:
    """Add ``run_end``, the first weekly run at or after each event, and a ``covered`` flag.

    Runs are offset from ``end`` by whole weeks. Each looks back ``days``, so a six-day window
    leaves one day uncovered between consecutive runs.
    """
    if days is None or days * DAY > WEEK:
        raise ValueError("weekly runs overlap unless window_days is at most 7")
    end_time = time_literal(end)
    run_end = end_time - seconds_interval(
        periods_between(F.col("event_time"), end_time, WEEK) * WEEK
    )
    is_covered = F.col("event_time") >= window_start(F.col("run_end"), days)
    return events.withColumn("run_end", run_end).withColumn("covered", is_covered)
