"""Date and ``timestamp_ntz`` helpers that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

# ISO timestamp with up to microsecond precision. Group 1 excludes the optional UTC offset.
_TRACKER_TIME = (
    r"\A((?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def to_naive_timestamp(timestamp: Column) -> Column:
    """Cast to ``timestamp_ntz``, preserving wall-clock time. Invalid values become null."""
    return timestamp.try_cast("timestamp_ntz")


def parse_tracker_time(text: Column) -> Column:
    """Parse the tracker's ISO timestamp format, dropping the offset. Other values become null."""
    return to_naive_timestamp(F.regexp_extract(text, _TRACKER_TIME, 1))


def time_literal(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(value.isoformat() if value else None).cast("timestamp_ntz")


def date_literal(value: date | None) -> Column:
    """Return a date literal that keeps its type even when null."""
    return F.lit(value.isoformat() if value else None).cast("date")


def is_in_dates(date_col: Column, dates: Iterable[date]) -> Column:
    """Return whether ``date_col`` is in ``dates``.

    Plain ``isin`` fails on years before 1000, which a misconfigured clock can produce.
    """
    return date_col.isin([date_literal(day) for day in dates])


def seconds_interval(seconds: int | Column) -> Column:
    """Return an interval of the given number of seconds."""
    return F.expr("INTERVAL 1 SECOND") * seconds


def periods_between(start: Column, end: Column, period_seconds: int) -> Column:
    """Return the number of complete periods between ``start`` and a later ``end``."""
    return F.floor((end - start).cast("long") / period_seconds)


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return a fixed-width time bucket index, used to spread one key's rows across tasks."""
    return periods_between(time_literal(datetime.min), timestamp, bucket_seconds)


def format_date(timestamp: Column) -> Column:
    """Format a date or timestamp as YYYY-MM-DD."""
    return timestamp.cast("date").cast("string")


def trunc_to_week(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the start of its week (Monday)."""
    return F.trunc(timestamp.cast("date"), "week")


def trunc_to_month(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def week_label(week: Column) -> Column:
    """Format a week number as a dashboard label, e.g. 3 becomes 'week_3'."""
    return F.concat(F.lit("week_"), week.cast("string"))


def week_number(label: Column) -> Column:
    """Extract the first integer from a week label, or null if there is none."""
    return F.regexp_extract(label, r"\d+", 0).try_cast("int")
