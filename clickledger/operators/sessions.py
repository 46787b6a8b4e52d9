"""Sessionization and event ordering within sessions.

A shared account can heavily skew the log, so no window function here runs over all of a user's
events. Events are first grouped by user and time slot. Only one or two rows per slot are then
shuffled to a single task, so its input is bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickledger.functions.measures import (
    COUNTS,
    rollup_count_aggs,
    event_count_aggs,
    time_span_aggs,
)
from clickledger.functions.times import seconds_interval, time_bucket
from clickledger.operators.cleanse import describe_users
from clickledger.settings import DEFAULTS, Settings

SESSION_COLUMNS = ("username", "session_start", "session_end", *COUNTS)
# Maximum time range of one account's events that a single task has to sort.
ORDERING_SLOT_SECONDS = 600


def slot_spans(
    events: DataFrame, key: str, gap_seconds: int, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate events per key and slot. Slots last ``gap_seconds``, so none spans two sessions."""
    slot = time_bucket(F.col("event_time"), gap_seconds).alias("slot")
    return events.groupBy(key, slot).agg(*time_span_aggs(), *aggregates).drop("slot")


def merge_spans(
    spans: DataFrame, key: str, gap_seconds: int, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart."""
    key_window = Window.partitionBy(key).orderBy("first_time")
    previous_end = F.max("last_time").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_break",
            F.col("first_time") > previous_end + seconds_interval(gap_seconds),
        )
        .withColumn("breaks", F.count_if("after_break").over(key_window))
        .groupBy(key, "breaks")
        .agg(*time_span_aggs("first_time", "last_time"), *aggregates)
        .drop("breaks")
    )


def partial_sessions(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate events into partial sessions, split at time slot boundaries."""
    spans = slot_spans(
        events, "username", settings.session_gap_seconds, event_count_aggs(settings)
    )
    return spans.toDF(*SESSION_COLUMNS)


def merge_partial_sessions(
    partials: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge possibly overlapping partial sessions into complete sessions with their ``COUNTS``."""
    spans = partials.toDF("username", "first_time", "last_time", *COUNTS)
    merged = merge_spans(
        spans, "username", settings.session_gap_seconds, rollup_count_aggs()
    )
    return merged.toDF(*SESSION_COLUMNS)


def session_baskets(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per session with its distinct ``modules``, excluding page loads."""
    gap_seconds = settings.session_gap_seconds
    name = F.col("event_name")
    slot_modules = F.collect_set(F.when(name != settings.page_load_event, name)).alias(
        "modules"
    )
    session_modules = F.array_distinct(F.flatten(F.collect_list("modules"))).alias(
        "modules"
    )
    spans = slot_spans(events, "username", gap_seconds, [slot_modules])
    return merge_spans(spans, "username", gap_seconds, [session_modules]).select(
        "modules"
    )


def session_steps(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Pair each event with the next in its session; ``to_event`` is null for the last one."""

    def next_event_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "next_name": F.lead("event_name").over(window),
            "next_time": F.lead("event_time").over(window),
        }

    sort_keys = ("event_time", "messageid", "event_name")
    slot_window = Window.partitionBy("username", "slot").orderBy(*sort_keys)
    is_first_in_slot = F.lag("event_time").over(slot_window).isNull()
    ordered = (
        events.withColumn(
            "slot", time_bucket(F.col("event_time"), ORDERING_SLOT_SECONDS)
        )
        .withColumns(
            {**next_event_columns(slot_window), "opens_slot": is_first_in_slot}
        )
        .withColumn("closes_slot", F.col("next_time").isNull())
    )

    # Link the last event of each slot to the first event of the user's next slot.
    user_window = Window.partitionBy("username").orderBy("slot", "closes_slot")
    slot_end_events = (
        ordered.filter(F.col("opens_slot") | F.col("closes_slot"))
        .withColumns(next_event_columns(user_window))
        .filter("closes_slot")
    )
    is_same_session = F.col("next_time") <= F.col("event_time") + seconds_interval(
        settings.session_gap_seconds
    )
    return (
        ordered.filter(~F.col("closes_slot"))
        .unionByName(slot_end_events)
        .select(
            "username",
            F.col("event_name").alias("from_event"),
            F.when(is_same_session, F.col("next_name")).alias("to_event"),
        )
    )


def transition_counts(
    events: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Count transitions between events; ``by`` may include company or label."""
    transitions = describe_users(session_steps(events, settings), settings)
    return transitions.groupBy(*by, "from_event", "to_event").agg(
        F.count("*").alias("transitions")
    )


def transition_probabilities(
    events: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``transition_counts`` with a ``probability`` normalized per source module."""
    total_outgoing = F.sum("transitions").over(Window.partitionBy(*by, "from_event"))
    counts = transition_counts(events, settings, by)
    return counts.withColumn("probability", F.col("transitions") / total_outgoing)
