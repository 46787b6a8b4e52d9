"""Incremental per-user jobs: activity by relative week and sessionization."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.measures import COUNTS, rollup_count_aggs, time_span_aggs
from clickledger.functions.times import seconds_interval
from clickledger.operators import sessions, weeks
from clickledger.operators.skew import join_lookup
from clickledger.session import run_concurrently
from clickledger.sources.partitioned import (
    PartitionedTable,
    week_partition_expr,
    week_of,
)
from clickledger.sources.schemas import COUNT_COLUMNS, DATE, INT, TEXT, TIME, schema_of
from clickledger.sources.scratch import materialize
from clickledger.sources.versions import Version
from clickledger.streaming.job import IncrementalJob

COMPANY_SPANS = schema_of(company=TEXT, first_time=TIME, last_time=TIME)
USER_DAYS = schema_of(company=TEXT, username=TEXT, day=DATE, **COUNT_COLUMNS)
USER_WEEKS = schema_of(company=TEXT, week=INT, username=TEXT, **COUNT_COLUMNS)
SESSIONS = schema_of(
    username=TEXT, session_start=TIME, session_end=TIME, **COUNT_COLUMNS
)


def _add_stored_counts(table: PartitionedTable, deltas: DataFrame) -> DataFrame:
    """Return the stored counts plus the deltas for each key in ``deltas``."""
    stored = table.read_matching(deltas, table.keys)
    return (
        stored.union(deltas.select(stored.columns))
        .groupBy(*table.keys)
        .agg(*rollup_count_aggs())
    )


class UserWeekActivity(IncrementalJob):
    """Incrementally maintain each user's three activity counts per relative week.

    A new event can change its company's first day or start a new week, which reassigns previously
    aggregated events. The job therefore also stores daily counts. When a company's calendar
    changes, the affected days are subtracted from their old weeks and added to their new ones.
    """

    name = "user_week_activity"

    @property
    def _weeks(self) -> PartitionedTable:
        keys = weeks.USER_WEEK_KEYS
        return self.table("user_weeks", keys, USER_WEEKS, self.by_hash("username"))

    @property
    def _days(self) -> PartitionedTable:
        keys = ("company", "username", "day")
        return self.table("user_days", keys, USER_DAYS, week_partition_expr("day"))

    @property
    def _spans(self) -> PartitionedTable:
        keys = ("company",)
        return self.table("spans", keys, COMPANY_SPANS, self.by_hash("company"))

    def update(self, batch: DataFrame, version: Version) -> None:
        batch_days = materialize(weeks.user_days(batch, self.settings))
        run_concurrently(
            self.spark,
            [
                lambda: self._days.merge(
                    version, _add_stored_counts(self._days, batch_days)
                ),
                lambda: self._update_weeks(batch_days, version),
            ],
        )

    def _update_weeks(self, batch_days: DataFrame, version: Version) -> None:
        old_spans = materialize(self._spans.read_matching(batch_days, ["company"]))
        spans = weeks.company_spans(
            old_spans.union(batch_days.select(COMPANY_SPANS.names))
        )
        self._spans.merge(version, spans)
        calendars = materialize(weeks.company_calendars(spans))

        week_changes = materialize(
            weeks.days_with_changed_week(weeks.company_calendars(old_spans), calendars)
        )
        join_keys = ["company", "day"]
        reassigned_days = join_lookup(
            self._days.read_matching(week_changes, join_keys), week_changes, join_keys
        )
        retractions = reassigned_days.select(
            "company", "old_week", "username", *(-F.col(c) for c in COUNTS)
        )
        deltas = materialize(
            weeks.apply_calendars(batch_days.select(USER_DAYS.names), calendars, "day")
            .select(USER_WEEKS.names)
            .union(reassigned_days.select(USER_WEEKS.names))
            .union(retractions)
            .groupBy(*weeks.USER_WEEK_KEYS)
            .agg(*rollup_count_aggs())
        )

        totals = materialize(_add_stored_counts(self._weeks, deltas))
        is_empty = F.col("all_events") == 0
        self._weeks.merge(
            version, totals.filter(~is_empty), outdated=totals.filter(is_empty)
        )

    def result(self) -> DataFrame:
        return self._weeks.read()


class UserSessions(IncrementalJob):
    """Incrementally maintain the sessions table. A late event may extend a session or merge two.

    Only stored sessions within the session gap of a user's new events are re-merged. Sessions are
    partitioned by end week, so partitions too old to be affected by the batch are pruned.
    """

    name = "user_sessions"

    @property
    def _sessions(self) -> PartitionedTable:
        keys = ("username", "session_end")
        return self.table(
            "sessions", keys, SESSIONS, week_partition_expr("session_end")
        )

    def update(self, batch: DataFrame, version: Version) -> None:
        batch_sessions = materialize(sessions.partial_sessions(batch, self.settings))
        user_spans = batch_sessions.groupBy("username").agg(
            *time_span_aggs("session_start", "session_end")
        )
        gap = seconds_interval(self.settings.session_gap_seconds)
        min_week = week_of(
            batch_sessions.agg(F.min("session_start") - gap).first()[0] or datetime.max
        )
        affected_sessions = materialize(
            self._sessions.read_matching(
                user_spans, ["username"], lambda week: week >= min_week
            )
            .join(user_spans, "username")
            .filter(F.col("session_end") + gap >= F.col("first_time"))
            .filter(F.col("session_start") - gap <= F.col("last_time"))
            .select(SESSIONS.names)
        )
        merged = sessions.merge_partial_sessions(
            batch_sessions.union(affected_sessions), self.settings
        )
        self._sessions.merge(version, merged, outdated=affected_sessions)

    def result(self) -> DataFrame:
        return self._sessions.read()
