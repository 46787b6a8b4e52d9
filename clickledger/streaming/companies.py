"""Streaming jobs for company sizes and inactivity alerts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.functions.measures import size_tier
from clickledger.functions.times import HOUR, time_literal
from clickledger.operators import sessions, sizing
from clickledger.operators.cleanse import filter_has_company
from clickledger.operators.frames import zero_fill_ints
from clickledger.plans.roster import Roster
from clickledger.session import run_concurrently
from clickledger.sources.histories import HistoryStore
from clickledger.sources.partitioned import (
    PartitionedTable,
    week_partition_expr,
    week_of,
)
from clickledger.sources.schemas import BIGINT, BOOLEAN, INT, TEXT, TIME, schema_of
from clickledger.sources.scratch import materialize
from clickledger.sources.tables import read_state
from clickledger.sources.versions import Version
from clickledger.streaming.job import IncrementalJob

ROSTER = schema_of(company=TEXT, username=TEXT)
SIZES = schema_of(
    company=TEXT,
    stored_users=BIGINT,
    number_of_user=BIGINT,
    group_size=INT,
    moved_up=BOOLEAN,
)
ACTIVE_PERIODS = schema_of(company=TEXT, first_time=TIME, last_time=TIME)
LAST_SEEN = schema_of(company=TEXT, last_time=TIME)
ALERTS = schema_of(company=TEXT, silent_from=TIME, resumed_at=TIME, report=TEXT)


class CompanySizes(IncrementalJob):
    """Maintains each company's exact user count and size tier, seeded from the stored roster."""

    name = "company_sizes"

    @property
    def _roster(self) -> PartitionedTable:
        keys = sizing.ROSTER_KEYS
        return self.table("roster", keys, ROSTER, self.by_hash("username"))

    @property
    def _sizes(self) -> PartitionedTable:
        return self.table("sizes", ("company",), SIZES, self.by_hash("company"))

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if self.folder.latest() is None:
            roster = Roster(HistoryStore(self.spark, self.source, self.destination))
            users = roster.read().select(ROSTER.names)
            sizes = sizing.company_user_counts(users, self.settings)
            sizes = sizes.withColumn("stored_users", F.col("number_of_user"))
            with self.folder.writing("history") as version:
                self._roster.merge(version, users)
                self._sizes.merge(version, self._tiered(sizes))
        return super().start(stream, trigger_interval)

    def update(self, batch: DataFrame, version: Version) -> None:
        active_users = materialize(sizing.user_event_counts(batch).select(ROSTER.names))
        existing_users = self._roster.read_matching(active_users, ROSTER.names)
        new_users = materialize(
            active_users.join(existing_users, ROSTER.names, "left_anti")
        )
        updated_sizes = (
            new_users.groupBy("company")
            .count()
            .join(self._sizes.read_matching(new_users, ["company"]), "company", "left")
            .transform(zero_fill_ints, ["stored_users", "number_of_user"])
            .withColumn("number_of_user", F.col("number_of_user") + F.col("count"))
        )
        self._roster.merge(version, new_users)
        self._sizes.merge(version, self._tiered(updated_sizes))

    def result(self) -> DataFrame:
        return self._sizes.read()

    def _tiered(self, sizes: DataFrame) -> DataFrame:
        stored_users = F.col("stored_users")
        tier_increased = size_tier(stored_users, self.settings.tier_bounds) < F.col(
            "group_size"
        )
        tiered = sizing.with_tier(sizes, self.settings)
        return tiered.withColumn("moved_up", (stored_users > 0) & tier_increased)


class IdleCompanies(IncrementalJob):
    """Maintains an alert for each long gap in a company's activity, open until activity resumes.

    The state holds each company's active periods, a few rows per company, and alerts are the gaps
    between them. A late event extends or merges periods, which can shorten, split or retract an
    alert. The job uses event time only, never processing time.

    A batch rewrites the changed alerts of the companies it contains. Other companies can only
    become idle, and are looked up by their last-seen week partition.
    """

    name = "idle_companies"

    @property
    def _spells(self) -> PartitionedTable:
        keys = ("company", "first_time")
        return self.table("spells", keys, ACTIVE_PERIODS, self.by_hash("company"))

    @property
    def _last_seen(self) -> PartitionedTable:
        keys = tuple(LAST_SEEN.names)
        return self.table(
            "last_seen", keys, LAST_SEEN, week_partition_expr("last_time")
        )

    @property
    def _alerts(self) -> PartitionedTable:
        keys = ("company", "silent_from")
        return self.table("alerts", keys, ALERTS, self.by_hash("company"))

    def update(self, batch: DataFrame, version: Version) -> None:
        max_gap = self.settings.idle_hours * HOUR
        batch_periods = materialize(
            sessions.slot_spans(filter_has_company(batch), "company", max_gap)
        )
        stored_periods = materialize(
            self._spells.read_matching(batch_periods, ["company"])
        )
        resumed_at = F.lead("first_time").over(
            Window.partitionBy("company").orderBy("first_time")
        )
        periods = sessions.merge_spans(
            stored_periods.union(batch_periods), "company", max_gap
        )
        periods = materialize(periods.withColumn("resumed_at", resumed_at))

        last_seen = periods.filter(F.col("resumed_at").isNull())
        prev_last_seen = stored_periods.groupBy("company").agg(
            F.max("last_time").alias("last_time")
        )
        run_concurrently(
            self.spark,
            [
                lambda: self._spells.merge(version, periods, outdated=stored_periods),
                lambda: self._last_seen.merge(
                    version, last_seen, outdated=prev_last_seen
                ),
                lambda: self._update_alerts(periods, version),
            ],
        )

    def _update_alerts(self, periods: DataFrame, version: Version) -> None:
        """Update alerts for gaps that began before the idle cutoff, which never decreases."""
        latest = self.folder.latest()
        max_event_time = periods.agg(F.max("last_time")).first()[0]
        prev_cutoff = (
            datetime.fromisoformat(latest.read_note("deadline"))
            if latest
            else datetime.min
        )
        idle_threshold = timedelta(hours=self.settings.idle_hours)
        cutoff = (
            max(prev_cutoff + idle_threshold, max_event_time or prev_cutoff)
            - idle_threshold
        )
        version.write_note("deadline", str(cutoff))

        last_time = F.col("last_time")
        idle_candidates = (
            self._last_seen.read(
                lambda week: week_of(prev_cutoff) <= week <= week_of(cutoff)
            )
            .filter(last_time >= time_literal(prev_cutoff))
            .join(periods, "company", "left_anti")
        )
        alerts = materialize(
            periods.unionByName(idle_candidates, allowMissingColumns=True)
            .filter(last_time < time_literal(cutoff))
            .select("company", last_time.alias("silent_from"), "resumed_at")
            .join(
                read_state(self.spark, self.source, "champion_routes"),
                "company",
                "left",
            )
        )
        stored = self._alerts.read_matching(periods, ["company"])
        self._alerts.merge(
            version, alerts.subtract(stored), outdated=stored.subtract(alerts)
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
