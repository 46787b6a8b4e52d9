"""Streaming jobs for the daily report's tables: counts per day and module, and unused modules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.catalog import find_unused_events
from clickledger.operators.cleanse import filter_has_company
from clickledger.operators.counts import DAY_KEYS
from clickledger.operators.periods import with_report_date
from clickledger.operators.skew import join_lookup
from clickledger.session import run_concurrently
from clickledger.sources.committed import current_catalog
from clickledger.sources.partitioned import PartitionedTable, week_partition_expr
from clickledger.sources.schemas import BIGINT, BOOLEAN, DATE, TEXT, TIME, schema_of
from clickledger.sources.scratch import materialize
from clickledger.sources.versions import Version
from clickledger.streaming.job import IncrementalJob

DAILY_COUNTS = schema_of(
    report_date=DATE, company=TEXT, event_name=TEXT, total=BIGINT, last_event_time=TIME
)
CATALOG = schema_of(event_name=TEXT, is_new=BOOLEAN)
COMPANIES = schema_of(company=TEXT)
UNUSED = schema_of(company=TEXT, non_click_event=TEXT)


class DailyEventCounts(IncrementalJob):
    """Maintains event counts per day, company and module, including arbitrarily late events.

    The table is the only state: each batch is aggregated and merged into its week partitions.
    """

    name = "daily_event_counts"

    @property
    def _counts(self) -> PartitionedTable:
        return self.table(
            "counts", DAY_KEYS, DAILY_COUNTS, week_partition_expr("report_date")
        )

    def update(self, batch: DataFrame, version: Version) -> None:
        def sum_counts(df: DataFrame) -> DataFrame:
            last_event_time = F.max("last_event_time").alias("last_event_time")
            return df.groupBy(*DAY_KEYS).agg(
                F.sum("total").alias("total"), last_event_time
            )

        events = with_report_date(filter_has_company(batch)).select(
            *DAY_KEYS, F.lit(1), "event_time"
        )
        batch_counts = materialize(sum_counts(events.toDF(*DAILY_COUNTS.names)))
        self._counts.replace(
            version,
            sum_counts(self._counts.read_around(batch_counts).union(batch_counts)),
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class UnusedModules(IncrementalJob):
    """Maintains the catalog and each company's unused modules without rescanning the log.

    No usage history is needed, since new event names and new companies have no events before the
    current batch. Companies outside the batch are read only when a new event name appears.
    """

    name = "unused_modules"

    @property
    def _unused(self) -> PartitionedTable:
        keys = tuple(UNUSED.names)
        return self.table("unused", keys, UNUSED, self.by_hash("company"))

    @property
    def _companies(self) -> PartitionedTable:
        keys = tuple(COMPANIES.names)
        return self.table("companies", keys, COMPANIES, self.by_hash("company"))

    def catalog(self) -> DataFrame:
        """Return all known event names; ``is_new`` flags those missing from the initial catalog."""
        latest = self.folder.latest()
        if latest:
            return latest.read("catalog", CATALOG)
        initial_catalog = current_catalog(self.spark, self.source, self.destination)
        return initial_catalog.withColumn("is_new", F.lit(False))

    def update(self, batch: DataFrame, version: Version) -> None:
        usage = materialize(batch.select("company", "event_name").distinct())
        known_names = materialize(self.catalog())
        new_names = materialize(
            usage.select("event_name")
            .distinct()
            .join(known_names, "event_name", "left_anti")
        )
        usage = usage.dropna(subset="company")
        known_companies = materialize(self._companies.read_matching(usage, ["company"]))
        new_company_usage, known_company_usage = (
            usage.join(known_companies, "company", how)
            for how in ("left_anti", "left_semi")
        )

        def update_unused() -> None:
            new_unused = find_unused_events(new_company_usage, known_names)
            if not new_names.isEmpty():
                all_company_usage = usage.unionByName(
                    self._companies.read(), allowMissingColumns=True
                )
                new_unused = new_unused.union(
                    find_unused_events(all_company_usage, new_names)
                )
            self._unused.merge(
                version, new_unused, outdated=known_company_usage.toDF(*UNUSED.names)
            )

        all_names = known_names.union(new_names.withColumn("is_new", F.lit(True)))
        run_concurrently(
            self.spark,
            [
                update_unused,
                lambda: version.write("catalog", all_names),
                lambda: self._companies.merge(
                    version, new_company_usage.select("company").distinct()
                ),
            ],
        )

    def result(self) -> DataFrame:
        catalog = self.catalog().withColumnRenamed("event_name", "non_click_event")
        enriched = join_lookup(self._unused.read(), catalog, ["non_click_event"])
        return enriched.select(*UNUSED.names, "is_new")
