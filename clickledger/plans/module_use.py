"""Incremental event counts per day, company and module, so the daily job avoids a full log scan.

The catalog and the list of unused modules depend on the full event history. For a log partitioned
by day, each partition is aggregated once and recomputed only when its files or the cleansing rules
change. Daily counts are retained after the raw rows expire.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators.cleanse import cleanse_events
from clickledger.operators.counts import daily_module_use
from clickledger.plans.job import Run
from clickledger.settings import Settings
from clickledger.sources.partitioned import PartitionedTable
from clickledger.sources.schemas import BIGINT, DATE, TEXT, schema_of
from clickledger.sources.scratch import materialize
from clickledger.sources.tables import (
    DAY_PARTITION,
    day_stamps,
    get_retention_cutoff,
    scan_events,
)
from clickledger.sources.versions import VersionedFolder

DAILY_USE = schema_of(event_date=DATE, company=TEXT, event_name=TEXT, total=BIGINT)
_KEYS = ("event_date", "company", "event_name")


def _rules_digest(settings: Settings) -> str:
    rules = [
        [*settings.excluded_patterns],
        [*settings.excluded_users],
        settings.page_load_event,
    ]
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class ModuleUse:
    """A destination's ``module_use`` table, partitioned by day."""

    spark: SparkSession
    destination: str

    @property
    def _table(self) -> PartitionedTable:
        folder = VersionedFolder(self.spark, f"{self.destination}/module_use")
        return PartitionedTable(
            folder, "counts", _KEYS, DAILY_USE, "event_date", gathered=False
        )

    def read(self, partition_filter: Callable[[str], bool] = bool) -> DataFrame:
        """Read the committed counts for days whose ISO date satisfies ``partition_filter``."""
        return self._table.read(partition_filter)

    def refresh(self, source: str, settings: Settings) -> list[str]:
        """Recompute counts for changed log partitions and return all of the log's partition dates.

        New counts overwrite their day's partition and are committed with the fingerprints of their
        source files, so an interruption or rerun cannot lose or duplicate counts.
        """
        folder = self._table.folder
        digest = _rules_digest(settings)
        fingerprints = {
            day: f"{fp}/{digest}" for day, fp in day_stamps(self.spark, source).items()
        }
        committed = folder.latest_note("stamps") or {}
        if changed_days := {
            day for day, fp in fingerprints.items() if fp != committed.get(day)
        }:
            is_changed = F.col(DAY_PARTITION).cast("string").isin(changed_days)
            events = cleanse_events(
                scan_events(self.spark, source).filter(is_changed), settings
            )
            with folder.writing("counted") as version:
                self._table.replace(version, daily_module_use(events), changed_days)
                version.write_note("stamps", committed | fingerprints)
        return sorted(fingerprints)


def used_modules(run: Run) -> DataFrame:
    """Return the ``last_used`` date per company and module, including expired events.

    An unpartitioned log does not support change detection, so it is scanned in full.
    """
    module_use = ModuleUse(run.spark, run.destination)
    raw = run.log
    days = (
        module_use.refresh(run.log_source, run.settings)
        if DAY_PARTITION in raw.columns
        else []
    )
    first_day = (
        days[0]
        if days
        else str(get_retention_cutoff(run.spark, run.destination) or date.min)
    )
    counts = module_use.read(lambda day: day < first_day or day in days)
    if run.until is not None:
        # A run with a fixed end time covers only part of its last day, so read that day's raw rows.
        is_full_day = F.col(DAY_PARTITION) < run.until.cast("date")
        counts = counts.filter(is_full_day)
        raw = raw.filter(~is_full_day) if days else raw
    elif days:
        raw = raw.limit(0)
    events = cleanse_events(raw, run.settings).withColumn(
        "event_date", F.to_date("event_time")
    )
    return materialize(
        counts.select(*_KEYS)
        .union(events.select(*_KEYS))
        .groupBy("company", "event_name")
        .agg(F.max("event_date").alias("last_used"))
    )
