"""The three weekly history tables as of the last committed run.

A weekly run appends only its own rows, as a new version. An initial run, rebuild or correction
writes a full snapshot. A history table is therefore its latest snapshot plus all later appends.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickledger.sources import files, schemas
from clickledger.sources.tables import read_state
from clickledger.sources.versions import (
    Version,
    VersionedFolder,
    read_across_versions,
    run_id_from_timestamp,
)

COMPANY_FOLDER = "weekly_company_report"
CHAMPION_FOLDER = "weekly_champion_report"
# Run ID for histories that no run has appended to yet.
_SEED_RUN_ID = "-"
_APPEND_MARKER = "_ADDITION"


class Period(NamedTuple):
    """Inclusive window of a weekly run. Both bounds are None if the log has no timestamps."""

    start: datetime | None
    end: datetime | None

    @classmethod
    def ending(cls, end: datetime | None, days: int | None) -> Period:
        """Return the window that looks back ``days`` from ``end``; ``days=None`` is unbounded."""
        if end is None:
            return cls(None, None)
        lookback = timedelta.max if days is None else timedelta(days)
        return cls(end - min(lookback, end - datetime.min), end)

    @classmethod
    def from_note(cls, bounds: list[str | None] | None) -> Period | None:
        return bounds and cls(
            *(bound and datetime.fromisoformat(bound) for bound in bounds)
        )

    def as_note(self) -> list[str | None]:
        return [bound and bound.isoformat() for bound in self]

    def follows(self, previous: Period | None) -> bool:
        """Return whether this window starts after ``previous`` ends, so they share no events."""
        if previous is None:
            return True
        return self.start is not None and (
            previous.end is None or self.start > previous.end
        )

    def __str__(self) -> str:
        return f"window from {self.start} to {self.end}"


def mark_as_append(version: Version) -> None:
    """Mark an uncommitted version as appending to the existing tables instead of replacing them."""
    files.create_marker(version.spark, f"{version.path}/{_APPEND_MARKER}")


@dataclass(frozen=True)
class HistoryStore:
    """Reads committed histories from ``destination``, falling back to seed tables in ``source``.

    Without a ``source`` the histories start empty.
    """

    spark: SparkSession
    source: str | None
    destination: str | None
    _seeds: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def users(self, last_run_only: bool = False) -> DataFrame:
        return self._read(
            COMPANY_FOLDER, "user_weeks", "user_week_history", last_run_only
        )

    def tiers(self, last_run_only: bool = False) -> DataFrame:
        return self._read(COMPANY_FOLDER, "reports", "tier_week_history", last_run_only)

    def champions(self, last_run_only: bool = False) -> DataFrame:
        return self._read(
            CHAMPION_FOLDER, "reports", "champion_week_history", last_run_only
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "user_week_history": self.users(),
            "tier_week_history": self.tiers(),
            "champion_week_history": self.champions(),
        }

    def versions(self, job: str) -> list[Version]:
        """Return a job's latest snapshot version and all later appends, newest first."""
        active_versions = []
        for version in self._committed(job):
            if version.has("reports"):
                active_versions.append(version)
                if not version.has(_APPEND_MARKER):
                    break
        return active_versions

    def last_window(self, job: str) -> Period | None:
        """Return the window of a job's last committed run."""
        return Period.from_note(
            self.destination and self._folder(job).latest_note("window")
        )

    def summary(self, table: str) -> Version | None:
        """Return the latest version containing ``table``, a summary of the user history.

        Returns None if the summary is missing or the history has changed since it was written.
        """
        for version in self._committed(COMPANY_FOLDER):
            if version.has(table):
                return version
            if version.has("reports"):
                break
        return None

    @contextmanager
    def recording(self, job: str, window: Period) -> Iterator[Version]:
        """Open a version for a run's rows, which are committed together with the run's window."""
        with self._folder(job).writing(run_id_from_timestamp(window.end)) as version:
            version.write_note("window", window.as_note())
            yield version

    def revising(self) -> AbstractContextManager[Version]:
        """Open a version for the roster or corrections, reusing the run ID and adding no week."""
        folder = self._folder(COMPANY_FOLDER)
        latest_version = folder.latest()
        return folder.writing(latest_version.run_id if latest_version else _SEED_RUN_ID)

    def _read(self, job: str, table: str, seed: str, last_run_only: bool) -> DataFrame:
        versions = self.versions(job)[: 1 if last_run_only else None]
        if versions or self.source is None:
            return read_across_versions(
                self.spark, versions, table, schemas.INPUT_SCHEMAS[seed]
            )
        if seed not in self._seeds:
            self._seeds[seed] = read_state(self.spark, self.source, seed)
        return self._seeds[seed]

    def _folder(self, job: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.destination}/{job}")

    def _committed(self, job: str) -> Iterator[Version]:
        return self._folder(job).committed() if self.destination else iter(())
