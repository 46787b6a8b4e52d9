"""Incremental state for weekly runs: known users, last stored weeks, and any later tier rows.

These tables are committed in the same versions as the histories, which keeps them consistent.
They scale with the number of users rather than weeks and avoid a full history scan on each run.
If missing, such as before the first run or after a rebuild, they are recomputed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from clickledger.operators import history, sizing
from clickledger.sources.histories import COMPANY_FOLDER, HistoryStore, Period
from clickledger.sources.schemas import LAST_WEEKS, ROSTER, TIER_WEEKS
from clickledger.sources.versions import Version


@dataclass(frozen=True)
class Roster:
    """All known users per company, with their event counts and changes from the latest window."""

    histories: HistoryStore

    def read(self) -> DataFrame:
        if version := self.histories.summary("roster"):
            return version.read("roster", ROSTER)
        return sizing.build_roster(self.histories.users()).select(ROSTER.names)

    def last_window(self) -> Period | None:
        """Return the latest window merged into the roster, which may be ahead of the history."""
        if version := self.histories.summary("roster"):
            return Period.from_note(version.read_note("roster_window"))
        return self.histories.last_window(COMPANY_FOLDER)

    def write(
        self, version: Version, df: DataFrame, window: Period | None
    ) -> DataFrame:
        version.write_note("roster_window", window and window.as_note())
        return version.write("roster", df.select(ROSTER.names))

    def store(self) -> None:
        """Build the roster from the user history and commit it, unless one already exists."""
        if self.histories.summary("roster") is None:
            with self.histories.revising() as version:
                self.write(version, self.read(), self.last_window())

    def add_window(
        self, version: Version, activity: DataFrame, window: Period
    ) -> DataFrame:
        """Upsert a window's users into the roster and return it as read back from storage.

        If the window overlaps the previous one, only new users are inserted.
        """
        existing = self.read()
        last_window = self.last_window()
        if window.follows(last_window):
            return self.write(version, sizing.upsert_roster(existing, activity), window)
        new_users = activity.join(existing, list(sizing.ROSTER_KEYS), "left_anti")
        inserted = sizing.upsert_roster(existing.limit(0), new_users)
        return self.write(version, existing.unionByName(inserted), last_window)

    def last_weeks(self) -> DataFrame:
        """Return each company's latest ``stored_week`` in the user history."""
        if version := self.histories.summary("last_weeks"):
            return version.read("last_weeks", LAST_WEEKS)
        return history.last_weeks(self.histories.users())

    def write_last_weeks(
        self, version: Version, previous: DataFrame, new_rows: DataFrame
    ) -> None:
        """Write each company's latest week across the ``previous`` state and the new user rows."""
        weeks = new_rows.select("company", "week").union(
            previous.select(LAST_WEEKS.names)
        )
        version.write("last_weeks", history.last_weeks(weeks))

    def write_tiers_ahead(self, version: Version) -> DataFrame:
        """Write and return the stored tier rows that this run or a later one could duplicate.

        The candidates are the previous run's tier rows and its ``tiers_ahead`` table.
        """
        if previous_version := self.histories.summary("tiers_ahead"):
            rows = previous_version.read("tiers_ahead", TIER_WEEKS)
            rows = rows.unionByName(self.histories.tiers(last_run_only=True))
        else:
            rows = self.histories.tiers()
        return version.write(
            "tiers_ahead", history.rows_after_stored_week(rows, self.last_weeks())
        )
