"""Run context, base class and helpers shared by the three report jobs."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from copy import copy
from datetime import datetime
from functools import cached_property
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import periods
from clickledger.operators.cleanse import cleanse_events
from clickledger.operators.frames import union_reports
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.committed import effective_settings
from clickledger.sources.histories import HistoryStore, Period
from clickledger.sources.scratch import resolve_output_folder
from clickledger.sources.tables import scan_events
from clickledger.sources.versions import VersionedFolder, run_id_from_timestamp

logger = logging.getLogger(__name__)


def read_events(
    spark: SparkSession, source: str, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Read the full log and return its cleansed events."""
    return cleanse_events(scan_events(spark, source, *extra_columns), settings)


class Run:
    """Run context holding a log snapshot, destination and settings. Jobs can share a run.

    The log is read from ``log_source`` if given, otherwise from ``source``. Accounts that a
    rollout has excluded from the destination are excluded in addition to those in ``settings``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        destination: str | None,
        settings: Settings = DEFAULTS,
        log_source: str | None = None,
    ) -> None:
        self.spark = spark
        self.source = source
        self.destination = resolve_output_folder(spark, destination)
        self.settings = effective_settings(spark, destination, settings)
        self.histories = HistoryStore(spark, source, self.destination)
        self.log_source = log_source or source
        self.log = scan_events(spark, self.log_source)
        self.until: Column | None = None

    @cached_property
    def end(self) -> datetime | None:
        """The latest event timestamp in the log, which marks the end of the weekly window."""
        return periods.latest_event_time(self.log)

    @property
    def window(self) -> Period:
        return Period.ending(self.end, self.settings.window_days)

    @property
    def id(self) -> str:
        return run_id_from_timestamp(self.end)

    def before(self, cutoff: Column) -> Run:
        """Return a copy of this run restricted to events before ``cutoff``."""
        run = copy(self)
        vars(run).pop("end", None)
        run.log, run.until = periods.before(self.log, cutoff), cutoff
        return run

    def of_window(
        self, window_df: DataFrame, end: datetime, histories: HistoryStore
    ) -> Run:
        """Return a weekly run over ``window_df`` that ends at ``end`` and adds to ``histories``."""
        run = copy(self)
        run.log, run.end, run.histories = window_df, end, histories
        return run


class ReportJob(ABC):
    """Base class for report jobs that can be safely restarted after stopping at any point.

    The constructor validates the inputs without writing anything.
    """

    name: str

    def __init__(self, run: Run) -> None:
        self.run = run
        self._folder = self.folder(run.spark, run.destination)

    @classmethod
    def folder(cls, spark: SparkSession, destination: str) -> VersionedFolder:
        """Return the folder that holds one version per completed run of this job."""
        return VersionedFolder(spark, f"{destination}/{cls.name}")

    def is_done(self) -> bool:
        """Return whether this run has already completed."""
        return self._folder.has_run(self.run.id)

    @abstractmethod
    def steps(self) -> Iterator[str]:
        """Run the job step by step, yielding the names of the outputs each step wrote."""

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return the names of the tables the job always produces, even when they are empty."""

    @abstractmethod
    def stored_rows(self) -> DataFrame:
        """Return all output rows, with at least ``table_name``, ``company`` and ``events``."""

    def execute(self, stop_after: int | None = None) -> None:
        """Run to completion, or stop after ``stop_after`` steps to simulate a crash."""
        for step_output in islice(self.steps(), stop_after):
            logger.info("%s wrote %s", self.name, step_output)


def stack_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables that share a schema, tagging each row with its ``table_name``."""
    return union_reports(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
