"""Trigger the weekly jobs daily, using a run ledger to prevent double counting.

This lets the jobs share the daily ingestion schedule. Each trigger reads the rows received by
the end of its day, and runs only if its window starts after the previous run's window ended.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from clickledger.functions.times import date_literal, time_literal
from clickledger.operators import periods
from clickledger.plans.job import Run, stack_tables
from clickledger.plans.weekly import ChampionJob, CompanyJob
from clickledger.session import run_concurrently
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources import files
from clickledger.sources.histories import HistoryStore, Period
from clickledger.sources.schemas import BIGINT, DATE, TEXT, TIME, schema_of
from clickledger.sources.scratch import get_checkpoint_folder
from clickledger.sources.tables import read_table, scan_events
from clickledger.sources.versions import VersionedFolder, read_across_versions

LEDGER = schema_of(
    trigger_date=DATE,
    status=TEXT,
    window_start=TIME,
    window_end=TIME,
    user_rows=BIGINT,
    tier_rows=BIGINT,
    champion_rows=BIGINT,
    events=BIGINT,
)
_ZERO_COUNTS = (0, 0, 0, 0)


class Trigger(NamedTuple):
    day: date
    status: str
    window: Period


def read_ledger(spark: SparkSession, destination: str) -> DataFrame:
    """Read all completed triggers with their windows and added row and event counts."""
    versions = VersionedFolder(spark, f"{destination}/weekly_ledger").committed()
    return read_across_versions(spark, versions, "entries", LEDGER)


def _pending_triggers(
    log: DataFrame, run: Run, until: date | None
) -> Iterator[Trigger]:
    """Yield triggers not yet in the ledger, collecting only one timestamp per day to the driver."""
    last_run = F.max(
        F.when(F.col("status") == "ran", F.struct("window_start", "window_end"))
    )
    ledger = read_ledger(run.spark, run.destination)
    last_date, end, last_window = ledger.agg(
        F.max("trigger_date"), F.max("window_end"), last_run
    ).first()
    last_window = last_window and Period(*last_window)
    # The tables are ahead of the ledger if a trigger was interrupted or a job was run manually.
    stored_windows = [
        run.histories.last_window(job.name) for job in (CompanyJob, ChampionJob)
    ]

    received_date = F.to_date("receivedat")
    arrivals = log.where(received_date <= date_literal(until or date.max)).groupBy(
        received_date
    )
    for trigger_date, max_event_time in sorted(
        arrivals.agg(F.max("originaltimestamp")).collect()
    ):
        end = max(filter(None, (end, max_event_time)), default=None)
        if last_date and trigger_date <= last_date:
            continue
        window = Period.ending(end, run.settings.window_days)
        if end is None:
            yield Trigger(trigger_date, "no_time", window)
        elif window.follows(last_window) and all(
            window == s or window.follows(s) for s in stored_windows
        ):
            last_window = window
            yield Trigger(trigger_date, "ran", window)
        else:
            yield Trigger(trigger_date, "overlap", window)


@contextmanager
def _rows_by_trigger(log: DataFrame, due: Sequence[Trigger]) -> Iterator[DataFrame]:
    """Yield input rows tagged with their ``trigger_date``, using one log scan for all triggers."""
    event_time = F.col("originaltimestamp")
    spark = log.sparkSession
    trigger_date = F.when(F.lit(False), date_literal(None))
    for day, _, window in due:
        trigger_date = trigger_date.when(
            event_time.between(*map(time_literal, window)), date_literal(day)
        )
    rows = (
        periods.filter_since(
            log, "originaltimestamp", time_literal(due[0].window.start if due else None)
        )
        .withColumn("trigger_date", trigger_date)
        .where(F.to_date("receivedat") <= F.col("trigger_date"))
        .select("userid", "originaltimestamp", "event", "trigger_date")
    )
    if len(due) < 2:
        yield rows
        return
    with files.temporary_folder(spark, get_checkpoint_folder(spark)) as folder:
        rows.write.partitionBy("trigger_date").parquet(f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _run_jobs(run: Run) -> Sequence[int]:
    """Run both weekly jobs unless already complete; return their added row and event counts."""
    run_concurrently(run.spark, [CompanyJob(run).execute, ChampionJob(run).execute])
    histories = run.histories
    table = F.col("table_name")
    readers = {
        "users": histories.users,
        "tiers": histories.tiers,
        "champions": histories.champions,
    }
    added = {
        name: read(last_run_only=True).select("all_events")
        for name, read in readers.items()
    }
    event_count = F.zeroifnull(F.sum(F.when(table == "users", F.col("all_events"))))
    return (
        stack_tables(added)
        .agg(*(F.count_if(table == name) for name in added), event_count)
        .first()
    )


def weekly_run_ledger(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
    until: date | None = None,
) -> DataFrame:
    """Trigger both weekly jobs for each unprocessed arrival date and return the full ledger.

    A trigger's status is "ran", "overlap" (skipped for overlapping an earlier window) or "no_time"
    (no event timestamps yet). Recorded triggers are final, so set ``until`` to the last day whose
    data has fully arrived. Histories continue from ``destination``, or start empty if it has none.
    The next call resumes an interrupted one, even if it stopped between the job and ledger commits.
    """
    run = Run(spark, source, destination, settings)
    log = scan_events(spark, source, "receivedat")
    # Read the routes table to validate it before writing anything.
    read_table(spark, source, "champion_routes")
    histories = HistoryStore(spark, None, run.destination)
    folder = VersionedFolder(spark, f"{run.destination}/weekly_ledger")

    triggers = list(_pending_triggers(log, run, until))
    entries = []
    due = [trigger for trigger in triggers if trigger.status == "ran"]
    with _rows_by_trigger(log, due) as rows:
        for day, status, window in triggers:
            added_counts = _ZERO_COUNTS
            if status == "ran":
                trigger_rows = rows.where(F.col("trigger_date") == date_literal(day))
                added_counts = _run_jobs(
                    run.of_window(trigger_rows, window.end, histories)
                )
            entries.append(
                dict(zip(LEDGER.names, (day, status, *window, *added_counts)))
            )
            if status == "ran" or day == triggers[-1].day:
                table = pa.Table.from_pylist(entries, to_arrow_schema(LEDGER))
                with folder.writing(str(day)) as version:
                    version.write(
                        "entries", spark.createDataFrame(table, LEDGER).coalesce(1)
                    )
                entries = []
    return read_ledger(spark, run.destination)
