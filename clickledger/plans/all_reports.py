"""Entry points that build all fourteen report tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.times import is_in_dates, time_literal
from clickledger.operators.cleanse import cleanse_events
from clickledger.operators.frames import union_reports
from clickledger.plans.daily import DailyJob, publish_days
from clickledger.plans.ingest import split_landing_lines
from clickledger.plans.job import ReportJob, Run
from clickledger.plans.weekly import ChampionJob, CompanyJob
from clickledger.session import run_concurrently
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources import schemas
from clickledger.sources.committed import effective_settings
from clickledger.sources.scratch import resolve_output_folder
from clickledger.sources.stored_log import StoredLog
from clickledger.sources.tables import read_table
from clickledger.sources.versions import VersionedFolder, write_replace

logger = logging.getLogger(__name__)

JOBS = {job.name: job for job in (DailyJob, CompanyJob, ChampionJob)}


def all_reports_run(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
    jobs: Sequence[str] = tuple(JOBS),
    until: datetime | None = None,
) -> DataFrame:
    """Run the daily and both weekly jobs, and return a manifest of the tables they wrote.

    All inputs are validated before the first write. A retry after a failure skips completed jobs.
    The manifest is written last and serves as the success marker. Once it exists, the next call
    always reruns the daily job, but runs a weekly job only for a new, non-overlapping window.

    Rows at or after ``until`` are ignored. This pins the input while the log keeps growing, and
    prevents client clock skew from moving the window into the future.
    """
    _validate_job_names(jobs)
    run = _apply_cutoff(Run(spark, source, destination, settings), until)
    manifest = VersionedFolder(spark, f"{run.destination}/manifest").latest()
    attempt = f"{run.id}.{manifest.number if manifest else 0}"
    job_factories = JOBS | {DailyJob.name: partial(DailyJob, attempt=attempt)}
    validated_jobs = [job_factories[name](run) for name in dict.fromkeys(jobs)]
    pending_jobs = [job for job in validated_jobs if not job.is_done()]
    logger.info(
        "run %s has these jobs to do: %s", run.id, [job.name for job in pending_jobs]
    )
    run_concurrently(spark, (job.execute for job in pending_jobs))
    return write_replace(
        _build_manifest(validated_jobs), run.destination, "manifest", run.id
    )


def landing_to_reports(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
    jobs: Sequence[str] = tuple(JOBS),
    until: datetime | None = None,
) -> DataFrame:
    """Merge the landing lines into the stored log and refresh all fourteen tables.

    The first run seeds the log from ``source`` and backfills every day. Later runs rewrite only
    days with new cleansed events, however old, and flag them as ``rewritten``. These days are
    recorded as pending before the merge and cleared after the last write, so the next run picks
    them up if this one fails or ``jobs`` omits the daily job. It is safe to run on every landing
    batch, since the weekly jobs add a week only when their window has moved past the stored one.
    The weekly jobs and the catalog tables ignore rows at or after ``until``.

    Returns row, company and event counts per table and report date.
    """
    _validate_job_names(jobs)
    settings = effective_settings(spark, destination, settings)
    destination = resolve_output_folder(spark, destination)
    landing_df = read_table(spark, source, "landing_lines")
    log = StoredLog(spark, destination)
    log.seed(read_table(spark, source, "usage_log"))
    folder = VersionedFolder(spark, f"{destination}/landing_to_reports")

    def cleanse_and_publish(raw_df: DataFrame) -> None:
        publish_days(cleanse_events(raw_df, settings), destination, settings)

    if DailyJob.name in jobs:
        folder.once("backfill", lambda _: cleanse_and_publish(log.read()))
    new_df, rejected_df = split_landing_lines(landing_df, log)
    date_rows = (
        cleanse_events(new_df, settings)
        .select(F.to_date("event_time"))
        .distinct()
        .collect()
    )
    pending_days = {day for (day,) in date_rows}
    pending_days.update(map(date.fromisoformat, folder.latest_note("open_days") or []))
    with folder.writing("landing") as version:
        version.write("quarantine", rejected_df)
        version.write_note("open_days", sorted(map(str, pending_days)))
    log.append(new_df)

    def refresh_tables(job: ReportJob) -> None:
        if isinstance(job, DailyJob):
            with folder.writing("published") as published_version:
                writes = [
                    partial(cleanse_and_publish, log.read_days(pending_days)),
                    job.replace_catalog_tables,
                ]
                run_concurrently(spark, writes)
                published_version.write_note("open_days", [])
        else:
            job.execute()

    run = _apply_cutoff(
        Run(spark, source, destination, settings, log_source=destination), until
    )
    validated_jobs = [JOBS[name](run) for name in dict.fromkeys(jobs)]
    run_concurrently(spark, (partial(refresh_tables, job) for job in validated_jobs))
    empty_df = schemas.empty_table(spark, schemas.schema_of(report_date=schemas.DATE))
    stored_df = reduce(
        lambda acc, job: acc.unionByName(job.stored_rows(), True),
        validated_jobs,
        empty_df,
    )
    is_rewritten = F.col("report_date").isNull() | is_in_dates(
        F.col("report_date"), pending_days
    )
    return (
        stored_df.groupBy("table_name", "report_date")
        .agg(F.count("*").alias("row_count"), *_manifest_aggregates())
        .withColumn("rewritten", is_rewritten)
    )


def _validate_job_names(jobs: Sequence[str]) -> None:
    if not jobs or set(jobs) - set(JOBS):
        raise ValueError(f"jobs must be some of {list(JOBS)}, got {list(jobs)}")


def _apply_cutoff(run: Run, until: datetime | None) -> Run:
    return run.before(time_literal(until)) if until else run


def _manifest_aggregates() -> list[Column]:
    return [
        F.count_distinct("company").alias("companies"),
        F.sum("events").alias("events"),
    ]


def _build_manifest(jobs: Sequence[ReportJob]) -> DataFrame:
    job_dfs = []
    for job in jobs:
        stored_df = job.stored_rows().select(
            "table_name", "company", "events", F.lit(1).alias("n")
        )
        # Add a zero-count placeholder row per table so empty tables still appear in the manifest.
        placeholder_df = (
            job.run.spark.range(1, numPartitions=1)
            .select(F.explode(F.lit(job.table_names())).alias("table_name"))
            .select(
                "table_name",
                F.lit(None).cast("string").alias("company"),
                F.when(
                    ~F.col("table_name").isin(*schemas.REPLACE_TABLE_SCHEMAS), 0
                ).alias("events"),
                F.lit(0).alias("n"),
            )
        )
        job_dfs.append(
            stored_df.unionByName(placeholder_df).withColumn("job", F.lit(job.name))
        )
    return (
        union_reports(job_dfs)
        .groupBy("job", "table_name")
        .agg(F.sum("n").alias("row_count"), *_manifest_aggregates())
    )
