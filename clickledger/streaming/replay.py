"""Backfill a streaming job's tables by replaying a stored input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.settings import DEFAULTS, Settings
from clickledger.sources import files
from clickledger.sources.partitions import partitioned_writer
from clickledger.sources.tables import read_table
from clickledger.streaming.companies import CompanySizes, IdleCompanies
from clickledger.streaming.ingest import DropRedeliveries, LandingIngest
from clickledger.streaming.job import StreamJob
from clickledger.streaming.modules import DailyEventCounts, UnusedModules
from clickledger.streaming.users import UserSessions, UserWeekActivity

ARRIVAL_ORDER = {"usage_log": "receivedat", "landing_lines": "line_id"}
# Small row groups let Spark split a batch of a few files across many tasks.
ROW_GROUP_BYTES = 4 * 2**20


def _stage_batches(df: DataFrame, order: str, num_batches: int, path: str) -> list[str]:
    """Write roughly equal range partitions on ``order`` in one pass; return the paths in order."""
    percentiles = F.lit([i / num_batches for i in range(num_batches)])
    lower_bounds = df.agg(
        F.percentile_approx(order, percentiles, 100).cast("array<string>")
    ).first()[0]
    splits = [
        F.lit(bound).cast(df.schema[order].dataType)
        for bound in (lower_bounds or [])[1:]
    ]
    batch_index = sum(
        (F.when(F.col(order) >= split, 1).otherwise(0) for split in splits), F.lit(0)
    )
    writer = partitioned_writer(df.withColumn("instalment", batch_index), "instalment")
    writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return [
        f"{path}/instalment={batch_index}" for batch_index in range(len(splits) + 1)
    ]


def replay(job: StreamJob, num_batches: int = 3) -> DataFrame:
    """Replay the job's input table in arrival order and return the job's result.

    The job runs once per batch, resuming from its checkpoint as a scheduled job would.
    Live files can then be delivered to the same folder, ``job.path/inbox``.
    """
    spark, input_path = job.spark, f"{job.path}/inbox"
    if files.exists(spark, job.path):
        raise FileExistsError(
            f"{job.path} exists; a second replay would count every row again"
        )
    df = read_table(spark, job.source, job.input_table)
    batch_paths = _stage_batches(
        df, ARRIVAL_ORDER[job.input_table], num_batches, f"{job.path}/staged"
    )
    files.create_folder(spark, input_path)
    for batch_index, batch_path in enumerate(batch_paths):
        if files.exists(spark, batch_path):
            files.move(spark, batch_path, f"{input_path}/replay-{batch_index}")
        job.start(job.watch(input_path)).awaitTermination()
    return job.result()


def stream_landing_ingest(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay the landing lines and return the parsed, cleansed events."""
    return replay(LandingIngest(spark, source, destination, settings))


def stream_drop_redeliveries(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Replay the log and deduplicate the messages that the tracker redelivered."""
    return replay(DropRedeliveries(spark, source, destination))


def stream_daily_event_counts(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay the log and incrementally count events per day, company and module."""
    return replay(DailyEventCounts(spark, source, destination, settings))


def stream_unused_modules(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay the log and incrementally compute each company's unused modules."""
    return replay(UnusedModules(spark, source, destination, settings))


def stream_user_week_activity(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each user's three counts per relative week, renumbering weeks for late events."""
    return replay(UserWeekActivity(spark, source, destination, settings))


def stream_user_sessions(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sessionize the log, extending and merging sessions as events arrive."""
    return replay(UserSessions(spark, source, destination, settings))


def stream_company_sizes(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the log's users into the stored roster and return each company's size and tier."""
    return replay(CompanySizes(spark, source, destination, settings))


def stream_idle_companies(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return an alert per company idle period of over a week, closed if activity resumed."""
    return replay(IdleCompanies(spark, source, destination, settings))
