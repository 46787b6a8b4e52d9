"""Ingest the tracker's raw lines into the log and partition the log for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.measures import time_span_aggs
from clickledger.operators import landing
from clickledger.sources import schemas
from clickledger.sources.partitions import read_partitions, overwrite_partitions
from clickledger.sources.scratch import materialize, resolve_output_folder
from clickledger.sources.stored_log import StoredLog
from clickledger.sources.tables import DAY_PARTITION, read_table
from clickledger.sources.versions import VersionedFolder

LOG_BY_DAY = schemas.extend_schema(schemas.USAGE_LOG, **{DAY_PARTITION: schemas.DATE})


def split_landing_lines(
    landing_df: DataFrame, log: StoredLog
) -> tuple[DataFrame, DataFrame]:
    """Return the valid messages not yet in the stored log, and the rejected lines."""
    parsed_df = materialize(
        landing.mark_expired(landing.parse_landing_lines(landing_df), log.horizon)
    )
    new_df = landing.new_messages(landing.accepted_rows(parsed_df), log.read())
    return materialize(new_df), landing.rejected_rows(parsed_df)


def ingest_landing_lines(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Parse the landing lines into ``loaded`` and ``quarantine``; return each with its status."""
    parsed_df = materialize(
        landing.parse_landing_lines(read_table(spark, source, "landing_lines"))
    )
    folder = VersionedFolder(
        spark, f"{resolve_output_folder(spark, destination)}/landing"
    )
    with folder.writing("adhoc") as version:
        version.write("loaded", landing.accepted_rows(parsed_df).drop("line_id"))
        version.write("quarantine", landing.rejected_rows(parsed_df))
    return parsed_df.select("line_id", "status", *schemas.USAGE_LOG.names)


def merge_landing_into_log(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Append new landing messages to the stored log and return it with each row's ``origin``.

    The first run seeds the log from ``source``, partitioned by day, so any job can use the
    destination as its source. The merge is append-only: if it fails, existing rows stay intact
    and the next run appends the remaining messages.
    """
    landing_df = read_table(spark, source, "landing_lines")
    log = StoredLog(spark, resolve_output_folder(spark, destination))
    log.seed(read_table(spark, source, "usage_log"))
    new_df, _ = split_landing_lines(landing_df, log)
    log.append(new_df)
    return log.read()


def partition_log_by_day(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write the raw log partitioned by event date and return statistics per stored partition.

    Only the dates present in ``source`` are overwritten. Any job can then use the destination as
    its source, and the daily and weekly jobs will prune the partitions they do not need.
    """
    path = f"{resolve_output_folder(spark, destination)}/usage_log.parquet"
    log = read_table(spark, source, "usage_log")
    overwrite_partitions(
        log.withColumn(DAY_PARTITION, F.to_date("originaltimestamp")),
        path,
        DAY_PARTITION,
    )
    return (
        read_partitions(spark, path, LOG_BY_DAY)
        .groupBy(DAY_PARTITION)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("userid").alias("users"),
            *time_span_aggs("originaltimestamp", "originaltimestamp"),
            F.coalesce(F.sum(F.length("properties_value")), F.lit(0)).alias(
                "value_chars"
            ),
        )
    )
