"""Streaming ingestion jobs that parse tracker lines and deduplicate redelivered messages.

Each batch overwrites its own subpartition within each date partition, so retries are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators import landing
from clickledger.operators.cleanse import cleanse_events
from clickledger.operators.skew import materialize_lookup, join_lookup
from clickledger.sources import schemas
from clickledger.sources.partitions import (
    read_days,
    read_partitions,
    overwrite_partitions,
)
from clickledger.sources.schemas import BIGINT, DATE, INT, TEXT, TIME
from clickledger.sources.scratch import materialize
from clickledger.streaming.job import StreamJob

LANDED_EVENTS = schemas.schema_of(
    line_id=BIGINT,
    messageid=BIGINT,
    username=TEXT,
    event_time=TIME,
    event_name=TEXT,
    properties_value=TEXT,
    label=INT,
    company=TEXT,
)
QUARANTINE = schemas.extend_schema(schemas.LANDING_LINES, status=TEXT, batch_id=BIGINT)
# Deduplication key: rows that match on all of these columns are the same message.
MESSAGE = schemas.drop_field(schemas.USAGE_LOG, "receivedat")
_PARTITIONS = {"event_date": DATE, "batch_id": BIGINT}
STORED_EVENTS = schemas.extend_schema(LANDED_EVENTS, **_PARTITIONS)
STORED_MESSAGES = schemas.extend_schema(MESSAGE, **_PARTITIONS)


def _append_batch(df: DataFrame, path: str, time_column: str, batch_id: int) -> None:
    output_df = df.withColumns(
        {"event_date": F.to_date(time_column), "batch_id": F.lit(batch_id)}
    )
    overwrite_partitions(output_df, path, *_PARTITIONS)


class LandingIngest(StreamJob):
    """Parses raw lines into cleansed, date-partitioned ``events`` and quarantines invalid lines."""

    name = "landing_ingest"
    input_table = "landing_lines"

    def transform(self, stream: DataFrame) -> DataFrame:
        return landing.parse_landing_lines(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(batch)
        events = cleanse_events(landing.accepted_rows(parsed), self.settings).select(
            LANDED_EVENTS.names
        )
        _append_batch(events, f"{self.path}/events", "event_time", batch_id)
        rejected_lines = landing.rejected_rows(parsed).withColumn(
            "batch_id", F.lit(batch_id)
        )
        overwrite_partitions(rejected_lines, f"{self.path}/quarantine", "batch_id")

    def result(self) -> DataFrame:
        return read_partitions(self.spark, f"{self.path}/events", STORED_EVENTS).drop(
            *_PARTITIONS
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their rejection status."""
        return read_partitions(self.spark, f"{self.path}/quarantine", QUARANTINE)


def _union_with_new_flag(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    return incoming.withColumn("is_new", F.lit(True)).union(
        existing.select("*", F.lit(False))
    )


def _find_duplicate_ids(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each incoming ``id`` that occurs more than once across both inputs."""
    return (
        _union_with_new_flag(incoming, existing)
        .groupBy("id")
        .agg((F.bool_or("is_new") & (F.count("*") > 1)).alias("is_repeated"))
        .filter("is_repeated")
        .select("id")
    )


def _deduplicate_batch(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return distinct rows not in ``existing``, rebalanced by day to avoid small files."""
    return (
        _union_with_new_flag(incoming, existing)
        .groupBy(incoming.columns)
        .agg(F.every("is_new").alias("is_new"))
        .filter("is_new")
        .withColumn("day", F.to_date("originaltimestamp"))
        .hint("rebalance", "day")
        .select(incoming.columns)
    )


class DropRedeliveries(StreamJob):
    """Appends each message exactly once, no matter how late a duplicate arrives.

    Spark's built-in deduplication would keep every message ever seen in executor state. A
    duplicate has the same timestamp and ID as its original, so this job reads only the date
    partitions that the batch touches and compares full rows only where an ID repeats. For all
    other rows, only the ID is shuffled.
    """

    name = "drop_redeliveries"

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(MESSAGE.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.path}/messages"
        days = batch.select(F.to_date("originaltimestamp")).distinct().collect()
        stored = read_days(self.spark, path, STORED_MESSAGES, (day for (day,) in days))
        columns = [F.zeroifnull("messageid").alias("id"), *MESSAGE.names]
        incoming = batch.select(columns)
        existing = stored.filter(F.col("batch_id") < batch_id).select(columns)
        duplicate_ids = materialize_lookup(_find_duplicate_ids(incoming, existing))
        candidates, existing_matches = (
            join_lookup(df, duplicate_ids, ["id"], "left_semi")
            for df in (incoming, existing)
        )
        unique_rows = join_lookup(incoming, duplicate_ids, ["id"], "left_anti")
        new_rows = unique_rows.unionByName(
            _deduplicate_batch(candidates, existing_matches)
        ).select(MESSAGE.names)
        _append_batch(new_rows, path, "originaltimestamp", batch_id)

    def result(self) -> DataFrame:
        stored = read_partitions(self.spark, f"{self.path}/messages", STORED_MESSAGES)
        return stored.drop(*_PARTITIONS)
