"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickledger.operators.cleanse import cleanse_events
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources import schemas
from clickledger.sources.committed import effective_settings
from clickledger.sources.partitioned import PartitionedTable, by_hash
from clickledger.sources.scratch import resolve_output_folder
from clickledger.sources.versions import Version, VersionedFolder


class StreamJob(ABC):
    """Base class for jobs that stream one input table into output tables.

    The tables and streaming checkpoint are stored in ``destination/name`` and must stay together.
    The job starts from the catalog, roster and exclusion list that the batch jobs last committed
    to ``destination``, falling back to the tables in ``source``.
    """

    name: str
    input_table = "usage_log"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        destination: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.spark = spark
        self.source = source
        self.destination = resolve_output_folder(spark, destination)
        self.path = f"{self.destination}/{self.name}"
        self.settings = effective_settings(spark, destination, settings)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. The default is to cleanse the events."""
        return cleanse_events(stream, self.settings)

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, since a batch is retried after a crash."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def watch(
        self, input_path: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the Parquet files that arrive under ``input_path``, using the declared schema."""
        reader = self.spark.readStream.schema(schemas.INPUT_SCHEMAS[self.input_table])
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.option("recursiveFileLookup", True).parquet(input_path)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        With a ``trigger_interval``, such as "5 minutes", the query keeps running. Otherwise it
        processes the available data and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )


class IncrementalJob(StreamJob):
    """A job that updates its tables incrementally, committing them atomically for each batch."""

    @property
    def folder(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/tables")

    @abstractmethod
    def update(self, batch: DataFrame, version: Version) -> None:
        """Write the batch's changes to ``version``. Reads return the prior state until commit."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        run_id = f"batch-{batch_id}"
        latest = self.folder.latest()
        # Only the most recent batch can be retried, so checking the latest version is enough.
        if not (latest and latest.run_id == run_id):
            with self.folder.writing(run_id) as version:
                self.update(batch, version)

    def table(
        self, name: str, keys: tuple[str, ...], schema: StructType, partition_expr: str
    ) -> PartitionedTable:
        return PartitionedTable(self.folder, name, keys, schema, partition_expr)

    def by_hash(self, *columns: str) -> str:
        return by_hash(self.settings.state_buckets, *columns)
