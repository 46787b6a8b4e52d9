"""Read and write tables that are loaded incrementally by partition, usually by day."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.functions.times import date_literal
from clickledger.sources import files
from clickledger.sources.schemas import empty_table

logger = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TOMBSTONE_MARKER = "_WITHDRAWN"
MAX_OPEN_FILES = 128
TARGET_BYTES_PER_TASK = 32 * 2**20
_MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Every open file buffers a row group and a page, so both are kept small.
_PARQUET_BUFFER_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size": 128 * 2**10,
}


def partitioned_writer(df: DataFrame, *partition_columns: str) -> DataFrameWriter:
    """Return a writer whose tasks keep one file open per partition to avoid sorting and spilling.

    A task sorts its remaining rows only if it exceeds ``MAX_OPEN_FILES`` partitions. This limit
    is set in the session config unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_OPEN_FILES_CONF, None) is None:
        conf.set(_MAX_OPEN_FILES_CONF, MAX_OPEN_FILES)
    return df.write.options(**_PARQUET_BUFFER_OPTIONS).partitionBy(*partition_columns)


def limit_write_tasks(df: DataFrame) -> DataFrame:
    """Coalesce an aggregated DataFrame to limit files per partition without another shuffle.

    Uses one task per ``TARGET_BYTES_PER_TASK`` of estimated size, capped at one task per core.
    """
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(min(num_cores, 1 + estimated_bytes // TARGET_BYTES_PER_TASK))


def overwrite_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Write ``df`` with dynamic partition overwrite, leaving other partitions unchanged.

    A failed write is retried once. Existing partitions are replaced, so neither reruns nor the
    retry can duplicate rows.
    """
    writer = partitioned_writer(df, *partition_columns).mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "dynamic")
    try:
        writer.parquet(path)
    except (Py4JJavaError, PySparkException) as error:
        logger.warning("writing %s failed, trying once more: %s", path, error)
        writer.parquet(path)


def overwrite_day_partitions(
    df: DataFrame, path: str, day_column: str, *subpartition_columns: str
) -> None:
    """Overwrite multiple day partitions, rebalancing so file counts scale with each day's size."""
    overwrite_partitions(
        df.hint("rebalance", day_column), path, day_column, *subpartition_columns
    )


def withdraw_days(
    spark: SparkSession, path: str, day_column: str, days: Iterable[date]
) -> None:
    """Soft-delete the partitions of days that no longer have rows, until they are rewritten.

    No files are removed: each folder gets a tombstone marker that tells readers to skip it.
    """
    for day in days:
        files.write_text(spark, f"{path}/{day_column}={day}/{_TOMBSTONE_MARKER}", "")


def list_tombstoned_days(spark: SparkSession, path: str) -> list[tuple[str, date]]:
    """Return the partition column and date of each tombstoned partition."""
    specs = (
        name.split("=")
        for name in files.list_folders_containing(spark, path, _TOMBSTONE_MARKER)
    )
    return [(column, date.fromisoformat(day)) for column, day in specs]


def read_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with its declared schema, skipping tombstoned partitions.

    Returns an empty DataFrame if the table does not exist yet.
    """
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    df = spark.read.schema(schema).parquet(path).select(schema.names)
    for column, day in list_tombstoned_days(spark, path):
        df = df.filter(~F.col(column).eqNullSafe(date_literal(day)))
    return df


def read_days(
    spark: SparkSession, path: str, schema: StructType, days: Iterable[date | None]
) -> DataFrame:
    """Read the given day partitions. Unlike a filter, this avoids listing files for other days."""
    partition_values = {str(day) if day else NULL_PARTITION for day in days}
    names = [
        name
        for name in files.list_names(spark, path)
        if name.partition("=")[2] in partition_values
    ]
    if not names:
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{name}" for name in names)).select(schema.names)
