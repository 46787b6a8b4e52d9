"""Readers for the input tables.

A ``source`` is either a folder that holds each table as ``NAME.parquet`` or ``NAME.orc`` (a file
or a folder of files), or ``catalog:DATABASE`` for tables of any format in Spark's catalog.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.times import date_literal
from clickledger.sources import files, schemas

CATALOG_PREFIX = "catalog:"
FILE_FORMATS = ("parquet", "orc")
# The only log columns that the report jobs require.
REPORT_COLUMNS = ("userid", "originaltimestamp", "event", "properties_value")
# Partition column of a date-partitioned log. Enables partition pruning for time filters.
DAY_PARTITION = "event_date"
# Each expiry of a partitioned log writes a marker here, named after the first retained day.
RETENTION_CUTOFFS_PATH = "usage_log.parquet/_retained_from"


def get_retention_cutoff(spark: SparkSession, source: str) -> date | None:
    """Return the log's first retained day, or None if no cutoff has been set."""
    if source.startswith(CATALOG_PREFIX):
        return None
    markers = files.list_names(spark, f"{source}/{RETENTION_CUTOFFS_PATH}")
    return max(map(date.fromisoformat, markers), default=None)


def filter_retained(log: DataFrame, cutoff: date | None) -> DataFrame:
    """Keep rows dated on or after ``cutoff``, using ``receivedat`` if the event date is null."""
    if cutoff is None:
        return log
    event_date = F.col(DAY_PARTITION)
    cutoff_date = date_literal(cutoff)
    pruned_log = log.filter(event_date.isNull() | (event_date >= cutoff_date))
    return pruned_log.filter(
        F.coalesce(event_date, F.to_date("receivedat")) >= cutoff_date
    )


def day_stamps(spark: SparkSession, source: str) -> dict[str, str]:
    """Return a fingerprint per date partition of the log that changes whenever its files do.

    Only file metadata is read. The result is empty if the log is not partitioned by date.
    """
    paths = (
        []
        if source.startswith(CATALOG_PREFIX)
        else _find_table_paths(spark, source, "usage_log")
    )
    listing = spark.read.format("binaryFile").load(paths[0]) if paths else None
    if listing is None or (DAY_PARTITION, "date") not in listing.dtypes:
        return {}
    fingerprint = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    files_by_day = listing.dropna(subset=DAY_PARTITION).groupBy(
        F.col(DAY_PARTITION).cast("string")
    )
    return dict(files_by_day.agg(fingerprint).collect())


def _find_table_paths(spark: SparkSession, source: str, table: str) -> list[str]:
    paths = (f"{source}/{table}.{file_format}" for file_format in FILE_FORMATS)
    return [path for path in paths if files.exists(spark, path)]


def _load_optional_table(
    spark: SparkSession, source: str, table: str
) -> DataFrame | None:
    if source.startswith(CATALOG_PREFIX):
        name = f"{source.removeprefix(CATALOG_PREFIX)}.{table}"
        return spark.table(name) if spark.catalog.tableExists(name) else None
    paths = _find_table_paths(spark, source, table)
    return (
        spark.read.format(paths[0].rpartition(".")[2]).load(paths[0]) if paths else None
    )


def _load_required_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    df = _load_optional_table(spark, source, table)
    if df is None:
        raise FileNotFoundError(f"no table {table} in {source}")
    return (
        filter_retained(df, get_retention_cutoff(spark, source))
        if table == "usage_log"
        else df
    )


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a required input table and validate it against its declared schema."""
    return schemas.conform_to_schema(
        _load_required_table(spark, source, table), schemas.INPUT_SCHEMAS[table], table
    )


def read_state(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a state table from earlier runs, or return an empty DataFrame if none exists yet."""
    df = _load_optional_table(spark, source, table)
    if df is None:
        return schemas.empty_table(spark, schemas.INPUT_SCHEMAS[table])
    if table == "module_catalog" and "event_name" not in df.columns:
        df = df.withColumnRenamed("module", "event_name")
    return schemas.conform_to_schema(df, schemas.INPUT_SCHEMAS[table], table)


def scan_events(spark: SparkSession, source: str, *extra_columns: str) -> DataFrame:
    """Read ``REPORT_COLUMNS``, ``extra_columns`` and any date partition column from the raw log."""
    log = _load_required_table(spark, source, "usage_log")
    schema = schemas.select_fields(schemas.USAGE_LOG, REPORT_COLUMNS + extra_columns)
    if (DAY_PARTITION, "date") in log.dtypes:
        schema = schemas.extend_schema(schema, **{DAY_PARTITION: schemas.DATE})
    return schemas.conform_to_schema(log, schema, "usage_log")
