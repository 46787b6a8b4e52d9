"""Read the current report tables by name and publish them to the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickledger.sources import files, schemas
from clickledger.sources.histories import CHAMPION_FOLDER, COMPANY_FOLDER, HistoryStore
from clickledger.sources.partitions import read_partitions, list_tombstoned_days
from clickledger.sources.report_tables import report_folder
from clickledger.sources.versions import Version, VersionedFolder, read_across_versions

_DAILY = schemas.APPEND_TABLE_SCHEMAS | schemas.REPLACE_TABLE_SCHEMAS


class _WeeklyTable(NamedTuple):
    versions: list[Version]
    folder: str
    schema: StructType


def _locate_daily(spark: SparkSession, destination: str, table: str) -> str:
    path = f"{destination}/{table}"
    if table in schemas.APPEND_TABLE_SCHEMAS and files.exists(spark, path):
        return path
    if version := VersionedFolder(spark, path).latest():
        return f"{version.path}/{table}"
    raise FileNotFoundError(f"no report table {table} in {destination}")


def _locate_weekly(spark: SparkSession, destination: str, table: str) -> _WeeklyTable:
    if table == "user_weeks":
        locations = [(COMPANY_FOLDER, table, schemas.USER_WEEKS)]
    else:
        locations = [
            (COMPANY_FOLDER, report_folder(table), schemas.TIER_WEEKS),
            (CHAMPION_FOLDER, report_folder(table), schemas.CHAMPION_WEEKS),
        ]
    for job, folder, schema in locations:
        versions = HistoryStore(spark, None, destination).versions(job)
        if matching_versions := [
            version for version in versions if version.has(folder)
        ]:
            return _WeeklyTable(
                matching_versions, folder, schemas.drop_field(schema, "report")
            )
    raise FileNotFoundError(f"no report table {table} in {destination}")


def read_report_table(spark: SparkSession, destination: str, table: str) -> DataFrame:
    """Read the current rows of a report table, such as top_event, user_weeks or g2."""
    if table in _DAILY:
        return read_partitions(
            spark, _locate_daily(spark, destination, table), _DAILY[table]
        )
    return read_across_versions(spark, *_locate_weekly(spark, destination, table))


def _alter_table(spark: SparkSession, name: str, clause: str, **params: str) -> None:
    spark.sql(f"ALTER TABLE IDENTIFIER(:name) {clause}", {"name": name, **params})


def _create_or_relocate_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_col: str | None = None,
) -> None:
    """Create an external table, or update its location if it already exists."""
    path = files.qualify_path(spark, path)
    if spark.catalog.tableExists(name):
        _alter_table(spark, name, "SET LOCATION :path", path=path)
    else:
        partitioning = f"PARTITIONED BY ({partition_col})" if partition_col else ""
        ddl = f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet {partitioning}"
        spark.sql(f"{ddl} LOCATION :path", {"name": name, "path": path})


def _publish_daily(
    spark: SparkSession, destination: str, database: str, table: str
) -> None:
    name = f"{database}.{table}"
    path = _locate_daily(spark, destination, table)
    is_partitioned = table in schemas.APPEND_TABLE_SCHEMAS
    _create_or_relocate_table(
        spark, name, path, _DAILY[table], "report_date" if is_partitioned else None
    )
    if is_partitioned:
        spark.catalog.recoverPartitions(name)
        for _, day in list_tombstoned_days(spark, path):
            _alter_table(
                spark, name, f"DROP IF EXISTS PARTITION (report_date = '{day}')"
            )


def _publish_weekly(
    spark: SparkSession, destination: str, database: str, table: str
) -> None:
    versions, folder, schema = _locate_weekly(spark, destination, table)
    name = f"{database}_runs.{table}"
    _create_or_relocate_table(
        spark, name, destination, schemas.extend_schema(schema, run=schemas.INT), "run"
    )
    registered = spark.sql(
        "SHOW PARTITIONS IDENTIFIER(:name)", {"name": name}
    ).collect()
    registered = {partition for (partition,) in registered}
    committed = {
        f"run={version.number}": f"{version.path}/{folder}" for version in versions
    }
    for partition in registered - committed.keys():
        _alter_table(spark, name, f"DROP PARTITION ({partition})")
    for partition in committed.keys() - registered:
        path = files.qualify_path(spark, committed[partition])
        _alter_table(
            spark, name, f"ADD PARTITION ({partition}) LOCATION :path", path=path
        )
    view, runs_table = (
        f"`{identifier.replace('.', '`.`')}`"
        for identifier in (f"{database}.{table}", name)
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT * EXCEPT (run) FROM {runs_table}"
    )


def publish_tables(
    spark: SparkSession, destination: str, database: str, tables: Iterable[str]
) -> None:
    """Register the current data as external catalog tables so dashboards can use stable names.

    Each weekly table is a view over a table in ``DATABASE_runs`` with one partition per
    committed run. No data is copied or deleted. Call this after each run.
    """
    for name in (database, f"{database}_runs"):
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": name})
    for table in tables:
        publish = _publish_daily if table in _DAILY else _publish_weekly
        publish(spark, destination, database, table)
