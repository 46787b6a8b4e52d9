"""Helpers for building small test tables and comparing results."""

import os
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickledger.operators.cleanse import cleanse_events
from clickledger.sources import schemas

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def to_datetime(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def click(user, time, event="Open", value=None, browser=None, received=None, message=1):
    """Build a usage log row. ``received`` defaults to the event time."""
    return (
        message,
        user,
        to_datetime(time),
        event,
        value,
        browser,
        to_datetime(received or time or "2024-01-01"),
    )


def _arrow_table(records, schema):
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark, records, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(records, schema), schema)


def make_log_df(spark, clicks):
    return make_df(spark, clicks, schemas.USAGE_LOG)


def make_events_df(spark, clicks):
    return cleanse_events(make_log_df(spark, clicks))


def write_file(path, table, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(records, schemas.INPUT_SCHEMAS[table]), path)


def write_tables(folder, **tables):
    for table, records in tables.items():
        write_file(folder / f"{table}.parquet", table, records)
    return str(folder)


def _sort_key(record):
    non_float_key = [
        (v is None, 0 if v is None else v) for v in record if not isinstance(v, float)
    ]
    return repr(non_float_key), [v for v in record if isinstance(v, float)]


def rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls last."""
    records = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        records, key=lambda record: [(v is None, 0 if v is None else v) for v in record]
    )


def run_sql(source, statement):
    """Run a DuckDB statement and return its (column name, Spark type name) pairs and rows."""
    with duckdb.connect() as connection:
        for table in schemas.INPUT_SCHEMAS:
            path = Path(source) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(table)
        description = connection.execute(statement).description
        columns = [
            (name, SPARK_TYPES.get(str(dtype), dtype))
            for name, dtype, *_ in description
        ]
        return columns, connection.fetchall()


def sql_rows(source, statement):
    return run_sql(source, statement)[1]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, records), key=_sort_key) for records in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(folder):
    """Return the modification time of every file under a folder, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def corrupt_parquet_files(folder):
    """Zero out a folder's Parquet files to make them unreadable, preserving sizes and timestamps."""
    paths = list(Path(folder).rglob("part-*.parquet"))
    assert paths
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def run_with_injected_failure(monkeypatch, target, attr_name, func):
    """Patch ``attr_name`` on ``target`` to simulate cluster loss and assert that ``func`` fails."""

    def crash(*_):
        raise RuntimeError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="cluster lost"
    ):
        patch.setattr(target, attr_name, crash)
        func()
