from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from clickledger.sources import files, scratch
from clickledger.sources.partitioned import PartitionedTable
from clickledger.sources.partitions import (
    read_partitions,
    withdraw_days,
    overwrite_partitions,
)
from clickledger.sources.schemas import BIGINT, DATE, TEXT, SchemaError, schema_of
from clickledger.sources.tables import read_state, read_table, scan_events
from clickledger.sources.versions import VersionedFolder, read_replaced, write_replace
from tests.helpers import (
    to_datetime,
    click,
    make_df,
    make_log_df,
    get_executed_plan,
    rows,
)

KEY_VALUE_SCHEMA = schema_of(key=TEXT, value=BIGINT)
DATED_SCHEMA = schema_of(value=BIGINT, day=DATE)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
SCANNED = [("u", to_datetime("2024-01-01"), "Open", None)]


@pytest.fixture
def log(spark):
    return make_log_df(spark, [click("u", "2024-01-01")])


@pytest.mark.parametrize("spelling", ["userId", "userID"])
def test_user_id_column_name_is_case_insensitive(spark, tmp_path, log, spelling):
    log.withColumnRenamed("userid", spelling).write.parquet(
        f"{tmp_path}/usage_log.parquet"
    )
    assert rows(scan_events(spark, str(tmp_path))) == SCANNED


def test_reads_orc_log_with_tz_aware_timestamps(spark, tmp_path, log):
    tz_aware_log = log.withColumn(
        "originaltimestamp", F.col("originaltimestamp").cast("timestamp")
    )
    tz_aware_log.write.orc(f"{tmp_path}/usage_log.orc")
    assert rows(scan_events(spark, str(tmp_path))) == SCANNED


def test_reads_tables_from_catalog(spark, log):
    spark.sql("CREATE DATABASE tracking")
    log.write.saveAsTable("tracking.usage_log")
    assert rows(scan_events(spark, "catalog:tracking")) == SCANNED
    assert rows(read_state(spark, "catalog:tracking", "module_catalog")) == []


def test_schema_error_lists_all_invalid_columns(spark, tmp_path, log):
    log.drop("event").withColumn("userid", F.lit(7)).write.parquet(
        f"{tmp_path}/usage_log.parquet"
    )
    expected_message = "userid is int, expected string; column event is missing"
    with pytest.raises(SchemaError, match=expected_message):
        scan_events(spark, str(tmp_path))


def test_missing_state_is_empty_but_missing_input_raises(spark, tmp_path):
    history = read_state(spark, str(tmp_path), "user_week_history")
    assert rows(history) == [] and dict(history.dtypes)["week"] == "int"
    with pytest.raises(FileNotFoundError, match="champion_routes"):
        read_table(spark, str(tmp_path), "champion_routes")


def test_module_catalog_accepts_legacy_column_name(spark, tmp_path):
    make_df(spark, [("Open",)], "module string").write.parquet(
        f"{tmp_path}/module_catalog.parquet"
    )
    assert rows(read_state(spark, str(tmp_path), "module_catalog"), "event_name") == [
        ("Open",)
    ]


def test_overwrite_replaces_only_matching_partitions(spark, destination):
    for records in ([(1, MONDAY)], [(2, TUESDAY)], [(3, TUESDAY), (4, None)]):
        overwrite_partitions(make_df(spark, records, DATED_SCHEMA), destination, "day")
    stored = read_partitions(spark, destination, DATED_SCHEMA)
    assert rows(stored) == [(1, MONDAY), (3, TUESDAY), (4, None)]


@pytest.fixture
def flaky_writes(monkeypatch):
    """Return a list of error messages; each entry fails one Parquet write after it stores data."""
    failures = []
    original_parquet = DataFrameWriter.parquet

    def write_then_fail(writer, path):
        original_parquet(writer, path)
        if failures:
            raise PySparkRuntimeError(failures.pop())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_fail)
    return failures


def test_failed_partition_write_is_retried_once_without_duplicates(
    spark, destination, flaky_writes
):
    day_df = make_df(spark, [(1, MONDAY)], DATED_SCHEMA)
    flaky_writes.append("connection lost")
    overwrite_partitions(day_df, destination, "day")
    assert rows(read_partitions(spark, destination, DATED_SCHEMA)) == [(1, MONDAY)]
    flaky_writes.extend(["connection lost"] * 2)
    with pytest.raises(PySparkRuntimeError):
        overwrite_partitions(day_df, destination, "day")


def test_replace_can_read_and_write_same_table(spark, destination):
    stored = write_replace(
        make_df(spark, [("k", 1)], KEY_VALUE_SCHEMA), destination, "pairs"
    )
    write_replace(stored.withColumn("value", F.col("value") + 1), destination, "pairs")
    assert rows(read_replaced(spark, destination, "pairs", KEY_VALUE_SCHEMA)) == [
        ("k", 2)
    ]


def test_failed_replace_preserves_previous_table(spark, destination, flaky_writes):
    write_replace(make_df(spark, [("k", 1)], KEY_VALUE_SCHEMA), destination, "pairs")
    flaky_writes.append("disk full")
    with pytest.raises(PySparkRuntimeError):
        write_replace(
            make_df(spark, [("k", 2)], KEY_VALUE_SCHEMA), destination, "pairs"
        )
    assert rows(read_replaced(spark, destination, "pairs", KEY_VALUE_SCHEMA)) == [
        ("k", 1)
    ]


def test_merge_applies_upserts_and_deletes_as_plain_parquet(spark, destination):
    table = PartitionedTable(
        VersionedFolder(spark, destination), "pairs", ("key",), KEY_VALUE_SCHEMA
    )
    expected = {}
    for upserts, deletes in [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2}, ["b", "unknown"]),
        ({"b": 3, None: None}, ["b"]),
        ({"c": 4}, ["a"]),
        ({}, [None]),
    ]:
        with table.folder.writing("step") as version:
            deletes_df = make_df(spark, [(key,) for key in deletes], "key string")
            table.merge(
                version,
                make_df(spark, list(upserts.items()), KEY_VALUE_SCHEMA),
                deletes_df,
            )
            assert dict(rows(table.read())) == expected
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
    parquet_df = spark.read.parquet(f"{version.path}/pairs/part=0")
    assert rows(table.read()) == rows(parquet_df) == [("b", 3), ("c", 4)]
    assert "Exchange" not in get_executed_plan(table.read())


def test_merge_does_not_read_or_rewrite_unaffected_partitions(spark, destination):
    table = PartitionedTable(
        VersionedFolder(spark, destination), "pairs", ("key",), KEY_VALUE_SCHEMA, "key"
    )
    with table.folder.writing("step") as version:
        table.merge(
            version, make_df(spark, [("a", 0), ("b", 0), ("c", 0)], KEY_VALUE_SCHEMA)
        )
    unaffected_files = table.read(lambda partition: partition == "a").inputFiles()
    updates_df = make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA)
    assert all(
        "part=b" in file
        for file in table.read_matching(updates_df, ["key"]).inputFiles()
    )
    with table.folder.writing("step") as version:
        table.merge(
            version, updates_df, outdated=make_df(spark, [("c",)], "key string")
        )
    assert (
        rows(table.read()) == [("a", 0), ("b", 2)]
        and len(table.read().inputFiles()) == 2
    )
    assert (
        table.read(lambda partition: partition == "a").inputFiles() == unaffected_files
    )


def test_tombstoned_partition_is_hidden_until_rewritten(spark, destination):
    overwrite_partitions(
        make_df(spark, [(1, MONDAY), (2, TUESDAY), (3, None)], DATED_SCHEMA),
        destination,
        "day",
    )
    withdraw_days(spark, destination, "day", [MONDAY])
    assert rows(read_partitions(spark, destination, DATED_SCHEMA), "value") == [
        (2,),
        (3,),
    ]
    overwrite_partitions(
        make_df(spark, [(4, MONDAY)], DATED_SCHEMA), destination, "day"
    )
    assert rows(read_partitions(spark, destination, DATED_SCHEMA), "value") == [
        (2,),
        (3,),
        (4,),
    ]


def test_interrupted_commit_falls_back_to_previous_version(spark, destination):
    folder = VersionedFolder(spark, destination)
    folder.begin("first").commit()
    for pointer in ("000002_second", "0000", ""):
        files.write_text(spark, f"{destination}/_LATEST", pointer)
        assert folder.latest().run_id == "first"


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch.scratch_tables(spark) as store:
        (file,) = store(spark.range(3, numPartitions=1)).inputFiles()
        assert files.exists(spark, file)
    assert not files.exists(spark, file) and files.exists(
        spark, scratch.get_checkpoint_folder(spark)
    )


def test_scratch_data_uses_configured_checkpoint_folder(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.resolve_output_folder(spark, None).startswith(checkpoint_dir)
    materialized = scratch.materialize(spark.range(3))
    assert scratch.materialize(materialized) is materialized
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert files.list_names(spark, spark.sparkContext.getCheckpointDir())


def test_missing_checkpoint_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
