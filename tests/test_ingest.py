import pytest

from clickledger.operators import landing
from clickledger.plans import ingest, quality, upkeep
from clickledger.plans.ingest_sql import MERGE_LANDING_INTO_LOG
from clickledger.plans.module_use import ModuleUse
from clickledger.settings import DEFAULTS
from clickledger.sources import files, schemas
from clickledger.sources.stored_log import StoredLog
from clickledger.sources.tables import read_table
from clickledger.sources.versions import VersionedFolder
from clickledger.streaming.replay import stream_landing_ingest
from tests.helpers import (
    assert_same_rows,
    to_datetime,
    click,
    make_df,
    rows,
    sql_rows,
    get_file_mtimes,
)

RECEIVED = '"receivedAt":"2024-01-02T00:00:00Z"'
# Synthetic tracker payloads and their expected parse status. Most are intentionally invalid.
STATUSES = {
    None: "malformed",
    " ": "malformed",
    "null": "malformed",
    f'[{{"messageId":1,{RECEIVED}}}]': "malformed",
    f'{{"messageId":1,{RECEIVED}': "malformed",
    f'{{"messageId":1,{RECEIVED},}}': "malformed",
    f'{{"messageId":1,{RECEIVED}}}}}': "malformed",
    f'{{"messageId":1,{RECEIVED}}},{{}}': "malformed",
    f'{{"messageId":1,{RECEIVED}}},{{"endOfLine":"1"}}]': "malformed",
    f"{{'messageId':1,{RECEIVED}}}": "malformed",
    f'{{"messageId":1,"extra":NaN,{RECEIVED}}}': "malformed",
    "{}": "bad_id",
    f'{{"messageId":"1",{RECEIVED}}}': "bad_id",
    f'{{"messageId":1.0,{RECEIVED}}}': "bad_id",
    f'{{"messageId":true,{RECEIVED}}}': "bad_id",
    f'{{"messageid":1,{RECEIVED}}}': "bad_id",
    f'{{"messageId":{2**63},{RECEIVED}}}': "bad_id",
    '{"messageId":1}': "bad_time",
    f'{{"messageId":1,"originalTimestamp":1704067200,{RECEIVED}}}': "bad_time",
    f'{{"messageId":1,"originalTimestamp":"",{RECEIVED}}}': "bad_time",
    f'{{"messageId":{-(2**63)},"originalTimestamp":null,{RECEIVED}}}': "ok",
    f' {{"messageId":1,"context":{{"messageId":"x"}},{RECEIVED}}}\n': "ok",
}


def make_landing_lines(payloads):
    return [
        (line_id, "hour-1.json", payload) for line_id, payload in enumerate(payloads)
    ]


def parse(spark, payloads):
    return landing.parse_landing_lines(
        make_df(spark, make_landing_lines(payloads), schemas.LANDING_LINES)
    )


def latest_table(spark, root, table):
    return spark.read.parquet(f"{VersionedFolder(spark, root).latest().path}/{table}")


def test_parser_requires_single_json_object_with_valid_id_and_timestamps(spark):
    assert dict(rows(parse(spark, STATUSES), "payload", "status")) == STATUSES


def test_json_fields_map_to_log_columns(spark):
    fields = (
        '"userId":null,"userID":7,"event":"\\u0e01","properties_value":{"a":[true]}'
    )
    parsed_df = parse(spark, [f'{{"messageId":5,{fields},{RECEIVED}}}'])
    assert rows(landing.accepted_rows(parsed_df)) == [
        (0, 5, "7", None, "ก", '{"a":[true]}', None, to_datetime("2024-01-02"))
    ]


def test_non_string_fields_preserve_raw_json(spark, source_with):
    raw_values = [
        "1.50",
        "12345678.90",
        "0.1234567890123456789",
        "1e400",
        "-0",
        '{"a": 1.10}',
    ]
    raw_values.append(r'[ {"event": 1.0}, "a,\\\"}:]" ]')
    fields = '"userId":"u","originalTimestamp":"2024-01-01 00:00:00","x":{"event":2.0}'
    payloads = [
        rf'{{"messageId":{n},"\u0065vent":{raw_value},{fields},'
        f' "properties_value" : {raw_value} ,{RECEIVED}}}'
        for n, raw_value in enumerate(raw_values)
    ]
    source = source_with(usage_log=[], landing_lines=make_landing_lines(payloads))
    loaders = (
        ingest.ingest_landing_lines,
        ingest.merge_landing_into_log,
        stream_landing_ingest,
    )
    for loader in loaders:
        actual_df = loader(spark, source).withColumnRenamed("event_name", "event")
        assert rows(actual_df, "event", "properties_value") == sorted(
            zip(raw_values, raw_values)
        )


def test_every_line_is_either_loaded_or_quarantined(spark, source_with, destination):
    ingest.ingest_landing_lines(
        spark, source_with(landing_lines=make_landing_lines(STATUSES)), destination
    )
    loaded_df = latest_table(spark, f"{destination}/landing", "loaded")
    assert loaded_df.schema == schemas.USAGE_LOG and loaded_df.count() == 2
    assert rows(latest_table(spark, f"{destination}/landing", "quarantine")) == [
        (*line, STATUSES[line[2]])
        for line in make_landing_lines(STATUSES)
        if STATUSES[line[2]] != "ok"
    ]


def test_merge_is_idempotent_and_recovers_from_failure(
    spark, awkward, destination, monkeypatch
):
    def raise_error(*args):
        raise RuntimeError("cluster lost")

    def merge_with_failure(target, attr_name):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="cluster lost"
        ):
            patch.setattr(target, attr_name, raise_error)
            ingest.merge_landing_into_log(spark, awkward, destination)

    merge_with_failure(files, "move")
    merged = rows(ingest.merge_landing_into_log(spark, awkward, destination))
    assert_same_rows(merged, sql_rows(awkward, MERGE_LANDING_INTO_LOG))
    merge_with_failure(StoredLog, "append")
    assert rows(ingest.merge_landing_into_log(spark, awkward, destination)) == merged


def test_partitioned_log_matches_source_log(spark, awkward, destination):
    ingest.partition_log_by_day(spark, awkward, destination)
    partitioned_df, source_df = (
        read_table(spark, source, "usage_log") for source in (destination, awkward)
    )
    assert_same_rows(partitioned_df.collect(), source_df.collect())


def test_overwriting_one_partition_preserves_others(spark, source_with, destination):
    log = [click("u", "2024-01-01"), click("u", "2024-01-02"), click("u", None)]
    ingest.partition_log_by_day(spark, source_with(usage_log=log), destination)
    first_day_mtimes = get_file_mtimes(
        f"{destination}/usage_log.parquet/event_date=2024-01-01"
    )
    partitions_df = ingest.partition_log_by_day(
        spark, source_with(usage_log=[log[1]] * 2), destination
    )
    assert [count for _, count in rows(partitions_df, "event_date", "row_count")] == [
        1,
        2,
        1,
    ]
    assert (
        get_file_mtimes(f"{destination}/usage_log.parquet/event_date=2024-01-01")
        == first_day_mtimes
    )


def test_audit_quarantines_dropped_rows(spark, source_with, destination):
    log = [
        click(user, "2024-01-01")
        for user in (None, "qa@vendor.example", "u@x.example", "u")
    ]
    quality.cleansing_audit(spark, source_with(usage_log=log), destination)
    assert rows(latest_table(spark, f"{destination}/dropped_rows", "dropped_rows")) == [
        (*log[1], "excluded_pattern", "@vendor.example"),
        (*log[0], "no_user", ""),
    ]


def test_repair_quarantines_duplicates_and_preserves_existing_gaps(
    spark, source_with, destination
):
    history = [("x", "u@x.example", 0, 0, 5, week, 1, week) for week in (1, 2, 3, 5)]
    history += [("x", "0", 0, 0, 0, 1, 1, week) for week in (6, 7)]
    source = source_with(user_week_history=history)
    repaired_df = upkeep.history_rerun_repair(spark, source, destination)
    assert rows(repaired_df, "old_week", "week") == [(1, 1), (5, 3), (6, 4), (7, 5)]
    quarantine_df = latest_table(
        spark, f"{destination}/weekly_company_report", "quarantine"
    )
    assert rows(quarantine_df, "old_week") == [(2,), (3,)]


def test_log_is_partitioned_by_day_without_shuffle(
    spark, awkward, destination, plans_written_to
):
    ingest.merge_landing_into_log(spark, awkward, destination)
    ModuleUse(spark, destination).refresh(destination, DEFAULTS)
    ingest.partition_log_by_day(spark, awkward, f"{destination}/copy")
    plans = plans_written_to("/_staged-") + plans_written_to("/copy/")
    assert len(plans) == 3 and not any("Exchange" in plan for plan in plans)
    assert [plan.count("Exchange") for plan in plans_written_to("/module_use/")] == [1]
