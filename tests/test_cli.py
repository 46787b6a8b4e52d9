import json

import pytest

from clickledger import cli
from clickledger.plans.published import read_report_table
from clickledger.streaming.modules import DailyEventCounts
from tests.helpers import click, rows, write_file

LOG = [click("u@oak.example", "2024-01-01"), click("u@elm.example", "2024-01-01")]


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(cli.QUERIES)
    assert "daily_report" in cli.QUERIES and all(line.endswith(".") for line in lines)


def test_reports_runs_only_selected_jobs(spark, source_with, destination, capsys):
    path_args = ["--source", source_with(usage_log=LOG), "--destination", destination]
    cli.main(["reports", *path_args, "--jobs", "daily_report"])
    assert "non_click_event" in capsys.readouterr().out
    assert read_report_table(spark, destination, "top_event").count() == 2
    with pytest.raises(FileNotFoundError):
        read_report_table(spark, destination, "g1")


def test_published_tables_are_refreshed_after_each_run(spark, source_with, destination):
    log = [
        click("u@oak.example", day, day)
        for day in ("2024-01-01", "2024-01-08", "2099-01-01")
    ]
    source = source_with(usage_log=log, champion_routes=[])
    options = ["--source", source, "--destination", destination, "--publish", "bi"]
    for run_count, until in enumerate(["2024-01-08", "2024-01-15"], start=1):
        cli.main(["reports", *options, "--until", until])
        assert len(spark.catalog.listTables("bi")) == 14
        for table in ("daily", "modules", "user_weeks"):
            assert spark.table(f"bi.{table}").count() == run_count
    for table in ("top_event", "g1", "metric_g4"):
        stored_df = read_report_table(spark, destination, table)
        assert rows(spark.table(f"bi.{table}")) == rows(stored_df)


def test_query_applies_settings_file(spark, source_with, tmp_path):
    settings_path = tmp_path / "settings.json"
    output_path = str(tmp_path / "output")
    settings_path.write_text(json.dumps({"champion_patterns": ["oak"]}))
    options = ["--source", source_with(usage_log=LOG), "--settings", str(settings_path)]
    cli.main(["query", "cleanse_events", *options, "--output", output_path])
    assert rows(spark.read.parquet(output_path), "company", "label") == [
        ("elm", 0),
        ("oak", 1),
    ]


def test_stream_resumes_from_checkpoint(spark, empty, destination, tmp_path):
    path_args = [
        "--source",
        empty,
        "--destination",
        destination,
        "--inbox",
        str(tmp_path / "inbox"),
    ]
    for batch_index in range(2):
        write_file(
            tmp_path / "inbox" / f"{batch_index}.parquet",
            "usage_log",
            LOG[batch_index:],
        )
        cli.main(["stream", "daily_event_counts", *path_args])
    counts = DailyEventCounts(spark, empty, destination).result()
    assert rows(counts, "company", "total") == [("elm", 2), ("oak", 1)]
