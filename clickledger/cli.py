"""The command line: run the reports, a single query or a streaming job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickledger.plans import (
    activity,
    adoption,
    all_reports,
    daily,
    engagement,
    estimates,
    ingest,
    journeys,
    ledger,
    log_retention,
    predictions,
    quality,
    recovery,
    rollout,
    trends,
    upkeep,
    weekly,
)
from clickledger.plans.published import publish_tables
from clickledger.session import build_session
from clickledger.settings import DEFAULTS, Settings
from clickledger.streaming import replay
from clickledger.streaming.companies import CompanySizes, IdleCompanies
from clickledger.streaming.ingest import DropRedeliveries, LandingIngest
from clickledger.streaming.modules import DailyEventCounts, UnusedModules
from clickledger.streaming.users import UserSessions, UserWeekActivity

_QUERY_MODULES = (
    all_reports,
    daily,
    weekly,
    ledger,
    recovery,
    upkeep,
    rollout,
    log_retention,
    ingest,
    quality,
    activity,
    engagement,
    adoption,
    journeys,
    trends,
    estimates,
    predictions,
    replay,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}

_QUERY_OPTIONS = ("jobs", "until", "keep_days", "load_id")

STREAMS = {
    job.name: job
    for job in (
        LandingIngest,
        DropRedeliveries,
        DailyEventCounts,
        UnusedModules,
        UserWeekActivity,
        UserSessions,
        CompanySizes,
        IdleCompanies,
    )
}


def _run_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    manifest = all_reports.all_reports_run(
        spark, args.source, args.destination, args.settings, args.jobs, args.until
    )
    if args.publish:
        table_names = [row.table_name for row in manifest.collect()]
        publish_tables(
            spark, args.destination, args.publish, filter(str.isidentifier, table_names)
        )
    manifest.orderBy("job", "table_name").show(100, truncate=False)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    cli_options = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := cli_options.keys() - query_params:
        raise SystemExit(f"{args.name} takes no {', '.join(sorted(unsupported))}")
    options = {
        "destination": args.destination,
        "settings": args.settings,
        **cli_options,
    }
    result = query(
        spark, args.source, **{k: v for k, v in options.items() if k in query_params}
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAMS[args.name](spark, args.source, args.destination, args.settings)
    job.start(job.watch(args.inbox, args.max_files), args.every).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickledger", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    def add_command(
        name: str, handler: Callable, help_text: str, requires_destination: bool
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(name, help=help_text)
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--source", required=True, help="folder of input tables, or catalog:NAME"
        )
        sub.add_argument(
            "--destination",
            required=requires_destination,
            help="folder for the written tables",
        )
        sub.add_argument(
            "--settings", type=Settings.from_json, default=DEFAULTS, help="JSON file"
        )
        return sub

    reports = add_command(
        "reports",
        _run_reports,
        "run the daily and weekly reports",
        requires_destination=True,
    )
    reports.add_argument(
        "--jobs", nargs="+", choices=all_reports.JOBS, default=[*all_reports.JOBS]
    )
    reports.add_argument(
        "--until", type=datetime.fromisoformat, help="ignore rows from this time"
    )
    reports.add_argument(
        "--publish", metavar="DATABASE", help="register the tables in the catalog"
    )

    query = add_command(
        "query", _run_query, "run one query", requires_destination=False
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--output", help="new folder for the result; without it, show some rows"
    )
    query.add_argument(
        "--jobs", nargs="+", choices=all_reports.JOBS, help="the reports to run"
    )
    query.add_argument(
        "--until", type=datetime.fromisoformat, help="where the run ends"
    )
    query.add_argument(
        "--keep-days", type=int, help="how many days of raw rows to retain"
    )
    query.add_argument("--load-id", help="names a source that holds only new events")

    stream = add_command(
        "stream", _run_stream, "run a streaming job", requires_destination=True
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument("--max-files", type=int, help="the most files in one batch")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clickledger").setLevel(logging.INFO)
    args.run(build_session(), args)
