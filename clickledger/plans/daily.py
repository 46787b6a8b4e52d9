"""Daily report: each company's activity on the latest day and the modules it has never used."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import catalog, cleanse, counts, periods, reports
from clickledger.operators.frames import order_by_frequency
from clickledger.plans.job import ReportJob, Run, read_events, stack_tables
from clickledger.plans.module_use import used_modules
from clickledger.session import run_concurrently
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources import schemas
from clickledger.sources.committed import current_catalog, effective_settings
from clickledger.sources.partitioned import PartitionedTable, week_partition_expr
from clickledger.sources.partitions import (
    limit_write_tasks,
    read_partitions,
    overwrite_partitions,
)
from clickledger.sources.schemas import APPEND_TABLE_SCHEMAS, REPLACE_TABLE_SCHEMAS
from clickledger.sources.scratch import materialize, resolve_output_folder
from clickledger.sources.versions import VersionedFolder, read_replaced, write_replace

RESTATED_COUNTS = schemas.schema_of(
    report_date=schemas.DATE,
    company=schemas.TEXT,
    event_name=schemas.TEXT,
    published_total=schemas.BIGINT,
    total=schemas.BIGINT,
    merge_action=schemas.TEXT,
)


def read_daily_table(spark: SparkSession, destination: str, table: str) -> DataFrame:
    """Read one of the five daily tables from ``destination``."""
    if table in APPEND_TABLE_SCHEMAS:
        return read_partitions(
            spark, f"{destination}/{table}", APPEND_TABLE_SCHEMAS[table]
        )
    return read_replaced(spark, destination, table, REPLACE_TABLE_SCHEMAS[table])


def _append(df: DataFrame, destination: str, table: str) -> None:
    overwrite_partitions(
        df.select(APPEND_TABLE_SCHEMAS[table].names),
        f"{destination}/{table}",
        "report_date",
    )


def publish_days(events: DataFrame, destination: str, settings: Settings) -> None:
    """Overwrite the partitions of the three append tables for each day in the cleansed events.

    The detail table is as large as the log, so it is written without a shuffle, as one file per
    task and day. Only the counts are shuffled, and only for aggregation.
    """

    def write_table(table: str, df: DataFrame) -> None:
        _append(df if table == "daily" else limit_write_tasks(df), destination, table)

    tables = reports.day_tables(periods.with_report_date(events), settings)
    run_concurrently(
        events.sparkSession, (partial(write_table, *table) for table in tables.items())
    )


def _latest_day_events(run: Run) -> DataFrame:
    report_date = periods.last_clean_day(run.log, run.settings)
    return periods.latest_day(
        cleanse.cleanse_events(run.log, run.settings), report_date
    )


class DailyJob(ReportJob):
    """Appends the latest day to three tables and replaces the catalog and the unused modules.

    All writes are idempotent, so a restart repeats them all. A rerun also picks up late-arriving
    events for the latest day. The log's maximum timestamp does not reveal whether any have
    arrived, so runs are identified by ``attempt`` instead.

    If the log is partitioned by day, a run reads only the latest day and any changed partitions.
    """

    name = "daily_report"

    def __init__(self, run: Run, attempt: str = "adhoc") -> None:
        super().__init__(run)
        self._attempt = attempt
        self._catalog = current_catalog(run.spark, run.source, run.destination)

    def is_done(self) -> bool:
        return self._folder.has_run(self._attempt)

    def steps(self) -> Iterator[str]:
        run = self.run
        version = self._folder.begin(self._attempt)
        tables = reports.daily_report(
            run.log, self._catalog, run.settings, used_modules(run)
        )

        def write_table(table: str) -> None:
            if table in APPEND_TABLE_SCHEMAS:
                _append(tables[table], run.destination, table)
            else:
                write_replace(tables[table], run.destination, table, self._attempt)

        # Write the detail table first so aggregates are never stored without their source rows.
        detail_table, *derived_tables = self.table_names()
        write_table(detail_table)
        yield detail_table
        run_concurrently(
            run.spark, (partial(write_table, table) for table in derived_tables)
        )
        yield ", ".join(derived_tables)
        version.commit()

    def replace_catalog_tables(self) -> None:
        """Overwrite only the two catalog tables, which are not partitioned by date."""
        for table, df in reports.catalog_tables(
            used_modules(self.run), self._catalog
        ).items():
            write_replace(df, self.run.destination, table, self._attempt)

    def table_names(self) -> list[str]:
        return [*APPEND_TABLE_SCHEMAS, *REPLACE_TABLE_SCHEMAS]

    def stored_rows(self) -> DataFrame:
        null_defaults = {
            "report_date": F.lit(None).cast("date"),
            "company": F.lit(None).cast("string"),
            "total": F.lit(None).cast("long"),
        }
        tables = {}
        for table in self.table_names():
            df = read_daily_table(self.run.spark, self.run.destination, table)
            if table == "daily":
                df = df.withColumns({"company": F.col("group"), "total": F.lit(1)})
            columns = [
                name if name in df.columns else default
                for name, default in null_defaults.items()
            ]
            tables[table] = df.select(columns).toDF("report_date", "company", "events")
        return stack_tables(tables)


def daily_report(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the daily job and return the stored row and event counts per table and company."""
    job = DailyJob(Run(spark, source, destination, settings))
    job.execute()
    return (
        job.stored_rows()
        .groupBy("table_name", "company")
        .agg(F.count("*").alias("row_count"), F.sum("events").alias("events"))
    )


def daily_events(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append the latest day's cleansed events to the ``daily`` detail table and return them."""
    run = Run(spark, source, destination, settings)
    events_df = _latest_day_events(run)
    events_df = cleanse.fill_defaults(
        events_df, {"properties_value": settings.missing_value}
    )
    events_df = materialize(events_df.select("report_date", *cleanse.CLEAN_COLUMNS))
    _append(reports.daily_detail(events_df, settings), run.destination, "daily")
    return events_df


def daily_top_events(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append the latest day's counts per company and module to ``top_event``, and rank them."""
    run = Run(spark, source, destination, settings)
    events_df = _latest_day_events(run)
    totals_df = materialize(counts.count_events_by_module(events_df))
    _append(totals_df, run.destination, "top_event")
    return order_by_frequency(totals_df)


def daily_property_values(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append the latest day's counts per company and property value to ``p_values``."""
    run = Run(spark, source, destination, settings)
    events_df = _latest_day_events(run)
    totals_df = materialize(counts.property_value_counts(events_df, settings))
    _append(totals_df, run.destination, "p_values")
    return totals_df


def module_catalog_update(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add the log's event names to the ``modules`` catalog and return it with new names flagged."""
    run = Run(spark, source, destination, settings)
    catalog_df = current_catalog(spark, source, destination)
    updated_df = materialize(
        catalog.update_event_catalog(used_modules(run), catalog_df)
    )
    write_replace(updated_df.drop("is_new"), run.destination, "modules")
    return updated_df


def unused_modules(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite ``non_click_event`` with the modules each company has never used."""
    run = Run(spark, source, destination, settings)
    catalog_df = current_catalog(spark, source, destination)
    used_df = used_modules(run)
    unused_df = catalog.find_unused_events(
        used_df, catalog.update_event_catalog(used_df, catalog_df)
    )
    return write_replace(unused_df, run.destination, "non_click_event")


def daily_report_backfill(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the three append tables for every day in the log; return the two count tables."""
    settings = effective_settings(spark, destination, settings)
    destination = resolve_output_folder(spark, destination)
    publish_days(read_events(spark, source, settings), destination, settings)
    return stack_tables(
        {
            table: read_daily_table(spark, destination, table).select(
                "report_date", "company", F.col(item_col).alias("item"), "total"
            )
            for table, item_col in (
                ("top_event", "event_name"),
                ("p_values", "p_value"),
            )
        }
    )


def late_event_restatement(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each day's on-time counts, then upsert counts restated with late-arriving events.

    Already published counts are skipped, and the upsert rewrites only the week partitions with
    late events. Returns the full table, with both the original and the restated totals.
    """
    settings = effective_settings(spark, destination, settings)
    folder = VersionedFolder(
        spark, f"{resolve_output_folder(spark, destination)}/restated_counts"
    )
    merge_keys = counts.DAY_KEYS
    table = PartitionedTable(
        folder,
        "counts",
        merge_keys,
        RESTATED_COUNTS,
        week_partition_expr("report_date"),
    )
    events_df = periods.with_report_date(
        read_events(spark, source, settings, "receivedat")
    )
    arrival_counts_df = materialize(counts.count_on_time_and_late_events(events_df))

    on_time_df = arrival_counts_df.filter(F.col("on_time") > 0).select(
        *merge_keys,
        F.col("on_time").alias("published_total"),
        F.col("on_time").alias("total"),
        F.lit("unchanged").alias("merge_action"),
    )
    unpublished_df = on_time_df.join(
        table.read(), [*merge_keys, "published_total"], "left_anti"
    )
    with folder.writing("published") as version:
        table.merge(version, unpublished_df)

    late_df = arrival_counts_df.filter(F.col("late") > 0)
    with folder.writing("late") as version:
        table.merge(version, counts.restate_counts(table.read_around(late_df), late_df))
    return table.read()
