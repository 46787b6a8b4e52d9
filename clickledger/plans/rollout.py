"""Apply an extended exclusion list to all stored data and to future runs."""

from __future__ import annotations

import hashlib
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.text import matches_any
from clickledger.functions.times import is_in_dates
from clickledger.operators.cleanse import cleanse_events
from clickledger.operators.frames import zero_fill_ints
from clickledger.plans.daily import DailyJob, publish_days, read_daily_table
from clickledger.plans.job import Run
from clickledger.plans.roster import Roster
from clickledger.plans.upkeep import bootstrap_histories, purge_accounts
from clickledger.plans.weekly import CompanyJob, user_roster_upsert
from clickledger.session import run_concurrently
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources import files
from clickledger.sources.committed import add_exclusions
from clickledger.sources.partitions import withdraw_days
from clickledger.sources.schemas import APPEND_TABLE_SCHEMAS, BIGINT, TEXT, schema_of
from clickledger.sources.scratch import materialize
from clickledger.sources.versions import Version, VersionedFolder

REMOVED_ROWS_SCHEMA = schema_of(company=TEXT, removed_rows=BIGINT)
_DETAIL_TO_EVENT_COLUMNS = {
    "timestamp": "event_time",
    "events": "event_name",
    "group": "company",
}


def _record_publication_state(run: Run, version: Version) -> None:
    """Record whether ``daily`` exists, so a partial backfill is not mistaken for published data."""
    version.write_note("published", files.exists(run.spark, f"{run.destination}/daily"))


def _backfill_missing_outputs(run: Run, publication_state: Version) -> None:
    """Backfill outputs missing from the destination, using the old exclusion list.

    The catalog is always refreshed so that it retains names used only by the purged accounts.
    """

    def store_histories() -> None:
        bootstrap_histories(run.histories, run.settings)
        Roster(run.histories).store()

    steps = [store_histories, DailyJob(run).replace_catalog_tables]
    if not publication_state.read_note("published"):
        events = cleanse_events(run.log, run.settings)
        steps.append(partial(publish_days, events, run.destination, run.settings))
    run_concurrently(run.spark, steps)


def _stage_affected_days(run: Run, version: Version) -> None:
    """Stage the retained rows of each affected day and the removed row count per company.

    Rows are read from ``daily`` because those days may have expired from the raw log.
    """
    daily = read_daily_table(run.spark, run.destination, "daily")
    is_purged = matches_any(F.col("username"), run.settings.purged_patterns)
    purge_stats = materialize(
        daily.groupBy("report_date", F.col("group").alias("company")).agg(
            F.count_if(is_purged).alias("removed_rows"),
            F.bool_or(~is_purged).alias("remains"),
        )
    )
    has_company_rows = F.col("remains") & F.col("company").isNotNull()
    affected_days = (
        purge_stats.groupBy("report_date")
        .agg(
            F.sum("removed_rows").alias("lost"),
            F.bool_or("remains"),
            F.bool_or(has_company_rows),
        )
        .filter(F.col("lost") > 0)
        .collect()
    )
    days_without_rows = [
        str(day) for day, _, has_rows, _ in affected_days if not has_rows
    ]
    days_without_counts = [
        str(day) for day, _, _, has_counts in affected_days if not has_counts
    ]
    version.write_note(
        "emptied",
        dict.fromkeys(APPEND_TABLE_SCHEMAS, days_without_counts)
        | {"daily": days_without_rows},
    )

    is_affected_day = is_in_dates(
        F.col("report_date"), (row.report_date for row in affected_days)
    )
    version.write("remaining", daily.filter(is_affected_day & ~is_purged))
    zero_counts = run.histories.users().select("company", F.lit(0))
    by_company = (
        purge_stats.select(REMOVED_ROWS_SCHEMA.names)
        .union(zero_counts)
        .dropna()
        .groupBy("company")
    )
    version.write("losses", by_company.agg(F.sum("removed_rows").alias("removed_rows")))


def _republish(run: Run, staged: Version) -> None:
    events = staged.read("remaining", APPEND_TABLE_SCHEMAS["daily"]).withColumnsRenamed(
        _DETAIL_TO_EVENT_COLUMNS
    )
    publish_days(events, run.destination, run.settings)
    for table, days in staged.read_note("emptied").items():
        path = f"{run.destination}/{table}"
        withdraw_days(run.spark, path, "report_date", map(date.fromisoformat, days))


def _summarize_rollout(run: Run, removed_counts: DataFrame) -> DataFrame:
    read_output = partial(read_daily_table, run.spark, run.destination)
    metric_dfs = [
        read_output("daily").selectExpr("`group` AS company", "1 AS daily_rows"),
        removed_counts,
        read_output("non_click_event").selectExpr("company", "1 AS unused_modules"),
        Roster(run.histories)
        .read()
        .selectExpr("company", "1 AS roster_users", "lifetime_events"),
        run.histories.tiers().selectExpr("company", "all_events AS tier_events"),
        run.histories.users().select("company", "week"),
    ]
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
    sum_columns = rows.drop("company", "week").columns
    return (
        rows.groupBy("company")
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("week").alias("last_week"),
        )
        .dropna(subset="removed_rows")
        .transform(zero_fill_ints, sum_columns)
    )


def exclusion_list_rollout(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Purge accounts matching ``purged_patterns`` and exclude them from all future runs.

    Affected daily partitions are republished and the histories and roster are purged. The daily
    job, roster upsert and weekly company job then run with the extended exclusion list. Other
    partitions and the raw log are unchanged, and no names are removed from the catalog. Expired
    days keep their aggregate counts, which can no longer be broken down by account.

    Each stage is checkpointed per set of patterns, so an interrupted rollout resumes and rerunning
    a completed one is a no-op. Returns removed and remaining counts per previously stored company.
    """
    initial_run = Run(spark, source, destination, settings)
    destination, patterns = initial_run.destination, sorted(settings.purged_patterns)
    # Instantiate the jobs to validate their inputs before anything is written.
    for job_class in (DailyJob, CompanyJob):
        job_class(initial_run)
    folder = VersionedFolder(spark, f"{destination}/exclusion_rollout")
    rollout_id = hashlib.sha256(repr(patterns).encode()).hexdigest()[:16]

    publication_state = folder.once(
        f"{rollout_id}.surveyed", partial(_record_publication_state, initial_run)
    )
    folder.once(
        f"{rollout_id}.completed",
        lambda _: _backfill_missing_outputs(initial_run, publication_state),
    )
    folder.once(
        f"{rollout_id}.listed", lambda _: add_exclusions(spark, destination, patterns)
    )
    run = Run(spark, source, destination, settings)
    staged = folder.once(f"{rollout_id}.prepared", partial(_stage_affected_days, run))
    stages = {
        "republished": lambda _: _republish(run, staged),
        "purged": lambda _: purge_accounts(run.histories, run.settings),
        "daily": lambda _: DailyJob(run).execute(),
        "roster": lambda _: user_roster_upsert(spark, source, destination, settings),
        "weekly": lambda _: CompanyJob(run).execute(),
    }
    for stage, step in stages.items():
        folder.once(f"{rollout_id}.{stage}", step)
    return _summarize_rollout(run, staged.read("losses", REMOVED_ROWS_SCHEMA))
