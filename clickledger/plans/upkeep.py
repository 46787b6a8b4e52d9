"""Repair and purge the stored histories. The next weekly run builds on the result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.measures import COUNTS, SIZES
from clickledger.functions.text import matches_any
from clickledger.operators import history_checks, revisions
from clickledger.operators.frames import union_reports, zero_fill_ints
from clickledger.plans.job import Run, stack_tables
from clickledger.plans.roster import Roster
from clickledger.plans.weekly import (
    ChampionJob,
    CompanyJob,
    write_tier_weeks,
    write_user_weeks,
)
from clickledger.session import run_concurrently
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.histories import HistoryStore
from clickledger.sources.schemas import BIGINT, INT, TEXT, schema_of
from clickledger.sources.scratch import materialize, resolve_output_folder
from clickledger.sources.versions import Version, VersionedFolder

STAGE_SUMMARY = schema_of(
    table_name=TEXT,
    company=TEXT,
    row_count=BIGINT,
    all_events=BIGINT,
    last_week=INT,
    findings=BIGINT,
)


def _overwrite_histories(
    version: Version,
    users: DataFrame,
    tiers: DataFrame,
    settings: Settings,
    **removed: DataFrame,
) -> None:
    """Overwrite both histories and quarantine the ``removed`` rows in a single version."""
    writes = [partial(version.write, name, df) for name, df in removed.items()]
    writes.append(partial(write_user_weeks, version, users))
    writes.append(partial(write_tier_weeks, version, tiers, settings))
    run_concurrently(version.spark, writes)


def bootstrap_histories(stored: HistoryStore, settings: Settings) -> None:
    """Commit the deduplicated user and tier seed tables if no committed version exists."""
    if not stored.versions(CompanyJob.name):
        with stored.revising() as version:
            _overwrite_histories(
                version, stored.users().distinct(), stored.tiers().distinct(), settings
            )


def purge_accounts(stored: HistoryStore, settings: Settings) -> None:
    """Atomically purge accounts matching ``purged_patterns`` from both histories and the roster."""
    users, roster = stored.users(), Roster(stored)
    is_purged = matches_any(F.col("username"), settings.purged_patterns)
    removed = materialize(users.filter(is_purged))
    has_history_matches = not removed.isEmpty()
    if has_history_matches or not roster.read().filter(is_purged).isEmpty():
        with stored.revising() as version:
            roster.write(
                version, roster.read().filter(~is_purged), roster.last_window()
            )
            if has_history_matches:
                retained = users.filter(~is_purged)
                tables = revisions.remove_users_from_histories(
                    retained, removed, stored.tiers(), settings
                )
                _overwrite_histories(version, *tables, settings, quarantine=removed)


def _remove_rerun_weeks(stored: HistoryStore, settings: Settings) -> DataFrame:
    """Drop rerun weeks from both histories and return the remaining user rows with ``old_week``."""
    users = history_checks.flag_rerun_duplicates(stored.users())
    duplicates = materialize(users.filter("is_copy"))
    is_original = ~F.col("is_copy")
    if not duplicates.isEmpty():
        tiers = revisions.flag_tier_duplicates(stored.tiers(), duplicates)
        with stored.revising() as version:
            _overwrite_histories(
                version,
                users.filter(is_original),
                tiers.filter(is_original).drop("old_week").distinct(),
                settings,
                quarantine=duplicates.drop("is_copy", "week"),
                tier_quarantine=tiers.filter("is_copy").drop("is_copy", "week"),
            )
    return users.filter(is_original).drop("is_copy")


def history_rerun_repair(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Remove weeks duplicated by a rerun from the histories and return the user history.

    Weeks in the tier tables are renumbered to match, and the removed rows are quarantined.
    """
    return _remove_rerun_weeks(
        HistoryStore(spark, source, resolve_output_folder(spark, destination)), settings
    )


def history_account_purge(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Purge accounts matching ``purged_patterns`` from the user and tier histories.

    Their rows are quarantined, and their companies' sizes, tiers and totals are recomputed. The
    accounts are also removed from the roster. Returns the distinct rows of both tables. If no
    stored account matches, nothing is written.
    """
    stored = HistoryStore(spark, source, resolve_output_folder(spark, destination))
    purge_accounts(stored, settings)
    return (
        stack_tables({"user_weeks": stored.users()})
        .unionByName(stored.tiers().withColumnRenamed("report", "table_name"), True)
        .select("table_name", "company", "username", "week", *COUNTS, *SIZES)
        .distinct()
    )


def _write_validation_results(
    stored: HistoryStore, version: Version, settings: Settings
) -> None:
    """Validate the histories and write the ``findings`` and a ``summary`` per table and company."""
    tables = stored.by_name()
    keys = ["table_name", "company"]
    findings = history_checks.validate_histories(*tables.values(), settings)
    findings = version.write("findings", findings)
    projected = {
        name: df.select("company", "week", "all_events") for name, df in tables.items()
    }
    summary = (
        stack_tables(projected)
        .groupBy(keys)
        .agg(F.count("*"), F.sum("all_events"), F.max("week"))
        .join(findings.groupBy(keys).sum("findings"), keys, "left")
        .toDF(*STAGE_SUMMARY.names)
    )
    version.write("summary", zero_fill_ints(summary, ["findings"]))


def weekly_repair_cycle(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate histories, repair rerun weeks and run both weekly jobs, revalidating at each stage.

    Returns the row count, event count, last week and findings per stage, table and company.
    Findings do not fail the run. Stages already completed for this window are skipped.
    """
    run = Run(spark, source, destination, settings)
    jobs = [CompanyJob(run), ChampionJob(run)]
    stages = {
        "stored": lambda: None,
        "repaired": partial(_remove_rerun_weeks, run.histories, settings),
        "reported": lambda: run_concurrently(spark, (job.execute for job in jobs)),
    }
    folder = VersionedFolder(spark, f"{run.destination}/repair_cycle")
    summaries = []
    for stage, step in stages.items():
        version = folder.find(f"{run.id}.{stage}")
        if version is None:
            step()
            with folder.writing(f"{run.id}.{stage}") as version:
                _write_validation_results(run.histories, version, settings)
        summary = version.read("summary", STAGE_SUMMARY)
        summaries.append(summary.select(F.lit(stage).alias("stage"), "*"))
    return union_reports(summaries)
