"""Data quality checks for the event log, cleansing rules and history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import attribution, audits, cleanse, history_checks, identity
from clickledger.operators.periods import latest_event_time
from clickledger.plans.job import read_events
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.committed import current_catalog
from clickledger.sources.histories import HistoryStore
from clickledger.sources.scratch import resolve_output_folder
from clickledger.sources.tables import read_table, scan_events
from clickledger.sources.versions import write_replace


def cleansing_audit(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count raw rows per day by cleansing outcome and rule, and quarantine the dropped rows."""
    raw = read_table(spark, source, "usage_log")
    outcomes = cleanse.with_cleansing_outcome(raw, settings)
    dropped_rows = outcomes.filter(~F.col("outcome").isin(*cleanse.KEPT_OUTCOMES))
    write_replace(
        dropped_rows, resolve_output_folder(spark, destination), "dropped_rows"
    )
    return audits.count_outcomes_per_day(raw, settings)


def company_key_collisions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find company keys that span multiple email domains and may merge unrelated customers."""
    return audits.find_domain_collisions(read_events(spark, source, settings))


def window_coverage_gaps(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the activity missed by the weekly runs, by company and cause."""
    raw = scan_events(spark, source, "receivedat")
    return audits.audit_missed_activity(
        cleanse.cleanse_events(raw, settings), latest_event_time(raw), settings
    )


def arrival_delay_profile(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each day's completeness by arrival delay to show how long counts need restating."""
    return audits.compute_arrival_delays(
        read_events(spark, source, settings, "receivedat")
    )


def exclusion_side_effects(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find customers whose events are dropped because their users match a test-account pattern."""
    return audits.find_excluded_customers(scan_events(spark, source), settings)


def champion_route_gaps(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find unrouted champions, unused routes and histories with no matching route."""
    return audits.find_route_gaps(
        read_events(spark, source, settings),
        read_table(spark, source, "champion_routes"),
        HistoryStore(spark, source, destination).champions(),
    )


def module_name_variants(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
) -> DataFrame:
    """Find spelling variants of module names, which split counts and appear as unused modules."""
    stored_catalog = current_catalog(spark, source, destination)
    return audits.find_name_variants(
        read_events(spark, source, settings), stored_catalog
    )


def identity_stitching(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Link accounts that share a browser to attribute opaque user IDs to a company."""
    return identity.stitch_identities(
        read_events(spark, source, settings, "anonymousid")
    )


def anonymous_event_attribution(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each anonymous event to the next account seen on the same browser."""
    raw = scan_events(spark, source, "messageid", "anonymousid")
    return attribution.attribute_anonymous_events(raw, settings)


def history_validation(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the three history tables before a weekly run uses them, and write the findings."""
    histories = HistoryStore(spark, source, destination).by_name()
    findings = history_checks.validate_histories(*histories.values(), settings)
    return write_replace(
        findings, resolve_output_folder(spark, destination), "history_findings"
    )


def history_reconciliation(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Find company weeks whose counts differ between the tier and user history tables."""
    histories = HistoryStore(spark, source, destination)
    return history_checks.find_count_mismatches(histories.users(), histories.tiers())
