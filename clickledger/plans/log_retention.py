"""Expire old raw events while preserving usage history as daily aggregates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.times import date_literal
from clickledger.operators.frames import zero_fill_ints
from clickledger.plans.daily import DailyJob, read_daily_table
from clickledger.plans.ingest import split_landing_lines
from clickledger.plans.job import Run
from clickledger.plans.module_use import ModuleUse
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.committed import current_catalog, effective_settings
from clickledger.sources.scratch import resolve_output_folder
from clickledger.sources.stored_log import StoredLog
from clickledger.sources.tables import day_stamps, read_table
from clickledger.sources.versions import Version, VersionedFolder


def log_retention_cycle(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
    keep_days: int = 7,
) -> DataFrame:
    """Run the daily report, expire old log partitions, ingest new lines and rerun the report.

    The first cycle stores the ``source`` log partitioned by day. Retention covers ``keep_days``
    days ending on the report date, and a day expires only after its counts are committed. Landing
    lines for expired days cannot be deduplicated, so they are quarantined with malformed lines.

    An interrupted cycle resumes with its original retention cutoff, and a completed cycle is not
    rerun for the same lines and log. Returns one row per company and module, with expired and
    retained event counts, the last-used date, and whether the module is listed as unused.
    """
    if keep_days < 1:
        raise ValueError("keep_days must be at least 1")
    settings = effective_settings(spark, destination, settings)
    destination = resolve_output_folder(spark, destination)
    lines = read_table(spark, source, "landing_lines")
    log = StoredLog(spark, destination)
    # Read the catalog to validate it before writing anything.
    current_catalog(spark, source, destination)
    log.seed(read_table(spark, source, "usage_log"))
    counts = ModuleUse(spark, destination)

    def run_daily_report() -> None:
        DailyJob(
            Run(spark, source, destination, settings, log_source=destination)
        ).execute()

    def report_and_expire(_: Version) -> None:
        run_daily_report()
        if report_date := counts.read().agg(F.max("event_date")).first()[0]:
            log.expire(
                date.fromordinal(max(report_date.toordinal() - keep_days + 1, 1))
            )

    landing_fingerprint = lines.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*lines.columns))
    ).first()

    def get_input_fingerprint() -> list:
        return [
            *landing_fingerprint,
            keep_days,
            repr(settings),
            day_stamps(spark, destination),
        ]

    folder = VersionedFolder(spark, f"{destination}/log_retention")
    last_completed = folder.latest_note("finished")
    if last_completed is None or last_completed["inputs"] != get_input_fingerprint():
        cycle = last_completed["cycle"] + 1 if last_completed else 1
        folder.once(f"{cycle}.expired", report_and_expire)
        with folder.writing(f"{cycle}.loaded") as version:
            new_events, rejected_lines = split_landing_lines(lines, log)
            version.write("quarantine", rejected_lines)
            log.append(new_events)
            run_daily_report()
            version.write_note(
                "finished", {"cycle": cycle, "inputs": get_input_fingerprint()}
            )
    unused = read_daily_table(spark, destination, "non_click_event")
    return _usage_by_retention_status(counts.read(), unused, log.horizon or date.min)


def _usage_by_retention_status(
    counts: DataFrame, unused: DataFrame, cutoff: date
) -> DataFrame:
    is_expired = F.col("event_date") < date_literal(cutoff)
    total = F.col("total")
    unused_flags = unused.selectExpr(
        "company", "non_click_event AS event_name", "true AS unused"
    )
    return (
        counts.dropna(subset="company")
        .unionByName(unused_flags, allowMissingColumns=True)
        .groupBy("company", "event_name")
        .agg(
            F.sum(F.when(is_expired, total)).alias("expired_events"),
            F.sum(F.when(~is_expired, total)).alias("retained_events"),
            F.max("event_date").alias("last_used"),
            (F.count("unused") > 0).alias("unused"),
        )
        .transform(zero_fill_ints, ["expired_events", "retained_events"])
    )
