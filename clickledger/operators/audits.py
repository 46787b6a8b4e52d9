"""Data quality audits for activity that the reporting rules drop or misattribute."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.text import (
    email_domain,
    extract_company,
    matches_domain_or_word,
)
from clickledger.operators.cleanse import (
    with_cleansing_outcome,
    filter_cohort,
    aggregate_per_user,
    filter_has_company,
)
from clickledger.operators.frames import union_reports, zero_fill_ints
from clickledger.operators.periods import assign_weekly_runs, last_day
from clickledger.operators.sizing import user_event_counts
from clickledger.operators.skew import join_lookup
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize


def count_outcomes_per_day(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count rows and users per received date and cleansing outcome.

    The outcome depends only on the user and on whether the timestamp is null, so rows are
    pre-aggregated and the rules run once per user and day.
    """
    daily_counts = raw.groupBy(
        F.to_date("receivedat").alias("received_date"),
        "userid",
        F.isnull("originaltimestamp").alias("timeless"),
    ).agg(
        F.count("*").alias("rows"),
        F.max("originaltimestamp").alias("originaltimestamp"),
    )
    return (
        with_cleansing_outcome(daily_counts, settings)
        .groupBy("received_date", "outcome", "matched_rule")
        .agg(F.sum("rows").alias("row_count"), F.count("userid").alias("users"))
    )


def find_domain_collisions(events: DataFrame) -> DataFrame:
    """Find companies with multiple email domains, with each domain's share of their events."""
    domains = materialize(
        user_event_counts(events)
        .groupBy("company", email_domain(F.col("username")).alias("email_domain"))
        .agg(F.count("*").alias("users"), F.sum("all_events").alias("events"))
    )
    multi_domain_companies = (
        domains.groupBy("company")
        .agg(
            F.count("*").alias("company_domains"),
            F.sum("events").alias("company_events"),
        )
        .filter(F.col("company_domains") > 1)
    )
    return (
        join_lookup(domains, multi_domain_companies, ["company"])
        .withColumn("event_share", F.col("events") / F.col("company_events"))
        .drop("company_events")
    )


def audit_missed_activity(
    events: DataFrame, end: datetime | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count events per company that weekly runs report, or miss through window gaps or lateness."""
    is_covered = F.col("covered")
    is_late = F.col("receivedat") > F.col("run_end")
    statuses = {
        "reported": is_covered & ~is_late,
        "between_windows": ~is_covered,
        "arrived_late": is_covered & is_late,
    }
    runs = assign_weekly_runs(filter_has_company(events), end, settings.window_days)
    users = aggregate_per_user(
        runs, [], [F.count_if(cond).alias(status) for status, cond in statuses.items()]
    )
    missed_count = F.sum("between_windows") + F.sum("arrived_late")
    return users.groupBy("company").agg(
        *(F.sum(status).alias(status) for status in statuses),
        (missed_count / (missed_count + F.sum("reported"))).alias("missed_share"),
        F.count_if(F.col("reported") == 0).alias("missed_users"),
    )


def find_excluded_customers(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count accidentally excluded accounts (false positives) per company and exclusion pattern.

    Intended matches, such as staff, are not counted as customers. ``lost_share`` is relative to
    all of the company's events, and is 1 when the pattern removes the company from the reports.
    """
    accounts = (
        raw.dropna(subset=["userid", "originaltimestamp"])
        .groupBy("userid")
        .agg(
            F.count("*").alias("events"),
            F.max("originaltimestamp").alias("originaltimestamp"),
        )
    )
    user_id = F.col("userid")
    outcome = F.col("outcome")
    event_count = F.col("excluded_events")
    is_intended_match = matches_domain_or_word(user_id, settings.excluded_patterns)
    company_window = Window.partitionBy("company")
    return (
        with_cleansing_outcome(accounts, settings)
        .withColumn("outcome", F.when(is_intended_match, "meant").otherwise(outcome))
        .groupBy(extract_company(user_id).alias("company"), "matched_rule", "outcome")
        .agg(
            F.count("*").alias("excluded_users"),
            F.sum("events").alias("excluded_events"),
        )
        .withColumn(
            "kept_events",
            F.sum(event_count * (outcome == "kept").cast("int")).over(company_window),
        )
        .withColumn("lost_share", event_count / F.sum(event_count).over(company_window))
        .filter((outcome == "excluded_pattern") & F.col("company").isNotNull())
        .drop("outcome")
    )


def find_route_gaps(
    events: DataFrame, routes: DataFrame, champion_history: DataFrame
) -> DataFrame:
    """Find inconsistencies between routes, champion activity and stored champion tables.

    ``unrouted`` marks a champion whose activity appears in no report. ``unused_route`` marks a
    route for a company with no champion events. ``stranded_history`` marks history in a table
    that the company is not routed to, which gets a row of zeros every week regardless of activity.
    """
    active_champions = materialize(
        user_event_counts(filter_cohort(events))
        .groupBy("company")
        .agg(F.sum("all_events").alias("champion_events"))
    )
    route_keys = ["company", "report"]
    issues = {
        "unrouted": active_champions.join(routes, "company", "left").filter(
            F.col("report").isNull()
        ),
        "unused_route": routes.join(active_champions, "company", "left_anti"),
        "stranded_history": champion_history.select(route_keys).subtract(
            routes.select(route_keys)
        ),
    }
    gaps = union_reports(
        df.select("company", F.lit(issue).alias("issue"), "report")
        for issue, df in issues.items()
    )
    return zero_fill_ints(
        gaps.join(active_champions, "company", "left"), ["champion_events"]
    )


def find_name_variants(events: DataFrame, stored_catalog: DataFrame) -> DataFrame:
    """Find spelling variants among catalog names and map each to the most frequent spelling.

    Names are variants if they are equal under Unicode collation, ignoring case and whitespace.
    This covers composed and full-width forms, and digits of equal value in different scripts.
    """
    occurrences = events.select("event_name", F.lit(1).alias("total"))
    normalized_name = F.collate(
        F.regexp_replace("event_name", r"[\s\p{Z}]", ""), "UNICODE_CI"
    )
    variant_window = (
        Window.partitionBy(normalized_name)
        .orderBy(F.desc("total"), "event_name")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        occurrences.unionByName(stored_catalog.withColumn("total", F.lit(0)))
        .groupBy("event_name")
        .agg(F.sum("total").alias("total"))
        .withColumn("main_name", F.first("event_name").over(variant_window))
        .withColumn("spellings", F.count("*").over(variant_window))
        .filter(F.col("spellings") > 1)
    )


def compute_arrival_delays(events: DataFrame, settle_days: int = 14) -> DataFrame:
    """Compute event counts and cumulative completeness per event date and arrival delay in days.

    ``days_observed`` is the number of days from the event date to the latest arrival. Each date
    has a row for every observed delay up to ``settle_days``, and for any longer delay with
    arrivals. Until a date has been observed for ``settle_days``, its total is unknown and
    ``complete_share`` is null.
    """
    days_late = F.greatest(F.datediff("receivedat", "event_time"), F.lit(0)).alias(
        "days_late"
    )
    arrivals = materialize(
        events.groupBy(F.to_date("event_time").alias("report_date"), days_late).agg(
            F.count("*").alias("events"), F.max("receivedat").alias("newest")
        )
    )
    days_observed = F.greatest(
        F.datediff(last_day(arrivals, "newest"), "report_date"), F.lit(0)
    )
    delays = F.explode(F.sequence(F.lit(0), F.least(days_observed, F.lit(settle_days))))
    zero_counts = (
        arrivals.select("report_date")
        .distinct()
        .select("report_date", delays, F.lit(0))
    )
    date_window = Window.partitionBy("report_date")
    cumulative_share = F.sum("events").over(date_window.orderBy("days_late")) / F.sum(
        "events"
    ).over(date_window)
    return (
        arrivals.drop("newest")
        .union(zero_counts)
        .groupBy("report_date", "days_late")
        .agg(F.sum("events").alias("events"))
        .withColumn("days_observed", days_observed)
        .withColumn(
            "complete_share", F.when(days_observed >= settle_days, cumulative_share)
        )
    )
