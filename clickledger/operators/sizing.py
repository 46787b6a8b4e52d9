"""Compute company sizes and tiers, and route rows to their report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.measures import SIZES, size_tier, tier_report_name
from clickledger.functions.text import matches
from clickledger.operators.cleanse import aggregate_per_user, filter_has_company
from clickledger.operators.frames import zero_fill_ints
from clickledger.operators.skew import join_lookup
from clickledger.operators.weeks import PLACEHOLDER_USERNAME
from clickledger.settings import DEFAULTS, Settings

ROSTER_KEYS = ("company", "username")


def update_user_roster(current: DataFrame, history: DataFrame) -> DataFrame:
    """Return each company's current and historical users with their latest ``stored_week``."""
    combined = history.select(*ROSTER_KEYS, "week").unionByName(
        current.select(*ROSTER_KEYS), True
    )
    return combined.groupBy(*ROSTER_KEYS).agg(F.max("week").alias("stored_week"))


def is_real_user(match_mode: str = "exact") -> Column:
    """Return a predicate that excludes the placeholder rows for empty weeks.

    In "contains" mode, it excludes every username that contains a 0.
    """
    username = F.col("username")
    return (
        ~username.contains(PLACEHOLDER_USERNAME)
        if match_mode == "contains"
        else username != PLACEHOLDER_USERNAME
    )


def drop_placeholder_users(df: DataFrame, match_mode: str = "exact") -> DataFrame:
    return df.filter(is_real_user(match_mode))


def with_tier(companies: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``group_size``, the size tier derived from ``number_of_user``."""
    tier = size_tier(F.col("number_of_user"), settings.tier_bounds)
    return companies.withColumn("group_size", tier)


def company_user_counts(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count distinct usernames per company as ``number_of_user`` and add the size tier."""
    users = df.select(*ROSTER_KEYS).distinct()
    return with_tier(
        users.groupBy("company").agg(F.count("*").alias("number_of_user")), settings
    )


def compare_size_rules(roster: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each company's size, tier and legacy count, which excludes usernames containing 0."""
    counts = (
        drop_placeholder_users(roster)
        .groupBy("company")
        .agg(
            F.count("*").alias("number_of_user"),
            F.count_if(~F.col("username").contains(PLACEHOLDER_USERNAME)).alias(
                "legacy_number_of_user"
            ),
        )
    )
    return with_tier(counts, settings).select(
        "company", *SIZES, "legacy_number_of_user"
    )


def attach_company_size(df: DataFrame, sizes: DataFrame) -> DataFrame:
    """Left-join company size and tier; both are null for companies missing from ``sizes``."""
    return join_lookup(df, sizes.select("company", *SIZES), ["company"], "left")


def distinct_company_sizes(df: DataFrame) -> DataFrame:
    """Return the distinct combinations of company, size and tier."""
    return df.select("company", *SIZES).distinct()


def user_event_counts(events: DataFrame) -> DataFrame:
    """Count events per user as ``all_events``, excluding users without a company."""
    return aggregate_per_user(
        filter_has_company(events), [], [F.count("*").alias("all_events")]
    ).drop("label")


def active_user_counts(
    activity: DataFrame, keys: Sequence[str] = ("company",)
) -> DataFrame:
    """Return each company's active user count and highest per-user total of ``all_events``."""
    return (
        drop_placeholder_users(activity)
        .groupBy(*keys, "username")
        .agg(F.sum("all_events").alias("events"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("active_users"),
            F.max("events").alias("busiest_user_events"),
        )
    )


def override_company_size(
    companies: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Size champion companies by the last matching override, falling back to ``active_users``."""
    active_users = F.col("active_users")
    if settings.unmatched_sizes == "tier":
        group_size = size_tier(active_users, settings.tier_bounds)
        number_of_user = active_users
    else:
        group_size = active_users
        number_of_user = F.lit(None)
    for rule in settings.size_overrides:
        is_match = matches(F.col("company"), rule.pattern)
        group_size = F.when(is_match, rule.group_size).otherwise(group_size)
        number_of_user = F.when(is_match, rule.number_of_user).otherwise(number_of_user)
    return companies.withColumns(
        {
            "group_size": group_size.cast("int"),
            "number_of_user": number_of_user.cast("long"),
        }
    )


def split_by_tier(company_weeks: DataFrame) -> DataFrame:
    """Add the ``report`` table name for each row's tier, dropping rows with a null tier."""
    tier = F.col("group_size")
    return company_weeks.filter(tier.isNotNull()).withColumn(
        "report", tier_report_name(tier)
    )


def split_by_company(company_weeks: DataFrame, routes: DataFrame) -> DataFrame:
    """Add each company's ``report`` table name, dropping companies without a route."""
    return company_weeks.join(routes, "company")


def build_roster(user_history: DataFrame) -> DataFrame:
    """Build a roster of lifetime event counts from the user history, excluding placeholders."""
    history = drop_placeholder_users(user_history).withColumnRenamed(
        "all_events", "lifetime_events"
    )
    return upsert_roster(history, user_history.limit(0))


def upsert_roster(roster: DataFrame, activity: DataFrame) -> DataFrame:
    """Upsert a window's users, add their ``all_events`` to the totals and return the full roster."""
    stored_events = F.col("stored_events")
    window_events = F.col("window_events")
    existing = roster.select(
        *ROSTER_KEYS, F.col("lifetime_events").alias("stored_events")
    )
    updates = activity.select(*ROSTER_KEYS, F.col("all_events").alias("window_events"))
    merge_action = F.when(stored_events.isNull(), "inserted").when(
        window_events.isNull(), "unchanged"
    )
    return (
        existing.unionByName(drop_placeholder_users(updates), allowMissingColumns=True)
        .groupBy(*ROSTER_KEYS)
        .agg(
            F.sum(stored_events).alias("stored_events"),
            F.sum(window_events).alias("window_events"),
        )
        .withColumn("merge_action", merge_action.otherwise("updated"))
        .transform(zero_fill_ints, ["stored_events", "window_events"])
        .withColumn("lifetime_events", stored_events + window_events)
    )
