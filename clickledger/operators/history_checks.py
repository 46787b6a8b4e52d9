"""Data quality checks and repairs for the stored weekly histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.measures import COUNTS, SIZES, size_tier, tier_report_name
from clickledger.operators.frames import union_reports
from clickledger.operators.skew import join_lookup
from clickledger.operators.weeks import COMPANY_WEEK_KEYS, PLACEHOLDER_USERNAME
from clickledger.settings import DEFAULTS, Settings

DIFF_COLUMNS = ("signin_gap", "submitted_gap", "events_gap")
_ROW_ISSUES = ("null_week", "null_size", "wrong_tier", "wrong_report")


def validate_histories(
    users: DataFrame,
    tiers: DataFrame,
    champions: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count data quality issues by history table, company and issue type."""
    size = F.col("number_of_user")
    tier = F.col("group_size")
    week = F.col("week")

    def flag_issues(
        table_name: str, df: DataFrame, member: Column, is_wrong_report: Column
    ) -> DataFrame:
        return df.select(
            F.lit(table_name).alias("table_name"),
            *COMPANY_WEEK_KEYS,
            member.alias("member"),
            week.isNull().alias("null_week"),
            (size.isNull() | tier.isNull()).alias("null_size"),
            (tier != size_tier(size, settings.tier_bounds)).alias("wrong_tier"),
            is_wrong_report.alias("wrong_report"),
        )

    no_member, always_false = F.lit(""), F.lit(False)
    flagged = union_reports(
        [
            flag_issues("user_week_history", users, F.col("username"), always_false),
            flag_issues(
                "tier_week_history",
                tiers,
                no_member,
                tier_report_name(tier) != tiers.report,
            ),
            flag_issues("champion_week_history", champions, no_member, always_false),
        ]
    )
    issue_sums = [F.sum(issue).alias(issue) for issue in (*_ROW_ISSUES, "repeated_key")]
    week_range = F.max(week).cast("long") - F.min(week) + 1
    return (
        flagged.groupBy("table_name", *COMPANY_WEEK_KEYS, "member")
        .agg(
            *(F.count_if(issue).alias(issue) for issue in _ROW_ISSUES),
            F.greatest(F.count(week) - 1, F.lit(0)).alias("repeated_key"),
        )
        .groupBy("table_name", *COMPANY_WEEK_KEYS)
        .agg(*issue_sums)
        .groupBy("table_name", "company")
        .agg(*issue_sums, (week_range - F.count(week)).alias("missing_week"))
        .unpivot(["table_name", "company"], None, "issue", "findings")
        .filter(F.col("findings") > 0)
    )


def find_count_mismatches(users: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return the company weeks whose counts differ between the user table and the tier tables.

    A new company's first run is stored as week 1 in the tier tables but week 0 in the user table.
    Each gap column is the tier sum minus the user sum.
    """
    week = F.col("week")
    user_side = users.select(
        "company",
        F.when(week == 0, 1).otherwise(week).alias("week"),
        F.lit(False).alias("is_tier"),
        *((-F.col(name)).alias(name) for name in COUNTS),
    )
    tier_side = tiers.select(*COMPANY_WEEK_KEYS, F.lit(True).alias("is_tier"), *COUNTS)
    status = (
        F.when(F.every("is_tier"), "tier_only")
        .when(~F.some("is_tier"), "user_only")
        .when(F.greatest(*(F.abs(F.sum(name)) for name in COUNTS)) > 0, "differs")
    )
    return (
        user_side.unionByName(tier_side)
        .groupBy(*COMPANY_WEEK_KEYS)
        .agg(
            status.alias("status"),
            *(F.sum(name).alias(diff) for name, diff in zip(COUNTS, DIFF_COLUMNS)),
        )
        .filter(F.col("status").isNotNull())
    )


def flag_rerun_duplicates(users: DataFrame) -> DataFrame:
    """Flag duplicate weeks as ``is_copy`` and renumber ``week`` without them, keeping ``old_week``.

    A week is a duplicate if it has the same users and counts as the previous week and is not just
    a placeholder. The sets are compared without collecting them: they are equal when every member
    also appears in the previous week and both weeks have the same number of members.
    """
    week = F.col("week")
    member_cols = ["company", "username", *COUNTS]
    member_window = Window.partitionBy(member_cols).orderBy("week")
    company_window = Window.partitionBy("company").orderBy("week")
    is_duplicate = (
        F.col("all_repeat")
        & F.col("has_user")
        & F.col("members").eqNullSafe(F.lag("members").over(company_window))
    )
    cumulative_duplicates = F.count_if("is_copy").over(company_window).cast("int")
    week_flags = (
        users.select(*member_cols, "week")
        .distinct()
        .withColumn("repeats", (week - 1).eqNullSafe(F.lag(week).over(member_window)))
        .groupBy(*COMPANY_WEEK_KEYS)
        .agg(
            F.count("*").alias("members"),
            F.every("repeats").alias("all_repeat"),
            F.some(F.col("username") != PLACEHOLDER_USERNAME).alias("has_user"),
        )
        .withColumn("is_copy", is_duplicate)
        .select(
            *COMPANY_WEEK_KEYS,
            "is_copy",
            (week - cumulative_duplicates).alias("new_week"),
        )
    )
    return join_lookup(users, week_flags, COMPANY_WEEK_KEYS).select(
        *member_cols,
        *SIZES,
        week.alias("old_week"),
        F.col("new_week").alias("week"),
        "is_copy",
    )
