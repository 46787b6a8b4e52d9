"""Module adoption, abandonment and co-occurrence recommendations by company."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.operators.catalog import update_event_catalog
from clickledger.operators.cleanse import aggregate_per_user
from clickledger.operators.frames import rank_within, zero_fill_ints
from clickledger.operators.matrices import SparseMatrix
from clickledger.operators.periods import last_day
from clickledger.operators.sizing import company_user_counts
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize

COMPANY_MODULE_KEYS = ["company", "event_name"]


def used_modules(events: DataFrame) -> DataFrame:
    """Return the distinct (company, module) pairs, excluding null companies."""
    pairs = materialize(events.select(COMPANY_MODULE_KEYS).distinct())
    return pairs.filter(F.col("company").isNotNull())


def adoption_by_tier(
    events: DataFrame, stored_catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the company adoption rate and median days to adopt per module and size tier."""
    first_day = F.min("event_time").cast("date").alias("first_day")
    first_uses = materialize(
        aggregate_per_user(events, ["event_name"], [first_day]).drop("label")
    )
    attributed = first_uses.filter(F.col("company").isNotNull())
    company_sizes = materialize(company_user_counts(attributed, settings))

    days_to_adopt = F.datediff(
        "first_day", F.min("first_day").over(Window.partitionBy("company"))
    )
    adoptions = (
        attributed.groupBy(COMPANY_MODULE_KEYS)
        .agg(F.min("first_day").alias("first_day"))
        .withColumn("delay", days_to_adopt)
        .join(company_sizes, "company")
        .groupBy("event_name", "group_size")
        .agg(
            F.count("*").alias("adopters"),
            F.median("delay").alias("median_days_to_adopt"),
        )
    )
    # Collect the tiers into one small array, then explode it to one row per module and tier.
    tiers = (
        company_sizes.groupBy("group_size")
        .agg(F.count("*").alias("companies"))
        .agg(F.collect_list(F.struct("group_size", "companies")))
    )
    return (
        update_event_catalog(first_uses, stored_catalog)
        .withColumn("tiers", tiers.scalar())
        .select("event_name", F.inline("tiers"))
        .join(adoptions, ["event_name", "group_size"], "left")
        .transform(zero_fill_ints, ["adopters"])
        .select(
            "event_name",
            "group_size",
            "companies",
            "adopters",
            (F.col("adopters") / F.col("companies")).alias("adoption_rate"),
            "median_days_to_adopt",
        )
    )


def find_abandoned_modules(
    events: DataFrame, recent_days: int = 28, min_days_used: int = 3
) -> DataFrame:
    """Find modules that a still-active company used on several days but has not used recently."""
    usage = materialize(
        events.groupBy(*COMPANY_MODULE_KEYS, F.to_date("event_time").alias("day"))
        .count()
        .groupBy(COMPANY_MODULE_KEYS)
        .agg(
            F.count("*").alias("days_used"),
            F.sum("count").alias("total"),
            F.max("day").alias("last_used"),
        )
    )
    idle_days = F.col("idle_days")
    return (
        usage.filter(F.col("company").isNotNull())
        .withColumn("idle_days", F.datediff(last_day(usage, "last_used"), "last_used"))
        .withColumn(
            "is_active",
            F.min(idle_days).over(Window.partitionBy("company")) < recent_days,
        )
        .filter(
            F.col("is_active")
            & (idle_days >= recent_days)
            & (F.col("days_used") >= min_days_used)
        )
        .drop("is_active")
    )


def recommend_by_co_occurrence(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each company's top unused modules, scored by total co-occurrence with those it uses.

    The co-occurrence of two modules is the number of companies that use both.
    """
    usage = SparseMatrix.of(used_modules(events), "company", "event_name")
    # A large negative diagonal lets the score filter drop used modules without an anti join.
    co_occurrence = (usage.transposed() @ usage).with_diagonal(-1e30)
    unused = (
        (usage @ co_occurrence)
        .entries.toDF(*COMPANY_MODULE_KEYS, "score")
        .filter(F.col("score") > 0)
    )
    return rank_within(unused, "company", "score", "event_name", top_n).select(
        "company", "position", "event_name", F.col("score").cast("long")
    )
