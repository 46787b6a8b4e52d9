"""Apply corrections to the stored user and tier histories while keeping them consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.measures import SIZES
from clickledger.operators import sizing
from clickledger.operators.history import merge_history
from clickledger.operators.skew import join_lookup
from clickledger.operators.weeks import (
    COMPANY_WEEK_KEYS,
    USER_WEEK_KEYS,
    company_week_totals,
)
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize


def flag_tier_duplicates(
    tier_history: DataFrame, flagged_users: DataFrame
) -> DataFrame:
    """Add ``is_copy`` and ``old_week``, and renumber ``week`` to match the user history.

    Tier week 1 is never flagged as a duplicate, because it also holds user week 0.
    """
    duplicates = flagged_users.filter("is_copy").groupBy("company")
    duplicates = duplicates.agg(F.collect_set("old_week").alias("copies"))
    week = F.col("week")
    duplicate_weeks = F.coalesce("copies", F.array())
    return (
        tier_history.join(duplicates, "company", "left")
        .withColumn("old_week", week)
        .withColumn(
            "is_copy",
            ((week != 1) & F.array_contains(duplicate_weeks, week)).eqNullSafe(True),
        )
        .withColumn(
            "week", week - F.size(F.filter(duplicate_weeks, lambda x: x < week))
        )
        .drop("copies")
    )


def remove_users_from_histories(
    retained: DataFrame,
    removed: DataFrame,
    tier_history: DataFrame,
    settings: Settings = DEFAULTS,
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the user and tier histories from the ``retained`` user rows, without ``removed``.

    For each company that loses a row, weekly sizes are recomputed from its cumulative user count,
    and the tier rows for all its user weeks are rebuilt. Other companies are unchanged.
    """
    affected_companies = materialize(removed.select("company").distinct())
    affected_rows = materialize(
        join_lookup(retained, affected_companies, ["company"], "left_semi")
    )
    new_user_counts = (
        sizing.drop_placeholder_users(affected_rows)
        .groupBy(*sizing.ROSTER_KEYS)
        .agg(F.min("week").alias("week"))
        .groupBy(*COMPANY_WEEK_KEYS)
        .count()
    )
    cumulative_users = F.sum(F.zeroifnull("count")).over(
        Window.partitionBy("company").orderBy("week")
    )
    totals = company_week_totals(affected_rows).join(
        new_user_counts, list(COMPANY_WEEK_KEYS), "left"
    )
    totals = materialize(
        sizing.with_tier(
            totals.withColumn("number_of_user", cumulative_users), settings
        )
    )
    resized = join_lookup(
        affected_rows.drop(*SIZES),
        totals.select(*COMPANY_WEEK_KEYS, *SIZES),
        COMPANY_WEEK_KEYS,
    )

    tier_week = F.when(F.col("week") == 0, 1).otherwise(F.col("week"))
    affected_weeks = totals.select(*COMPANY_WEEK_KEYS).union(
        removed.select(*COMPANY_WEEK_KEYS)
    )
    stale_tier_keys = affected_weeks.withColumn("week", tier_week).distinct()
    return (
        merge_history(
            join_lookup(retained, affected_companies, ["company"], "left_anti"),
            resized,
            USER_WEEK_KEYS,
        ),
        merge_history(
            tier_history.join(stale_tier_keys, list(COMPANY_WEEK_KEYS), "left_anti"),
            sizing.split_by_tier(totals.withColumn("week", tier_week)),
        ),
    )
