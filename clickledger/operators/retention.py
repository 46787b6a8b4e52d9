"""User retention metrics. Window functions run over a user's days or weeks, never over events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.times import trunc_to_week
from clickledger.operators.cleanse import aggregate_per_user, filter_has_company
from clickledger.operators.frames import zero_fill_ints
from clickledger.operators.periods import last_day
from clickledger.operators.weeks import COMPANY_WEEK_KEYS, PLACEHOLDER_USERNAME
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize

ROLLING_DAYS = (1, 7, 28)


def rolling_users(events: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day distinct user counts per company and day.

    On any date, a user is represented only by their latest active day. Users can therefore be
    summed by the age of that day, which avoids a distinct count for each period.
    """
    user_days = materialize(
        aggregate_per_user(events, [F.to_date("event_time").alias("day")], []).drop(
            "label"
        )
    )
    next_active_day = F.lead("day").over(Window.partitionBy("username").orderBy("day"))
    valid_until = F.coalesce(F.date_sub(next_active_day, 1), last_day(user_days, "day"))
    max_age = F.least(F.datediff(valid_until, "day"), F.lit(max(ROLLING_DAYS) - 1))
    user_count_aggs = [
        F.sum(F.when(F.col("age") < days, F.col("count")).otherwise(0)).alias(
            f"users_{days}d"
        )
        for days in ROLLING_DAYS
    ]
    return (
        user_days.filter(F.col("company").isNotNull())
        .withColumn("greatest_age", max_age)
        .groupBy("company", "day", "greatest_age")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), "greatest_age")))
        .groupBy("company", F.date_add("day", "age").alias("activity_date"))
        .agg(*user_count_aggs)
        .withColumn("stickiness", F.col("users_1d") / F.col("users_28d"))
    )


def retention_cohorts(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute weekly retention for cohorts of users first seen in the same calendar week."""
    week = trunc_to_week(F.col("event_time")).alias("week")
    cohort_keys = ["label", "cohort_week"]
    active_counts = materialize(
        aggregate_per_user(filter_has_company(events), [week], [], settings)
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("username")))
        .groupBy(*cohort_keys, "week")
        .agg(F.count("*").alias("active_users"))
    )
    weeks_to_date = (
        F.datediff(last_day(active_counts, "week"), "cohort_week") / 7
    ).cast("int")
    return (
        active_counts.filter(F.col("week") == F.col("cohort_week"))
        .select(
            *cohort_keys,
            F.explode(F.sequence(F.lit(0), weeks_to_date)).alias("weeks_later"),
            F.col("active_users").alias("cohort_users"),
        )
        .withColumn("week", F.date_add("cohort_week", F.col("weeks_later") * 7))
        .join(active_counts, [*cohort_keys, "week"], "left")
        .transform(zero_fill_ints, ["active_users"])
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
        .drop("week")
    )


def user_lifecycle_counts(user_weeks: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed users per company week. Assumes no missing weeks."""
    weeks_away = F.col("weeks_away")
    previous_week = F.lag("week").over(
        Window.partitionBy("company", "username").orderBy("week")
    )
    is_real_user = F.col("username") != PLACEHOLDER_USERNAME
    previous_active = F.lag("active", default=0).over(
        Window.partitionBy("company").orderBy("week")
    )
    return (
        user_weeks.withColumn("weeks_away", F.col("week") - previous_week - 1)
        .groupBy(*COMPANY_WEEK_KEYS)
        .agg(
            F.count_if(is_real_user).alias("active"),
            F.count_if(is_real_user & weeks_away.isNull()).alias("new_users"),
            F.count_if(is_real_user & (weeks_away == 0)).alias("retained_users"),
            F.count_if(is_real_user & (weeks_away > 0)).alias("returned_users"),
        )
        .withColumn("lapsed_users", previous_active - F.col("retained_users"))
        .drop("active")
    )
