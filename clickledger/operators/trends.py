"""Trends in company usage and size over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.measures import (
    COUNTS,
    size_tier,
    rollup_count_aggs,
    event_count_aggs,
)
from clickledger.functions.times import trunc_to_week, trunc_to_month
from clickledger.operators.cleanse import aggregate_per_user, filter_has_company
from clickledger.operators.periods import last_day
from clickledger.operators.skew import join_lookup
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize


def cohort_comparison(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare reach and activity per calendar week between champion users and all other users."""
    week = trunc_to_week(F.col("event_time")).alias("week_start")
    keys = ["week_start", "label"]
    users = materialize(
        aggregate_per_user(
            filter_has_company(events), [week], event_count_aggs(settings), settings
        )
    )
    company_counts = users.groupBy(keys).agg(
        F.count_distinct("company").alias("companies")
    )
    activity = users.groupBy(keys).agg(
        F.count("*").alias("users"),
        *rollup_count_aggs(),
        F.median("all_events").alias("median_user_events"),
        (F.count_if(F.col("amount_of_submitted") > 0) / F.count("*")).alias(
            "submitter_share"
        ),
    )
    return company_counts.join(activity, keys)


def tier_periods(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build each company's tier history (SCD Type 2), with an event count per validity period."""
    events = filter_has_company(events)
    first_seen = F.min("event_time").alias("valid_from")
    users = materialize(
        aggregate_per_user(events, [], [first_seen, F.count("*").alias("count")])
    )
    new_user_counts = users.groupBy("company", "valid_from").count()
    company_window = Window.partitionBy("company").orderBy("valid_from")
    tier = F.col("group_size")
    # This many rows suffice to reach the top tier; Spark drops the rest before the shuffle.
    max_rows_per_company = max(settings.tier_bounds, default=0) + 1
    periods = (
        new_user_counts.withColumn("arrival", F.row_number().over(company_window))
        .filter(F.col("arrival") <= max_rows_per_company)
        .withColumn("users_at_start", F.sum("count").over(company_window))
        .withColumn(
            "group_size", size_tier(F.col("users_at_start"), settings.tier_bounds)
        )
        .withColumn("is_new_tier", ~tier.eqNullSafe(F.lag(tier).over(company_window)))
        .filter("is_new_tier")
        .withColumn("valid_to", F.lead("valid_from").over(company_window))
        .select("company", "group_size", "valid_from", "valid_to", "users_at_start")
    )
    event_time = F.col("event_time")
    valid_to = F.col("valid_to")
    return (
        join_lookup(
            events.select("company", "event_time"), periods, ["company"], counts=users
        )
        .filter(
            (event_time >= F.col("valid_from"))
            & (valid_to.isNull() | (event_time < valid_to))
        )
        .groupBy(periods.columns)
        .agg(F.count("*").alias("events"))
    )


def week_trends(tier_history: DataFrame) -> DataFrame:
    """Build each company's weekly series across tiers, with growth and a 4-week moving average."""
    company_window = Window.partitionBy("company").orderBy(F.col("week").cast("long"))
    event_count = F.col("all_events")
    tier = F.col("group_size")
    is_consecutive = F.lag("week").over(company_window) + 1 == F.col("week")
    return (
        tier_history.filter(F.col("week").isNotNull())
        .groupBy("company", "week")
        .agg(F.sum(event_count).alias("all_events"), F.max(tier).alias("group_size"))
        .withColumn(
            "previous_events",
            F.when(is_consecutive, F.lag(event_count).over(company_window)),
        )
        .withColumns(
            {
                "growth": F.try_divide(event_count, "previous_events") - 1,
                "moving_average": F.avg(event_count).over(
                    company_window.rangeBetween(-3, 0)
                ),
                "running_events": F.sum(event_count).over(company_window),
                "tier_changed": F.coalesce(
                    tier != F.lag(tier).over(company_window), F.lit(False)
                ),
            }
        )
    )


def monthly_rollup(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Roll up usage by month, tier and company, with subtotals and exact distinct user counts.

    Each user belongs to one company, so monthly user counts are additive across companies. The
    grand total counts each user in their first month, so no level needs its own distinct count.
    """
    month = trunc_to_month(F.col("event_time")).alias("month_start")
    is_first_month = (
        F.row_number().over(Window.partitionBy("username").orderBy("month_start")) == 1
    )
    company_size = F.sum("new_users").over(Window.partitionBy("company"))
    rollup_cols = ("month_start", "group_size", "company")
    rollup_level = F.bit_count(F.grouping_id())
    return (
        aggregate_per_user(
            filter_has_company(events), [month], event_count_aggs(settings)
        )
        .withColumn("is_first", is_first_month)
        .groupBy("company", "month_start")
        .agg(
            F.count("*").alias("users"),
            F.count_if("is_first").alias("new_users"),
            *rollup_count_aggs(),
        )
        .withColumn("group_size", size_tier(company_size, settings.tier_bounds))
        .rollup(*rollup_cols)
        .agg(
            F.lit(["company", "tier", "month", "total"])[rollup_level].alias("level"),
            F.when(rollup_level == 3, F.sum("new_users"))
            .otherwise(F.sum("users"))
            .alias("users"),
            *rollup_count_aggs(),
        )
        .select("level", *rollup_cols, "users", *COUNTS)
    )


def company_days(events: DataFrame) -> DataFrame:
    """Materialize the ``events`` count per company and ``day``, including the null company."""
    day = F.to_date("event_time").alias("day")
    return materialize(events.groupBy("company", day).agg(F.count("*").alias("events")))


def usage_anomalies(
    events: DataFrame, baseline_weeks: int = 6, z_threshold: int = 3
) -> DataFrame:
    """Return the days on which a company's event count is a z-score outlier.

    The baseline is the same weekday in the previous ``baseline_weeks`` weeks. Each active day is
    exploded to the later days whose baseline includes it, so inactive days count as zeros without
    needing rows. The comparison uses whole numbers scaled by ``baseline_weeks``, so rounding
    cannot misclassify a day that is exactly at the threshold.
    """
    daily_counts = company_days(events)
    first_scored_day = F.date_add(
        F.min("day").over(Window.partitionBy("company")), 7 * baseline_weeks
    )
    is_same_day = F.col("days_ahead") == 0
    baseline_events = (
        F.when(is_same_day, 0).otherwise(F.col("events")).cast("decimal(14,0)")
    )
    baseline_sum = F.col("total")
    scaled_variance = F.col("spread")
    scaled_deviation = baseline_weeks * F.col("events") - baseline_sum
    return (
        daily_counts.filter(F.col("company").isNotNull())
        .withColumn("first_judged", first_scored_day)
        .withColumn(
            "days_ahead",
            F.explode(F.sequence(F.lit(0), F.lit(7 * baseline_weeks), F.lit(7))),
        )
        .withColumn("activity_date", F.date_add("day", "days_ahead"))
        .filter(
            F.col("activity_date").between(
                F.col("first_judged"), last_day(daily_counts, "day")
            )
        )
        .groupBy("company", "activity_date")
        .agg(
            F.sum(F.when(is_same_day, F.col("events")).otherwise(0)).alias("events"),
            F.sum(baseline_events).alias("total"),
            F.sum(baseline_events * baseline_events).alias("squares"),
        )
        .withColumn(
            "spread", baseline_weeks * F.col("squares") - baseline_sum * baseline_sum
        )
        .filter(
            (scaled_variance > 0)
            & (scaled_deviation * scaled_deviation > z_threshold**2 * scaled_variance)
        )
        .select(
            "company",
            "activity_date",
            "events",
            (baseline_sum.cast("double") / baseline_weeks).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_weeks).alias("baseline_stddev"),
            (scaled_deviation.cast("double") / F.sqrt(scaled_variance)).alias(
                "z_score"
            ),
        )
    )
