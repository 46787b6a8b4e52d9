"""Backfill the output of all past weekly runs in a single pass over the log.

Each run depends on the previous one only through per-company running totals of users and runs.
Window functions over a company's runs compute these without a loop.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.measures import COUNTS, SIZES, event_count_aggs
from clickledger.functions.times import (
    WEEK,
    seconds_interval,
    time_literal,
    periods_between,
)
from clickledger.operators import engagement, sizing
from clickledger.operators.cleanse import aggregate_per_user, filter_has_company
from clickledger.operators.periods import assign_weekly_runs
from clickledger.operators.skew import join_lookup
from clickledger.operators.weeks import company_week_totals
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize

COMPANY_RUN_KEYS = ["company", "run_end"]


def user_runs(
    events: DataFrame, end: datetime | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate ``COUNTS`` per user and weekly run, excluding events between run windows."""
    covered = assign_weekly_runs(
        filter_has_company(events), end, settings.window_days
    ).filter("covered")
    return materialize(
        aggregate_per_user(covered, ["run_end"], event_count_aggs(settings)).drop(
            "label"
        )
    )


def replay_company_runs(
    activity: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a tier row per run and active company, including its week in the user history."""
    new_user_counts = (
        sizing.drop_placeholder_users(activity, settings.placeholder_match)
        .groupBy("company", "username")
        .agg(F.min("run_end").alias("run_end"))
        .groupBy(COMPANY_RUN_KEYS)
        .agg(F.count("*").alias("newcomers"))
    )
    company_window = Window.partitionBy("company").orderBy("run_end")
    run_index = F.row_number().over(company_window) - 1
    user_table_week = run_index + settings.first_user_week
    return (
        company_week_totals(activity, COMPANY_RUN_KEYS)
        .join(new_user_counts, COMPANY_RUN_KEYS, "left")
        .select(
            *COMPANY_RUN_KEYS,
            user_table_week.alias("user_table_week"),
            F.when(run_index == 0, 1).otherwise(user_table_week).alias("week"),
            *COUNTS,
            F.sum("newcomers").over(company_window).alias("number_of_user"),
        )
        .transform(sizing.with_tier, settings)
    )


def replay_user_rows(activity: DataFrame, company_runs: DataFrame) -> DataFrame:
    """Build the user history that corresponds to the output of ``replay_company_runs``."""
    run_lookup = company_runs.select(
        *COMPANY_RUN_KEYS, *SIZES, F.col("user_table_week").alias("week")
    )
    return join_lookup(activity, run_lookup, COMPANY_RUN_KEYS).drop("run_end")


def replay_champion_runs(
    activity: DataFrame,
    routes: DataFrame,
    end: datetime | None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a row per routed champion and run, from its first active run through ``end``."""
    scored = engagement.score_users(activity, settings, COMPANY_RUN_KEYS)
    engaged = engagement.select_engaged_users(
        scored, settings.engaged_score, COMPANY_RUN_KEYS
    )
    sizes = sizing.override_company_size(
        sizing.active_user_counts(activity, COMPANY_RUN_KEYS), settings
    )
    totals = company_week_totals(engaged, COMPANY_RUN_KEYS).join(
        sizes, COMPANY_RUN_KEYS
    )

    # Expand each active run to cover the inactive runs after it, forward-filling its sizes.
    company_window = Window.partitionBy("company").orderBy("run_end")
    next_active = F.coalesce(
        F.lead("run_end").over(company_window),
        time_literal(end) + seconds_interval(WEEK),
    )
    run_end = F.col("run_end")
    idle_runs = F.col("idle_runs")
    return (
        sizing.split_by_company(totals, routes)
        .withColumn("runs", periods_between(run_end, next_active, WEEK))
        .withColumn(
            "week",
            periods_between(F.first(run_end).over(company_window), run_end, WEEK) + 1,
        )
        .withColumn("idle_runs", F.explode(F.sequence(F.lit(0), F.col("runs") - 1)))
        .select(
            (run_end + seconds_interval(idle_runs * WEEK)).alias("run_end"),
            "company",
            "report",
            (F.col("week") + idle_runs).cast("int").alias("week"),
            *(
                F.when(idle_runs == 0, F.col(name)).otherwise(0).alias(name)
                for name in COUNTS
            ),
            "group_size",
            "number_of_user",
        )
    )
