"""Approximate aggregations that use bounded-size sketches to avoid shuffling every value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.measures import QUARTILES, unpivot_counts
from clickledger.functions.times import trunc_to_week, trunc_to_month
from clickledger.operators.cleanse import aggregate_per_user, filter_has_company
from clickledger.operators.sizing import attach_company_size, company_user_counts
from clickledger.operators.skew import (
    bucket_count,
    explode_buckets,
    hash_bucket,
    join_lookup,
)
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize

# Sketches of 2**13 entries have a standard error of about 1.1%, and are exact for small sets.
SKETCH_BITS = 13
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A frequent-items sketch of this size has a count error below 0.04% of the total count.
TRACKED_VALUES = 10_000
MERGE_FAN_IN = 256
MODULES_PER_TILE = 64


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the exact ``events`` count and a HyperLogLog user ``sketch`` per company and day."""
    day = F.to_date("event_time").alias("day")
    return (
        aggregate_per_user(
            filter_has_company(events), [day], [F.count("*").alias("events")]
        )
        .groupBy("company", "day")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_agg("username", SKETCH_BITS).alias("sketch"),
        )
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches from multiple loads into one row per company and day."""
    aggs = F.sum("events").alias("events"), F.hll_union_agg("sketch").alias("sketch")
    return sketches.groupBy("company", "day").agg(*aggs)


def users_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, monthly and all-time distinct users, per company and in total.

    Total rows have a null company. No user belongs to two companies, so the per-company
    estimates are additive.
    """
    period_starts = {
        "week": trunc_to_week(F.col("day")),
        "month": trunc_to_month(F.col("day")),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    ]
    period_keys = ["period", "period_start"]
    approx_users = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users")
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy(*period_keys, "company")
        .agg(F.sum("events").alias("events"), approx_users)
        .groupingSets([[*period_keys, "company"], period_keys], *period_keys, "company")
        .agg(F.sum("events").alias("events"), F.sum("users").alias("approx_users"))
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the user sets for every pair of modules.

    Events are aggregated into one theta sketch per module. A tiled self-join then pairs the
    modules, so each sketch is shuffled once per tile rather than once per pair.
    """
    # Hash usernames because sketches ignore the empty string, which is a valid username.
    sketch = F.theta_sketch_agg(F.xxhash64("username"), SKETCH_BITS)
    module_sketches = materialize(
        events.groupBy("event_name").agg(
            sketch.alias("sketch"), F.theta_sketch_estimate(sketch).alias("users")
        )
    )
    num_tiles = bucket_count(module_sketches.count(), MODULES_PER_TILE)
    tiled = module_sketches.select(
        "*", hash_bucket(num_tiles, "event_name"), explode_buckets(num_tiles)
    )
    left = tiled.toDF("module_a", "sketch_a", "users_a", "tile_a", "tile_b")
    right = tiled.toDF("module_b", "sketch_b", "users_b", "tile_b", "tile_a")

    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.col("users_a") + F.col("users_b") - F.col("approx_both")
    return (
        left.repartition(num_tiles * num_tiles, "tile_a", "tile_b")
        .join(right, ["tile_a", "tile_b"])
        .filter(F.col("module_a") < F.col("module_b"))
        .withColumn("approx_both", F.least(intersection_size, "users_a", "users_b"))
        .select(
            "module_a", "module_b", union_size.alias("approx_either"), "approx_both"
        )
    )


def tier_quartiles(user_weeks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate the quartiles of each count metric across users, per tier and relative week."""
    user_weeks = materialize(user_weeks)
    quartiles = F.percentile_approx("value", QUARTILES, QUANTILE_ACCURACY)
    return (
        attach_company_size(user_weeks, company_user_counts(user_weeks, settings))
        .select("group_size", "week", unpivot_counts())
        .groupBy("group_size", "week", "metric")
        .agg(
            F.count("*").alias("user_weeks"),
            *(quartiles[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))),
        )
    )


def frequent_values(events: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the raw property values with an estimated share of at least ``min_share``.

    Each task builds one sketch of value hashes, so sketch size is independent of value length
    and the long tail of free text is never shuffled. Sketches are merged in two stages so that
    no task receives them all. A second scan recovers the original values of the heavy hitters.
    """
    top_k = min(math.ceil(1 / min_share), TRACKED_VALUES)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_VALUES}), {top_k})"
    hashed_values = events.filter(F.col("properties_value").isNotNull()).select(
        "properties_value", F.xxhash64("properties_value").alias("digest")
    )
    heavy_hitters = (
        hashed_values.withColumn("branch", F.spark_partition_id() % MERGE_FAN_IN)
        .groupBy("branch")
        .agg(
            F.expr(f"approx_top_k_accumulate(digest, {TRACKED_VALUES})").alias(
                "sketch"
            ),
            F.count("*").alias("values"),
        )
        # Group by a constant so that empty input yields no rows rather than an empty sketch.
        .groupBy(F.lit("all"))
        .agg(F.expr(top_k_expr).alias("top"), F.sum("values").alias("all_values"))
        .select(F.inline("top").alias("digest", "approx_total"), "all_values")
        .filter(F.col("approx_total") >= min_share * F.col("all_values"))
    )
    return (
        join_lookup(hashed_values, heavy_hitters, ["digest"]).drop("digest").distinct()
    )
