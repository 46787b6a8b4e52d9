"""Maintain the product module catalog and find each company's unused modules.

``usage`` below is any table with one row per company and module, such as the company event counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.skew import (
    bucket_count,
    explode_buckets,
    hash_bucket,
    join_lookup,
)
from clickledger.sources.scratch import materialize

NAMES_PER_BLOCK = 2048


def update_event_catalog(events: DataFrame, stored_catalog: DataFrame) -> DataFrame:
    """Merge observed names into the catalog with an ``is_new`` flag. Names are never removed."""
    observed = events.select("event_name", F.lit(True).alias("is_new"))
    stored = stored_catalog.select("event_name", F.lit(False).alias("is_new"))
    return (
        observed.unionByName(stored)
        .groupBy("event_name")
        .agg(F.every("is_new").alias("is_new"))
    )


def find_unused_events(usage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the unused catalog names for each company in ``usage``, as ``non_click_event``.

    A per-company set difference generates only the returned pairs and avoids shuffling them.
    The catalog is hash-partitioned into blocks, which keeps each set small as the catalog grows.
    A row with a null event name includes its company without marking any module as used.
    """
    catalog = materialize(catalog)
    num_blocks = bucket_count(catalog.count(), NAMES_PER_BLOCK)
    block = hash_bucket(num_blocks, "event_name").alias("block")
    catalog_sets = catalog.groupBy(block).agg(
        F.collect_set("event_name").alias("offered")
    )

    usage = usage.filter(F.col("company").isNotNull()).select(
        "company", block, "event_name"
    )
    if num_blocks > 1:
        all_blocks = (
            usage.select("company")
            .distinct()
            .withColumn("block", explode_buckets(num_blocks))
        )
        usage = usage.unionByName(all_blocks, allowMissingColumns=True)
    used_sets = usage.groupBy("company", "block").agg(
        F.collect_set("event_name").alias("taken")
    )

    return join_lookup(used_sets, catalog_sets, ["block"]).select(
        "company",
        F.explode(F.array_except("offered", "taken")).alias("non_click_event"),
    )


def compute_catalog_coverage(
    usage: DataFrame, catalog: DataFrame, new_since: Column
) -> DataFrame:
    """Compute each company's catalog coverage and count modules first used since ``new_since``."""
    catalog_size = F.lit(catalog.count()).cast("long")
    return (
        usage.filter(F.col("company").isNotNull())
        .groupBy("company")
        .agg(
            F.count("*").alias("used_modules"),
            (catalog_size - F.count("*")).alias("unused_modules"),
            (F.count("*") / catalog_size).alias("coverage"),
            F.count_if(F.col("first_used") >= new_since).alias("new_modules"),
        )
    )
