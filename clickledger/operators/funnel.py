"""Sign-in to confirmation funnel: conversion rate and time to convert."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.text import extract_company, matches
from clickledger.functions.times import time_bucket
from clickledger.operators.cleanse import filter_has_company
from clickledger.operators.skew import count_below, join_lookup
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize


def signin_delays(
    events: DataFrame, within_seconds: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count sign-ins by company and ``delay`` to the user's next confirmation.

    The delay is null if no confirmation follows within the limit. This is an as-of join over time
    buckets of ``within_seconds``. A confirmation can only match sign-ins in its own bucket or the
    previous one, so it is replicated to both, and no window spans more than two buckets of a user.
    """
    event_name = F.col("event_name")
    is_signin = matches(event_name, settings.signin_keyword)
    is_confirm = matches(event_name, settings.confirm_keyword)
    bucket = time_bucket(F.col("event_time"), within_seconds)
    buckets = F.when(F.col("confirms"), F.array(bucket - 1, bucket)).otherwise(
        F.array(bucket)
    )
    lookahead_window = (
        Window.partitionBy("username", "slot")
        .orderBy(F.desc("event_time"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_confirm = F.min(F.when(F.col("confirms"), F.col("event_time"))).over(
        lookahead_window
    )
    delay = F.col("delay")
    return (
        filter_has_company(events.filter(is_signin | is_confirm))
        .groupBy("username", "event_time")
        .agg(
            F.count_if(is_signin).alias("signins"), F.some(is_confirm).alias("confirms")
        )
        .withColumn("slot", F.explode(buckets))
        .withColumn("delay", (next_confirm - F.col("event_time")).cast("decimal(18,6)"))
        .filter((F.col("signins") > 0) & (F.col("slot") == bucket))
        .groupBy(
            extract_company(F.col("username")).alias("company"),
            F.when(delay <= within_seconds, delay).alias("delay"),
        )
        .agg(F.sum("signins").alias("count"))
    )


def conversion_funnel(
    events: DataFrame, within_seconds: int = 1800, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sign-ins, conversions and the exact median seconds to convert for each company.

    Delays are nearly all distinct, so Spark's built-in median would hold all of a company's delays
    in one task. The middle values are located by cumulative count instead.
    """
    delays = materialize(signin_delays(events, within_seconds, settings))
    delay = F.col("delay")
    count = F.col("count")
    converted = F.col("converted")
    company_totals = materialize(
        delays.groupBy("company").agg(
            F.sum(count).alias("signins"),
            F.sum(F.when(delay.isNotNull(), count).otherwise(0)).alias("converted"),
        )
    )
    ranked = count_below(
        delays.filter(delay.isNotNull()), ["company"], "delay", F.floor(delay)
    )
    is_middle = (2 * F.col("below") <= converted) & (
        2 * (F.col("below") + count) >= converted
    )
    medians = (
        join_lookup(ranked, company_totals, ["company"])
        .filter(is_middle)
        .groupBy("company")
        .agg(F.avg(delay).cast("double").alias("median_seconds"))
    )
    rates = company_totals.withColumn("conversion_rate", converted / F.col("signins"))
    return rates.join(medians, "company", "left")
