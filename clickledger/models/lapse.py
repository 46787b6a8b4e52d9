"""Predict which recently active users will be inactive for the next two weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.measures import event_count_aggs
from clickledger.functions.times import date_literal
from clickledger.models.logistic import fit_probability
from clickledger.operators.cleanse import aggregate_per_user
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize

LOOK_BACK_DAYS = 28
HORIZON_DAYS = 14
# Cutoffs are measured in days before the end of the log. All training labels are known by the
# test cutoff, which prevents leakage.
TEST_CUTOFF = HORIZON_DAYS
LAST_TRAINING_CUTOFF = 2 * HORIZON_DAYS


def _explode_cutoffs(daily_counts: DataFrame) -> DataFrame:
    """Explode each user-day into one row per applicable ``cutoff``, with its ``age`` in days.

    Training cutoffs are a week apart, going back until the lookback window covers the first day.
    """
    min_date, max_date = daily_counts.agg(F.min("day"), F.max("day")).first()
    span_days = (max_date - min_date).days if max_date else 0
    earliest_cutoff = max(LAST_TRAINING_CUTOFF, span_days - LOOK_BACK_DAYS + 7)
    days_ago = F.datediff(date_literal(max_date), "day")
    cutoff = F.col("cutoff")
    week_offset = days_ago - days_ago % 7
    cutoffs = F.sequence(
        week_offset - LOOK_BACK_DAYS + 7, week_offset + HORIZON_DAYS, F.lit(7)
    )
    return (
        daily_counts.withColumn("cutoff", F.explode(cutoffs))
        .filter(
            (cutoff == TEST_CUTOFF)
            | cutoff.between(LAST_TRAINING_CUTOFF, earliest_cutoff)
        )
        .withColumn("age", days_ago - cutoff)
    )


def predict_lapses(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return predicted and actual lapses for users active in the 28 days before the test cutoff."""
    day = F.to_date("event_time").alias("day")
    daily_counts = materialize(
        aggregate_per_user(events, [day], event_count_aggs(settings)).drop("label")
    )

    # Age 0 is the last day before a cutoff; negative ages fall after it.
    age, is_past = F.col("age"), F.col("age") >= 0
    prior_events = F.sum(F.when(is_past, F.col("all_events")))
    features = {
        "events": prior_events,
        "confirmations": F.sum(F.when(is_past, F.col("amount_of_submitted"))),
        "days": F.count_if(is_past),
        "days_last_week": F.count_if(age.between(0, 6)),
        "days_week_before": F.count_if(age.between(7, 13)),
        "days_silent": F.min(F.when(is_past, age)),
        "days_known": F.max(age),
    }
    examples = materialize(
        _explode_cutoffs(daily_counts)
        .filter(F.col("company").isNotNull())
        .groupBy("username", "company", "cutoff")
        .agg(
            prior_events.alias("prior_events"),
            F.every(is_past).alias("outcome"),
            *(F.log1p(feature).alias(name) for name, feature in features.items()),
        )
        .filter(F.col("prior_events") > 0)
    )
    is_test = F.col("cutoff") == TEST_CUTOFF
    probability = fit_probability(examples.filter(~is_test), list(features))
    return examples.filter(is_test).select(
        "username",
        "company",
        "prior_events",
        F.col("outcome").alias("lapsed"),
        probability.alias("lapse_probability"),
    )
