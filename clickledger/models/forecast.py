"""Forecast next week's events per company with exponential smoothing tuned on earlier weeks.

Weeks are indexed backwards: week 0 is the last seven days of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.periods import last_day
from clickledger.operators.trends import company_days
from clickledger.sources.scratch import materialize

# Candidate factors by which a week's weight decays per week of age.
DECAYS = (0.2, 0.35, 0.5, 0.65, 0.8, 0.95)
# The median minimizes absolute error and lies below the mean for bursty counts, so the level is
# reduced by one of these multiples of its square root.
DISCOUNTS = (0.0, 0.25, 0.5, 1.0)
# Fallback decay and discount when the log is too short for a backtest.
DEFAULT_PARAMS = (0.5, 0.0)


def _events_in_week(week: Column) -> Column:
    return F.coalesce(F.try_element_at("weeks", week), F.lit(0))


def _smoothed_level(week: Column, decay: Column) -> Column:
    """Return the exponentially weighted mean of the company's weekly counts before ``week``."""

    def add_weighted_count(acc: Column, entry: Column) -> Column:
        age = entry["key"] - week - 1
        return acc + F.when(age >= 0, entry["value"] * decay**age).otherwise(0.0)

    weighted_sum = F.aggregate(F.map_entries("weeks"), F.lit(0.0), add_weighted_count)
    return weighted_sum * (1 - decay) / (1 - decay ** (F.col("oldest_week") - week))


def _forecast(discount: Column) -> Column:
    return F.greatest(F.col("level") - discount * F.sqrt("level"), F.lit(0.0))


def _tune(series: DataFrame, backtest_weeks: int) -> tuple[float, float]:
    """Grid search decay and discount to minimize absolute error on the weeks before the last."""
    week = F.col("week")
    error = F.abs(_forecast(F.col("discount")) - _events_in_week(week))
    best_params = (
        series.withColumn(
            "week", F.explode(F.sequence(F.lit(1), F.lit(backtest_weeks)))
        )
        .filter(week < F.col("oldest_week"))
        .withColumn("decay", F.explode(F.lit(list(DECAYS))))
        .withColumn("level", _smoothed_level(week, F.col("decay")))
        .withColumn("discount", F.explode(F.lit(list(DISCOUNTS))))
        .groupBy("decay", "discount")
        # Sum integer thousandths so that the result does not depend on summation order.
        .agg(F.sum(F.floor(error * 1000)).alias("error"))
        .orderBy("error", "decay", "discount")
        .first()
    )
    return (best_params.decay, best_params.discount) if best_params else DEFAULT_PARAMS


def forecast_last_week(events: DataFrame, backtest_weeks: int = 4) -> DataFrame:
    """Forecast each company's last seven days from all earlier weeks, alongside actual counts.

    Smoothing parameters are tuned by forecasting each of the ``backtest_weeks`` before those days.
    """
    daily_counts = company_days(events)
    week = (
        F.floor(F.datediff(last_day(daily_counts, "day"), "day") / 7)
        .cast("int")
        .alias("week")
    )
    events_by_week = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("week", "events")))
    )
    series = materialize(
        daily_counts.filter(F.col("company").isNotNull())
        .groupBy("company", week)
        .agg(F.sum("events").alias("events"))
        .groupBy("company")
        .agg(events_by_week.alias("weeks"), F.max("week").alias("oldest_week"))
        .filter(F.col("oldest_week") > 0)
    )
    decay, discount = _tune(series, backtest_weeks)
    return series.withColumn("level", _smoothed_level(F.lit(0), F.lit(decay))).select(
        "company",
        _events_in_week(F.lit(1)).alias("previous_events"),
        _events_in_week(F.lit(0)).alias("actual_events"),
        _forecast(F.lit(discount)).alias("forecast_events"),
    )
