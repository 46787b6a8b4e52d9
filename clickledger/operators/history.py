"""Incrementally update the stored weekly histories with rows from the current run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.measures import COUNTS, SIZES
from clickledger.operators.frames import zero_fill_ints
from clickledger.operators.skew import join_lookup

COMPANY_KEYS = ("company",)


def latest_row_per_company(
    history: DataFrame, keys: Sequence[str] = COMPANY_KEYS
) -> DataFrame:
    """Return the week and sizes of each company's latest row, breaking ties by largest sizes."""
    return (
        history.filter(
            reduce(and_, (F.col(name).isNotNull() for name in (*keys, "week")))
        )
        .groupBy(*keys)
        .agg(F.max(F.struct("week", *SIZES)).alias("latest"))
        .select(*keys, "latest.*")
    )


def classify_companies(current: DataFrame, history: DataFrame) -> DataFrame:
    """Label companies new, returning or idle, with current event counts and last stored state."""
    active = current.groupBy("company").agg(F.sum("all_events").alias("window_events"))
    stored = latest_row_per_company(history).select(
        "company", *(F.col(name).alias(f"last_{name}") for name in ("week", *SIZES))
    )
    status = (
        F.when(F.col("last_week").isNull(), "new")
        .when(F.col("window_events").isNull(), "idle")
        .otherwise("returning")
    )
    return (
        active.join(stored, "company", "full")
        .select("company", status.alias("status"), "window_events", *stored.columns[1:])
        .transform(zero_fill_ints, ["window_events"])
    )


def _renumber_weeks(rows: DataFrame, first_week: int) -> DataFrame:
    week = F.coalesce("stored_week", F.lit(first_week - 1)) + F.col("week")
    return rows.withColumn("week", week).drop("stored_week")


def _join_companies(company_rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Left join on company using a sort-merge join.

    Both sides grow with the number of companies and have no hot key, so neither is broadcast.
    """
    return company_rows.join(companies.hint("merge"), "company", "left")


def continue_user_weeks(
    current: DataFrame, companies: DataFrame, first_week: int
) -> DataFrame:
    """Offset this run's user weeks by the company's ``stored_week``, or start at ``first_week``.

    The same join adds the other columns of ``companies``. A run has only a few users per company,
    so this uses a shuffle join rather than a broadcast.
    """
    rows = join_lookup(current, companies, COMPANY_KEYS, "left", broadcast=False)
    return _renumber_weeks(rows, first_week)


def continue_company_weeks(current: DataFrame, companies: DataFrame) -> DataFrame:
    """Offset this run's company weeks by ``stored_week``. New companies start at week 1."""
    return _renumber_weeks(_join_companies(current, companies), first_week=1)


def carry_forward_inactive(
    current: DataFrame, history: DataFrame, keys: Sequence[str] = COMPANY_KEYS
) -> DataFrame:
    """Return this run's company rows plus a zero-count row, with last sizes, per idle company.

    A single join finds the idle companies and offsets all weeks by the last stored week.
    """
    stored = latest_row_per_company(history, keys).select(
        *keys,
        F.col("week").alias("stored_week"),
        F.struct(*SIZES).alias("stored_sizes"),
    )
    sizes = F.when(F.col("week").isNull(), F.col("stored_sizes")).otherwise(
        F.struct(*SIZES)
    )
    return (
        current.join(stored, list(keys), "full")
        .withColumns({name: sizes[name] for name in SIZES})
        .fillna({"week": 1})
        .transform(zero_fill_ints, COUNTS)
        .transform(_renumber_weeks, first_week=1)
        .select(current.columns)
    )


def merge_history(
    history: DataFrame, current: DataFrame, sort_keys: Sequence[str] = ()
) -> DataFrame:
    """Union both inputs and drop exact duplicates. Not an upsert: rows sharing only a key are kept.

    If the result will be sorted, pass ``sort_keys`` so deduplication and sorting share one shuffle.
    """
    combined = history.unionByName(current.select(history.columns))
    return (
        combined.repartitionByRange(*sort_keys) if sort_keys else combined
    ).distinct()


def new_history_rows(history: DataFrame, current: DataFrame) -> DataFrame:
    """Return the rows that ``merge_history`` would add.

    Passing only the result of ``rows_after_stored_week`` as ``history`` is sufficient.
    """
    return current.select(history.columns).subtract(history)


def rows_after_stored_week(history: DataFrame, stored_weeks: DataFrame) -> DataFrame:
    """Return the rows after each company's ``stored_week``, which a later run could duplicate.

    Runs continue numbering from that week, so they never produce an earlier one.
    """
    is_after_stored = F.col("week") > F.coalesce("stored_week", F.lit(0))
    return (
        _join_companies(history, stored_weeks)
        .filter(is_after_stored)
        .select(history.columns)
    )


def last_weeks(rows: DataFrame) -> DataFrame:
    """Return each company's maximum ``week`` as ``stored_week``."""
    return rows.groupBy("company").agg(F.max("week").alias("stored_week"))


def restate_company_size(history: DataFrame, sizes: DataFrame) -> DataFrame:
    """Overwrite the sizes of the companies in ``sizes``; ``restated`` flags the changed rows."""
    current_sizes = sizes.select("company", F.struct(*SIZES).alias("current"))
    stored_sizes = F.struct(*SIZES)
    final_sizes = F.coalesce("current", stored_sizes)
    return join_lookup(history, current_sizes, COMPANY_KEYS, "left").select(
        *(
            final_sizes[name].alias(name) if name in SIZES else name
            for name in history.columns
        ),
        (~final_sizes.eqNullSafe(stored_sizes)).alias("restated"),
    )
