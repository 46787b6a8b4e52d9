"""Helpers for combining, filling and sorting report DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_reports(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def merge_metrics(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner join the DataFrames on ``keys``. Each should have one row per key."""
    return reduce(lambda left, right: left.join(right, list(keys)), dfs)


def zero_fill_ints(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0 in ``columns`` and cast them to bigint."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(0)).cast("long") for name in columns}
    )


def sort_events(events: DataFrame, ascending: bool = True) -> DataFrame:
    """Sort events by time, then message ID or username, so a hot timestamp can span partitions."""
    tie_break = "messageid" if "messageid" in events.columns else "username"
    return events.orderBy(["event_time", tie_break], ascending=ascending)


def sort_report(
    df: DataFrame,
    keys: Sequence[str] = ("company", "week", "username"),
    tasks: int | None = None,
) -> DataFrame:
    """Sort a report by company and numeric week. The username lets a large company span partitions.

    Range partitioning samples keys for each of the ``tasks`` output partitions, which defaults to
    the number of shuffle partitions.
    """
    if tasks is None:
        return df.orderBy(*keys)
    return df.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)


def rank_within(
    df: DataFrame,
    group_col: str,
    measure_col: str,
    tie_break: str,
    top_n: int | None = None,
) -> DataFrame:
    """Add ``position``, the row number within each group by descending ``measure_col``.

    With ``top_n``, Spark limits each group before the shuffle, so groups can be of any size.
    """
    rank_window = Window.partitionBy(group_col).orderBy(F.desc(measure_col), tie_break)
    ranked = df.withColumn("position", F.row_number().over(rank_window))
    return ranked if top_n is None else ranked.filter(F.col("position") <= top_n)


def order_by_frequency(counts: DataFrame) -> DataFrame:
    """Rank each company's modules by descending usage. Expects one row per company and module."""
    return rank_within(counts, "company", "total", "event_name")
