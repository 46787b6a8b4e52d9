"""Approximate queries with stated error bounds, at a fraction of the cost of exact ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.times import is_in_dates
from clickledger.operators import adoption, similarity, sketches, weeks
from clickledger.operators.cleanse import cleanse_events
from clickledger.plans.job import Run, read_events
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources import schemas
from clickledger.sources.partitioned import (
    PartitionedTable,
    week_partition_expr,
    week_of,
)
from clickledger.sources.scratch import materialize
from clickledger.sources.versions import Version, VersionedFolder

USER_SKETCHES = schemas.schema_of(
    company=schemas.TEXT, day=schemas.DATE, events=schemas.BIGINT, sketch=schemas.BINARY
)


def approx_active_users(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = DEFAULTS,
    load_id: str | None = None,
) -> DataFrame:
    """Store a user sketch per company and day, and estimate weekly, monthly and all-time users.

    Without a ``load_id``, the log must contain complete days, whose sketches are overwritten.
    With one, it must contain only unprocessed events, which are merged in once per ``load_id``.
    """
    run = Run(spark, source, destination, settings)
    folder = VersionedFolder(spark, f"{run.destination}/user_sketches")
    table = PartitionedTable(
        folder,
        "sketches",
        ("company", "day"),
        USER_SKETCHES,
        week_partition_expr("day"),
    )
    new_sketches_df = sketches.daily_user_sketches(
        cleanse_events(run.log, run.settings)
    )

    def merge_incremental_load(version: Version) -> None:
        load_df = materialize(new_sketches_df)
        table.replace(
            version, sketches.merge_sketches(load_df.union(table.read_around(load_df)))
        )

    if load_id is not None:
        folder.once(f"load-{load_id}", merge_incremental_load)
    else:
        log_days_df = run.log.select(F.to_date("originaltimestamp")).distinct()
        days = (
            [day for (day,) in log_days_df.collect() if day] if folder.latest() else []
        )
        affected_weeks = set(map(week_of, days))
        unchanged_df = table.read(affected_weeks.__contains__).filter(
            ~is_in_dates(F.col("day"), days)
        )
        with folder.writing("whole") as version:
            table.replace(version, new_sketches_df.union(unchanged_df), affected_weeks)
    return sketches.users_per_period(table.read())


def approx_module_audience_overlap(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the intersection and union sizes of the user sets for each pair of modules."""
    return sketches.audience_overlap(read_events(spark, source, settings))


def approx_activity_quartiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate activity quartiles per tier, as benchmarks for companies with too few users."""
    user_weeks_df = weeks.user_week_activity(
        read_events(spark, source, settings), settings
    )
    return sketches.tier_quartiles(user_weeks_df, settings)


def approx_frequent_values(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find frequent raw property values: all with a share of at least 0.2%, none below 0.1%."""
    return sketches.frequent_values(read_events(spark, source, settings))


def approx_similar_companies(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find up to five similar companies per company, each with at least 50% module overlap."""
    return similarity.similar_companies(
        adoption.used_modules(read_events(spark, source, settings))
    )
