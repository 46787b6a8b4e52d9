"""From raw log rows to clean events: drop test traffic, and attribute users to companies."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.text import (
    extract_company,
    first_matching_pattern,
    has_company,
    matches_any,
)
from clickledger.functions.times import to_naive_timestamp
from clickledger.settings import DEFAULTS, Settings

COLUMN_RENAMES = {
    "userid": "username",
    "originaltimestamp": "event_time",
    "event": "event_name",
}
CLEAN_COLUMNS = (
    "username",
    "event_time",
    "event_name",
    "properties_value",
    "label",
    "company",
)
KEPT_OUTCOMES = ("kept", "kept_no_company")


def normalize_columns(
    raw: DataFrame, mapping: Mapping[str, str] = COLUMN_RENAMES
) -> DataFrame:
    """Rename columns whatever their case, so that userId and userID are both understood."""
    return raw.toDF(*(mapping.get(name.lower(), name) for name in raw.columns))


def drop_null_users(events: DataFrame) -> DataFrame:
    """Drop what happened before sign-in."""
    return events.filter(F.col("username").isNotNull())


def exclude_users_by_pattern(events: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """Drop the usernames in which any of the regular expressions matches."""
    return events.filter(~matches_any(F.col("username"), patterns))


def exclude_users_by_value(events: DataFrame, values: Iterable[str]) -> DataFrame:
    """Drop the usernames that equal one of the values."""
    return events.filter(~F.col("username").isin(list(values)))


def fill_defaults(events: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace nulls column by column. Empty text stays empty."""
    return events.fillna(dict(defaults))


def flag_cohort(events: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """Add ``label``: 1 for usernames of the champion cohort, else 0."""
    return events.withColumn(
        "label", matches_any(F.col("username"), patterns).cast("int")
    )


def filter_cohort(events: DataFrame) -> DataFrame:
    """Keep the champion cohort."""
    return events.filter(F.col("label") == 1)


def filter_has_company(events: DataFrame) -> DataFrame:
    """Keep the rows of users who belong to a company."""
    attributed = events.filter(has_company(F.col("username")))
    if "company" not in events.columns:
        return attributed
    # Known to be never null, the company is not extracted a second time for a join's null check.
    return attributed.fillna({"company": ""})


def describe_users(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``label`` and ``company``, which both follow from the username alone."""
    flagged = flag_cohort(rows, settings.champion_patterns)
    return flagged.withColumn("company", extract_company(F.col("username")))


def cleanse_events(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The first stage of every report, for a table or a stream. It needs no shuffle.

    Rows without a user or a time and rows of excluded accounts are dropped. Repeated rows and
    users without a company stay, and columns beyond the four of the log pass through.
    """
    return (
        normalize_columns(raw)
        .withColumn("event_time", to_naive_timestamp(F.col("event_time")))
        .filter(F.col("event_time").isNotNull())
        .transform(drop_null_users)
        .transform(exclude_users_by_value, settings.excluded_users)
        .transform(exclude_users_by_pattern, settings.excluded_patterns)
        .transform(fill_defaults, {"event_name": settings.page_load_event})
        .transform(describe_users, settings)
    )


def aggregate_per_user(
    events: DataFrame,
    keys: Sequence[str | Column],
    aggregates: Sequence[Column],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate per username and ``keys``, with the user's ``label`` and ``company``.

    The two are derived after grouping: once per group instead of once per event, and without
    widening the shuffle.
    """
    if aggregates:
        return describe_users(
            events.groupBy("username", *keys).agg(*aggregates), settings
        )
    return describe_users(events.select("username", *keys).distinct(), settings)


def with_cleansing_outcome(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add to each raw row the ``outcome`` of cleansing, and the ``matched_rule`` if one did."""
    user = F.col("userid")
    outcome = (
        F.when(user.isNull(), "no_user")
        .when(F.col("originaltimestamp").isNull(), "no_time")
        .when(matches_any(user, settings.excluded_patterns), "excluded_pattern")
        .when(user.isin(list(settings.excluded_users)), "excluded_value")
        .when(has_company(user), "kept")
        .otherwise("kept_no_company")
    )
    by_pattern = F.col("outcome") == "excluded_pattern"
    rule = F.when(
        by_pattern, first_matching_pattern(user, settings.excluded_patterns)
    ).otherwise("")
    return raw.withColumn("outcome", outcome).withColumn("matched_rule", rule)
