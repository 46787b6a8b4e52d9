"""Score user engagement within each company and select the most engaged users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.measures import (
    COUNTS,
    QUARTILES,
    quartile_score,
    rollup_count_aggs,
)
from clickledger.operators.cleanse import flag_cohort
from clickledger.operators.sizing import drop_placeholder_users
from clickledger.operators.skew import join_lookup
from clickledger.operators.weeks import (
    COMPANY_WEEK_KEYS,
    PLACEHOLDER_USERNAME,
    USER_WEEK_KEYS,
    missing_weeks,
)
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize

# One score column per count column, in the same order as COUNTS.
SCORE_COLUMNS = ("signin_score", "submitted_score", "event_score")


def group_quartiles(
    user_weeks: DataFrame, keys: Sequence[str] = COMPANY_WEEK_KEYS
) -> DataFrame:
    """Return each group's ``row_count`` and an array of exact, interpolated quartiles per count.

    ``percentile`` merges value-frequency maps rather than rows. Counts that sum to n events have
    at most about sqrt(2n) distinct values, so the map stays small even for the largest company.
    """
    quartiles = [
        F.percentile(name, QUARTILES).alias(f"{name}_quartiles") for name in COUNTS
    ]
    return user_weeks.groupBy(*keys).agg(F.count("*").alias("row_count"), *quartiles)


def quartiles_by_metric(user_weeks: DataFrame) -> DataFrame:
    """Unpivot ``group_quartiles`` to one row per metric, with columns q25, q50 and q75."""
    metrics = [
        F.struct(
            F.lit(name).alias("metric"),
            "row_count",
            *(
                F.col(f"{name}_quartiles")[i].alias(q)
                for i, q in enumerate(("q25", "q50", "q75"))
            ),
        )
        for name in COUNTS
    ]
    return group_quartiles(user_weeks).select(
        *COMPANY_WEEK_KEYS, F.inline(F.array(*metrics))
    )


def quartile_scores(
    user_weeks: DataFrame, keys: Sequence[str] = COMPANY_WEEK_KEYS
) -> DataFrame:
    """Score each count from 1 to 4 by its quartile within the group. Ties get the same score.

    The quartiles are aggregated and joined back because a window would shuffle all users of the
    largest company into one task.
    """
    user_weeks = materialize(user_weeks)
    scores = [
        quartile_score(F.col(count_col), F.col(f"{count_col}_quartiles")).alias(
            score_col
        )
        for count_col, score_col in zip(COUNTS, SCORE_COLUMNS)
    ]
    with_quartiles = join_lookup(user_weeks, group_quartiles(user_weeks, keys), keys)
    return with_quartiles.select(*user_weeks.columns, *scores)


def rfm_summary(
    scored: DataFrame, threshold: int = DEFAULTS.engaged_score
) -> DataFrame:
    """Add the concatenated scores, their sum, and ``interest`` (1 if the sum >= ``threshold``)."""
    total = sum(F.col(score) for score in SCORE_COLUMNS)
    return scored.withColumns(
        {
            "rfm_group": F.concat(
                *(F.col(score).cast("string") for score in SCORE_COLUMNS)
            ),
            "rfm_score": total,
            "interest": (total >= threshold).cast("int"),
        }
    )


def score_users(
    user_weeks: DataFrame,
    settings: Settings = DEFAULTS,
    keys: Sequence[str] = COMPANY_WEEK_KEYS,
) -> DataFrame:
    """Compute ``quartile_scores`` and add the ``rfm_summary`` columns."""
    return rfm_summary(quartile_scores(user_weeks, keys), settings.engaged_score)


def score_all_weeks(user_weeks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Score users as in ``score_users``, adding a placeholder row for each empty week.

    A placeholder is the only row in its week, so it scores 1 on every metric.
    """
    user_weeks = materialize(user_weeks)
    placeholders = missing_weeks(user_weeks).withColumns(
        dict.fromkeys(SCORE_COLUMNS, F.lit(1))
    )
    scored = quartile_scores(user_weeks).unionByName(placeholders)
    return rfm_summary(scored, settings.engaged_score)


def select_engaged_users(
    scored: DataFrame,
    threshold: int = DEFAULTS.engaged_score,
    keys: Sequence[str] = COMPANY_WEEK_KEYS,
) -> DataFrame:
    """Return users scoring at least ``threshold``, or a group's top scorers if none qualify."""
    scored = materialize(scored)
    cutoffs = scored.groupBy(*keys).agg(
        F.least(F.max("rfm_score"), F.lit(threshold)).alias("bar")
    )
    return (
        join_lookup(scored, cutoffs, keys)
        .filter(F.col("rfm_score") >= F.col("bar"))
        .drop("bar")
    )


def engaged_totals(
    scored: DataFrame, threshold: int = DEFAULTS.engaged_score
) -> DataFrame:
    """Return engaged users' total counts and share of all events per company and week.

    Users are pre-aggregated by score, so the cutoff applies to at most ten rows per company week.
    """
    week_window = Window.partitionBy(*COMPANY_WEEK_KEYS)
    score = F.col("rfm_score")
    cutoff = F.least(F.max(score).over(week_window), F.lit(threshold))

    def sum_engaged(name: str) -> Column:
        return F.sum(F.when(F.col("engaged"), F.col(name)))

    return (
        scored.groupBy(*COMPANY_WEEK_KEYS, score)
        .agg(
            F.count_if(F.col("username") != PLACEHOLDER_USERNAME).alias("users"),
            *rollup_count_aggs(),
        )
        .withColumn("engaged", score >= cutoff)
        .groupBy(*COMPANY_WEEK_KEYS)
        .agg(
            F.sum("users").alias("active_users"),
            sum_engaged("users").alias("engaged_users"),
            *(sum_engaged(name).alias(name) for name in COUNTS),
            F.sum("all_events").alias("week_events"),
        )
        .withColumn("event_share", F.try_divide("all_events", "week_events"))
        .drop("week_events")
    )


def _with_final_week(scored: DataFrame) -> DataFrame:
    scores = materialize(scored.select(*USER_WEEK_KEYS, "rfm_score", "interest"))
    final_weeks = scores.groupBy("company").agg(F.max("week").alias("final_week"))
    return join_lookup(scores, final_weeks, ["company"])


def engagement_streaks(scored: DataFrame) -> DataFrame:
    """Return each user's streaks of consecutive weeks with ``interest``, flagging ongoing ones."""
    user_window = Window.partitionBy("company", "username").orderBy("week")
    return (
        _with_final_week(scored)
        .filter(F.col("interest") == 1)
        .withColumn("streak", F.col("week") - F.row_number().over(user_window))
        .groupBy("company", "username", "streak")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.count("*").cast("int").alias("weeks"),
            F.avg("rfm_score").alias("mean_score"),
            F.some(F.col("week") == F.col("final_week")).alias("ongoing"),
        )
        .drop("streak")
    )


def score_transitions(scored: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count week-over-week score transitions. A ``to_score`` of 0 means the user was inactive."""
    user_window = Window.partitionBy("company", "username").orderBy("week")
    is_retained = F.lead("week").over(user_window) == F.col("week") + 1
    total_transitions = F.sum("user_weeks").over(
        Window.partitionBy("label", "from_score")
    )
    return (
        drop_placeholder_users(_with_final_week(scored))
        .withColumn(
            "to_score",
            F.when(is_retained, F.lead("rfm_score").over(user_window)).otherwise(0),
        )
        .filter(F.col("week") < F.col("final_week"))
        .transform(flag_cohort, settings.champion_patterns)
        .groupBy("label", F.col("rfm_score").alias("from_score"), "to_score")
        .agg(F.count("*").alias("user_weeks"))
        .withColumn("share", F.col("user_weeks") / total_transitions)
    )
