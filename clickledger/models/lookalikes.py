"""Lookalike models that extend the manual lists of champion companies and staff/test accounts."""

from __future__ import annotations

import math
from statistics import median_low

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.measures import event_count_aggs
from clickledger.functions.text import matches_any, matches_domain_or_word
from clickledger.models.logistic import cross_val_predict
from clickledger.operators.cleanse import aggregate_per_user, filter_has_company
from clickledger.operators.skew import hash_bucket, join_lookup
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize

_DAY_PARTS = ("hours_0_to_6", "hours_6_to_12", "hours_12_to_18", "hours_18_to_24")
_PROFILE_COUNT_COLUMNS = (
    "amount_of_signin",
    "amount_of_submitted",
    "page_loads",
    "on_weekends",
    *_DAY_PARTS,
)
_TARGET_ENCODING_FOLDS = 8
# Pseudocount of unlisted users per module, so that one or two listed users carry little weight.
_UNLISTED_PRIOR = 2


def build_account_profiles(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count events by type and time of week per account, and estimate distinct days and modules."""
    event_time = F.col("event_time")
    event_name = F.col("event_name")
    day_part = F.floor(F.hour(event_time) / 6)
    aggregates = [
        *event_count_aggs(settings),
        F.count_if(event_name == settings.page_load_event).alias("page_loads"),
        F.count_if(F.weekday(event_time) >= 5).alias("on_weekends"),
        *(F.count_if(day_part == i).alias(part) for i, part in enumerate(_DAY_PARTS)),
        F.approx_count_distinct(F.to_date(event_time), rsd=0.1).alias("days"),
        F.approx_count_distinct(event_name, rsd=0.1).alias("modules"),
    ]
    return aggregate_per_user(events, [], aggregates, settings)


def _behaviour_features() -> dict[str, Column]:
    """Return feature expressions for an account profile or a company's summed profiles."""
    event_count = F.col("all_events")
    return {
        "volume": F.log(event_count),
        "intensity": F.log(event_count / F.col("days")),
        "breadth": F.log(event_count / F.col("modules")),
        **{
            f"{name}_share": F.col(name) / event_count
            for name in _PROFILE_COUNT_COLUMNS
        },
    }


def score_champion_candidates(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each company's probability of being a champion from behavioural features only."""
    sum_columns = ("all_events", "days", "modules", *_PROFILE_COUNT_COLUMNS)
    features = {
        **_behaviour_features(),
        "size": F.log("users"),
        "regularity": F.log(F.col("days") / F.col("users")),
    }
    companies = (
        build_account_profiles(filter_has_company(events), settings)
        .groupBy("company")
        .agg(
            F.some(F.col("label") == 1).alias("outcome"),
            F.count("*").alias("users"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .withColumns(features)
    )
    return cross_val_predict(companies, list(features)).select(
        "company",
        "all_events",
        F.col("outcome").alias("is_champion"),
        F.col("probability").alias("champion_probability"),
    )


def _find_most_predictive_modules(events: DataFrame, is_listed: Column) -> DataFrame:
    """For each account, find the module it used that has the highest share of listed users.

    The shares are target-encoded out of fold, so they do not leak the account's own label.
    """
    fold = hash_bucket(_TARGET_ENCODING_FOLDS, "username").alias("fold")
    usage = materialize(events.select("username", "event_name").distinct()).select(
        "*", fold
    )

    def sum_out_of_fold(count_column: str) -> Column:
        return F.sum(count_column).over(Window.partitionBy("event_name")) - F.col(
            count_column
        )

    listed_share = sum_out_of_fold("listed") / (
        sum_out_of_fold("users") + _UNLISTED_PRIOR
    )
    target_encodings = (
        usage.groupBy("event_name", "fold")
        .agg(F.count("*").alias("users"), F.count_if(is_listed).alias("listed"))
        .select("event_name", "fold", listed_share.alias("telltale_share"))
    )
    top_module = F.max(
        F.struct("telltale_share", F.col("event_name").alias("telltale_module"))
    )
    return (
        join_lookup(usage, target_encodings, ["event_name", "fold"])
        .groupBy("username")
        .agg(top_module.alias("strongest"))
        .select("username", "strongest.*")
    )


def compute_exclusion_scores(
    unfiltered_events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score retained, staff and test accounts by the probability of being a staff or test account.

    Freemail users and customers accidentally matched by a pattern fit neither class and are
    omitted. The main signal for staff is use of modules that customers never open, so the model
    combines behavioural features with each account's ``telltale_module``, which also explains
    the score.
    """
    username = F.col("username")
    staff_patterns = [
        p for p in settings.excluded_patterns if p not in settings.freemail_patterns
    ]
    is_listed = matches_domain_or_word(username, staff_patterns) | username.isin(
        list(settings.excluded_users)
    )
    events = unfiltered_events.filter(
        ~matches_any(username, settings.excluded_patterns) | is_listed
    )
    features = _behaviour_features()
    profiles = build_account_profiles(events, settings).withColumns(features)
    predictive_modules = _find_most_predictive_modules(events, is_listed)
    accounts = profiles.join(predictive_modules, "username").withColumn(
        "outcome", is_listed
    )
    return cross_val_predict(accounts, [*features, "telltale_share"]).select(
        "username",
        "company",
        "all_events",
        "telltale_module",
        "telltale_share",
        F.col("outcome").alias("is_excluded"),
        F.col("probability").alias("suspect_probability"),
    )


def _find_best_threshold(scores: DataFrame, score_percent: Column) -> float:
    """Return the percentage threshold that maximizes F1 for listed accounts on held-out scores.

    Ties resolve to the median threshold. If no accounts are listed, return infinity so that
    none are flagged.
    """
    counts = scores.groupBy(score_percent, "is_excluded").count().collect()
    positives = sum(n for _, is_listed, n in counts if is_listed)
    if not positives:
        return math.inf

    def f1_score(threshold: int) -> float:
        true_pos = sum(
            n for score, is_listed, n in counts if score >= threshold and is_listed
        )
        return (
            2
            * true_pos
            / (positives + sum(n for score, _, n in counts if score >= threshold))
        )

    f1_scores = {t: f1_score(t) for t in range(1, 101)}
    return median_low(t for t in f1_scores if f1_scores[t] == max(f1_scores.values()))


def flag_suspect_accounts(scores: DataFrame) -> DataFrame:
    """Return retained accounts, flagged as ``suspected`` if they reach the best-F1 threshold."""
    score_percent = F.floor(F.col("suspect_probability") * 100)
    retained = scores.filter(~F.col("is_excluded")).drop("is_excluded")
    return retained.withColumn(
        "suspected", score_percent >= _find_best_threshold(scores, score_percent)
    )
