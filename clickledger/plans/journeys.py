"""Session-level user behavior queries: sessionization, funnels and navigation paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.measures import COUNTS
from clickledger.operators import funnel, itemsets, navigation, sessions
from clickledger.operators.cleanse import describe_users, filter_has_company
from clickledger.plans.job import read_events
from clickledger.settings import DEFAULTS, Settings


def user_sessions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each user's events by inactivity gap and return the counts per session."""
    partial_df = sessions.partial_sessions(
        read_events(spark, source, settings), settings
    )
    return describe_users(
        sessions.merge_partial_sessions(partial_df, settings), settings
    ).select("username", "session_start", "session_end", "company", *COUNTS)


def signin_confirm_funnel(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each company's 30-minute sign-in-to-confirmation rate and time to convert."""
    return funnel.conversion_funnel(
        read_events(spark, source, settings), settings=settings
    )


def module_transitions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute module transition probabilities; a null ``to_event`` marks the end of a session."""
    events = read_events(spark, source, settings, "messageid")
    return sessions.transition_probabilities(events, settings)


def frequent_module_sets(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find frequent module pairs and triples with a minimum support of 1 in 500 sessions."""
    baskets = sessions.session_baskets(read_events(spark, source, settings), settings)
    return itemsets.frequent_itemsets(baskets)


def module_navigation_rank(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the modules in each company's navigation graph by PageRank."""
    events = filter_has_company(read_events(spark, source, settings, "messageid"))
    return navigation.page_rank(
        sessions.transition_counts(events, settings, by=["company"])
    )


def confirm_reach_probability(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the probability of a session reaching a confirmation, per module and cohort."""
    events = read_events(spark, source, settings, "messageid")
    transitions = sessions.transition_probabilities(events, settings, by=["label"])
    return navigation.reach_probability(transitions, settings.confirm_keyword)
