"""Attribute anonymous events to the next identified user on the same browser."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.text import extract_company, matches_any
from clickledger.functions.times import seconds_interval, time_bucket
from clickledger.operators.skew import join_lookup
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize

_SLOT_KEYS = ["browser", "slot"]


def _with_next_identified_event(raw: DataFrame, window_seconds: int) -> DataFrame:
    """Return anonymous rows with the browser's next identified event, if nearby, as ``sighting``.

    To limit skew, rows are partitioned by browser and a time slot of ``window_seconds``, which
    spreads a high-volume browser across tasks. If a slot has no later identified event, the first
    one in the next slot is used.
    """
    time = F.col("originaltimestamp")
    is_anonymous = F.col("userid").isNull()
    browser = F.nullif("anonymousid", F.lit(""))
    events = raw.filter(time.isNotNull() & (is_anonymous | browser.isNotNull())).select(
        browser.alias("browser"),
        # Rows with a null browser never match, so their slot is only a salt to avoid skew.
        F.when(browser.isNull(), F.col("messageid") % 2**20)
        .otherwise(time_bucket(time, window_seconds))
        .alias("slot"),
        time.alias("time"),
        "userid",
        F.when(is_anonymous, F.struct("messageid", "event")).alias("message"),
    )
    desc_window = Window.partitionBy(_SLOT_KEYS).orderBy(
        F.desc("time"), F.desc_nulls_last("userid")
    )
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_identified = F.last(
        F.when(~is_anonymous, F.struct("time", "userid")), ignorenulls=True
    ).over(running_window)
    is_first_in_slot = F.lead("time").over(desc_window).isNull()
    events = events.withColumns(
        {"sighting": next_identified, "opens": is_first_in_slot}
    )
    events = materialize(events.filter(is_anonymous | F.col("opens")))

    next_slot_lookup = events.filter(
        F.col("opens") & F.col("sighting").isNotNull()
    ).select(
        "browser",
        (F.col("slot") - 1).alias("slot"),
        F.col("sighting").alias("following"),
    )
    anonymous_events = join_lookup(
        events.filter(is_anonymous), next_slot_lookup, _SLOT_KEYS, "left"
    )
    return anonymous_events.withColumn("sighting", F.coalesce("sighting", "following"))


def attribute_anonymous_events(
    raw: DataFrame, settings: Settings = DEFAULTS, window_minutes: int = 30
) -> DataFrame:
    """Return one row per timestamped anonymous event, with its attribution ``outcome``.

    The owner is the first user seen on the same browser from the event time to ``window_minutes``
    later; ties resolve to the lowest username. The outcome is no_browser, no_owner, excluded
    (cleansing drops the owner) or credited. Only credited rows have a username and company.
    """
    next_identified = F.col("sighting")
    window_seconds = 60 * window_minutes
    owner = F.when(
        next_identified["time"] <= F.col("time") + seconds_interval(window_seconds),
        next_identified["userid"],
    )
    is_excluded_user = owner.isin(list(settings.excluded_users))
    outcome = (
        F.when(F.col("browser").isNull(), "no_browser")
        .when(owner.isNull(), "no_owner")
        .when(
            is_excluded_user | matches_any(owner, settings.excluded_patterns),
            "excluded",
        )
        .otherwise("credited")
    )
    username = F.when(F.col("outcome") == "credited", owner)
    return (
        _with_next_identified_event(raw, window_seconds)
        .withColumn("outcome", outcome)
        .select(
            "message.messageid",
            F.col("time").alias("event_time"),
            F.coalesce("message.event", F.lit(settings.page_load_event)).alias(
                "event_name"
            ),
            "outcome",
            username.alias("username"),
            extract_company(username).alias("company"),
        )
    )
