"""Tests for large-scale behavior: query plans and code paths used above size thresholds."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from clickledger.operators import (
    catalog,
    itemsets,
    matrices,
    periods,
    reports,
    sessions,
    skew,
)
from clickledger.operators.cleanse import cleanse_events
from clickledger.plans import (
    activity,
    adoption,
    daily,
    engagement,
    ingest,
    journeys,
    predictions,
    quality,
    recovery,
    trends,
    upkeep,
    weekly,
)
from clickledger.sources.histories import HistoryStore
from clickledger.sources.tables import scan_events
from clickledger.streaming import replay
from tests.helpers import assert_same_rows, get_executed_plan, rows, sql_rows
from tests.test_against_sql import STATEMENTS

SIZE_DEPENDENT = [
    activity.relative_week_events,
    activity.trailing_window_events,
    adoption.unused_module_suggestions,
    daily.unused_modules,
    engagement.engaged_week_totals,
    ingest.merge_landing_into_log,
    journeys.frequent_module_sets,
    journeys.signin_confirm_funnel,
    quality.anonymous_event_attribution,
    quality.identity_stitching,
    recovery.weekly_champion_replay,
    replay.stream_drop_redeliveries,
    replay.stream_unused_modules,
    trends.company_tier_periods,
    upkeep.history_account_purge,
    upkeep.history_rerun_repair,
    weekly.restate_history_sizes,
]


@pytest.fixture(scope="module")
def beyond_all_limits(spark, awkward):
    """Run the queries with no lookup broadcasts, mostly hot keys and multi-tile matrices."""
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.setattr(skew, "BROADCAST_BYTES", -1)
        patch.setattr(skew, "SLICE_ROWS", 3)
        patch.setattr(skew, "MAX_HOT_KEYS", 5)
        patch.setattr(catalog, "NAMES_PER_BLOCK", 4)
        patch.setattr(matrices, "TILE_SIDE", 8)
        patch.setattr(itemsets, "BASKETS_PER_BLOCK", 100)
        return {
            q: pool.submit(lambda q: q(spark, awkward).collect(), q)
            for q in SIZE_DEPENDENT
        }


@pytest.mark.parametrize("query", SIZE_DEPENDENT)
def test_results_match_sql_above_size_thresholds(beyond_all_limits, awkward, query):
    assert_same_rows(
        beyond_all_limits[query].result(), sql_rows(awkward, STATEMENTS[query])
    )


def test_recommendations_are_independent_of_tile_size(spark, awkward, monkeypatch):
    single_tile_rows = rows(predictions.module_recommendations(spark, awkward))
    monkeypatch.setattr(matrices, "TILE_SIDE", 8)
    assert (
        rows(predictions.module_recommendations(spark, awkward))
        == single_tile_rows
        != []
    )


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_regular_join(shuffling, monkeypatch, how):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(skew, "SLICE_ROWS", 10)
    id_col = F.col("id")
    facts = shuffling.range(300).withColumn(
        "key", F.when(id_col % 9 > 0, id_col % 50 % 7 % 4)
    )
    lookup = shuffling.range(8).select(
        (id_col % 4 + 1).alias("key"), id_col.alias("value")
    )
    joined = skew.join_lookup(facts, lookup, ["key"], how)
    assert rows(joined) == rows(facts.join(lookup, "key", how)) != []


def test_hot_key_is_distributed_across_partitions(shuffling, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(skew, "SLICE_ROWS", 200)
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    joined = skew.join_lookup(
        shuffling.range(30_000).withColumn("key", key),
        shuffling.range(1000).toDF("key"),
        ["key"],
    )
    partition_sizes = [
        n for (n,) in rows(joined.groupBy(F.spark_partition_id()).count(), "count")
    ]
    assert "SortMergeJoin" in get_executed_plan(joined)
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 8


def test_aqe_splits_skewed_partition_of_identical_rows(shuffling, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    shuffling.conf.set("spark.sql.adaptive.enabled", "true")
    shuffling.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    shuffling.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    key = F.when(F.col("id") % 1000 == 0, F.col("id") % 997).otherwise(0).alias("key")
    facts = shuffling.range(1_000_000, numPartitions=8).select(key)
    joined = skew.join_lookup(
        facts, shuffling.range(1000).toDF("key"), ["key"], "left_semi"
    )
    partition_sizes = [
        n for (n,) in rows(joined.groupBy(F.spark_partition_id()).count(), "count")
    ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 1_000_000 / 4


def test_small_lookup_is_broadcast_without_shuffle(shuffling):
    plan = get_executed_plan(
        skew.join_lookup(shuffling.range(1000), shuffling.range(10), ["id"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_high_volume_account_is_preaggregated_per_half_hour(spark):
    start = F.lit("2024-01-01").cast("timestamp_ntz")
    events = spark.range(86_400).select(
        F.lit("desk@x.example").alias("username"),
        (start + F.col("id") * F.expr("INTERVAL 1 SECOND")).alias("event_time"),
        F.lit("Open").alias("event_name"),
    )
    partial_sessions = sessions.partial_sessions(events)
    assert partial_sessions.count() == 48
    assert rows(sessions.merge_partial_sessions(partial_sessions), "all_events") == [
        (86_400,)
    ]


def test_cleansing_uses_no_shuffle_or_python_udf(spark, sample):
    plan = get_executed_plan(activity.cleanse_events(spark, sample))
    assert "Exchange" not in plan and "Python" not in plan


def test_tier_history_is_deduplicated_and_sorted_in_one_shuffle(spark, sample):
    history_store = HistoryStore(spark, sample, None)
    log = scan_events(spark, sample)
    tiers = reports.weekly_company_report(
        log, history_store.users(), history_store.tiers()
    )["reports"]
    plan_above_union = get_executed_plan(
        tiers.orderBy("report", "company", "week")
    ).partition("Union")[0]
    assert plan_above_union.count("Exchange") == 1


def get_scan_metadata(df):
    """Return a function that looks up metadata by key for the plan's only file scan."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    assert scans.size() == 1
    return scans.head().metadata().apply


def test_module_counts_prune_unused_text_columns(spark, sample):
    read_schema = get_scan_metadata(adoption.company_event_counts(spark, sample))(
        "ReadSchema"
    )
    assert (
        read_schema
        == "struct<userid:string,originaltimestamp:timestamp_ntz,event:string>"
    )


def test_window_and_latest_day_filters_are_pushed_down(spark, awkward, destination):
    ingest.partition_log_by_day(spark, awkward, destination)
    for apply_filter in (
        lambda log: cleanse_events(periods.trailing_window(log, days=6)),
        lambda log: periods.latest_day(cleanse_events(log)),
    ):
        unpartitioned = apply_filter(scan_events(spark, awkward))
        partitioned = apply_filter(scan_events(spark, destination))
        assert "GreaterThanOrEqual(originaltimestamp," in get_scan_metadata(
            unpartitioned
        )("PushedFilters")
        assert ">= 2024-03-" in get_scan_metadata(partitioned)("PartitionFilters")
        assert rows(partitioned, *unpartitioned.columns) == rows(unpartitioned)


@pytest.mark.parametrize(
    "query",
    [
        activity.trailing_window_events,
        ingest.ingest_landing_lines,
        journeys.user_sessions,
        quality.window_coverage_gaps,
        trends.user_retention_cohorts,
    ],
)
def test_results_are_independent_of_session_time_zone(spark, awkward, query):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert_same_rows(
        query(session, awkward).collect(), sql_rows(awkward, STATEMENTS[query])
    )
