"""Compare each query with its reference SQL, if any, on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clickledger.cli import QUERIES
from clickledger.plans import (
    activity,
    activity_sql,
    adoption,
    adoption_sql,
    all_reports,
    all_reports_sql,
    daily,
    daily_sql,
    engagement,
    engagement_sql,
    ingest,
    ingest_sql,
    journeys,
    journeys_sql,
    ledger,
    ledger_sql,
    log_retention,
    log_retention_sql,
    quality,
    quality_sql,
    recovery,
    recovery_sql,
    rollout,
    rollout_sql,
    trends,
    trends_sql,
    upkeep,
    upkeep_sql,
    weekly,
    weekly_sql,
)
from clickledger.streaming import replay, replay_sql
from tests.helpers import assert_same_rows, run_sql

STATEMENTS = {
    ledger.weekly_run_ledger: ledger_sql.WEEKLY_RUN_LEDGER,
    log_retention.log_retention_cycle: log_retention_sql.LOG_RETENTION_CYCLE,
    rollout.exclusion_list_rollout: rollout_sql.EXCLUSION_LIST_ROLLOUT,
    activity.week_breadth_export: activity_sql.WEEK_BREADTH_EXPORT,
    activity.cleanse_events: activity_sql.CLEANSE_EVENTS,
    daily.daily_report: daily_sql.DAILY_REPORT,
    daily.daily_events: daily_sql.DAILY_EVENTS,
    daily.daily_top_events: daily_sql.DAILY_TOP_EVENTS,
    daily.daily_property_values: daily_sql.DAILY_PROPERTY_VALUES,
    daily.module_catalog_update: daily_sql.MODULE_CATALOG_UPDATE,
    daily.unused_modules: daily_sql.UNUSED_MODULES,
    recovery.daily_report_restart: recovery_sql.DAILY_REPORT_RESTART,
    daily.daily_report_backfill: daily_sql.DAILY_REPORT_BACKFILL,
    daily.late_event_restatement: daily_sql.LATE_EVENT_RESTATEMENT,
    weekly.weekly_company_report: weekly_sql.WEEKLY_COMPANY_REPORT,
    weekly.weekly_user_history: weekly_sql.WEEKLY_USER_HISTORY,
    weekly.weekly_tier_reports: weekly_sql.WEEKLY_TIER_REPORTS,
    weekly.weekly_champion_report: weekly_sql.WEEKLY_CHAMPION_REPORT,
    recovery.weekly_report_restart: recovery_sql.WEEKLY_REPORT_RESTART,
    recovery.weekly_first_run_backfill: recovery_sql.WEEKLY_FIRST_RUN_BACKFILL,
    recovery.weekly_company_replay: recovery_sql.WEEKLY_COMPANY_REPLAY,
    recovery.weekly_champion_replay: recovery_sql.WEEKLY_CHAMPION_REPLAY,
    all_reports.all_reports_run: all_reports_sql.ALL_REPORTS_RUN,
    ingest.ingest_landing_lines: ingest_sql.INGEST_LANDING_LINES,
    ingest.merge_landing_into_log: ingest_sql.MERGE_LANDING_INTO_LOG,
    ingest.partition_log_by_day: ingest_sql.PARTITION_LOG_BY_DAY,
    quality.cleansing_audit: quality_sql.CLEANSING_AUDIT,
    quality.company_key_collisions: quality_sql.COMPANY_KEY_COLLISIONS,
    quality.window_coverage_gaps: quality_sql.WINDOW_COVERAGE_GAPS,
    quality.history_validation: quality_sql.HISTORY_VALIDATION,
    quality.history_reconciliation: quality_sql.HISTORY_RECONCILIATION,
    upkeep.history_rerun_repair: upkeep_sql.HISTORY_RERUN_REPAIR,
    weekly.user_roster_upsert: weekly_sql.USER_ROSTER_UPSERT,
    activity.trailing_window_events: activity_sql.TRAILING_WINDOW_EVENTS,
    adoption.company_event_counts: adoption_sql.COMPANY_EVENT_COUNTS,
    adoption.event_frequencies: adoption_sql.EVENT_FREQUENCIES,
    activity.relative_week_events: activity_sql.RELATIVE_WEEK_EVENTS,
    activity.user_week_activity: activity_sql.USER_WEEK_ACTIVITY,
    activity.company_sizes: activity_sql.COMPANY_SIZES,
    activity.company_run_status: activity_sql.COMPANY_RUN_STATUS,
    weekly.restate_history_sizes: weekly_sql.RESTATE_HISTORY_SIZES,
    activity.champion_company_sizes: activity_sql.CHAMPION_COMPANY_SIZES,
    engagement.champion_engaged_users: engagement_sql.CHAMPION_ENGAGED_USERS,
    engagement.company_week_quartiles: engagement_sql.COMPANY_WEEK_QUARTILES,
    engagement.engagement_scores: engagement_sql.ENGAGEMENT_SCORES,
    engagement.engaged_week_totals: engagement_sql.ENGAGED_WEEK_TOTALS,
    adoption.company_catalog_coverage: adoption_sql.COMPANY_CATALOG_COVERAGE,
    adoption.module_adoption_by_tier: adoption_sql.MODULE_ADOPTION_BY_TIER,
    adoption.unused_module_suggestions: adoption_sql.UNUSED_MODULE_SUGGESTIONS,
    adoption.abandoned_modules: adoption_sql.ABANDONED_MODULES,
    adoption.top_values_per_module: adoption_sql.TOP_VALUES_PER_MODULE,
    journeys.user_sessions: journeys_sql.USER_SESSIONS,
    journeys.signin_confirm_funnel: journeys_sql.SIGNIN_CONFIRM_FUNNEL,
    journeys.module_transitions: journeys_sql.MODULE_TRANSITIONS,
    journeys.frequent_module_sets: journeys_sql.FREQUENT_MODULE_SETS,
    engagement.engaged_streaks: engagement_sql.ENGAGED_STREAKS,
    engagement.engagement_score_transitions: engagement_sql.ENGAGEMENT_SCORE_TRANSITIONS,
    trends.champion_cohort_comparison: trends_sql.CHAMPION_COHORT_COMPARISON,
    trends.company_tier_periods: trends_sql.COMPANY_TIER_PERIODS,
    trends.company_week_trends: trends_sql.COMPANY_WEEK_TRENDS,
    trends.usage_rollup: trends_sql.USAGE_ROLLUP,
    trends.rolling_active_users: trends_sql.ROLLING_ACTIVE_USERS,
    trends.user_retention_cohorts: trends_sql.USER_RETENTION_COHORTS,
    trends.user_lifecycle_weeks: trends_sql.USER_LIFECYCLE_WEEKS,
    trends.company_usage_anomalies: trends_sql.COMPANY_USAGE_ANOMALIES,
    replay.stream_landing_ingest: replay_sql.LANDED_CLEAN_EVENTS,
    replay.stream_drop_redeliveries: replay_sql.DISTINCT_MESSAGES,
    replay.stream_daily_event_counts: replay_sql.DAILY_EVENT_COUNTS,
    replay.stream_unused_modules: replay_sql.UNUSED_MODULES,
    replay.stream_user_week_activity: replay_sql.ACTIVE_USER_WEEKS,
    replay.stream_company_sizes: replay_sql.COMPANY_SIZES,
    replay.stream_user_sessions: replay_sql.USER_SESSIONS,
    replay.stream_idle_companies: replay_sql.IDLE_ALERTS,
    quality.identity_stitching: quality_sql.IDENTITY_STITCHING,
    quality.arrival_delay_profile: quality_sql.ARRIVAL_DELAY_PROFILE,
    quality.exclusion_side_effects: quality_sql.EXCLUSION_SIDE_EFFECTS,
    quality.champion_route_gaps: quality_sql.CHAMPION_ROUTE_GAPS,
    quality.module_name_variants: quality_sql.MODULE_NAME_VARIANTS,
    all_reports.landing_to_reports: all_reports_sql.LANDING_TO_REPORTS,
    upkeep.weekly_repair_cycle: upkeep_sql.WEEKLY_REPAIR_CYCLE,
    upkeep.history_account_purge: upkeep_sql.HISTORY_ACCOUNT_PURGE,
    quality.anonymous_event_attribution: quality_sql.ANONYMOUS_EVENT_ATTRIBUTION,
}
WITHOUT_SQL = [query for query in QUERIES.values() if query not in STATEMENTS]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def run_query(query, source):
        result_df = query(spark, source)
        return result_df.dtypes, result_df.collect()

    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (query, tables): pool.submit(run_query, query, request.getfixturevalue(tables))
        for query, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(request, results, query, tables):
    expected_columns, expected = run_sql(
        request.getfixturevalue(tables), STATEMENTS[query]
    )
    actual_columns, actual = results[query, tables].result()
    assert actual_columns == expected_columns
    assert actual or tables == "empty"
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("query", WITHOUT_SQL)
def test_query_without_sql_returns_rows_unless_log_is_empty(results, query, tables):
    _, actual = results[query, tables].result()
    assert bool(actual) == (tables != "empty")
