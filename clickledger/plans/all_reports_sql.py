"""DuckDB SQL for the manifest of a full run."""

from clickledger.plans.common_sql import CATALOG, P_VALUE
from clickledger.plans.daily_sql import DAILY_TABLES
from clickledger.plans.ingest_sql import MERGE_LANDING_INTO_LOG
from clickledger.plans.weekly_sql import WEEKLY_TABLES

ALL_REPORTS_RUN = f"""
WITH {WEEKLY_TABLES}, {DAILY_TABLES},
written AS (
    SELECT 'daily_report' AS job, table_name, company, events, 1 AS present FROM daily_rows
    UNION ALL SELECT 'weekly_company_report', table_name, company, all_events, 1 FROM company_rows
    UNION ALL SELECT 'weekly_champion_report', report, company, all_events, 1 FROM champion_tables),
expected AS (
    SELECT 'daily_report' AS job,
           unnest(['daily', 'top_event', 'p_values', 'modules', 'non_click_event']) AS table_name
    UNION ALL SELECT 'weekly_company_report', unnest(['user_weeks', 'g1', 'g2', 'g3', 'g4'])
    UNION ALL
    SELECT 'weekly_champion_report', unnest(['metric_g1', 'metric_g2', 'metric_g3', 'metric_g4']))
SELECT job, table_name, count(present) AS row_count, count(DISTINCT company) AS companies,
       CASE WHEN table_name NOT IN ('modules', 'non_click_event')
            THEN coalesce(sum(events), 0) END::BIGINT AS events
FROM expected FULL JOIN written USING (job, table_name) GROUP BY job, table_name"""

LANDING_TO_REPORTS = f"""
WITH merged AS ({MERGE_LANDING_INTO_LOG})
FROM (
    WITH usage_log AS (FROM merged), {WEEKLY_TABLES}, {CATALOG},
    written AS (
        SELECT 'daily' AS table_name, day, company, 1 AS events FROM clean
        UNION ALL
        SELECT 'top_event', day, company, count(*) FROM attributed GROUP BY day, company, event_name
        UNION ALL
        SELECT 'p_values', day, company, count(*) FROM attributed GROUP BY day, company, {P_VALUE}
        UNION ALL SELECT 'modules', NULL, NULL, NULL FROM catalog
        UNION ALL SELECT 'non_click_event', NULL, company, NULL FROM unused
        UNION ALL SELECT table_name, NULL, company, all_events FROM company_rows
        UNION ALL SELECT report, NULL, company, all_events FROM champion_tables)
    SELECT table_name, day AS report_date, count(*) AS row_count,
           count(DISTINCT company) AS companies, sum(events)::BIGINT AS events,
           day IS NULL OR day IN (SELECT day FROM clean WHERE origin = 'landing') AS rewritten
    FROM written GROUP BY table_name, day)"""
