"""DuckDB SQL for the daily queries."""

from clickledger.plans.common_sql import CATALOG, CLEAN, LATEST_DAY, P_VALUE

DAY_TABLES = f"""
day_counts AS (
    SELECT 'top_event' AS table_name, day AS report_date, company, event_name AS item,
           count(*) AS total
    FROM attributed GROUP BY ALL
    UNION ALL
    SELECT 'p_values', day, company, {P_VALUE}, count(*) FROM attributed GROUP BY ALL),
day_rows AS (
    SELECT table_name, report_date, company, total AS events FROM day_counts
    UNION ALL SELECT 'daily', day, company, 1 FROM clean)"""

DAILY_TABLES = f"""{DAY_TABLES}, {CATALOG},
daily_rows AS (
    SELECT table_name, company, events FROM day_rows WHERE report_date = {LATEST_DAY}
    UNION ALL SELECT 'modules', NULL, NULL FROM catalog
    UNION ALL SELECT 'non_click_event', company, NULL FROM unused)"""

DAILY_REPORT = f"""
WITH {CLEAN}, {DAILY_TABLES}
SELECT table_name, company, count(*) AS row_count, sum(events)::BIGINT AS events
FROM daily_rows GROUP BY ALL"""

DAILY_EVENTS = f"""
WITH {CLEAN}
SELECT day AS report_date, username, event_time, event_name,
       coalesce(properties_value, 'None') AS properties_value, label, company
FROM clean WHERE day = {LATEST_DAY}"""

DAILY_TOP_EVENTS = f"""
WITH {CLEAN}, {DAY_TABLES}
SELECT report_date, company, item AS event_name, total,
       row_number() OVER (PARTITION BY company ORDER BY total DESC, item)::INT AS position
FROM day_counts WHERE table_name = 'top_event' AND report_date = {LATEST_DAY}"""

DAILY_PROPERTY_VALUES = f"""
WITH {CLEAN}, {DAY_TABLES}
SELECT report_date, company, item AS p_value, total
FROM day_counts WHERE table_name = 'p_values' AND report_date = {LATEST_DAY}"""

MODULE_CATALOG_UPDATE = f"WITH {CLEAN}, {CATALOG} SELECT * FROM catalog"

UNUSED_MODULES = f"WITH {CLEAN}, {CATALOG} SELECT * FROM unused"

DAILY_REPORT_BACKFILL = f"WITH {CLEAN}, {DAY_TABLES} SELECT * FROM day_counts"

LATE_EVENT_RESTATEMENT = f"""
WITH {CLEAN}
SELECT day AS report_date, company, event_name,
       count(*) FILTER (receivedat::DATE <= day) AS published_total, count(*) AS total,
       CASE published_total WHEN 0 THEN 'inserted' WHEN total THEN 'unchanged' ELSE 'updated' END
           AS merge_action
FROM attributed GROUP BY day, company, event_name"""
