"""DuckDB reference queries for each streaming job's expected output after a full replay."""

from clickledger.plans.common_sql import (
    CATALOG,
    CLEAN,
    SESSIONS,
    USER_WEEKS,
    cleansing_ctes,
    tier_case_sql,
)
from clickledger.plans.ingest_sql import LANDED

LANDED_CLEAN_EVENTS = f"""
WITH {LANDED}, {cleansing_ctes("landed")}
SELECT line_id, messageid, username, event_time, event_name, properties_value, label, company
FROM clean"""

DISTINCT_MESSAGES = """
SELECT DISTINCT messageid, userid, originaltimestamp, event, properties_value, anonymousid
FROM usage_log"""

DAILY_EVENT_COUNTS = f"""
WITH {CLEAN}
SELECT day AS report_date, company, event_name, count(*) AS total,
       max(event_time) AS last_event_time
FROM attributed GROUP BY ALL"""

UNUSED_MODULES = f"""
WITH {CLEAN}, {CATALOG}
SELECT unused.*, is_new FROM unused JOIN catalog ON non_click_event = event_name"""

ACTIVE_USER_WEEKS = f"WITH {USER_WEEKS} SELECT * FROM active_weeks"

USER_SESSIONS = f"WITH {SESSIONS} SELECT * EXCLUDE (company) FROM sessions"

COMPANY_SIZES = f"""
WITH {CLEAN},
users AS (
    SELECT company, username, true AS was_stored FROM user_week_history WHERE username <> '0'
    UNION ALL SELECT company, username, false FROM attributed)
SELECT company, count(DISTINCT username) FILTER (was_stored) AS stored_users,
       count(DISTINCT username) AS number_of_user, {tier_case_sql("number_of_user")} AS group_size,
       stored_users > 0 AND {tier_case_sql("stored_users")} < group_size AS moved_up
FROM users GROUP BY company"""

IDLE_ALERTS = f"""
WITH {CLEAN},
gaps AS (
    SELECT company, event_time AS silent_from,
           lead(event_time) OVER (PARTITION BY company ORDER BY event_time) AS resumed_at
    FROM attributed)
SELECT gaps.*, report FROM gaps LEFT JOIN champion_routes USING (company)
WHERE coalesce(resumed_at, (SELECT max(event_time) FROM attributed))
      > silent_from + INTERVAL 168 HOUR"""
