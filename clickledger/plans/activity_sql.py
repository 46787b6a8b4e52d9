"""DuckDB reference queries for the report stages."""

from clickledger.plans.common_sql import (
    CLEAN,
    IN_WINDOW,
    ROSTER_SIZES,
    USER_WEEKS,
    champion_sizes_cte,
)

CLEANSE_EVENTS = f"""
WITH {CLEAN}
SELECT messageid, username, event_time, event_name, properties_value, label, company FROM clean"""

TRAILING_WINDOW_EVENTS = f"""
WITH {IN_WINDOW}
SELECT messageid, username, event_time, event_name, label, company,
       day(event_time)::INT AS event_day, month(event_time)::INT AS event_month,
       year(event_time)::INT AS event_year, rank() OVER (ORDER BY event_time) AS time_rank
FROM in_window"""

RELATIVE_WEEK_EVENTS = f"""
WITH {USER_WEEKS}
SELECT messageid, company, username, event_time, week, 'week_' || week AS week_label,
       first_day + 7 * (week - 1) AS week_start
FROM week_events"""

USER_WEEK_ACTIVITY = f"WITH {USER_WEEKS} SELECT * FROM user_weeks"

COMPANY_SIZES = f"WITH {ROSTER_SIZES} SELECT * FROM sizes"

COMPANY_RUN_STATUS = f"""
WITH {IN_WINDOW},
active AS (SELECT company, sum(all_events)::BIGINT AS events FROM window_users GROUP BY company),
last_rows AS (
    SELECT * FROM user_week_history
    QUALIFY row_number() OVER (
        PARTITION BY company
        ORDER BY week DESC, number_of_user DESC NULLS LAST, group_size DESC NULLS LAST) = 1)
SELECT company,
       CASE WHEN week IS NULL THEN 'new' WHEN events IS NULL THEN 'idle' ELSE 'returning' END
           AS status,
       coalesce(events, 0) AS window_events, week AS last_week,
       number_of_user AS last_number_of_user, group_size AS last_group_size
FROM active FULL JOIN last_rows USING (company)"""

CHAMPION_COMPANY_SIZES = f"""
WITH {IN_WINDOW}, {champion_sizes_cte("window_champions", "company")} SELECT * FROM champion_sizes"""

WEEK_BREADTH_EXPORT = f"""
WITH {USER_WEEKS}
SELECT company, 'week_' || week AS week_label, week, count(DISTINCT username) AS active_users,
       count(DISTINCT event_name) AS used_modules, count(DISTINCT day) AS active_days
FROM week_events GROUP BY ALL"""
