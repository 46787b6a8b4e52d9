"""The weekly queries as DuckDB SQL."""

from clickledger.plans.common_sql import (
    COUNT_NAMES,
    IN_WINDOW,
    ROSTER_SIZES,
    SUMMED_COUNTS,
    champion_sizes_cte,
    scoring_ctes,
)

WEEKLY_TABLES = f"""{ROSTER_SIZES},
next_weeks AS (SELECT company, max(week) + 1 AS next_week FROM user_week_history GROUP BY company),
user_table AS (
    SELECT company, username, {COUNT_NAMES}, number_of_user, group_size, week FROM user_week_history
    UNION
    SELECT company, username, {COUNT_NAMES}, number_of_user, group_size, coalesce(next_week, 0)
    FROM window_users JOIN sizes USING (company) LEFT JOIN next_weeks USING (company)),
tier_tables AS (
    SELECT report, company, week, {COUNT_NAMES}, number_of_user, group_size FROM tier_week_history
    UNION
    SELECT 'g' || group_size, company, coalesce(next_week, 1), {SUMMED_COUNTS}, number_of_user,
           group_size
    FROM window_users JOIN sizes USING (company) LEFT JOIN next_weeks USING (company) GROUP BY ALL),
{scoring_ctes("window_champions", "company")},
{champion_sizes_cte("window_champions", "company")},
last_rows AS (
    SELECT report, company, week, group_size, number_of_user
    FROM champion_week_history WHERE week IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY report, company
        ORDER BY week DESC, number_of_user DESC NULLS LAST, group_size DESC NULLS LAST) = 1),
active_rows AS (
    SELECT report, company, coalesce(week + 1, 1) AS week, {SUMMED_COUNTS}, s.group_size,
           s.number_of_user
    FROM engaged JOIN champion_routes USING (company) JOIN champion_sizes s USING (company)
    LEFT JOIN last_rows USING (report, company) GROUP BY ALL),
champion_tables AS (
    SELECT report, company, week, {COUNT_NAMES}, group_size, number_of_user
    FROM champion_week_history
    UNION SELECT * FROM active_rows
    UNION SELECT report, company, week + 1, 0, 0, 0, group_size, number_of_user
          FROM last_rows ANTI JOIN active_rows USING (report, company)),
company_rows AS (
    SELECT 'user_weeks' AS table_name, company, week, {COUNT_NAMES} FROM user_table
    UNION ALL SELECT report, company, week, {COUNT_NAMES} FROM tier_tables)"""

WEEKLY_USER_HISTORY = f"WITH {WEEKLY_TABLES} SELECT * FROM user_table"

WEEKLY_TIER_REPORTS = f"WITH {WEEKLY_TABLES} SELECT * FROM tier_tables"

WEEKLY_CHAMPION_REPORT = f"WITH {WEEKLY_TABLES} SELECT * FROM champion_tables"

WEEKLY_COMPANY_REPORT = f"""
WITH {WEEKLY_TABLES}
SELECT table_name, company, count(*) AS row_count, max(week) AS last_week, {SUMMED_COUNTS}
FROM company_rows GROUP BY ALL"""

RESTATE_HISTORY_SIZES = f"""
WITH {WEEKLY_TABLES},
active_sizes AS (SELECT * FROM sizes SEMI JOIN window_users USING (company))
SELECT company, username, {COUNT_NAMES}, s.number_of_user, s.group_size, week,
       s.number_of_user IS DISTINCT FROM u.number_of_user
           OR s.group_size IS DISTINCT FROM u.group_size AS restated
FROM user_table u JOIN active_sizes s USING (company)
UNION ALL SELECT *, false FROM user_table ANTI JOIN active_sizes USING (company)"""

USER_ROSTER_UPSERT = f"""
WITH {IN_WINDOW},
roster AS (
    SELECT company, username, sum(all_events)::BIGINT AS events
    FROM user_week_history WHERE username <> '0' GROUP BY ALL)
SELECT company, username, coalesce(events, 0) AS stored_events,
       coalesce(all_events, 0) AS window_events, stored_events + window_events AS lifetime_events,
       CASE WHEN events IS NULL THEN 'inserted' WHEN all_events IS NULL THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM roster FULL JOIN window_users USING (company, username)"""
