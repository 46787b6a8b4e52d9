"""DuckDB SQL equivalent of the exclusion list rollout."""

from clickledger.plans.common_sql import CATALOG, CLEAN
from clickledger.plans.upkeep_sql import HISTORY_ACCOUNT_PURGE
from clickledger.plans.weekly_sql import WEEKLY_TABLES

_PURGE_PATTERN = "'frontdesk@|.branch.example'"


def _company_subquery(agg_expr: str, table: str) -> str:
    return f"(SELECT coalesce({agg_expr}, 0)::BIGINT FROM {table} WHERE company = s.company)"


# Newly excluded rows are kept with a null user ID because they can still set the reporting window.
EXCLUSION_LIST_ROLLOUT = f"""
WITH first_users AS (SELECT DISTINCT * FROM user_week_history),
purged_tables AS (WITH user_week_history AS (FROM first_users) FROM ({HISTORY_ACCOUNT_PURGE})),
masked_log AS (
    SELECT * REPLACE (CASE WHEN NOT regexp_matches(userid, {_PURGE_PATTERN}) THEN userid END AS userid)
    FROM usage_log),
started AS (
    WITH {CLEAN}
    SELECT company, count(day) AS first_rows
    FROM (SELECT company, day FROM attributed UNION ALL SELECT company, NULL FROM first_users)
    GROUP BY company)
FROM (
    WITH usage_log AS (FROM masked_log),
    user_week_history AS (FROM purged_tables WHERE username IS NOT NULL),
    tier_week_history AS (SELECT *, table_name AS report FROM purged_tables WHERE username IS NULL),
    {WEEKLY_TABLES}, {CATALOG},
    credited AS (
        SELECT company, all_events FROM window_users
        UNION ALL
        SELECT company, all_events FROM first_users
        WHERE username <> '0' AND NOT regexp_matches(username, {_PURGE_PATTERN}))
    SELECT * REPLACE (removed_rows - daily_rows AS removed_rows)
    FROM (SELECT company, {_company_subquery("count(*)", "attributed")} AS daily_rows,
                 first_rows AS removed_rows, {_company_subquery("count(*)", "unused")} AS unused_modules,
                 {_company_subquery("count(*)", "roster")} AS roster_users,
                 {_company_subquery("sum(all_events)", "credited")} AS lifetime_events,
                 {_company_subquery("sum(all_events)", "tier_tables")} AS tier_events,
                 (SELECT max(week) FROM user_table WHERE company = s.company) AS last_week
          FROM started s))"""
