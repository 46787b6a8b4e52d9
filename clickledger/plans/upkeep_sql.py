"""DuckDB SQL equivalents of the history repairs and account purge."""

from clickledger.plans.common_sql import COUNT_NAMES, SUMMED_COUNTS, tier_case_sql
from clickledger.plans.quality_sql import HISTORY_VALIDATION
from clickledger.plans.weekly_sql import WEEKLY_TABLES

_RENUMBERED_WEEK = """
(h.week - (SELECT count(*) FROM copies c WHERE c.company = h.company AND c.week < h.week))::INT"""

_REPAIRED = f"""
weeks AS (
    SELECT company, week, list_sort(list(DISTINCT (username, {COUNT_NAMES}))) AS members,
           bool_or(username <> '0') AS has_user
    FROM user_week_history GROUP BY company, week),
copies AS (
    SELECT w.company, w.week FROM weeks w
    JOIN weeks p ON p.company = w.company AND p.week = w.week - 1
    WHERE w.members = p.members AND w.has_user),
repaired_users AS (
    SELECT company, username, {COUNT_NAMES}, number_of_user, group_size, h.week AS old_week,
           {_RENUMBERED_WEEK} AS week
    FROM user_week_history h ANTI JOIN copies USING (company, week))"""

HISTORY_RERUN_REPAIR = f"WITH {_REPAIRED} SELECT * FROM repaired_users"


def _stage_summary_sql(stage: str) -> str:
    """Build a stage's summary query over the three history tables, or CTEs that shadow them."""
    union_sql = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, company, week, all_events FROM {table}"
        for table in ("user_week_history", "tier_week_history", "champion_week_history")
    )
    return f"""
SELECT '{stage}' AS stage, table_name, company, count(*) AS row_count,
       sum(all_events)::BIGINT AS all_events, max(week) AS last_week,
       coalesce(max(found), 0)::BIGINT AS findings
FROM ({union_sql})
LEFT JOIN (SELECT table_name, company, sum(findings) AS found FROM ({HISTORY_VALIDATION})
           GROUP BY ALL) USING (table_name, company)
GROUP BY table_name, company"""


WEEKLY_REPAIR_CYCLE = f"""
WITH {_REPAIRED},
repaired_tiers AS (
    SELECT DISTINCT * REPLACE ({_RENUMBERED_WEEK} AS week) FROM tier_week_history h
    ANTI JOIN (FROM copies WHERE week <> 1) USING (company, week))
{_stage_summary_sql("stored")}
UNION ALL FROM (
    WITH user_week_history AS (FROM repaired_users), tier_week_history AS (FROM repaired_tiers),
    {WEEKLY_TABLES}
    {_stage_summary_sql("repaired")}
    UNION ALL FROM (
        WITH user_week_history AS (FROM user_table), tier_week_history AS (FROM tier_tables),
             champion_week_history AS (FROM champion_tables)
        {_stage_summary_sql("reported")}))"""

HISTORY_ACCOUNT_PURGE = f"""
WITH marked AS (
    SELECT *, regexp_matches(username, 'frontdesk@|.branch.example') AS purged,
           CASE week WHEN 0 THEN 1 ELSE week END AS tier_week
    FROM user_week_history),
touched AS (FROM marked QUALIFY bool_or(purged) OVER (PARTITION BY company)),
rest AS (FROM touched WHERE NOT purged),
sizes AS (
    SELECT company, w.week, count(DISTINCT username) FILTER (username <> '0') AS users,
           {tier_case_sql("users")} AS tier
    FROM (SELECT DISTINCT company, week FROM rest) w JOIN rest r USING (company)
    WHERE r.week <= w.week GROUP BY company, w.week),
resized AS (FROM rest JOIN sizes USING (company, week))
SELECT 'user_weeks' AS table_name, company, username, week, {COUNT_NAMES},
       number_of_user, group_size
FROM user_week_history ANTI JOIN touched USING (company)
UNION SELECT 'user_weeks', company, username, week, {COUNT_NAMES}, users, tier FROM resized
UNION SELECT report, company, NULL, week, {COUNT_NAMES}, number_of_user, group_size
FROM tier_week_history h ANTI JOIN touched t ON t.company = h.company AND t.tier_week = h.week
UNION SELECT 'g' || tier, company, NULL, tier_week, {SUMMED_COUNTS}, users, tier
FROM resized GROUP BY company, week, tier_week, users, tier"""
