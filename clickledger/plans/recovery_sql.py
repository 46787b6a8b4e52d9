"""DuckDB SQL equivalents of the rebuilds and restart simulations."""

from clickledger.plans.common_sql import (
    CLEAN,
    COUNT_NAMES,
    LOG_SIZES,
    LATEST_EVENT_TIME,
    RUNS,
    SUMMED_COUNTS,
    ACTIVITY_COUNTS,
    USER_WEEKS,
    champion_sizes_cte,
    scoring_ctes,
    tier_case_sql,
)
from clickledger.plans.daily_sql import DAY_TABLES
from clickledger.plans.weekly_sql import WEEKLY_TABLES

WEEKLY_FIRST_RUN_BACKFILL = f"""
WITH {USER_WEEKS}, {LOG_SIZES}
SELECT 'g' || group_size AS report, company, week, {SUMMED_COUNTS}, number_of_user, group_size
FROM user_weeks JOIN log_sizes USING (company) GROUP BY ALL"""

# Both replay fragments require the ``runs`` and ``run_events`` CTEs to be defined first.
COMPANY_RUNS = f"""
totals AS (
    SELECT run_end, company, {ACTIVITY_COUNTS} FROM run_events WHERE run_end IS NOT NULL GROUP BY ALL),
counted AS (
    SELECT *,
           (SELECT count(*)::INT FROM totals e
            WHERE e.company = t.company AND e.run_end < t.run_end) AS user_table_week,
           (SELECT count(DISTINCT username) FROM run_events e
            WHERE e.company = t.company AND e.run_end <= t.run_end) AS number_of_user
    FROM totals t)
SELECT run_end, company, 'g' || {tier_case_sql("number_of_user")} AS report, user_table_week,
       greatest(user_table_week, 1) AS week, {COUNT_NAMES}, number_of_user,
       {tier_case_sql("number_of_user")} AS group_size
FROM counted"""

CHAMPION_RUNS = f"""
run_users AS (
    SELECT run_end, company, username, {ACTIVITY_COUNTS}
    FROM run_events WHERE label = 1 AND run_end IS NOT NULL GROUP BY ALL),
{scoring_ctes("run_users", "run_end, company")},
{champion_sizes_cte("run_users", "run_end, company")},
totals AS (SELECT run_end, company, {SUMMED_COUNTS} FROM engaged GROUP BY ALL),
company_runs AS (
    SELECT run_end, company
    FROM (SELECT company, min(run_end) AS first_run FROM totals GROUP BY company)
    JOIN runs ON run_end >= first_run)
SELECT r.run_end, r.company, report,
       row_number() OVER (PARTITION BY r.company ORDER BY r.run_end)::INT AS week,
       coalesce(amount_of_signin, 0) AS amount_of_signin,
       coalesce(amount_of_submitted, 0) AS amount_of_submitted,
       coalesce(all_events, 0) AS all_events, group_size, number_of_user
FROM company_runs r JOIN champion_routes USING (company) LEFT JOIN totals USING (run_end, company)
ASOF JOIN champion_sizes s ON r.company = s.company AND r.run_end >= s.run_end"""

WEEKLY_COMPANY_REPLAY = f"WITH {RUNS}, {COMPANY_RUNS}"

WEEKLY_CHAMPION_REPLAY = f"WITH {RUNS}, {CHAMPION_RUNS}"

DAILY_REPORT_RESTART = f"""
WITH {CLEAN}, {DAY_TABLES}
SELECT table_name, report_date, company, count(*) AS row_count, sum(events)::BIGINT AS events
FROM day_rows WHERE report_date IN (SELECT DISTINCT day FROM clean ORDER BY day DESC LIMIT 2)
GROUP BY ALL"""

# Evaluate the weekly run twice, shadowing the second run's inputs with the previous week's output.
_LAST_WEEK = f"WITH usage_log AS (SELECT * FROM earlier_log), {WEEKLY_TABLES}"
_FIRST_RUN = "EXISTS (SELECT * FROM earlier_log)"

WEEKLY_REPORT_RESTART = f"""
WITH earlier_log AS (
    SELECT * FROM usage_log WHERE originaltimestamp <= {LATEST_EVENT_TIME} - INTERVAL 168 HOUR),
earlier_users AS ({_LAST_WEEK} SELECT * FROM user_table),
earlier_tiers AS ({_LAST_WEEK} SELECT * FROM tier_tables),
earlier_champions AS (
    {_LAST_WEEK} SELECT * FROM champion_tables WHERE {_FIRST_RUN}
    UNION ALL BY NAME SELECT * FROM champion_week_history WHERE NOT {_FIRST_RUN})
SELECT table_name, company, count(*) AS row_count, max(week) AS last_week,
       sum(all_events)::BIGINT AS all_events
FROM (WITH user_week_history AS (SELECT * FROM earlier_users),
           tier_week_history AS (SELECT * FROM earlier_tiers),
           champion_week_history AS (SELECT * FROM earlier_champions), {WEEKLY_TABLES}
      SELECT * FROM company_rows
      UNION ALL SELECT report, company, week, {COUNT_NAMES} FROM champion_tables)
GROUP BY ALL"""
