"""DuckDB SQL equivalents of the trend queries."""

from clickledger.plans.common_sql import (
    CLEAN,
    LATEST_DAY,
    LOG_SIZES,
    SUMMED_COUNTS,
    ACTIVITY_COUNTS,
    USER_WEEKS,
    tier_case_sql,
)

_CALENDAR_WEEKS = f"""{CLEAN},
calendar_weeks AS (
    SELECT date_trunc('week', day)::DATE AS week_start, label, company, username, {ACTIVITY_COUNTS}
    FROM attributed GROUP BY ALL)"""

CHAMPION_COHORT_COMPARISON = f"""
WITH {_CALENDAR_WEEKS}
SELECT week_start, label, count(DISTINCT company) AS companies, count(*) AS users, {SUMMED_COUNTS},
       median(w.all_events) AS median_user_events,
       avg((w.amount_of_submitted > 0)::INT) AS submitter_share
FROM calendar_weeks w GROUP BY ALL"""

COMPANY_TIER_PERIODS = f"""
WITH {CLEAN},
arrivals AS (SELECT company, min(event_time) AS seen FROM attributed GROUP BY company, username),
growth AS (SELECT *, count(*) OVER (PARTITION BY company ORDER BY seen) AS users FROM arrivals),
periods AS (
    SELECT company, {tier_case_sql("users")} AS group_size, min(seen) AS valid_from,
           lead(min(seen)) OVER (PARTITION BY company ORDER BY min(seen)) AS valid_to,
           min(users) AS users_at_start
    FROM growth GROUP BY 1, 2)
SELECT p.*, count(*) AS events
FROM attributed e ASOF JOIN periods p ON e.company = p.company AND event_time >= valid_from
GROUP BY ALL"""

COMPANY_WEEK_TRENDS = """
WITH weeks AS (
    SELECT company, week, sum(all_events)::BIGINT AS all_events, max(group_size) AS group_size
    FROM tier_week_history WHERE week IS NOT NULL GROUP BY ALL)
SELECT w.*, max(p.all_events) FILTER (p.week = w.week::BIGINT - 1) AS previous_events,
       w.all_events / nullif(previous_events, 0) - 1 AS growth,
       avg(p.all_events) FILTER (p.week >= w.week::BIGINT - 3) AS moving_average,
       sum(p.all_events)::BIGINT AS running_events,
       coalesce(w.group_size <> arg_max(p.group_size, p.week) FILTER (p.week < w.week), false)
           AS tier_changed
FROM weeks w JOIN weeks p ON p.company = w.company AND p.week <= w.week GROUP BY 1, 2, 3, 4"""

USAGE_ROLLUP = f"""
WITH {CLEAN}, {LOG_SIZES},
monthly AS (
    SELECT *, date_trunc('month', day)::DATE AS month_start
    FROM attributed JOIN log_sizes USING (company))
SELECT CASE WHEN company IS NOT NULL THEN 'company' WHEN group_size IS NOT NULL THEN 'tier'
            WHEN month_start IS NOT NULL THEN 'month' ELSE 'total' END AS level,
       month_start, group_size, company, count(DISTINCT username) AS users, {ACTIVITY_COUNTS}
FROM monthly GROUP BY ROLLUP (month_start, group_size, company) HAVING count(*) > 0"""

COMPANY_USAGE_ANOMALIES = f"""
WITH {CLEAN},
calendar AS (
    SELECT company, unnest(generate_series(min(day), {LATEST_DAY}, INTERVAL 1 DAY))::DATE AS day
    FROM attributed GROUP BY company),
series AS (
    SELECT company, day, count(event_time) AS events
    FROM calendar LEFT JOIN attributed USING (company, day) GROUP BY ALL)
SELECT d.company, d.day AS activity_date, d.events, avg(p.events) AS baseline_mean,
       stddev_pop(p.events) AS baseline_stddev,
       (d.events - baseline_mean) / baseline_stddev AS z_score
FROM (SELECT *, day - unnest([7, 14, 21, 28, 35, 42]) AS earlier FROM series) d
JOIN series p ON p.company = d.company AND p.day = d.earlier
GROUP BY 1, 2, 3
HAVING count(*) = 6 AND min(p.events) < max(p.events)
   AND (6 * d.events - sum(p.events)) * (6 * d.events - sum(p.events))
       > 9 * (6 * sum(p.events * p.events) - sum(p.events) * sum(p.events))"""

ROLLING_ACTIVE_USERS = f"""
WITH {CLEAN},
spread AS (
    SELECT *, unnest(range(28))::INT AS age
    FROM (SELECT DISTINCT company, username, day FROM attributed))
SELECT company, day + age AS activity_date, count(DISTINCT username) FILTER (age < 1) AS users_1d,
       count(DISTINCT username) FILTER (age < 7) AS users_7d, count(DISTINCT username) AS users_28d,
       users_1d / users_28d AS stickiness
FROM spread WHERE day + age <= {LATEST_DAY} GROUP BY 1, 2"""

USER_RETENTION_COHORTS = f"""
WITH {_CALENDAR_WEEKS},
followed AS (
    SELECT label, username, min(week_start) AS cohort_week,
           unnest(generate_series(min(week_start), (SELECT max(week_start) FROM calendar_weeks),
                                  INTERVAL 7 DAY))::DATE AS week_start
    FROM calendar_weeks GROUP BY label, username)
SELECT label, cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_later,
       count(*) AS cohort_users, count(all_events) AS active_users,
       count(all_events) / count(*) AS retention
FROM followed LEFT JOIN calendar_weeks USING (label, username, week_start) GROUP BY 1, 2, 3"""

USER_LIFECYCLE_WEEKS = f"""
WITH {USER_WEEKS},
users AS (SELECT company, username, list(week) AS weeks FROM active_weeks GROUP BY ALL),
states AS (
    SELECT company, week, list_contains(weeks, week) AS now,
           list_contains(weeks, week - 1) AS prior, list_min(weeks) < week AS known
    FROM all_weeks JOIN users USING (company))
SELECT company, week, count(*) FILTER (now AND NOT known) AS new_users,
       count(*) FILTER (now AND prior) AS retained_users,
       count(*) FILTER (now AND known AND NOT prior) AS returned_users,
       count(*) FILTER (prior AND NOT now) AS lapsed_users
FROM states GROUP BY ALL"""
