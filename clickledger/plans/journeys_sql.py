"""DuckDB SQL equivalents of the session queries."""

from clickledger.plans.common_sql import CLEAN, SESSIONS

USER_SESSIONS = f"WITH {SESSIONS} SELECT * FROM sessions"

SIGNIN_CONFIRM_FUNNEL = f"""
WITH {CLEAN},
delays AS (
    SELECT s.company,
           CASE WHEN c.event_time <= s.event_time + INTERVAL 30 MINUTE
                THEN (epoch_us(c.event_time) - epoch_us(s.event_time)) / 1e6 END AS delay
    FROM (SELECT * FROM attributed WHERE contains(event_name, 'Signin')) s
    ASOF LEFT JOIN (SELECT * FROM attributed WHERE contains(event_name, 'ยืนยัน')) c
        ON s.username = c.username AND s.event_time < c.event_time)
SELECT company, count(*) AS signins, count(delay) AS converted,
       count(delay) / count(*) AS conversion_rate, median(delay) AS median_seconds
FROM delays GROUP BY company"""

SESSION_STEPS = f"""
WITH {SESSIONS}
SELECT company, label, event_name AS from_event,
       lead(event_name) OVER (PARTITION BY username, session_start
                              ORDER BY event_time, messageid, event_name) AS to_event
FROM session_events"""

MODULE_TRANSITIONS = f"""
SELECT from_event, to_event, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS probability
FROM ({SESSION_STEPS}) GROUP BY from_event, to_event"""

FREQUENT_MODULE_SETS = f"""
WITH {SESSIONS},
members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY username, session_start) AS id, event_name AS name
    FROM session_events WHERE event_name <> 'Loading_page'),
items AS (
    SELECT *, count(*) OVER (PARTITION BY name) / (SELECT count(*) FROM sessions) AS share
    FROM members),
found AS (
    SELECT a.name AS module_a, b.name AS module_b, NULL AS module_c, count(*) AS sessions,
           any_value(a.share * b.share) AS expected
    FROM items a JOIN items b ON a.id = b.id AND a.name < b.name GROUP BY ALL
    UNION ALL
    SELECT a.name, b.name, c.name, count(*), any_value(a.share * b.share * c.share)
    FROM items a JOIN items b ON a.id = b.id AND a.name < b.name
    JOIN items c ON b.id = c.id AND b.name < c.name GROUP BY ALL),
supported AS (
    SELECT *, found.sessions / (SELECT count(*) FROM sessions) AS support FROM found
    WHERE found.sessions >= 2 AND found.sessions * 500 >= (SELECT count(*) FROM sessions))
SELECT module_a, module_b, module_c, sessions, support, support / expected AS lift FROM supported"""
