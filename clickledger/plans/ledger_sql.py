"""DuckDB SQL equivalent of the weekly run ledger."""

from clickledger.plans.common_sql import CLEAN
from clickledger.plans.recovery_sql import CHAMPION_RUNS, COMPANY_RUNS

WEEKLY_RUN_LEDGER = f"""
WITH RECURSIVE {CLEAN},
triggers AS (
    SELECT receivedat::DATE AS trigger_date,
           max(max(originaltimestamp)) OVER (ORDER BY receivedat::DATE) AS window_end
    FROM usage_log GROUP BY receivedat::DATE),
runs(trigger_date, run_end) AS (
    SELECT min(trigger_date), min(window_end) FROM triggers WHERE window_end IS NOT NULL
    UNION ALL
    SELECT min(t.trigger_date), min(window_end)
    FROM triggers t JOIN runs ON window_end - INTERVAL 144 HOUR > run_end HAVING count(*) > 0),
run_events AS (
    SELECT attributed.*, run_end FROM attributed
    JOIN runs ON event_time >= run_end - INTERVAL 144 HOUR AND receivedat::DATE <= trigger_date),
first_stored AS (
    SELECT * EXCLUDE (run_end, user_table_week), min(run_end) AS run_end
    FROM (WITH {COMPANY_RUNS}) GROUP BY ALL),
champion_weeks AS (WITH {CHAMPION_RUNS})
SELECT trigger_date,
       CASE WHEN window_end IS NULL THEN 'no_time' WHEN run_end IS NULL THEN 'overlap'
            ELSE 'ran' END AS status,
       window_end - INTERVAL 144 HOUR AS window_start, window_end,
       (SELECT count(DISTINCT username) FROM run_events WHERE run_end = r.run_end) AS user_rows,
       (SELECT count(*) FROM first_stored WHERE run_end = r.run_end) AS tier_rows,
       (SELECT count(*) FROM champion_weeks WHERE run_end = r.run_end) AS champion_rows,
       (SELECT count(*) FROM run_events WHERE run_end = r.run_end) AS events
FROM triggers LEFT JOIN runs r USING (trigger_date)"""
