"""DuckDB SQL equivalents of the data quality checks."""

from clickledger.plans.common_sql import (
    CATALOG,
    CLEAN,
    COMPANY,
    EXCLUDED_PATTERNS,
    RUNS,
    SUMMED_COUNTS,
    tier_case_sql,
)

_OUTCOMES = f"""
rules AS (
    SELECT userid, list_filter({EXCLUDED_PATTERNS}, lambda rule: regexp_matches(userid, rule))[1] AS rule,
           {COMPANY} AS company
    FROM (SELECT DISTINCT userid FROM usage_log)),
outcomes AS (
    SELECT *, CASE WHEN userid IS NULL THEN 'no_user' WHEN originaltimestamp IS NULL THEN 'no_time'
                   WHEN rule IS NOT NULL THEN 'excluded_pattern'
                   WHEN userid = 'a' THEN 'excluded_value'
                   WHEN company IS NULL THEN 'kept_no_company' ELSE 'kept' END AS outcome
    FROM usage_log LEFT JOIN rules USING (userid))"""

CLEANSING_AUDIT = f"""
WITH {_OUTCOMES}
SELECT receivedat::DATE AS received_date, outcome,
       CASE WHEN outcome = 'excluded_pattern' THEN rule ELSE '' END AS matched_rule,
       count(*) AS row_count, count(DISTINCT userid) AS users
FROM outcomes GROUP BY ALL"""

COMPANY_KEY_COLLISIONS = f"""
WITH {CLEAN},
domains AS (
    SELECT company, lower(split_part(username, '@', -1)) AS email_domain,
           count(DISTINCT username) AS users, count(*) AS events
    FROM attributed GROUP BY ALL)
SELECT *, count(*) OVER own AS company_domains, events / sum(events) OVER own AS event_share
FROM domains WINDOW own AS (PARTITION BY company) QUALIFY company_domains > 1"""

WINDOW_COVERAGE_GAPS = f"""
WITH {RUNS}
SELECT company, count(*) FILTER (receivedat <= run_end) AS reported,
       count(*) FILTER (run_end IS NULL) AS between_windows,
       count(*) FILTER (receivedat > run_end) AS arrived_late,
       (between_windows + arrived_late) / count(*) AS missed_share,
       count(DISTINCT username) - count(DISTINCT username) FILTER (receivedat <= run_end)
           AS missed_users
FROM run_events GROUP BY company"""

ARRIVAL_DELAY_PROFILE = f"""
WITH {CLEAN},
delays AS (SELECT day, greatest(receivedat::DATE - day, 0)::INT AS delay FROM clean),
days AS (
    SELECT DISTINCT day,
           greatest((SELECT max(receivedat)::DATE FROM clean) - day, 0)::INT AS days_observed
    FROM clean),
waits AS (
    SELECT day, unnest(generate_series(0, least(days_observed, 14)))::INT AS days_late FROM days
    UNION SELECT day, delay FROM delays)
SELECT day AS report_date, days_late, count(*) FILTER (delay = days_late) AS events, days_observed,
       CASE WHEN days_observed >= 14 THEN avg((delay <= days_late)::INT) END AS complete_share
FROM waits JOIN days USING (day) JOIN delays USING (day) GROUP BY day, days_late, days_observed"""

# Default exclusion patterns, with the non-domain patterns restricted to whole-word matches.
_INTENDED_EXCLUSION_PATTERN = (
    "@(vendor|freemail|postbox).example"
    r"|(^|\PL)(0f0f7e57c0de4b1d9e2c6a38|tester_vendor|aaa)(\PL|$)"
)

EXCLUSION_SIDE_EFFECTS = f"""
WITH {_OUTCOMES},
companies AS (
    SELECT company, count(*) AS total, count(*) FILTER (outcome = 'kept') AS kept_events
    FROM outcomes WHERE originaltimestamp IS NOT NULL GROUP BY company)
SELECT company, rule AS matched_rule, count(DISTINCT userid) AS excluded_users,
       count(*) AS excluded_events, kept_events, count(*) / total AS lost_share
FROM outcomes JOIN companies USING (company)
WHERE outcome = 'excluded_pattern' AND NOT regexp_matches(userid, '{_INTENDED_EXCLUSION_PATTERN}')
GROUP BY company, rule, kept_events, total"""

CHAMPION_ROUTE_GAPS = f"""
WITH {CLEAN},
active AS (SELECT company, count(*) AS events FROM attributed WHERE label = 1 GROUP BY company),
gaps AS (
    SELECT company, 'unrouted' AS issue, NULL AS report
    FROM active ANTI JOIN champion_routes USING (company)
    UNION
    SELECT company, 'unused_route', report FROM champion_routes ANTI JOIN active USING (company)
    UNION
    SELECT company, 'stranded_history', report
    FROM champion_week_history ANTI JOIN champion_routes USING (company, report))
SELECT gaps.*, coalesce(events, 0) AS champion_events FROM gaps LEFT JOIN active USING (company)"""

MODULE_NAME_VARIANTS = rf"""
WITH {CLEAN}, {CATALOG},
totals AS (
    SELECT event_name, count(event_time) AS total,
           nfc_normalize(lower(regexp_replace(event_name, '[\s\pZ]', '', 'g'))) AS letters
    FROM catalog LEFT JOIN clean USING (event_name) GROUP BY event_name)
SELECT event_name, total,
       first_value(event_name) OVER (alike ORDER BY total DESC, event_name) AS main_name,
       count(*) OVER alike AS spellings
FROM totals WINDOW alike AS (PARTITION BY letters) QUALIFY spellings > 1"""

IDENTITY_STITCHING = f"""
WITH RECURSIVE {CLEAN},
visits AS (SELECT DISTINCT username, anonymousid FROM clean WHERE anonymousid <> ''),
spokes AS (SELECT username, min(username) OVER (PARTITION BY anonymousid) AS other FROM visits),
links AS (SELECT * FROM spokes UNION SELECT other, username FROM spokes),
users AS (SELECT DISTINCT username, company FROM clean),
reached(origin, username) AS (
    SELECT username, username FROM users
    WHERE username NOT IN (SELECT username FROM links WHERE other < username)
    UNION SELECT origin, other FROM reached JOIN links USING (username)),
identities AS (SELECT username, min(origin) AS identity FROM reached GROUP BY username)
SELECT username, identity, count(*) OVER linked AS accounts,
       coalesce(company, CASE WHEN count(DISTINCT company) OVER linked = 1
                              THEN min(company) OVER linked END) AS resolved_company
FROM identities JOIN users USING (username) WINDOW linked AS (PARTITION BY identity)"""

HISTORY_VALIDATION = f"""
WITH histories AS (
    SELECT 'user_week_history' AS table_name, * FROM user_week_history
    UNION ALL BY NAME SELECT 'tier_week_history' AS table_name, * FROM tier_week_history
    UNION ALL BY NAME SELECT 'champion_week_history' AS table_name, * FROM champion_week_history),
issues AS (
    SELECT table_name, company, count(*) - count(week) AS null_week,
           count(*) FILTER (number_of_user IS NULL OR group_size IS NULL) AS null_size,
           count(number_of_user) FILTER (group_size <> {tier_case_sql("number_of_user")}) AS wrong_tier,
           count(*) FILTER (table_name = 'tier_week_history' AND report <> 'g' || group_size)
               AS wrong_report,
           count(week) - count(DISTINCT (week, username)) FILTER (week IS NOT NULL) AS repeated_key,
           max(week)::BIGINT - min(week) + 1 - count(DISTINCT week) AS missing_week
    FROM histories GROUP BY table_name, company)
SELECT * FROM (UNPIVOT issues ON COLUMNS(* EXCLUDE (table_name, company))
               INTO NAME issue VALUE findings)
WHERE findings > 0"""

HISTORY_RECONCILIATION = f"""
WITH u AS (
    SELECT company, CASE week WHEN 0 THEN 1 ELSE week END AS week, {SUMMED_COUNTS}
    FROM user_week_history GROUP BY 1, 2),
t AS (SELECT company, week, {SUMMED_COUNTS} FROM tier_week_history GROUP BY 1, 2)
SELECT company, week,
       CASE WHEN t.all_events IS NULL THEN 'user_only' WHEN u.all_events IS NULL THEN 'tier_only'
            ELSE 'differs' END AS status,
       coalesce(t.amount_of_signin, 0) - coalesce(u.amount_of_signin, 0) AS signin_gap,
       coalesce(t.amount_of_submitted, 0) - coalesce(u.amount_of_submitted, 0) AS submitted_gap,
       coalesce(t.all_events, 0) - coalesce(u.all_events, 0) AS events_gap
FROM u FULL JOIN t USING (company, week)
WHERE status <> 'differs' OR signin_gap <> 0 OR submitted_gap <> 0 OR events_gap <> 0"""

ANONYMOUS_EVENT_ATTRIBUTION = f"""
WITH sightings AS (
    SELECT anonymousid AS browser, originaltimestamp AS seen, min(userid) AS userid FROM usage_log
    WHERE userid IS NOT NULL AND originaltimestamp IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT messageid, originaltimestamp AS event_time, event, s.userid,
           CASE WHEN coalesce(anonymousid, '') = '' THEN 'no_browser'
                WHEN seen IS NULL OR seen > event_time + INTERVAL 30 MINUTE THEN 'no_owner'
                WHEN s.userid = 'a' OR regexp_matches(s.userid, array_to_string({EXCLUDED_PATTERNS}, '|'))
                THEN 'excluded' ELSE 'credited' END AS outcome
    FROM (FROM usage_log WHERE userid IS NULL AND originaltimestamp IS NOT NULL)
    ASOF LEFT JOIN sightings s ON anonymousid = browser AND originaltimestamp <= seen)
SELECT messageid, event_time, coalesce(event, 'Loading_page') AS event_name, outcome,
       CASE WHEN outcome = 'credited' THEN userid END AS username,
       CASE WHEN outcome = 'credited' THEN {COMPANY} END AS company
FROM judged"""
