"""Shared common table expressions (CTEs) used to build the DuckDB queries."""

# The default exclusion patterns, in their original order.
EXCLUDED_PATTERNS = (
    "['@vendor.example', '@freemail.example', '@postbox.example', "
    "'0f0f7e57c0de4b1d9e2c6a38', 'tester_vendor', 'aaa']"
)
LABEL = "CAST(regexp_matches(username, 'alder|birch|cedar|dogwood') AS INT)"
COMPANY = (
    r"nullif(lower(replace(regexp_extract(userid, '@.?[\p{L}\p{N}_]+'), '@', '')), '')"
)

COUNT_NAMES = "amount_of_signin, amount_of_submitted, all_events"
ACTIVITY_COUNTS = """
    count(*) FILTER (contains(event_name, 'Signin')) AS amount_of_signin,
    count(*) FILTER (contains(event_name, 'ยืนยัน')) AS amount_of_submitted,
    count(*) AS all_events"""
SUMMED_COUNTS = """
    sum(amount_of_signin)::BIGINT AS amount_of_signin,
    sum(amount_of_submitted)::BIGINT AS amount_of_submitted,
    sum(all_events)::BIGINT AS all_events"""
P_VALUE = r"regexp_replace(coalesce(properties_value, 'None'), '[^\x{0E00}-\x{0E7F}a-zA-Z]', '', 'g')"
LATEST_EVENT_TIME = "(SELECT max(originaltimestamp) FROM usage_log)"
LATEST_DAY = "(SELECT max(day) FROM clean)"


def tier_case_sql(user_count: str) -> str:
    return f"""CASE WHEN {user_count} <= 2 THEN 1 WHEN {user_count} <= 6 THEN 2
                    WHEN {user_count} <= 12 THEN 3 ELSE 4 END"""


def cleansing_ctes(log_table: str) -> str:
    """Build the ``clean`` (cleansed events) and ``attributed`` (those with a company) CTEs."""
    return f"""
clean AS (
    SELECT *, userid AS username, originaltimestamp AS event_time, originaltimestamp::DATE AS day,
           coalesce(event, 'Loading_page') AS event_name, {LABEL} AS label,
           {COMPANY} AS company
    FROM {log_table}
    WHERE userid <> 'a' AND originaltimestamp IS NOT NULL
      AND NOT regexp_matches(userid, array_to_string({EXCLUDED_PATTERNS}, '|'))),
attributed AS (SELECT * FROM clean WHERE company IS NOT NULL)"""


def scoring_ctes(table: str, group_cols: str) -> str:
    """Build the ``scored`` (rows with quartile scores) and ``engaged`` (engaged users) CTEs."""

    def score_sql(metric: str) -> str:
        return f"""CASE WHEN {metric} <= quantile_cont({metric}, 0.25) OVER peers THEN 1
                        WHEN {metric} <= quantile_cont({metric}, 0.5) OVER peers THEN 2
                        WHEN {metric} <= quantile_cont({metric}, 0.75) OVER peers THEN 3 ELSE 4 END"""

    return f"""
scored AS (
    SELECT *, concat(signin_score, submitted_score, event_score) AS rfm_group,
           signin_score + submitted_score + event_score AS rfm_score
    FROM (SELECT *, {score_sql("amount_of_signin")} AS signin_score,
                 {score_sql("amount_of_submitted")} AS submitted_score,
                 {score_sql("all_events")} AS event_score
          FROM {table} WINDOW peers AS (PARTITION BY {group_cols}))),
engaged AS (
    SELECT * FROM scored
    QUALIFY rfm_score >= 9 OR rfm_score = max(rfm_score) OVER (PARTITION BY {group_cols}))"""


def champion_sizes_cte(table: str, group_cols: str) -> str:
    """Build the ``champion_sizes`` CTE from a table with one row per active user."""
    return f"""
champion_sizes AS (
    SELECT {group_cols}, count(*) AS active_users, max(all_events) AS busiest_user_events,
           CASE WHEN contains(company, 'zz') THEN 4 WHEN contains(company, 'alder') THEN 1
                WHEN contains(company, 'cedar') THEN 3 WHEN contains(company, 'birch') THEN 2
                ELSE count(*) END::INT AS group_size,
           CASE WHEN contains(company, 'zz') THEN 22 WHEN contains(company, 'alder') THEN 2
                WHEN contains(company, 'cedar') THEN 10 WHEN contains(company, 'birch') THEN 3
                END::BIGINT AS number_of_user
    FROM {table} GROUP BY {group_cols})"""


CLEAN = cleansing_ctes("usage_log")

IN_WINDOW = f"""{CLEAN},
in_window AS (SELECT * FROM clean WHERE event_time >= {LATEST_EVENT_TIME} - INTERVAL 144 HOUR),
window_users AS (
    SELECT company, username, label, {ACTIVITY_COUNTS}
    FROM in_window WHERE company IS NOT NULL GROUP BY ALL),
window_champions AS (SELECT * FROM window_users WHERE label = 1)"""

ROSTER_SIZES = f"""{IN_WINDOW},
roster AS (
    SELECT company, username FROM window_users
    UNION SELECT company, username FROM user_week_history WHERE username <> '0'),
sizes AS (
    SELECT company, count(*) AS number_of_user, {tier_case_sql("count(*)")} AS group_size,
           count(*) FILTER (NOT contains(username, '0')) AS legacy_number_of_user
    FROM roster GROUP BY company)"""

LOG_SIZES = f"""
log_sizes AS (
    SELECT company, count(DISTINCT username) AS number_of_user,
           {tier_case_sql("number_of_user")} AS group_size
    FROM attributed GROUP BY company)"""

CATALOG = """
catalog AS (
    SELECT event_name, event_name NOT IN (SELECT event_name FROM module_catalog) AS is_new
    FROM (SELECT event_name FROM clean UNION SELECT event_name FROM module_catalog)),
unused AS (
    SELECT company, unnest((SELECT list(event_name) FROM catalog)) AS non_click_event
    FROM (SELECT DISTINCT company FROM attributed)
    EXCEPT SELECT company, event_name FROM attributed)"""

USER_WEEKS = f"""{CLEAN},
week_events AS (
    SELECT *, 1 + least((day - first_day) // 7, span // (168 * 3600 * 1000000::BIGINT))::INT AS week
    FROM (SELECT *, min(day) OVER own AS first_day,
                 epoch_us(max(event_time) OVER own) - epoch_us(min(event_time) OVER own) AS span
          FROM attributed WINDOW own AS (PARTITION BY company))),
active_weeks AS (SELECT company, week, username, {ACTIVITY_COUNTS} FROM week_events GROUP BY ALL),
all_weeks AS (
    SELECT company, unnest(generate_series(1, max(week)))::INT AS week, max(week) AS final_week
    FROM active_weeks GROUP BY company),
user_weeks AS (
    SELECT * FROM active_weeks
    UNION ALL
    SELECT company, week, '0', 0, 0, 0
    FROM all_weeks ANTI JOIN active_weeks USING (company, week))"""

RUNS = f"""{CLEAN},
runs AS (
    SELECT unnest(generate_series(max(originaltimestamp), min(originaltimestamp),
                                  INTERVAL '-168 hours')) AS run_end
    FROM usage_log),
run_events AS (
    SELECT * FROM attributed
    LEFT JOIN runs ON event_time BETWEEN run_end - INTERVAL 144 HOUR AND run_end)"""

SESSIONS = f"""{CLEAN},
session_starts AS (
    SELECT username, event_time AS session_start
    FROM (SELECT DISTINCT username, event_time FROM clean)
    QUALIFY coalesce(event_time > lag(event_time) OVER (PARTITION BY username ORDER BY event_time)
                                  + INTERVAL 30 MINUTE, true)),
session_events AS (
    SELECT clean.*, session_start FROM clean
    ASOF JOIN session_starts s ON clean.username = s.username AND event_time >= session_start),
sessions AS (
    SELECT username, session_start, max(event_time) AS session_end, company, {ACTIVITY_COUNTS}
    FROM session_events GROUP BY ALL)"""
