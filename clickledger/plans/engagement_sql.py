"""DuckDB SQL for the engagement queries."""

from clickledger.plans.common_sql import (
    COUNT_NAMES,
    IN_WINDOW,
    LABEL,
    SUMMED_COUNTS,
    USER_WEEKS,
    scoring_ctes,
)

_SCORED_WEEKS = f"""{USER_WEEKS}, {scoring_ctes("user_weeks", "company, week")}"""

CHAMPION_ENGAGED_USERS = f"""
WITH {IN_WINDOW}, {scoring_ctes("window_champions", "company")}
SELECT company, username, {COUNT_NAMES}, rfm_group, rfm_score FROM engaged"""

COMPANY_WEEK_QUARTILES = f"""
WITH {USER_WEEKS}
SELECT company, week, metric, count(*) AS row_count, quantile_cont(amount, 0.25) AS q25,
       quantile_cont(amount, 0.5) AS q50, quantile_cont(amount, 0.75) AS q75
FROM (UNPIVOT user_weeks ON {COUNT_NAMES} INTO NAME metric VALUE amount) GROUP BY ALL"""

ENGAGEMENT_SCORES = f"""
WITH {_SCORED_WEEKS}
SELECT company, week, username, signin_score, submitted_score, event_score, rfm_group, rfm_score,
       (rfm_score >= 9)::INT AS interest
FROM scored"""

ENGAGED_WEEK_TOTALS = f"""
WITH {_SCORED_WEEKS},
everyone AS (
    SELECT company, week, count(*) FILTER (username <> '0') AS active_users,
           sum(all_events) AS events
    FROM scored GROUP BY ALL)
SELECT company, week, active_users, count(*) FILTER (username <> '0') AS engaged_users,
       {SUMMED_COUNTS}, sum(engaged.all_events) / nullif(events, 0) AS event_share
FROM engaged JOIN everyone USING (company, week) GROUP BY company, week, active_users, events"""

ENGAGED_STREAKS = f"""
WITH {_SCORED_WEEKS},
high AS (SELECT * FROM scored JOIN all_weeks USING (company, week) WHERE rfm_score >= 9),
starts AS (
    SELECT username, week AS first_week FROM high EXCEPT SELECT username, week + 1 FROM high)
SELECT company, high.username, first_week, max(week) AS last_week, count(*)::INT AS weeks,
       avg(rfm_score) AS mean_score, max(week) = max(final_week) AS ongoing
FROM high ASOF JOIN starts ON high.username = starts.username AND week >= first_week GROUP BY ALL"""

ENGAGEMENT_SCORE_TRANSITIONS = f"""
WITH {_SCORED_WEEKS},
next_scores AS (SELECT username, week - 1 AS week, rfm_score AS next_score FROM scored),
moves AS (
    SELECT {LABEL} AS label, rfm_score AS from_score, coalesce(next_score, 0) AS to_score,
           count(*) AS user_weeks
    FROM scored JOIN all_weeks USING (company, week) LEFT JOIN next_scores USING (username, week)
    WHERE username <> '0' AND week < final_week GROUP BY ALL)
SELECT *, user_weeks / sum(user_weeks) OVER (PARTITION BY label, from_score) AS share FROM moves"""
