"""DuckDB reference queries for module adoption."""

from clickledger.plans.common_sql import (
    CATALOG,
    CLEAN,
    LATEST_DAY,
    LOG_SIZES,
    LATEST_EVENT_TIME,
    P_VALUE,
)

_MODULE_USAGE = f"""{CLEAN},
used AS (
    SELECT company, event_name, count(*) AS total, min(event_time) AS first_used,
           max(event_time) AS last_used
    FROM attributed GROUP BY ALL)"""

COMPANY_EVENT_COUNTS = f"""
WITH {_MODULE_USAGE}
SELECT *, row_number() OVER (PARTITION BY company ORDER BY total DESC, event_name)::INT AS position
FROM used"""

EVENT_FREQUENCIES = f"""
WITH {CLEAN}
SELECT event_name, count(*) AS total, count(DISTINCT username) AS users,
       count(DISTINCT company) AS companies, count(*) / (SELECT count(*) FROM clean) AS share
FROM clean GROUP BY event_name"""

TOP_VALUES_PER_MODULE = f"""
WITH {CLEAN},
counts AS (SELECT event_name, {P_VALUE} AS p_value, count(*) AS total FROM clean GROUP BY ALL)
SELECT event_name, row_number() OVER (own ORDER BY total DESC, p_value)::INT AS position, p_value,
       total, total / sum(total) OVER own AS share, count(*) OVER own AS distinct_values
FROM counts WINDOW own AS (PARTITION BY event_name) QUALIFY position <= 5"""

COMPANY_CATALOG_COVERAGE = f"""
WITH {_MODULE_USAGE}, {CATALOG}
SELECT company, count(*) AS used_modules,
       (SELECT count(*) FROM unused WHERE unused.company = used.company) AS unused_modules,
       count(*) / (SELECT count(*) FROM catalog) AS coverage,
       count(*) FILTER (first_used >= {LATEST_EVENT_TIME} - INTERVAL 144 HOUR) AS new_modules
FROM used GROUP BY company"""

MODULE_ADOPTION_BY_TIER = f"""
WITH {_MODULE_USAGE}, {CATALOG}, {LOG_SIZES},
delays AS (
    SELECT event_name, group_size,
           first_used::DATE - min(first_used::DATE) OVER (PARTITION BY company) AS delay
    FROM used JOIN log_sizes USING (company)),
cells AS (
    SELECT unnest((SELECT list(event_name) FROM catalog)) AS event_name, group_size,
           count(*) AS companies
    FROM log_sizes GROUP BY group_size)
SELECT event_name, group_size, companies, count(delay) AS adopters,
       count(delay) / companies AS adoption_rate, median(delay) AS median_days_to_adopt
FROM cells LEFT JOIN delays USING (event_name, group_size) GROUP BY 1, 2, 3"""

UNUSED_MODULE_SUGGESTIONS = f"""
WITH {_MODULE_USAGE},
co_use AS (
    SELECT a.event_name, b.event_name AS other, count(*) AS companies
    FROM used a JOIN used b USING (company) GROUP BY ALL),
scores AS (
    SELECT company, other AS event_name, sum(companies)::BIGINT AS score
    FROM used JOIN co_use USING (event_name) GROUP BY company, other)
SELECT company,
       row_number() OVER (PARTITION BY company ORDER BY score DESC, event_name)::INT AS position,
       event_name, score
FROM scores ANTI JOIN used USING (company, event_name) QUALIFY position <= 5"""

ABANDONED_MODULES = f"""
WITH {CLEAN}
SELECT company, event_name, count(DISTINCT day) AS days_used, count(*) AS total,
       max(day) AS last_used, ({LATEST_DAY} - max(day))::INT AS idle_days
FROM attributed
WHERE company IN (SELECT company FROM attributed WHERE day > {LATEST_DAY} - 28)
GROUP BY company, event_name HAVING days_used >= 3 AND max(day) <= {LATEST_DAY} - 28"""
