"""DuckDB SQL equivalent of one log retention cycle."""

from clickledger.plans.common_sql import CATALOG, CLEAN, cleansing_ctes
from clickledger.plans.ingest_sql import LANDED, LOG_COLUMNS

_IS_EXPIRED = "coalesce(coalesce(originaltimestamp, receivedat)::DATE <= (FROM reported) - 7, false)"

LOG_RETENTION_CYCLE = f"""
WITH reported AS (WITH {CLEAN} SELECT max(day) FROM clean), {LANDED},
aged AS (SELECT {LOG_COLUMNS}, {_IS_EXPIRED} AS expired FROM usage_log),
merged AS (
    FROM aged
    UNION ALL
    SELECT {LOG_COLUMNS}, false
    FROM (FROM landed WHERE NOT {_IS_EXPIRED})
    ANTI JOIN (FROM aged WHERE NOT expired) USING (messageid)
    QUALIFY row_number() OVER (PARTITION BY messageid ORDER BY receivedat, line_id) = 1),
{cleansing_ctes("merged")}, {CATALOG}
SELECT company, event_name, count(*) FILTER (expired) AS expired_events,
       count(*) FILTER (NOT expired) AS retained_events, max(day) AS last_used, false AS unused
FROM attributed GROUP BY company, event_name
UNION ALL SELECT company, non_click_event, 0, 0, NULL, true FROM unused"""
