"""DuckDB SQL for the ingestion queries."""

LOG_COLUMNS = "messageid, userid, originaltimestamp, event, properties_value, anonymousid, receivedat"


def _timestamp_field_sql(field: str) -> str:
    pattern = r"^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$"
    return (
        f"TRY_CAST(regexp_extract(message ->> '{field}', '{pattern}', 1) AS TIMESTAMP)"
    )


def _text_field_sql(field: str) -> str:
    """Build SQL for a JSON field's string value or raw text. Nested objects are not supported."""
    raw_value_pattern = rf'"{field}"\s*:\s*(\{{[^{{}}]*\}}|\[[^\[\]]*\]|[^,}}\s]+)'
    return f"""CASE WHEN json_type(message, '$.{field}') IN ('OBJECT', 'ARRAY', 'DOUBLE')
                    THEN regexp_extract(payload, '{raw_value_pattern}', 1) ELSE message ->> '{field}' END"""


LANDED = f"""
messages AS (
    SELECT line_id, payload, CASE WHEN json_valid(payload) THEN payload::JSON END AS message
    FROM landing_lines),
members AS (
    SELECT *, CASE WHEN json_type(message, '$.messageId') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(message ->> 'messageId' AS BIGINT) END AS messageid,
           coalesce({_text_field_sql("userId")}, {_text_field_sql("userID")}) AS userid,
           {_timestamp_field_sql("originalTimestamp")} AS originaltimestamp, {_text_field_sql("event")} AS event,
           {_text_field_sql("properties_value")} AS properties_value,
           {_text_field_sql("anonymousId")} AS anonymousid, {_timestamp_field_sql("receivedAt")} AS receivedat
    FROM messages),
judged AS (
    SELECT *, CASE WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN messageid IS NULL THEN 'bad_id'
                   WHEN receivedat IS NULL THEN 'bad_time'
                   WHEN originaltimestamp IS NULL AND (message ->> 'originalTimestamp') IS NOT NULL
                   THEN 'bad_time' ELSE 'ok' END AS status
    FROM members),
landed AS (SELECT line_id, status, {LOG_COLUMNS} FROM judged WHERE status = 'ok')"""

INGEST_LANDING_LINES = f"""
WITH {LANDED}
SELECT * FROM landed UNION ALL BY NAME SELECT line_id, status FROM judged WHERE status <> 'ok'"""

MERGE_LANDING_INTO_LOG = f"""
WITH {LANDED}
SELECT {LOG_COLUMNS}, 'log' AS origin FROM usage_log
UNION ALL
SELECT {LOG_COLUMNS}, 'landing' FROM landed ANTI JOIN usage_log USING (messageid)
QUALIFY row_number() OVER (PARTITION BY messageid ORDER BY receivedat, line_id) = 1"""

PARTITION_LOG_BY_DAY = """
SELECT originaltimestamp::DATE AS event_date, count(*) AS row_count,
       count(DISTINCT userid) AS users, min(originaltimestamp) AS first_time,
       max(originaltimestamp) AS last_time,
       sum(coalesce(length(properties_value), 0))::BIGINT AS value_chars
FROM usage_log GROUP BY ALL"""
