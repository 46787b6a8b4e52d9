"""Parse the tracker's raw JSON lines into usage log rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.times import date_literal, parse_tracker_time
from clickledger.operators.skew import join_lookup
from clickledger.sources.schemas import USAGE_LOG
from clickledger.sources.scratch import materialize

# Tracker message schema. The ID is a variant to distinguish 7 from "7" and 7.0.
_MESSAGES_SCHEMA = """array<struct<
    messageId variant, userId string, {other_user} string, originalTimestamp string, event string,
    properties_value string, anonymousId string, receivedAt string, endOfLine string>>"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark's parser converts numbers to doubles, which changes their digits. These two patterns
# match every line in which a text field may be, or may contain, a number.
_NON_STRING_VALUE_PATTERN = (
    r'"(?:userI[dD]|event|properties_value|anonymousId)"\s*:\s*[-0-9{\[]'
)
_ESCAPED_KEY_PATTERN = r"\\u00[4-7]"
# Extract the field names and raw values of a valid JSON object by splitting at commas and colons
# outside strings and nested values. Control characters, which JSON forbids, serve as delimiters.
# Raw text is kept only for numbers, objects and arrays.
_RAW_MEMBERS_SQL = r"""
aggregate(
    regexp_extract_all(payload, r'"(?:[^"\\]++|\\.)*+"|[{}\[\],:]|[^"{}\[\],:]++', 0),
    (0 AS depth, '' AS text),
    (seen, token) -> (
        seen.depth + int(token IN ('{', '[')) - int(token IN ('}', ']')) AS depth,
        seen.text || CASE WHEN seen.depth = 0 OR (seen.depth = 1 AND token = '}') THEN ''
                          WHEN seen.depth = 1 AND token = ',' THEN chr(1)
                          WHEN seen.depth = 1 AND token = ':' THEN chr(2) ELSE token END AS text),
    seen -> transform(split(seen.text, chr(1)), member -> (
        get_json_object('[' || substring_index(member, chr(2), 1) || ']', '$[0]') AS name,
        nullif(regexp_extract(member, r'(?s)\x02\s*([-0-9{\[](?:.*\S)?)'), '') AS text)))"""


def _extract_text_field(json_key: str, field: str | None = None) -> Column:
    """Extract a JSON field as text. For duplicate keys, use the last value, as the parser does."""
    raw_member = (
        f"try_element_at(filter(written, member -> member.name = '{json_key}'), -1)"
    )
    return F.expr(f"coalesce({raw_member}.text, message.{field or json_key})")


def _with_message(lines: DataFrame) -> DataFrame:
    """Add ``message``: the parsed payload, or null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores the rest of the line. To detect trailing
    content, the payload is wrapped in an array followed by a sentinel, which is parsed as the second
    element only if nothing else follows. The sentinel is the payload's hash, so it cannot be spoofed.
    """
    sentinel = F.xxhash64("payload").cast("string")
    wrapped_json = F.concat(
        F.lit("["), "payload", F.lit(',{"endOfLine":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped_json, _MESSAGES_SCHEMA.format(other_user="userID"), _STRICT_JSON_OPTIONS
    )
    values = F.col("values")
    is_single_object = (F.size(values) == 2) & (
        F.get(values, 1)["endOfLine"] == sentinel
    )
    # Field resolution is case-insensitive, so rename userID to avoid a collision with userId.
    return lines.withColumn(
        "values", parsed.cast(_MESSAGES_SCHEMA.format(other_user="otherUserId"))
    ).withColumn("message", F.when(is_single_object, F.get(values, 0)))


def _parse_status(message: Column) -> Column:
    has_invalid_timestamp = F.col("receivedat").isNull() | (
        message["originalTimestamp"].isNotNull() & F.col("originaltimestamp").isNull()
    )
    return (
        F.when(message.isNull(), "malformed")
        .when(F.col("messageid").isNull(), "bad_id")
        .when(has_invalid_timestamp, "bad_time")
        .otherwise("ok")
    )


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the log columns to each line of a batch or streaming DataFrame.

    The status is ok, malformed, bad_id or bad_time. The log columns are null for rejected lines.
    Non-string values in text columns keep their exact raw JSON text.
    """
    message = F.col("message")
    is_integer = F.schema_of_variant(message["messageId"]) == "BIGINT"
    columns = {
        "messageid": F.when(is_integer, message["messageId"].try_cast("long")),
        "userid": F.coalesce(
            _extract_text_field("userId"), _extract_text_field("userID", "otherUserId")
        ),
        "originaltimestamp": parse_tracker_time(message["originalTimestamp"]),
        "event": _extract_text_field("event"),
        "properties_value": _extract_text_field("properties_value"),
        "anonymousid": _extract_text_field("anonymousId"),
        "receivedat": parse_tracker_time(message["receivedAt"]),
    }
    payload = F.col("payload")
    is_ok = F.col("status") == "ok"
    has_escapes = payload.contains(r"\u00") & payload.rlike(_ESCAPED_KEY_PATTERN)
    needs_raw_text = message.isNotNull() & (
        payload.rlike(_NON_STRING_VALUE_PATTERN) | has_escapes
    )
    result = F.struct(
        "status", *(F.when(is_ok, F.col(name)).alias(name) for name in columns)
    )
    # The inline generator blocks predicate pushdown, so later filters cannot re-parse the line.
    return (
        _with_message(lines)
        .withColumn("written", F.when(needs_raw_text, F.expr(_RAW_MEMBERS_SQL)))
        .withColumns(columns)
        .withColumn("status", _parse_status(message))
        .select(*lines.columns, F.inline(F.array(result)))
    )


def mark_expired(parsed: DataFrame, retention_cutoff: date | None) -> DataFrame:
    """Reject otherwise valid lines dated before the log's retention cutoff as "expired"."""
    if retention_cutoff is None:
        return parsed
    is_expired = F.to_date(
        F.coalesce("originaltimestamp", "receivedat")
    ) < date_literal(retention_cutoff)
    return parsed.withColumn(
        "status", F.when(is_expired, "expired").otherwise(F.col("status"))
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as log rows with their ``line_id``."""
    return parsed.filter(F.col("status") == "ok").select("line_id", *USAGE_LOG.names)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw payload and rejection reason."""
    return parsed.filter(F.col("status") != "ok").select(
        "line_id", "file_name", "payload", "status"
    )


def new_messages(incoming: DataFrame, log: DataFrame) -> DataFrame:
    """Deduplicate messages by ID, keeping the first delivery, and drop those already in the log.

    The log is far larger than the incoming batch, so it is first semi-joined to the incoming IDs.
    """
    arrival_window = Window.partitionBy("messageid").orderBy("receivedat", "line_id")
    deduplicated = materialize(
        incoming.withColumn("delivery", F.row_number().over(arrival_window))
        .filter(F.col("delivery") == 1)
        .select(USAGE_LOG.names)
    )
    key = ["messageid"]
    existing_ids = join_lookup(
        log.select(key), deduplicated.select(key), key, "left_semi"
    ).distinct()
    return deduplicated.join(existing_ids, key, "left_anti")
