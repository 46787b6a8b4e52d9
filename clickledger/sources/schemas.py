"""Table schema definitions and input schema validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
DATE = DateType()
BOOLEAN = BooleanType()
BINARY = BinaryType()


class SchemaError(ValueError):
    """Raised when an input column is missing, ambiguous or of an incompatible type."""


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    return StructType([*schema, *schema_of(**columns)])


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    selected_names = set(names)
    return StructType([field for field in schema if field.name in selected_names])


def drop_field(schema: StructType, name: str) -> StructType:
    return select_fields(schema, set(schema.names) - {name})


COUNT_COLUMNS = {
    "amount_of_signin": BIGINT,
    "amount_of_submitted": BIGINT,
    "all_events": BIGINT,
}

USAGE_LOG = schema_of(
    messageid=BIGINT,
    userid=TEXT,
    originaltimestamp=TIME,
    event=TEXT,
    properties_value=TEXT,
    anonymousid=TEXT,
    receivedat=TIME,
)
LANDING_LINES = schema_of(line_id=BIGINT, file_name=TEXT, payload=TEXT)
MODULE_CATALOG = schema_of(event_name=TEXT)
CHAMPION_ROUTES = schema_of(company=TEXT, report=TEXT)
USER_WEEKS = schema_of(
    company=TEXT,
    username=TEXT,
    **COUNT_COLUMNS,
    number_of_user=BIGINT,
    group_size=INT,
    week=INT,
)
TIER_WEEKS = schema_of(
    report=TEXT,
    company=TEXT,
    week=INT,
    **COUNT_COLUMNS,
    number_of_user=BIGINT,
    group_size=INT,
)
CHAMPION_WEEKS = schema_of(
    report=TEXT,
    company=TEXT,
    week=INT,
    **COUNT_COLUMNS,
    group_size=INT,
    number_of_user=BIGINT,
)
ROSTER = schema_of(
    company=TEXT,
    username=TEXT,
    stored_events=BIGINT,
    window_events=BIGINT,
    lifetime_events=BIGINT,
    merge_action=TEXT,
)
LAST_WEEKS = schema_of(company=TEXT, stored_week=INT)

INPUT_SCHEMAS = {
    "usage_log": USAGE_LOG,
    "landing_lines": LANDING_LINES,
    "module_catalog": MODULE_CATALOG,
    "user_week_history": USER_WEEKS,
    "tier_week_history": TIER_WEEKS,
    "champion_week_history": CHAMPION_WEEKS,
    "champion_routes": CHAMPION_ROUTES,
}

# Daily job tables to which each run appends one report_date partition.
APPEND_TABLE_SCHEMAS = {
    "daily": schema_of(
        username=TEXT,
        timestamp=TIME,
        originalTimestamp=TEXT,
        events=TEXT,
        properties_value=TEXT,
        label=INT,
        group=TEXT,
        report_date=DATE,
    ),
    "top_event": schema_of(
        event_name=TEXT, total=BIGINT, company=TEXT, report_date=DATE
    ),
    "p_values": schema_of(p_value=TEXT, total=BIGINT, company=TEXT, report_date=DATE),
}
# Daily job tables that each run fully overwrites.
REPLACE_TABLE_SCHEMAS = {
    "modules": MODULE_CATALOG,
    "non_click_event": schema_of(non_click_event=TEXT, company=TEXT),
}

# Types in the same family are compatible: exports often widen integers or add a time zone.
_TYPE_FAMILIES = (IntegralType, StringType, DateType, (TimestampType, TimestampNTZType))


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual in (expected, NullType()) or any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in _TYPE_FAMILIES
    )


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select and cast the columns of ``schema`` from ``df``, matching names case-insensitively.

    Raises:
        SchemaError: Lists every column that is missing, ambiguous or of an incompatible type.
    """
    columns: list[Column] = []
    errors: list[str] = []
    for expected in schema:
        matches = [
            field for field in df.schema if field.name.lower() == expected.name.lower()
        ]
        if not matches:
            errors.append(f"column {expected.name} is missing")
        elif len(matches) > 1:
            errors.append(f"column {expected.name} comes in {len(matches)} spellings")
        elif not _is_compatible_type(matches[0].dataType, expected.dataType):
            errors.append(
                f"column {expected.name} is {matches[0].dataType.simpleString()}, "
                f"expected {expected.dataType.simpleString()}"
            )
        else:
            columns.append(
                F.col(matches[0].name).cast(expected.dataType).alias(expected.name)
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.select(columns)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)
