"""Route weekly rows to report tables, such as g1 to g4, by their ``report`` column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.frames import sort_report
from clickledger.sources.schemas import empty_table
from clickledger.sources.versions import Version

_SAFE_NAME_PATTERN = r"\A[a-z][a-z0-9_]{0,63}\z"


def report_folder(report: str) -> str:
    """Return a report table's path relative to its version. The name must be path-safe."""
    return f"reports/table={report}"


def write_reports(
    version: Version,
    df: DataFrame,
    expected_reports: Iterable[str],
    tasks: int | None = None,
) -> DataFrame:
    """Write one table per report in a single pass, then read them back as one DataFrame.

    Rows are sorted by company and week, and ``expected_reports`` are created even when empty.
    Report names come from the data, so names that are not path-safe use their hash in the path.
    """
    report = F.col("report")
    table_name = F.when(report.rlike(_SAFE_NAME_PATTERN), report).otherwise(
        F.md5(report)
    )
    (
        sort_report(df, ("report", "company", "week"), tasks)
        .withColumn("table", table_name)
        .sortWithinPartitions("table", "company", "week")
        .write.partitionBy("table")
        .parquet(f"{version.path}/reports")
    )
    for name in expected_reports:
        if not version.has(report_folder(name)):
            version.write(report_folder(name), empty_table(version.spark, df.schema))
    return version.read("reports", df.schema).select(df.columns)
