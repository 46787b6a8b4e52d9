"""The module catalog and exclusion list as of the last committed run."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickledger.settings import Settings
from clickledger.sources import schemas
from clickledger.sources.tables import read_state
from clickledger.sources.versions import VersionedFolder


def current_catalog(
    spark: SparkSession, source: str, destination: str | None
) -> DataFrame:
    """Read the latest committed catalog, falling back to the input catalog before the first run."""
    version = destination and VersionedFolder(spark, f"{destination}/modules").latest()
    if version:
        return version.read("modules", schemas.MODULE_CATALOG)
    return read_state(spark, source, "module_catalog")


def _exclusions_folder(spark: SparkSession, destination: str) -> VersionedFolder:
    return VersionedFolder(spark, f"{destination}/exclusions")


def add_exclusions(
    spark: SparkSession, destination: str, patterns: Iterable[str]
) -> None:
    """Persist additional account exclusion patterns for all future runs against ``destination``."""
    folder = _exclusions_folder(spark, destination)
    with folder.writing("added") as version:
        version.write_note(
            "patterns", [*(folder.latest_note("patterns") or []), *patterns]
        )


def effective_settings(
    spark: SparkSession, destination: str | None, settings: Settings
) -> Settings:
    """Return ``settings`` with the destination's persisted exclusion patterns merged in."""
    added_patterns = destination and _exclusions_folder(spark, destination).latest_note(
        "patterns"
    )
    patterns = dict.fromkeys([*settings.excluded_patterns, *(added_patterns or [])])
    return replace(settings, excluded_patterns=tuple(patterns))
