"""Atomic table replacement using immutable versions.

The reports read their own earlier output, and overwriting a Parquet folder that is being read
destroys it. Each run therefore writes its tables to a new folder and adds a commit marker last::

    <root>/<number>_<run id>/<table>/part-*.parquet
    <root>/<number>_<run id>/_COMMITTED

Readers see only committed versions, and thus all tables of a run or none. Each root supports a
single writer at a time. The ``_LATEST`` file points to the latest version, so finding it needs no
directory listing, regardless of the number of versions.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickledger.sources import files
from clickledger.sources.schemas import empty_table

_COMMIT_MARKER = "_COMMITTED"
_LATEST_POINTER = "_LATEST"
_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)_([\w.-]+)")


def run_id_from_timestamp(timestamp: datetime | None) -> str:
    """Derive a deterministic run ID from the latest timestamp in the run's input."""
    return (
        re.sub("[-:]", "", timestamp.isoformat(timespec="microseconds"))
        if timestamp
        else "0"
    )


@dataclass(frozen=True)
class Version:
    """The tables written by a single run attempt."""

    spark: SparkSession
    path: str
    number: int
    run_id: str

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def has(self, table: str) -> bool:
        return files.exists(self.spark, f"{self.path}/{table}")

    def read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        df.write.parquet(f"{self.path}/{table}")
        return self.read(table, df.schema)

    def write_note(self, name: str, value: Any) -> None:
        """Write a small JSON metadata file alongside the tables."""
        files.write_text(self.spark, f"{self.path}/{name}.json", json.dumps(value))

    def read_note(self, name: str) -> Any:
        """Read a metadata value written by ``write_note``, or return None if it is missing."""
        if not self.has(f"{name}.json"):
            return None
        return json.loads(files.read_text(self.spark, f"{self.path}/{name}.json"))

    def is_committed(self) -> bool:
        return self.has(_COMMIT_MARKER)

    def commit(self) -> None:
        """Commit this version, updating ``_LATEST`` first so it never names a superseded one."""
        root, _, name = self.path.rpartition("/")
        files.write_text(self.spark, f"{root}/{_LATEST_POINTER}", name)
        files.create_marker(self.spark, f"{self.path}/{_COMMIT_MARKER}")


@dataclass(frozen=True)
class VersionedFolder:
    """A root folder with one subfolder per version."""

    spark: SparkSession
    root: str

    def _named(self, name: str) -> Version | None:
        match = _VERSION_FOLDER_PATTERN.fullmatch(name)
        return match and Version(
            self.spark, f"{self.root}/{name}", int(match[1]), match[2]
        )

    def _attempts(self) -> list[Version]:
        attempts = filter(
            None, map(self._named, files.list_names(self.spark, self.root))
        )
        return sorted(attempts, key=lambda version: version.number, reverse=True)

    def committed(self) -> Iterator[Version]:
        """Yield committed versions, newest first, deferring the listing until after the first."""
        if latest := self.latest():
            yield latest
            earlier = (
                version
                for version in self._attempts()
                if version.number < latest.number
            )
            yield from filter(Version.is_committed, earlier)

    def latest(self) -> Version | None:
        """Return the latest committed version, falling back to a listing after a failed commit."""
        pointer_path = f"{self.root}/{_LATEST_POINTER}"
        with suppress(Py4JJavaError):
            if files.exists(self.spark, pointer_path):
                version = self._named(files.read_text(self.spark, pointer_path))
                if version and version.is_committed():
                    return version
        return next(filter(Version.is_committed, self._attempts()), None)

    def find(self, run_id: str) -> Version | None:
        """Return the latest committed version for ``run_id``, or None."""
        return next(
            (v for v in self._attempts() if v.run_id == run_id and v.is_committed()),
            None,
        )

    def latest_note(self, name: str) -> Any:
        """Return the metadata ``name`` from the latest committed version that has it, or None."""
        values = (version.read_note(name) for version in self.committed())
        return next((value for value in values if value is not None), None)

    def has_run(self, run_id: str) -> bool:
        return self.find(run_id) is not None

    def begin(self, run_id: str) -> Version:
        """Return a new, empty version that is not visible to readers until committed."""
        if not self._named(f"0_{run_id}"):
            raise ValueError(
                f"a run id is made of letters, digits, '.', '_' and '-': {run_id!r}"
            )
        latest = self.latest()
        numbers = itertools.count(latest.number + 1 if latest else 1)
        versions = (self._named(f"{number:06d}_{run_id}") for number in numbers)
        return next(
            version
            for version in versions
            if not files.exists(self.spark, version.path)
        )

    @contextmanager
    def writing(self, run_id: str) -> Iterator[Version]:
        """Yield a new version and commit it if the block exits without an error."""
        version = self.begin(run_id)
        yield version
        version.commit()

    def once(self, run_id: str, step: Callable[[Version], object]) -> Version:
        """Run ``step`` in a new version unless ``run_id`` is committed; return the run's version."""
        version = self.find(run_id)
        if version is None:
            with self.writing(run_id) as version:
                step(version)
        return version

    def read_latest(self, table: str, schema: StructType) -> DataFrame:
        """Read the latest full snapshot of a table; empty before the first commit."""
        version = self.latest()
        return (
            version.read(table, schema) if version else empty_table(self.spark, schema)
        )


def read_across_versions(
    spark: SparkSession, versions: Iterable[Version], table: str, schema: StructType
) -> DataFrame:
    """Read the union of a table's rows across ``versions`` in a single scan."""
    paths = [f"{version.path}/{table}" for version in versions]
    if not paths:
        return empty_table(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def write_replace(
    df: DataFrame, destination: str, table: str, run_id: str = "adhoc"
) -> DataFrame:
    """Atomically replace a table and read it back. A failed write leaves the old rows intact."""
    with VersionedFolder(df.sparkSession, f"{destination}/{table}").writing(
        run_id
    ) as version:
        return version.write(table, df)


def read_replaced(
    spark: SparkSession, destination: str, table: str, schema: StructType
) -> DataFrame:
    """Read the latest version of a table written by ``write_replace``."""
    return VersionedFolder(spark, f"{destination}/{table}").read_latest(table, schema)
