"""The date-partitioned usage log that landed messages are merged into, shared by all jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.sources import files, schemas
from clickledger.sources.partitions import (
    NULL_PARTITION,
    partitioned_writer,
    read_days,
    read_partitions,
    overwrite_day_partitions,
)
from clickledger.sources.scratch import materialize
from clickledger.sources.tables import (
    DAY_PARTITION,
    RETENTION_CUTOFFS_PATH,
    filter_retained,
    get_retention_cutoff,
)

_LOG_SCHEMA = schemas.extend_schema(schemas.USAGE_LOG, origin=schemas.TEXT)
_PARTITIONED_LOG_SCHEMA = schemas.extend_schema(
    _LOG_SCHEMA, **{DAY_PARTITION: schemas.DATE}
)


@dataclass(frozen=True)
class StoredLog:
    """The ``usage_log`` table in ``folder``. Rows are appended with an ``origin``, or expired."""

    spark: SparkSession
    folder: str
    _seeded: list[str] = field(default_factory=list, repr=False)

    @property
    def path(self) -> str:
        return f"{self.folder}/usage_log.parquet"

    @property
    def horizon(self) -> date | None:
        """The retention cutoff (first retained day), or None if no cutoff has been set."""
        return get_retention_cutoff(self.spark, self.folder)

    def seed(self, log: DataFrame) -> None:
        """Atomically initialize the table from ``log`` unless it already exists.

        The write needs no shuffle: each task writes its input rows to one file per day.
        """
        if not files.exists(self.spark, self.path):
            staging_path = f"{self.folder}/_staged-{uuid.uuid4().hex}"
            # Write a zero-row file so readers can infer the schema even if the log is empty.
            empty_df = schemas.empty_table(self.spark, _LOG_SCHEMA)
            empty_df.write.parquet(f"{staging_path}/{DAY_PARTITION}={NULL_PARTITION}")
            _append(_with_origin_and_partition(log, "log"), staging_path)
            staged_names = files.list_names(self.spark, staging_path)
            files.move(self.spark, staging_path, self.path)
            self._seeded.extend(staged_names)

    def append(self, messages: DataFrame) -> None:
        _append(
            _with_origin_and_partition(messages, "landing").hint(
                "rebalance", DAY_PARTITION
            ),
            self.path,
        )

    def expire(self, cutoff: date) -> None:
        """Expire the rows before ``cutoff``, atomically for all readers.

        Only expired partitions seeded by this instance are deleted. Those from earlier runs
        are left for the storage owner, who can list them with ``expired_folders``.
        """
        files.write_text(
            self.spark, f"{self.folder}/{RETENTION_CUTOFFS_PATH}/{cutoff}", ""
        )
        overwrite_day_partitions(
            materialize(self.read_days([None])), self.path, DAY_PARTITION
        )
        for name in self._expired(self._seeded):
            files.delete_owned_folder(self.spark, f"{self.path}/{name}")

    def expired_folders(self) -> list[str]:
        """Return the paths of expired partitions, which no job reads and are safe to delete."""
        names = self._expired(files.list_names(self.spark, self.path))
        return [f"{self.path}/{name}" for name in names]

    def _expired(self, names: list[str]) -> list[str]:
        cutoff_name = f"{DAY_PARTITION}={self.horizon or date.min}"
        return sorted(
            name
            for name in names
            if name.startswith(DAY_PARTITION) and name < cutoff_name
        )

    def read(self) -> DataFrame:
        df = filter_retained(
            read_partitions(self.spark, self.path, _PARTITIONED_LOG_SCHEMA),
            self.horizon,
        )
        return df.drop(DAY_PARTITION).fillna({"origin": "log"})

    def read_days(self, days: Iterable[date | None]) -> DataFrame:
        return filter_retained(
            read_days(self.spark, self.path, _PARTITIONED_LOG_SCHEMA, days),
            self.horizon,
        )


def _with_origin_and_partition(df: DataFrame, origin: str) -> DataFrame:
    event_date = F.to_date("originaltimestamp")
    return df.withColumns({"origin": F.lit(origin), DAY_PARTITION: event_date})


def _append(df: DataFrame, path: str) -> None:
    partitioned_writer(df, DAY_PARTITION).parquet(path, "append")
