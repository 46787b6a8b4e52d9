"""Copy-on-write Parquet tables where each run rewrites only the partitions it changes."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.sources import files
from clickledger.sources.partitions import limit_write_tasks, partitioned_writer
from clickledger.sources.schemas import empty_table
from clickledger.sources.scratch import materialize
from clickledger.sources.versions import Version, VersionedFolder


def week_partition_expr(column: str) -> str:
    """Return a SQL expression that partitions by the calendar week of a key column.

    Each partition is named after its Monday, so the names sort chronologically.
    """
    return f"trunc({column}, 'week')"


def week_of(time: date) -> str:
    """Return the partition name that ``week_partition_expr`` assigns to a date or timestamp."""
    return str(date.fromordinal(time.toordinal()) - timedelta(time.weekday()))


def by_hash(num_buckets: int, *columns: str) -> str:
    return f"pmod(xxhash64({', '.join(columns)}), {num_buckets})"


@dataclass(frozen=True)
class PartitionedTable:
    """A table with one row per key, partitioned by ``part``, a SQL expression over the keys.

    Each version stores its changed partitions in full as plain Parquet, plus a manifest mapping
    every partition to its version. The partition expression is fixed by the first version. If
    ``gathered`` is False, rows are not shuffled by partition, producing more files per partition.
    """

    folder: VersionedFolder
    name: str
    keys: tuple[str, ...]
    schema: StructType
    part: str = "0"
    gathered: bool = True

    def read(self, partition_filter: Callable[[str], bool] = bool) -> DataFrame:
        """Read the latest committed version, pruning partitions by name with the given filter."""
        paths = [
            f"{self.folder.root}/{version}/{self.name}/part={name}"
            for name, version in self._stored()[1].items()
            if partition_filter(name)
        ]
        if not paths:
            return empty_table(self.folder.spark, self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def read_matching(
        self,
        lookup_df: DataFrame,
        join_keys: Sequence[str],
        partition_filter: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Read the rows that match ``lookup_df`` on ``join_keys`` (a left semi join).

        Only partitions that ``lookup_df`` maps to are read, unless ``partition_filter`` is given.
        """
        rows = (
            self.read(partition_filter)
            if partition_filter
            else self.read_around(lookup_df)
        )
        return rows.join(lookup_df, list(join_keys), "left_semi").select(
            self.schema.names
        )

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the full contents of every partition that ``rows`` map to."""
        partition_expr, manifest = self._stored()
        names = (
            rows.select(_named(partition_expr)).distinct().collect() if manifest else []
        )
        return self.read({name for (name,) in names}.__contains__)

    def replace(
        self, version: Version, rows: DataFrame, partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions that ``rows`` map to, and drop any others in ``partitions``."""
        partition_expr, manifest = self._stored()
        path = f"{version.path}/{self.name}"
        output_df = rows.select(self.schema.names).withColumn(
            "part", _named(partition_expr)
        )
        if self.gathered:
            output_df.hint("rebalance", "part").write.partitionBy("part").parquet(path)
        else:
            partitioned_writer(limit_write_tasks(output_df), "part").parquet(path)
        manifest = {
            name: version_name
            for name, version_name in manifest.items()
            if name not in partitions
        }
        for name in files.list_names(version.spark, path):
            if name.startswith("part="):
                manifest[name.removeprefix("part=")] = version.name
        version.write_note(self.name, [partition_expr, manifest])

    def merge(
        self, version: Version, rows: DataFrame, outdated: DataFrame | None = None
    ) -> None:
        """Delete the ``outdated`` keys and upsert ``rows``, rewriting only affected partitions."""
        partition_expr, manifest = self._stored()
        if not manifest:
            self.replace(version, rows)
            return
        changes = rows.select(*self.schema.names, F.lit(True).alias("_is_new"))
        if outdated is not None:
            changes = changes.unionByName(
                outdated.select(*self.keys), allowMissingColumns=True
            )
        observation = Observation()
        changes = materialize(
            changes.observe(
                observation, F.collect_set(_named(partition_expr)).alias("parts")
            )
        )
        affected_partitions = set(observation.get["parts"])
        key = F.struct(*self.keys)
        changed_keys = changes.select(key.alias("_key"))
        unchanged_df = self.read(affected_partitions.__contains__).join(
            changed_keys, key == F.col("_key"), "left_anti"
        )
        self.replace(
            version,
            unchanged_df.union(changes.filter("_is_new").drop("_is_new")),
            affected_partitions,
        )

    def _stored(self) -> tuple[str, dict[str, str]]:
        """Return the partition expression and the partition-to-version manifest."""
        return self.folder.latest_note(self.name) or (self.part, {})


def _named(partition_expr: str) -> Column:
    return F.coalesce(F.expr(partition_expr).cast("string"), F.lit("none"))
