"""Reshard Parquet files with minimal data movement.

A minimum-cost flow from the old shards' sizes to the new shards' capacities determines the
transfers. Each transfer is a contiguous row range taken from the end of its shard. Only files
that lose rows are rewritten, without a shuffle; the manifest references the others in place.
Nothing is deleted and the manifest is written last, so a failed run leaves existing data intact.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.llm.expressions import unique_column_name
from clickledger.operators.skew import broadcast_if_small
from clickledger.sources.scratch import scratch_tables

# Cumulative sizes are computed in blocks of this many rows to avoid sorting an entire shard.
BLOCK_ROWS = 256
_MANIFEST_SCHEMA = "shard int, file string, rows long, bytes long, first_slot long"


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def min_cost_flow(
    supply: Sequence[int], capacity: Sequence[int], cost: np.ndarray
) -> np.ndarray:
    """Compute the flow from each supplier to each receiver using successive shortest paths.

    ``cost[i, j]`` is the integer cost of sending one unit from ``i`` to ``j``.
    """
    supply = np.array(supply, np.int64)
    capacity = np.array(capacity, np.int64)
    if supply.sum() > capacity.sum():
        raise ValueError("the capacities do not hold the supply")
    flow = np.zeros(cost.shape, np.int64)
    while supply.any():
        # Bellman-Ford over the residual network, where reverse edges have negated costs.
        supplier_dist = np.where(supply > 0, 0, np.inf)
        receiver_dist = np.full(len(capacity), np.inf)
        prev_receiver = np.full(len(supply), -1)
        prev_supplier = np.full(len(capacity), -1)
        while _relax(receiver_dist, prev_supplier, supplier_dist[:, None] + cost):
            _relax(
                supplier_dist,
                prev_receiver,
                np.where(flow > 0, receiver_dist - cost, np.inf).T,
            )

        receivers = [np.where(capacity > 0, receiver_dist, np.inf).argmin()]
        suppliers = [prev_supplier[receivers[0]]]
        while prev_receiver[suppliers[-1]] >= 0:
            receivers.append(prev_receiver[suppliers[-1]])
            suppliers.append(prev_supplier[receivers[-1]])
        reverse_edges = suppliers[:-1], receivers[1:]
        bottleneck = min(
            supply[suppliers[-1]], capacity[receivers[0]], *flow[reverse_edges]
        )
        flow[suppliers, receivers] += bottleneck
        flow[reverse_edges] -= bottleneck
        supply[suppliers[-1]] -= bottleneck
        capacity[receivers[0]] -= bottleneck
    return flow


def _relax(
    distance: np.ndarray, predecessor: np.ndarray, path_costs: np.ndarray
) -> bool:
    """Relax distances in place using each column's minimum cost; return whether any improved."""
    improved = path_costs.min(axis=0) < distance
    distance[improved], predecessor[improved] = (
        path_costs.min(axis=0)[improved],
        path_costs.argmin(axis=0)[improved],
    )
    return improved.any()


def _plan_transfers(
    sizes: Sequence[int], shares: Sequence[int], cost: np.ndarray
) -> pa.Table:
    """Assign byte ranges ``[low, high)`` of each ``old`` shard to a target ``shard``."""
    bounds = [
        sum(sizes) * int(share) // sum(shares) for share in np.cumsum([0, *shares])
    ]
    ranges = []
    for old_shard, outflow in enumerate(min_cost_flow(sizes, np.diff(bounds), cost)):
        offset = 0
        for shard in sorted(
            np.flatnonzero(outflow), key=lambda shard: shard != old_shard
        ):
            ranges.append((old_shard, shard, offset, offset + outflow[shard]))
            offset += outflow[shard]
    columns = np.array(ranges, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), names=["old", "shard", "low", "high"])


def _read(
    spark: SparkSession, paths: Sequence[str], schema: StructType, location_column: str
) -> DataFrame:
    """Read Parquet files by URI, adding a struct of ``file`` and ``row`` as ``location_column``."""
    if not paths:
        null_location = F.lit(None).cast("struct<file:string,row:bigint>")
        return spark.createDataFrame([], schema).withColumn(
            location_column, null_location
        )
    escaped_paths = [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(path)) for path in paths
    ]
    rows = spark.read.schema(schema).parquet(*escaped_paths)
    metadata = rows.metadataColumn("_metadata")
    location = F.struct(
        _normalize_uri(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("row"),
    )
    return rows.select("*", location.alias(location_column))


def _normalize_uri(path: Column) -> Column:
    """Normalize URIs without a host to one slash, since Spark emits either one or three."""
    return F.regexp_replace(path, "^([^/]*):///", "$1:/")


def _plan_row_moves(rows: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return each ``file`` that loses rows, with its ``blocks`` (first ``row``, target ``shard``).

    A row is assigned to the transfer range that contains its middle byte.
    """
    rows = rows.withColumn("block", F.floor(F.col("row") / BLOCK_ROWS))
    size = F.col("size")
    shard_window = Window.partitionBy("old").orderBy("file", "block")
    blocks = rows.groupBy("old", "file", "block").agg(F.sum(size).alias("size"))
    blocks = blocks.select(
        "file", "block", (F.sum(size).over(shard_window) - size).alias("before")
    )
    block_window = Window.partitionBy("file", "block").orderBy("row")
    midpoint = F.col("before") + F.sum(size).over(block_window) - F.ceil(size / 2)
    return (
        rows.join(blocks, ["file", "block"])
        .withColumn("middle", midpoint)
        .join(F.broadcast(transfers), "old")
        .filter("low <= middle AND middle < high")
        .groupBy("old", "file", "shard")
        .agg(F.min("row").alias("row"))
        .groupBy("old", "file")
        .agg(F.sort_array(F.collect_list(F.struct("row", "shard"))).alias("blocks"))
        .filter(F.exists("blocks", lambda block: block["shard"] != F.col("old")))
        .drop("old")
    )


def _rewrite_files(moves: DataFrame, schema: StructType, output_dir: str) -> DataFrame:
    """Rewrite affected files partitioned by new shard; return each row's shard, file and size."""
    spark = moves.sparkSession
    location_column, move_column, shard_column = (
        unique_column_name(schema.names, name) for name in ("place", "move", "shard")
    )
    rows = _read(
        spark,
        [row.file for row in moves.select("file").collect()],
        schema,
        location_column,
    )
    moves = broadcast_if_small(moves).select(F.struct("*").alias(move_column))
    candidate_blocks = F.filter(
        F.col(move_column)["blocks"],
        lambda block: block["row"] <= F.col(location_column)["row"],
    )
    (
        rows.join(moves, F.col(location_column)["file"] == F.col(move_column)["file"])
        .withColumn(shard_column, F.element_at(candidate_blocks, -1)["shard"])
        .drop(location_column, move_column)
        .write.partitionBy(shard_column)
        .parquet(output_dir)
    )
    written_rows = spark.read.schema(f"text string, {shard_column} long").parquet(
        output_dir
    )
    return written_rows.select(
        shard_column, _normalize_uri(F.col("_metadata.file_path")), document_size()
    )


def reshard(
    spark: SparkSession,
    shards: Sequence[Sequence[str]],
    schema: StructType,
    shares: Sequence[int],
    destination: str,
    cost: np.ndarray | None = None,
) -> DataFrame:
    """Redistribute ``shards`` (lists of file URIs) into shards sized in proportion to ``shares``.

    Returns the manifest written to the new directory ``destination``: shard, file, rows, bytes and
    first_slot. Moving a byte costs ``cost[old, new]``; the default is 0 if its shard number is
    unchanged and 1 otherwise. A shard deviates from its target size by at most half a document per
    transfer boundary. Rows are identified only by file and row index, so nulls, duplicate rows and
    additional columns are preserved. Empty input produces an empty manifest.
    """
    if cost is None:
        cost = 1 - np.eye(len(shards), len(shares), dtype=np.int64)
    paths = [path for files in shards for path in files]
    old_shard_ids = [shard_id for shard_id, files in enumerate(shards) for _ in files]
    file_to_shard = pa.table(
        {
            "file": pa.array(paths, pa.string()),
            "old": pa.array(old_shard_ids, pa.int64()),
        }
    )
    file_to_shard = spark.createDataFrame(file_to_shard).withColumn(
        "file", _normalize_uri(F.col("file"))
    )
    with scratch_tables(spark) as store:
        rows = _read(spark, paths, StructType([schema["text"]]), "place")
        rows = rows.select("place.*", document_size().alias("size"))
        rows = store(rows.join(broadcast_if_small(file_to_shard), "file"))
        sizes = dict(rows.groupBy("old").sum("size").collect())
        transfers = _plan_transfers(
            [sizes.get(n, 0) for n in range(len(shards))], shares, cost
        )
        moves = store(_plan_row_moves(rows, spark.createDataFrame(transfers)))

        unchanged_rows = rows.join(broadcast_if_small(moves), "file", "left_anti")
        first_slot = F.sum("rows").over(
            Window.partitionBy("shard").orderBy("file")
        ) - F.col("rows")
        (
            unchanged_rows.select("old", "file", "size")
            .union(_rewrite_files(moves, schema, f"{destination}/files"))
            .groupBy(F.col("old").cast("int").alias("shard"), "file")
            .agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
            .withColumn("first_slot", first_slot)
            .write.parquet(f"{destination}/manifest")
        )
    return read_manifest(spark, destination)


def read_manifest(spark: SparkSession, destination: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{destination}/manifest")


def shard_files(manifest: DataFrame) -> list[list[str]]:
    """List each shard's files in the format that ``reshard`` expects."""
    files = dict(
        manifest.groupBy("shard").agg(F.sort_array(F.collect_list("file"))).collect()
    )
    return [files.get(shard, []) for shard in range(max(files, default=-1) + 1)]


def read_shards(manifest: DataFrame, schema: StructType) -> DataFrame:
    """Read all rows, adding or overwriting ``shard`` and ``slot`` (the row index in the shard)."""
    location_column, entry_column = (
        unique_column_name(schema.names, name) for name in ("place", "entry")
    )
    paths = [path for files in shard_files(manifest) for path in files]
    entries = broadcast_if_small(manifest).select(F.struct("*").alias(entry_column))
    slot = F.col(entry_column)["first_slot"] + F.col(location_column)["row"]
    return (
        _read(manifest.sparkSession, paths, schema, location_column)
        .join(entries, F.col(location_column)["file"] == F.col(entry_column)["file"])
        .withColumns({"shard": F.col(entry_column)["shard"], "slot": slot})
        .drop(location_column, entry_column)
    )
