"""Merkle manifest of a corpus: one root hash over all rows and a short inclusion proof for each.

Each source has a Merkle tree over its rows, ordered by ``doc_id``. A top-level tree combines these
subroots, ordered by source name with nulls first. A leaf is the SHA-256 of the ``FIELDS``, each
serialised as ``-`` if null and as ``<length in bytes>:<value>`` otherwise.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.llm.hash_trees import MerkleForest, compute_root_from_proof
from clickledger.operators.skew import join_lookup
from clickledger.sources import files
from clickledger.sources.scratch import (
    Store,
    materialize,
    resolve_output_folder,
    scratch_tables,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# monotonically_increasing_id() stores the partition id above this many low bits.
_ROW_BITS = 33


def leaf_digest() -> Column:
    """Return a row's leaf hash as a hex string."""
    values = [F.col(name).cast("string") for name in FIELDS]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def _hex(column: str) -> Column:
    return F.lower(F.hex(column))


def _with_row_number(df: DataFrame, store: Store) -> DataFrame:
    """Add a global zero-based row ``number``, ordered by all columns.

    Range partitions are sorted in parallel, and only their row counts go through a single task.
    Materializing the rows with a unique tiebreaker first lets identical rows span partitions.
    """
    with_tiebreaker = store(df.withColumn("arrival", F.monotonically_increasing_id()))
    sorted_df = with_tiebreaker.orderBy(with_tiebreaker.columns).drop("arrival")
    sorted_df = store(sorted_df.withColumn("id", F.monotonically_increasing_id()))
    sorted_df = sorted_df.withColumn("range", F.shiftright("id", _ROW_BITS))
    preceding_rows = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    offsets = (
        sorted_df.groupBy("range")
        .agg(F.count("*").alias("size"), F.min("id").alias("first"))
        .select("range", (preceding_rows - F.col("first")).alias("shift"))
    )
    row_number = (F.col("id") + F.col("shift")).alias("number")
    return join_lookup(sorted_df, offsets, ["range"]).select(*df.columns, row_number)


def _spans(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.min("number").alias("first"), F.count("*").alias("size")
    )


def _build_leaves(docs: DataFrame, store: Store) -> DataFrame:
    """Return each row's ``tree``, ``doc_id``, ``digest``, ``number`` and ``copy`` (its index among
    rows with that source and id). Tree names encode the source so that a null one sorts first.
    """
    tree = F.coalesce(F.concat(F.lit(":"), "source"), F.lit("-")).alias("tree")
    leaves = _with_row_number(
        docs.select(tree, "doc_id", F.unhex(leaf_digest()).alias("digest")), store
    )
    leaves = leaves.withColumn("name", F.struct("tree", "doc_id"))
    duplicate_ids = _spans(leaves, "name").filter("size > 1")
    copy_index = F.zeroifnull(F.col("number") - F.col("first")).alias("copy")
    joined = join_lookup(leaves, duplicate_ids, ["name"], "left")
    return joined.select("tree", "doc_id", copy_index, "digest", "number")


def _with_leaf_position(leaves: DataFrame) -> DataFrame:
    """Convert each global row ``number`` to a ``position`` within its tree of ``size`` leaves."""
    joined = join_lookup(leaves, _spans(leaves, "tree"), ["tree"])
    return joined.withColumn("position", F.col("number") - F.col("first")).drop(
        "number", "first"
    )


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``root`` is the hex digest to publish, or None for an empty corpus."""

    spark: SparkSession
    path: str
    block_height: int
    root: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        return cls(
            spark, path, **json.loads(files.read_text(spark, f"{path}/manifest.json"))
        )

    def table(self, name: str) -> DataFrame:
        """Read the ``leaves`` or ``subroots`` index table."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def forest(self, name: str) -> MerkleForest:
        """Return the per-source trees (``leaves``) or the top-level tree (``subroots``)."""
        return MerkleForest(
            self.spark, f"{self.path}/blocks_of_{name}", self.block_height
        )


def build_manifest(
    docs: DataFrame, destination: str | None = None, block_height: int = 3
) -> Manifest:
    """Hash every row in full and write the Merkle trees to the new directory ``destination``.

    A block has 16**``block_height`` leaves; this affects the storage layout but not the digests.
    Every row becomes a leaf, including duplicates. Null ids sort first within a source, and rows
    with the same id are ordered by digest. Columns outside ``FIELDS`` are ignored.
    """
    if block_height < 1:
        raise ValueError("block_height must be at least 1")
    spark = docs.sparkSession
    manifest = Manifest(spark, resolve_output_folder(spark, destination), block_height)

    def write_forest(name: str, leaves: DataFrame) -> DataFrame:
        leaves.write.parquet(f"{manifest.path}/{name}")
        forest = manifest.forest(name)
        forest.write(manifest.table(name).select("tree", "size", "position", "digest"))
        return forest.roots()

    with scratch_tables(spark) as store:
        source_roots = write_forest(
            "leaves", _with_leaf_position(_build_leaves(docs, store))
        )
        subroots = _with_row_number(source_roots, store).toDF(
            "subtree", "digest", "position"
        )
        top_tree_columns = {
            "tree": F.lit(""),
            "size": F.lit(source_roots.count()).cast("long"),
        }
        root_df = write_forest("subroots", subroots.withColumns(top_tree_columns))
    metadata = {
        "block_height": block_height,
        "root": root_df.agg(F.max(_hex("digest"))).first()[0],
    }
    files.write_text(spark, f"{manifest.path}/manifest.json", json.dumps(metadata))
    return Manifest.load(spark, manifest.path)


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row against a manifest, using the inclusion proof for its source and id.

    Returns ``doc_id``, the manifest's ``leaf``, ``subroot``, ``root`` and ``proof``, the
    ``folded_root`` recomputed from the current row and that proof, and a ``verified`` flag. A row
    missing from the manifest has a null ``leaf``, and a leaf missing from ``docs`` has a null
    ``folded_root``; both fail verification. Rows with the same source and id, including nulls, are
    matched to leaves in digest order, so changing one of them can make the others fail too.
    """
    join_key = F.struct("tree", "doc_id", "copy").alias("key")
    subroots = manifest.table("subroots")
    with scratch_tables(docs.sparkSession) as store:
        actual = _build_leaves(docs, store).select(
            join_key, F.col("digest").alias("present")
        )
        expected = manifest.table("leaves").select(join_key, "position", "digest")
        entries = expected.join(actual, "key", "full")
        entries = entries.select(
            "key.tree", "key.doc_id", "position", "digest", "present"
        )
        subroot_lookup = subroots.selectExpr("subtree AS tree", "digest AS subroot")
        entries = materialize(join_lookup(entries, subroot_lookup, ["tree"], "left"))

    subroot_proofs = (
        manifest.forest("subroots")
        .prove(subroots)
        .selectExpr("subtree AS tree", "proof")
    )
    is_in_manifest = F.col("position").isNotNull()
    with_proofs = manifest.forest("leaves").prove(
        entries.filter(is_in_manifest), subroot_proofs
    )
    return (
        with_proofs.unionByName(
            entries.filter(~is_in_manifest), allowMissingColumns=True
        )
        .select(
            "doc_id",
            _hex("digest").alias("leaf"),
            _hex("subroot").alias("subroot"),
            F.lit(manifest.root).cast("string").alias("root"),
            "proof",
            compute_root_from_proof(_hex("present"), F.col("proof")).alias(
                "folded_root"
            ),
        )
        .withColumn(
            "verified", (F.col("folded_root") == F.col("root")).eqNullSafe(True)
        )
    )
