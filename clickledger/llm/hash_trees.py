"""Distributed Merkle trees of arbitrary size, stored as tiers of blocks.

Tier 0 holds the aligned blocks over each tree's leaves. The block roots of one tier become the
leaves of the next, until a single root block remains. Each task processes one block at a time,
and proofs are built locally to their block, so only one path per block is shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.batches import flatten_binary, limit_arrow_batch_size
from clickledger.llm.hash_blocks import FAN_OUT, MerkleBlock, tree_height
from clickledger.sources import files

# A proof has one step per level, holding the hex digests of the left and right siblings.
PROOF_SCHEMA = "array<struct<left string, right string>>"
_BLOCK_SCHEMA = "tree string, block long, blocks long, height int, size int, digest binary, nodes binary"
_PROOF_BATCH_SIZE = 256


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf's hex digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def _build_block(leaves: pa.Table, full_height: int) -> pa.Table:
    first_row = leaves.slice(0, 1)
    height = (
        tree_height(leaves.num_rows)
        if first_row["blocks"][0].as_py() == 1
        else full_height
    )
    digests, _ = flatten_binary(leaves.sort_by("position")["digest"].combine_chunks())
    block = MerkleBlock.build(digests.tobytes(), height)
    return pa.table(
        {
            **{name: first_row[name] for name in ("tree", "block", "blocks")},
            "height": pa.array([height], pa.int32()),
            "size": pa.array([block.size], pa.int32()),
            "digest": [block.root],
            "nodes": [block.nodes.tobytes()],
        }
    )


def _build_proofs(
    block: MerkleBlock, leaf_indices: np.ndarray, block_proof: pa.StructArray
) -> pa.Array:
    """Build proofs for the given leaves of a block, appending ``block_proof`` to each."""
    steps, step_indices, step_offset = [], [], 0
    for level in range(block.height):
        nodes, inverse = np.unique(leaf_indices // FAN_OUT**level, return_inverse=True)
        steps.append(
            pa.StructArray.from_arrays(
                block.siblings(level, nodes), type=block_proof.type
            )
        )
        step_indices.append(step_offset + inverse)
        step_offset += len(nodes)
    step_indices += [
        np.full(len(leaf_indices), step_offset + step)
        for step in range(len(block_proof))
    ]
    ordered_steps = pa.concat_arrays([*steps, block_proof]).take(
        np.array(step_indices, np.int64).T.ravel()
    )
    offsets = np.arange(len(leaf_indices) + 1, dtype=np.int32) * len(step_indices)
    return pa.ListArray.from_arrays(offsets, ordered_steps)


def _build_proof_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for *block_fields, block_proof, requests in zip(*batch.columns):
            block = MerkleBlock.load(*(value.as_py() for value in block_fields))
            for start in range(0, len(requests), _PROOF_BATCH_SIZE):
                leaf_indices, entries = requests.values.slice(
                    start, _PROOF_BATCH_SIZE
                ).flatten()
                proofs = _build_proofs(
                    block, leaf_indices.to_numpy(), block_proof.values
                )
                yield pa.record_batch({"entry": entries, "proof": proofs})


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees stored under ``path`` in blocks of ``block_height`` levels."""

    spark: SparkSession
    path: str
    block_height: int

    @property
    def _span(self) -> int:
        return FAN_OUT**self.block_height

    def write(self, leaves: DataFrame) -> None:
        """Write trees from rows of ``tree``, its ``size``, a contiguous ``position`` and a ``digest``."""
        height, span = self.block_height, self._span
        for tier in itertools.count():
            (
                leaves.withColumn("block", F.expr(f"position div {span}"))
                .withColumn("blocks", F.expr(f"(size + {span - 1}) div {span}"))
                .groupBy("tree", "block")
                .applyInArrow(lambda rows: _build_block(rows, height), _BLOCK_SCHEMA)
                .write.parquet(f"{self.path}/tier={tier}")
            )
            leaves = self._tier(tier).filter("blocks > 1")
            leaves = leaves.selectExpr(
                "tree", "blocks AS size", "block AS position", "digest"
            )
            if leaves.isEmpty():
                return

    def roots(self) -> DataFrame:
        """Return each ``tree`` with its root ``digest``."""
        blocks = reduce(DataFrame.union, self._tiers())
        return blocks.filter("blocks = 1").select("tree", "digest")

    def prove(
        self, entries: DataFrame, root_proofs: DataFrame | None = None
    ) -> DataFrame:
        """Add an inclusion ``proof`` to rows that identify a leaf by ``tree`` and ``position``.

        ``root_proofs`` holds one ``proof`` per ``tree``, which is appended to its leaf proofs.
        """
        limit_arrow_batch_size(self.spark)
        if root_proofs is None:
            root_proofs = self.roots().select(
                "tree", F.array().cast(PROOF_SCHEMA).alias("proof")
            )
        return self._prove(entries, self._tiers(), root_proofs.select("tree", "proof"))

    def _prove(
        self, entries: DataFrame, tiers: list[DataFrame], root_proofs: DataFrame
    ) -> DataFrame:
        blocks, *upper_tiers = tiers
        block_proofs = (
            blocks.filter("blocks = 1")
            .select("tree", "block")
            .join(root_proofs, "tree")
        )
        if upper_tiers:
            block_roots = blocks.filter("blocks > 1").selectExpr(
                "tree", "block AS position"
            )
            block_proofs = block_proofs.union(
                self._prove(block_roots, upper_tiers, root_proofs)
            )
        entry = F.struct(*entries.columns).alias("entry")
        requests = entries.groupBy(
            "tree", F.expr(f"position div {self._span}").alias("block")
        ).agg(
            F.collect_list(F.struct(F.col("position") % self._span, entry)).alias(
                "wanted"
            )
        )
        return (
            blocks.join(block_proofs, ["tree", "block"])
            .join(requests.hint("shuffle_merge"), ["tree", "block"])
            .select("nodes", "height", "size", "proof", "wanted")
            .mapInArrow(
                _build_proof_batches,
                f"entry {entries.schema.simpleString()}, proof {PROOF_SCHEMA}",
            )
            .select("entry.*", "proof")
        )

    def _tier(self, tier: int) -> DataFrame:
        return self.spark.read.schema(_BLOCK_SCHEMA).parquet(f"{self.path}/tier={tier}")

    def _tiers(self) -> list[DataFrame]:
        tier_dirs = [
            name for name in files.list_names(self.spark, self.path) if "tier=" in name
        ]
        return [self._tier(tier) for tier in range(len(tier_dirs))]
