"""An aligned Merkle subtree stored as a flat buffer in van Emde Boas layout.

The tree is split at half its height. The top half is stored first, followed by each bottom
subtree, all laid out recursively (Prokop, "Cache-Oblivious Algorithms", 1999). A leaf-to-root
path therefore touches only a few contiguous regions of the buffer, regardless of page size, and
a node's index can be computed from its depth and position alone.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import numpy as np

FAN_OUT = 16
DIGEST_BYTES = 32
_DIGEST_HEX_LENGTH = 2 * DIGEST_BYTES


def _count_nodes(levels: int) -> int:
    return (FAN_OUT**levels - 1) // (FAN_OUT - 1)


def node_index(levels: int, depth: int, position: np.ndarray) -> np.ndarray:
    """Map node positions at ``depth`` to buffer indices in a tree with ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(position)
    top_levels = levels // 2
    if depth < top_levels:
        return node_index(top_levels, depth, position)
    subtree, local_position = np.divmod(position, FAN_OUT ** (depth - top_levels))
    subtree_offset = _count_nodes(top_levels) + subtree * _count_nodes(
        levels - top_levels
    )
    return subtree_offset + node_index(
        levels - top_levels, depth - top_levels, local_position
    )


def tree_height(num_leaves: int) -> int:
    """Return the number of hashing rounds needed to reduce ``num_leaves`` leaves to one root."""
    height = 0
    while FAN_OUT**height < num_leaves:
        height += 1
    return height


class MerkleBlock(NamedTuple):
    """A Merkle subtree of the given ``height`` with its first ``size`` leaves populated.

    ``nodes`` holds one digest per row.
    """

    nodes: np.ndarray
    height: int
    size: int

    @classmethod
    def build(cls, leaves: bytes, height: int) -> MerkleBlock:
        """Build a subtree from concatenated leaf digests.

        Each parent is the SHA-256 of its children's hex digests, even if it has only one child.
        """
        size = len(leaves) // DIGEST_BYTES
        # The last leaf has the highest index, so a partial block needs no space beyond it.
        end = node_index(height + 1, height, np.array(size - 1)) + 1
        block = cls(np.zeros((end, DIGEST_BYTES), np.uint8), height, size)
        block._put(0, leaves)
        for level in range(height):
            children_hex = (
                block.run(level, parent) for parent in range(block._count(level + 1))
            )
            block._put(
                level + 1,
                b"".join(sha256(text.encode()).digest() for text in children_hex),
            )
        return block

    @classmethod
    def load(cls, nodes: bytes, height: int, size: int) -> MerkleBlock:
        return cls(
            np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST_BYTES), height, size
        )

    @property
    def root(self) -> bytes:
        return self.nodes[0].tobytes()

    def run(self, level: int, parent: int) -> str:
        """Return the concatenated hex digests of a parent's children at ``level`` (0 = leaves)."""
        positions = np.arange(
            parent * FAN_OUT, min((parent + 1) * FAN_OUT, self._count(level))
        )
        return self.nodes[self._addresses(level, positions)].tobytes().hex()

    def siblings(
        self, level: int, positions: np.ndarray
    ) -> tuple[list[str], list[str]]:
        """Return the left and right sibling hex digests for each given node at ``level``."""
        parents, child_indices = (
            part.tolist() for part in np.divmod(positions, FAN_OUT)
        )
        children_hex = {parent: self.run(level, parent) for parent in set(parents)}
        splits = [
            (children_hex[parent], i * _DIGEST_HEX_LENGTH)
            for parent, i in zip(parents, child_indices)
        ]
        return [text[:offset] for text, offset in splits], [
            text[offset + _DIGEST_HEX_LENGTH :] for text, offset in splits
        ]

    def _count(self, level: int) -> int:
        return -(-self.size // FAN_OUT**level)

    def _addresses(self, level: int, positions: np.ndarray) -> np.ndarray:
        return node_index(self.height + 1, self.height - level, positions)

    def _put(self, level: int, digests: bytes) -> None:
        rows = np.frombuffer(digests, np.uint8).reshape(-1, DIGEST_BYTES)
        self.nodes[self._addresses(level, np.arange(len(rows)))] = rows
