"""An aligned subtree of a Merkle tree, stored in the van Emde Boas layout (Prokop, 1999).

The subtree is split at half its height. The top part is stored first, followed by each bottom part,
and every part is laid out recursively. The layout is cache-oblivious: nodes on a path stay close
together for any cache line or page size. Node addresses are computed, so no pointers are stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

DIGEST_BYTES = 32


def count_tree_nodes(arity: int, levels: int) -> int:
    """Return the number of nodes in a complete tree."""
    return (arity**levels - 1) // (arity - 1)


def address(arity: int, levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Return the layout addresses of the nodes at `depth` and left-to-right `index` in a tree with `levels` levels."""
    if levels == 1:
        return index
    top_levels = levels // 2
    if depth < top_levels:
        return address(arity, top_levels, depth, index)
    subtree, local_index = np.divmod(index, arity ** (depth - top_levels))
    subtree_start = count_tree_nodes(arity, top_levels) + subtree * count_tree_nodes(
        arity, levels - top_levels
    )
    return subtree_start + address(
        arity, levels - top_levels, depth - top_levels, local_index
    )


@dataclass(frozen=True)
class MerkleBlock:
    """A subtree of the given `height` with `width` leaves. `nodes` holds one digest per address, zeroed if unused."""

    arity: int
    height: int
    width: int
    nodes: np.ndarray

    @classmethod
    def build(cls, arity: int, height: int, leaves: Sequence[str]) -> MerkleBlock:
        """Build a block bottom-up, hashing the concatenated hex digests of each group of up to `arity` nodes."""
        block = cls(
            arity,
            height,
            len(leaves),
            np.zeros((count_tree_nodes(arity, height + 1), DIGEST_BYTES), np.uint8),
        )
        block._put(0, bytes.fromhex("".join(leaves)))
        for level in range(1, height + 1):
            groups = block._runs(level - 1, np.arange(block._count(level)))
            block._put(
                level,
                b"".join(hashlib.sha256(group.encode()).digest() for group in groups),
            )
        return block

    @classmethod
    def load(cls, arity: int, height: int, width: int, data: bytes) -> MerkleBlock:
        return cls(
            arity,
            height,
            width,
            np.frombuffer(data, np.uint8).reshape(-1, DIGEST_BYTES),
        )

    def leaves(self) -> list[str]:
        """Return the hex digests of the leaves, from left to right."""
        return (
            self.nodes[self._addresses(0, np.arange(self.width))]
            .tobytes()
            .hex(" ", DIGEST_BYTES)
            .split()
        )

    def siblings(self, level: int, indexes: np.ndarray) -> pa.StructArray:
        """Return the sibling hex digests `before` and `after` each given node at `level` (0 is the leaf level)."""
        parents, group_indexes = np.unique(indexes // self.arity, return_inverse=True)
        groups = self._runs(level, parents)
        hex_length = 2 * DIGEST_BYTES
        positions = list(
            zip(
                group_indexes.tolist(),
                (indexes % self.arity * hex_length).tolist(),
                strict=True,
            )
        )
        sides = [groups[i][:offset] for i, offset in positions], [
            groups[i][offset + hex_length :] for i, offset in positions
        ]
        return pa.StructArray.from_arrays(
            [pa.array(side, pa.string()) for side in sides], ["before", "after"]
        )

    def proofs(self, root_proof: pa.StructArray) -> pa.ListArray:
        """Return each leaf's proof: its siblings at every level of the block, followed by the block's `root_proof`."""
        leaf_indexes = np.arange(self.width)
        levels = range(self.height)
        steps = [
            self.siblings(level, np.arange(self._count(level))) for level in levels
        ]
        level_starts = np.cumsum([0, *map(len, steps)])
        step_indexes = np.empty((self.width, self.height + len(root_proof)), np.int64)
        step_indexes[:, : self.height] = level_starts[:-1] + leaf_indexes[
            :, None
        ] // self.arity ** np.arange(self.height)
        step_indexes[:, self.height :] = level_starts[-1] + np.arange(len(root_proof))
        offsets = np.arange(self.width + 1) * step_indexes.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.concat_arrays([*steps, root_proof]).take(step_indexes.ravel())
        )

    def _count(self, level: int) -> int:
        return -(-self.width // self.arity**level)

    def _addresses(self, level: int, indexes: np.ndarray) -> np.ndarray:
        return address(self.arity, self.height + 1, self.height - level, indexes)

    def _put(self, level: int, digests: bytes) -> None:
        addresses = self._addresses(level, np.arange(self._count(level)))
        self.nodes[addresses] = np.frombuffer(digests, np.uint8).reshape(
            -1, DIGEST_BYTES
        )

    def _runs(self, level: int, parents: np.ndarray) -> list[str]:
        """Return the concatenated hex digests of each parent's children at `level`. `parents` must be ascending."""
        children = (parents[:, None] * self.arity + np.arange(self.arity)).ravel()
        hex_digests = (
            self.nodes[self._addresses(level, children[children < self._count(level)])]
            .tobytes()
            .hex()
        )
        group_length = 2 * DIGEST_BYTES * self.arity
        return [
            hex_digests[offset : offset + group_length]
            for offset in range(0, len(hex_digests), group_length)
        ]
