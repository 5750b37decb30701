"""Scores and exact Shapley values of a stored boosted model, as column expressions.

To avoid a shuffle, the model is broadcast in size-bounded groups of trees and applied to one
Arrow batch at a time. Nested CASE expressions would be too large for Spark's code generation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feeworth.errors import InputError
from feeworth.schemas import FEATURES

# Approximate number of nodes per broadcast, at about 60 bytes each. A tree is never split across broadcasts.
NODES_PER_GROUP = 100_000
# Per-task limit on the Shapley tables cached between batches. Tables that do not fit are recomputed.
TABLE_CACHE_BYTES = 128 << 20


class Tree(NamedTuple):
    """A decision tree stored as arrays indexed by node. Both child pointers of a leaf point to the leaf itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    splits: list[int]
    depth: int


def load_trees(saved_trees: DataFrame) -> list[Tree]:
    """Load the model from a `saved_trees` table. Raises a descriptive `InputError` if it is malformed."""
    trees = {
        row.tree_no: _parse_and_validate_tree(row.tree_no, row.nodes or [])
        for row in saved_trees.toLocalIterator()
    }
    if not trees:
        raise InputError("The stored model is malformed: it has no trees.")
    return [trees[tree_no] for tree_no in sorted(trees)]


def model_digest(trees: Sequence[Tree]) -> str:
    """Return a SHA-256 hex digest of the model's splits and leaf values."""
    digest = hashlib.sha256()
    for tree in trees:
        digest.update(
            np.concatenate(
                [tree.feature, tree.threshold, tree.left, tree.right, tree.value]
            ).tobytes()
        )
    return digest.hexdigest()


def _parse_and_validate_tree(tree_no: int, nodes: Sequence[Row | None]) -> Tree:
    def require(condition: bool, message: str) -> None:
        if not condition:
            raise InputError(
                f"The stored model is malformed: tree {tree_no} {message}."
            )

    feature = np.zeros(len(nodes), int)
    left = np.arange(len(nodes))
    right = np.arange(len(nodes))
    threshold, value, cover = np.zeros((3, len(nodes)))
    splits, depths, stack = [], {}, [(0, 0)]
    while stack:
        node, depth = stack.pop()
        require(
            node is not None and 0 <= node < len(nodes) and nodes[node] is not None,
            f"lacks node {node}",
        )
        require(node not in depths, f"reaches node {node} twice")
        name, cutoff, left_child, right_child, leaf_value, node_cover = nodes[node]
        require(
            node_cover is not None and node_cover >= 0, f"has no cover at node {node}"
        )
        depths[node], cover[node] = depth, node_cover
        if name is None:
            require(
                leaf_value is not None and math.isfinite(leaf_value),
                f"has no value at leaf {node}",
            )
            value[node] = leaf_value
        else:
            require(name in FEATURES, f"splits on the unknown feature {name!r}")
            require(
                cutoff is not None and not math.isnan(cutoff),
                f"has no threshold at node {node}",
            )
            require(
                None not in (left_child, right_child), f"lacks a child of node {node}"
            )
            feature[node], threshold[node], left[node], right[node] = (
                FEATURES.index(name),
                cutoff,
                left_child,
                right_child,
            )
            splits.append(node)
            stack += [(left_child, depth + 1), (right_child, depth + 1)]
    require(
        all(cover[left[splits]] + cover[right[splits]] > 0),
        "has a split that no training row reached",
    )
    return Tree(
        feature, threshold, left, right, value, cover, splits, max(depths.values())
    )


def _broadcast_trees(trees: Sequence[Tree]) -> list[Broadcast]:
    """Broadcast the trees in ordered groups, as plain tuples that executors can deserialize without this package."""
    trees_with_offsets = zip(accumulate(len(tree.value) for tree in trees), trees)
    groups = groupby(trees_with_offsets, key=lambda entry: entry[0] // NODES_PER_GROUP)
    return [
        SparkContext.getOrCreate().broadcast([tuple(tree) for _, tree in group])
        for _, group in groups
    ]


def _iter_broadcast_trees(broadcasts: Sequence[Broadcast]) -> Iterator[Tree]:
    return (Tree(*fields) for broadcast in broadcasts for fields in broadcast.value)


def log_odds(trees: Sequence[Tree]) -> Column:
    """Return each row's log-odds: the sum of its leaf values, always accumulated in tree order."""
    broadcasts = _broadcast_trees(trees)

    def score(*features: pd.Series) -> pd.Series:
        values = np.column_stack(features).ravel()
        row_offsets = np.arange(0, len(values), len(features))
        total = np.zeros(len(row_offsets))
        for tree in _iter_broadcast_trees(broadcasts):
            node = np.zeros(len(row_offsets), int)
            for _ in range(tree.depth):
                node = np.where(
                    values[row_offsets + tree.feature[node]] < tree.threshold[node],
                    tree.left[node],
                    tree.right[node],
                )
            total += tree.value[node]
        return pd.Series(total)

    return F.pandas_udf(score, "double")(*FEATURES)


def shapley_values(trees: Sequence[Tree]) -> tuple[Column, float]:
    """Return an array column of per-feature contributions to the log-odds, and the base value they are added to.

    An absent feature is marginalized by taking the cover-weighted average of both branches (Lundberg, Erion
    and Lee, 2018). A leaf's contribution then depends only on which features on its path have a split condition
    that the row fails, so each task builds a lookup table per leaf (Yang, "Fast TreeSHAP", 2021).
    """
    broadcasts = _broadcast_trees(trees)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        coalitions = [_build_coalition_tables(n) for n in range(len(FEATURES) + 1)]
        cache = {}
        free_bytes = TABLE_CACHE_BYTES
        trees_with_paths = [
            (tree, *_extract_leaf_paths(tree))
            for tree in _iter_broadcast_trees(broadcasts)
        ]
        for batch in batches:
            values = [batch[name].to_numpy() for name in FEATURES]
            contributions = np.zeros(batch.shape)
            for tree_no, (tree, split_bits, paths) in enumerate(trees_with_paths):
                failed_masks = {0: np.zeros(len(contributions), np.uint16)}
                for node, bit in zip(tree.splits, split_bits):
                    parent_mask = failed_masks.pop(node)
                    goes_left = (
                        values[tree.feature[node]] < tree.threshold[node]
                    ) * bit
                    failed_masks[tree.left[node]] = parent_mask | (goes_left ^ bit)
                    failed_masks[tree.right[node]] = parent_mask | goes_left
                    for leaf in filter(
                        paths.__contains__, (tree.left[node], tree.right[node])
                    ):
                        table = cache.get((tree_no, leaf))
                        if table is None:
                            table = _leaf_contribution_table(
                                tree.value[leaf],
                                paths[leaf],
                                *coalitions[len(paths[leaf])],
                            )
                            if (free_bytes := free_bytes - table.nbytes) >= 0:
                                cache[tree_no, leaf] = table
                        contributions += table.take(failed_masks.pop(leaf), axis=0)
            yield pd.Series(list(contributions))

    base_terms = (
        tree.value[leaf] * math.prod(path.values())
        for tree in trees
        for leaf, path in _extract_leaf_paths(tree)[1].items()
    )
    return F.pandas_udf(explain, "array<double>")(F.struct(*FEATURES)), math.fsum(
        base_terms
    )


def _extract_leaf_paths(tree: Tree) -> tuple[np.ndarray, dict[int, dict[int, float]]]:
    """Return each split's feature bit within its path, and each leaf's cover fraction per path feature."""
    cover_fractions: dict[int, dict[int, float]] = {0: {}}
    split_bits = []
    for node in tree.splits:
        path, feature, children = (
            cover_fractions.pop(node),
            tree.feature[node],
            (tree.left[node], tree.right[node]),
        )
        total_cover = sum(tree.cover[child] for child in children)
        for child in children:
            cover_fractions[child] = {
                **path,
                feature: path.get(feature, 1.0) * tree.cover[child] / total_cover,
            }
        split_bits.append(1 << list(cover_fractions[children[0]]).index(feature))
    return np.array(split_bits, np.uint16), cover_fractions


def _leaf_contribution_table(
    leaf_value: float,
    path: dict[int, float],
    membership: np.ndarray,
    is_disjoint: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return a leaf's contribution to each feature, for every bitmask of path features whose conditions a row fails."""
    coalition_values = leaf_value * np.where(membership, 1.0, list(path.values())).prod(
        axis=1
    )
    table = np.zeros((len(coalition_values), len(FEATURES)))
    table[:, list(path)] = (is_disjoint * coalition_values) @ weights
    return table


def _build_coalition_tables(
    num_features: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the coalition membership matrix, the bitmask-coalition disjointness matrix, and the Shapley weights."""
    masks = np.arange(2**num_features)
    membership = (masks[:, None] >> np.arange(num_features)) & 1 == 1
    weight_by_size = np.array(
        [
            1 / (num_features * math.comb(num_features - 1, size))
            for size in range(num_features)
        ]
    )
    weights = (
        np.where(membership, 1, -1)
        * weight_by_size[membership.sum(axis=1, keepdims=True) - membership]
    )
    return membership, masks[:, None] & masks == 0, weights
