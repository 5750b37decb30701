"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeworth.session import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Given bigint edges `(a, b)`, return one row per linked `node`, with a representative node as its `component`.

    Uses randomized contraction: each iteration merges every node into the lowest-hash node it is known
    to be connected to, then continues on the contracted graph. Rehashing each iteration shrinks the graph
    by a constant factor regardless of node numbering, so the iteration count is logarithmic in its size
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not mappings or not edges.isEmpty():
        mapping = materialize_as_table(_merge_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            # Both sides are materialized, so Spark's skew join handling can split a high-degree node's edges.
            edges = (
                edges.join(mapping.toDF(endpoint, "merged"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges = _normalize_edges(edges)

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = mapping.join(
            components.toDF("component", "merged"), "component", "left"
        )
        components = materialize_as_table(
            resolved.selectExpr("node", "coalesce(merged, component) AS component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(F.col("a") != F.col("b"))
    return materialize_as_table(
        without_self_loops.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
    )


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed = edges.select(
        "a",
        "b",
        *[
            F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_hash")
            for endpoint in ("a", "b")
        ],
    )
    local_roots = hashed.sortWithinPartitions("a").mapInPandas(
        _batch_components, "node BIGINT, root BIGINT, hash BIGINT"
    )
    return local_roots.groupBy("node").agg(F.min_by("root", "hash").alias("component"))


def _batch_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Find connected components within each batch of edges, to reduce the number of distributed iterations."""
    for edges in batches:
        endpoint_codes, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
        hashes = np.empty_like(nodes)
        hashes[endpoint_codes] = np.concatenate([edges["a_hash"], edges["b_hash"]])
        hash_order = np.argsort(hashes)
        nodes = nodes[hash_order]
        hashes = hashes[hash_order]
        roots = union_roots(
            np.arange(len(nodes)), *np.split(np.argsort(hash_order)[endpoint_codes], 2)
        )
        yield pd.DataFrame({"node": nodes, "root": nodes[roots], "hash": hashes[roots]})


def union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find on the edges `(a, b)` and return updated `roots`, each set's lowest node. May mutate `roots`."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
