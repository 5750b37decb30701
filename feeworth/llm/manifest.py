"""Merkle manifest for a corpus: a single root hash, with a short inclusion proof for each document.

Each source has a Merkle tree over its documents, and a top-level tree combines the per-source roots
(subroots). Trees are stored as blocks, each an aligned subtree in the `merkle_blocks` layout. Tier 0
blocks hold the leaves, and their roots are the leaves of the next tier. Tree construction and proof
generation therefore parallelize per block, regardless of the size of a source.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.llm.batches import arrow_schema, build_record_batch
from feeworth.llm.corpus import lookup_join, stored
from feeworth.llm.merkle_blocks import DIGEST_BYTES, MerkleBlock
from feeworth.operators.balance import salted_join, cpu_bound_partition_count
from feeworth.operators.ranking import with_position

ARITY = 3
BLOCK_HEIGHT = 7
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

PROOF_SCHEMA = "ARRAY<STRUCT<before: STRING, after: STRING>>"
_BLOCK_FIELDS = ("arity", "height", "width", "nodes")


@dataclass(frozen=True)
class Manifest:
    """Blocks of the per-source trees and the top-level tree. In tier 0, `labels` identifies each leaf."""

    sources: DataFrame
    top: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        return cls(
            spark.read.parquet(f"{path}/sources"), spark.read.parquet(f"{path}/top")
        )

    def write(self, path: str) -> Manifest:
        """Write the manifest to the new directory `path` and return a manifest backed by those files."""
        self.sources.write.parquet(f"{path}/sources")
        self.top.write.parquet(f"{path}/top")
        return Manifest.read(self.top.sparkSession, path)

    def root(self) -> str | None:
        """Return the root hash of the corpus, or None if the corpus is empty."""
        return self.top.filter("is_root").agg(F.max("root")).first()[0]

    def subroots(self) -> DataFrame:
        """Return the `subroot` of each `source`. Compare these across manifests to find changed sources."""
        return self.sources.filter("is_root").select(
            "tree.source", F.col("root").alias("subroot")
        )


def leaf_digest() -> Column:
    """Return the SHA-256 of the LEAF_FIELDS, each encoded as "<byte length>:<value>", or "-" if null."""
    values = [F.col(name).cast("string") for name in LEAF_FIELDS]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")
        )
        for x in values
    ]
    return F.sha2(F.concat(*encoded), 256).alias("leaf")


def build_manifest(
    docs: DataFrame, arity: int = ARITY, block_height: int = BLOCK_HEIGHT
) -> Manifest:
    """Build a manifest over all rows, ordering leaves by `doc_id` within a source and sources by UTF-8 bytes.

    Nodes are hashed in groups of `arity` (the last group may be smaller) until one remains; a single
    leaf is its own subroot. Null ids and sources sort first, and null fields hash differently from
    empty ones. Texts are never truncated. Duplicate rows each get a leaf, and ties on id are broken
    by digest. Extra columns are ignored, and empty input has no root. Digests are independent of
    `block_height`.
    """
    if arity < 2 or block_height < 1:
        raise ValueError("arity must be at least 2, and block_height at least 1.")
    leaves = docs.select(
        F.struct("source").alias("tree"), F.col("doc_id").alias("label"), leaf_digest()
    )
    source_blocks = _build_tree_blocks(leaves, arity, block_height)
    subroots = source_blocks.filter("is_root").selectExpr(
        "0 AS tree", "tree AS label", "root AS leaf"
    )
    return Manifest(source_blocks, _build_tree_blocks(subroots, arity, block_height))


def build_inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return `doc_id`, `source`, `leaf`, `subroot`, `root` and `proof` (sibling hashes, bottom-up) for each leaf."""
    return _build_document_proofs(manifest).drop("block", "slot")


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root hash from a leaf and its proof, so it can be checked against a known root without the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return the inclusion proofs with a `folded_root` recomputed from `docs` and a `verified` flag.

    A leaf is verified if `docs` contains its exact row. Otherwise the root is recomputed from the
    unlisted row with the same `doc_id` and the smallest digest. If there is no such row, the document
    is missing and `folded_root` is null. Use `find_unlisted_documents` to get the rows that are not
    in the manifest.
    """
    manifest_leaves = _extract_manifest_leaves(manifest)
    doc_leaves = _compute_document_leaves(docs)
    unmatched_leaves = salted_join(
        manifest_leaves,
        doc_leaves.select("leaf"),
        "leaf",
        spread_by="slot",
        how="left_anti",
    )
    replacements = stored(
        _find_unlisted_leaves(doc_leaves, manifest_leaves)
        .groupBy("doc")
        .agg(F.min("leaf").alias("found"))
    )
    changed_leaves = lookup_join(
        unmatched_leaves, replacements, "doc", spread_by="slot", how="left"
    )
    changes = changed_leaves.groupBy("tree", "block").agg(
        F.collect_list(F.struct("slot", "found")).alias("changes")
    )

    proofs = _build_document_proofs(manifest, changes).withColumn(
        "folded_root", folded_root("found", "proof")
    )
    return proofs.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    ).drop("block", "slot", "found")


def find_unlisted_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `leaf` for the distinct rows modified or added since the manifest was built."""
    return _find_unlisted_leaves(
        _compute_document_leaves(docs), _extract_manifest_leaves(manifest)
    ).select("doc.doc_id", "leaf")


def _compute_document_leaves(docs: DataFrame) -> DataFrame:
    return stored(
        docs.select(F.struct("doc_id").alias("doc"), leaf_digest()).distinct()
    )


def _extract_manifest_leaves(manifest: Manifest) -> DataFrame:
    @F.arrow_udf("ARRAY<STRING>")
    def decode_leaves(
        arities: pa.Array, heights: pa.Array, widths: pa.Array, nodes: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(column.to_pylist() for column in (arities, heights, widths, nodes)),
            strict=True,
        )
        return pa.array(
            [MerkleBlock.load(*row).leaves() for row in rows], pa.list_(pa.string())
        )

    blocks = manifest.sources.filter("tier = 0").withColumn(
        "leaves", decode_leaves(*_BLOCK_FIELDS)
    )
    entries = blocks.select(
        "tree",
        "block",
        F.posexplode(F.arrays_zip("labels", "leaves")).alias("slot", "entry"),
    )
    return entries.selectExpr(
        "tree",
        "block",
        "slot",
        "struct(entry.labels AS doc_id) AS doc",
        "entry.leaves AS leaf",
    )


def _find_unlisted_leaves(
    doc_leaves: DataFrame, manifest_leaves: DataFrame
) -> DataFrame:
    return doc_leaves.join(
        manifest_leaves.select("leaf").distinct().hint("merge"), "leaf", "left_anti"
    )


def _build_tree_blocks(leaves: DataFrame, arity: int, block_height: int) -> DataFrame:
    """Build the blocks of each `tree` from its leaves sorted by label, tier by tier up to the `is_root` block."""

    @F.arrow_udf("BINARY")
    def build_block_nodes(heights: pa.Array, digests: pa.Array) -> pa.Array:
        blocks = (
            MerkleBlock.build(arity, height.as_py(), group.as_py())
            for height, group in zip(heights, digests, strict=True)
        )
        return pa.array([block.nodes.tobytes() for block in blocks], pa.binary())

    leaves_with_id = stored(leaves.withColumn("copy", F.monotonically_increasing_id()))
    nodes = with_position(leaves_with_id, ["label", "leaf", "copy"], by=["tree"])
    leaves_per_block, tiers = arity**block_height, []
    height = F.size(
        F.filter(
            F.lit([arity**level for level in range(block_height)]),
            lambda x: x < F.col("group_size"),
        )
    )
    while not tiers or not nodes.isEmpty():
        grouped = nodes.groupBy(
            "tree",
            F.expr(f"(position - 1) DIV {leaves_per_block} AS block"),
            "group_size",
        ).agg(
            F.sort_array(F.collect_list(F.struct("position", "label", "leaf"))).alias(
                "run"
            )
        )
        tier_blocks = grouped.withColumns(
            {"tier": F.lit(len(tiers)), "arity": F.lit(arity), "height": height}
        ).withColumns(
            {
                "is_root": F.col("group_size") <= leaves_per_block,
                "width": F.size("run"),
                "labels": F.col("run.label"),
                "nodes": build_block_nodes("height", "run.leaf"),
            }
        )
        root = F.lower(F.hex(F.substring("nodes", 1, DIGEST_BYTES)))
        tiers.append(stored(tier_blocks.drop("run").withColumn("root", root)))
        nodes = (
            tiers[-1]
            .filter("NOT is_root")
            .selectExpr(
                "tree",
                "block + 1 AS position",
                f"(group_size + {leaves_per_block - 1}) DIV {leaves_per_block} AS group_size",
                "labels[0] AS label",
                "root AS leaf",
            )
        )
    return reduce(DataFrame.unionByName, tiers).drop("group_size")


def _build_document_proofs(
    manifest: Manifest, changes: DataFrame | None = None
) -> DataFrame:
    """Build proofs top-down, passing one row to each block so that no task has to collect a whole source."""
    empty_proof = manifest.top.filter("is_root").select(
        "tree", F.array().cast(PROOF_SCHEMA).alias("proof")
    )
    source_proofs = _propagate_proofs(manifest.top, empty_proof).select(
        F.col("label").alias("tree"), "proof"
    )
    return _propagate_proofs(manifest.sources, stored(source_proofs), changes).select(
        F.col("label").alias("doc_id"),
        "tree.source",
        "leaf",
        F.col("tree_root").alias("subroot"),
        F.lit(manifest.root()).cast("string").alias("root"),
        "proof",
        "block",
        "slot",
        *([] if changes is None else ["found"]),
    )


def _propagate_proofs(
    blocks: DataFrame, root_proofs: DataFrame, changes: DataFrame | None = None
) -> DataFrame:
    """Propagate the `proof` of each tree's root down through the tiers, returning one row per leaf."""
    roots = (
        blocks.filter("is_root")
        .selectExpr("tree", "tier", "block", "root AS tree_root")
        .join(root_proofs, "tree")
    )
    inherited_proofs = roots.drop("tier").limit(0)
    for tier in range(blocks.agg(F.max("tier")).first()[0] or 0, -1, -1):
        tier_proofs = (
            roots.filter(F.col("tier") == tier)
            .drop("tier")
            .unionByName(inherited_proofs)
        )
        if tier == 0 and changes is not None:
            tier_proofs = tier_proofs.join(
                changes.hint("merge"), ["tree", "block"], "left"
            )
        # Blocks are much smaller than the proofs they produce, so input size must not determine the partition count.
        tier_blocks = blocks.filter(F.col("tier") == tier).repartition(
            cpu_bound_partition_count(blocks), "tree", "block"
        )
        leaf_proofs = _build_block_proofs(
            tier_blocks.join(tier_proofs.hint("merge"), ["tree", "block"])
        )
        inherited_proofs = leaf_proofs.selectExpr(
            "tree", "place AS block", "tree_root", "proof"
        )
    return leaf_proofs


def _build_block_proofs(blocks: DataFrame) -> DataFrame:
    """Return each leaf with its proof and index in the tier (`place`). `found` equals `leaf` unless it has changed."""
    passthrough_cols = ["tree", "block", "tree_root"]
    base_schema = (
        blocks.select(*passthrough_cols, F.col("labels")[0].alias("label"))
        .schema.toNullable()
        .toDDL()
    )
    schema = f"{base_schema}, slot INT, place BIGINT, leaf STRING, found STRING, proof {PROOF_SCHEMA}"
    pa_schema = arrow_schema(schema)

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = MerkleBlock.load(
                    *(batch[name][row].as_py() for name in _BLOCK_FIELDS)
                )
                slots = np.arange(block.width)
                leaves = block.leaves()
                current_leaves = block.leaves()
                for change in (
                    "changes" in batch.schema.names and batch["changes"][row].as_py()
                ) or []:
                    current_leaves[change["slot"]] = change["found"]
                positions = (
                    batch["block"][row].as_py() * block.arity**block.height + slots
                )
                passthrough = (
                    batch.select(passthrough_cols)
                    .take(np.full(block.width, row))
                    .columns
                )
                proofs = block.proofs(
                    batch["proof"][row].values.cast(
                        pa_schema.field("proof").type.value_type
                    )
                )
                yield build_record_batch(
                    [
                        *passthrough,
                        batch["labels"][row].values,
                        slots,
                        positions,
                        leaves,
                        current_leaves,
                        proofs,
                    ],
                    pa_schema,
                )

    return blocks.mapInArrow(explode_blocks, schema)
