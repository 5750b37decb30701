"""Test digests and inclusion proofs against a reference Merkle tree, and detection of changed documents."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from feeworth.llm.corpus import TABLE_SCHEMAS
from feeworth.llm.manifest import (
    build_manifest,
    build_inclusion_proofs,
    find_unlisted_documents,
    verify_documents,
)
from feeworth.llm.merkle_blocks import address, count_tree_nodes
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.texts import documents, generate_text


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_leaf_hash(doc_id, text, lang, source, n_chars) -> str:
    fields = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions, strict=True):
            start = pos - pos % arity
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + arity]))
            )
        nodes = [
            sha256_hex("".join(nodes[i : i + arity]))
            for i in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], proofs


def reference_proofs(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return the expected (doc_id, source, leaf, subroot, root, proof) for each row of `documents`."""
    sources = sorted(
        {row[3] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    leaves = [
        sorted(
            ((row[0], reference_leaf_hash(*row)) for row in rows if row[3] == source),
            key=lambda x: (x[0] is not None, x),
        )
        for source in sources
    ]
    trees = [
        reference_merkle_tree([leaf for _, leaf in source_leaves], arity)
        for source_leaves in leaves
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (doc_id, source, leaf, subroot, root, leaf_proof + subroot_proof)
        for source, source_leaves, (subroot, leaf_proofs), subroot_proof in zip(
            sources, leaves, trees, subroot_proofs, strict=True
        )
        for (doc_id, leaf), leaf_proof in zip(source_leaves, leaf_proofs, strict=True)
    ]


def reference_layout(
    arity: int, levels: int, depth: int = 0, index: int = 0
) -> list[tuple[int, int]]:
    if levels == 1:
        return [(depth, index)]
    top_levels = levels // 2
    bottom_layouts = (
        reference_layout(
            arity,
            levels - top_levels,
            depth + top_levels,
            index * arity**top_levels + i,
        )
        for i in range(arity**top_levels)
    )
    return sum(bottom_layouts, reference_layout(arity, top_levels, depth, index))


@pytest.mark.parametrize(
    ("arity", "levels"), [(2, 1), (2, 4), (2, 7), (3, 5), (3, 8), (4, 3)]
)
def test_addresses_follow_van_emde_boas_layout(arity, levels):
    addresses = [
        int(address(arity, levels, depth, np.int64(index)))
        for depth, index in reference_layout(arity, levels)
    ]
    assert addresses == list(range(count_tree_nodes(arity, levels)))


@pytest.mark.parametrize(("arity", "block_height"), [(3, 7), (3, 2), (2, 3)])
def test_proofs_match_reference_for_any_block_height(
    spark, scattered, arity, block_height
):
    source_sizes = {None: 2, "": 1, "B": 9, "a": 10, "é": 82, "😀": 3, "￿": 28} | {
        f"s{i}": 1 for i in range(5)
    }
    rows = [
        (50 - i, generate_text(i, 3), "north", source, i)
        for source, size in source_sizes.items()
        for i in range(size)
    ]
    rows += [(7, "é\n", None, "a", None)] * 3 + [
        (7, "", "", "a", 0),
        (None, None, None, None, None),
    ]
    proofs = build_inclusion_proofs(
        build_manifest(
            make_df(spark, rows, TABLE_SCHEMAS["documents"]), arity, block_height
        )
    )
    actual = [(*row[:-1], list(map(tuple, row.proof))) for row in proofs.collect()]
    assert sorted(actual, key=str) == sorted(reference_proofs(rows, arity), key=str)


def test_written_manifest_detects_modified_missing_and_added_documents(spark, tmp_path):
    docs = documents(spark, [generate_text(seed, 20) for seed in range(11)])
    manifest = build_manifest(docs.filter("doc_id < 10")).write(str(tmp_path))
    modified_docs = docs.filter("doc_id != 3").withColumns(
        {
            "text": F.expr("IF(doc_id = 1, concat(text, ' '), text)"),
            "source": F.expr("IF(doc_id = 2, NULL, source)"),
        }
    )
    failed_df = verify_documents(manifest, modified_docs).filter("NOT verified")
    assert collect_sorted_rows(
        failed_df.selectExpr("doc_id", "isnull(folded_root) AS lost")
    ) == [(1, False), (2, False), (3, True)]
    assert collect_sorted_rows(
        find_unlisted_documents(manifest, modified_docs), "doc_id"
    ) == [(1,), (2,), (10,)]


def test_root_is_leaf_for_single_document_and_none_for_empty_corpus(spark):
    docs = documents(spark, ["only"])
    leaf = reference_leaf_hash(*docs.first())
    assert collect_sorted_rows(build_inclusion_proofs(build_manifest(docs))) == [
        (0, "web", leaf, leaf, leaf, [])
    ]
    assert build_manifest(docs.filter("doc_id = 9")).root() is None
