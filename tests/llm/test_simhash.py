"""Test SimHash fingerprints and duplicate groups against a brute-force reference, including oversized buckets."""

from __future__ import annotations

import random
import re
from itertools import combinations

import xxhash

from feeworth.llm.corpus import read_table
from feeworth.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.helpers import make_df, collect_sorted_rows, spark_settings
from tests.llm.texts import documents, generate_text

MASK_64_BITS = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def make_near_duplicate_chain() -> list[str | None]:
    words = generate_text(0, 600).split()
    texts = [None, "", "One TWO", "one\ttwo", "É a", "é a", "a\xa0b c d e f", "x " * 9]
    for step in range(40):
        words[15 * step] = f"changed{step}"
        texts += [" ".join(words), generate_text(step + 1, 30)]
    return texts + texts[8:14]


def test_groups_match_brute_force(spark, scattered):
    texts = make_near_duplicate_chain()
    fingerprints = [reference_fingerprint(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    groups = reference_connected_components(ids, edges)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 4
        for doc_id, component_id in groups.items()
    )

    docs = documents(spark, texts)
    actual = [
        (doc_id, fingerprint & MASK_64_BITS, component_id)
        for doc_id, fingerprint, component_id in collect_sorted_rows(
            near_duplicate_groups(docs)
        )
    ]
    assert actual == [(doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in ids]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        row for row in collect_sorted_rows(docs) if row[0] in groups.values()
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(3)
    center = rng.getrandbits(63)
    cluster = {
        center ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 6)))
        for _ in range(500)
    }
    fingerprints = sorted(cluster | {rng.getrandbits(63) for _ in range(100)})
    edges = collect_sorted_rows(
        find_near_duplicate_edges(
            make_df(spark, [(value,) for value in fingerprints], "fingerprint BIGINT"),
            bucket_limit=32,
        )
    )
    expected = reference_connected_components(
        fingerprints,
        [(a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 4],
    )
    assert 100 < len(set(expected.values())) < len(fingerprints) - 100
    assert reference_connected_components(fingerprints, edges) == expected


def test_dense_cluster_yields_linear_number_of_edges(spark):
    hypercube_df = spark.range(4096).toDF("fingerprint")
    assert find_near_duplicate_edges(hypercube_df).count() <= 5 * 4096


def test_deduplication_shuffles_texts_once(spark, small_dir, capsys):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_near_duplicates(read_table(spark, small_dir, "documents")).explain()
    # One exchange for the texts and one for the keys of the retained documents.
    assert capsys.readouterr().out.count("Exchange") == 2
