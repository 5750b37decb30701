"""Test that shards respect the size limit, split only when necessary and survive a write/read round trip."""

from __future__ import annotations

from collections import Counter

import xxhash

from feeworth.llm.sharding import (
    assign_shards,
    build_directory,
    find_document,
    write_shards,
)
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.texts import documents

TEXTS = ["é" * (7 * doc_id % 90) for doc_id in range(300)]


def reference_shard_split(
    sizes: dict[int, int], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if sum(sizes.values()) <= max_bytes or len(sizes) == 1:
        return dict.fromkeys(sizes, "s" + prefix)
    buckets = {"0": {}, "1": {}}
    for doc_id, size in sizes.items():
        buckets[
            f"{xxhash.xxh64_intdigest(doc_id.to_bytes(8, 'little'), 42):064b}"[
                len(prefix)
            ]
        ][doc_id] = size
    return reference_shard_split(
        buckets["0"], max_bytes, prefix + "0"
    ) | reference_shard_split(buckets["1"], max_bytes, prefix + "1")


def test_shards_match_recursive_bucket_split_reference(spark):
    texts = [*TEXTS, "x" * 1900, "x" * 5000]
    docs = documents(spark, texts)
    expected = reference_shard_split(
        {doc_id: len(text.encode()) + 8 for doc_id, text in enumerate(texts)}, 2000
    )
    assert (
        dict(collect_sorted_rows(assign_shards(docs, 2000), "doc_id", "shard"))
        == expected
    )
    assert len(build_directory(docs, 2000)) > 1


def test_adding_documents_reassigns_only_rows_in_split_shards(spark):
    before = dict(
        collect_sorted_rows(
            assign_shards(documents(spark, TEXTS[:250]), 4000), "doc_id", "shard"
        )
    )
    after = dict(
        collect_sorted_rows(
            assign_shards(documents(spark, TEXTS), 4000), "doc_id", "shard"
        )
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] != shard for doc_id, shard in before.items())
        < len(before)
    )


def test_skewed_key_overflows_into_shards_within_size_limit(spark, scattered):
    rows = [(7, "x" * 92)] * 95 + [(None, f"{i:092}") for i in range(40)]
    assignments = collect_sorted_rows(
        assign_shards(make_df(spark, rows, "doc_id BIGINT, text STRING"), 1000),
        "doc_id",
        "shard",
    )
    assert len(assignments) == len(rows)
    assert max(Counter(shard for _, shard in assignments).values()) == 10
    assert len({shard for doc_id, shard in assignments if doc_id == 7}) == 10


def test_writes_one_file_per_shard_and_preserves_rows(spark, tmp_path):
    docs = documents(spark, TEXTS)
    written_df = write_shards(docs, str(tmp_path / "shards"), 8000)
    assert collect_sorted_rows(written_df, *docs.columns) == collect_sorted_rows(docs)
    partition_dirs = [path.parent.name for path in tmp_path.glob("shards/*/*.parquet")]
    assert sorted(partition_dirs) == [
        f"shard={shard}"
        for (shard,) in collect_sorted_rows(written_df.select("shard").distinct())
    ]


def test_find_document_reads_only_matching_shards(spark, tmp_path):
    rows = [*enumerate(TEXTS[:60]), (-1, "x" * 1900), *[(500, "x" * 92)] * 45]
    path = str(tmp_path / "shards")
    write_shards(make_df(spark, rows, "doc_id BIGINT, text STRING"), path, 2000)
    for doc_id, expected_file_count in ((7, 1), (59, 1), (-1, 1), (500, 3)):
        result_df = find_document(spark, path, doc_id)
        assert collect_sorted_rows(result_df, "doc_id", "text") == [
            row for row in rows if row[0] == doc_id
        ]
        assert len(result_df.inputFiles()) == expected_file_count


def test_find_document_returns_none_for_empty_corpus(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).isEmpty()
    assert find_document(spark, str(tmp_path / "shards"), 7) is None
