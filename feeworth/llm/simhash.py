"""Near-duplicate detection by SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Two fingerprints that differ in at most k bits agree on at least one of any k + 1 disjoint bit blocks.
Distinct fingerprints are therefore bucketed by block value, and Hamming distances are verified per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeworth.llm.batches import with_computed_columns, runs
from feeworth.llm.corpus import (
    document_key,
    columns_except,
    temp_column_name,
    split_skewed_ids,
    stored,
)
from feeworth.operators.balance import salted_join, with_join_hint
from feeworth.operators.components import connected_components, union_roots

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BUCKET_LIMIT = 8192

_MEMBERS_PER_BATCH = 50_000


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace `fingerprint`, a 64-bit SimHash: the bitwise majority of the shingles' XXH64 hashes.

    Shingles are word n-grams of the ASCII-lowercased text, including duplicates. A text with fewer than
    `shingle_words` words is a single shingle. Tied bits are 0, and null or wordless texts get fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [
                _compute_simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return with_computed_columns(docs, compute_fingerprints, "fingerprint BIGINT")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its near-duplicate group.

    Groups are connected components of fingerprints within `max_distance` bits. Texts are never truncated.
    Null and empty texts share fingerprint 0, and therefore a group. Duplicate rows each get an output row.
    Rows with a null id are grouped like any other, and a group with only null ids has a null
    `component_id`. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    fingerprints = stored(
        with_fingerprints(docs, shingle_words).select(document_key(), "fingerprint")
    )
    representatives = stored(_group_representatives(fingerprints, max_distance))
    grouped = salted_join(
        fingerprints,
        representatives.select("fingerprint", "leader"),
        "fingerprint",
        "doc",
        key_counts=representatives,
    )
    return grouped.select(
        "doc.doc_id", "fingerprint", F.col("leader.doc.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group in `near_duplicate_groups`: the one with the smallest id, with all its columns.

    Null ids sort last. Ties on id are broken by a digest of the text, and then by the remaining columns.
    """
    fingerprints = with_fingerprints(docs, shingle_words).select(
        document_key(), "fingerprint"
    )
    retained_keys = stored(
        _group_representatives(fingerprints, max_distance)
        .filter("first = leader")
        .select("leader.doc")
    )
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct(*columns_except(docs, ["text"])))
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(row_number_col, F.row_number().over(dedup_window))
            .filter(F.col(row_number_col) == 1)
            .drop(row_number_col)
        )

    # Match the stored key's type exactly so the join needs no cast and the window can reuse its shuffle.
    typed_key = document_key().cast(retained_keys.schema["doc"].dataType)
    unskewed, skewed = (
        df.withColumn(key_col, typed_key) for df in split_skewed_ids(docs)
    )
    # Deduplicate skewed rows before the join so each task drops its local duplicates ahead of the shuffle.
    return deduplicate(
        unskewed.union(deduplicate(skewed)).join(retained_keys.toDF(key_col), key_col)
    ).drop(key_col)


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all `fingerprint` pairs within `max_distance`.

    Input fingerprints must be distinct. No pair is missed and no task gets a bucket larger than `bucket_limit`:
    near-duplicates in an oversized bucket still differ in at most `max_distance` of the bits that vary within it,
    so it is split recursively on blocks of those bits. Each bucket yields a spanning forest, not every matching pair.
    """
    if not 0 <= max_distance < bucket_limit.bit_length():
        raise ValueError("bucket_limit must be at least 2 ** max_distance.")
    masks = _block_masks(max_distance + 1).alias("masks")
    initial_masks = distinct_fingerprints.agg(masks).first()["masks"]
    pending = distinct_fingerprints.withColumns(
        {"bucket": F.lit(0), "masks": F.lit(initial_masks).cast("array<bigint>")}
    )
    bucket_key = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    finalized_dfs = []
    while True:
        members = pending.withColumn("mask", F.explode("masks")).select(
            bucket_key.alias("bucket"), "fingerprint"
        )
        bucket_stats = members.groupBy("bucket").agg(F.count("*").alias("size"), masks)
        oversized_buckets = stored(bucket_stats.filter(F.col("size") > bucket_limit))
        if oversized_buckets.isEmpty():
            break
        oversized_buckets = with_join_hint(oversized_buckets)
        finalized_dfs.append(members.join(oversized_buckets, "bucket", "left_anti"))
        pending = stored(members.join(oversized_buckets, "bucket"))

    buckets = (
        reduce(DataFrame.unionByName, finalized_dfs, members)
        .groupBy("bucket")
        .agg(F.collect_list("fingerprint"))
    )
    candidate_buckets = (
        buckets.toDF("bucket", "members")
        .filter(F.size("members") > 1)
        .select("members")
    )
    return candidate_buckets.mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, max_distance),
        "a BIGINT, b BIGINT",
    )


def _group_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint's row `count`, its `first` row, and its group's representative (`leader`)."""
    sort_key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc")
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("count")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    component_members = stored(
        distinct_fingerprints.select("fingerprint", "first").join(
            components, "fingerprint"
        )
    )
    representatives = component_members.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    assignments = salted_join(
        component_members, representatives, "component", spread_by="fingerprint"
    ).select("fingerprint", "leader")
    return distinct_fingerprints.join(assignments, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )


def _block_masks(num_blocks: int) -> Column:
    """Build an aggregate that assigns the bits varying within a group round-robin to `num_blocks` bit masks."""
    varying_bits = "filter(sequence(0, 63), position -> getbit(bit_or(fingerprint) ^ bit_and(fingerprint), position) = 1)"
    return F.expr(f"""
        transform(sequence(0, {num_blocks - 1}), block -> aggregate(
            filter({varying_bits}, (position, turn) -> turn % {num_blocks} = block),
            0L, (mask, position) -> mask | shiftleft(1L, position)))""")


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning-forest edges by comparing bucket members `offset` positions apart, vectorized across buckets."""
    columns = (batch["members"] for batch in batches)
    for buckets in (
        column[chunk]
        for column in columns
        for chunk in runs(_bucket_sizes(column), _MEMBERS_PER_BATCH)
    ):
        sizes = _bucket_sizes(buckets)
        members = buckets.flatten().to_numpy()
        nodes, node_ids = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        bits = members.view(np.uint64)
        left = np.arange(len(members))
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_ends[left]]
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            roots = union_roots(roots, node_ids[matches], node_ids[matches + offset])
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _bucket_sizes(buckets: pa.Array) -> np.ndarray:
    return buckets.value_lengths().to_numpy()


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )
