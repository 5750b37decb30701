"""Partition documents into size-bounded shards by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the documents whose hash starts with its prefix. A bucket splits on the next bit only when
it exceeds the byte limit, so all other shards keep their names and documents as the corpus grows.
A bucket's ID is a leading 1 bit followed by its prefix: the root is 1, and n splits into 2n and 2n + 1.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.llm.corpus import columns_except, stored, sanitized_text
from feeworth.operators.balance import with_join_hint
from feeworth.operators.ranking import with_position

SHARD_BYTES = 64 << 20
ID_BYTES = 8
HASH_BITS = 62
DIRECTORY_FOLDER = "_directory"
DIRECTORY = "prefix STRING, shard STRING"


@dataclass(frozen=True)
class DirectoryLevel:
    """A directory level mapping each occupied `slot` (the first `bits` bits of a hash) to its bucket's `entry`."""

    bits: int
    entries: DataFrame


def build_directory(
    docs: DataFrame, max_bytes: int = SHARD_BYTES
) -> list[DirectoryLevel]:
    """Build the hash directory by splitting buckets until each fits in `max_bytes` or holds a single hash value.

    The first level has two to four slots per shard. Slots that are still oversized are resolved in a
    deeper level, so a single skewed prefix does not repeatedly double the whole directory.
    """
    if max_bytes <= 0:
        raise ValueError("max_bytes must be positive.")
    unassigned_df = stored(docs.select(_hash(), _document_bytes()))
    largest_slot_bytes = unassigned_df.agg(F.sum("doc_bytes")).first()[0] or 1
    directory, depth = [], 0
    while True:
        bits = min(
            depth + max(math.ceil(math.log2(largest_slot_bytes / max_bytes)), 0) + 1,
            HASH_BITS,
        )
        slots_df = stored(_resolve_slots(unassigned_df, depth, bits, max_bytes))
        directory.append(
            DirectoryLevel(
                bits, slots_df.filter("entry IS NOT NULL").select("slot", "entry")
            )
        )
        oversized_df = slots_df.filter("entry IS NULL")
        largest_slot_bytes = oversized_df.agg(F.max("bytes")).first()[0]
        depth = bits
        if largest_slot_bytes is None:
            return directory
        unassigned_df = stored(
            unassigned_df.join(
                with_join_hint(oversized_df),
                _hash_slot(bits) == F.col("slot"),
                "left_semi",
            )
        )


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add or overwrite the `shard` ("s" followed by the prefix bits), `shard_depth` and `doc_bytes` columns.

    A document's size is the UTF-8 length of its text, if any, plus 8 bytes for the ID. The hash key is
    `doc_id`, or the text if the ID is null. Duplicate rows are preserved. They share a hash and cannot be
    split, so if they alone exceed the limit they go to overflow shards with names like "s0110-1". A shard
    can exceed the limit only if it holds a single oversized document. Empty input produces no shards.
    """
    return _assign_from_directory(docs, build_directory(docs, max_bytes), max_bytes)


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write the output of `assign_shards` to a new `path`, one Parquet file per shard, and read it back.

    The hash directory is saved alongside as CSV, mapping each occupied `prefix` (in binary) to its `shard`.
    """
    directory = build_directory(docs, max_bytes)
    assigned_df = _assign_from_directory(docs, directory, max_bytes)
    entries_df = reduce(DataFrame.union, [level.entries for level in directory])
    num_shards = (
        entries_df.select("entry.*")
        .distinct()
        .agg(F.sum(F.ceil(F.col("bytes") / max_bytes)))
        .first()[0]
    )
    sorted_df = assigned_df.repartition(num_shards or 1, "shard").sortWithinPartitions(
        "shard", "doc_id"
    )
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    directory_df = entries_df.select(
        _bit_prefix("slot").alias("prefix"), _shard_name("entry.bucket").alias("shard")
    )
    directory_df.write.csv(f"{path}/{DIRECTORY_FOLDER}", header=True)
    return docs.sparkSession.read.schema(assigned_df.schema).parquet(path)


def find_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame | None:
    """Look up the rows for a bigint `doc_id`, reading only its shard and that shard's overflow shards.

    Return None if no prefix in the hash directory matches the ID's hash.
    """
    directory_df = spark.read.csv(
        f"{path}/{DIRECTORY_FOLDER}/*.csv", DIRECTORY, header=True
    )
    lookup_df = directory_df.withColumns(
        {"doc_id": F.lit(doc_id).cast("bigint"), "text": F.lit("")}
    ).select("*", _hash())
    entry = lookup_df.filter(_bit_prefix("hash").startswith(F.col("prefix"))).first()
    if entry is None:
        return None
    shards_df = spark.read.option("basePath", path).parquet(
        f"{path}/shard={{{entry.shard},{entry.shard}-*}}"
    )
    return shards_df.filter(F.col("doc_id") == doc_id)


def _assign_from_directory(
    docs: DataFrame, directory: list[DirectoryLevel], max_bytes: int
) -> DataFrame:
    passthrough_columns = columns_except(docs, ["shard", "shard_depth", "doc_bytes"])
    rows_df = docs.select(
        F.struct(*passthrough_columns).alias("row"),
        _hash(),
        _document_bytes(),
        F.lit(None).alias("found"),
    )
    for level in directory:
        joined_df = rows_df.join(
            with_join_hint(level.entries),
            _hash_slot(level.bits) == F.col("slot"),
            "left",
        )
        rows_df = joined_df.withColumn("found", F.coalesce("found", "entry")).drop(
            "slot", "entry"
        )

    def needs_overflow(entry_col: str) -> Column:
        return (F.col(entry_col).bytes > max_bytes) & (
            F.col(entry_col).bytes > F.col(entry_col).largest
        )

    paged_df = rows_df.withColumn("page", F.lit(0))
    if any(
        not level.entries.filter(needs_overflow("entry")).isEmpty()
        for level in directory
    ):
        sort_keys = [F.xxhash64("row.text"), "serial"]
        overflow_df = rows_df.filter(needs_overflow("found")).withColumn(
            "serial", F.monotonically_increasing_id()
        )
        page = F.expr(f"(position - 1) DIV greatest({max_bytes} DIV found.largest, 1)")
        paged_overflow_df = with_position(
            stored(overflow_df), sort_keys, by=["hash"]
        ).withColumn("page", page)
        paged_df = paged_df.filter(~needs_overflow("found")).unionByName(
            paged_overflow_df.select(*paged_df.columns)
        )

    shard_name = F.concat_ws(
        "-", _shard_name("found.bucket"), F.nullif(F.col("page"), F.lit(0))
    ).alias("shard")
    return paged_df.select(
        "row.*",
        shard_name,
        F.length(_bit_prefix("found.bucket")).alias("shard_depth"),
        "doc_bytes",
    )


def _bit_prefix(column_name: str) -> Column:
    return F.substring(F.bin(column_name), 2, HASH_BITS)


def _shard_name(bucket_col: str) -> Column:
    return F.concat(F.lit("s"), _bit_prefix(bucket_col))


def _hash() -> Column:
    raw_hash = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(
        F.xxhash64("doc_id")
    )
    return (
        F.shiftrightunsigned(raw_hash, 64 - HASH_BITS)
        .bitwiseOR(1 << HASH_BITS)
        .alias("hash")
    )


def _document_bytes() -> Column:
    return (F.octet_length(sanitized_text()).cast("bigint") + ID_BYTES).alias(
        "doc_bytes"
    )


def _hash_slot(bits: int) -> Column:
    return F.shiftright("hash", HASH_BITS - bits)


def _resolve_slots(
    unassigned_df: DataFrame, depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Return each slot's `bytes` and `entry`: the shallowest bucket at `depth` or deeper needing no split, or null."""
    slots_df = unassigned_df.groupBy(_hash_slot(bits).alias("slot")).agg(
        F.sum("doc_bytes").alias("bytes"),
        F.max("doc_bytes").alias("largest"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    ancestor_buckets = F.expr(
        f"transform(sequence(0, {bits - depth}), dropped -> shiftright(slot, dropped))"
    )
    slot_buckets_df = slots_df.withColumn("bucket", F.explode(ancestor_buckets))
    buckets_df = slot_buckets_df.groupBy("bucket").agg(
        F.struct(
            "bucket", F.sum("bytes").alias("bytes"), F.max("largest").alias("largest")
        ).alias("entry"),
        (F.min("low") == F.max("high")).alias("indivisible"),
    )
    eligible_df = buckets_df.filter(
        F.col("indivisible") | (F.col("entry.bytes") <= max_bytes)
    )
    return (
        slot_buckets_df.join(eligible_df, "bucket", "left")
        .groupBy("slot", "bytes")
        .agg(F.min("entry").alias("entry"))
    )
