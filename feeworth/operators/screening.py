"""Semi-joins that filter wide rows by key while avoiding a shuffle of the non-matching rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeworth.operators.balance import MAX_BROADCAST_ROWS, salted_join

BLOOM_BITS_PER_KEY = 16
# Caps the filter at 32 MB. Above 16 million keys it yields more false positives, which the join then removes.
MAX_BLOOM_WORDS = 1 << 22
WIDE_ROWS_PER_SALT = 1_000

_BITS_SET_PER_KEY = 5


def semi_join_keys(
    df: DataFrame,
    keys: DataFrame,
    key: str,
    spread_by: str,
    rows_per_salt: int = WIDE_ROWS_PER_SALT,
) -> DataFrame:
    """Semi-join `df` with `keys`, which must be distinct and materialized.

    A small key set is broadcast if the session allows it. Otherwise a Bloom filter drops most
    non-matching rows before the shuffle, and hot keys are salted.
    """
    keys, key_count = keys.select(key), keys.count()
    if (
        key_count <= MAX_BROADCAST_ROWS
        and df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    ):
        return df.join(F.broadcast(keys), key, "left_semi")
    return salted_join(
        apply_bloom_filter(df, keys, key, key_count),
        keys,
        key,
        spread_by,
        "left_semi",
        rows_per_salt,
    )


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Keep all rows whose key is in `keys`, with a false positive rate under 1%, without shuffling `df`.

    This is a blocked Bloom filter: each key sets a few bits of a single 64-bit word (Putze, Sanders and
    Singler, 2007). The filter is a table of bounded size, built by an aggregation and probed by a broadcast join.
    """
    word_count = min(
        math.ceil(max(key_count, 1) * BLOOM_BITS_PER_KEY / 64), MAX_BLOOM_WORDS
    )
    word_index = F.expr(f"shiftrightunsigned(xxhash64({key}), 32) % {word_count}")
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {6 * i}) & 63))"
        for i in range(_BITS_SET_PER_KEY)
    )
    mask = F.expr(" | ".join(bit_exprs))
    bloom_filter = keys.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
