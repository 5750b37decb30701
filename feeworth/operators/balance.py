"""Skew and partitioning helpers: salted joins, size-checked broadcasts, partition sizing, and pushdown barriers."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeworth.session import materialize, materialize_with_metrics

ROWS_PER_SALT = 100_000
HOT_KEY_SHARE = 0.0001
MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_TASK = 500_000
# Approximate number of narrow rows in a 128 MB Parquet file split.
ROWS_PER_SPLIT = 10_000_000


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left equi-join, salting each hot key of `facts` in proportion to its row count.

    The salt is a hash of `spread_by`, which should be nearly unique, and only the lookup rows of hot
    keys are replicated. A key is hot if it has more than `rows_per_salt` fact rows and more than
    HOT_KEY_SHARE of the total, so fewer than 1 / HOT_KEY_SHARE keys are ever broadcast. Pass
    `key_counts`, the `count` of fact rows per key, if it is already computed. Spark's own skew join
    handling does not help here, because it skips joins that read directly from an aggregation.
    """
    counts = facts.groupBy(key).count() if key_counts is None else key_counts
    total = counts.agg(F.sum("count")).scalar()
    hot_counts = counts.filter(
        F.col("count") > F.greatest(F.lit(rows_per_salt), total * HOT_KEY_SHARE)
    )
    hot_keys = F.broadcast(
        hot_counts.select(key, F.ceil(F.col("count") / rows_per_salt).alias("salts"))
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted_facts = facts.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    salted_lookup = lookup.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )

    # A sort-merge join streams the facts. If Spark broadcast them instead, it would buffer one copy of a
    # lookup row per match, which exhausts task memory for wide rows.
    return (
        salted_facts.drop("salts")
        .join(salted_lookup.drop("salts").hint("merge"), [key, "salt"], how)
        .drop("salt")
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize and count a narrow DataFrame, then hint a broadcast join if it is small, else a sort-merge join."""
    materialized, metrics = materialize_with_metrics(rows, count=F.count("*"))
    return materialized.hint("broadcast" if metrics["count"] <= max_rows else "merge")


def with_join_hint(
    materialized: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Like `broadcast_if_small`, for already materialized data. Without a hint, Spark decides by compressed size."""
    return (
        F.broadcast(materialized)
        if materialized.count() <= max_rows
        else materialized.hint("merge")
    )


def broadcast_or_salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join on a low-cardinality key, broadcasting `lookup` if its row count is small and salting otherwise."""
    lookup, metrics = materialize_with_metrics(lookup, count=F.count("*"))
    if metrics["count"] <= MAX_BROADCAST_ROWS:
        return facts.join(F.broadcast(lookup), key)
    return salted_join(
        materialize(facts), lookup, key, spread_by, rows_per_salt=ROWS_PER_SALT
    )


def repartition_to_cores(documents: DataFrame) -> DataFrame:
    """Repartition rows that are expensive to parse across all cores, if their scan has too few splits."""
    cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents.repartition(cores)
        if 2 * documents.rdd.getNumPartitions() <= cores
        else documents
    )


def cpu_bound_partition_count(rows: DataFrame) -> int:
    """Return the partition count for a CPU-bound stage, which Spark would otherwise size by bytes alone."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def fits_one_task(row_count: int) -> bool:
    """Return whether `row_count` narrow rows fit in a single task and so need no partition tuning."""
    return row_count <= ROWS_PER_TASK


def fits_one_wave(rows: DataFrame, row_count: int) -> bool:
    """Return whether one task per core is enough for `row_count` narrow rows."""
    return (
        row_count <= ROWS_PER_TASK * rows.sparkSession.sparkContext.defaultParallelism
    )


def partition_count_for_rows(rows: DataFrame, row_count: int) -> int:
    """Return the smallest multiple of the core count that averages at most ROWS_PER_TASK rows per partition."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / (cores * ROWS_PER_TASK)), 1)


def max_bypass_merge_partitions(rows: DataFrame) -> int:
    """Return the partition limit of the bypass-merge shuffle writer. Above it, each task buffers its shuffle output."""
    return int(
        rows.sparkSession.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )


def deal(
    rows: DataFrame, row_count: int, *keys: str, from_scan: bool = False
) -> DataFrame:
    """Repartition by `keys` ahead of a sort or aggregation, scaling the partition count with `row_count`.

    By default Spark sizes partitions by compressed bytes and never exceeds the session's shuffle
    partitions, so task size grows with the input.

    With `from_scan`, each map task shuffles a whole file split. The count is then capped at
    `max_bypass_merge_partitions`, as long as each partition is no larger than the split a task would otherwise buffer.
    """
    if fits_one_task(row_count):
        return rows.repartition(*keys)
    num_partitions = partition_count_for_rows(rows, row_count)
    if from_scan and row_count <= ROWS_PER_SPLIT * (
        bypass_threshold := max_bypass_merge_partitions(rows)
    ):
        num_partitions = min(num_partitions, bypass_threshold)
    return rows.repartition(num_partitions, *keys)


def aggregate_by_keys(
    rows: DataFrame,
    row_count: int,
    keys: Sequence[str],
    agg_fns: Mapping[str, Callable[[str], Column]],
    within: Sequence[str] = (),
) -> DataFrame:
    """Group `row_count` rows by `keys` and `within` in tasks of bounded size, partitioning the result by `keys`.

    `agg_fns` maps each column to an aggregate function, such as sum or min, that can be reapplied to its
    own partial results. Large inputs are pre-aggregated per input partition, so a hot key cannot overload a task.
    """
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    if not fits_one_task(row_count):
        repartitioned = deal(
            rows.withColumn("origin", F.spark_partition_id()),
            row_count,
            *keys,
            "origin",
        )
        rows = repartitioned.groupBy(*keys, *within, "origin").agg(*agg_exprs)
    return deal(rows, row_count, *keys).groupBy(*keys, *within).agg(*agg_exprs)


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them.

    Catalyst inlines a projection's expressions into every filter it pushes below that projection, but
    does not push down predicates that depend on a generator's output.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )
