"""Near-duplicate detection by MinHash with tensored bands (Broder, 1997; Andoni and Indyk, 2006; Christiani, 2019).

Each shingle set gets m left and m right half keys, each derived from a few minhashes. Every (left,
right) combination is the key of one LSH table, so m * m tables need the minhashes of only m. Sets that
collide in a table are candidates, and an edge is added only after an exact comparison of the full sets.

Three optimizations keep the work linear without losing any matches:

* Identical sets are deduplicated into a single node.
* Bucket members are first compared with one pivot. After that, only members that are still in
  different components are compared, since no other edge could change the result.
* Members of oversized buckets (overflow nodes), such as pages that are mostly the same boilerplate,
  are re-bucketed by prefix filtering: similar sets must share one of their rarest shingles
  (Xiao et al., 2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeworth.llm.batches import with_computed_columns, prefix_sums, runs, share
from feeworth.llm.corpus import document_key, lookup_join, stored
from feeworth.llm.shingles import (
    PARITY_WORDS,
    ShingleSets,
    matrix_to_list_array,
    count_shared_shingles,
)
from feeworth.operators.balance import salted_join, with_join_hint
from feeworth.operators.components import connected_components

MAX_BUCKET_SIZE = 64

_SKETCH_SCHEMA = "digest BINARY, size BIGINT, lefts ARRAY<BIGINT>, rights ARRAY<INT>"
_SHINGLE_SET_SCHEMA = "shingles ARRAY<BIGINT>, size BIGINT, parity ARRAY<BIGINT>"
_POSTINGS_SCHEMA = (
    "node BIGINT, size BIGINT, places ARRAY<STRUCT<bucket: BIGINT, reach: BIGINT>>"
)
_SIZE_FILTER = "reach >= least_size AND size <= most_reach"
_OVERFLOW_FRACTION = 0.05
_MAX_PIVOT_ATTEMPTS = 3
_MAX_MERGED_SHINGLES = 1_000_000
_PAIRS_PER_SALT = 256
_COUNTER_BITS = 22
_SHINGLES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of `shingle_words`-word shingles match if their Jaccard similarity is at least `min_percent` percent.

    Each half key combines `half_key_minhashes` minhashes. The number of half keys is chosen so that
    the false negative probability for a pair exactly at the threshold is at most `miss_chance`. It is
    much lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    half_key_minhashes: int = 4
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.half_key_minhashes) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "Shingles and half keys cannot be empty, and min_percent must be from 1 to 100."
            )

    @property
    def half_keys(self) -> int:
        """The number of half keys on each side (left and right)."""
        mismatch_prob = 1 - (self.min_percent / 100) ** self.half_key_minhashes
        return (
            math.ceil(math.log(self.miss_chance / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the row's connected component. Texts are never truncated, and
    those that are null or have no words match nothing. The threshold is inclusive. Duplicate rows each
    get a result. Rows with a null id are matched as usual; a component with only null ids has a null
    `component_id` and is kept. Extra columns are ignored, and empty input gives empty output.
    `bucket_limit` affects only how the work is partitioned.
    """
    sketches = stored(_compute_sketches(docs, similarity))
    canonical_doc = F.min(F.struct(F.col("doc.doc_id").isNull(), "doc"))["doc"].alias(
        "doc"
    )
    half_key_cols = [F.first(side).alias(side) for side in ("lefts", "rights")]
    deduplicated = (
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(canonical_doc, F.count("*").alias("count"), *half_key_cols)
    )
    nodes = stored(deduplicated.withColumn("node", F.monotonically_increasing_id()))

    components = _find_components(docs, nodes, similarity, bucket_limit)
    matched_nodes = stored(
        nodes.select("node", "digest", "doc").join(components, "node")
    )
    canonical_ids = stored(
        matched_nodes.groupBy("component").agg(F.min("doc.doc_id").alias("leader"))
    )
    near_duplicates = lookup_join(
        matched_nodes, canonical_ids, "component", spread_by="node"
    ).select("digest", "leader")
    exact_duplicates = nodes.where("count > 1").select(
        "digest", F.col("doc.doc_id").alias("leader")
    )
    groups = stored(
        near_duplicates.union(exact_duplicates)
        .groupBy("digest")
        .agg(F.min("leader").alias("leader"))
    )

    component_id = F.coalesce("leader", "doc.doc_id")
    return lookup_join(
        sketches.select("doc", "digest", "size"),
        groups,
        "digest",
        spread_by="doc",
        how="left",
    ).select(
        "doc.doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc.doc_id")).alias("kept"),
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> list:
        sets = ShingleSets.of(texts, similarity.shingle_words)
        left_keys, right_keys = np.hsplit(
            sets.band_keys(2 * similarity.half_keys, similarity.half_key_minhashes), 2
        )
        return [
            sets.digests(),
            sets.sizes,
            matrix_to_list_array(left_keys.astype(np.int64)),
            matrix_to_list_array(right_keys.astype(np.int32)),
        ]

    return with_computed_columns(
        docs.select(document_key(), "text"), sketch_texts, _SKETCH_SCHEMA
    ).drop("text")


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, bucket_limit: int
) -> DataFrame:
    """Return `(node, component)` for each node with at least one edge."""
    buckets, overflow_nodes = _build_lsh_buckets(nodes, bucket_limit)
    members = buckets.select(
        "bucket", F.col("nodes")[0].alias("pivot"), F.explode("nodes").alias("node")
    )
    candidates = nodes.join(
        members.select("node").union(overflow_nodes).distinct(), "node"
    ).select("doc", "node")
    sets = _compute_shingle_sets(docs, stored(candidates), similarity)

    # Pairs of overflow nodes can be skipped in the LSH buckets, since the rare-shingle buckets cover them.
    places = members.groupBy("node").agg(
        F.collect_list(F.expr("struct(bucket, 0L AS reach)")).alias("places")
    )
    lsh_postings = places.join(
        overflow_nodes.withColumn("leads", F.lit(False)), "node", "left"
    ).fillna({"leads": True})
    places = lsh_postings.withColumn("size", F.lit(0))
    pivot_pairs = members.select("pivot", "node")
    if not overflow_nodes.isEmpty():
        rare_postings = _build_rare_shingle_postings(
            sets, overflow_nodes, similarity, bucket_limit
        )
        places = places.unionByName(rare_postings)
        pivot_pairs = pivot_pairs.union(_select_overflow_pivots(rare_postings))

    components = connected_components(
        _verified(pivot_pairs.where("node != pivot"), sets, similarity)
    )
    extra_edges = _verified(
        _find_unconnected_pairs(places, components), sets, similarity
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.toDF("a", "b").union(extra_edges))
    )


def _build_lsh_buckets(
    nodes: DataFrame, bucket_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct buckets of 2 to `bucket_limit` nodes, and the overflow nodes that are in a larger one.

    Each node is shuffled once per left half key, along with its right half keys. These are exploded
    into (left, right) keys after the shuffle, and only for left keys shared with another node. A hot
    left key (over `bucket_limit` nodes) is partitioned by the full key instead. If a large enough
    fraction of its nodes also share the right key at the same index, they would fill nearly every
    table, so all nodes of that left key overflow and it is never exploded.
    """
    half_keys = nodes.select(
        "node", "rights", F.posexplode("lefts").alias("left_no", "left")
    )
    key_cols = ["left", "right"]

    def explode_keys(df: DataFrame) -> DataFrame:
        return df.select(
            "node", "left", F.explode(F.array_distinct("rights")).alias("right")
        )

    def collect_buckets(df: DataFrame) -> DataFrame:
        return df.groupBy(key_cols).agg(
            F.sort_array(F.collect_list("node")).alias("nodes")
        )

    hot_keys = with_join_hint(
        stored(half_keys.groupBy("left").count().where(F.col("count") > bucket_limit))
    )
    nodes_per_key = F.count("*").over(Window.partitionBy("left"))
    regular_rows = (
        half_keys.join(hot_keys, "left", "left_anti")
        .withColumn("sharers", nodes_per_key)
        .where("sharers > 1")
    )
    buckets = collect_buckets(explode_keys(regular_rows))
    overflow_nodes = nodes.select("node").limit(0)
    if not hot_keys.isEmpty():
        hot_rows = stored(half_keys.join(hot_keys, "left"))
        diagonal_counts = hot_rows.groupBy(
            "left", "count", F.get("rights", "left_no")
        ).agg(F.count("*").alias("agreeing"))
        overflow_keys = diagonal_counts.where(
            F.col("agreeing")
            > F.greatest(F.lit(bucket_limit), F.col("count") * _OVERFLOW_FRACTION)
        )
        overflow_keys = with_join_hint(stored(overflow_keys.select("left")))
        exploded = explode_keys(hot_rows.join(overflow_keys, "left", "left_anti"))
        oversized_buckets = with_join_hint(
            stored(
                exploded.groupBy(key_cols).count().where(F.col("count") > bucket_limit)
            )
        )
        overflow_dfs = hot_rows.join(overflow_keys, "left", "left_semi"), exploded.join(
            oversized_buckets, key_cols, "left_semi"
        )
        overflow_nodes = stored(
            reduce(
                DataFrame.union, [df.select("node") for df in overflow_dfs]
            ).distinct()
        )
        buckets = buckets.union(
            collect_buckets(exploded.join(oversized_buckets, key_cols, "left_anti"))
        )

    distinct_buckets = buckets.where(F.size("nodes") > 1).select("nodes").distinct()
    return (
        stored(distinct_buckets.withColumn("bucket", F.monotonically_increasing_id())),
        overflow_nodes,
    )


def _compute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute `shingles` for the candidate nodes only, in a second pass over their texts."""

    def shingle_texts(texts: pa.Array) -> list:
        sets = ShingleSets.of(texts, similarity.shingle_words)
        return [sets.to_arrow(), sets.sizes, matrix_to_list_array(sets.parities())]

    texts = (
        docs.select(document_key(), "text")
        .join(with_join_hint(candidates), "doc")
        .select("node", "text")
    )
    return stored(
        with_computed_columns(
            texts.dropDuplicates(["node"]), shingle_texts, _SHINGLE_SET_SCHEMA
        ).drop("text")
    )


def _build_rare_shingle_postings(
    sets: DataFrame,
    overflow_nodes: DataFrame,
    similarity: SimilarityConfig,
    bucket_limit: int,
) -> DataFrame:
    """Build prefix-filter postings (`places`) for the overflow nodes, with a bucket for each of their rarest shingles.

    Similar sets must share at least one of these buckets. `reach` is the size of the largest set that
    can still match if no rarer shingle is shared. The filter is exact under any global shingle order,
    so frequencies are approximated with a fixed number of counters.
    """
    overflow_sets = sets.join(
        with_join_hint(overflow_nodes), "node", "left_semi"
    ).select("node", "shingles")
    min_percent = similarity.min_percent
    mask = (1 << _COUNTER_BITS) - 1

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(mask + 1, np.int64)
        for batch in _split_batches(batches):
            np.add.at(counts, batch["shingles"].flatten().to_numpy() & mask, 1)
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = overflow_sets.mapInArrow(
        count_shingles, "counter BIGINT, uses BIGINT"
    )
    totals = partial_counts.groupBy("counter").agg(F.sum("uses").alias("n"))
    log_counts = (
        totals.where("n > 2")
        .selectExpr("int(counter) AS counter", "tinyint(3 * log2(n)) AS level")
        .toArrow()
    )
    frequency = np.zeros(mask + 1, np.int8)
    frequency[log_counts["counter"].to_numpy()] = log_counts["level"].to_numpy()
    frequency, merged_buckets = share(sets, frequency), share(
        sets, _merge_buckets(overflow_sets, bucket_limit)
    )

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            shingles = batch["shingles"].flatten().to_numpy()
            sizes = batch["shingles"].value_lengths().to_numpy()
            row_idx = np.repeat(np.arange(len(sizes)), sizes)
            sorted_shingles = shingles[
                np.argsort(
                    row_idx << 8 | frequency.value[shingles & mask], kind="stable"
                )
            ]
            size = sizes[row_idx].astype(np.int64)
            remaining = prefix_sums(sizes)[row_idx + 1] - np.arange(len(row_idx))
            max_match_size = remaining * (100 + min_percent) // min_percent - size
            prefix_idx = np.flatnonzero(100 * remaining >= min_percent * size)
            buckets = sorted_shingles[prefix_idx]
            merged_idx = merged_buckets.value.index.get_indexer(
                sorted_shingles[prefix_idx]
            )
            buckets[merged_idx >= 0] = merged_buckets.value.to_numpy()[
                merged_idx[merged_idx >= 0]
            ]
            is_first = (
                ~pd.DataFrame({"owner": row_idx[prefix_idx], "bucket": buckets})
                .duplicated()
                .to_numpy()
            )
            entries = pa.StructArray.from_arrays(
                [buckets[is_first], max_match_size[prefix_idx[is_first]]],
                ["bucket", "reach"],
            )
            postings = pa.ListArray.from_arrays(
                np.searchsorted(prefix_idx[is_first], prefix_sums(sizes)), entries
            )
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "size": sizes.astype(np.int64),
                    "places": postings,
                }
            )

    return stored(
        overflow_sets.mapInArrow(build_postings, _POSTINGS_SCHEMA)
    ).withColumn("leads", F.lit(True))


def _merge_buckets(sets: DataFrame, bucket_limit: int) -> pd.Series:
    """Map frequent shingles with the same min and max node, such as those of a copied text, to one bucket.

    Each copy then needs a few postings instead of hundreds. All other shingles keep their own bucket.
    """

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            node_ids = batch["node"].take(batch["shingles"].value_parent_indices())
            grouped = pa.table(
                {"shingle": batch["shingles"].flatten(), "node": node_ids}
            ).group_by("shingle", False)
            stats = grouped.aggregate(
                [("node", "count"), ("node", "min"), ("node", "max")]
            )
            yield from stats.filter(stats["node_count"].to_numpy() > 1).to_batches()

    partial_stats = sets.mapInArrow(
        count_repeated_shingles,
        "shingle BIGINT, node_count BIGINT, node_min BIGINT, node_max BIGINT",
    )
    bucket = F.xxhash64(F.min("node_min"), F.max("node_max")).alias("bucket")
    frequent_shingles = (
        partial_stats.groupBy("shingle")
        .agg(F.sum("node_count").alias("uses"), bucket)
        .where(F.col("uses") > bucket_limit)
    )
    top_shingles = (
        frequent_shingles.orderBy(F.desc("uses")).limit(_MAX_MERGED_SHINGLES).toArrow()
    )
    return pd.Series(
        top_shingles["bucket"].to_numpy(), top_shingles["shingle"].to_numpy()
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in runs(
                batch["shingles"].value_lengths().to_numpy(), _SHINGLES_PER_BATCH
            )
        )


def _select_overflow_pivots(postings: DataFrame) -> DataFrame:
    """Pair each node with the pivots of its last few buckets: the members with the lowest fraction of rarer shingles."""
    pivot = F.min(F.struct(F.try_divide("size", "reach"), "size", "node")).alias("best")
    members = postings.select("node", "size", F.inline("places"))
    pivots = stored(
        members.groupBy("bucket")
        .agg(pivot, F.count("*").alias("count"))
        .where("count > 1")
    )
    last_postings = postings.select(
        "node", F.inline(F.slice(F.reverse("places"), 1, _MAX_PIVOT_ATTEMPTS))
    )
    return lookup_join(last_postings, pivots, "bucket", spread_by="node").select(
        "best.node", "node"
    )


def _find_unconnected_pairs(places: DataFrame, components: DataFrame) -> DataFrame:
    """Pair each outsider (a member not in its bucket's largest component) with possible matches in other components."""
    labelled = stored(
        places.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    members = labelled.select("node", "component", "size", "leads", F.inline("places"))
    unresolved_members = lookup_join(
        members, _find_unresolved_buckets(members), "bucket", spread_by="node"
    )
    candidates = stored(
        unresolved_members.withColumn("is_outsider", F.expr("component != largest"))
        .where(f"is_outsider OR {_SIZE_FILTER}")
        .groupBy("contest", "node", "component", "size", "leads", "is_outsider")
        .agg(F.max("reach").alias("reach"))
    )
    outsiders = candidates.where("is_outsider").select(
        "contest", F.struct("*").alias("other")
    )
    pairs = salted_join(
        candidates, outsiders, "contest", "node", rows_per_salt=_PAIRS_PER_SALT
    )
    cross_component_pairs = pairs.where(
        "NOT is_outsider OR component < other.component"
    )
    eligible_pairs = cross_component_pairs.where(
        "(leads OR other.leads) AND size <= other.reach AND other.size <= reach"
    )
    return eligible_pairs.selectExpr(
        "least(node, other.node)", "greatest(node, other.node)"
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets where the size filter still allows two components to merge, with their outsiders' size bounds.

    The check uses per-component aggregates, so members of resolved buckets are not shuffled. Buckets
    with the same outsiders and the same largest component share a `contest` key, so each pair is
    generated only once across them.
    """
    agg_exprs = [
        "count(*) AS members",
        "min(size) AS size",
        "max(reach) AS reach",
        "bit_xor(xxhash64(node)) AS who",
    ]
    component_stats = stored(
        members.groupBy("bucket", "component").agg(
            F.bool_or("leads").alias("leads"), *map(F.expr, agg_exprs)
        )
    )

    def find_multi_component_buckets(df: DataFrame, bounds_filter: Column) -> DataFrame:
        largest = F.max(F.struct("members", "component", "who"))
        buckets = df.groupBy("bucket").agg(
            ((F.count("*") > 1) & F.bool_or("leads")).alias("is_divided"),
            F.min(F.when(bounds_filter, F.col("size"))).alias("least_size"),
            F.max(F.when(bounds_filter, F.col("reach"))).alias("most_reach"),
            largest["component"].alias("largest"),
            F.xxhash64(
                largest["component"], F.bit_xor("who").bitwiseXOR(largest["who"])
            ).alias("contest"),
        )
        return buckets.where("is_divided")

    bounds = stored(
        find_multi_component_buckets(component_stats, F.lit(True)).where(
            "most_reach >= least_size"
        )
    )
    eligible_components = lookup_join(
        component_stats, bounds, "bucket", spread_by="component"
    ).where(_SIZE_FILTER)
    return stored(
        find_multi_component_buckets(
            eligible_components, F.expr("component != largest")
        )
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs `(a, b)` whose exact Jaccard similarity meets the threshold.

    Set sizes and parity bitmaps prune most non-matches before the full sets are shuffled.
    """

    def join_endpoints(df: DataFrame, lookup: DataFrame, *columns: str) -> DataFrame:
        joined = df
        for join_key, other_key in ("ba", "ab"):
            side = lookup.select(
                F.col("node").alias(join_key),
                F.struct(*columns).alias(f"of_{join_key}"),
            )
            counts = df.groupBy(join_key).count()
            joined = salted_join(
                joined,
                side,
                join_key,
                other_key,
                rows_per_salt=_PAIRS_PER_SALT,
                key_counts=counts,
            )
        return joined

    @F.arrow_udf("BIGINT")
    def count_overlap(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        set_pairs = zip(left_sets, right_sets, strict=True)
        return pa.array(
            [
                count_shared_shingles(left.values.to_numpy(), right.values.to_numpy())
                for left, right in set_pairs
            ],
            pa.int64(),
        )

    sizes = F.col("of_a.size"), F.col("of_b.size")
    hamming_distance = reduce(
        add,
        [
            F.expr(f"bit_count(of_a.parity[{i}] ^ of_b.parity[{i}])")
            for i in range(PARITY_WORDS)
        ],
    )
    max_overlap = F.least(*sizes, (sizes[0] + sizes[1] - hamming_distance) / 2)
    pairs_with_parity = join_endpoints(
        stored(pairs.toDF("a", "b").distinct()), sets, "size", "parity"
    )
    candidates = stored(
        pairs_with_parity.where(similarity.is_met(max_overlap, *sizes)).select("a", "b")
    )
    if candidates.isEmpty():
        return candidates
    endpoints = with_join_hint(
        candidates.select(F.explode(F.array("a", "b")).alias("node"))
    )
    pairs_with_sets = join_endpoints(
        candidates, sets.join(endpoints, "node", "left_semi"), "size", "shingles"
    )
    return stored(
        pairs_with_sets.where(
            similarity.is_met(count_overlap("of_a.shingles", "of_b.shingles"), *sizes)
        ).select("a", "b")
    )
