"""Exact nearest-neighbor search by edit distance, without comparing all pairs.

If two strings are at most k edits apart and one is split into k + 1 segments, some segment occurs
unchanged in the other at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011), so
strings are bucketed by segment. A common segment such as "flexi cap fund" produces an oversized
bucket. It is then removed from all members, along with their common prefix and suffix. The remainders
of two matching strings are still at most k edits apart, and are bucketed again. Targets in a bucket
that stays oversized differ in at most k positions, so a probe is compared only with the lowest-id
target of each wildcard signature that could be nearest to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeworth.operators.balance import salted_join
from feeworth.session import materialize, materialize_as_table

MAX_BUCKET_PAIRS = 1_024


def find_nearest_targets(
    probes: DataFrame,
    targets: DataFrame,
    max_edits: int,
    max_pairs: int = MAX_BUCKET_PAIRS,
) -> DataFrame:
    """Return each probe's nearest target in the same block within `max_edits`, if any; ties go to the lower id.

    Both inputs are `(id, block, text)`, with one id per block and text. Returns `probe_id`,
    `probe_text`, `edit_distance`, `target_id` and `target_text`. A bucket with more than
    `max_pairs` pairs is split further; this setting affects performance, never the result.
    """
    candidates = materialize_as_table(
        generate_candidate_pairs(probes, targets, max_edits, max_pairs)
    )
    target_texts = targets.selectExpr("id AS target_id", "text AS target_text", "block")
    return (
        salted_join(candidates, target_texts, "target_id", spread_by="probe_id")
        .join(
            probes.selectExpr("id AS probe_id", "text AS probe_text", "block"),
            ["probe_id", "block"],
        )
        .withColumn(
            "edit_distance", F.levenshtein("probe_text", "target_text", max_edits)
        )
        .filter(F.col("edit_distance") >= 0)
        .groupBy("probe_id", "probe_text")
        .agg(
            F.min(F.struct("edit_distance", "target_id", "target_text")).alias(
                "nearest"
            )
        )
        .select("probe_id", "probe_text", "nearest.*")
    )


def generate_candidate_pairs(
    probes: DataFrame, targets: DataFrame, max_edits: int, max_pairs: int
) -> DataFrame:
    """Return `(probe_id, target_id)` pairs that include each probe's nearest target and scale linearly with the input."""
    # Replicate each probe once per length that a matching target could have.
    length_gaps = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))
    members = _to_bucket_members(probes, True, length_gaps).unionByName(
        _to_bucket_members(targets, False, F.lit(0))
    )

    candidates, unsplittable_members = [], []
    while True:
        members = materialize(_split_buckets_by_segment(members, max_edits))
        buckets = materialize(_mixed_buckets(members, max_pairs))
        # With at most `max_edits` characters left, further splitting cannot prune any pairs.
        unsplittable, splittable = (
            buckets.filter(f"is_crowded AND size {op} {max_edits}")
            for op in ("<=", ">")
        )
        candidates.append(
            _pairs_within_buckets(
                members.join(buckets.filter("NOT is_crowded"), "bucket", "left_semi")
            )
        )
        if not unsplittable.isEmpty():
            unsplittable_members.append(
                members.join(unsplittable, "bucket", "left_semi")
            )
        if splittable.isEmpty():
            break
        members = _trim_common_affixes(
            materialize(members.join(splittable, "bucket", "left_semi").distinct())
        )

    if unsplittable_members:
        candidates.append(
            _wildcard_bucket_candidates(
                reduce(DataFrame.unionByName, unsplittable_members),
                probes,
                targets,
                max_edits,
            )
        )
    return reduce(DataFrame.unionByName, candidates).distinct()


def _wildcard_bucket_candidates(
    members: DataFrame, probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Return candidate pairs from buckets whose targets differ only at a few wildcard positions (`holes`).

    In an optimal alignment each wildcard either costs an edit or matches a probe character at most
    `max_edits` positions away. Targets that agree at the matched positions are no farther from the
    probe, so only the lowest id is needed.
    """
    members = materialize_as_table(
        members.select("bucket", "id", "is_probe").distinct()
    )
    target_members = members.filter("NOT is_probe").join(targets, "id")
    probe_members = members.filter("is_probe").join(probes, "id")
    chars_by_position = target_members.select(
        "bucket", F.posexplode(F.split("text", "")).alias("at", "letter")
    ).groupBy("bucket", "at")
    position_flags = chars_by_position.agg(
        (F.min("letter") < F.max("letter")).alias("varies")
    )
    wildcards = position_flags.groupBy("bucket").agg(
        F.sort_array(F.collect_list(F.expr("IF(varies, at, NULL)"))).alias("holes")
    )
    wildcards = materialize_as_table(wildcards)

    def generate_signatures(texts: DataFrame, max_shift: int) -> DataFrame:
        def extend_signatures(acc: Column, position: Column) -> Column:
            nearby_chars = [
                F.substring("text", position + 1 + shift, 1)
                for shift in range(-max_shift, max_shift + 1)
            ]
            options = F.array_distinct(F.array(F.lit(""), *nearby_chars))
            return F.flatten(
                F.transform(
                    acc,
                    lambda signature: F.transform(
                        options, lambda x: F.xxhash64(signature, x)
                    ),
                )
            )

        with_wildcards = salted_join(texts, wildcards, "bucket", spread_by="id")
        return with_wildcards.select(
            "id",
            F.explode(F.aggregate("holes", F.array("bucket"), extend_signatures)).alias(
                "kind"
            ),
        )

    target_signatures = (
        generate_signatures(target_members, 0)
        .groupBy("kind")
        .agg(F.min("id").alias("target_id"))
    )
    probe_signatures = materialize_as_table(
        generate_signatures(probe_members, max_edits).withColumnRenamed(
            "id", "probe_id"
        )
    )
    return salted_join(
        probe_signatures, target_signatures, "kind", spread_by="probe_id"
    ).drop("kind")


def _to_bucket_members(
    texts: DataFrame, is_probe: bool, length_gap: Column
) -> DataFrame:
    """Assign texts to initial buckets by block and target length.

    `rest` is the unmatched remainder of a text; `size` is the length of `rest` for the bucket's targets.
    """
    size = F.length("text") - F.col("length_gap")
    return (
        texts.withColumn("length_gap", length_gap)
        .filter(size >= 0)
        .select(
            "id",
            F.lit(is_probe).alias("is_probe"),
            F.xxhash64("block", size).alias("bucket"),
            size.alias("size"),
            F.col("text").alias("rest"),
        )
    )


def _split_buckets_by_segment(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign each member to one bucket per segment and, for a probe, per possible offset of that segment."""
    segment_no = F.col("piece_no")
    shift = F.col("shift")
    size = F.col("size")
    remainder = F.col("rest")
    start, end = (
        (size * boundary / (max_edits + 1)).cast("int") + shift
        for boundary in (segment_no, segment_no + 1)
    )

    # Some unchanged segment has at most `segment_no` edits before it and `max_edits - segment_no` after it.
    is_valid_shift = (F.abs(shift) <= segment_no) & (
        F.abs(F.length(remainder) - size - shift) <= max_edits - segment_no
    )
    max_shift = F.when(F.col("is_probe"), max_edits).otherwise(0)
    return (
        members.withColumn(
            "piece_no", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
        )
        .withColumn("shift", F.explode(F.sequence(-max_shift, max_shift)))
        .filter(is_valid_shift & (start >= 0) & (end <= F.length(remainder)))
        .select(
            "id",
            "is_probe",
            F.xxhash64(
                "bucket", segment_no, F.substring(remainder, start + 1, end - start)
            ).alias("bucket"),
            (size - (end - start)).alias("size"),
            F.overlay(remainder, F.lit(""), start + 1, end - start).alias("rest"),
        )
    )


def _mixed_buckets(members: DataFrame, max_pairs: int) -> DataFrame:
    """Return the buckets that contain both probes and targets, flagging those with more than `max_pairs` pairs."""
    pair_count = F.count_if("is_probe").cast("double") * F.count_if(~F.col("is_probe"))
    buckets = members.groupBy("bucket").agg(
        pair_count.alias("pairs"), F.max("size").alias("size")
    )
    return buckets.filter(F.col("pairs") > 0).select(
        "bucket", "size", (F.col("pairs") > max_pairs).alias("is_crowded")
    )


def _trim_common_affixes(members: DataFrame) -> DataFrame:
    """Remove the prefix and suffix common to all members of a bucket, which preserves their edit distances."""

    def common_prefix_length(text: Column) -> Column:
        first = F.split(F.min(text), "")
        last = F.split(F.max(text), "")
        first_mismatch = F.array_position(
            F.zip_with(first, last, lambda a, b: a.eqNullSafe(b)), False
        )
        return F.least(
            F.nullifzero(first_mismatch).cast("int") - 1, F.min(F.length(text))
        )

    remainder = F.col("rest")
    prefix_len = F.col("head")
    suffix_len = F.col("tail")
    affix_lengths = members.groupBy("bucket").agg(
        common_prefix_length(remainder).alias("head"),
        F.least(
            common_prefix_length(F.reverse(remainder)),
            F.min(F.length(remainder)) - common_prefix_length(remainder),
        ).alias("tail"),
    )
    trimmed_cols = {
        "size": F.col("size") - prefix_len - suffix_len,
        "rest": F.substring(
            remainder, prefix_len + 1, F.length(remainder) - prefix_len - suffix_len
        ),
    }
    return members.join(materialize_as_table(affix_lengths), "bucket").withColumns(
        trimmed_cols
    )


def _pairs_within_buckets(members: DataFrame) -> DataFrame:
    probes = members.filter("is_probe").select("bucket", F.col("id").alias("probe_id"))
    targets = members.filter(~F.col("is_probe")).select(
        "bucket", F.col("id").alias("target_id")
    )
    return probes.join(targets, "bucket").drop("bucket")
