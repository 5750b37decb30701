"""Quality filters with adaptive thresholds per language and source, using only built-in Spark expressions.

Typical word lengths and symbol ratios differ between, say, German news and English forums. Each
signal's distribution is therefore sketched per language and source, and a document fails a rule only
if it is an outlier within its own group. As a result, very few documents are dropped from a clean group.

Each sketch is a histogram with geometrically growing buckets (Masson, Rim and Lee, "DDSketch", 2019).
Its quantiles are accurate to within 1%. Sketches are merged by summing counts, so they can be combined
across tasks, groups and batches in any order with the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeworth.llm.corpus import (
    WORD_PATTERN,
    document_key,
    lookup_join,
    select_documents,
    stored,
    sanitized_text,
)
from feeworth.operators.balance import with_pushdown_barrier


class Signal(NamedTuple):
    """A ratio of two metrics. `margin` is the minimum distance between a bulk quantile and its outlier fence."""

    amount: str
    out_of: str
    margin: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", margin=1.0, two_sided=True),
    "symbols": Signal("n_symbols", "word_chars", margin=0.02),
    "non_letters": Signal("n_non_letters", "word_chars", margin=0.1),
    "capitals": Signal("n_capitals", "word_chars", margin=0.1),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", margin=0.3),
    "repeated_words": Signal("n_repeat_words", "n_words", margin=0.2),
}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"

# These quantiles bound the bulk of a group's distribution. Each outlier fence lies beyond its quantile
# by FENCE_MULTIPLIER times the distance between that quantile and the median.
BULK_QUANTILES = (0.15, 0.85)
FENCE_MULTIPLIER = 4.0
MIN_GROUP_DOCS = 100

_LOG_GROWTH = math.log(1.02)
_RESOLUTION = 0.0001


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return each row's `doc` key, `group` (language and source), `base_failed` flag and the counts used by `SIGNALS`.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts words covered by any word trigram that occurs more than once in the text.
    """
    texts_df = docs.select(
        document_key(),
        F.struct("lang", "source").alias("group"),
        sanitized_text().alias("text"),
    )
    tokenized_df = with_pushdown_barrier(
        texts_df,
        words=F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size("lines"),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\s\p{M}]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    metrics_df = _with_repeat_words(tokenized_df).select(
        "doc",
        "group",
        *[expr.cast("bigint").alias(name) for name, expr in counts.items()],
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def sketch_signals(metrics_df: DataFrame) -> DataFrame:
    """Build `(group, signal, bucket, count)` sketches of documents that pass the base rules. Merge them by union."""
    buckets = [
        F.struct(
            F.lit(name).alias("signal"),
            F.round(F.log1p(_signal_ratio(signal) / _RESOLUTION) / _LOG_GROWTH).alias(
                "bucket"
            ),
        )
        for name, signal in SIGNALS.items()
    ]
    bucketed_df = metrics_df.filter(~F.col("base_failed")).select(
        "group", F.inline(F.array(*buckets))
    )
    return bucketed_df.groupBy("group", "signal", "bucket").count()


def adaptive_thresholds(
    sketches_df: DataFrame, min_docs: int = MIN_GROUP_DOCS
) -> DataFrame:
    """Compute `fences` for each `group`: a map from signal name to the `low` and `high` acceptable bounds.

    A group with fewer than `min_docs` documents falls back to the merged sketch for its language, or
    to the corpus-wide sketch if the language also has too few.
    """
    sketches_df = stored(sketches_df)
    scope = F.explode(
        F.expr(
            """transform(sequence(0, 2), width ->
            struct(width, if(width < 2, group.lang, NULL) AS lang, if(width < 1, group.source, NULL) AS source))"""
        )
    ).alias("scope")
    merged_df = (
        sketches_df.select("*", scope)
        .groupBy("scope", "signal", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    fences_df = stored(
        _compute_fences(merged_df).filter(
            (F.col("docs") >= min_docs) | (F.col("scope.width") == 2)
        )
    )
    candidates_df = lookup_join(
        sketches_df.select("group").distinct().select("group", scope),
        fences_df,
        "scope",
        "group",
    )
    return candidates_df.groupBy("group").agg(
        F.min_by("fences", "scope.width").alias("fences")
    )


def quality_verdicts(docs: DataFrame, min_docs: int = MIN_GROUP_DOCS) -> DataFrame:
    """Return the output of `measure_texts` with `failed_rules` (signals outside their fences) and a `kept` flag.

    A document that fails a base rule (fewer than 50 words, or more than half of them repeated) is
    rejected, has no `failed_rules` and is excluded from threshold estimation. This includes null and
    empty texts. Long texts are not truncated. A null language or source is grouped like any other value,
    and fences are inclusive. Duplicate rows are each counted and get a result, even with a null ID.
    Other columns are ignored, and empty input produces empty output.
    """
    metrics_df = stored(measure_texts(docs))
    thresholds_df = stored(adaptive_thresholds(sketch_signals(metrics_df), min_docs))
    violations = [
        F.when(
            ~F.col("base_failed")
            & ~_signal_ratio(signal).between(
                F.col("fences")[name].low, F.col("fences")[name].high
            ),
            name,
        )
        for name, signal in SIGNALS.items()
    ]
    return (
        lookup_join(metrics_df, thresholds_df, "group", spread_by="doc", how="left")
        .withColumn("failed_rules", F.array_compact(F.array(*violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("fences")
    )


def drop_low_quality(docs: DataFrame, min_docs: int = MIN_GROUP_DOCS) -> DataFrame:
    """Filter out the rows rejected by `quality_verdicts`, preserving all columns."""
    return select_documents(
        docs, quality_verdicts(docs, min_docs).filter(~F.col("kept")), "left_anti"
    )


def _signal_ratio(signal: Signal) -> Column:
    return F.try_divide(F.col(signal.amount), F.col(signal.out_of))


def _compute_fences(sketches_df: DataFrame) -> DataFrame:
    """Compute `docs` and `fences` per scope. Each window partition is one sketch, with fewer than 2,000 buckets."""
    sketch_window = Window.partitionBy("scope", "signal")
    ranked_df = sketches_df.withColumn(
        "rank",
        F.sum("count").over(sketch_window.orderBy("bucket"))
        / F.sum("count").over(sketch_window),
    )
    bucket_value = F.expm1(F.col("bucket") * _LOG_GROWTH) * _RESOLUTION
    low, median, high = (
        F.min(F.when(F.col("rank") >= quantile, bucket_value))
        for quantile in (BULK_QUANTILES[0], 0.5, BULK_QUANTILES[1])
    )

    margin = F.create_map(
        *[
            F.lit(item)
            for name, signal in SIGNALS.items()
            for item in (name, signal.margin)
        ]
    )[F.col("signal")]
    two_sided = F.col("signal").isin(
        [name for name, signal in SIGNALS.items() if signal.two_sided]
    )
    fence = F.struct(
        F.when(two_sided, low - F.greatest(FENCE_MULTIPLIER * (median - low), margin))
        .otherwise(0.0)
        .alias("low"),
        (high + F.greatest(FENCE_MULTIPLIER * (high - median), margin)).alias("high"),
    )
    return (
        ranked_df.groupBy("scope", "signal")
        .agg(F.sum("count").alias("docs"), fence.alias("fence"))
        .groupBy("scope", "docs")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", "fence"))).alias(
                "fences"
            )
        )
    )


def _with_repeat_words(split: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of words covered by repeated n-grams.

    N-grams are first sorted as packed integers, with the hash in the high bits and the position in the
    low bits. Only those that share a hash are then sorted and compared as strings.
    """
    words = F.col("words")
    position_mask = (1 << 32) - 1

    def get_ngram_words(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(REPEAT_WINDOW)]

    def encode_ngram(_: Column, position: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram_words(position)), 32) + position

    def decode_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram_words(position)).alias("words"),
            position.alias("at"),
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    hashed_df = with_pushdown_barrier(
        split, numbers=F.sort_array(F.transform(start_words, encode_ngram))
    )
    candidates = _filter_adjacent_duplicates(
        F.col("numbers"), lambda packed: F.shiftright(packed, 32)
    )
    decoded_df = with_pushdown_barrier(
        hashed_df, suspects=F.sort_array(F.transform(candidates, decode_ngram))
    )
    repeated_ngrams = _filter_adjacent_duplicates(
        F.col("suspects"), lambda ngram: ngram.words
    )
    covered_positions = F.flatten(
        F.transform(
            repeated_ngrams,
            lambda ngram: F.sequence(ngram.at, ngram.at + REPEAT_WINDOW - 1),
        )
    )
    return with_pushdown_barrier(
        decoded_df, n_repeat_words=F.size(F.array_distinct(covered_positions))
    )


def _filter_adjacent_duplicates(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    return F.filter(
        items,
        lambda x, i: (key(x) == key(F.get(items, i - 1)))
        | (key(x) == key(F.get(items, i + 1))),
    )
