"""Exact substring deduplication using seed-and-extend matching.

For every window of `min_words` words, winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the
n-gram of `seed_words` words with the lowest hash. This anchor depends only on the window's words, so
identical windows have identical anchors. About one word in seven starts an anchor.

1. Shuffle only the anchor hashes to find those that occur more than once.
2. Turn each occurrence of a repeated anchor into a seed, which holds the words of the windows that selected it.
3. Join each seed to only the earliest seed of its anchor, avoiding an all-pairs join, and extend
   the match word by word in both directions.
4. Resolve windows outside that match by grouping, since they can only equal other such windows.

The result is identical to comparing all windows.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeworth.llm.batches import (
    TokenBatch,
    with_computed_columns,
    arrow_schema,
    flat_map_chunks,
    build_record_batch,
    hash_strings,
    hash_windows,
)
from feeworth.llm.corpus import document_key, temp_column_name, split_skewed_ids, stored
from feeworth.operators.balance import salted_join

MIN_WORDS = 20
SEED_WORDS = 8

_DOC_SCHEMA = "doc STRUCT<doc_id: BIGINT, digest: BIGINT>"
# `context` holds the `length` words found at each offset in `starts`. `lead` is the anchor's word offset in `context`.
_SEEDS_SCHEMA = f"{_DOC_SCHEMA}, anchor BIGINT, lead INT, length INT, context BINARY, starts ARRAY<INT>"
# A word range: a confirmed duplicate if `window` is null, otherwise a single unresolved window with that digest.
_MATCHES_SCHEMA = f"{_DOC_SCHEMA}, start INT, end INT, window BINARY"

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's text index, hash, word offset, and the word range `start:end` of its windows."""

    text_no: np.ndarray
    hash: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Remove from `text` every sequence of `min_words` words that also starts earlier in the input.

    Earlier means in a document with a smaller `doc_id`, or earlier in the same text. The remaining text keeps
    its formatting. Adds or replaces `n_words`, `n_removed` and `repeats`, the maximal removed word ranges
    with exclusive ends. Texts are never truncated, and null texts become empty.
    Duplicate rows count as one document and all get the same result. Different texts with the same id
    are ordered by digest. Rows with a null id cannot be ordered, so they are excluded from
    matching. Empty input returns an empty DataFrame.
    """
    key_col = temp_column_name()
    bounds_col = temp_column_name()
    matches = find_repeated_spans(docs, min_words, seed_words)
    bounds_by_doc = stored(
        matches.groupBy("doc").agg(
            F.flatten(F.collect_list(F.array("start", "end"))).alias(bounds_col)
        )
    )
    joined = docs.withColumn(key_col, document_key()).join(
        bounds_by_doc.toDF(key_col, bounds_col), key_col, "left"
    )
    schema = "text STRING, n_words BIGINT, n_removed BIGINT, repeats ARRAY<STRUCT<start: INT, end: INT>>"
    return with_computed_columns(
        joined, _remove_spans_batch, schema, F.coalesce(bounds_col, F.array())
    ).drop(key_col, bounds_col)


def find_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Return word ranges `(doc, start, end)` of at least `min_words` that repeat earlier text. Ranges may overlap."""
    if not 0 < seed_words <= min_words:
        raise ValueError("seed_words must be between 1 and min_words.")
    keyed_docs = _with_owner_key(
        docs.select(F.col("doc_id").cast("bigint"), "text").filter(
            F.col("doc_id").isNotNull()
        )
    )
    docs_with_anchors = keyed_docs.join(
        _shared_anchors(keyed_docs, min_words, seed_words), "owner"
    )
    extract_seeds = partial(_extract_seeds, min_words=min_words, seed_words=seed_words)
    seeds = stored(
        flat_map_chunks(
            docs_with_anchors, extract_seeds, _SEEDS_SCHEMA, document_key(), "shared"
        )
    )

    intra_doc_repeats = seeds.select(
        "doc",
        "length",
        F.explode(F.slice("starts", 2, F.size("starts"))).alias("start"),
    )
    matches = stored(_match_earliest(seeds, min_words))
    return (
        intra_doc_repeats.selectExpr("doc", "start", "start + length AS end")
        .unionByName(matches.filter("window IS NULL").drop("window"))
        .unionByName(_find_duplicate_windows(matches.filter("window IS NOT NULL")))
    )


def winnow(texts: pa.Array, min_words: int, seed_words: int) -> Anchors:
    """Select the anchors for a chunk of texts. Hash ties within a window go to the leftmost position."""
    words = TokenBatch.words(texts)
    window_starts = words.window_starts(min_words)
    if not len(window_starts):
        return Anchors(*[window_starts] * len(Anchors._fields))
    hashes = hash_windows(hash_strings(words.vocabulary)[words.codes], seed_words).view(
        np.int64
    )
    min_hash_offsets = np.lib.stride_tricks.sliding_window_view(
        hashes, min_words - seed_words + 1
    ).argmin(axis=1)
    window_anchors = window_starts + min_hash_offsets[window_starts]
    first_window = np.flatnonzero(np.diff(window_anchors, prepend=-1))
    last_window = np.append(first_window[1:], len(window_anchors)) - 1
    positions = window_anchors[first_window]
    text_indices = words.text_of(positions)
    text_offsets = words.offsets[text_indices]
    return Anchors(
        text_indices,
        hashes[positions],
        positions - text_offsets,
        window_starts[first_window] - text_offsets,
        window_starts[last_window] + min_words - text_offsets,
    )


def _with_owner_key(docs: DataFrame) -> DataFrame:
    """Add `owner`, the grouping key for a text's anchors. It defaults to `doc_id`, which compresses well.

    Rows with a skewed id are deduplicated and keyed by a hash of id and text instead. Key collisions
    are harmless, since each text only looks up its own anchors in the collected set.
    """
    unskewed, skewed = split_skewed_ids(docs)
    hash_keyed = skewed.distinct().withColumn("owner", F.xxhash64("doc_id", "text"))
    return unskewed.withColumn("owner", F.col("doc_id")).union(hash_keyed)


def _shared_anchors(
    keyed_docs: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    """Collect each `owner`'s anchor hashes that occur more than once in the corpus into `shared`."""

    def count_anchors(texts: pa.Array, owner_keys: pa.Array) -> list:
        anchors = winnow(texts, min_words, seed_words)
        occurrences = pa.table(
            {"owner": owner_keys.take(anchors.text_no), "anchor": anchors.hash}
        )
        counts = occurrences.group_by(["owner", "anchor"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        return [column.combine_chunks() for column in counts.columns]

    anchors = stored(
        flat_map_chunks(
            keyed_docs, count_anchors, "owner BIGINT, anchor BIGINT, count INT", "owner"
        )
    )
    repeated_anchors = stored(
        anchors.groupBy("anchor").agg(F.sum("count").alias("count")).filter("count > 1")
    )
    shared = salted_join(
        anchors.drop("count"),
        repeated_anchors.select("anchor"),
        "anchor",
        "owner",
        key_counts=repeated_anchors,
    )
    return stored(shared.groupBy("owner").agg(F.collect_set("anchor").alias("shared")))


def _extract_seeds(
    texts: pa.Array, keys: pa.Array, shared: pa.Array, min_words: int, seed_words: int
) -> list:
    anchors = winnow(texts, min_words, seed_words)
    is_shared = np.isin(anchors.hash, shared.flatten().to_numpy())
    words = [text.split() for text in texts.cast(pa.binary()).to_pylist()]
    starts_by_seed = defaultdict(list)
    for text_idx, anchor, position, start, end in zip(
        *(column[is_shared].tolist() for column in anchors), strict=True
    ):
        starts_by_seed[
            text_idx,
            anchor,
            position - start,
            end - start,
            b" ".join(words[text_idx][start:end]),
        ].append(start)
    text_indices, *columns = (
        zip(*starts_by_seed, strict=True) if starts_by_seed else [()] * 5
    )
    return [
        keys.take(pa.array(text_indices, pa.int64())),
        *columns,
        list(starts_by_seed.values()),
    ]


def _match_earliest(seeds: DataFrame, min_words: int) -> DataFrame:
    """Join each seed to the earliest seed of its anchor and return the extended matches as `_MATCHES_SCHEMA` rows."""
    first_occurrences = seeds.withColumn("start", F.col("starts")[0]).drop("starts")
    position = F.struct("doc", (F.col("start") + F.col("lead")).alias("at"))
    pairs = _with_min_per_duplicate_key(
        first_occurrences,
        "anchor",
        F.struct(position.alias("place"), "lead", "context"),
    )
    # Most seeds lie well inside a duplicated passage, so their contexts are identical and need not be sent to Python.
    is_exact_match = (F.col("context") == F.col("first.context")) & (
        F.col("lead") == F.col("first.lead")
    )
    context_pair = F.struct(
        "context",
        "lead",
        F.col("first.context").alias("earlier"),
        F.col("first.lead").alias("its_lead"),
    )
    later_seeds = pairs.filter(position > F.col("first.place")).select(
        "doc",
        "start",
        (F.col("start") + F.col("length")).alias("end"),
        F.when(~is_exact_match, context_pair).alias("sides"),
    )
    output_schema = arrow_schema(_MATCHES_SCHEMA)

    def extend_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact_matches, partial_matches = batch.filter(
                batch["sides"].is_null()
            ), batch.filter(batch["sides"].is_valid())
            yield build_record_batch(
                [*exact_matches.columns[:3], pa.nulls(len(exact_matches))],
                output_schema,
            )
            match_rows = [
                (row_idx, seed_start + start, seed_start + end, window_digest)
                for row_idx, (seed_start, pair) in enumerate(
                    zip(
                        partial_matches["start"].tolist(),
                        partial_matches["sides"].tolist(),
                    )
                )
                for start, end, window_digest in _extend_match(
                    **pair, min_words=min_words
                )
            ]
            if match_rows:
                row_indices, *columns = zip(*match_rows, strict=True)
                yield build_record_batch(
                    [partial_matches["doc"].take(pa.array(row_indices)), *columns],
                    output_schema,
                )

    return later_seeds.mapInArrow(extend_matches, _MATCHES_SCHEMA)


def _extend_match(
    context: bytes, lead: int, earlier: bytes, its_lead: int, min_words: int
) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield the maximal match around the anchor if it spans `min_words` or more, then each window not contained in it."""
    words = context.split()
    earlier_words = earlier.split()
    match_start = lead - _common_prefix_length(
        words[:lead][::-1], earlier_words[:its_lead][::-1]
    )
    match_end = lead + _common_prefix_length(words[lead:], earlier_words[its_lead:])
    if match_end - match_start >= min_words:
        yield match_start, match_end, None
    for start in range(len(words) - min_words + 1):
        if start < match_start or start + min_words > match_end:
            yield start, start + min_words, hashlib.blake2b(
                b" ".join(words[start : start + min_words]), digest_size=16
            ).digest()


def _common_prefix_length(words: Sequence[bytes], other_words: Sequence[bytes]) -> int:
    for idx, (word, other_word) in enumerate(zip(words, other_words, strict=False)):
        if word != other_word:
            return idx
    return min(len(words), len(other_words))


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    position = F.struct("doc", "start")
    return (
        _with_min_per_duplicate_key(windows, "window", position)
        .filter(position > F.col("first"))
        .select("doc", "start", "end")
    )


def _with_min_per_duplicate_key(
    df: DataFrame, key_col: str, value: Column
) -> DataFrame:
    """Return the rows with a duplicate key, adding the minimum `value` for that key as `first`."""
    duplicate_keys = stored(
        df.groupBy(key_col)
        .agg(F.min(value).alias("first"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    return salted_join(
        df,
        duplicate_keys.drop("count"),
        key_col,
        spread_by="doc",
        key_counts=duplicate_keys,
    )


def _remove_spans_batch(texts: pa.Array, bounds: pa.Array) -> list:
    rows = [
        _remove_spans_from_text(text, ranges.values.to_numpy())
        for text, ranges in zip(texts.cast(pa.binary()).tolist(), bounds)
    ]
    return list(zip(*rows, strict=True))


def _remove_spans_from_text(
    text: bytes, bounds: np.ndarray
) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    """Merge word ranges, flattened as `[start, end, start, end, ...]`, and remove each up to the next retained word."""
    in_word = ~_IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
    start_counts, end_counts = (
        np.bincount(endpoints, minlength=len(word_starts))
        for endpoints in (bounds[::2], bounds[1::2])
    )
    is_removed = np.cumsum(start_counts - end_counts) > 0
    merged_bounds = np.flatnonzero(np.diff(is_removed, prepend=False))
    byte_offsets = [0, *word_starts[merged_bounds].tolist(), len(text)]
    retained_text = b"".join(
        text[start:end]
        for start, end in zip(byte_offsets[::2], byte_offsets[1::2], strict=True)
    )
    return (
        retained_text,
        len(word_starts) - 1,
        int(is_removed.sum()),
        [tuple(pair) for pair in merged_bounds.reshape(-1, 2).tolist()],
    )
