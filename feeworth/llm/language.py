"""Language identification using prediction by partial matching (Cleary and Witten, 1984; Moffat's method C, 1990).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded in the longest
context where it was observed, plus an escape cost for each longer context. The model is static, so a
text's code length depends only on that text. The language with the shortest code length is predicted.

An n-gram is a context plus the next byte, packed into an integer after a leading 1 bit, so n-grams
of all lengths share one sorted array and `ngram >> 8` is the context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeworth.llm.batches import (
    CHUNK_BYTES,
    with_computed_columns,
    prefix_sums,
    share,
    get_bytes_and_offsets,
)
from feeworth.llm.corpus import lookup_join, stored, sanitized_text
from feeworth.operators.ranking import with_position

DEFAULT_ORDER = 3
MAX_ORDER = 6
MAX_EXAMPLES = 10_000
UNDETERMINED = "und"

# This byte never occurs in valid UTF-8, so it can pad the context before the start of a text.
_PADDING_BYTE = 0xFF
# Code lengths are summed as fixed-point integers (this many units per bit), so the result is independent of summation order.
_FIXED_POINT_SCALE = 1 << 24


class ContextTree:
    """N-gram counts for one language. Every suffix of a counted n-gram must also be counted."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(ngrams)
        self.order = order
        self.grams = ngrams[sort_indices]
        self.counts = counts[sort_indices]
        self.contexts, context_starts, symbol_counts = np.unique(
            self.grams >> 8, return_index=True, return_counts=True
        )
        context_lengths = np.searchsorted(
            1 << 8 * np.arange(2, order + 2), self.grams, side="right"
        )
        backoff_counts = _lookup_sorted(
            self.grams, self.counts, _suffix(self.grams, context_lengths)
        )
        # Per context: total count, number of distinct next bytes, and the count of those bytes in the next shorter context.
        totals = np.add.reduceat(self.counts, context_starts)
        backoff_counts = np.add.reduceat(backoff_counts, context_starts)
        self.statistics = np.stack([totals, symbol_counts, backoff_counts])

    def code_lengths(self, windows: np.ndarray) -> np.ndarray:
        """Return the bits needed for the last byte of each `order` + 1 byte window, excluding bytes ruled out by an escape."""
        bits = np.zeros(len(windows))
        pending = np.arange(len(windows))
        excluded_symbols = excluded_count = np.zeros(len(windows), np.int64)
        for length in range(self.order + 1, 0, -1):
            ngrams = _suffix(windows[pending], length)
            count = _lookup_sorted(self.grams, self.counts, ngrams)
            total, symbol_counts, backoff_counts = _lookup_sorted(
                self.contexts, self.statistics, ngrams >> 8
            )
            escape_count = symbol_counts - excluded_symbols
            escaped = count == 0
            # A context with no symbols left after exclusion is skipped at no cost.
            weight = np.where(escaped, escape_count, count)
            total_weight = total - excluded_count + escape_count
            bits[pending] += np.log2(
                np.maximum(total_weight, 1) / np.maximum(weight, 1)
            )
            pending = pending[escaped]
            excluded_symbols = symbol_counts[escaped]
            excluded_count = backoff_counts[escaped]
        bits[pending] += np.log2(256 - excluded_symbols)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text, with one column per language."""
        data, offsets = _pad_texts(texts, self.order)
        scaled_bits = np.zeros((len(texts), len(self.trees)), np.int64)
        for block_start, windows in _iter_window_blocks(data, self.order):
            encoded = pa.array(windows).dictionary_encode()
            unique_windows = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            bounds = np.clip(offsets - block_start, 0, len(windows))
            for lang_index, tree in enumerate(self.trees.values()):
                costs = np.rint(
                    tree.code_lengths(unique_windows) * _FIXED_POINT_SCALE
                ).astype(np.int64) * _ends_in_text(unique_windows)
                scaled_bits[:, lang_index] += np.diff(
                    prefix_sums(costs[indices])[bounds]
                )
        return scaled_bits / _FIXED_POINT_SCALE


def fit_language_model(
    docs: DataFrame, order: int = DEFAULT_ORDER, max_examples: int = MAX_EXAMPLES
) -> LanguageModel:
    """Fit a model with contexts of up to `order` bytes on the full texts of at most `max_examples` rows per `lang`.

    Rows are sampled by text hash and deduplicated, so a heavily duplicated page cannot dominate its
    language. The model keeps every n-gram of the sampled texts with its exact count.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}.")
    examples = _sample_examples(docs, max_examples)
    partial_counts = examples.mapInArrow(
        lambda batches: _count_windows(batches, order),
        "lang STRING, bytes BIGINT, n BIGINT",
    )
    window_counts = partial_counts.groupBy("lang", "bytes").agg(F.sum("n").alias("n"))

    markers = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = F.array(
        *[F.col("bytes").bitwiseAND(marker - 1).bitwiseOR(marker) for marker in markers]
    )
    ngram_counts = (
        window_counts.withColumn("gram", F.explode(suffixes))
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    counts_by_lang = ngram_counts.toArrow().to_pandas().groupby("lang")
    trees = {
        lang: ContextTree(group["gram"].to_numpy(), group["n"].to_numpy(), order)
        for lang, group in counts_by_lang
    }
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` (its posterior probability under a uniform prior) and `bits_per_byte`.

    Predictions use the full text and no other column. If the text is null, empty or has no letters, or the
    model has no languages, the result is "und" with a score of 0 and a null `bits_per_byte`. Ties are
    broken alphabetically. Duplicate rows each get a result, existing columns with these names are
    overwritten, and empty input returns an empty DataFrame.
    """
    broadcast_model = share(docs, model)
    schema = "lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE"
    return with_computed_columns(
        docs, lambda texts: _predict(texts, broadcast_model.value), schema
    )


def _sample_examples(docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` distinct texts per language. Only hashes are ranked, and only sampled texts are shuffled."""
    labelled = docs.where(F.col("lang").isNotNull()).select(
        "lang", sanitized_text().alias("text")
    )
    hashed = labelled.withColumn("draw", F.xxhash64("text"))
    ranked = with_position(
        hashed.select("lang", "draw").distinct(), ["draw"], by=["lang"]
    )
    thresholds = (
        ranked.where(F.col("position") <= max_examples)
        .groupBy("lang")
        .agg(F.max("draw").alias("last_draw"))
    )
    sampled = lookup_join(hashed, stored(thresholds), "lang", spread_by="draw").where(
        "draw <= last_draw"
    )
    return sampled.dropDuplicates(["draw", "lang"]).select("lang", "text")


def _predict(texts: pa.Array, model: LanguageModel) -> list:
    if not model.trees:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), pa.nulls(len(texts))]
    bits = model.code_lengths(texts)
    min_bits = bits.min(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    return [
        pa.array([UNDETERMINED, *model.trees]).take(
            (bits.argmin(axis=1) + 1) * has_letter
        ),
        has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        pa.array(
            min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
            mask=~has_letter,
        ),
    ]


def _count_windows(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            data, _ = _pad_texts(
                batch["text"].filter(pc.equal(batch["lang"], language)), order
            )
            for _, windows in _iter_window_blocks(data, order):
                unique_windows, counts = np.unique(
                    windows[_ends_in_text(windows)], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "bytes": unique_windows,
                        "n": counts,
                    }
                )


def _pad_texts(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    return get_bytes_and_offsets(
        pc.binary_join_element_wise(
            bytes([_PADDING_BYTE] * order), texts.cast(pa.binary()), b""
        )
    )


def _iter_window_blocks(
    data: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(offset, windows)` blocks of sliding `order` + 1 byte windows packed as integers, to bound memory on long texts."""
    for block_start in range(0, len(data) - order, CHUNK_BYTES):
        windows = np.zeros(min(CHUNK_BYTES, len(data) - order - block_start), np.int64)
        for offset in range(block_start, block_start + order + 1):
            windows <<= 8
            windows |= data[offset : offset + len(windows)]
        yield block_start, windows


def _ends_in_text(windows: np.ndarray) -> np.ndarray:
    return (windows & 0xFF) != _PADDING_BYTE


def _suffix(packed: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    marker = 1 << 8 * length
    return packed & (marker - 1) | marker


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up the values for `query_keys` by binary search in the sorted `keys`, returning 0 for missing keys."""
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return values[..., indices] * (keys[indices] == query_keys)
