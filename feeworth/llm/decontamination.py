"""Detect benchmark items in documents, including copies whose numbers, names or units were changed.

Both sides are split into template windows (see `templates`) and joined on the window hash. A match
counts only if the slot values map one-to-one: equal values in the item are equal in the document,
and distinct values stay distinct. Whether a document contains an item depends only on those two texts.

Items often share an instruction or a whole template, so each window maps to a class (the set of all
items that contain it) rather than to individual items. Documents are linked to classes and a separate
table lists class members, so the row count grows with documents plus items instead of their product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeworth.llm.batches import flat_map_chunks, share
from feeworth.llm.corpus import document_key, lookup_join, select_documents, stored
from feeworth.llm.templates import MatchRules, document_windows, item_windows
from feeworth.operators.balance import salted_join

PREFILTER_BITS = 27

_PROBES_SCHEMA = "doc STRUCT<doc_id: BIGINT, digest: BIGINT>, hash BIGINT, pattern BIGINT, runs ARRAY<INT>, verbatim BOOLEAN"


@dataclass(frozen=True)
class BenchmarkIndex:
    """Inverted index of a benchmark. `holders` maps windows to items; `windows` maps each distinct window to its class."""

    rules: MatchRules
    items: DataFrame
    holders: DataFrame
    windows: DataFrame

    @classmethod
    def of(
        cls, benchmark: DataFrame, rules: MatchRules = MatchRules()
    ) -> BenchmarkIndex:
        """Build an index from `(item_id, text)` rows. Rows with the same id, including null, are treated as one item."""

        def extract_item_windows(texts: pa.Array, item_ids: pa.Array) -> list:
            chunk_windows = item_windows(texts, rules)
            return [
                item_ids.take(chunk_windows["text_no"]),
                *chunk_windows.select(["hash", "pattern", "anchor", "length"]).columns,
            ]

        schema = (
            "item_id BIGINT, hash BIGINT, pattern BIGINT, anchor BIGINT, length INT"
        )
        postings = stored(
            flat_map_chunks(benchmark, extract_item_windows, schema, "item_id")
            .withColumn("form", _window_signature())
            .distinct()
        )
        windows = postings.groupBy("form", "hash", "anchor", "length").agg(
            F.bit_xor(F.xxhash64("item_id")).alias("class_id"),
            F.count("*").alias("class_size"),
            F.min("item_id").alias("first_item_id"),
        )
        return cls(rules, benchmark.select("item_id"), postings, stored(windows))

    def members(self) -> DataFrame:
        """Return one `(class_id, item_id)` row per class member."""
        representative_windows = stored(
            self.windows.groupBy("class_id").agg(F.min("form").alias("form"))
        )
        return lookup_join(
            self.holders, representative_windows, "form", spread_by="item_id"
        ).select("class_id", "item_id")

    def unchecked_items(self) -> DataFrame:
        """Return the `item_id`s that can never match because their text is null or too short to distinguish from ordinary prose."""
        return self.items.subtract(self.holders.select("item_id"))


def find_leaks(docs: DataFrame, benchmark: DataFrame | BenchmarkIndex) -> DataFrame:
    """Return one row per `doc` and matched item class, with `class_id`, `class_size` and `first_item_id`."""
    return (
        _find_matching_windows(docs, benchmark)
        .select("doc", "class_id", "class_size", "first_item_id")
        .distinct()
    )


def explode_leaked_items(report: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Explode `build_contamination_report` rows into distinct `(doc_id, item_id)` pairs. The output can be very large."""
    doc_classes = stored(
        report.select("doc_id", F.explode("class_ids").alias("class_id"))
    )
    return (
        salted_join(doc_classes, index.members(), "class_id", spread_by="doc_id")
        .select("doc_id", "item_id")
        .distinct()
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame | BenchmarkIndex
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `matched_tokens` and `reparameterised` for each input row.

    `reparameterised` is true if some tokens matched only with different slot values. `class_ids`,
    `class_sizes` and `first_item_ids` are parallel arrays describing the matched item classes.

    Texts are searched in full regardless of length; null and empty texts are clean. Every matching
    item is linked, so no tie-breaking is needed. Duplicate rows each get a result, and rows with a
    shared or null id are evaluated on their own text. Other columns are ignored. An empty corpus
    returns no rows, and an empty benchmark leaves every document clean.
    """
    span = F.struct(
        F.col("run").alias("start"), (F.col("run") + F.col("length")).alias("end")
    )
    leaks = (
        _find_matching_windows(docs, benchmark)
        .withColumn("run", F.explode("runs"))
        .groupBy("doc")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("first_item_id", "class_size", "class_id"))
            ).alias("classes"),
            _count_covered_tokens(F.collect_set(span)).alias("matched_tokens"),
            _count_covered_tokens(F.collect_set(F.when(F.col("verbatim"), span))).alias(
                "verbatim_tokens"
            ),
        )
    )
    return (
        docs.select(document_key())
        .join(stored(leaks), "doc", "left")
        .select(
            "doc.doc_id",
            F.col("classes").isNotNull().alias("contaminated"),
            *[
                F.coalesce(f"classes.{field}", F.array()).alias(f"{field}s")
                for field in ("class_id", "class_size", "first_item_id")
            ],
            F.coalesce("matched_tokens", F.lit(0)).alias("matched_tokens"),
            F.coalesce(
                F.col("matched_tokens") > F.col("verbatim_tokens"), F.lit(False)
            ).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame | BenchmarkIndex
) -> DataFrame:
    """Return the rows that `build_contamination_report` considers clean, keeping all columns."""
    return select_documents(
        docs,
        stored(_find_matching_windows(docs, benchmark).select("doc").distinct()),
        "left_anti",
    )


def _window_signature() -> Column:
    """Return the window join key, which is equal only for windows with the same template and consistent slot values."""
    return F.xxhash64("hash", "pattern")


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame | BenchmarkIndex
) -> DataFrame:
    """Join document windows to the benchmark index.

    The corpus is scanned once and not shuffled. A 16 MB bitmap prefilter drops windows that cannot match.
    """
    index = (
        benchmark
        if isinstance(benchmark, BenchmarkIndex)
        else BenchmarkIndex.of(benchmark)
    )
    rules = index.rules
    window_lengths = index.windows.agg(F.collect_set("length")).first()[0]
    prefilter = share(
        docs,
        _build_prefilter(
            index.windows.select(F.explode(F.array("hash", "anchor")).alias("hash"))
        ),
    )

    def extract_candidate_windows(texts: pa.Array, doc_keys: pa.Array) -> list:
        candidates = document_windows(
            texts,
            rules,
            window_lengths,
            lambda hashes: _passes_prefilter(prefilter.value, hashes),
        )
        return [
            doc_keys.take(candidates["text_no"]),
            *candidates.select(["hash", "pattern", "runs", "verbatim"]).columns,
        ]

    windows = flat_map_chunks(
        docs, extract_candidate_windows, _PROBES_SCHEMA, document_key()
    )
    probes = windows.select(
        "doc", "runs", "verbatim", _window_signature().alias("form")
    )
    return lookup_join(
        probes, index.windows.drop("hash", "anchor"), "form", spread_by="doc"
    )


def _count_covered_tokens(spans: Column) -> Column:
    """Count the tokens in the union of the spans, which may overlap."""

    def merge_span(acc: Column, span: Column) -> Column:
        start, end = (F.greatest(acc["end"], span[bound]) for bound in ("start", "end"))
        return F.struct((acc["tokens"] + end - start).alias("tokens"), end.alias("end"))

    return F.aggregate(
        F.sort_array(spans), F.expr("struct(0 AS tokens, 0 AS `end`)"), merge_span
    )["tokens"]


def _build_prefilter(hashes: DataFrame) -> np.ndarray:
    bit_index = f"shiftrightunsigned(hash, {64 - PREFILTER_BITS})"
    word_bits = F.expr(f"bit_or(shiftleft(1L, CAST({bit_index} % 64 AS INT)))").alias(
        "bits"
    )
    bitmap_words = (
        hashes.groupBy(F.expr(f"{bit_index} DIV 64").alias("cell"))
        .agg(word_bits)
        .toArrow()
    )
    bitmap = np.zeros((1 << PREFILTER_BITS) // 64, np.int64)
    bitmap[bitmap_words["cell"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap


def _passes_prefilter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit_index = (hashes >> np.uint64(64 - PREFILTER_BITS)).view(np.int64)
    return (bitmap[bit_index >> 6] >> (bit_index & 63)) & 1 == 1
