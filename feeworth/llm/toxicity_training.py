"""Trains a toxicity model from labeled documents in any language.

A word, or a stem shared by several words, is added to the lexicon if it is far more frequent in toxic documents
than in clean ones, and the difference is significant after correcting for multiple comparisons. Each term then
gets the largest edit distance that does not cause false positives on clean documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeworth.llm.batches import TokenBatch, with_computed_columns, flat_map_chunks
from feeworth.llm.corpus import stored
from feeworth.llm.lexicon import MAX_EDITS, Lexicon, Term
from feeworth.llm.shingles import ShingleSets, matrix_to_list_array
from feeworth.llm.toxicity import (
    TOKEN_PATTERN,
    ToxicityModel,
    probability,
    build_score_features,
    score_toxicity,
)

MAX_EXAMPLES = 20_000

# Common English insults that keep the model useful when labels are scarce. Labeled data can override them.
SEED_TERMS = "asshole bastard bitch cretin dumbass idiot imbecile loser moron scumbag stupid".split()

STEM_LENGTHS = range(3, 11)
MIN_STEM_FORMS = 3
# Minimum ratio of a term's rate in toxic documents to the rate of its exact and fuzzy matches, respectively, in clean ones.
MIN_LIFT = 15
MIN_FUZZY_MATCH_LIFT = 100
LETTERS_PER_EDIT = 4.5
# Terms at least this long are tried with an edit, provided there are clean examples to validate it against.
MIN_FUZZY_TERM_LENGTH = 4
# Examples are near-duplicates if most MinHash values over the five-word shingles of their full texts match.
DEDUP_SHINGLE_WORDS = 5
DEDUP_MINHASHES = 128
DEDUP_SIMILARITY = 0.6
DEDUP_BANDS = 8

_PRIOR_STRENGTH = 0.2
_NEWTON_STEPS = 50
# Sample weights are rounded to multiples of this, so their sums are exact regardless of summation order.
_WEIGHT_UNIT = 2.0**-24


class _LabelWordCounts(NamedTuple):
    """Weighted count of distinct (document, word) pairs for each label."""

    toxic: float
    clean: float

    def has_lift(self, toxic_count, clean_count, min_lift: float):
        return toxic_count * self.clean >= min_lift * clean_count * self.toxic


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed_terms: Sequence[str] = SEED_TERMS,
) -> ToxicityModel:
    """Fit on the full texts of at most `max_examples` documents, sampled by hash from those with a `toxic` label.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. Near-duplicates, detected on the full
    text, share the weight of one example; otherwise every word of a heavily duplicated text would look significant.
    If either class is missing, the model falls back to the seed terms and default weights.
    """
    examples = _with_duplicate_weights(
        _sample_labelled_docs(docs, labels, max_examples)
    )
    tokenized = with_computed_columns(
        examples, _lower_case_words, "words ARRAY<STRING>"
    )
    doc_words = tokenized.select(
        "original",
        "toxic",
        "weight",
        F.explode(F.array_distinct("words")).alias("word"),
    )
    toxic_doc_id = F.when(F.col("toxic") == 1, F.col("original"))
    word_stats = stored(
        doc_words.groupBy("word").agg(
            F.sum(F.col("weight") * F.col("toxic")).alias("toxic"),
            F.sum(F.col("weight") * (1 - F.col("toxic"))).alias("clean"),
            F.min(toxic_doc_id).alias("first_doc"),
            F.max(toxic_doc_id).alias("last_doc"),
        )
    )
    *totals, vocab_size = word_stats.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    seeds = [_make_fuzzy_term(text.lower()) for text in seed_terms]
    if not all(totals):
        return ToxicityModel(Lexicon(seeds))

    label_counts = _LabelWordCounts(*totals)
    candidates = Lexicon(
        dict.fromkeys(
            map(
                _with_trial_edits,
                [
                    *seeds,
                    *_select_discriminative_terms(word_stats, label_counts, vocab_size),
                ],
            )
        )
    )
    base_model = ToxicityModel(
        Lexicon(_prune_false_positives(candidates, word_stats, label_counts))
    )
    scored = score_toxicity(examples, base_model).select(
        "doc_id", "toxic", "weight", "evidence", "n_tokens"
    )
    targets, sample_weights, evidence, n_tokens = (
        column.to_numpy() for column in scored.toArrow().sort_by("doc_id").columns[1:]
    )
    weights = _fit_weights(
        build_score_features(evidence, n_tokens),
        targets,
        sample_weights,
        prior=base_model.weights,
    )
    return ToxicityModel(base_model.lexicon, weights)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    resolved_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched_labels = resolved_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = F.broadcast(
        stored(
            matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
    )
    labeled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return stored(
        labeled_docs.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    )


def _with_duplicate_weights(sample: DataFrame) -> DataFrame:
    """Add `original`, the canonical ID of each near-duplicate group, and `weight`, 1 / the group's size per label."""

    def compute_signatures(texts: pa.Array) -> list:
        return [
            matrix_to_list_array(
                ShingleSets.of(texts, DEDUP_SHINGLE_WORDS)
                .band_keys(DEDUP_MINHASHES, 1)
                .astype(np.int16)
            )
        ]

    # Compare each example with the first in each of its LSH buckets (two MinHashes per band). The sample size bounds the broadcast.
    bands = F.array(
        *[
            F.xxhash64(F.lit(band), F.slice("signature", 2 * band + 1, 2))
            for band in range(DEDUP_BANDS)
        ]
    )
    signatures = stored(
        with_computed_columns(
            sample, compute_signatures, "signature ARRAY<SMALLINT>"
        ).drop("text")
    )
    banded = signatures.withColumn("band", F.explode(bands))
    first_in_bucket = F.min(F.struct("doc_id", "signature")).alias("first")
    buckets = (
        banded.groupBy("band")
        .agg(first_in_bucket, F.count("*").alias("count"))
        .filter("count > 1")
    )
    match_count = F.size(
        F.array_remove(
            F.zip_with("signature", "first.signature", lambda x, y: x == y), False
        )
    )
    canonical_id = F.when(
        match_count >= DEDUP_SIMILARITY * DEDUP_MINHASHES, F.col("first.doc_id")
    ).otherwise(F.col("doc_id"))
    groups = (
        banded.join(F.broadcast(buckets), "band", "left")
        .groupBy("doc_id")
        .agg(F.min(canonical_id).alias("original"))
    )
    grouped = sample.join(F.broadcast(stored(groups)), "doc_id")
    weight = (F.round(1 / _WEIGHT_UNIT / F.count("*")) * _WEIGHT_UNIT).alias("weight")
    return grouped.join(
        F.broadcast(grouped.groupBy("original", "toxic").agg(weight)),
        ["original", "toxic"],
    )


def _lower_case_words(texts: pa.Array) -> list:
    tokens = TokenBatch.matching(texts, TOKEN_PATTERN)
    return [
        pa.ListArray.from_arrays(
            tokens.offsets, pc.utf8_lower(tokens.vocabulary).take(tokens.codes)
        )
    ]


def _select_discriminative_terms(
    word_stats: DataFrame, label_counts: _LabelWordCounts, vocab_size: int
) -> list[Term]:
    """Select the words and stems that pass a likelihood-ratio test, keeping the highest-scoring of overlapping terms."""
    term_variants = [F.expr("struct(word AS text, false AS is_stem)")] + [
        F.when(
            F.length("word") >= length,
            F.expr(f"struct(left(word, {length}) AS text, true AS is_stem)"),
        )
        for length in STEM_LENGTHS
    ]
    term_stats = (
        word_stats.select("*", F.inline(F.array_compact(F.array(*term_variants))))
        .groupBy("text", "is_stem")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.count("first_doc").alias("forms"),
            (F.min("first_doc") < F.max("last_doc")).alias("in_several_docs"),
        )
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_rate = label_counts.toxic / sum(label_counts)
    log_likelihood_ratio = sum(
        observed
        * F.log(F.greatest(observed, F.lit(1)) / ((toxic + clean) * expected_rate))
        for observed, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    significant = term_stats.filter(
        F.col("in_several_docs")
        & (~F.col("is_stem") | (F.col("forms") >= MIN_STEM_FORMS))
        & (F.length("text") >= STEM_LENGTHS[0])
        & label_counts.has_lift(toxic, clean, MIN_LIFT)
        & (log_likelihood_ratio > math.log(vocab_size * len(STEM_LENGTHS)))
    )
    sort_key = F.struct(
        (-log_likelihood_ratio).alias("weakness"),
        (-F.length("text")).alias("brevity"),
        "text",
        "is_stem",
    )
    selected = _drop_overlapping_terms(
        stored(significant.select(sort_key.alias("term")))
    )
    return [
        _make_fuzzy_term(term.text, term.is_stem)
        for (term,) in selected.orderBy("term").collect()
    ]


def _drop_overlapping_terms(terms: DataFrame) -> DataFrame:
    """Keep a stem only if it outranks every term it prefixes, then drop those terms. The smallest `term` ranks first."""
    prefixes = F.array_distinct(
        F.array(*[F.left("term.text", F.lit(length)) for length in STEM_LENGTHS])
    )
    stems = terms.filter("term.is_stem").select(
        F.col("term.text").alias("start"), F.col("term").alias("stem")
    )
    overlaps = (
        terms.withColumn("start", F.explode(prefixes))
        .join(stems, "start")
        .filter("term != stem")
    )
    outranked_stems = overlaps.filter("term < stem").select("stem")
    return terms.subtract(
        overlaps.join(outranked_stems, "stem", "left_anti")
        .select("term")
        .union(outranked_stems)
    )


def _make_fuzzy_term(text: str, is_stem: bool = False) -> Term:
    return Term(text, is_stem, min(int(len(text) / LETTERS_PER_EDIT), MAX_EDITS))


def _with_trial_edits(term: Term) -> Term:
    return term._replace(
        max_edits=max(term.max_edits, int(len(term.text) >= MIN_FUZZY_TERM_LENGTH))
    )


def _prune_false_positives(
    lexicon: Lexicon, word_stats: DataFrame, label_counts: _LabelWordCounts
) -> list[Term]:
    """Match terms against the training vocabulary. Lower `max_edits` or drop the term if clean texts match too often."""

    def match_words(words: pa.Array, toxic: pa.Array, clean: pa.Array) -> list:
        word_indices, term_indices, edits = lexicon.matches(words)
        return [term_indices, edits, toxic.take(word_indices), clean.take(word_indices)]

    schema = "term_no INT, edits INT, toxic DOUBLE, clean DOUBLE"
    matches = flat_map_chunks(
        word_stats.withColumnRenamed("word", "text"),
        match_words,
        schema,
        "toxic",
        "clean",
    )
    toxic_counts, clean_counts = Counter(), Counter()
    for term_idx, edits, *counts in (
        matches.groupBy("term_no", "edits").sum("toxic", "clean").collect()
    ):
        toxic_counts[term_idx, edits], clean_counts[term_idx, edits] = counts

    retained_terms = []
    for term_idx, term in enumerate(lexicon.terms):
        if label_counts.has_lift(
            toxic_counts[term_idx, 0], clean_counts[term_idx, 0], MIN_LIFT
        ):
            false_positives = np.cumsum(
                [
                    clean_counts[term_idx, edits]
                    for edits in range(1, term.max_edits + 1)
                ]
            )
            is_edit_allowed = label_counts.has_lift(
                toxic_counts[term_idx, 0], false_positives, MIN_FUZZY_MATCH_LIFT
            )
            retained_terms.append(term._replace(max_edits=int(is_edit_allowed.sum())))
    return retained_terms


def _fit_weights(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: Sequence[float],
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps and L2 regularization toward the `prior` weights."""
    weights = np.array(prior)
    weighted_features = features.T * sample_weights
    for _ in range(_NEWTON_STEPS):
        probs = probability(features, weights)
        gradient = weighted_features @ (targets - probs) - _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = weighted_features * (
            probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(np.abs(step).max(), 1)
    return tuple(weights.tolist())
