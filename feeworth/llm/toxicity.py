"""Scores texts for toxicity using exact and fuzzy lexicon matches and the context around each match.

A hit is downweighted inside quotation marks or near a reported-speech word, and upweighted near a
second-person word. A logistic model converts the weighted hit count and its density to a probability.
`toxicity_training` learns the lexicon and the model weights from labeled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeworth.llm.batches import TokenBatch, with_computed_columns, prefix_sums, share
from feeworth.llm.corpus import temp_column_name
from feeworth.llm.lexicon import MASK_CHARACTERS, Lexicon

REJECT_THRESHOLD = 0.7
CONTEXT_TOKENS = 6

# Context cues that indicate whether a term is quoted, reported, or directed at the reader.
QUOTATION_MARKS = list('"“”„«»')
REPORTING_WORDS = """said says wrote writes called calls calling quoted quote word term insult slur alleged reportedly
    sagte schrieb nannte wort beleidigung déclaré traité insulte dijo escribió llamó palabra insulto""".split()
SECOND_PERSON_WORDS = (
    "you your yourself dich dein deine bist toi vous eres usted".split()
)

# Multipliers applied to a hit's weight, per edit and for each context above.
PER_EDIT_FACTOR = 0.8
QUOTED_FACTOR = 0.25
REPORTED_FACTOR = 0.4
SECOND_PERSON_FACTOR = 1.5

# Matches a word, including any symbols that mask its inner letters, or a quotation mark.
TOKEN_PATTERN = (
    rf"[\pL\pM\pN]+(?:[{MASK_CHARACTERS}]+[\pL\pM\pN]+)*|[{''.join(QUOTATION_MARKS)}]"
)

# Added to the token count when computing density, so a single hit in a very short text is not overweighted.
_DENSITY_SMOOTHING = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the weights of the three `build_score_features` features. The defaults require no labels."""

    lexicon: Lexicon
    weights: tuple[float, float, float] = (-4.0, 1.0, 5.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1), `n_hits`, `n_misspelt`, `evidence` (the hits weighted by context) and `n_tokens`.

    Scoring uses only the text, without truncation. Null and empty texts score the same as texts with no hits.
    If several terms match a word, the closest match is used. Duplicate rows are each scored, existing columns
    with these names are replaced, and empty input produces empty output.
    """
    broadcast_model = share(docs, model)
    schema = "score DOUBLE, n_hits BIGINT, n_misspelt BIGINT, evidence DOUBLE, n_tokens BIGINT"
    return with_computed_columns(
        docs, lambda texts: _score_texts(texts, broadcast_model.value), schema
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows whose `score_toxicity` score is below `threshold`, with the input schema unchanged."""
    broadcast_model = share(docs, model)
    score_col = temp_column_name()
    scored = with_computed_columns(
        docs,
        lambda texts: _score_texts(texts, broadcast_model.value)[:1],
        f"{score_col} DOUBLE",
    )
    return scored.filter(F.col(score_col) < threshold).drop(score_col)


def build_score_features(evidence: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept, log-scaled evidence, and log-scaled evidence per 100 tokens."""
    density = 100 * evidence / (n_tokens + _DENSITY_SMOOTHING)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(density)]
    )


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Apply the sigmoid to the weighted sum of the features, using tanh to avoid overflow."""
    return (1 + np.tanh((features * weights).sum(axis=1) / 2)) / 2


def _score_texts(texts: pa.Array, model: ToxicityModel) -> list:
    tokens = TokenBatch.matching(texts, TOKEN_PATTERN)
    lowered = pc.utf8_lower(tokens.vocabulary).dictionary_encode()
    tokens = TokenBatch(
        lowered.dictionary, lowered.indices.to_numpy()[tokens.codes], tokens.offsets
    )
    word_indices, _, edits = model.lexicon.matches(tokens.vocabulary)
    match_weights = np.zeros(len(tokens.vocabulary))
    np.maximum.at(match_weights, word_indices, PER_EDIT_FACTOR**edits)

    hits = np.flatnonzero(match_weights[tokens.codes])
    text_idx = tokens.text_of(hits)
    hit_weights = match_weights[tokens.codes[hits]]
    evidence = np.bincount(
        text_idx, hit_weights * _context_factors(tokens, hits, text_idx), len(texts)
    )
    n_tokens = np.diff(tokens.offsets)
    return [
        probability(build_score_features(evidence, n_tokens), np.array(model.weights)),
        np.bincount(text_idx, minlength=len(texts)),
        np.bincount(text_idx[hit_weights < 1], minlength=len(texts)),
        evidence,
        n_tokens,
    ]


def _context_factors(
    tokens: TokenBatch, hits: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    text_start = tokens.offsets[text_idx]
    text_end = tokens.offsets[text_idx + 1]
    window_start = np.maximum(hits - CONTEXT_TOKENS, text_start)
    window_end = np.minimum(hits + CONTEXT_TOKENS + 1, text_end)
    cum_quotes, cum_reporting, cum_second_person = (
        prefix_sums(
            pc.is_in(tokens.vocabulary, pa.array(cues)).to_numpy(zero_copy_only=False)[
                tokens.codes
            ]
        )
        for cues in (QUOTATION_MARKS, REPORTING_WORDS, SECOND_PERSON_WORDS)
    )
    # A hit is quoted if it lies between an opening and a closing quotation mark, one of which is in the context window.
    in_quotes = ((cum_quotes[hits] - cum_quotes[text_start]) % 2 == 1) & (
        cum_quotes[text_end] > cum_quotes[hits]
    )
    is_quoted = in_quotes & (cum_quotes[window_end] > cum_quotes[window_start])
    is_second_person = (
        cum_second_person[window_end] > cum_second_person[window_start]
    ) & ~is_quoted
    is_reported = (
        cum_reporting[window_end] > cum_reporting[window_start]
    ) & ~is_second_person
    return (
        QUOTED_FACTOR**is_quoted
        * REPORTED_FACTOR**is_reported
        * SECOND_PERSON_FACTOR**is_second_person
    )
