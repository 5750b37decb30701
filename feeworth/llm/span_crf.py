"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) for labeling text spans.

A text is segmented into entities of up to MAX_ENTITY_TOKENS tokens and single non-entity ("outside") tokens.
An entity's score is the sum of its feature weights for its kind. Features cover the whole span:
its shape, digits, punctuation and preceding words. Outside tokens score 0, without loss of
generality, and a transition weight applies when one entity directly follows another.

Inference considers every segment, but prunes with an upper bound derived from the weights and fully
scores only the remainder. Long texts are scored in chunks that include all the context their features
need, and then decoded in a single Viterbi pass. The result is identical to scoring the whole text at once.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from feeworth.llm.batches import prefix_sums
from feeworth.llm.given_names import GIVEN_NAMES

MAX_ENTITY_TOKENS = 16
CHUNK_CHARS = 4_000

_TOKEN = re.compile(r"([^\W_]+|\S|\n)")
_WORD = re.compile(r"[^\W_]+")
# Uppercase tokens of at least this length, such as access keys, are identified by their prefix.
_KEY_LENGTH = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))
_EPOCHS = 4
_BATCH_PASSAGES = 128
_LEARNING_RATE = 0.4

# Feature template ids, grouped by their only dependency: the segment's start, its end, its token forms
# (spacing and every token feature except the word), or a combination of these.
_OPENING = (7, 11, 12, 13)
_CLOSING = (8, 14)
_FORM = (0, 1, 2, 4, 5, 6, 9)
_MIXED = (3, 10)
_FEATURE_TEMPLATES = sorted(_OPENING + _CLOSING + _FORM + _MIXED)
# Allow for floating-point error, since upper bounds and scores sum the weights in different orders.
_SCORE_TOLERANCE = 1e-6


class Span(NamedTuple):
    """A labeled range of code points `start:end` in a text."""

    kind: str
    start: int
    end: int


class _TextChunk(NamedTuple):
    """A chunk with context. The range `own` of `passage` is the chunk itself, at offset `start` in the source text."""

    text_no: int
    start: int
    own: range
    passage: str


class TokenizedPassages:
    """The concatenated tokens of a batch of passages, with feature extraction for any segment `first:stop`."""

    def __init__(self, passages: Sequence[str]):
        # Each split passage alternates between separators and tokens.
        split_passages = [_TOKEN.split(passage)[:-1] for passage in passages]
        self.offsets = prefix_sums(
            np.array([len(pieces) // 2 for pieces in split_passages], np.int64)
        )
        self.owner = np.repeat(np.arange(len(passages)), np.diff(self.offsets))
        pieces = pa.array(split_passages, pa.list_(pa.string())).values
        char_offsets = prefix_sums(pc.utf8_length(pieces).to_numpy())
        passage_starts = char_offsets[2 * self.offsets[self.owner]]
        self.starts = char_offsets[1::2] - passage_starts
        self.ends = char_offsets[2::2] - passage_starts
        tokens = pieces.take(np.arange(1, len(pieces), 2)).dictionary_encode()
        self.traits = _TokenFeatures(
            *_featurize_tokens(tokens.dictionary.tolist()).take(
                tokens.indices.to_numpy(), axis=1
            )
        )
        self.glued = (self.starts == np.roll(self.ends, 1)) & (
            self.owner == np.roll(self.owner, 1)
        )
        stops = np.where(
            self.traits.is_break,
            np.arange(len(self.owner)),
            self.offsets[self.owner + 1],
        )
        self.line_stop = np.minimum.accumulate(stops[::-1])[::-1]
        self._totals = {
            name: prefix_sums(getattr(self.traits, name))
            for name in ("digits", "mark", "is_lower")
        }
        word_positions = np.where(self.traits.can_close, np.arange(len(self.owner)), -1)
        self._word_before = np.append(-1, np.maximum.accumulate(word_positions))
        # Precompute polynomial prefix hashes so that any token range can be hashed in O(1).
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(word_positions), factor))
            for factor in (_HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
        )
        for name in ("shape", "outline"):
            self._totals[name] = prefix_sums(
                _combine_hashes(getattr(self.traits, name), self.glued) * powers
            )

    def features_of(
        self,
        first: np.ndarray,
        stop: np.ndarray,
        template_ids: Sequence[int] = _FEATURE_TEMPLATES,
    ) -> np.ndarray:
        """Return hashed features with one row per segment and one column per template in `template_ids`."""
        token_features = self.traits
        passage_ids = self.owner
        is_attached = self.glued
        last = stop - 1

        def take_or_zero(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
            clipped = np.clip(positions, 0, len(values) - 1)
            return values[clipped] * (
                (positions == clipped) & (passage_ids[clipped] == passage_ids[first])
            )

        def sum_segment(feature_name: str) -> np.ndarray:
            return self._totals[feature_name][stop] - self._totals[feature_name][first]

        def hash_segment(feature_name: str) -> tuple[np.ndarray, np.ndarray]:
            tail_hash = (
                self._totals[feature_name][stop] - self._totals[feature_name][first + 1]
            )
            return (
                getattr(token_features, feature_name)[first],
                tail_hash * self._inverse_powers[first],
            )

        prev_word_idx = self._word_before[first]
        templates = [
            lambda: (last - first,),
            lambda: hash_segment("shape"),
            lambda: hash_segment("outline"),
            lambda: (
                *hash_segment("outline"),
                take_or_zero(token_features.word, prev_word_idx),
            ),
            lambda: (np.minimum(sum_segment("digits"), 40),),
            lambda: (np.minimum(sum_segment("digits"), 40), sum_segment("mark")),
            lambda: (np.minimum(sum_segment("is_lower"), 6),),
            lambda: (token_features.word[first],),
            lambda: (token_features.word[last],),
            lambda: (token_features.shape[first], token_features.shape[last]),
            lambda: (
                token_features.word[np.minimum(first + 1, last)],
                token_features.word[np.maximum(last - 1, first)],
            ),
            lambda: (take_or_zero(token_features.word, prev_word_idx),),
            lambda: (
                take_or_zero(
                    token_features.word, self._word_before[np.maximum(prev_word_idx, 0)]
                ),
            ),
            lambda: (
                take_or_zero(token_features.outline, first - 1),
                is_attached[first],
                take_or_zero(is_attached, first - 1),
            ),
            lambda: (
                take_or_zero(token_features.outline, last + 1),
                take_or_zero(is_attached, last + 1),
                take_or_zero(is_attached, last + 2),
            ),
        ]
        return np.column_stack(
            [
                _combine_hashes(
                    np.full(len(first), template_id), *templates[template_id]()
                )
                for template_id in template_ids
            ]
        )


class CandidateSpans(TokenizedPassages):
    """Tokenized passages with all candidate entity segments `first:stop` and their features."""

    def __init__(self, passages: Sequence[str]):
        super().__init__(passages)
        first = np.repeat(np.flatnonzero(self.traits.can_open), MAX_ENTITY_TOKENS)
        stop = first + np.arange(len(first)) % MAX_ENTITY_TOKENS + 1
        within_line = stop <= self.line_stop[first]
        first = first[within_line]
        stop = stop[within_line]
        has_valid_end = self.traits.can_close[stop - 1] > 0
        self.first, self.stop, self.passage = (
            first[has_valid_end],
            stop[has_valid_end],
            self.owner[first[has_valid_end]],
        )
        self.features = self.features_of(self.first, self.stop)


@dataclass(frozen=True)
class SpanModel:
    """A semi-Markov CRF model for span labeling.

    `weights` has one row per sorted feature, a final row of zeros for unknown features, and one column per kind.
    `templates` holds each feature's template id.
    """

    kinds: list[str]
    features: pd.Index
    templates: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def feature_rows(self, features: np.ndarray) -> np.ndarray:
        """Map each segment's features to row indices in `weights`."""
        rows = self.features.get_indexer(features.ravel()).reshape(features.shape)
        return np.where(rows < 0, len(self.features), rows)

    def scores(self, weight_rows: np.ndarray) -> np.ndarray:
        """Return each candidate's score for each entity kind."""
        return sum(self.weights.take(column, axis=0) for column in weight_rows.T)

    def label(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entities in each text's highest-scoring segmentation, decoding boundaries and kinds jointly."""
        spans: list[list[Span]] = [[] for _ in texts]
        for text_idx, segments in groupby(self._scored_segments(texts), itemgetter(-1)):
            spans[text_idx] = [
                segment[4] for segment in viterbi_decode(segments, self.transitions)
            ]
        return spans

    def _scored_segments(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, int, int, float, Span, int]]:
        """Yield `(first, stop, kind, score, span, text index)` for each candidate entity, in order."""
        # If two transitions cannot offset an entity's negative score, labeling its tokens as outside is never worse.
        min_score = -2 * self.transitions.max(initial=0)
        token_offset = 0
        all_chunks = (
            chunk
            for indexed_text in enumerate(texts)
            for chunk in _split_into_chunks(*indexed_text)
        )
        while chunks := list(islice(all_chunks, _BATCH_PASSAGES)):
            tokens = TokenizedPassages([chunk.passage for chunk in chunks])
            chunk_starts, chunk_stops = np.array(
                [(chunk.own.start, chunk.own.stop) for chunk in chunks]
            )[tokens.owner].T
            in_chunk = (chunk_starts <= tokens.starts) & (tokens.starts < chunk_stops)
            global_positions = token_offset + prefix_sums(in_chunk)
            candidates = np.unique(self._contenders(tokens, min_score), axis=1)
            firsts, stops = candidates[:, in_chunk[candidates[0]]]
            scores = self.scores(self.feature_rows(tokens.features_of(firsts, stops)))
            for idx, kind in zip(*np.nonzero(scores > min_score), strict=True):
                first, stop, chunk = (
                    firsts[idx],
                    stops[idx],
                    chunks[tokens.owner[firsts[idx]]],
                )
                char_offset = chunk.start - chunk.own.start
                span = Span(
                    self.kinds[kind],
                    int(tokens.starts[first] + char_offset),
                    int(tokens.ends[stop - 1] + char_offset),
                )
                yield global_positions[first], global_positions[
                    first
                ] + stop - first, kind, scores[idx, kind], span, chunk.text_no
            token_offset = global_positions[-1]

    def _contenders(self, tokens: TokenizedPassages, min_score: float) -> np.ndarray:
        """Return `first` and `stop` of all candidate entities, pruning those whose upper bound is below `min_score`.

        The bound uses the maximum weights for mixed templates and exact weights for all others.
        Exact weights are looked up once per token or distinct sequence of forms, rather than once per segment.
        """

        def score_templates(
            first: np.ndarray, length: int, template_ids: Sequence[int]
        ) -> np.ndarray:
            return self.scores(
                self.feature_rows(
                    tokens.features_of(first, first + length, template_ids)
                )
            )

        token_features = tokens.traits
        positions = np.arange(len(tokens.owner))
        mixed_bound = sum(
            self.weights[:-1][self.templates == template_id].max(axis=0, initial=0)
            for template_id in _MIXED
        )
        start_scores = score_templates(positions, 1, _OPENING) + mixed_bound
        end_scores = score_templates(positions, 1, _CLOSING)
        end_scores[token_features.can_close == 0] = -np.inf
        form_ids, _ = pd.factorize(
            _combine_hashes(
                token_features.shape,
                token_features.outline,
                token_features.mark,
                token_features.digits,
                tokens.glued,
            )
        )
        candidates, first = [np.empty((2, 0), np.int64)], np.flatnonzero(
            token_features.can_open
        )
        sequence_ids = np.zeros_like(first)
        for length in range(1, MAX_ENTITY_TOKENS + 1):
            within_line = first + length <= tokens.line_stop[first]
            first, last = first[within_line], first[within_line] + length - 1
            sequence_ids, unique_sequences = pd.factorize(
                sequence_ids[within_line] * len(form_ids) + form_ids[last]
            )
            representative_starts = np.empty(len(unique_sequences), np.int64)
            representative_starts[sequence_ids] = first
            upper_bounds = score_templates(representative_starts, length, _FORM).take(
                sequence_ids, axis=0
            )
            upper_bounds += start_scores.take(first, axis=0)
            upper_bounds += end_scores.take(last, axis=0)
            candidate_starts = first[
                np.unique(
                    np.flatnonzero(upper_bounds > min_score - _SCORE_TOLERANCE)
                    // len(self.kinds)
                )
            ]
            candidates.append(np.stack([candidate_starts, candidate_starts + length]))
        return np.hstack(candidates)


def viterbi_decode(segments: Iterable[tuple], transitions: np.ndarray) -> list[tuple]:
    """Return the non-overlapping segments with the highest total score, using the Viterbi algorithm.

    `segments` must be sorted tuples that start with `(first, stop, kind, score)`. A later path replaces an
    earlier one only if it scores strictly higher. Ties therefore favor outside tokens, then the entity
    that ends first, then the longer entity, then the lower kind index.
    """
    # A path is (total score, last segment, previous path). `best_outside` is the best one ending in an outside token.
    best_outside, paths_by_stop, get_total = (
        (0.0, None, None),
        defaultdict(dict),
        itemgetter(0),
    )

    def flush_paths_before(position: float) -> tuple:
        completed_paths = (
            path
            for stop in sorted(paths_by_stop)
            if stop < position
            for path in paths_by_stop.pop(stop).values()
        )
        return max([best_outside, *completed_paths], key=get_total)

    for segment in segments:
        first, stop, kind, score = segment[:4]
        best_outside = flush_paths_before(first)
        adjacent_paths = [
            (path[0] + transitions[prev_kind, kind], path)
            for prev_kind, path in paths_by_stop[first].items()
        ]
        total, prev_path = max(
            [(best_outside[0], best_outside), *adjacent_paths], key=get_total
        )
        extended_path = (total + score, segment, prev_path)
        paths_by_stop[stop][kind] = max(
            paths_by_stop[stop].get(kind, extended_path), extended_path, key=get_total
        )

    best_segments, (_, segment, prev_path) = [], flush_paths_before(np.inf)
    while segment:
        best_segments.append(segment)
        _, segment, prev_path = prev_path
    return best_segments[::-1]


def _split_into_chunks(text_idx: int, text: str) -> Iterator[_TextChunk]:
    """Split at token boundaries, with right context for a maximum-length entity plus two lookahead tokens."""
    start, left_context = 0, ""
    while start < len(text):
        token_ends = [
            token.end()
            for token in islice(
                _TOKEN.finditer(text, start + CHUNK_CHARS), MAX_ENTITY_TOKENS + 2
            )
        ]
        stop, context_stop = (
            (token_ends[0], token_ends[-1]) if token_ends else (len(text), len(text))
        )
        chunk_range = range(len(left_context), len(left_context) + stop - start)
        yield _TextChunk(
            text_idx, start, chunk_range, left_context + text[start:context_stop]
        )
        start, left_context = stop, (
            _left_context(left_context + text[start:stop]) if stop < len(text) else ""
        )


def _left_context(prefix: str) -> str:
    """Return the feature context of a prefix ending in a token: its last two tokens and the two nearest earlier words."""
    reversed_prefix = prefix[::-1]
    *_, second_last = islice(_TOKEN.finditer(reversed_prefix), 2)
    words = (
        word[0]
        for word in islice(_WORD.finditer(reversed_prefix, second_last.end()), 2)
    )
    return " ".join([reversed_prefix[: second_last.end()], *words])[::-1]


def train_span_model(examples: Sequence[tuple[str, Sequence[Span]]]) -> SpanModel:
    """Maximize the conditional likelihood of the gold spans with AdaGrad. Spans that are not candidates are skipped."""
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    if not kinds:
        raise ValueError("The examples hold no span to learn from.")
    batches = [
        examples[start : start + _BATCH_PASSAGES]
        for start in range(0, len(examples), _BATCH_PASSAGES)
    ]
    candidate_batches = [
        CandidateSpans([text for text, _ in batch]) for batch in batches
    ]
    label_batches = [
        _gold_labels(candidates, batch, kinds)
        for candidates, batch in zip(candidate_batches, batches, strict=True)
    ]
    all_features = np.concatenate(
        [candidates.features for candidates in candidate_batches]
    )
    features, first_indices, counts = np.unique(
        all_features, return_index=True, return_counts=True
    )
    features, templates = pd.Index(features[counts > 1]), first_indices[
        counts > 1
    ] % len(_FEATURE_TEMPLATES)
    weights = np.zeros((len(features) + 1, len(kinds)))
    transitions = np.zeros((len(kinds), len(kinds)))
    model = SpanModel(kinds, features, templates, weights, transitions)

    training_batches = [
        (x, model.feature_rows(x.features), labels)
        for x, labels in zip(candidate_batches, label_batches, strict=True)
    ]
    parameters = (model.weights[:-1], model.transitions)
    squared_grad_sums = [np.ones_like(parameter) for parameter in parameters]
    for candidates, weight_rows, labels in training_batches * _EPOCHS:
        marginals, expected_transitions = compute_marginals(
            candidates, model.scores(weight_rows), model.transitions
        )
        errors = np.repeat(labels - marginals, weight_rows.shape[1], axis=0)
        weight_gradients = np.column_stack(
            [
                np.bincount(weight_rows.ravel(), error, len(features) + 1)
                for error in errors.T
            ]
        )
        gradients = (
            weight_gradients[:-1],
            _gold_transition_counts(candidates, labels) - expected_transitions,
        )
        for parameter, squared_grad_sum, gradient in zip(
            parameters, squared_grad_sums, gradients, strict=True
        ):
            squared_grad_sum += gradient**2
            parameter += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model


def compute_marginals(
    candidates: CandidateSpans, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get each candidate's marginal probability per kind and the expected transition counts.

    The tables are indexed by position, passage and label, where label 0 is "outside". Short passages
    are padded with outside tokens, which does not affect the probabilities.
    """
    passage_offsets = candidates.offsets[candidates.passage]
    passage_ids = candidates.passage
    first = candidates.first - passage_offsets
    stop = candidates.stop - passage_offsets
    max_length = np.diff(candidates.offsets).max()
    padded_transitions = np.pad(transitions, ((1, 0), (1, 0)))
    alpha_end, alpha_start, beta_start, beta_end = np.full(
        (4, max_length + 1, len(candidates.offsets) - 1, len(padded_transitions)),
        -np.inf,
    )

    alpha_end[0, :, 0] = beta_start[max_length, :, 0] = beta_end[max_length] = 0
    for position in range(max_length):
        alpha_start[position] = _log_matmul(alpha_end[position], padded_transitions)
        alpha_end[position + 1, :, 0] = alpha_start[position, :, 0]
        active = np.flatnonzero(first == position)
        target = (stop[active], passage_ids[active], slice(1, None))
        alpha_end[target] = np.logaddexp(
            alpha_end[target],
            alpha_start[position, passage_ids[active], 1:] + scores[active],
        )
    for position in range(max_length, 0, -1):
        beta_start[position - 1, :, 0] = beta_end[position, :, 0]
        active = np.flatnonzero(stop == position)
        target = (first[active], passage_ids[active], slice(1, None))
        beta_start[target] = np.logaddexp(
            beta_start[target],
            beta_end[position, passage_ids[active], 1:] + scores[active],
        )
        beta_end[position - 1] = _log_matmul(
            beta_start[position - 1], padded_transitions.T
        )

    log_partition = beta_end[0, :, :1]
    marginals = np.exp(
        alpha_start[first, passage_ids, 1:]
        + scores
        + beta_end[stop, passage_ids, 1:]
        - log_partition[passage_ids]
    )
    transition_log_probs = (
        (alpha_end - log_partition)[..., 1:, None]
        + transitions
        + beta_start[..., None, 1:]
    )
    return marginals, np.exp(transition_log_probs).sum(axis=(0, 1))


class _TokenFeatures(NamedTuple):
    """Per-token features. `outline` encodes the case pattern or punctuation mark, and `shape` adds a number's length."""

    word: int
    shape: int
    outline: int
    mark: int
    digits: int
    is_lower: bool
    is_break: bool
    can_open: bool
    can_close: bool


def _featurize_tokens(tokens: Sequence[str]) -> np.ndarray:
    """Return a feature-by-token matrix. Most tokens are short words that differ only in `word` and case."""

    def map_tokens(func: Callable, dtype: type = bool) -> np.ndarray:
        return np.fromiter(map(func, tokens), dtype, len(tokens))

    is_title = map_tokens(str.istitle)
    is_plain = (
        map_tokens(str.isalpha)
        & (map_tokens(str.islower) | is_title)
        & (map_tokens(len, int) < _KEY_LENGTH)
    )
    is_plain &= ~map_tokens(GIVEN_NAMES.__contains__)
    features = np.array(
        [_featurize_token("a"), _featurize_token("Aa")], np.uint64
    ).take(is_title, axis=0)
    features[:, 0] = np.fromiter(
        map(zlib.crc32, map(str.encode, map(str.lower, tokens))), np.uint64, len(tokens)
    )
    for idx in np.flatnonzero(~is_plain):
        features[idx] = _featurize_token(tokens[idx])
    return features.T


def _featurize_token(token: str) -> _TokenFeatures:
    # A random key may contain no digits, but it still has more uppercase letters than a word or camel-case name.
    is_random_key = (
        _KEY_LENGTH <= len(token) < 4 * sum(map(str.isupper, token))
        and not token.isupper()
    )
    if token.isalpha() and not is_random_key:
        word, outline = token.lower(), (
            "Aa" if token.istitle() else "A" if token.isupper() else "a"
        )
        shape = outline
    elif token.isalnum():
        outline = "9" if token.isdigit() else "A9" if token.isupper() else "a9"
        word = shape = (
            f"{outline}:{min(len(token), 20) if token.isdigit() else min(len(token) // 4, 5)}"
        )
    else:
        word = shape = outline = token
    if len(token) >= _KEY_LENGTH and token.isupper():
        word = token[:4]
    if token in GIVEN_NAMES:
        word = shape = "<given name>"
    hashes = [
        zlib.crc32(text.encode())
        for text in (word, shape, outline, "" if token.isalnum() else token)
    ]
    num_digits = sum(map(str.isdigit, token))
    is_word = token.isalnum()
    return _TokenFeatures(
        *hashes,
        num_digits,
        outline == "a",
        token == "\n",
        is_word or token in "(+",
        is_word,
    )


def _combine_hashes(*arrays: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(arrays[0]), np.uint64)
    for values in arrays:
        hashes = (hashes + values.astype(np.uint64)) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _log_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    row_max = rows.max(axis=1, keepdims=True)
    return row_max + np.log(np.exp(rows - row_max) @ np.exp(matrix))


def _gold_labels(
    candidates: CandidateSpans,
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: list[str],
) -> np.ndarray:
    labels = np.zeros((len(candidates.first), len(kinds)))
    starts = candidates.starts[candidates.first]
    ends = candidates.ends[candidates.stop - 1]
    for passage_id, (_, spans) in enumerate(examples):
        for span in spans:
            labels[
                (candidates.passage == passage_id)
                & (starts == span.start)
                & (ends == span.end),
                kinds.index(span.kind),
            ] = 1
    return labels


def _gold_transition_counts(
    candidates: CandidateSpans, labels: np.ndarray
) -> np.ndarray:
    entities = np.flatnonzero(labels.any(axis=1))
    same_passage = candidates.passage[entities, None] == candidates.passage[entities]
    return (
        labels[entities].T
        @ (
            (candidates.stop[entities, None] == candidates.first[entities])
            & same_passage
        )
        @ labels[entities]
    )
