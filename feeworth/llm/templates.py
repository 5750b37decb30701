"""Converts texts to templates with typed placeholders and splits the templates into hashed windows.

Matching ignores case and punctuation. Each text is processed at three masking levels: verbatim, with numbers
and units masked, and with names masked as well. Names are detected by capitalization.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feeworth.llm.batches import (
    TokenBatch,
    prefix_sums,
    mix_hashes,
    hash_strings,
    hash_windows,
)

TOKEN_PATTERN = r"\pN+(?:[.,:/]\pN+)*|[\pL\pM]+"
# These scripts have no spaces between words, so each letter and its combining marks form one token.
UNSPACED_SCRIPTS = "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Tham Javanese Balinese".split()
_UNSPACED_LETTER = (
    "(?:" + "|".join(rf"[^\P{{{script}}}\PL]" for script in UNSPACED_SCRIPTS) + r")\pM*"
)

# Words masked as numbers, words masked as units, and stopwords never treated as names even when capitalized.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand""".split()
UNITS = """mm cm km ft mi mg kg lb lbs oz ml mph kph kwh usd eur gbp inch inches foot feet percent celsius fahrenheit
    """.split() + [
    unit + plural
    for unit in """millimeter centimeter meter metre kilometer kilometre yard mile gram kilogram ounce pound ton liter
        litre gallon cup second minute hour day week month year cent dollar euro rupee degree watt volt""".split()
    for plural in ("", "s")
]
NAME_STOPWORDS = """a an the this that these those each every all some i you he she it we they his her its our their there
    how what when where which who why if and but or so then after before in on at of for from to by with as
    is are was were be do does did can will find compute calculate suppose given let""".split()

PLACEHOLDERS = ["<number>", "<unit>", "<name>"]

_HASH_BASE = np.uint64(0xD1342543DE82EF95)
_HASH_BASE_INVERSE = np.uint64(pow(int(_HASH_BASE), -1, 1 << 64))


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for which windows of an item count as contamination. Items under `min_item_tokens` are skipped.

    A contiguous run qualifies if it has at least `min_tokens` tokens or `min_share` of the item's tokens, and at
    least `window` are unmasked. An item with fewer unmasked tokens, but at least one, must match in full. To
    tolerate small edits, two runs of `window` tokens also qualify if together they have `window` unmasked tokens
    and are at most `max_gap` tokens apart. The gap must contain no masked tokens in the item.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_tokens: int = 13
    min_share: float = 0.6
    max_gap: int = 2

    @property
    def anchor_tokens(self) -> int:
        """Length of the anchor, the contiguous prefix that every window starts with."""
        return min(self.min_item_tokens, self.window)


class WindowShape(NamedTuple):
    """A run of `length` tokens, or two such runs with `gap` tokens between them."""

    length: int
    gap: int | None = None

    @property
    def run_starts(self) -> np.ndarray:
        return np.array([0] if self.gap is None else [0, self.length + self.gap])

    @property
    def extent(self) -> int:
        return int(self.run_starts[-1]) + self.length


class MaskedTexts:
    """A batch of texts at one masking level. `is_new` flags the slots that the previous level left unmasked."""

    def __init__(
        self,
        tokens: TokenBatch,
        values: np.ndarray,
        slot_types: np.ndarray,
        is_new: np.ndarray | None,
        anchor: int,
    ):
        self.tokens = tokens
        self.values = values
        self.is_slot = slot_types > 0
        self.is_new = is_new
        self.template = np.where(
            self.is_slot,
            hash_strings(pa.array(["", *PLACEHOLDERS]))[slot_types],
            values,
        )
        self.anchors = hash_windows(self.template, anchor)

    def hashes(self, starts: np.ndarray, shape: WindowShape) -> np.ndarray:
        """Hash the template of each window, excluding any gap tokens."""
        prefix_hashes, inverse_powers = self._prefix_hashes
        hashes = np.zeros(len(starts), np.uint64)
        for run in starts + shape.run_starts[:, None]:
            hashes = mix_hashes(
                hashes
                + (prefix_hashes[run + shape.length] - prefix_hashes[run])
                * inverse_powers[run]
            )
        return hashes

    def describe(self, starts: np.ndarray, shape: WindowShape) -> pa.RecordBatch:
        """Return one record per window that is new at this masking level. `pattern` hashes which slots are equal."""
        positions = (
            starts[:, None]
            + (shape.run_starts[:, None] + np.arange(shape.length)).ravel()
        )
        if self.is_new is not None:
            positions = positions[self.is_new[positions].any(axis=1)]
        starts = positions[:, 0]
        text_idx = self.tokens.text_of(positions[:, 0])

        slot_values = self.values[positions] * self.is_slot[positions]
        sort_order = np.argsort(slot_values, axis=1, kind="stable")
        is_repeat = np.diff(np.take_along_axis(slot_values, sort_order, axis=1)) == 0
        pair_hashes = mix_hashes(
            (sort_order[:, 1:] << 32 | sort_order[:, :-1]).astype(np.uint64)
        )
        runs = (starts - self.tokens.offsets[text_idx])[:, None] + shape.run_starts
        return pa.record_batch(
            {
                "text_no": text_idx,
                "hash": self.hashes(starts, shape).view(np.int64),
                "pattern": (pair_hashes * is_repeat).sum(axis=1).view(np.int64),
                "anchor": self.anchors[starts].view(np.int64),
                "length": np.full(len(starts), shape.length),
                "runs": pa.ListArray.from_arrays(
                    np.arange(len(runs) + 1) * runs.shape[1], runs.ravel()
                ),
                "verbatim": np.full(len(starts), self.is_new is None),
            }
        )

    def room_after(self, starts: np.ndarray) -> np.ndarray:
        """Return the number of tokens from each position to the end of its text."""
        return self.tokens.offsets[self.tokens.text_of(starts) + 1] - starts

    @cached_property
    def _prefix_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.template), base))
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        return prefix_sums(self.template * powers), inverse_powers


def item_windows(texts: pa.Array, rules: MatchRules) -> pa.RecordBatch:
    """Return the windows that count as contamination and contain no shorter qualifying run."""

    def find_windows(masked: MaskedTexts) -> Iterator[tuple[np.ndarray, WindowShape]]:
        offsets = masked.tokens.offsets
        starts = np.arange(len(masked.template))
        sizes = np.diff(offsets)
        words_before = prefix_sums(~masked.is_slot)
        remaining = masked.room_after(starts)
        item_tokens = np.repeat(sizes, sizes)
        item_words = np.repeat(np.diff(words_before[offsets]), sizes)
        remaining[(item_tokens < rules.min_item_tokens) | (item_words == 0)] = 0

        min_length = np.ceil(
            np.minimum(rules.min_tokens, rules.min_share * item_tokens)
        ).astype(np.int64)
        lengths = np.maximum(
            np.searchsorted(words_before, words_before[:-1] + rules.window) - starts,
            min_length,
        )
        needs_full_match = item_words < rules.window
        is_minimal = (lengths == min_length) | ~masked.is_slot
        lengths = np.where(needs_full_match, item_tokens, lengths)
        valid_starts = np.flatnonzero(
            (needs_full_match | is_minimal) & (lengths <= remaining)
        )
        for length in np.unique(lengths[valid_starts]):
            yield valid_starts[lengths[valid_starts] == length], WindowShape(
                int(length)
            )

        for shape in _gapped_shapes(rules):
            candidates = np.flatnonzero(remaining >= shape.extent)
            gap_words = (
                words_before[candidates + shape.length + shape.gap]
                - words_before[candidates + shape.length]
            )
            run_words = (
                words_before[candidates + shape.extent]
                - words_before[candidates]
                - gap_words
            )
            yield candidates[
                (gap_words == shape.gap) & (run_words >= rules.window)
            ], shape

    return _build_window_batch(texts, find_windows, rules)


def document_windows(
    texts: pa.Array,
    rules: MatchRules,
    lengths: Sequence[int],
    hash_filter: Callable[[np.ndarray], np.ndarray],
) -> pa.RecordBatch:
    """Return the runs of the given `lengths` and the gapped windows whose anchor and hash both pass `hash_filter`."""

    def find_windows(masked: MaskedTexts) -> Iterator[tuple[np.ndarray, WindowShape]]:
        candidates = np.flatnonzero(hash_filter(masked.anchors))
        remaining = masked.room_after(candidates)
        for shape in [*map(WindowShape, lengths), *_gapped_shapes(rules)]:
            starts = candidates[remaining >= shape.extent]
            yield starts[hash_filter(masked.hashes(starts, shape))], shape

    return _build_window_batch(texts, find_windows, rules)


def _gapped_shapes(rules: MatchRules) -> list[WindowShape]:
    return [WindowShape(rules.window, gap) for gap in range(rules.max_gap + 1)]


def _build_window_batch(
    texts: pa.Array,
    find_windows: Callable[[MaskedTexts], Iterable[tuple]],
    rules: MatchRules,
) -> pa.RecordBatch:
    tokens = TokenBatch.matching(
        pc.replace_substring_regex(texts, _UNSPACED_LETTER, r" \0 "), TOKEN_PATTERN
    )
    lowered = pc.utf8_lower(tokens.vocabulary)
    values = hash_strings(lowered)[tokens.codes]
    slot_types = _classify_slots(tokens.vocabulary, lowered)[tokens.codes]
    is_name = slot_types == len(PLACEHOLDERS)
    mask_levels = [
        (slot_types * 0, None),
        (slot_types * ~is_name, (slot_types > 0) & ~is_name),
        (slot_types, is_name),
    ]
    variants = (
        MaskedTexts(tokens, values, *level, rules.anchor_tokens)
        for level in mask_levels
    )
    return pa.concat_batches(
        [
            masked.describe(*windows)
            for masked in variants
            for windows in find_windows(masked)
        ]
    )


def _classify_slots(words: pa.Array, lowered: pa.Array) -> np.ndarray:
    """Return each word's 1-based index into `PLACEHOLDERS`, or 0 if the word is never masked."""

    def is_in(word_list: list[str]) -> pa.Array:
        return pc.is_in(lowered, pa.array(word_list))

    is_number = pc.or_(
        pc.utf8_is_numeric(pc.utf8_slice_codeunits(words, 0, 1)), is_in(NUMBER_WORDS)
    )
    conditions = [
        is_number,
        is_in(UNITS),
        pc.and_not(pc.utf8_is_title(words), is_in(NAME_STOPWORDS)),
    ]
    return np.select(
        [condition.to_numpy(zero_copy_only=False) for condition in conditions],
        [1, 2, 3],
    ).astype(np.int8)
