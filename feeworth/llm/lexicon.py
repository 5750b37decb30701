"""Vectorised fuzzy matching of words against a trie of terms, using Levenshtein automata (Schulz and Mihov, 2002).

Each word has an automaton that accepts strings within a small edit distance of it. Its state is one
bitmask per edit distance, where bit j means that the input so far is within that distance of the word's
first j characters (Wu and Manber, 1992). Each step down the trie feeds one character to all active automata.
An edit is an insertion, a deletion, a substitution or a transposition of adjacent characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feeworth.llm.batches import get_bytes_and_offsets

# Automaton states use one bit per character, which limits the trie depth.
MAX_TRIE_DEPTH = 24
MAX_EDITS = 2
# Symbols substituted for letters to obfuscate a word.
MASK_CHARACTERS = "*@$!"


class Term(NamedTuple):
    """A search term that matches within `max_edits` edits. A stem is matched as a word prefix."""

    text: str
    is_stem: bool = False
    max_edits: int = 0


@dataclass
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    term_nos: list[int] = field(default_factory=list)
    most_edits: int = 0


class Lexicon:
    """A trie of `terms`. Whole-word terms can be any length, but only the first MAX_TRIE_DEPTH characters are fuzzy-matched."""

    def __init__(self, terms: Iterable[Term]):
        self.terms = list(terms)
        self._root = _TrieNode()
        self._long_terms = {}
        for term_index, term in enumerate(self.terms):
            is_long = len(term.text) > MAX_TRIE_DEPTH
            if (
                not term.text
                or (is_long and term.is_stem)
                or not 0 <= term.max_edits <= MAX_EDITS
            ):
                raise ValueError(
                    f"{term} is empty, too long for a stem or allows too many edits."
                )
            if is_long:
                self._long_terms[term_index] = Lexicon(
                    [term._replace(text=term.text[:MAX_TRIE_DEPTH])]
                )
                continue
            node = self._root
            for char in term.text:
                node = node.children.setdefault(char, _TrieNode())
                node.most_edits = max(node.most_edits, term.max_edits)
            node.term_nos.append(term_index)

    def matches(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, term index and edit distance of every match, as parallel arrays.

        A word that differs from a term only by MASK_CHARACTERS matches even beyond the term's `max_edits`,
        in which case its distance is reported as 1.
        """
        results = [self._trie_matches(words)]
        for term_index, prefix_lexicon in self._long_terms.items():
            suffix = self.terms[term_index].text[MAX_TRIE_DEPTH:]
            candidates = np.flatnonzero(
                pc.ends_with(words, suffix).to_numpy(zero_copy_only=False)
            )
            word_indices, _, edits = prefix_lexicon.matches(
                pc.utf8_slice_codeunits(words.take(candidates), 0, -len(suffix))
            )
            results.append(
                np.stack(
                    [candidates[word_indices], np.full(len(edits), term_index), edits]
                )
            )
        return tuple(np.hstack(results))

    def _trie_matches(self, words: pa.Array) -> np.ndarray:
        # Upper bound on how far an automaton can advance into its word before the trie ends.
        max_length = (
            min(max((len(term.text) for term in self.terms), default=0), MAX_TRIE_DEPTH)
            + MAX_EDITS
            + 1
        )
        prefixes = pc.utf8_slice_codeunits(words, 0, max_length)
        padded, _ = get_bytes_and_offsets(pc.utf8_rpad(prefixes, max_length, "\0"))
        code_points = (
            np.frombuffer(padded.tobytes().decode().encode("utf-32-le"), "<u4")
            .reshape(-1, max_length)
            .T.copy()
        )
        end_bit = np.uint32(1) << pc.utf8_length(prefixes).to_numpy().astype(np.uint32)

        is_wildcard = np.isin(code_points, [ord(char) for char in MASK_CHARACTERS])
        wildcard_bits = sum(
            row.astype(np.uint32) << pos for pos, row in enumerate(is_wildcard)
        )

        def traverse(
            node: _TrieNode,
            depth: int,
            active: np.ndarray,
            state: np.ndarray,
            transpositions: np.ndarray,
            use_wildcards: bool,
        ) -> Iterator[np.ndarray]:
            for term_index in node.term_nos:
                term = self.terms[term_index]
                accepts = (state if term.is_stem else state & end_bit[active])[
                    : term.max_edits + 1
                ] > 0
                matched = np.flatnonzero(accepts[-1])
                yield np.stack(
                    [
                        active[matched],
                        np.full(len(matched), term_index),
                        accepts[:, matched].argmax(axis=0),
                    ]
                )
            for char, child in node.children.items():
                band = range(
                    max(depth - child.most_edits, 0), depth + child.most_edits + 1
                )
                match_bits = sum(
                    (code_points[pos][active] == ord(char)).astype(np.uint32) << pos
                    for pos in band
                )
                if use_wildcards:
                    match_bits |= wildcard_bits[active]
                prev_state = state[: child.most_edits + 1]
                next_state = _advance_state(prev_state, transpositions, match_bits) & (
                    2 * end_bit[active] - 1
                )
                remaining = np.flatnonzero(next_state[-1])
                if len(remaining):
                    next_transpositions = prev_state[:-1, remaining] & (
                        match_bits[remaining] >> 1
                    )
                    yield from traverse(
                        child,
                        depth + 1,
                        active[remaining],
                        next_state[:, remaining],
                        next_transpositions,
                        use_wildcards,
                    )

        def search(
            active: np.ndarray, state: np.ndarray, use_wildcards: bool
        ) -> np.ndarray:
            results = traverse(
                self._root, 0, active, state, np.zeros_like(state), use_wildcards
            )
            return np.hstack([np.empty((3, 0), np.int64), *results])

        initial_state = np.array(
            [[(2 << edits) - 1] for edits in range(MAX_EDITS + 1)], np.uint32
        ) & (2 * end_bit - 1)
        wildcard_indices = np.flatnonzero(wildcard_bits)
        wildcard_matches = search(
            wildcard_indices, initial_state[:1, wildcard_indices], True
        )
        wildcard_matches[2] = 1
        all_matches = np.hstack(
            [search(np.arange(len(words)), initial_state, False), wildcard_matches]
        )
        return all_matches[
            :,
            np.unique(
                all_matches[0] * len(self.terms) + all_matches[1], return_index=True
            )[1],
        ]


def _advance_state(
    state: np.ndarray, transpositions: np.ndarray, match_bits: np.ndarray
) -> np.ndarray:
    """Advance the automata by one character, either matching it or applying one edit.

    `match_bits` marks the positions of the character in each word. `transpositions` holds the states from
    the previous step where the word has the previous character one position later than expected.
    """
    next_state = (state & match_bits) << 1
    for edits in range(1, len(state)):
        next_state[edits] |= (
            state[edits - 1]
            | (state[edits - 1] | next_state[edits - 1]) << 1
            | (transpositions[edits - 1] & match_bits) << 2
        )
    return next_state
