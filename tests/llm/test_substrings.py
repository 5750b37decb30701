"""Test seed-and-extend substring deduplication against a brute-force comparison of all windows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from feeworth.llm.substrings import find_repeated_spans, remove_repeats, winnow
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.texts import collect_sorted_by_id, documents, generate_text


def reference_kept_words(texts: list[str], width: int) -> list[list[str]]:
    seen_windows, kept_words = set(), []
    for words in (text.split() for text in texts):
        removed_positions = set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in seen_windows:
                removed_positions.update(range(i, i + width))
            seen_windows.add(tuple(words[i : i + width]))
        kept_words.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return kept_words


def make_overlapping_texts(seed: int, width: int) -> list[str]:
    """Generate texts from random words, runs of one or two words, and roughly window-sized slices of earlier texts."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 3 * width)]
    for _ in range(120):
        words = []
        for _ in range(rng.randint(0, 4)):
            source = rng.choice(texts).split()
            length = rng.randint(width - 3, 2 * width)
            start = rng.randint(0, max(len(source) - length, 0))
            new_words = rng.choices("abcdef", k=length)
            words += rng.choice(
                [source[start : start + length]] * 4
                + [new_words, new_words[:1] * length, new_words[:2] * length]
            )
        texts.append(" ".join(words))
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("min_words", "seed_words"), [(20, 8), (6, 2), (5, 5)])
def test_remove_repeats_matches_brute_force(spark, scattered, min_words, seed_words):
    texts = make_overlapping_texts(seed_words, min_words)
    rows = collect_sorted_by_id(
        remove_repeats(documents(spark, texts), min_words, seed_words)
    )
    assert [row.text.split() for row in rows] == reference_kept_words(texts, min_words)
    for row, text in zip(rows, texts, strict=True):
        assert (row.n_words, row.n_removed) == (
            len(text.split()),
            sum(end - start for start, end in row.repeats),
        )
        assert all(end - start >= min_words for start, end in row.repeats)


def test_preserves_remaining_whitespace_and_ignores_repeats_below_min_words(spark):
    passage = generate_text(1, 25).split()
    texts = [
        " ".join(passage),
        "Title\n\n" + "\t".join(passage) + " the  end\n",
        " ".join(passage[3:22]),
    ]
    rows = collect_sorted_by_id(remove_repeats(documents(spark, texts)))
    assert [row.text for row in rows] == [texts[0], "Title\n\nthe  end\n", texts[2]]
    assert [tuple(repeat) for repeat in rows[1].repeats] == [(1, 26)]


def test_duplicate_rows_count_as_one_document_and_null_ids_are_not_matched(spark):
    text = generate_text(2, 30)
    docs = make_df(
        spark,
        [(None, text), (1, text), (1, text), (2, text), (2, "other")],
        "doc_id BIGINT, text STRING",
    )
    assert collect_sorted_rows(remove_repeats(docs), "doc_id", "n_removed") == [
        (None, 0),
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 30),
    ]


def test_match_count_scales_linearly_with_duplicates(spark):
    text = generate_text(3, 200)
    num_anchors = len(winnow(pa.array([text]), 20, 8).hash)
    assert num_anchors < 200 / 5
    assert (
        find_repeated_spans(documents(spark, [text] * 300)).count() == 299 * num_anchors
    )
