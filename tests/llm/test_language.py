"""Test code lengths against a byte-by-byte reference coder, and language identification on held-out texts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feeworth.llm import language
from feeworth.llm.language import fit_language_model, identify_languages
from tests.helpers import make_df
from tests.llm.texts import SYLLABLES, collect_sorted_by_id, documents, generate_text

TRAINING_ROWS = [
    (lang, generate_text(seed, 150, lang)) for lang in SYLLABLES for seed in range(4)
]


@pytest.fixture(scope="module")
def labelled(spark):
    return make_df(
        spark,
        [*TRAINING_ROWS, (None, "no label"), ("north", None)],
        "lang STRING, text STRING",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    context_counts = defaultdict(Counter)
    for data in (b"\xff" * order + sample.encode() for sample in training_texts):
        for i in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[i - length : i]][data[i]] += 1
    bits, data = 0.0, b"\xff" * order + text.encode()
    for i in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            byte_counts = {
                byte: n
                for byte, n in context_counts[data[i - length : i]].items()
                if byte not in excluded
            }
            if byte_counts:
                bits -= math.log2(
                    byte_counts.get(data[i], len(byte_counts))
                    / (sum(byte_counts.values()) + len(byte_counts))
                )
            if data[i] in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_across_chunk_boundaries(model, monkeypatch):
    monkeypatch.setattr(language, "CHUNK_BYTES", 50)
    texts = [generate_text(9, 30), "", generate_text(9, 30, "east"), "th 日本 ción\x00"]
    training_sets = [
        [text for lang, text in TRAINING_ROWS if lang == name] for name in model.trees
    ]
    expected = [
        [reference_code_length(samples, text, model.order) for samples in training_sets]
        for text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected, atol=1e-4)


def test_probabilities_sum_to_one_in_each_context(model):
    for context in (b"\xff\xff\xff", b"ing", b" th", b"zzz"):
        windows = (int.from_bytes(context) << 8) + np.arange(256)
        for tree in model.trees.values():
            assert np.exp2(-tree.code_lengths(windows)).sum() == pytest.approx(1)


def test_max_examples_fits_exact_counts_on_sampled_texts_per_language(labelled):
    non_null_df = labelled.dropna()
    capped_model = fit_language_model(non_null_df.union(non_null_df), max_examples=2)
    text = generate_text(9, 30) + generate_text(9, 30, "east")
    for name, bits in zip(
        capped_model.trees, capped_model.code_lengths(pa.array([text]))[0], strict=True
    ):
        pairs = combinations(
            [sample for lang, sample in TRAINING_ROWS if lang == name], 2
        )
        assert pytest.approx(bits, abs=1e-4) in [
            reference_code_length(pair, text, capped_model.order) for pair in pairs
        ]


def test_identifies_held_out_languages_from_full_text(spark, model):
    labels = [lang for lang in SYLLABLES for _ in range(10)]
    texts = [generate_text(100 + i, 8, lang) for i, lang in enumerate(labels)]
    mostly_south = generate_text(1, 300) + " " + generate_text(1, 3000, "south")
    rows = collect_sorted_by_id(
        identify_languages(documents(spark, [*texts, mostly_south]), model)
    )
    assert [row.lang_pred for row in rows] == [*labels, "south"]
    assert all(0.99 < row.score <= 1 for row in rows)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = identify_languages(
        documents(spark, [None, "", " 12, 34! "]), model
    ).collect()
    assert {(row.lang_pred, row.score, row.bits_per_byte) for row in rows} == {
        ("und", 0.0, None)
    }


def test_ties_are_broken_by_language_name(spark):
    tied_model = fit_language_model(
        make_df(
            spark, [("b", "same text"), ("a", "same text")], "lang STRING, text STRING"
        )
    )
    row = identify_languages(documents(spark, ["some text"]), tied_model).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)
