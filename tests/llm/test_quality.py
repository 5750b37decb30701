"""Test quality metrics against a reference implementation, and per-group adaptive thresholds."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feeworth.llm import quality
from feeworth.llm.corpus import TABLE_SCHEMAS, WORD_PATTERN
from feeworth.llm.quality import (
    adaptive_thresholds,
    drop_low_quality,
    measure_texts,
    quality_verdicts,
    sketch_signals,
)
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.texts import documents, generate_text


def reference_metrics(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(char in "#*$%&|<>" for char in text), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_markup_text(seed: int) -> str:
    return " ".join(
        f"<{word}>" if i % 3 == 0 else word
        for i, word in enumerate(generate_text(seed, 90).split())
    )


def mixed_sources(spark):
    texts = [("news", generate_text(n, 90)) for n in range(120)] + [
        ("code", make_markup_text(n)) for n in range(110)
    ]
    texts += [
        ("news", make_markup_text(500)),
        ("news", generate_text(501, 90).upper()),
        ("news", generate_text(502, 20)),
    ]
    rows = [
        (doc_id, text, "north", source, None)
        for doc_id, (source, text) in enumerate(texts)
    ]
    rows += [
        (300, generate_text(503, 90), "north", "tiny", None),
        (301, generate_text(504, 90).upper(), None, None, None),
    ]
    return make_df(spark, rows, TABLE_SCHEMAS["documents"])


def test_metrics_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "ab",
        "😀",
        "#|",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(80)]
    texts += [
        "",
        "a a a",
        "a a a a",
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(1, 50) + " x" * 50,
        generate_text(1, 50) + " x" * 51,
    ]
    columns = [
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)]
    assert (
        collect_sorted_rows(measure_texts(documents(spark, texts)), *columns)
        == expected
    )


def test_hash_collisions_are_not_counted_as_repeats(spark):
    unique_words_text = " ".join(map(str, range(400_000)))
    assert (
        measure_texts(documents(spark, [unique_words_text])).first().n_repeat_words == 0
    )


def test_thresholds_adapt_to_each_source(spark):
    docs = mixed_sources(spark)
    rejected = dict(
        collect_sorted_rows(
            quality_verdicts(docs).filter("NOT kept"), "doc.doc_id", "failed_rules"
        )
    )
    assert "symbols" in rejected.pop(230)
    assert rejected == {231: ["capitals"], 232: [], 301: ["capitals"]}
    assert collect_sorted_rows(drop_low_quality(docs)) == [
        row for row in collect_sorted_rows(docs) if row[0] not in (230, 231, 232, 301)
    ]


def test_merged_batch_sketches_match_full_dataset_thresholds(spark):
    metrics_df = measure_texts(mixed_sources(spark))
    odd_sketches, even_sketches = (
        sketch_signals(metrics_df.filter(f"doc.doc_id % 2 = {parity}"))
        for parity in (1, 0)
    )
    merged_df, full_df = (
        adaptive_thresholds(sketches)
        for sketches in (odd_sketches.union(even_sketches), sketch_signals(metrics_df))
    )
    assert dict(merged_df.collect()) == dict(full_df.collect())


def test_thresholds_and_verdicts_match_exact_quantiles(spark):
    rng = random.Random(1)
    uppercase_probs = [rng.betavariate(2, 12) for _ in range(300)] + [
        0.6,
        0.75,
        0.9,
        0.99,
    ]
    texts = [
        "".join(x.upper() if rng.random() < p else x for x in generate_text(i, 70))
        for i, p in enumerate(uppercase_probs)
    ]
    ratios = np.array(
        [sum(map(str.isupper, text)) / len(text.replace(" ", "")) for text in texts]
    )
    median, p85 = np.quantile(ratios, [0.5, 0.85], method="inverted_cdf")
    threshold = p85 + 4 * (p85 - median)
    tolerance = 0.01 * (5 * p85 + 4 * median)

    docs = documents(spark, texts)
    thresholds = adaptive_thresholds(sketch_signals(measure_texts(docs))).first().fences
    assert thresholds["capitals"].high == pytest.approx(threshold, abs=tolerance)
    keep_mask = np.array(
        [
            kept
            for _, kept in collect_sorted_rows(
                quality_verdicts(docs), "doc.doc_id", "kept"
            )
        ]
    )
    assert (
        keep_mask[ratios < threshold - tolerance].all()
        and not keep_mask[ratios > threshold + tolerance].any()
        and not keep_mask.all()
    )


def test_value_at_threshold_passes(spark, monkeypatch):
    def stub_thresholds(sketches, min_docs):
        upper_bounds = {
            name: 0.25 if name == "capitals" else 99 for name in quality.SIGNALS
        }
        map_entries = ", ".join(
            f"'{name}', struct(0D AS low, {high}D AS high)"
            for name, high in upper_bounds.items()
        )
        return (
            sketches.select("group")
            .distinct()
            .withColumn("fences", F.expr(f"map({map_entries})"))
        )

    monkeypatch.setattr(quality, "adaptive_thresholds", stub_thresholds)
    boundary_text = " ".join(f"A{i:03}" for i in range(60))
    verdicts = quality_verdicts(documents(spark, [boundary_text, boundary_text + " B"]))
    assert collect_sorted_rows(verdicts, "doc.doc_id", "kept") == [
        (0, True),
        (1, False),
    ]
