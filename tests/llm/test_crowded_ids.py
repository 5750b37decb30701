"""Test that skewed IDs give the same results as regular IDs without sending all their rows to a single task."""

from __future__ import annotations

from collections import Counter

import pytest

from feeworth.llm import corpus
from feeworth.llm.corpus import split_skewed_ids
from feeworth.llm.packing import pack_documents
from feeworth.llm.queries import default_tokenizer_path
from feeworth.llm.simhash import drop_near_duplicates
from feeworth.llm.substrings import find_repeated_spans, remove_repeats
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.texts import generate_text

PASSAGE = generate_text(0, 30)
REGULAR_ROWS = [
    (1, PASSAGE, "web"),
    (2, generate_text(2, 30), "web"),
    (2, generate_text(2, 30), "web"),
    (9, generate_text(107, 25), "web"),
]
SKEWED_ROWS = [
    *[(5, f"{PASSAGE} {generate_text(5, 30)}", f"mirror {i % 7}") for i in range(95)],
    *[
        (7, f"{generate_text(100 + i, 25)} {generate_text(i % 2 - 2, 22)}", "web")
        for i in range(40)
    ],
    *[(None, None, "web")] * 61,
]


@pytest.fixture(scope="module")
def docs(spark):
    return corpus.stored(
        make_df(
            spark,
            REGULAR_ROWS + SKEWED_ROWS,
            "doc_id BIGINT, text STRING, source STRING",
        )
    )


def test_splits_rows_by_id_frequency(docs):
    regular_df, skewed_df = split_skewed_ids(docs)
    assert (
        Counter(collect_sorted_rows(regular_df)),
        Counter(collect_sorted_rows(skewed_df)),
    ) == (Counter(REGULAR_ROWS), Counter(SKEWED_ROWS))


def test_packing_keeps_all_duplicates_and_distributes_them_across_lanes(docs):
    segments = pack_documents(
        docs, default_tokenizer_path(), capacity=512, docs_per_lane=10
    ).collect()
    first_segments = [segment for segment in segments if segment.start == 0]
    assert Counter(segment.doc_id for segment in first_segments) == Counter(
        row[0] for row in REGULAR_ROWS + SKEWED_ROWS
    )
    assert sum(segment.length for segment in segments) == sum(
        segment.doc_tokens for segment in first_segments
    )
    num_lanes = len(REGULAR_ROWS + SKEWED_ROWS) // 10
    assert (
        len(
            {
                segment.sequence_id % num_lanes
                for segment in segments
                if segment.doc_id == 5
            }
        )
        > 4
    )


def test_partial_deduplication_before_shuffle_keeps_the_same_rows(
    docs, monkeypatch, capsys
):
    deduplicated_df = drop_near_duplicates(docs)
    deduplicated_df.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out
    assert collect_sorted_rows(
        deduplicated_df.filter("doc_id = 5 OR doc_id IS NULL"), "doc_id", "source"
    ) == [(None, "web"), (5, "mirror 0")]
    monkeypatch.setattr(corpus, "MAX_ROWS_PER_ID", len(SKEWED_ROWS))
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        drop_near_duplicates(docs)
    )


def test_repeated_spans_are_found_once_per_text_and_removed_from_all_duplicates(docs):
    spans = collect_sorted_rows(
        find_repeated_spans(docs).filter("doc.doc_id = 5"), "start", "end"
    )
    assert 0 < len(spans) == len(set(spans))
    removal_counts = Counter(
        collect_sorted_rows(remove_repeats(docs), "doc_id", "n_removed")
    )
    assert removal_counts == {
        (None, 0): 61,
        (1, 0): 1,
        (2, 0): 2,
        (5, 30): 95,
        (7, 0): 2,
        (7, 22): 38,
        (9, 25): 1,
    }
