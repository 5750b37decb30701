"""Test that packing follows the sum-of-squares rule, preserves all tokens and is independent of partitioning."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feeworth.llm import packing
from feeworth.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from feeworth.llm.queries import default_tokenizer_path
from feeworth.llm.tokenizing import TextEncoder
from tests.helpers import collect_sorted_rows
from tests.llm.texts import documents, generate_text

TEXTS = [None, "", " \n", "It's  <|endoftext|> ΣΑΣ e\u0301\xa0x", generate_text(0, 900)]
TEXTS += [generate_text(n, n % 40) for n in range(200)]


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return TextEncoder(path), Tokenizer.from_file(path)


@settings(deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \t\n\x0b\x1c\x85\xa0'sdA1.!\u0301Σİé")
            | st.characters(codec="utf-8")
        )
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(encoders, texts):
    encode, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert list(map(ids_of, encode(pa.array(texts, pa.string())))) == expected


def test_unicode_letter_encoding_matches_tokenizer(encoders):
    encode, tokenizer = encoders
    text = " ".join(
        f"{letter}a{letter}." for letter in map(chr, range(0x3100)) if letter.isalpha()
    )
    assert (
        ids_of(encode(pa.array([text]))[0])
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@given(st.lists(st.integers(0, 3), min_size=11, max_size=11), st.integers(1, 12))
def test_best_level_minimizes_sum_of_squares(counts, length):
    packer = SumOfSquaresPacker(capacity=12, slack=0)
    packer.windows_at_level[1:12] = counts

    def compute_sum_of_squares(level: int) -> int:
        updated_counts = [0, *counts, 0]
        updated_counts[level] -= 1
        updated_counts[level + length] += 1
        return sum(count**2 for count in updated_counts[1:12])

    feasible_levels = [
        level for level in range(12 - length, -1, -1) if level == 0 or counts[level - 1]
    ]
    assert packer.best_level(length) == min(feasible_levels, key=compute_sum_of_squares)


def test_packing_splits_few_documents_with_minimal_padding():
    rng = random.Random(1)
    lengths = [rng.randint(1, 256) for _ in range(5000)]
    windows = list(
        SumOfSquaresPacker(256, 0).pack(
            Piece(i, 0, n, bytes(4 * n)) for i, n in enumerate(lengths)
        )
    )
    assert len(windows) == -(-sum(lengths) // 256)
    # Naive concatenation would split a document at nearly every window boundary.
    assert sum(map(len, windows)) - len(lengths) < len(windows) / 4


def test_sum_of_squares_rule_holds_across_lane_with_many_open_windows():
    lengths = [7] * (packing.DOCS_PER_LANE * 3 // 4) + [3] * (
        packing.DOCS_PER_LANE * 3 // 4
    )
    windows = SumOfSquaresPacker(10, 0).pack(
        Piece(i, 0, n, bytes(4 * n)) for i, n in enumerate(lengths)
    )
    assert [[piece.length for piece in window] for window in windows] == [[7, 3]] * (
        len(lengths) // 2
    )


def test_pieces_reconstruct_all_documents_and_sequences(spark, scattered):
    pieces = pack_documents(
        documents(spark, TEXTS),
        default_tokenizer_path(),
        capacity=64,
        slack=1,
        docs_per_lane=50,
    )
    rows = pieces.collect()
    tokens_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        assert (row.start, row.length) == (
            len(tokens_by_doc[row.doc_id]),
            len(ids_of(row.ids)),
        )
        tokens_by_doc[row.doc_id] += ids_of(row.ids)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (row.offset, row.doc_tokens) == (
            len(sequences[row.sequence_id]),
            len(tokens_by_doc[row.doc_id]),
        )
        sequences[row.sequence_id] += ids_of(row.ids)

    encodings = Tokenizer.from_file(default_tokenizer_path()).encode_batch(
        [x or "" for x in TEXTS], add_special_tokens=False
    )
    assert tokens_by_doc == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in enumerate(encodings)
    }
    assert sum(map(len, sequences.values())) > 0.97 * 64 * len(sequences)
    assembled = {
        row.sequence_id: ids_of(row.ids)
        for row in assemble_sequences(pieces, 64, pad_id=9).collect()
    }
    assert assembled == {
        sequence_id: ids + [9] * (64 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_sequences_do_not_depend_on_partitioning(spark):
    docs = documents(spark, TEXTS)
    packed_dfs = [
        pack_documents(df, default_tokenizer_path(), 64, docs_per_lane=30)
        for df in (docs, docs.repartition(9))
    ]
    assert collect_sorted_rows(packed_dfs[0]) == collect_sorted_rows(packed_dfs[1])
