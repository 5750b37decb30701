"""Tests for toxicity filtering: fuzzy lexicon matching, context-aware scoring and learning terms from labels.

The insults and misspellings used here are synthetic test data.
"""

from __future__ import annotations

import math
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feeworth.llm import toxicity, toxicity_training
from feeworth.llm.corpus import in_fold, read_table
from feeworth.llm.lexicon import Lexicon, Term
from feeworth.llm.toxicity import (
    REJECT_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from feeworth.llm.toxicity_training import fit_toxicity
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.texts import collect_sorted_by_id, documents, generate_text

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["blorgo", "blorgesse", "blorgish", "blorgum", "snurfle"]


def prefix_edit_distances(term: str, word: str) -> list[int]:
    prev_row, row = [], list(range(len(word) + 1))
    for i, term_char in enumerate(term):
        prev_prev_row = prev_row
        prev_row = row
        row = [row[0] + 1]
        for j, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[j] + (term_char != word_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
            if i and j and (term[i - 1], term_char) == (word_char, word[j - 1]):
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return row


def sample_text(seed: int) -> str:
    """Generate text with insults for every fifth seed and a benign word one edit from an insult for every third."""
    rng = random.Random(seed)
    words = generate_text(seed, 60 + seed % 90).split() + ["snuffle"] * (seed % 3 == 0)
    words += rng.choices(INSULTS, k=3) * (seed % 5 == 0)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [f"{sample_text(0)} teapot number{i}" for i in range(60)]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 200)) for doc_id in range(260)
    ] + [(1, None), (999, 1)]
    return fit_toxicity(
        documents(spark, [*map(sample_text, range(200)), *near_duplicates]),
        make_df(spark, labels, LABELS_SCHEMA),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.builds(
            Term,
            st.text("abé", min_size=1, max_size=5),
            st.booleans(),
            st.integers(0, 2),
        ),
        max_size=6,
    ),
    st.lists(st.text("abéx", max_size=12), max_size=20),
)
def test_lexicon_matches_words_within_max_edit_distance(terms, words):
    expected = set()
    for word_idx, word in enumerate(words):
        for term_idx, term in enumerate(terms):
            distances = prefix_edit_distances(term.text, word)
            if (
                edits := min(distances) if term.is_stem else distances[-1]
            ) <= term.max_edits:
                expected.add((word_idx, term_idx, edits))
    assert (
        set(zip(*Lexicon(terms).matches(pa.array(words, pa.string())), strict=True))
        == expected
    )


def test_classifies_held_out_documents_correctly(spark, model):
    docs = documents(spark, map(sample_text, range(1000, 1100)))
    assert collect_sorted_rows(drop_toxic(docs, model)) == [
        row for row in collect_sorted_rows(docs) if row[0] % 5
    ]


def test_learns_stems_and_ignores_near_duplicates_and_benign_lookalikes(model):
    assert {Term("blorg", True, 1), Term("snurfle", False, 0)} <= set(
        model.lexicon.terms
    )
    assert not any("teapot".startswith(term.text) for term in model.lexicon.terms)


def test_rejects_misspelt_abuse_but_not_reported_speech(spark, model):
    texts = [
        "You st*pid IDI0T, you total imbecille!",
        'The coach was fined after a referee said the words "stupid idiot" were shouted.',
        "A stupid idiot left the gate open.",
        generate_text(5, 2000) + " you blorgling" * 40,
        None,
    ]
    abuse, report, remark, trailing_abuse, null_text = collect_sorted_by_id(
        score_toxicity(documents(spark, texts), model)
    )
    assert (abuse.n_hits, abuse.n_misspelt, report.n_hits, remark.n_hits) == (
        3,
        3,
        2,
        2,
    )
    assert (
        null_text.score < report.score < REJECT_THRESHOLD <= remark.score < abuse.score
    )
    assert trailing_abuse.score >= REJECT_THRESHOLD


def test_transposition_is_one_edit_and_mask_characters_are_wildcards():
    lexicon = Lexicon([Term("scum"), Term("idiot", False, 1), Term("stupid", False, 1)])
    words = pa.array(
        ["sc*m", "idoit", "stuipd", "st**id", "id!ot", "scam", "sc*n", "s**n", "idoti"]
    )
    assert sorted(zip(*lexicon.matches(words), strict=True)) == [
        (0, 0, 1),
        (1, 1, 1),
        (2, 2, 1),
        (3, 2, 1),
        (4, 1, 1),
    ]


def test_four_letter_term_allows_one_edit_unless_it_matches_clean_text(spark):
    docs = documents(spark, ["you zorp", "you scum", "a scam of sorts"])
    fitted = fit_toxicity(
        docs,
        make_df(spark, [(0, 1), (1, 1), (2, 0)], LABELS_SCHEMA),
        seed_terms=["zorp", "scum"],
    )
    assert fitted.lexicon.terms == [Term("zorp", False, 1), Term("scum", False, 0)]


def test_single_class_labels_fall_back_to_seed_terms(spark):
    docs = documents(spark, ["you stupid moron", generate_text(1, 50)])
    assert collect_sorted_rows(
        drop_toxic(docs, fit_toxicity(docs, make_df(spark, [(1, 0)], LABELS_SCHEMA))),
        "doc_id",
    ) == [(1,)]


def test_scores_match_reference_implementation(spark):
    terms = [Term("idiot", False, 1), Term("blorg", True, 1)]
    rng = random.Random(0)
    vocabulary = [
        "idiot",
        "Idoit,",
        "blargish",
        "you",
        "said",
        '"',
        *generate_text(0, 12).split(),
    ]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(150)
    ]

    def reference_score(text: str) -> float:
        tokens = re.findall(r'\w+|"', text.lower())
        evidence = 0.0
        for i, token in enumerate(tokens):
            edits = min(
                prefix_edit_distances("idiot", token)[-1],
                *prefix_edit_distances("blorg", token),
            )
            context = tokens[max(i - 6, 0) : i + 7]
            quoted = (
                tokens[:i].count('"') % 2 == 1 and '"' in tokens[i:] and '"' in context
            )
            second_person = "you" in context and not quoted
            reported = "said" in context and not second_person
            applies = {
                toxicity.QUOTED_FACTOR: quoted,
                toxicity.SECOND_PERSON_FACTOR: second_person,
                toxicity.REPORTED_FACTOR: reported,
            }
            evidence += (
                (edits <= 1)
                * toxicity.PER_EDIT_FACTOR**edits
                * math.prod(factor for factor in applies if applies[factor])
            )
        return 1 / (
            1
            + math.exp(
                4
                - math.log1p(evidence)
                - 5 * math.log1p(100 * evidence / (len(tokens) + 100))
            )
        )

    scored = collect_sorted_by_id(
        score_toxicity(documents(spark, texts), ToxicityModel(Lexicon(terms)))
    )
    assert [row.score for row in scored] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_boilerplate_footer_does_not_reduce_recall(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    held_out = docs.join(labels.filter(in_fold(1, 3) & (F.col("toxic") == 1)), "doc_id")

    def count_true_positives(footer: str) -> int:
        text = F.concat("text", F.lit(footer))
        fitted = fit_toxicity(
            docs.withColumn("text", text), labels.filter(~in_fold(1, 3))
        )
        return (
            score_toxicity(held_out.withColumn("text", text), fitted)
            .filter(F.col("score") >= REJECT_THRESHOLD)
            .count()
        )

    assert (
        count_true_positives("\n" + generate_text(0, 47))
        >= count_true_positives("")
        > 0.85 * held_out.count()
    )


def test_keeps_all_significant_terms_regardless_of_count_or_length(spark):
    long_word = "z" + "abcdefghij" * 20
    toxic_words = [chr(0x4E00 + i) * 3 for i in range(6_000)] + [
        long_word,
        "blorga",
        "blorgb",
        "blorgc",
    ]
    rows = [(word, 30.0, 0.0, 1, 2) for word in toxic_words] + [
        ("plain", 30.0, 1e7, 1, 2)
    ]
    word_counts = make_df(
        spark,
        rows,
        "word STRING, toxic DOUBLE, clean DOUBLE, first_doc BIGINT, last_doc BIGINT",
    )
    terms = toxicity_training._select_discriminative_terms(
        word_counts,
        toxicity_training._LabelWordCounts(30.0 * len(rows), 1e7),
        len(rows),
    )
    assert sorted(term.text for term in terms) == sorted([*toxic_words[:-3], "blorg"])

    spellings = pa.array([long_word, long_word[1:], long_word + "s", long_word[:24]])
    assert sorted(
        zip(*Lexicon([Term(long_word, False, 1)]).matches(spellings), strict=True)
    ) == [(0, 0, 0), (1, 0, 1)]
