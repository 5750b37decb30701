"""Test MinHash duplicate groups against a brute-force pairwise comparison, including oversized buckets."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feeworth.llm import minhash
from feeworth.llm.minhash import SimilarityConfig, similar_groups
from feeworth.llm.shingles import ShingleSets
from tests.helpers import collect_sorted_rows
from tests.llm.texts import documents, generate_text

BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)


def shingle_set(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_duplicate_groups(texts: list[str | None], width: int = 2) -> list[tuple]:
    shingle_sets, labels = [shingle_set(text, width) for text in texts], list(
        range(len(texts))
    )
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if (
            set_a
            and labels[a] != labels[b]
            and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(labels)
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize("bucket_limit", [minhash.MAX_BUCKET_SIZE, 3])
def test_groups_match_brute_force(spark, bucket_limit):
    texts = [
        apply_random_edits(generate_text(seed % 6, 100), seed % 8, seed)
        for seed in range(90)
    ]
    texts += [numbered_words(7 * step, 7 * step + 100) for step in range(12)]
    texts += [
        f"{generate_text(50, 120)} {generate_text(seed, seed)}"
        for seed in range(0, 80, 2)
    ]
    texts += [
        None,
        "",
        " \n",
        "Word",
        "wORD",
        "word word",
        "Élan vital",
        "élan VITAL",
        "a b a b",
        "b a b",
    ]
    random.Random(0).shuffle(texts)
    assert collect_sorted_rows(
        similar_groups(documents(spark, texts), BIGRAM_SIMILARITY, bucket_limit)
    ) == reference_duplicate_groups(texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        numbered_words(0, 104),
        numbered_words(0, 84),
        numbered_words(1000, 1104),
        numbered_words(1000, 1083),
    ]
    assert collect_sorted_rows(similar_groups(documents(spark, texts))) == [
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 100, 2, True),
        (3, 79, 3, True),
    ]


def test_large_groups_and_shared_boilerplate_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    near_duplicates = [
        apply_random_edits(generate_text(1, 300), 1 + seed % 5, seed)
        for seed in range(600)
    ]
    boilerplate = [
        f"{generate_text(2, 300)} {generate_text(100 + seed, 60)}"
        for seed in range(600)
    ]
    original_verify = minhash._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(minhash, "_verified", verify_spy)
    groups = collect_sorted_rows(
        similar_groups(
            documents(spark, near_duplicates + boilerplate), BIGRAM_SIMILARITY
        ),
        "doc_id",
        "component_id",
    )
    assert groups == [(doc_id, doc_id * (doc_id >= 600)) for doc_id in range(1200)]
    assert sum(pair_counts) < 10 * 1200


def test_half_key_collision_rate_matches_independent_minhashes():
    texts = [
        numbered_words(1000 * pair + shift, 1000 * pair + shift + 90)
        for pair in range(300)
        for shift in (0, 10)
    ]
    keys = ShingleSets.of(pa.array(texts), 1).band_keys(
        2 * BIGRAM_SIMILARITY.half_keys, BIGRAM_SIMILARITY.half_key_minhashes
    )
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    collision_prob = 0.8**BIGRAM_SIMILARITY.half_key_minhashes
    num_keys = keys.shape[1]
    assert collisions.mean() == pytest.approx(num_keys * collision_prob, rel=0.03)
    assert collisions.var() == pytest.approx(
        num_keys * collision_prob * (1 - collision_prob), rel=0.25
    )
    assert (
        2 * (1 - collision_prob) ** BIGRAM_SIMILARITY.half_keys
        <= BIGRAM_SIMILARITY.miss_chance
    )


def test_bitmap_hamming_distance_is_bounded_by_symmetric_difference():
    texts = [
        apply_random_edits(generate_text(3, 400), num_edits, num_edits)
        for num_edits in range(0, 400, 20)
    ]
    bitmaps = ShingleSets.of(pa.array(texts), 2).parities().view(np.uint64)
    for text, bitmap in zip(texts, bitmaps, strict=True):
        assert np.bitwise_count(bitmap ^ bitmaps[0]).sum() <= len(
            shingle_set(text, 2) ^ shingle_set(texts[0], 2)
        )
