"""Test that verbatim and reparameterised benchmark items are detected without flagging merely similar text."""

from __future__ import annotations

import math
import random
import re
from itertools import product

import pytest

from feeworth.llm import corpus, templates
from feeworth.llm.decontamination import (
    BenchmarkIndex,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
    explode_leaked_items,
)
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.texts import collect_sorted_by_id, documents, generate_text

# All questions and person names are synthetic.
QUESTION_TEMPLATE = "{} walks {} {} a day and {} walks {} more than {}. If {} rests for {} days, how far ahead of {} is {}?"
ORIGINAL = QUESTION_TEMPLATE.format(
    "Tom", 5, "miles", "Ida", 2, "Tom", "Tom", 3, "Tom", "Ida"
)
RENAMED = QUESTION_TEMPLATE.format(
    "Zoë", "12.5", "km", "Raj", "four", "Zoë", "Zoë", "1,000", "Zoë", "Raj"
)
MISMATCHED_SLOTS = QUESTION_TEMPLATE.format(
    "Al", 7, "km", "Bo", 9, "Cy", "Di", 4, "Ed", "Flo"
)
PASSAGE = generate_text(77, 60)
ITEMS = [
    (1, ORIGINAL),
    (9, ORIGINAL),
    (2, PASSAGE),
    (3, "Which gas turns limewater milky?"),
    (4, "Say yes"),
    (5, None),
]

CASES = [
    (ORIGINAL, [1, 9], False),
    (ORIGINAL.upper().replace(" ", "!!\n"), [1, 9], False),
    (RENAMED, [1, 9], True),
    (f"{RENAMED} {ORIGINAL.replace('Tom', 'Ike')}", [1, 9], True),
    (
        " ".join([*PASSAGE.split()[20:29], "some", "edit", *PASSAGE.split()[30:38]]),
        [2],
        False,
    ),
    (MISMATCHED_SLOTS, [], False),
    (" ".join(PASSAGE.split()[20:35]), [2], False),
    (" ".join(PASSAGE.split()[20:30]), [], False),
    (f"{PASSAGE} which gas turns limewater milky", [2, 3], False),
    ("Say yes " + "Tom Ida 5 3 " * 20, [], False),
]


def run_decontamination(
    spark, docs, items: list[tuple]
) -> tuple[list, list[list[int]]]:
    """Return the contamination report rows and, for each row, the IDs of all items in its matched classes."""
    index = BenchmarkIndex.of(make_df(spark, items, corpus.TABLE_SCHEMAS["benchmark"]))
    report_df = build_contamination_report(docs, index)
    rows = collect_sorted_by_id(report_df)
    doc_item_pairs = collect_sorted_rows(explode_leaked_items(report_df, index))
    return rows, [
        [item_id for doc_id, item_id in doc_item_pairs if doc_id == row.doc_id]
        for row in rows
    ]


def reference_tokenizations(text: str) -> list[list[tuple]]:
    """Tokenize the text at each masking level into (template token, slot value or None) pairs."""

    def get_slot_type(token: str) -> int:
        if token[0].isdigit() or token.lower() in templates.NUMBER_WORDS:
            return 1
        if token.lower() in templates.UNITS:
            return 2
        return 3 * (token.istitle() and token.lower() not in templates.NAME_STOPWORDS)

    tokens = re.findall(r"\w+", text)
    return [
        [
            (
                (get_slot_type(x), x.lower())
                if 0 < get_slot_type(x) <= mask_level
                else (x.lower(), None)
            )
            for x in tokens
        ]
        for mask_level in (0, 2, 3)
    ]


def reference_patterns(text: str, is_item: bool) -> set:
    """Return all contiguous and gapped n-gram patterns in the text, with slots numbered by value.

    For a benchmark item, return only the patterns that are sufficient to count as a leak.
    """
    patterns = set()
    for tokens in reference_tokenizations(text):
        num_tokens = len(tokens)
        windows = [
            (False, tokens[start:end], [])
            for start in range(num_tokens)
            for end in range(start + 1, num_tokens + 1)
        ]
        for start, gap in product(range(num_tokens), range(3)):
            if start + 16 + gap <= num_tokens:
                remaining_tokens = tokens[start + 8 :]
                windows.append(
                    (
                        True,
                        tokens[start : start + 8] + remaining_tokens[gap : gap + 8],
                        remaining_tokens[:gap],
                    )
                )
        for is_gapped, window, skipped_tokens in windows:
            slot_values = [value for _, value in window]
            is_long_enough = slot_values.count(None) >= 8 and len(window) >= math.ceil(
                min(13, 0.6 * num_tokens)
            )
            is_full_text = (
                len(window) == num_tokens >= 5 and None in slot_values and not is_gapped
            )
            if not is_item or (
                (is_long_enough or is_full_text)
                and not any(value for _, value in skipped_tokens)
            ):
                patterns.add(
                    (
                        is_gapped,
                        *[
                            (template_token, value and slot_values.index(value))
                            for template_token, value in window
                        ],
                    )
                )
    return patterns


@pytest.mark.parametrize("max_lookup_rows", [corpus.MAX_LOOKUP_ROWS, 0])
def test_distinguishes_leaks_from_similar_text_with_either_join_strategy(
    spark, monkeypatch, max_lookup_rows
):
    monkeypatch.setattr(corpus, "MAX_LOOKUP_ROWS", max_lookup_rows)
    docs = documents(
        spark,
        [
            f"{generate_text(i, 200)} {text} {generate_text(-i, 20)}"
            for i, (text, _, _) in enumerate(CASES)
        ],
    )
    rows, item_ids = run_decontamination(spark, docs, ITEMS)
    assert [
        (ids, row.reparameterised) for row, ids in zip(rows, item_ids, strict=True)
    ] == [x[1:] for x in CASES]
    assert [row.contaminated for row in rows] == [bool(items) for _, items, _ in CASES]


def test_detects_mostly_numeric_items_and_ignores_unrelated_number_lists(spark):
    numbers = "12, 45, 7, 23, 56, 89, 34, 21, 90, 11, 67, 5"
    other_numbers = ", ".join(map(str, range(101, 113)))
    items = [
        (1, "What is 12 + 45 + 78 + 23 + 56 + 89?"),
        (2, f"Find the median of {numbers}."),
        (3, "3 1 4 1 5 9 2"),
    ]
    cases = [
        (items[0][1], [1], 8, False),
        (items[1][1], [2], 16, False),
        (items[2][1], [3], 7, False),
        ("What is 1 + 2 + 3 + 4 + 5 + 6?", [1], 8, True),
        (f"Find the median of {other_numbers}.", [2], 16, True),
        (f"Find the median of {'4, ' * 12}", [], 0, False),
        (f"A table of {other_numbers}, {other_numbers}", [], 0, False),
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(i, 30)} {case[0]} {generate_text(-i, 5)}"
            for i, case in enumerate(cases)
        ],
    )
    rows, item_ids = run_decontamination(spark, docs, items)
    assert item_ids == [case[1] for case in cases]
    assert [(row.matched_tokens, row.reparameterised) for row in rows] == [
        case[2:] for case in cases
    ]


def test_numeric_tokens_count_toward_match_when_many_items_share_wording(spark):
    def make_question(start: int) -> str:
        return f"Find the median of {list(range(start, start + 12))}."

    benchmark_df = make_df(
        spark,
        [(i, make_question(20 * i)) for i in range(20)],
        corpus.TABLE_SCHEMAS["benchmark"],
    )
    assert (
        build_contamination_report(documents(spark, [make_question(900)]), benchmark_df)
        .first()
        .matched_tokens
        == 16
    )


def test_detects_items_in_scripts_without_spaces_unless_too_short(spark):
    items = [
        "哪种气体能使澄清的石灰水变浑浊？",
        "にほんでいちばんたかいやまはどれですか",
        "แม่น้ำสายใดยาวที่สุดในโลก",
        "你好",
    ]
    docs = documents(
        spark,
        [
            *(f"请看{item}然后回答" for item in items),
            "哪种动物跑得最快，大家都想知道。",
        ],
    )
    assert run_decontamination(spark, docs, list(enumerate(items)))[1] == [
        [0],
        [1],
        [2],
        [],
        [],
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(spark, ["Which gas turns", "limewater milky?", RENAMED]).coalesce(
        1
    )
    assert (
        collect_sorted_rows(
            drop_contaminated(
                docs, make_df(spark, ITEMS, corpus.TABLE_SCHEMAS["benchmark"])
            )
        )
        == collect_sorted_rows(docs)[:2]
    )


def test_empty_benchmark_keeps_all_documents(spark):
    docs = documents(spark, [ORIGINAL, None])
    assert collect_sorted_rows(
        drop_contaminated(docs, make_df(spark, [], corpus.TABLE_SCHEMAS["benchmark"]))
    ) == collect_sorted_rows(docs)


@pytest.mark.parametrize(
    ("phrase_words", "sharers"), [(10, 60), (16, 16), (16, 17), (16, 1_000)]
)
def test_shared_phrase_matches_all_items_through_one_class(
    spark, phrase_words, sharers
):
    phrase = generate_text(-1, phrase_words)

    def make_question(item_id: int, num_words: int = 20) -> str:
        prefix = str(item_id).translate(str.maketrans("0123456789", "bcfjklmpqz"))
        return " ".join(
            prefix + word for word in generate_text(item_id, num_words).split()
        )

    # The second text contains four words of an item, which count as a leak only when combined with the shared phrase.
    texts = [
        f"{phrase} {make_question(3)}",
        f"{phrase} {make_question(5, 4)}",
        make_question(7),
        make_question(9, 9),
    ]
    docs = documents(
        spark, texts + [f"{phrase} {generate_text(i, 20, 'south')}" for i in range(50)]
    )
    rows, item_ids = run_decontamination(
        spark, docs, [(i, f"{phrase} {make_question(i)}") for i in range(sharers)]
    )
    phrase_match_ids = list(range(sharers)) if phrase_words >= 13 else []
    assert item_ids == [
        phrase_match_ids or [3],
        phrase_match_ids or [5],
        [7],
        [],
        *[phrase_match_ids] * 50,
    ]
    assert [row.class_sizes for row in rows[4:]] == [
        [sharers] * bool(phrase_match_ids)
    ] * 50


def test_shared_template_matches_scale_linearly_with_documents_and_items(spark):
    def render_question(seed: int) -> str:
        rng = random.Random(seed)
        (a, b), (x, y, z) = rng.sample(
            generate_text(0, 20).title().split(), 2
        ), rng.choices(range(2, 40), k=3)
        return QUESTION_TEMPLATE.format(a, x, "km", b, y, a, a, z, a, b)

    def count_output_rows(num_items: int) -> int:
        index = BenchmarkIndex.of(
            make_df(
                spark,
                [(i, render_question(i)) for i in range(num_items)],
                corpus.TABLE_SCHEMAS["benchmark"],
            )
        )
        leaks_df = corpus.stored(
            find_leaks(
                documents(spark, map(render_question, range(num_items, 2 * num_items))),
                index,
            )
        )
        assert leaks_df.select("doc").distinct().count() == num_items
        return leaks_df.count() + index.members().count()

    assert count_output_rows(3_000) < 15 * count_output_rows(300) < 15 * 600 * 50


def test_leaked_items_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(0)
    slot_vocabularies = [["Ann", "Bob", "Cy"], ["2", "3", "ten"], ["km", "hours"]]

    def random_token() -> str:
        return (
            rng.choice(rng.choice(slot_vocabularies))
            if rng.random() < 0.3
            else rng.choice(generate_text(0, 30).split())
        )

    def perturb(tokens: list[str]) -> list[str]:
        substitutions = {
            old: new
            for vocabulary in slot_vocabularies
            for old, new in zip(
                vocabulary, rng.sample(vocabulary, len(vocabulary)), strict=True
            )
        }
        tokens = (
            [substitutions.get(token, token) for token in tokens]
            if rng.random() < 0.6
            else list(tokens)
        )
        for i in rng.sample(range(len(tokens)), rng.randint(0, 2)):
            tokens[i : i + rng.randint(0, 2)] = [
                random_token() for _ in range(rng.randint(0, 3))
            ]
        return tokens

    items = [[random_token() for _ in range(rng.randint(4, 32))] for _ in range(25)]
    items += [perturb(rng.choice(items)) + [random_token()] * 2 for _ in range(25)]
    texts = [
        " ".join([random_token(), *perturb(rng.choice(items)), random_token()])
        for _ in range(250)
    ]
    patterns_by_item = [
        reference_patterns(" ".join(item), is_item=True) for item in items
    ]
    patterns_by_doc = [reference_patterns(text, is_item=False) for text in texts]
    expected = [
        [
            item_id
            for item_id, item_patterns in enumerate(patterns_by_item)
            if item_patterns & doc_patterns
        ]
        for doc_patterns in patterns_by_doc
    ]
    assert (
        run_decontamination(
            spark, documents(spark, texts), list(enumerate(map(" ".join, items)))
        )[1]
        == expected
    )
    assert 50 < sum(map(bool, expected)) < 220


def test_reports_short_and_null_items_as_unchecked(spark):
    assert collect_sorted_rows(
        BenchmarkIndex.of(
            make_df(spark, ITEMS, corpus.TABLE_SCHEMAS["benchmark"])
        ).unchecked_items()
    ) == [(4,), (5,)]
