"""Generate synthetic passages with labeled PII to bootstrap a span model when no annotated text is available.

Values are sampled from common formats for each PII type and embedded in filler text, along with hard
negatives such as versions, prices, dates and headings. No value belongs to a real person.
"""

from __future__ import annotations

import random
import re
import string

from feeworth.llm.given_names import GIVEN_NAMES
from feeworth.llm.span_crf import Span

# Template syntax: {9:3} is three digits, {x:8-16} is 8 to 16 hex digits, {Word} is a random word, {a|b} is a choice.
ALPHABETS = {
    "9": string.digits,
    "x": string.digits + "abcdef",
    "A": string.ascii_uppercase,
    "K": string.ascii_uppercase + string.digits,
    "k": string.ascii_letters + string.digits,
}
MONTH_TEMPLATE = "{January|February|March|April|May|June|July|August|September|October|November|December}"
GIVEN_NAME_TEMPLATE = "{" + "|".join(sorted(GIVEN_NAMES)) + "}"
FIRST_NAME_TEMPLATE = "{{Word}|" + GIVEN_NAME_TEMPLATE + "}"
DATE_TEMPLATES = [
    "{9:4}-{9:2}-{9:2}",
    "{9:1-2}/{9:1-2}/{9:4}",
    "{9:2}.{9:2}.{9:4}",
    "{9:1-2} " + MONTH_TEMPLATE + " {9:4}",
]

# Each entry is (PII kind, prefix template, value templates).
PII_TEMPLATES = [
    (
        "email",
        "{||mail |contact |email: }",
        ["{word}{|.|_}{9:0-2}{word}@{word}{9:0-1}.{com|org|co.uk|example.com}"],
    ),
    (
        "email",
        "{||write to }",
        [
            "{word} [at] {word} [dot] {com|org|net}",
            "{word}.{word} (at) {word} (dot) {com|de}",
        ],
    ),
    (
        "ip",
        "{||from |host |IP }",
        ["{9:1-3}.{9:1-3}.{9:1-3}.{9:1-3}", "2001" + ":{x:3-4}" * 7],
    ),
    (
        "phone",
        "{||call |phone: |tel. }",
        ["+{9:1} ({9:3}) {9:3}-{9:4}", "+{9:2} {9:2-4} {9:3-4} {9:4}"],
    ),
    (
        "phone",
        "{|call |phone: |tel. |mobile }",
        ["({9:3}) {9:3}-{9:4}", "{9:3}-{9:3}-{9:4}", "{9:3}.{9:3}.{9:4}"],
    ),
    (
        "account",
        "{||card |account |number }",
        ["{9:16}", "{9:4} {9:4} {9:4} {9:4}", "{9:4}-{9:4}-{9:4}-{9:4}"],
    ),
    (
        "account",
        "{|IBAN |IBAN: |account }",
        ["{A:2}{9:2} {9:4} {9:4} {9:4} {9:4} {9:2-4}"],
    ),
    ("identity", "{||SSN |SSN: |security number }", ["{9:3}-{9:2}-{9:4}"]),
    (
        "secret",
        '{password|passwd|token|secret|api_key}{=| = |: |="| = "|: "}',
        ["{x:12-40}", "{k:9-30}{9:1}"],
    ),
    (
        "secret",
        "{||key }",
        ["AKIA{K:16}", "AKIA{A:16}", "{ghp|sk_live|xoxb}_{k:24-36}"],
    ),
    ("birthdate", "{born |born on |DOB: |date of birth: |birthday }", DATE_TEMPLATES),
    (
        "name",
        "{Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra}{.|} ",
        [FIRST_NAME_TEMPLATE, FIRST_NAME_TEMPLATE + " {Word}"],
    ),
    (
        "name",
        "{name is |Name: |Dear |signed by }",
        [FIRST_NAME_TEMPLATE + " {{Word}|{A:1}. {Word}|{Word}-{Word}}"],
    ),
    (
        "name",
        "{|||{Word} }",
        [
            GIVEN_NAME_TEMPLATE
            + " {{Word}|{Word}|{Word}|"
            + FIRST_NAME_TEMPLATE
            + "|{A:1}. {Word}|{Word}-{Word}}"
        ],
    ),
    (
        "address",
        "{|at |to |address: }",
        ["{9:1-4} {|North |Old |East }{Word} {Street|Road|Avenue|Lane|Drive|St|Ave}"],
    ),
]
# Each entry is (prefix template, value templates) for text that resembles PII but is not.
HARD_NEGATIVE_TEMPLATES = [
    (
        "{|version |Version |v|release |section |{A:2}-{A:2} }",
        ["{9:1}", "{9:1-2}.{9:1}", "{9:1}.{9:1-2}.{9:1-2}"],
    ),
    (
        "{|in |about |page |$|No. }",
        [
            "{9:1-8}",
            "{9:1-4}.{9:2}",
            "{9:1-3},{9:3}",
            "{9:1-3},{9:3},{9:3}",
            "{9:1-2}%",
        ],
    ),
    (
        "{|on |since |published |updated: }",
        [*DATE_TEMPLATES, "{9:4}-{9:4}", "{9:2}:{9:2}", "{9:2}:{9:2}:{9:2}"],
    ),
    (
        "{|the |model }",
        [
            "{9:1-3} {Word} {Word}",
            "{A:1-3}{9:1-4}",
            "{word}{9:1}",
            "{9:1-3}{st|th|kg|px}",
            "{A:4-20}",
        ],
    ),
    (
        "{|values |ISBN }",
        [
            "{9:1-3} {9:1-3} {9:1-3} {9:1-3}",
            "{9:4} {9:4}",
            "{9:3}-{9:1}-{9:3}-{9:5}-{9:1}",
        ],
    ),
    (
        "{|the |{9:1-2}. |{9:4} |{9:4}, {9:4} }",
        ["{Word} " * n + "{Word}{|-{Word}|. {Word}}" for n in range(1, 5)],
    ),
    (
        "{|{word}: |{word}(}",
        [
            "{{9:1-3}|{9:1}.{9:2}|{word}}{ |: |; |, |.|-| = |) |:}" * n
            for n in range(3, 9)
        ],
    ),
    ("{the |a |your }", ["{password|token|secret|name is|dear|born|birthday} {word}"]),
]
FILLER_WORDS = "the of and to in is it for with as was on at by from that this de la und der que".split()


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate `count` passages with their labeled spans. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return [_generate_passage(rng) for _ in range(count)]


def _generate_passage(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = _generate_filler(rng), []
    for _ in range(rng.randint(1, 2)):
        kind, prefix_template, value_templates = (
            rng.choice(PII_TEMPLATES)
            if rng.random() < 0.45
            else (None, *rng.choice(HARD_NEGATIVE_TEMPLATES))
        )
        text += _expand_template(prefix_template, rng)
        value = _expand_template(rng.choice(value_templates), rng)
        closing_quote = '"' * text.endswith('"')
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += (
            value
            + closing_quote
            + rng.choice([" ", " ", " ", " ", ", ", ". ", ".\n", "\n", "!! ", "; "])
        )
        text += _generate_filler(
            rng, capitalise=not text.endswith(value + " ") or kind != "name"
        )
    return text, spans


def _generate_filler(rng: random.Random, capitalise: bool = True) -> str:
    words = []
    for i in range(rng.randint(0, 4)):
        word = rng.choice(FILLER_WORDS) if rng.random() < 0.4 else _generate_word(rng)
        if i or capitalise:
            word = rng.choices([word, word.title(), word.upper()], [16, 4, 1])[0]
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [14, 2, 2, 1])[0])
    return "".join(words)


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))


def _expand_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        if char_spec := re.fullmatch(r"(\w):(\d+)(?:-(\d+))?", placeholder[1]):
            return "".join(
                rng.choices(
                    ALPHABETS[char_spec[1]],
                    k=rng.randint(int(char_spec[2]), int(char_spec[3] or char_spec[2])),
                )
            )
        if placeholder[1] in ("word", "Word"):
            return (
                _generate_word(rng).title()
                if placeholder[1] == "Word"
                else _generate_word(rng)
            )
        return rng.choice(placeholder[1].split("|"))

    while "{" in template:
        template = re.sub(r"\{([^{}]*)\}", expand_placeholder, template)
    return template
