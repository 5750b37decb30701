"""Test that license detection ignores formatting but requires the complete, unmodified wording."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feeworth.llm import license_texts, licenses
from feeworth.llm.licenses import (
    EQUIVALENT_SPELLINGS,
    builtin_licenses,
    compute_license_digests,
    read_licenses,
    scan_licenses,
)
from tests.llm.texts import collect_sorted_by_id, documents, generate_text

# The copyright holders in these lines are fictional.
LICENSE_HEADER = (
    "MIT License\r\n\r\nCopyright (c) 2021 Example Works, Inc.\r\n© 2022 Ann Other\r\n"
)

# Debian's directory of license texts, and the file names that differ from the SPDX identifier.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
FILE_NAMES = {"Artistic-1.0-Perl": "Artistic"}


def as_comment(text: str, width: int) -> str:
    return "\n".join(
        f" * {line}" for line in textwrap.wrap(" ".join(text.split()), width)
    )


def read_system_license(name: str) -> str:
    return (
        SYSTEM_LICENSES_DIR
        / FILE_NAMES.get(name, name.removesuffix(".0-only").removesuffix("-only"))
    ).read_text()


def reflow_text(text: str, width: int) -> str:
    """Rewrap text to `width`, starting paragraphs and list items on new lines and leaving copyright lines unchanged."""
    parts = re.split(r"(?m)^(\W*Copyright +[(\[].*)$", text)
    for i in range(0, len(parts), 2):
        blocks = re.split(
            r"\n\s*\n|(?<=[.:;*])\n(?=[ *]*(?:\d+|\w)\. )|\n(?= +\w\. (?! ))", parts[i]
        )
        parts[i] = "\n".join(
            textwrap.fill(" ".join(block.split()), width, break_long_words=False)
            for block in blocks
        )
    return "\n".join(parts)


def test_matching_ignores_layout_case_copyright_lines_and_spelling(spark):
    bsd = (
        license_texts.LICENSE_TEXTS["BSD-3-Clause"][0]
        .replace("HOLDER", "OWNER")
        .replace("\n1.", "\n(a)")
    )
    texts = [
        LICENSE_HEADER + as_comment(license_texts.MIT, width)
        for width in range(20, 90, 3)
    ]
    texts.append(
        license_texts.MIT.upper()
        .replace("SUBLICENSE", "sub-licence")
        .replace(" AND ", " & ")
    )
    texts.append(
        "Copyright The Example Authors\nAll rights reserved.\n"
        + bsd.replace("\n2.", "\n*")
    )
    actual = [
        row.license
        for row in collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    ]
    assert actual == ["MIT"] * (len(texts) - 1) + ["BSD-3-Clause"]


def test_modified_or_truncated_text_does_not_match(spark):
    mit = license_texts.MIT
    texts = [
        mit.replace("free of charge", "for a fee"),
        mit[:-60],
        mit + "Not for evil.",
        None,
        "",
    ]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    assert [(row.license, row.licenses) for row in rows] == [(None, [])] * 5
    assert len({row.canonical_sha256 for row in rows}) == 4


def test_notices_match_only_as_whole_lines_or_paragraphs(spark):
    texts = [
        f"{generate_text(1, 30)}\n# SPDX-License-Identifier: Apache-2.0\nreleased under the MIT licence\n{generate_text(2, 9)}",
        f"{generate_text(3, 30)}\n\n{as_comment(license_texts.MPL_HEADER, 40)}\n *\n{generate_text(4, 9)}",
        "This was never released under the MIT License.",
    ]
    actual = [
        (row.license, row.licenses)
        for row in collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    ]
    assert actual == [(None, ["Apache-2.0", "MIT"]), (None, ["MPL-2.0"]), (None, [])]


def test_builtin_license_digests_are_unique(spark):
    assert compute_license_digests(builtin_licenses(spark)).count() == len(
        list(license_texts.iter_known_texts())
    )


def test_custom_licenses_replace_builtins_and_ties_are_broken_by_name(spark, tmp_path):
    for name in ("House-1.0", "House-1.0-alias"):
        (tmp_path / f"{name}.txt").write_text("You may read this\naloud on Sundays.")
    docs = documents(spark, ["YOU MAY READ THIS ALOUD, ON SUNDAYS!", license_texts.MIT])
    rows = collect_sorted_by_id(
        scan_licenses(docs, read_licenses(spark, str(tmp_path)))
    )
    assert [row.license for row in rows] == ["House-1.0", None]


def test_bsd_license_matches_with_named_copyright_holder(spark):
    bsd = license_texts.LICENSE_TEXTS["BSD-3-Clause"][0]
    # The copyright holder is fictional.
    with_holder = bsd.replace(
        "name of the copyright holder nor",
        "name\n * of Norwood Example & Sons,\n * Inc. nor",
    )
    texts = [
        with_holder,
        with_holder.replace("Sons", "Sons and Daughters " * 5_000),
        with_holder.replace("specific prior", ""),
    ]
    assert with_holder != bsd
    assert [
        row.license
        for row in collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    ] == [*["BSD-3-Clause"] * 2, None]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="This system has no copies of the long licences.",
)
def test_long_licenses_match_with_or_without_appendix(spark):
    cases = []
    for name in license_texts.LONG_LICENSE_DIGESTS:
        full_text = read_system_license(name)
        terms, end_marker, _ = full_text.partition("END OF TERMS AND CONDITIONS")
        commented = full_text.upper().replace("\n", "\r\n# ")
        cases += [
            (text, name) for text in (full_text, terms + end_marker, terms, commented)
        ]
        cases.append((full_text.replace(" not ", " "), None))
    rows = collect_sorted_by_id(
        scan_licenses(documents(spark, [text for text, _ in cases]))
    )
    assert [row.license for row in rows] == [name for _, name in cases]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="This system has no copies of the long licences.",
)
def test_long_licenses_match_at_any_line_width(spark):
    widths = [*range(40, 121, 8), 10_000]
    cases = [
        (name, width) for name in license_texts.LONG_LICENSE_DIGESTS for width in widths
    ]
    rows = collect_sorted_by_id(
        scan_licenses(
            documents(
                spark,
                [
                    reflow_text(read_system_license(name), width)
                    for name, width in cases
                ],
            )
        )
    )
    assert [row.license for row in rows] == [name for name, _ in cases]


def test_reference_wrapped_to_line_start_is_not_treated_as_list_marker(spark):
    sentences = [
        "As in section{}7. No more.",
        "As in section{}8. No more.",
        "The License,{}v. 2.0 applies.",
    ]
    texts = [
        sentence.format(separator)
        for sentence in sentences
        for separator in (" ", "\n", "\r\n * ")
    ]
    digests = [
        row.canonical_sha256
        for row in collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    ]
    assert [digests.index(digest) for digest in digests] == [0, 0, 0, 3, 3, 3, 6, 6, 6]


def test_stripping_copyright_notice_preserves_rest_of_line(spark):
    mit = " ".join(license_texts.MIT.split())
    notices = [
        "Copyright (c) 2020 Foo.",
        "© Foo, Inc.",
        "MIT License Copyright 2020 J. Q. Foo. All rights reserved.",
    ]
    texts = [f"{notice} {mit}" for notice in notices]
    texts += ["Copyright 2020 Foo Ltd. and others. Some news today.", "some news today"]
    *licensed_rows, with_notice, without_notice = collect_sorted_by_id(
        scan_licenses(documents(spark, texts))
    )
    assert [row.license for row in licensed_rows] == ["MIT"] * 3
    assert with_notice.canonical_sha256 == without_notice.canonical_sha256


def test_pathological_megabyte_inputs_scan_within_time_limit(spark):
    fragments = [
        "\r",
        "\x85",
        "\u2028",
        "\u2029",
        "\n",
        " ",
        "neither the name of x ",
        "copyright 2020 ",
        ". ",
        "\u0301",
    ]
    docs = documents(
        spark,
        ["© " + fragment * (1_000_000 // len(fragment)) for fragment in fragments],
    )
    start_time = time.monotonic()
    assert [row.license for row in scan_licenses(docs).collect()] == [None] * len(
        fragments
    )
    assert time.monotonic() - start_time < 60


def test_digests_match_line_by_line_reference(spark):
    def reference_digest(lines: list[str]) -> str:
        canonical = ""
        for line in lines:
            words = line.lower().lstrip(" #*/").split()
            if words[:2] != ["copyright", "2020"]:
                text = " ".join(
                    words[1:] if words[0] in ("1.", "12.", "(b)", "c)") else words
                )
                for variant, standard in EQUIVALENT_SPELLINGS.items():
                    text = text.replace(variant, standard)
                canonical += "".join(filter(str.isalnum, text))
        return hashlib.sha256(canonical.encode()).hexdigest()

    rng = random.Random(0)
    words = [
        *generate_text(0, 9).split(),
        "Licence,",
        "&",
        "OWNER",
        "Élan",
        "(see",
        "it)",
        "42",
        "—",
    ]
    prefixes = [
        "",
        "",
        "1. ",
        "12. ",
        "(b) ",
        "c) ",
        "Copyright 2020 ",
        "copyright holder ",
    ]

    def generate_line() -> str:
        return (
            rng.choice(["", "  ", "# ", " * "])
            + rng.choice(prefixes)
            + " ".join(rng.choices(words, k=5))
        )

    samples = [[generate_line() for _ in range(rng.randint(0, 8))] for _ in range(200)]
    docs = documents(
        spark,
        [rng.choice(["\n", "\r\n", "\r", "\u2028"]).join(lines) for lines in samples],
    )
    assert [
        row.canonical_sha256 for row in collect_sorted_by_id(scan_licenses(docs))
    ] == list(map(reference_digest, samples))


def test_cue_word_prefilter_does_not_change_canonical_forms(spark, monkeypatch):
    fragments = [
        *"ab17.)( \t\n*©é",
        "12",
        ". x",
        "(c) 2",
        "copyright ",
        "2020",
        "neither the name of x",
        " nor ",
    ]
    rng = random.Random(0)
    docs = documents(
        spark,
        ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(5_000)],
    )

    def collect_canonical_forms() -> list:
        return collect_sorted_by_id(
            docs.select("doc_id", licenses.canonicalize_lines(F.col("text")))
        )

    with_prefilter = collect_canonical_forms()
    monkeypatch.setattr(licenses, "_CUE_WORDS", [""])
    assert with_prefilter == collect_canonical_forms()
