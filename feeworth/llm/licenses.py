"""Detect licences by the digest of their canonical text, using only built-in Spark expressions.

Canonicalisation follows the SPDX matching guidelines. It ignores only case, whitespace, punctuation,
comment markers, list numbers, copyright notices, the holder named in a BSD licence and spelling variants.
A reformatted copy of a licence therefore matches, but a copy with a changed word does not.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.llm.corpus import document_key, lookup_join, stored, sanitized_text
from feeworth.llm.license_texts import LONG_LICENSE_DIGESTS, iter_known_texts
from feeworth.operators.balance import with_pushdown_barrier

# Maps substrings that are equivalent in licence text to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Words that follow "copyright" in a licence body, as opposed to the year or holder in a copyright notice.
COPYRIGHT_PROSE_WORDS = """and are disclaimer doctrines holder holders holdership if in interest is law laws license notice
    notices of on or permission resulting statement to treaty""".split() + [
    "the +library",
    "the +software",
]
# A number after one of these words is a cross-reference, even if line wrapping moved it to the start of a line.
CROSS_REFERENCE_WORDS = ["exhibit", "paragraph", "section", "version"]
# Licence opening phrases, and abbreviations whose full stop does not end a sentence. Used to find where a copyright notice ends mid-line.
LICENSE_OPENING_PHRASES = [
    "distributed under",
    "everyone is permitted",
    "licensed under",
    "permission is",
    "permission to",
    "redistribution and use",
    "released under",
    "spdx-license",
    "this is free",
    "this program",
    "this software",
    "this source code",
    "this work",
]
ABBREVIATIONS = (
    "al bros co corp dr esq inc jr llc ltd mr mrs ms prof pty sr st univ".split()
)
LINE_TERMINATORS = ["\r\n", "\r", "\x85", "\u2028", "\u2029"]

# Each pattern stops where the next match attempt could start, which keeps matching linear-time on any input.
_INDENT = r"[^\p{L}\p{N}\n©(]*+"
_PUNCTUATION = r"[^\p{L}\p{N}\n]*+"
# A notice that completes the previous line's sentence, as in "Portions ... are", is part of the licence body.
_LINE_START_NOTICE = rf"^(?<! are\n){_INDENT}(?:©|\(c\) *\d|copyright ++(?!(?:{'|'.join(COPYRIGHT_PROSE_WORDS)})\b|the *$)\S)"
_DATED_NOTICE = r"copyright ++(?:\(c\)|©)? *+\d{4}"
_SENTENCE_END = (
    rf"\.(?<![ .]\w\.)(?<! (?:{'|'.join(ABBREVIATIONS)})\.)(?= ++\p{{L}}++ ++\p{{L}})"
)
_NOTICE_END = rf"$|{_SENTENCE_END}| (?={'|'.join(LICENSE_OPENING_PHRASES)})"
COPYRIGHT_NOTICE = rf"(?m)(?:{_LINE_START_NOTICE}|{_DATED_NOTICE}).*?(?:{_NOTICE_END})(?:{_PUNCTUATION}\n?{_PUNCTUATION}all rights reserved)?"
_LIST_LABEL = r"(?:\d{1,2}|[a-z])"
_NOT_CROSS_REFERENCE = rf"(?<!(?:{'|'.join(CROSS_REFERENCE_WORDS)}) {{0,2}}\n)"
# A label before ")" is ignored at any position, since line wrapping determines whether it starts a line. "v. 2" is a version.
LIST_NUMBER = (
    rf"(?m)^(?={_INDENT}\(?{_LIST_LABEL}\. +\S){_NOT_CROSS_REFERENCE}{_INDENT}\(?(?!v\. +\d){_LIST_LABEL}"
    rf"|(?:^|[( \t]){_LIST_LABEL}\)"
)
NAMED_HOLDER = r"neither\W++the\W++name\W++of\b(?>(?s:.+?)(?:\Wnor\b|neither|may\W++be\W++used))(?<=nor)"
# Every match of the three patterns above contains one of these words, or a list label followed by "." or ")".
_CUE_WORDS = ("copyright", "©", "neither")
_LIST_NUMBER_PRECHECK = rf"[.)](?<=(?<![a-z\d]){_LIST_LABEL}[.)])"


def canonicalize_lines(text: Column) -> Column:
    """Return the canonical text with line breaks preserved. They are removed before hashing.

    A substring check is much cheaper than a replacement, so replacements run only on texts where they can match.
    """
    replacements = dict.fromkeys(LINE_TERMINATORS, "\n") | EQUIVALENT_SPELLINGS

    def apply_replacement(text: Column, pair: Column) -> Column:
        return F.when(
            text.contains(pair[0]), F.replace(text, pair[0], pair[1])
        ).otherwise(text)

    def remove_ignored_text(text: Column) -> Column:
        has_cue = reduce(or_, map(text.contains, _CUE_WORDS)) | text.rlike(
            _LIST_NUMBER_PRECHECK
        )
        ignore_pattern = f"{COPYRIGHT_NOTICE}|{LIST_NUMBER}|{NAMED_HOLDER}"
        return F.when(has_cue, F.regexp_replace(text, ignore_pattern, "")).otherwise(
            text
        )

    normalized = F.aggregate(
        F.lit(list(map(list, replacements.items()))),
        F.lower(text),
        apply_replacement,
        remove_ignored_text,
    )
    return F.regexp_replace(
        F.replace(normalized, F.lit(" ")), r"[^a-z\p{L}\p{N}\n]+", ""
    )


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return `(license, text)` rows for common short licences, standard file headers and one-line notices."""
    return _create_literal_df(spark, iter_known_texts()).toDF("license", "text")


def builtin_digests(spark: SparkSession) -> DataFrame:
    """Return the digests of the built-in texts, plus precomputed digests of long licences such as Apache 2.0 and the GPL."""
    precomputed = [
        (name, digest)
        for name, digests in LONG_LICENSE_DIGESTS.items()
        for digest in digests
    ]
    return compute_license_digests(builtin_licenses(spark)).unionByName(
        _create_literal_df(spark, precomputed).toDF("license", "digest")
    )


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read `(license, text)` rows from a folder of `<licence id>.txt` files, such as the SPDX licence list."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt\z", "")
    return files.select(license_id.alias("license"), F.col("value").alias("text"))


def compute_license_digests(licenses: DataFrame) -> DataFrame:
    """Return one `license` per canonical `digest`, keeping the first by name when several have the same text."""
    canonical_text = F.replace(canonicalize_lines(sanitized_text()), F.lit("\n"))
    non_empty = with_pushdown_barrier(
        licenses.select("license", "text"), letters=canonical_text
    ).filter("letters != ''")
    return non_empty.groupBy(F.sha2("letters", 256).alias("digest")).agg(
        F.min("license").alias("license")
    )


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, and each of its paragraphs and lines, against the known `licenses`.

    Returns one row per document with `doc_id`, `canonical_sha256`, `license` (the full-text match, or
    null) and `licenses` (all matches, sorted). Null and empty texts get the digest of the empty string
    and no licence; long texts are not truncated. Rows with the same id (including null) and the same
    text are deduplicated. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    known_digests = stored(
        builtin_digests(docs.sparkSession)
        if licenses is None
        else compute_license_digests(licenses)
    )
    canonical_docs = with_pushdown_barrier(
        docs.select(document_key(), "text"), lines=canonicalize_lines(sanitized_text())
    )

    def hash_segment(lines: Column, is_full_text: bool = False) -> Column:
        return F.struct(
            F.sha2(F.replace(lines, F.lit("\n")), 256).alias("digest"),
            F.lit(is_full_text).alias("entire"),
        )

    segments = F.array_except(
        F.concat(F.split("lines", "\n\n"), F.split("lines", "\n")),
        F.array("lines", F.lit("")),
    )
    segment_digests = F.array_append(
        F.transform(segments, lambda segment: hash_segment(segment)),
        hash_segment(F.col("lines"), is_full_text=True),
    )
    return (
        lookup_join(
            canonical_docs.select("doc", F.inline(segment_digests)),
            known_digests,
            "digest",
            spread_by="doc",
            how="left",
        )
        .filter(F.col("entire") | F.col("license").isNotNull())
        .groupBy("doc")
        .agg(
            F.collect_set(F.when(F.col("entire"), F.struct("digest", "license")))[
                0
            ].alias("text"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
        .select(
            "doc.doc_id",
            F.col("text.digest").alias("canonical_sha256"),
            "text.license",
            "licenses",
        )
    )


def _create_literal_df(
    spark: SparkSession, rows: Iterable[tuple[str, str]]
) -> DataFrame:
    columns = [F.lit(list(values)) for values in zip(*rows, strict=True)]
    return spark.range(1, numPartitions=1).select(F.inline(F.arrays_zip(*columns)))
