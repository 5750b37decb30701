"""Detect and redact personally identifiable information (PII).

Four PII types have formats strict enough for regex rules, and these base spans are always kept. A span
model (`span_crf`) detects what the rules miss: local phone numbers, account and identity numbers,
credentials, obfuscated email addresses, names, birth dates and street addresses.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeworth.llm.batches import with_computed_columns, share
from feeworth.llm.corpus import temp_column_name
from feeworth.llm.personal_data_examples import generate_synthetic_examples
from feeworth.llm.span_crf import Span, SpanModel, train_span_model

MAX_EXAMPLES = 20_000
SYNTHETIC_EXAMPLE_COUNT = 4_000

# (*SKIP) is only an optimization: it avoids retrying inside a run that just failed, keeping the search linear.
BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]++(*SKIP)(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Each base pattern requires one of these characters.
_BASE_PREFILTER_PATTERN = "[0-9@]"

SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"


@cache
def starter_model() -> SpanModel:
    """Return a span model trained on synthetic examples. Training takes a few seconds and is cached per process."""
    return train_span_model(generate_synthetic_examples(SYNTHETIC_EXAMPLE_COUNT))


def fit_span_model(
    labeled_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SpanModel:
    """Train a span model on short `text` passages and their `spans`, sampling up to `max_examples` rows by hash."""
    rows = (
        labeled_df.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text", "spans"))
        .limit(max_examples)
        .collect()
    )
    return train_span_model(
        [(text, [Span(x.kind, x.start, x.end) for x in spans]) for text, spans in rows]
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add `base_spans` (regex matches) and `spans` (regex matches plus model predictions).

    Offsets are in code points, and spans are sorted by kind and start. Base spans of different kinds
    may overlap; a model span contained in a base span is dropped. Texts are never truncated, and null
    or empty texts have no spans. Ties between segmentations are broken as in `viterbi_decode`.
    Duplicate rows each get a result, existing columns with these names are overwritten, and empty
    input produces empty output.
    """
    shared_model = share(docs, model)
    return with_computed_columns(
        docs,
        lambda texts: _find_spans(texts, shared_model.value),
        f"base_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder such as "[EMAIL]".

    Overlapping spans are merged. All rows and columns are preserved. Rows without spans, including
    those with null text, are unchanged. For redacted rows, `n_chars` is recomputed if the column exists.
    """
    shared_model = share(docs, model)
    masked_col = temp_column_name()

    def mask_batch(texts: pa.Array) -> list:
        _, batch_spans = _find_spans(texts, shared_model.value)
        return [
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, batch_spans, strict=True)
            ]
        ]

    replacements = {"text": F.col(masked_col), "n_chars": F.length(masked_col)}
    updated_columns = {
        name: F.coalesce(value, name)
        for name, value in replacements.items()
        if name in docs.columns
    }
    return (
        with_computed_columns(docs, mask_batch, f"{masked_col} STRING")
        .withColumns(updated_columns)
        .drop(masked_col)
    )


def base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each kind. Invalid matches are dropped, not retried."""
    return [
        Span(kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in regex.finditer(pattern, text)
        if _is_valid(kind, match[0])
    ]


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = [int(digit) for digit in value if digit.isdigit()]
    if kind == "card":
        luhn_sum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _find_spans(texts: pa.Array, model: SpanModel) -> list[list[list[Span]]]:
    text_list = texts.tolist()
    prefilter_mask = pc.match_substring_regex(texts, _BASE_PREFILTER_PATTERN).tolist()
    batch_base_spans = [
        base_spans(text) if may_match else []
        for text, may_match in zip(text_list, prefilter_mask, strict=True)
    ]
    kind_order = {
        kind: i for i, kind in enumerate(dict.fromkeys([*BASE_PATTERNS, *model.kinds]))
    }
    combined_spans = (
        rule_spans + _drop_contained_spans(model_spans, rule_spans)
        for rule_spans, model_spans in zip(
            batch_base_spans, model.label(text_list), strict=True
        )
    )
    return [
        batch_base_spans,
        [
            sorted(spans, key=lambda span: (kind_order[span.kind], span.start))
            for spans in combined_spans
        ],
    ]


def _drop_contained_spans(
    candidates: Sequence[Span], existing_spans: Sequence[Span]
) -> list[Span]:
    tagged_spans = [(span.start, False, span) for span in existing_spans] + [
        (span.start, True, span) for span in candidates
    ]
    uncontained_spans, max_end = [], 0
    for _, is_candidate, span in sorted(tagged_spans):
        if not is_candidate:
            max_end = max(max_end, span.end)
        elif span.end > max_end:
            uncontained_spans.append(span)
    return uncontained_spans


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
