"""Parsers for numbers, dates, JSON and CSV fields in untrusted text. Malformed values become null.

Spark's casts are too lenient for prices (they accept `12d` and `NaN`), and its date
formatters raise on some invalid dates, so each value is first validated against a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feeworth.functions.numeric import ColumnOrName, as_column, finite_or_null

DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
YEAR = r"(?<year>(?!0000)\d{4})"
PRICE_DATE = r"(?<day>\d\d?)-(?<month>\d\d?)-" + YEAR
ISO_DATE = YEAR + r"-(?<month>\d\d)-(?<day>\d\d)"
MONTH_FIRST_DATE = r"(?<month>\d\d)/(?<day>\d\d)/" + YEAR
NAMED_MONTH_DATE = r"\d\d-[A-Za-z]{3}-" + YEAR
MONTH_NAMES = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def strip_separators(text: ColumnOrName) -> Column:
    """Remove thousands separators and surrounding whitespace. Null becomes an empty string."""
    return F.coalesce(strip(F.replace(text, F.lit(","))), F.lit(""))


def parse_price_date(text: ColumnOrName) -> Column:
    """Parse a day-month-year date such as 22-11-2024 or 1-2-2020."""
    return _parse_numeric_date(as_column(text), PRICE_DATE)


def parse_index_date(text: ColumnOrName) -> Column:
    """Parse a date formatted like 2021-03-24, 03/24/2021 or 24-Mar-2021 (case-insensitive)."""
    text = as_column(text)
    return F.coalesce(
        _parse_numeric_date(text, ISO_DATE),
        _parse_numeric_date(text, MONTH_FIRST_DATE),
        _parse_named_month_date(text),
    )


def _parse_numeric_date(text: Column, pattern: str) -> Column:
    anchored = rf"\A{pattern}\z"
    return F.when(
        text.rlike(anchored),
        F.regexp_replace(text, anchored, "${year}-${month}-${day}").try_cast("date"),
    )


def _parse_named_month_date(text: Column) -> Column:
    month = F.array_position(F.lit(MONTH_NAMES), F.lower(text.substr(4, 3))).cast(
        "string"
    )
    iso_text = F.concat_ws("-", text.substr(8, 4), month, text.substr(1, 2))
    return F.when(text.rlike(rf"\A{NAMED_MONTH_DATE}\z"), iso_text.try_cast("date"))


def parse_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse the text as `data_type`, returning null unless the entire text is one valid JSON value of that type.

    `from_json` ignores trailing content after the first value and keeps partial results, so the
    text is wrapped in an envelope that must parse to the end without errors. The envelope's two
    keys contain a hash of the text, which prevents the text from closing it early or injecting another.
    """
    text_hash = F.xxhash64(text).cast("string")
    envelope = F.from_json(
        F.concat(
            F.lit('{"sealed":{"<'),
            text_hash,
            F.lit('":['),
            text,
            F.lit('],">'),
            text_hash,
            F.lit('":[]}}'),
        ),
        f"sealed MAP<STRING, ARRAY<{data_type}>>, unparsed STRING",
        STRICT_JSON_OPTIONS,
    )

    def extract_single_value(parsed: Column) -> Column:
        values = F.get(F.map_values(parsed["sealed"]), 0)
        keys_match = F.map_keys(parsed["sealed"]) == F.array(
            F.concat(F.lit("<"), text_hash), F.concat(F.lit(">"), text_hash)
        )
        return F.when(
            keys_match & parsed["unparsed"].isNull() & (F.size(values) == 1),
            F.get(values, 0),
        )

    # Bind the envelope to a lambda variable so it is parsed once, however often it is referenced.
    return F.transform(F.array(envelope), extract_single_value)[0]


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line with any number of columns into an array of unquoted, trimmed fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(r',(\s*+(?:"[^"]*+")*+[^,]*+)'), 1
    )

    def unquote(field: Column) -> Column:
        inner = F.regexp_replace(field, r'(?s)\A\s*"(.*)"\s*\z', "$1")
        return strip(
            F.when(inner == field, field).otherwise(
                F.replace(inner, F.lit('""'), F.lit('"'))
            )
        )

    return F.transform(raw_fields, unquote)
