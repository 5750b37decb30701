"""Index histories downloaded by hand: CSV files whose headers, column order and date layout vary.

Each file is a row, and its columns are found by expressions, so any number of layouts load in one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeworth.errors import InputError
from feeworth.functions.dates import parse_date
from feeworth.functions.names import contains_any
from feeworth.functions.parsing import (
    csv_fields,
    parse_decimal,
    parse_index_date,
    strip_separators,
)
from feeworth.operators.balance import with_pushdown_barrier

# Words that mark a header as the date column or, failing that, as the close column.
DATE_HEADER_KEYWORDS = ("date",)
CLOSE_HEADER_KEYWORDS = ("close", "price")

LINE_NUMBER_BITS = 32


def inspect_files(
    index_files: DataFrame, close_header: str | None = None, layouts: Sequence[str] = ()
) -> DataFrame:
    """Replace each file's text by its `verdict`, `date_header`, `close_header`, `data_lines` and `quotes`.

    The verdict is "missing_column", "ambiguous_column", "bad_date", "bad_close" or "ok". Naming the
    `close_header` settles files with several candidates, such as "Close" and "Adj Close". Stated date
    `layouts` replace the usual three.
    """
    lines = F.array_remove(
        F.split(F.regexp_replace("csv_text", "\\A\ufeff", ""), r"\r?\n"), ""
    )
    split = with_pushdown_barrier(index_files, lines=lines)
    headed = with_pushdown_barrier(
        split, headers=F.coalesce(csv_fields(F.get("lines", 0)), F.array())
    )
    located = with_pushdown_barrier(headed, **_find_candidate_columns(close_header))
    parsed = with_pushdown_barrier(located, quotes=_parse_quotes(layouts))

    candidates = [F.size("date_columns"), F.size("close_columns")]
    verdict = (
        F.when(F.least(*candidates) == 0, "missing_column")
        .when(F.greatest(*candidates) > 1, "ambiguous_column")
        .when(
            F.exists("quotes", lambda quote: quote["trade_date"].isNull()), "bad_date"
        )
        .when(
            F.exists(
                "quotes.close_text",
                lambda close: (close != "") & parse_decimal(close).isNull(),
            ),
            "bad_close",
        )
        .otherwise("ok")
    )
    return parsed.select(
        *index_files.drop("csv_text").columns,
        verdict.alias("verdict"),
        F.get("headers", _only("date_columns")).alias("date_header"),
        F.get("headers", _only("close_columns")).alias("close_header"),
        F.greatest(F.size("lines") - 1, F.lit(0)).cast("bigint").alias("data_lines"),
        "quotes",
    )


def explode_valid_quotes(inspected: DataFrame) -> DataFrame:
    """One row per data line of the files that passed inspection."""
    lines = inspected.filter(F.col("verdict") == "ok").select(
        "index_name", "file_id", F.posexplode("quotes").alias("line_no", "quote")
    )
    return lines.select("index_name", "file_id", "line_no", "quote.*")


def parse_benchmark_quotes(
    index_files: DataFrame, close_header: str | None = None, layouts: Sequence[str] = ()
) -> DataFrame:
    """The benchmark's files as `(line_no, trade_date, close_text)`. Any rejected file is an error."""
    inspected = inspect_files(index_files, close_header, layouts)
    name = "path" if "path" in inspected.columns else "file_id"
    rejected = (
        inspected.filter(F.col("verdict") != "ok").select(name, "verdict").first()
    )
    if rejected:
        raise InputError(
            f"Benchmark file {rejected[name]} cannot be loaded: {rejected['verdict']}."
        )
    line_no = F.shiftleft("file_id", LINE_NUMBER_BITS) + F.col("line_no")
    return explode_valid_quotes(inspected).select(
        line_no.alias("line_no"), "trade_date", "close_text"
    )


def _find_candidate_columns(close_header: str | None) -> dict[str, Column]:
    """Positions of the headers that could be the date, and of those that could be the close."""

    def is_date(header: Column) -> Column:
        return contains_any(F.lower(header), DATE_HEADER_KEYWORDS)

    def is_close(header: Column) -> Column:
        if close_header:
            return F.lower(header) == close_header.lower()
        return ~is_date(header) & contains_any(F.lower(header), CLOSE_HEADER_KEYWORDS)

    return {
        "date_columns": F.array_compact(
            F.transform("headers", lambda header, at: F.when(is_date(header), at))
        ),
        "close_columns": F.array_compact(
            F.transform("headers", lambda header, at: F.when(is_close(header), at))
        ),
    }


def _only(positions: str) -> Column:
    return F.when(F.size(positions) == 1, F.get(positions, 0))


def _parse_quotes(layouts: Sequence[str]) -> Column:
    def trade_date(text: Column) -> Column:
        return parse_date(text, *layouts) if layouts else parse_index_date(text)

    records = F.transform(
        F.slice("lines", 2, F.size("lines")), lambda line: csv_fields(line)
    )
    return F.transform(
        records,
        lambda fields: F.struct(
            trade_date(F.get(fields, _only("date_columns"))).alias("trade_date"),
            strip_separators(F.get(fields, _only("close_columns"))).alias("close_text"),
        ),
    )
