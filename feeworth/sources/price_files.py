"""Read plain price tables: CSV files with `schemecode`, `date` or `nav_date`, `nav`, and an optional `record_id`.

For duplicate prices of the same scheme and date, the higher `record_id` takes precedence. Lines without
an ID take precedence over all lines with one, and are ranked by later path, then by later line number.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.functions.dates import DateLayouts
from feeworth.functions.parsing import parse_decimal
from feeworth.sources.delivered_csv import ParsedCsvFiles, read_delivered_csv

RAW_COLUMNS = ("raw_record_id", "raw_schemecode", "raw_date", "raw_nav")

_SYNTHETIC_ID_OFFSET = 1 << 62


def read_price_files(
    spark: SparkSession,
    path: str,
    layouts: DateLayouts,
    strict: bool = False,
    only: DataFrame | None = None,
) -> ParsedCsvFiles:
    """Read price files into lines with RAW_COLUMNS, their typed values, and a rejection `reason` (null if valid)."""
    csv_files = read_delivered_csv(
        spark, path, ["schemecode", "nav"], ["record_id"], layouts, strict, only
    )
    raw_lines = csv_files.lines.withColumnsRenamed(
        {name: f"raw_{name}" for name in ("record_id", "schemecode", "nav")}
    )
    id_columns = {
        name: F.col(f"raw_{name}").try_cast("bigint")
        for name in ("record_id", "schemecode")
    }
    reason = (
        F.when(F.col("verdict") != "ok", F.concat(F.lit("file_"), "verdict"))
        .when(F.col("has_surplus"), "surplus_fields")
        .when(
            F.col("nav_date").isNull(),
            F.when(F.col("raw_date") == "", "no_date").otherwise("bad_date"),
        )
        .when(F.col("nav").isNull(), "bad_nav")
        .when(F.col("schemecode").isNull(), "bad_code")
        .when(
            F.col("record_id").isNull() & F.col("raw_record_id").isNotNull(),
            "bad_record_id",
        )
    )
    typed_lines = raw_lines.withColumns(
        id_columns
        | {"nav": parse_decimal("raw_nav"), "published_at": F.col("modified_at")}
    )
    return replace(csv_files, lines=typed_lines.withColumn("reason", reason))


def to_feed_records(prices: ParsedCsvFiles) -> DataFrame:
    """Convert all lines to feed records, generating synthetic IDs where missing. Invalid lines get a null `nav`."""
    lines = prices.numbered_throughout()
    return _select_feed_columns(
        lines.withColumn(
            "record_id",
            F.coalesce("record_id", F.col("line_no") + _SYNTHETIC_ID_OFFSET),
        )
    )


def to_stable_feed_records(prices: ParsedCsvFiles) -> DataFrame:
    """Convert lines like `to_feed_records`, but with IDs that do not depend on other files.

    A line without a `record_id` is identified by its `ranking_file` and line number.
    """
    ranking_file = F.when(F.col("record_id").isNull(), F.col("path"))
    lines = prices.lines.withColumns(
        {"ranking_file": ranking_file, "record_id": F.coalesce("record_id", "line_no")}
    )
    return _select_feed_columns(lines, "source_file", "ranking_file")


def _select_feed_columns(lines: DataFrame, *extra_columns: str) -> DataFrame:
    nav = F.when(F.col("reason").isNull(), F.col("nav")).alias("nav")
    return lines.select(
        "record_id", "schemecode", "nav_date", nav, "published_at", *extra_columns
    )
