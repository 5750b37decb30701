"""Read external CSV files with varying column orders and date layouts as numbered rows of strings.

Each row is identified by its source file and line number, regardless of which other files are present
or how the file was split across tasks. Only files with a quoted line break are read by a single task.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession, Window
from pyspark.sql import functions as F

from feeworth.errors import InputError
from feeworth.functions.dates import DateLayouts, parse_date
from feeworth.operators.balance import broadcast_or_salted_join
from feeworth.operators.ranking import with_running_totals
from feeworth.session import materialize, materialize_as_table
from feeworth.sources import files
from feeworth.sources.arrivals import file_path, filter_to_files, source_file
from feeworth.sources.csv_format import has_unclosed_quote
from feeworth.sources.tables import empty_dataframe

DATE_HEADERS = ("nav_date", "date")
# Each distinct header requires a separate scan.
MAX_HEADERS = 200


@dataclass(frozen=True)
class ParsedCsvFiles:
    """Per-file validation results and parsed lines for a set of CSV files.

    `files` has one row per `source_file` with its `path`, `line_count`, `verdict` and, if the verdict
    is "ok", its `date_layout`. The verdict is "bad_date" if the file has no dates or no allowed layout
    parses them, and "ambiguous" if two layouts parse them with different results.

    `lines` has the requested columns as strings, a 1-based `line_no`, `raw_date`, the parsed `nav_date`,
    the `agreement` between layouts on that date, a `has_surplus` flag for extra fields, and the
    file-level columns.
    """

    files: DataFrame
    lines: DataFrame

    def require_accepted(self) -> None:
        """Raise an InputError naming the first rejected file, if any. Files without data lines are ignored."""
        rejected_file = (
            self.files.filter("verdict != 'ok' AND line_count > 0")
            .orderBy("source_file")
            .first()
        )
        if rejected_file:
            reason = (
                "can be read in several ways"
                if rejected_file.verdict == "ambiguous"
                else "fit no allowed layout"
            )
            dated_lines = self.lines.filter(
                (F.col("source_file") == rejected_file.source_file)
                & (F.col("raw_date") != "")
            )
            example = (
                dated_lines.agg(
                    F.min_by("raw_date", F.coalesce(F.array_min("agreement"), F.lit(0)))
                ).first()[0]
                or ""
            )
            raise InputError(
                f"{rejected_file.source_file} is rejected as {rejected_file.verdict}: its dates, such as "
                f"{example!r}, {reason}. State the right one in date_layouts."
            )

    def numbered_throughout(self) -> DataFrame:
        """Return the lines with `line_no` renumbered across all files, ordered by path."""
        line_counts = self.files.select("source_file", "line_count", "path")
        offsets = with_running_totals(line_counts, {"lines": "line_count"}, ["path"])
        offsets = offsets.selectExpr(
            "source_file", "lines_so_far - line_count AS lines_before"
        )
        lines = broadcast_or_salted_join(
            self.lines, offsets, "source_file", spread_by="line_no"
        )
        return lines.withColumn(
            "line_no", F.col("line_no") + F.col("lines_before")
        ).drop("lines_before")


def read_delivered_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    optional: Sequence[str],
    layouts: DateLayouts,
    strict: bool = False,
    only: DataFrame | None = None,
) -> ParsedCsvFiles:
    """Read a CSV file, or all `*.csv` files under a folder, optionally restricted to those listed in `only`.

    Each file must have a date column in addition to the `required` columns. Unless `strict` is set,
    a date that no allowed layout parses invalidates only its line rather than the whole file.
    """
    options = {"recursiveFileLookup": "true"} | (
        {"pathGlobFilter": "*.csv"} if files.is_folder(spark, path) else {}
    )
    file_headers = materialize(
        _probe_files(spark.read.options(**options).text(path), only)
    )
    header_groups = (
        file_headers.groupBy("header", "spans_lines")
        .agg(F.min("source_file").alias("example"))
        .take(MAX_HEADERS + 1)
    )
    if len(header_groups) > MAX_HEADERS:
        raise InputError(
            f"The files in {path} have over {MAX_HEADERS} different first lines; each needs a header."
        )

    def scan_group(group: Row) -> DataFrame:
        group_files = file_headers.filter(
            (F.col("header") == group.header)
            & (F.col("spans_lines") == group.spans_lines)
        )
        reads_all_files = only is None and len(header_groups) == 1
        return _scan(
            spark.read.options(**options),
            path,
            group,
            required,
            optional,
            None if reads_all_files else group_files,
        )

    string_fields = "".join(
        f", {name} STRING" for name in ("raw_date", *required, *optional)
    )
    empty_df = empty_dataframe(
        spark,
        f"source_file STRING, block BIGINT, serial BIGINT, has_surplus BOOLEAN{string_fields}",
    )
    records = materialize_as_table(
        reduce(DataFrame.unionByName, map(scan_group, header_groups), empty_df)
    )
    dated_records = broadcast_or_salted_join(
        records,
        _parse_date_candidates(records, layouts),
        "raw_date",
        spread_by="serial",
    )

    # The first record of each file is its header, which gets line number 0.
    preceding_count = F.sum("records").over(
        Window.partitionBy("source_file").orderBy("block")
    ) - F.col("records")
    blocks = records.groupBy("source_file", "block").agg(
        F.min("serial").alias("first"), F.count("*").alias("records")
    )
    offsets = blocks.select(_split(), (preceding_count - F.col("first")).alias("shift"))
    with_offsets = broadcast_or_salted_join(
        dated_records.select("*", _split()), offsets, "split", spread_by="serial"
    )
    lines = with_offsets.withColumn("line_no", F.col("serial") + F.col("shift")).filter(
        "line_no > 0"
    )

    file_metadata = file_headers.select(
        "source_file", "modified_at", file_path().alias("path")
    )
    validated_files = materialize(
        _validate_files(file_metadata, lines, layouts, strict)
    )
    lines = broadcast_or_salted_join(
        lines, validated_files, "source_file", spread_by="line_no"
    )
    temp_columns = ["split", "block", "serial", "shift", "readings", "layout_no"]
    return ParsedCsvFiles(
        validated_files,
        lines.withColumn("nav_date", F.get("readings", "layout_no")).drop(
            *temp_columns
        ),
    )


def _split() -> Column:
    return F.struct("source_file", "block").alias("split")


def _add_source_position(df: DataFrame, only: DataFrame | None) -> DataFrame:
    """Add the source file, the offset of the file split (`block`), and a `serial` that is consecutive within it."""
    position_columns = [
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
    ]
    return (
        df.select("*", source_file(), *position_columns)
        if only is None
        else filter_to_files(df, only, *position_columns)
    )


def _probe_files(text: DataFrame, only: DataFrame | None) -> DataFrame:
    """Return each file's `header` and whether it contains multiline records (`spans_lines`)."""
    is_header_candidate = (F.col("block") == 0) & (F.trim("value") != "")
    file_headers = (
        _add_source_position(text, only)
        .groupBy("source_file", "modified_at")
        .agg(
            F.min_by("value", F.when(is_header_candidate, F.col("serial"))).alias(
                "header"
            ),
            F.array_max(F.collect_set(has_unclosed_quote("value"))).alias(
                "spans_lines"
            ),
        )
    )
    return file_headers.dropna(subset="header")


def _scan(
    reader: DataFrameReader,
    path: str,
    header_group: Row,
    required: Sequence[str],
    optional: Sequence[str],
    only: DataFrame | None,
) -> DataFrame:
    headers = [
        name.strip().lower()
        for name in next(csv.reader([header_group.header], skipinitialspace=True))
    ]
    date_header = next(
        (name for name in DATE_HEADERS if name in headers), DATE_HEADERS[-1]
    )
    if missing := [name for name in (*required, date_header) if name not in headers]:
        raise InputError(
            f"Columns {missing} are missing in {header_group.example}; found {headers}."
        )

    def resolve_column(name: str) -> Column:
        return (
            F.col(f"field{headers.index(name)}")
            if name in headers
            else F.lit(None).cast("string")
        )

    # Leaving one field unselected makes Spark pad short lines with nulls instead of treating them as corrupt.
    schema = ", ".join(f"field{i} STRING" for i in range(len(headers) + 2))
    records = _add_source_position(
        reader.csv(path, schema, escape='"', multiLine=header_group.spans_lines), only
    )
    return records.select(
        "source_file",
        "block",
        "serial",
        F.col(f"field{len(headers)}").isNotNull().alias("has_surplus"),
        F.coalesce(F.trim(resolve_column(date_header)), F.lit("")).alias("raw_date"),
        *[resolve_column(name).alias(name) for name in (*required, *optional)],
    )


def _parse_date_candidates(records: DataFrame, layouts: DateLayouts) -> DataFrame:
    """Parse each distinct date string with every layout.

    In `agreement`, layouts that yield the same date share a number, and those that fail to parse are null.
    """
    candidates = F.array(*[parse_date("raw_date", layout) for layout in layouts.in_use])
    parsed_dates = (
        records.select("raw_date").distinct().withColumn("readings", candidates)
    )
    return parsed_dates.withColumn(
        "agreement",
        F.transform("readings", lambda date: F.array_position("readings", date)),
    )


def _validate_files(
    file_metadata: DataFrame, lines: DataFrame, layouts: DateLayouts, strict: bool
) -> DataFrame:
    kind_counts = lines.groupBy(
        "source_file", F.when(F.col("raw_date") != "", F.col("agreement")).alias("kind")
    ).count()
    summaries = kind_counts.groupBy("source_file").agg(
        F.sum("count").alias("line_count"), F.collect_set("kind").alias("kinds")
    )
    allowed_layouts = layouts.allowed_for(F.col("path"))
    kinds_to_check = F.filter(
        "kinds",
        lambda kind: F.lit(strict)
        | F.exists(allowed_layouts, lambda i: kind[i].isNotNull()),
    )
    matching_layouts = F.filter(
        allowed_layouts, lambda i: F.forall("kinds", lambda kind: kind[i].isNotNull())
    )
    layouts_agree = F.forall(
        "kinds",
        lambda kind: F.forall(
            "fitting", lambda i: kind[i] == kind[F.col("fitting")[0]]
        ),
    )
    has_match = (F.size("kinds") > 0) & (F.size("fitting") > 0)
    layout_no = F.when(F.col("verdict") == "ok", F.col("fitting")[0])
    return (
        file_metadata.join(summaries, "source_file", "left")
        .fillna({"line_count": 0})
        .withColumn("kinds", kinds_to_check)
        .withColumn("fitting", matching_layouts)
        .withColumn(
            "verdict",
            F.when(
                has_match, F.when(layouts_agree, "ok").otherwise("ambiguous")
            ).otherwise("bad_date"),
        )
        .withColumns(
            {
                "layout_no": layout_no,
                "date_layout": F.get(F.lit(layouts.in_use), layout_no),
            }
        )
        .drop("kinds", "fitting")
    )
