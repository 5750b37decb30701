"""Locate a named input in a folder and read it with its declared schema.

Every input may be `<name>.parquet` or `<name>.csv`, either a single file or a folder of part files.
Raw downloads are also supported:

* `catalog_pages/*.json`: one JSON array of schemes per file, ordered by file name;
* `scheme_catalog/*.json`: the same format, read as the catalogue itself;
* `nav_payloads/**/<schemecode>.json`: one price history per file, where the last path is the latest;
* `nav_feed/**/*.csv`: plain price tables, as described in `price_files`;
* `index_files/<index name>/*.csv`: index histories in any layout, where the last path is the latest;
* `index_quotes/*.csv`: the benchmark history in any layout.

An optional `date_layouts.json` in the same folder configures the CSV date layouts; see `DateLayouts`.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from feeworth.errors import InputError
from feeworth.functions.dates import DateLayouts, parse_date
from feeworth.operators.balance import repartition_to_cores
from feeworth.operators.ranking import with_position
from feeworth.schemas import INPUT_SCHEMAS
from feeworth.session import materialize_as_table
from feeworth.sources import files
from feeworth.sources.arrivals import filter_to_files
from feeworth.sources.catalog_json import PAGE_ORDER_COLUMNS, catalog_entries
from feeworth.sources.csv_format import has_unclosed_quote
from feeworth.sources.index_csv import parse_benchmark_quotes
from feeworth.sources.price_files import (
    to_feed_records,
    to_stable_feed_records,
    read_price_files,
)

DATE_LAYOUTS_FILE = "date_layouts.json"

# Inputs whose column names may vary in case and surrounding whitespace.
FLEXIBLE_HEADER_INPUTS = {"scheme_catalog"}
# Inputs that hold a whole document per row: small on disk, but slow to parse.
DOCUMENT_INPUTS = {"nav_payloads", "catalog_pages", "index_files"}

# Validate each file's header against the first file's, so mismatched part files fail instead of being misread.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "recursiveFileLookup": "true",
}


def has_input(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the folder contains the named input in any supported format."""
    return any(files.exists(spark, path) for path in _candidate_paths(folder, name))


def resolve_input_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the named input, trying Parquet, then CSV, then a folder of raw downloads."""
    for path in _candidate_paths(folder, name):
        if files.exists(spark, path):
            return path
    raise InputError(
        f"Input {name} is missing; looked for {', '.join(_candidate_paths(folder, name))}."
    )


def _candidate_paths(folder: str, name: str) -> list[str]:
    suffixes = [".parquet", ".csv"] + (
        [""] if name in (*_DOWNLOAD_READERS, "nav_feed", "index_quotes") else []
    )
    return [f"{folder.rstrip('/')}/{name}{suffix}" for suffix in suffixes]


def load_date_layouts(spark: SparkSession, folder: str) -> DateLayouts:
    """Load the date layouts configured for the folder's inputs."""
    path = f"{folder.rstrip('/')}/{DATE_LAYOUTS_FILE}"
    return DateLayouts.of(
        json.loads(files.read_text(spark, path)) if files.exists(spark, path) else None
    )


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named input with its declared schema."""
    return read_input_from_path(
        spark,
        resolve_input_path(spark, folder, name),
        name,
        load_date_layouts(spark, folder),
    )


def read_input_from_path(
    spark: SparkSession, path: str, name: str, layouts: DateLayouts
) -> DataFrame:
    """Read the named input from `path`. Raises InputError if a price file has unparseable or ambiguous dates."""
    if name == "nav_feed" and _is_csv_price_feed(spark, path):
        prices = read_price_files(spark, path, layouts)
        prices.require_accepted()
        return to_feed_records(prices)
    if path.endswith(".csv"):
        configured_layouts = layouts.stated_for(path) or (
            layouts.otherwise if name == "nav_feed" else ()
        )
        return conform_to_schema(
            _scan_csv(spark, path, INPUT_SCHEMAS[name]),
            INPUT_SCHEMAS[name],
            configured_layouts,
        )
    if name == "index_quotes" and not path.endswith(".parquet"):
        return parse_benchmark_quotes(
            _read_downloaded_indexes(spark, path), layouts=layouts.stated_for(path)
        )
    if not path.endswith(".parquet"):
        return _DOWNLOAD_READERS[name](spark, path)
    reader = spark.read.option(
        "recursiveFileLookup", not files.has_partitions(spark, path)
    )
    if name in FLEXIBLE_HEADER_INPUTS:
        return conform_to_schema(reader.parquet(path), INPUT_SCHEMAS[name])
    df = reader.schema(INPUT_SCHEMAS[name]).parquet(path)
    return repartition_to_cores(df) if name in DOCUMENT_INPUTS else df


def read_feed_files(
    spark: SparkSession, path: str, layouts: DateLayouts, selected_files: DataFrame
) -> DataFrame:
    """Read feed records from `selected_files`, adding `source_file` and, for plain price files, `ranking_file`."""
    if _is_csv_price_feed(spark, path):
        prices = read_price_files(spark, path, layouts, only=selected_files)
        prices.require_accepted()
        # Materialize the typed records; otherwise every downstream filter reparses each line several times.
        return materialize_as_table(to_stable_feed_records(prices))
    null_ranking_file = F.lit(None).cast("string").alias("ranking_file")
    return filter_to_files(
        read_input_from_path(spark, path, "nav_feed", layouts),
        selected_files,
        null_ranking_file,
    )


def _is_csv_price_feed(spark: SparkSession, path: str) -> bool:
    if path.endswith(".csv"):
        return (
            "published_at"
            not in normalize_headers(
                spark.read.options(**CSV_READ_OPTIONS).csv(path)
            ).columns
        )
    return not path.endswith(".parquet")


def _scan_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files, using non-splittable multiline mode only if they have a text column and an unclosed quote."""
    options = CSV_READ_OPTIONS | {
        "recursiveFileLookup": not files.has_partitions(spark, path)
    }
    df = spark.read.options(**options).csv(path)
    non_string_columns = {
        field.name
        for field in StructType.fromDDL(schema)
        if field.dataType != StringType()
    }
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    if (
        set(normalize_headers(df).columns) <= non_string_columns
        or lines.filter(has_unclosed_quote("value")).isEmpty()
    ):
        return df
    return spark.read.options(**options, multiLine="true").csv(path)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case and trim every column name."""
    return df.toDF(*[name.strip().lower() for name in df.columns])


def conform_to_schema(
    df: DataFrame, schema: str, date_layouts: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the columns of `schema`, matched by normalized name. Invalid values raise an error.

    Dates are parsed as ISO unless `date_layouts` is given.
    """
    df, target_schema = normalize_headers(df), StructType.fromDDL(schema)
    missing = [name for name in target_schema.names if name not in df.columns]
    if missing:
        raise InputError(f"Columns {missing} are missing; found {df.columns}.")

    def cast_field(field: StructField) -> Column:
        value = F.col(field.name)
        if not (date_layouts and field.dataType == DateType()):
            return value.cast(field.dataType)
        allowed_layouts = " or ".join(date_layouts)
        error_message = F.concat(
            F.lit(f"{field.name} '"),
            value,
            F.lit(f"' is not written as {allowed_layouts}."),
        )
        parsed_date = F.coalesce(
            parse_date(value, *date_layouts), F.raise_error(error_message)
        )
        return F.when(value.isNotNull(), parsed_date).alias(field.name)

    return df.select(*map(cast_field, target_schema))


def _read_whole_files(
    spark: SparkSession, folder: str, pattern: str, id_column: str, text_column: str
) -> DataFrame:
    """Read one row per file, numbered from 1 in path order. Only the paths are sorted, not the contents."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup="true")
        .load(folder)
    )
    positions = with_position(files_df.select("path"), order=["path"])
    return files_df.join(positions, "path").select(
        F.col("position").alias(id_column),
        F.col("modificationTime").alias("fetched_at"),
        F.regexp_replace(F.col("content").cast("string"), "\\A\ufeff", "").alias(
            text_column
        ),
        "path",
    )


def _read_downloaded_pages(spark: SparkSession, folder: str) -> DataFrame:
    return _read_whole_files(spark, folder, "*.json", "page_id", "body")


def _read_downloaded_catalog(spark: SparkSession, folder: str) -> DataFrame:
    listings = with_position(
        catalog_entries(_read_downloaded_pages(spark, folder)), order=PAGE_ORDER_COLUMNS
    )
    return conform_to_schema(
        listings.withColumnRenamed("position", "listing_no"),
        INPUT_SCHEMAS["scheme_catalog"],
    )


def _read_downloaded_payloads(spark: SparkSession, folder: str) -> DataFrame:
    scheme_code = F.regexp_extract("path", r"/(\d+)[^/]*\z", 1).try_cast("bigint")
    missing_code_error = F.raise_error(
        F.concat(F.lit("File name does not start with a scheme code: "), "path")
    )
    fetches = _read_whole_files(spark, folder, "*.json", "fetch_id", "payload")
    fetches = fetches.withColumns(
        {
            "schemecode": F.coalesce(scheme_code, missing_code_error),
            "status_code": F.lit(200),
        }
    )
    return conform_to_schema(fetches, INPUT_SCHEMAS["nav_payloads"])


def _read_downloaded_indexes(spark: SparkSession, folder: str) -> DataFrame:
    index_files = _read_whole_files(spark, folder, "*.csv", "file_id", "csv_text")
    parent_folder = F.element_at(F.split("path", "/"), -2)
    return index_files.select(
        "file_id", parent_folder.alias("index_name"), "csv_text", "path"
    )


_DOWNLOAD_READERS = {
    "catalog_pages": _read_downloaded_pages,
    "scheme_catalog": _read_downloaded_catalog,
    "nav_payloads": _read_downloaded_payloads,
    "index_files": _read_downloaded_indexes,
}
