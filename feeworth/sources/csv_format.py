"""Readers and writers for CSV with a header that round-trip any string losslessly.

A file is splittable across tasks only if no quoted field contains a line break. The writer checks
for line breaks and, if there are none, adds a marker file that lets readers split the input.
"""

from __future__ import annotations

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feeworth.session import observe_metrics
from feeworth.sources import files

SPLITTABLE_MARKER = "_SPLITTABLE"

# Override the session's records-per-file limit, and skip the hidden checksum file on local file systems.
SINGLE_FILE_WRITE_OPTIONS = {
    "maxRecordsPerFile": "0",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_DIALECT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Nulls are written as empty fields and empty strings as "". The reader can distinguish them only if
# its nullValue is a sentinel that differs from both.
_UNUSED_NULL_MARKER = "\uffffnull\uffff"


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that preserves surrounding whitespace and escapes quotes by doubling, as other CSV tools expect."""
    return df.write.format("csv").options(**_DIALECT_OPTIONS)


def to_csv_line(*columns: str) -> Column:
    """Serialize the columns as `csv_writer` would, without a line terminator."""
    return F.to_csv(F.struct(*columns), _DIALECT_OPTIONS)


def csv_reader(
    spark: SparkSession, schema: StructType | str, multi_line: bool = True
) -> DataFrameReader:
    """Return a reader that fails fast on a header or value that does not match the schema."""
    options = {
        "multiLine": multi_line,
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": _UNUSED_NULL_MARKER,
    }
    return (
        spark.read.format("csv").schema(schema).options(**_DIALECT_OPTIONS, **options)
    )


def write_csv(df: DataFrame, output_dir: str, **options: str) -> None:
    """Write `df` to a new directory, adding SPLITTABLE_MARKER if no string value contains a line break."""
    string_columns = [F.col(name) for name, dtype in df.dtypes if dtype == "string"]
    line_break_flags = F.array(
        F.lit(False),
        *[column.contains(char) for column in string_columns for char in "\r\n"],
    )
    observed_df, observation = observe_metrics(
        df, breaks=F.count_if(F.array_max(line_break_flags))
    )
    csv_writer(observed_df).options(**options).save(output_dir)
    if not observation.get["breaks"]:
        files.write_text(df.sparkSession, f"{output_dir}/{SPLITTABLE_MARKER}")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a directory written by `write_csv`, or a single file from it."""
    is_splittable = files.is_folder(spark, path) and files.exists(
        spark, f"{path}/{SPLITTABLE_MARKER}"
    )
    return csv_reader(spark, schema, multi_line=not is_splittable).load(path)


def has_unclosed_quote(line: str) -> Column:
    """Check whether a line has an odd number of quotes, meaning its record may continue on the next line."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1
