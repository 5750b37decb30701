"""Read and write one date-sorted price CSV per scheme, for consumers that need a single fund.

Each file has its own partition folder, `shelf=<last two digits of the code>/label=<file label>`. File
systems handle names outside printable ASCII inconsistently, so those characters and "%" are
percent-encoded as UTF-8 before Spark applies its own escaping. A label that exceeds the file name limit
falls back to the scheme code. The CSV lookup table in `_labels` always maps the exact label to its folder.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feeworth.errors import InputError
from feeworth.functions.names import file_label
from feeworth.operators.balance import cpu_bound_partition_count
from feeworth.sources import files
from feeworth.sources.csv_format import (
    SINGLE_FILE_WRITE_OPTIONS,
    to_csv_line,
    csv_reader,
    csv_writer,
)
from feeworth.sources.versions import VersionedFolder

SCHEME_FILE_SCHEMA = "nav_date DATE, nav DOUBLE, schemecode BIGINT, schemename STRING"
LABELS_FOLDER = "_labels"
LABELS = "file_label STRING, folder STRING"

_NON_PORTABLE_CHAR_PATTERN = r"[^ -$&-~]"
_SPARK_ESCAPED_CHAR_PATTERN = r"[#%'=\[\]^{]"
_MAX_NAME_BYTES = 255

# An intermediate shard level keeps each folder small and lets Spark list them with few tasks.
_NUM_SHARDS = 100

_READ_WAVES = 4
# Each file gets a new parser, which by default allocates buffers for a million characters and 20,480 columns.
_SMALL_FILE_READ_OPTIONS = {"inputBufferSize": "16384", "maxColumns": "64"}


class SchemeFiles:
    """A versioned set of per-scheme CSV files that is replaced atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, root)

    def replace(self, histories_df: DataFrame) -> None:
        """Replace all files without a shuffle. Expects one materialized row per scheme with a `prices` array."""
        label = file_label("schemecode", "schemename")
        encoded_label = _percent_encode(label, _NON_PORTABLE_CHAR_PATTERN)
        fits_name_limit = (
            F.length(_partition_folder_name(encoded_label)) <= _MAX_NAME_BYTES
        )
        partition_label = F.when(fits_name_limit, encoded_label).otherwise(
            F.col("schemecode").cast("string")
        )
        partition_cols = {
            "shelf": F.pmod("schemecode", _NUM_SHARDS),
            "label": partition_label,
        }

        schemes_df = histories_df.filter(F.size("prices") > 0).withColumns(
            partition_cols
        )
        prices_df = (
            schemes_df.select(
                "schemecode", "schemename", *partition_cols, F.inline("prices")
            )
            .sortWithinPartitions(*partition_cols, "nav_date", "entry_no")
            .select("nav_date", "nav", "schemecode", "schemename", *partition_cols)
        )
        partition_path = F.concat(
            F.lit("shelf="), "shelf", F.lit("/"), _partition_folder_name(F.col("label"))
        )
        labels_df = schemes_df.select(
            label.alias("file_label"), partition_path.alias("folder")
        )

        def write_version(path: str) -> None:
            if mounted_path := files.mounted_path(self.spark, path):
                _write_to_mounted_fs(
                    schemes_df.select(
                        partition_path.alias("folder"),
                        _build_file_content().alias("content"),
                    ),
                    mounted_path,
                )
            else:
                csv_writer(prices_df).options(**SINGLE_FILE_WRITE_OPTIONS).partitionBy(
                    *partition_cols
                ).save(path)
            csv_writer(labels_df).save(f"{path}/{LABELS_FOLDER}")

        self.versions.publish(write_version, "csv")

    def read_all(self) -> DataFrame:
        """Read all scheme files into one DataFrame.

        Coalesces because Spark assigns each file a 4 MB open cost and would start a task per few dozen small files.
        """
        reader = csv_reader(self.spark, SCHEME_FILE_SCHEMA).options(
            recursiveFileLookup="true", **_SMALL_FILE_READ_OPTIONS
        )
        df = reader.load(self.versions.current().path)
        return df.coalesce(_READ_WAVES * cpu_bound_partition_count(df))

    def read_one(self, label: str) -> DataFrame:
        """Read the scheme file with the given label, without listing the other files."""
        root = self.versions.current().path
        labels_df = csv_reader(self.spark, LABELS).load(f"{root}/{LABELS_FOLDER}/*.csv")
        entry = labels_df.filter(F.col("file_label") == label).first()
        if entry is None:
            raise InputError(f"No scheme file has the label {label!r}.")
        return csv_reader(self.spark, SCHEME_FILE_SCHEMA).load(
            f"{root}/{entry['folder']}".replace("}", r"\}")
        )


def _build_file_content() -> Column:
    """Serialize a scheme's prices to CSV bytes. The code and name end every line, so they are quoted only once."""

    def format_line_prefix(price: Column) -> Column:
        return F.array_join(
            F.array(price["nav_date"].cast("string"), price["nav"].cast("string")),
            ",",
            "",
        )

    line_suffix = F.concat(
        F.lit(","), to_csv_line("schemecode", "schemename"), F.lit("\n")
    )
    sorted_prices = F.sort_array(
        F.arrays_zip("prices.nav_date", "prices.entry_no", "prices.nav")
    )
    lines = F.call_function(
        "array_join", F.transform(sorted_prices, format_line_prefix), line_suffix
    )
    return F.concat(
        F.lit("nav_date,nav,schemecode,schemename\n"), lines, line_suffix
    ).cast("binary")


def _write_to_mounted_fs(contents_df: DataFrame, root: str) -> None:
    """Write each row's `content` to its `folder` from the executors. A retried task replaces each file atomically.

    This bypasses Hadoop, which without its native library spawns a `chmod` process for each file and
    folder on a mounted disk. That takes far longer than writing a small file.
    """

    def write_file(row: Row) -> None:
        folder = Path(root, row.folder)
        folder.mkdir(parents=True, exist_ok=True)
        temp_path = folder / f".{uuid.uuid4().hex}"
        temp_path.write_bytes(row.content)
        temp_path.replace(folder / "part-00000.csv")

    contents_df.foreach(write_file)


def _percent_encode(text: Column, pattern: str) -> Column:
    encoded = F.transform(
        F.split(text, ""),
        lambda c: F.when(c.rlike(pattern), F.url_encode(c)).otherwise(c),
    )
    return F.when(text.rlike(pattern), F.array_join(encoded, "")).otherwise(text)


def _partition_folder_name(label: Column) -> Column:
    return F.concat(
        F.lit("label="), _percent_encode(label, _SPARK_ESCAPED_CHAR_PATTERN)
    )
