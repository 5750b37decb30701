"""Change detection for added, modified and deleted input files, and file pruning for scans.

A file's version is a hash of its length and modification time. If a tool may modify a file without changing
either, set COMPARE_CONTENT_CONF to "true" in the session to hash the file's content (at most 2 GB) instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.operators.balance import with_join_hint
from feeworth.operators.changes import content_digest

COMPARE_CONTENT_CONF = "spark.feeworth.compareFileContent"

_PATH_HASH_BUCKETS = 1 << 16


def source_file() -> Column:
    """Return the URL of the file that a scanned row comes from."""
    return F.col("_metadata.file_path").alias("source_file")


def file_path() -> Column:
    """Return the URL-decoded `source_file`, for displaying and sorting paths."""
    return F.url_decode(F.replace("source_file", F.lit("+"), F.lit("%2B")))


def get_version_method(spark: SparkSession) -> str:
    """Return the column hashed with a file's length to version it. Versions from different methods are not comparable."""
    return (
        "content"
        if spark.conf.get(COMPARE_CONTENT_CONF, "false").lower() == "true"
        else "modificationTime"
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list each `source_file` at or under `path`, with its `version`."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.select(
        source_file(), F.xxhash64("length", get_version_method(spark)).alias("version")
    )


def compute_folder_digest(spark: SparkSession, path: str) -> str:
    """Compute a digest that changes when any file at or under `path` is added, renamed, modified or deleted."""
    return str(
        list_files(spark, path).agg(content_digest("source_file", "version")).first()[0]
    )


def build_path_hash_filter(selected_files: DataFrame) -> Column:
    """Build a predicate that prunes a scan to `selected_files`.

    It uses a bounded set of path hash buckets, so a few other files may also match.
    """
    hash_buckets = selected_files.agg(
        F.collect_set(F.pmod(F.xxhash64("source_file"), F.lit(_PATH_HASH_BUCKETS)))
    ).first()[0]
    return F.expr(
        f"pmod(xxhash64(_metadata.file_path), {_PATH_HASH_BUCKETS}) IN ({', '.join(map(str, hash_buckets or [-1]))})"
    )


def filter_to_files(
    scan: DataFrame, selected_files: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Filter `scan` to the files in `selected_files`, which should be materialized.

    Adds `source_file` and any `extra_columns`, which are evaluated at the scan.
    """
    pruned_df = scan.filter(build_path_hash_filter(selected_files)).select(
        "*", source_file(), *extra_columns
    )
    return pruned_df.join(
        with_join_hint(selected_files.select("source_file")), "source_file", "left_semi"
    )
