"""Bucketed, sorted Parquet, which lets downstream jobs group and window by the bucket key without a shuffle.

Spark tracks bucketing only through its catalog. The files are registered as an external table just for
writing or query planning, and the bucket count is stored in a sidecar file, so jobs need no shared metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feeworth.operators.balance import cpu_bound_partition_count
from feeworth.sources import files

BUCKET_COUNT_FILE = "_BUCKETS"


def write_bucketed(
    df: DataFrame, path: str, sort_columns: Sequence[str], num_tasks: int | None = None
) -> None:
    """Write `df` bucketed by the first of `sort_columns`, with one bucket per task.

    Input that is already partitioned the same way produces one file per bucket.
    """
    spark = df.sparkSession
    num_buckets = min(
        num_tasks or cpu_bound_partition_count(df),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    with _temp_table_name(spark) as table_name:
        df.write.bucketBy(num_buckets, sort_columns[0]).sortBy(
            *sort_columns
        ).saveAsTable(table_name, "parquet", path=files.qualify_path(spark, path))
    files.write_text(spark, f"{path}/{BUCKET_COUNT_FILE}", str(num_buckets))


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, sort_columns: Sequence[str]
) -> DataFrame:
    """Read a table written by `write_bucketed` in this or another session."""
    num_buckets = int(files.read_text(spark, f"{path}/{BUCKET_COUNT_FILE}"))
    location = files.qualify_path(spark, path)
    escaped_location = location.replace("\\", r"\\").replace("'", r"\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet CLUSTERED BY ({sort_columns[0]}) "
            f"SORTED BY ({', '.join(sort_columns)}) INTO {num_buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Dropping an external table keeps its files, and DataFrames created from it remain valid.
    """
    table_name = f"feeworth_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
