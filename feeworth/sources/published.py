"""Publish CSV tables to fixed paths for consumers that cannot resolve versioned folders."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeworth.errors import InputError
from feeworth.operators.changes import content_digest
from feeworth.sources import files
from feeworth.sources.csv_format import read_csv, write_csv

DRAFTS_FOLDER = "drafts"
RETIRED_FOLDER = "retired"


def publish_csv(
    df: DataFrame, root: str, path: str, as_one_file: bool = False
) -> DataFrame:
    """Publish a materialized `df` to `<root>/<path>` as a CSV folder or single file, and return it read from there.

    The data is written to a staging path and verified before being moved into place, so the target
    is either complete or, between the two renames, absent. The previous table is archived under `retired/`.
    """
    spark = df.sparkSession
    run_id = uuid.uuid4().hex
    target_path = f"{root}/{path}"
    staging_path = f"{root}/{DRAFTS_FOLDER}/{run_id}"
    write_csv(
        df.coalesce(1) if as_one_file else df, staging_path, maxRecordsPerFile="0"
    )
    if as_one_file:
        (part_file,) = (
            name
            for name in files.list_child_names(spark, staging_path)
            if name.endswith(".csv")
        )
        staging_path = f"{staging_path}/{part_file}"
    if _compute_digest(read_csv(spark, staging_path, df.schema)) != _compute_digest(df):
        raise InputError(
            f"{path} was not published: the rows read back from {staging_path} differ from those computed."
        )
    if files.exists(spark, target_path):
        files.move(spark, target_path, f"{root}/{RETIRED_FOLDER}/{run_id}/{path}")
    files.move(spark, staging_path, target_path)
    return read_csv(spark, target_path, df.schema)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, row count, null count and `checksum` (the sum of its values' magnitudes)."""

    def magnitude(name: str, dtype: str) -> Column:
        to_numeric = {"string": F.length, "date": F.unix_date}.get(dtype, F.col)
        return F.abs(to_numeric(name).cast("double"))

    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.coalesce(F.sum(magnitude(name, dtype)), F.lit(0.0)).alias("checksum"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _compute_digest(df: DataFrame) -> object:
    return df.agg(
        content_digest(*df.columns, *[F.col(name).isNull() for name in df.columns])
    ).first()[0]
