"""Versioned tables with a declared schema, fully overwritten on each write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feeworth.sources.buckets import read_bucketed, write_bucketed
from feeworth.sources.csv_format import read_csv, write_csv
from feeworth.sources.versions import Version, VersionedFolder


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in _fields(schema)
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def cast_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *[
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in _fields(schema)
        ]
    )


def _fields(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class Table:
    """A Parquet or CSV table. Parquet is bucketed by the first `clustered_by` column, if any, and sorted by all of them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        clustered_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = _fields(schema)
        self.versions = VersionedFolder(spark, root)
        self._clustered_by = clustered_by

    def exists(self) -> bool:
        """Whether anything has been written yet."""
        return self.versions.latest() is not None

    def read(self) -> DataFrame:
        """Read the latest published version."""
        return self._scan(self.versions.current())

    def is_tagged(self, tag: str) -> bool:
        """Return whether the table exists and its latest version has the given tag."""
        version = self.versions.latest()
        return version is not None and version.tag == tag

    def replace(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        tag: str = "",
        buckets: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the data read back. `tag` optionally identifies its source."""
        df = cast_to_schema(df, self.schema)
        with self.versions.publishing(file_format, tag) as version:
            if file_format == "csv":
                write_csv(df, version.path)
            elif self._clustered_by:
                write_bucketed(df, version.path, self._clustered_by, buckets)
            else:
                df.write.format(file_format).save(version.path)
        return self._scan(version)

    def _scan(self, version: Version) -> DataFrame:
        if version.kind == "csv":
            return read_csv(self.spark, version.path, self.schema)
        if self._clustered_by:
            return read_bucketed(
                self.spark, version.path, self.schema, self._clustered_by
            )
        return (
            self.spark.read.format(version.kind).schema(self.schema).load(version.path)
        )
