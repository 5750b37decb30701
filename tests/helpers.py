"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import datetime
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from feeworth import duckdb_sql
from feeworth.schemas import INPUT_SCHEMAS
from feeworth.sources import files
from feeworth.sources.versions import PUBLISHED_MARKER

day = datetime.date.fromisoformat


def utc_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows of Python values and a Spark DDL schema."""
    duckdb_ddl = (
        schema.replace("ARRAY<STRUCT<", "STRUCT(").replace(">>", ")[]").replace(":", "")
    )
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        connection.sql(
            f"CREATE TABLE declared ({duckdb_ddl.replace('TIMESTAMP', 'TIMESTAMPTZ')})"
        )
        arrow_schema = connection.table("declared").to_arrow_table().schema
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(rows, INPUT_SCHEMAS.get(schema, schema))
    )


def write_input(
    folder: Path, name: str, rows: Iterable[Sequence], part: str | None = None
) -> None:
    """Write an input table as a single Parquet file, or as a part file in the table's directory if `part` is set."""
    path = (
        folder / f"{name}.parquet" / f"{part}.parquet"
        if part
        else folder / f"{name}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, INPUT_SCHEMAS[name]), path)


def write_files(folder: Path, contents_by_name: Mapping[str, str]) -> None:
    for name, text in contents_by_name.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    column_names = columns or df.columns
    return sorted(
        map(tuple, df.select(*column_names).collect()),
        key=lambda row: [(x is not None, x) for x in row],
    )


def run_reference_query(name: str, folder: str | Path) -> pa.Table:
    """Run the named DuckDB reference query against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(duckdb_sql.build_query(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stop_at_output(path_part: str, published: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before a matching output is published, or just after if `published` is set."""
    write_text = files.write_text

    def fail_on_marker(spark: SparkSession, path: str, text: str = "") -> None:
        should_fail = path_part in path and path.endswith(PUBLISHED_MARKER)
        if published or not should_fail:
            write_text(spark, path, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(files, "write_text", fail_on_marker), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def unreadable(*paths: Path) -> Iterator[None]:
    """Temporarily zero-fill files, preserving size and timestamps, so that a job fails if it reads them."""
    assert paths

    def overwrite(path: Path, content: bytes) -> None:
        file_stat = path.stat()
        path.write_bytes(content)
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    original_contents = {path: path.read_bytes() for path in paths}
    for path, content in original_contents.items():
        overwrite(path, bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            overwrite(path, content)
