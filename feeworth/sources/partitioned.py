"""Partitioned Parquet tables that a job updates incrementally in batches.

A batch rewrites the affected partitions to a new folder using an anti-join and a union. That folder
also holds a manifest with the locations of the unchanged partitions, and its commit marker publishes
all of the job's tables atomically. Reads are plain scans of the listed folders, so any Parquet reader works.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.operators.balance import (
    MAX_BROADCAST_ROWS,
    fits_one_task,
    partition_count_for_rows,
)
from feeworth.sources import files
from feeworth.sources.tables import cast_to_schema, empty_dataframe
from feeworth.sources.versions import PARTITION_LIST_FILE, VersionedFolder

UNPARTITIONED = "0"
# Bucket ranges of consecutive scheme codes into at most 1,024 partitions.
PARTITION_BY_SCHEME = "pmod(schemecode DIV 1024, 1024)"
PARTITION_BY_QUARTER = "int(replace(quarter, 'Q', ''))"
# Partitions that average fewer rows per file are compacted when a batch modifies them.
MIN_ROWS_PER_FILE = 20_000
# A write needs only one sort, so each writer can handle several tasks' worth of rows and produce larger files.
TASKS_PER_WRITER = 4

_PARTITION_COLUMN = "part"


def month_partition_expr(date_expr: str) -> str:
    """Return a SQL expression for a date's month as a yyyyMM integer, such as 202103."""
    return f"year({date_expr}) * 100 + month({date_expr})"


@dataclass(frozen=True)
class Layout:
    """Table definition. `partition` is a low-cardinality integer SQL expression, derived from `key` if there is one."""

    name: str
    schema: str
    key: Sequence[str] = ()
    partition: str = UNPARTITIONED


class Snapshot:
    """A job's tables as of one batch. `tag` is that batch's tag, or None before the first batch."""

    def __init__(self, spark: SparkSession, tag: str | None, folders: Iterable[str]):
        self.spark, self.tag = spark, tag
        self.folders: dict[str, list[str]] = defaultdict(list)
        for folder in folders:
            self.folders[folder.split("/")[-2]].append(folder)

    def read(
        self, table: Layout, partitions: Container[int] | None = None
    ) -> DataFrame:
        """Read the whole table or only the given partitions. Later batches do not affect the returned DataFrame."""
        paths = [
            path
            for path in self.folders[table.name]
            if partitions is None or _parse_partition_value(path) in partitions
        ]
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", "true"
        )
        return (
            reader.parquet(*paths)
            if paths
            else empty_dataframe(self.spark, table.schema)
        )

    def read_in_waves(
        self, table: Layout, partitions: Sequence[int]
    ) -> tuple[DataFrame, int]:
        """Return the given partitions and their row count, for steps that hold all of a task's rows in memory.

        Spark assigns each core one large split per scan, so large inputs are read as a union of several scans.
        """
        df = self.read(table, partitions)
        row_count = df.count() if partitions else 0
        num_scans = min(
            partition_count_for_rows(df, row_count)
            // self.spark.sparkContext.defaultParallelism,
            len(partitions),
        )
        scans = (self.read(table, partitions[i::num_scans]) for i in range(num_scans))
        return reduce(DataFrame.union, scans) if num_scans > 1 else df, row_count

    def matching(self, table: Layout, keys: DataFrame) -> DataFrame:
        """Semi-join the table with the materialized `keys`, whose columns must determine the partition."""
        broadcast_partitions, merge_partitions = self._by_load(
            table, _count_rows_by_partition(table, keys)
        )
        matches = (
            self.read(table, partitions).join(
                _filter_partitions(table, keys, partitions).hint(join_hint),
                keys.columns,
                "left_semi",
            )
            for partitions, join_hint in (
                (broadcast_partitions, "broadcast"),
                (merge_partitions, "merge"),
            )
        )
        return reduce(DataFrame.union, matches)

    def _by_load(
        self, table: Layout, key_counts: Mapping[int, int]
    ) -> tuple[list[int], list[int]]:
        """Split the existing partitions in `key_counts` into those whose keys fit in one broadcast and the rest."""
        partitions = sorted(
            key_counts.keys() & map(_parse_partition_value, self.folders[table.name]),
            key=key_counts.get,
        )
        cutoff = bisect_right(
            list(accumulate(map(key_counts.get, partitions))), MAX_BROADCAST_ROWS
        )
        return partitions[:cutoff], partitions[cutoff:]


class Batch(Snapshot):
    """An in-progress update to a job's tables. It reads its own writes and may write each table once."""

    def __init__(self, before: Snapshot, tag: str, path: str):
        super().__init__(before.spark, tag, sum(before.folders.values(), []))
        self.path = path

    def append(self, table: Layout, rows: DataFrame, row_count: int = 0) -> DataFrame:
        """Append rows without rewriting existing files, and return them as read back from storage.

        Pass `row_count` for narrow rows: they compress so well that Spark would give one task too many to sort.
        Large appends to an unpartitioned table are written without a shuffle.
        """
        existing_folder_count = len(self.folders[table.name])
        if fits_one_task(row_count):
            partitioned_df = _rebalance_by_partition(table, rows)
        elif table.partition == UNPARTITIONED:
            partitioned_df = _union_with_partition_column(table, rows)
        else:
            range_keys = [
                _PARTITION_COLUMN,
                *table.key,
                F.xxhash64(*cast_to_schema(rows, table.schema).columns),
            ]
            partitioned_df = _union_with_partition_column(
                table, rows
            ).repartitionByRange(partition_count_for_rows(rows, row_count), *range_keys)
        self._write(table, partitioned_df, replaced=())
        return Snapshot(
            self.spark, self.tag, self.folders[table.name][existing_folder_count:]
        ).read(table)

    def replace(self, table: Layout, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`."""
        self._write(
            table,
            _rebalance_by_partition(table, rows),
            set(map(_parse_partition_value, self.folders[table.name])),
        )

    def upsert(self, table: Layout, changes: DataFrame) -> None:
        """Replace all rows for each key in the materialized `changes`. Rows with `is_deleted` only delete their key.

        Large partitions with few changes are copied by the tasks that read them, without a shuffle.
        A partition's changes also skip the shuffle if there are enough to fill a file in every writer.
        """
        change_counts = _count_rows_by_partition(table, changes)
        if not change_counts:
            return

        def drop_changed_keys(
            df: DataFrame, partitions: Sequence[int], join_hint: str
        ) -> DataFrame:
            keys = _filter_partitions(table, changes, partitions).select(*table.key)
            return df.join(keys.hint(join_hint), list(table.key), "left_anti")

        broadcast_partitions, merge_partitions = self._by_load(table, change_counts)
        existing_df, row_count = self.read_in_waves(table, broadcast_partitions)
        unchanged_df = drop_changed_keys(existing_df, broadcast_partitions, "broadcast")
        to_rebalance = (
            [
                drop_changed_keys(
                    self.read(table, merge_partitions), merge_partitions, "merge"
                )
            ]
            if merge_partitions
            else []
        )
        unshuffled = []
        if fits_one_task(row_count) or row_count < MIN_ROWS_PER_FILE * len(
            existing_df.inputFiles()
        ):
            to_rebalance.insert(0, unchanged_df)
        else:
            unshuffled.append(unchanged_df)

        upserts_df = (
            changes.filter("NOT is_deleted")
            if "is_deleted" in changes.columns
            else changes
        )
        large_partitions, num_writers = _find_large_partitions(changes, change_counts)
        if large_partitions:
            unshuffled.append(
                _filter_partitions(table, upserts_df, large_partitions).coalesce(
                    num_writers
                )
            )
            upserts_df = _filter_partitions(
                table, upserts_df, sorted(change_counts.keys() - large_partitions)
            )
        rebalanced_df = _rebalance_by_partition(table, *to_rebalance, upserts_df)
        self._write(
            table,
            (
                _union_with_partition_column(table, *unshuffled).union(rebalanced_df)
                if unshuffled
                else rebalanced_df
            ),
            change_counts,
        )

    def _write(self, table: Layout, df: DataFrame, replaced: Container[int]) -> None:
        folder = f"{self.path}/{table.name}"
        df.sortWithinPartitions(_PARTITION_COLUMN, *table.key).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(folder)
        new_folders = [
            f"{folder}/{name}"
            for name in files.list_child_names(self.spark, folder)
            if name.startswith(_PARTITION_COLUMN)
        ]
        self.folders[table.name] = [
            x
            for x in self.folders[table.name]
            if _parse_partition_value(x) not in replaced
        ] + new_folders


class PartitionedTables:
    """The tables that one job maintains under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, root)

    def current(self) -> Snapshot:
        """Return a snapshot of the tables as of the last committed batch."""
        version = self.versions.latest()
        return Snapshot(
            self.spark,
            version and version.tag,
            self.versions.folders(version) if version else [],
        )

    @contextmanager
    def batch(self, tag: str = "") -> Iterator[Batch]:
        """Open an atomic batch. Its writes become visible to readers only if the block exits without an error."""
        before = self.current()
        with self.versions.publishing("parquet", tag) as version:
            batch = Batch(before, tag, version.path)
            yield batch
            relative_paths = sorted(
                path.removeprefix(f"{self.versions.root}/")
                for path in sum(batch.folders.values(), [])
            )
            files.write_text(
                self.spark,
                f"{version.path}/{PARTITION_LIST_FILE}",
                "\n".join(relative_paths),
            )


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _count_rows_by_partition(table: Layout, rows: DataFrame) -> dict[int, int]:
    return dict(
        rows.select(F.expr(table.partition).alias(_PARTITION_COLUMN))
        .groupBy(_PARTITION_COLUMN)
        .count()
        .collect()
    )


def _find_large_partitions(
    df: DataFrame, row_counts: Mapping[int, int]
) -> tuple[list[int], int]:
    """Return the partitions of `df` large enough to fill a file per writer without a shuffle, and the writer count."""
    total_rows = sum(row_counts.values())
    num_writers = partition_count_for_rows(df, total_rows // TASKS_PER_WRITER)
    if fits_one_task(total_rows) or df.rdd.getNumPartitions() < num_writers:
        return [], num_writers
    return (
        sorted(
            partition
            for partition, count in row_counts.items()
            if count >= MIN_ROWS_PER_FILE * num_writers
        ),
        num_writers,
    )


def _filter_partitions(
    table: Layout, rows: DataFrame, partitions: Sequence[int]
) -> DataFrame:
    return rows.filter(
        f"({table.partition}) IN ({', '.join(map(str, partitions)) or 'NULL'})"
    )


def _union_with_partition_column(table: Layout, *dfs: DataFrame) -> DataFrame:
    rows = reduce(DataFrame.union, (cast_to_schema(df, table.schema) for df in dfs))
    return rows.withColumn(_PARTITION_COLUMN, F.expr(table.partition))


def _rebalance_by_partition(table: Layout, *dfs: DataFrame) -> DataFrame:
    """Union and rebalance the inputs so that small partitions get one file and large ones are split across tasks."""
    return _union_with_partition_column(table, *dfs).hint(
        "rebalance", _PARTITION_COLUMN
    )
