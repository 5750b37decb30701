"""Read an input as a file stream and pass each micro-batch to a job."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feeworth.errors import InputError
from feeworth.schemas import INPUT_SCHEMAS
from feeworth.session import materialize
from feeworth.sources import files
from feeworth.sources.arrivals import file_path, list_files, get_version_method
from feeworth.sources.partitioned import (
    PARTITION_BY_QUARTER,
    Batch,
    Layout,
    PartitionedTables,
    Snapshot,
)
from feeworth.sources.tables import cast_to_schema
from feeworth.sources.versions import VersionedFolder
from feeworth.workspace import Workspace

MIN_BATCHES = 3
MIN_LANDING_FILES = 12
MAX_FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class SideInput:
    """Static `rows` that a stream's results depend on. The last applied rows are stored in `table` with the results.

    If the rows differ at the start of a run, `catch_up` receives the added and removed rows and must update the results.
    """

    table: Layout
    rows: DataFrame
    catch_up: Callable[[DataFrame, Batch], None]

    def apply_changes(self, tables: PartitionedTables) -> None:
        """Apply side input changes to the tables atomically. The tag is unchanged because no micro-batch is applied."""
        snapshot = tables.current()
        if snapshot.tag is None:
            return
        old_df = snapshot.read(self.table)
        new_df = cast_to_schema(self.rows, self.table.schema)
        diff_df = materialize(old_df.subtract(new_df).union(new_df.subtract(old_df)))
        if not diff_df.isEmpty():
            with tables.batch(snapshot.tag) as batch:
                self.catch_up(diff_df, batch)
                batch.replace(self.table, new_df)


def read_input_stream(workspace: Workspace, name: str) -> DataFrame:
    """Read the named input as a stream with its declared schema, splitting any backlog into several micro-batches.

    A Parquet folder is streamed in place, including subfolders. Any other input is first copied once to a Parquet landing folder.
    """
    spark = workspace.spark
    folder = workspace.location(name)
    if folder.endswith(".parquet") and files.is_folder(spark, folder):
        file_count = _record_file_versions(workspace, name)
    else:
        folder = _ensure_landing_copy(workspace, name)
        file_count = files.count_data_files(spark, folder)
    files_per_batch = (
        min(math.ceil(file_count / MIN_BATCHES), MAX_FILES_PER_BATCH)
        if file_count > 2 * MIN_BATCHES
        else 1
    )
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": not files.has_partitions(spark, folder),
    }
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name]).options(**options).parquet(folder)
    )


def _record_file_versions(workspace: Workspace, name: str) -> int:
    """Record the version of each file in the stream's source folder and return the file count.

    Spark reads each path only once, so a file modified in place fails the job: its correction
    would otherwise be silently lost. Files may be deleted once they have been processed.
    """
    spark = workspace.spark
    version_method = get_version_method(workspace.spark)
    current_files_df = list_files(spark, workspace.location(name))
    seen_files_table = workspace.table(f"landing/{name}_files", current_files_df.schema)
    if seen_files_table.is_tagged(version_method):
        previous_files_df = seen_files_table.read().withColumnRenamed(
            "version", "earlier"
        )
        if (
            modified_file := current_files_df.join(previous_files_df, "source_file")
            .filter("version != earlier")
            .select(file_path())
            .first()
        ):
            raise InputError(
                f"{modified_file[0]} changed after streaming began. Deliver corrections as new files, "
                "and stream into a new output folder to read this one again."
            )
    return seen_files_table.replace(current_files_df, tag=version_method).count()


def _ensure_landing_copy(workspace: Workspace, name: str) -> str:
    path = workspace.location(name)
    landing_folder = VersionedFolder(workspace.spark, workspace.path(f"landing/{name}"))
    fingerprint = workspace.fingerprint([name])
    if not landing_folder.latest():
        df = workspace.read(name)
        rows_per_file = math.ceil(df.count() / MIN_LANDING_FILES)
        landing_folder.publish(
            df.write.option("maxRecordsPerFile", rows_per_file).parquet,
            "parquet",
            fingerprint,
        )
    if landing_folder.current().tag != fingerprint:
        raise InputError(
            f"{path} changed after streaming began. To keep adding rows, make it a folder of files."
        )
    return landing_folder.current().path


def process_backlog(
    workspace: Workspace,
    job_name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, Batch], None],
    output_mode: str = "append",
    side: SideInput | None = None,
) -> Snapshot:
    """Call `apply_batch(batch_df, batch)` on all available input and return a snapshot of the job's tables.

    After an interruption, Spark replays the last micro-batch with the same rows and batch ID. It is
    skipped if the tables are already tagged with that ID, so each batch is applied exactly once.
    """
    tables = workspace.tables(job_name)
    if side:
        side.apply_changes(tables)

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_tag = tables.current().tag
        if last_committed_tag == f"batch{batch_id}":
            # A replayed batch must still be evaluated, or Spark's state store would not advance past it.
            batch_df.write.format("noop").mode("append").save()
        else:
            with tables.batch(f"batch{batch_id}") as batch:
                apply_batch(batch_df, batch)
                if side and last_committed_tag is None:
                    batch.replace(side.table, side.rows)

    query = (
        stream_df.writeStream.foreachBatch(apply_batch_once)
        .outputMode(output_mode)
        .option("checkpointLocation", workspace.path(f"progress/{job_name}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return tables.current()


def write_streaming_aggregate(
    workspace: Workspace, name: str, aggregate_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into the named table, partitioned by `quarter`, and return the table's rows."""
    table = Layout(
        name, aggregate_df.schema.toNullable().toDDL(), key, PARTITION_BY_QUARTER
    )

    def apply_batch(updates_df: DataFrame, batch: Batch) -> None:
        batch.upsert(table, materialize(updates_df))

    return process_backlog(workspace, name, aggregate_df, apply_batch, "update").read(
        table
    )
