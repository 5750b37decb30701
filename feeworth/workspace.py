"""Access to a job's inputs and its output tables, models and reports."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feeworth.assumptions import AssumptionOverrides
from feeworth.data import FundData
from feeworth.functions.dates import DateLayoutSpec
from feeworth.ml.store import SavedModel
from feeworth.session import run_concurrently, new_scratch_path
from feeworth.sources import files
from feeworth.sources.arrivals import compute_folder_digest
from feeworth.sources.partitioned import PartitionedTables
from feeworth.sources.published import DRAFTS_FOLDER, RETIRED_FOLDER
from feeworth.sources.tables import Table
from feeworth.sources.versions import VersionedFolder

MODELS_FOLDER = "models"
# Folders that hold a job's working files rather than outputs.
INTERNAL_FOLDERS = (
    "receipts",
    "progress",
    "landing",
    "sources",
    DRAFTS_FOLDER,
    RETIRED_FOLDER,
)

log = logging.getLogger(__name__)


class Workspace(FundData):
    """A job's input and output folders. `output_dir` defaults to a new path in the shared scratch folder."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        assumptions: AssumptionOverrides | None = None,
        prices_dir: str | None = None,
        date_layouts: DateLayoutSpec | None = None,
    ):
        super().__init__(spark, input_dir, assumptions, prices_dir, date_layouts)
        self._digests: dict[str, str] = {}
        self.output_dir = (output_dir or new_scratch_path(spark)).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.output_dir}/{name}"

    def versions(self, name: str) -> VersionedFolder:
        """Return the versioned folder of the named output."""
        return VersionedFolder(self.spark, self.path(name))

    def outputs(self, prefix: str = "") -> Iterator[VersionedFolder]:
        """Recursively yield every published table, model and report under `prefix`."""
        for name in sorted(
            set(files.list_child_names(self.spark, self.path(prefix))).difference(
                INTERNAL_FOLDERS
            )
        ):
            if self.versions(f"{prefix}{name}").latest():
                yield self.versions(f"{prefix}{name}")
            elif "." not in name and files.is_folder(
                self.spark, self.path(f"{prefix}{name}")
            ):
                yield from self.outputs(f"{prefix}{name}/")

    def table(
        self, name: str, schema: StructType | str, clustered_by: Sequence[str] = ()
    ) -> Table:
        """Return a handle to the named output table, which may not exist yet."""
        return Table(self.spark, self.path(name), schema, clustered_by)

    def tables(self, name: str) -> PartitionedTables:
        """Return the named set of partitioned tables that a job updates in batches."""
        return PartitionedTables(self.spark, self.path(name))

    def model(self, name: str) -> SavedModel:
        """Return a handle to the named saved model, which may not exist yet."""
        return SavedModel(self.spark, self.path(f"{MODELS_FOLDER}/{name}"))

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the named table with `df` and return the data read back."""
        return self.table(name, df.schema).replace(df, file_format)

    def write_summary(self, name: str, df: DataFrame, sort_col: str) -> DataFrame:
        """Like `write`, but store a small result as a single sorted CSV file."""
        return self.write(name, df.repartition(1).sortWithinPartitions(sort_col), "csv")

    def report(self, title: str, summary_df: DataFrame) -> None:
        """Write a summary to `reports/` as a single CSV file and log its rows."""
        written_df = self.write(f"reports/{title}", summary_df.coalesce(1), "csv")
        if log.isEnabledFor(logging.INFO):
            for row in written_df.toLocalIterator():
                log.info("%s: %s", title, row.asDict())

    def report_all(self, **summaries: DataFrame) -> None:
        """Write several reports concurrently, using each keyword as the report title."""
        run_concurrently(
            self.spark,
            [partial(self.report, *summary) for summary in summaries.items()],
        )

    def fingerprint(self, input_names: Sequence[str], context: str = "") -> str:
        """Return a short hash that changes with any file of the named inputs, their date layouts, or `context`.

        Each input's digest is cached for the run. Call this before reading the input, so the next run detects any change in between.
        """
        for name in set(input_names).difference(self._digests):
            self._digests[name] = compute_folder_digest(self.spark, self.location(name))
        digests = [self._digests[name] for name in input_names]
        return hashlib.sha256(
            "\n".join([*digests, repr(self.date_layouts), context]).encode()
        ).hexdigest()[:16]
