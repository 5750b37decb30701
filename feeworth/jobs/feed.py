"""Jobs that build the model dataset from the daily price feed and refresh it incrementally."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth import schemas
from feeworth.assumptions import AssumptionOverrides
from feeworth.errors import InputError
from feeworth.functions.dates import DateLayoutSpec
from feeworth.functions.periods import quarter_start, utc_day
from feeworth.operators.balance import broadcast_if_small
from feeworth.operators.changes import (
    content_digest,
    diff_labels,
    diff_rows,
    mark_labels_unchanged,
)
from feeworth.operators.features import build_panel
from feeworth.operators.labels import OVERALL, label_shares
from feeworth.operators.prices import latest_prices, with_daily_return
from feeworth.operators.ranking import preview
from feeworth.schemas import DATASET_KEY
from feeworth.session import materialize
from feeworth.sources.partitioned import PARTITION_BY_QUARTER, Layout, Snapshot
from feeworth.sources.tables import Table
from feeworth.workspace import Workspace

DATASET_INPUTS = ("nav_feed", "index_quotes")

DATASET_STORE = "dataset_store"
DATASET_LAYOUT = Layout(
    "dataset", schemas.MODEL_DATASET_SCHEMA, DATASET_KEY, PARTITION_BY_QUARTER
)
FEED_DIGESTS_LAYOUT = Layout("feed_digests", "schemecode BIGINT, digest DECIMAL(38, 0)")
# The rows that the last refresh inserted, updated or deleted.
LAST_CHANGES_LAYOUT = Layout(
    "last_changes",
    "schemecode BIGINT, quarter STRING, change_type STRING, old_label INT, new_label INT, "
    "net_alpha DOUBLE, future_net_alpha DOUBLE",
)


def _dataset_table(workspace: Workspace) -> Table:
    return workspace.table("model_dataset", schemas.MODEL_DATASET_SCHEMA)


def _dataset_fingerprint(workspace: Workspace) -> str:
    return workspace.fingerprint(DATASET_INPUTS, workspace.assumptions.dataset_settings)


def load_or_build_dataset(workspace: Workspace, rebuild: bool = True) -> DataFrame:
    """Load the model dataset from the output directory, building it from the feed if it is missing.

    A stale dataset (built from different inputs or assumptions) is rebuilt, or raises `InputError` if
    `rebuild` is false. The staleness check is skipped only if the input directory has no feed.
    """
    table = _dataset_table(workspace)
    if table.exists() and (
        not workspace.has("nav_feed")
        or table.is_tagged(_dataset_fingerprint(workspace))
    ):
        return table.read()
    if table.exists() and not rebuild:
        raise InputError(
            f"The model dataset in {workspace.output_dir} was made from other input or assumptions; "
            "run build_model_dataset again."
        )
    return _write_dataset(workspace, "parquet")


def _write_dataset(workspace: Workspace, file_format: str) -> DataFrame:
    fingerprint = _dataset_fingerprint(workspace)
    return _dataset_table(workspace).replace(
        workspace.dataset(), file_format, fingerprint
    )


def build_model_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: AssumptionOverrides | None = None,
    prices_dir: str | None = None,
    date_layouts: DateLayoutSpec | None = None,
) -> DataFrame:
    """Write each scheme's labelled quarterly risk and return features as CSV, and report the label distribution."""
    workspace = Workspace(
        spark, input_dir, output_dir, assumptions, prices_dir, date_layouts
    )
    dataset = _write_dataset(workspace, "csv")
    overall_shares = (
        label_shares(dataset).filter(F.col("quarter") == OVERALL).drop("quarter")
    )
    workspace.report_all(
        label_shares=overall_shares, dataset_preview=preview(dataset, DATASET_KEY)
    )
    return dataset


def refresh_store(workspace: Workspace) -> Snapshot:
    """Incrementally update the stored dataset to match a full rebuild, and return the current snapshot.

    A digest of each scheme's feed records is stored with the dataset. Schemes whose digest has changed
    are rebuilt regardless of publication time, so late-arriving records are picked up.
    """
    store = workspace.tables(DATASET_STORE)
    fingerprint = _dataset_fingerprint(workspace)
    if store.current().tag == fingerprint:
        return store.current()
    feed = workspace.read("nav_feed")
    benchmark = workspace.benchmark()
    # Included in every digest, because changing the benchmark or assumptions can affect any scheme's features.
    shared_fingerprint = F.lit(
        workspace.fingerprint(["index_quotes"], workspace.assumptions.dataset_settings)
    )

    def build_dataset(prices: DataFrame) -> DataFrame:
        return workspace.dataset(build_panel(with_daily_return(prices), benchmark))

    def compute_digests(records: DataFrame) -> DataFrame:
        return records.groupBy("schemecode").agg(
            content_digest(shared_fingerprint, "record_id", "nav_date", "nav").alias(
                "digest"
            )
        )

    if store.current().tag is None:
        cutoff_date = feed.agg(quarter_start(utc_day(F.max("published_at")))).first()[
            0
        ] or datetime.date(1970, 1, 1)
        initial_feed = feed.filter(
            F.col("published_at")
            < datetime.datetime.combine(cutoff_date, datetime.time(), datetime.UTC)
        )
        with store.batch("initial") as batch:
            batch.replace(FEED_DIGESTS_LAYOUT, compute_digests(initial_feed))
            batch.replace(DATASET_LAYOUT, build_dataset(latest_prices(initial_feed)))

    with store.batch(fingerprint) as batch:
        old_digests = batch.read(FEED_DIGESTS_LAYOUT)
        batch.replace(FEED_DIGESTS_LAYOUT, compute_digests(feed))
        digest_changes = diff_rows(
            old_digests, batch.read(FEED_DIGESTS_LAYOUT), ["schemecode"]
        )
        changed_schemes = broadcast_if_small(digest_changes.select("schemecode"))
        existing_rows = batch.read(DATASET_LAYOUT).join(
            changed_schemes, "schemecode", "left_semi"
        )
        changes = materialize(
            diff_rows(
                existing_rows,
                build_dataset(latest_prices(feed, changed_schemes)),
                DATASET_KEY,
            )
        )
        batch.upsert(DATASET_LAYOUT, changes)
        replaced_rows = existing_rows.join(changes, list(DATASET_KEY), "left_semi")
        upserted_rows = changes.filter("NOT is_deleted")
        batch.replace(
            LAST_CHANGES_LAYOUT,
            diff_labels(replaced_rows, upserted_rows.drop("is_deleted")),
        )
    return store.current()


def refresh_model_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: AssumptionOverrides | None = None,
) -> DataFrame:
    """Refresh the stored dataset from the feed, and return each label's change status from the last refresh.

    The first run loads the dataset as of the start of the latest quarter, then refreshes it.
    Only schemes whose records have changed are rebuilt, and only changed quarter partitions are rewritten.
    """
    snapshot = refresh_store(Workspace(spark, input_dir, output_dir, assumptions))
    changes = snapshot.read(LAST_CHANGES_LAYOUT)
    return changes.union(
        mark_labels_unchanged(
            snapshot.read(DATASET_LAYOUT).join(changes, list(DATASET_KEY), "left_anti")
        )
    )
