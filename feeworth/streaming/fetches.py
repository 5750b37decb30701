"""Streaming ingestion of fetched price histories."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.operators.balance import broadcast_if_small, repartition_to_cores
from feeworth.schemas import INPUT_SCHEMAS
from feeworth.session import materialize, run_concurrently
from feeworth.sources.partitioned import PARTITION_BY_SCHEME, Batch, Layout
from feeworth.sources.payloads import validate_fetches, is_usable, build_price_array
from feeworth.streaming.runner import read_input_stream, process_backlog
from feeworth.workspace import Workspace

# The latest usable fetch is stored even if it has no valid entries, so a scheme's `prices` may be empty.
HISTORIES_TABLE = Layout(
    "histories",
    "schemecode BIGINT, fetch_id BIGINT, prices ARRAY<STRUCT<nav_date: DATE, entry_no: INT, nav: DOUBLE>>",
    ["schemecode"],
    PARTITION_BY_SCHEME,
)
QUARANTINE_TABLE = Layout(
    "quarantine", f"{INPUT_SCHEMAS['nav_payloads']}, verdict STRING"
)


def stream_payload_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each scheme's price history from its latest usable fetch, and quarantine unusable fetches."""
    workspace = Workspace(spark, input_dir, output_dir)

    def upsert_histories(fetches_df: DataFrame, batch: Batch) -> None:
        latest_ids_df = (
            fetches_df.filter(is_usable())
            .groupBy("schemecode")
            .agg(F.max("fetch_id").alias("fetch_id"))
        )
        stored_ids_df = batch.read(HISTORIES_TABLE).selectExpr(
            "schemecode", "fetch_id AS stored_id"
        )
        joined_df = latest_ids_df.join(stored_ids_df, "schemecode", "left")
        newer_ids_df = broadcast_if_small(
            joined_df.filter("stored_id IS NULL OR fetch_id > stored_id").select(
                "fetch_id"
            )
        )
        updates_df = fetches_df.join(newer_ids_df, "fetch_id", "left_semi")
        batch.upsert(
            HISTORIES_TABLE,
            materialize(
                updates_df.select(
                    "schemecode", "fetch_id", build_price_array().alias("prices")
                )
            ),
        )

    def apply_batch(payloads_df: DataFrame, batch: Batch) -> None:
        validated_df = validate_fetches(repartition_to_cores(payloads_df))
        fetches_df = materialize(
            validated_df.withColumn("payload", F.when(~is_usable(), F.col("payload")))
        )
        quarantine_unusable = partial(
            batch.append, QUARANTINE_TABLE, fetches_df.filter(~is_usable())
        )
        run_concurrently(
            spark, [partial(upsert_histories, fetches_df, batch), quarantine_unusable]
        )

    snapshot = process_backlog(
        workspace,
        "fetched_prices",
        read_input_stream(workspace, "nav_payloads"),
        apply_batch,
    )
    entries_df = snapshot.read(HISTORIES_TABLE).select(
        "schemecode", "fetch_id", F.inline("prices")
    )
    return entries_df.select("schemecode", "entry_no", "fetch_id", "nav_date", "nav")
