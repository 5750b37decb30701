"""Jobs that build, audit and export the master price table from fetched histories, and load index files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth import schemas
from feeworth.errors import InputError
from feeworth.functions.names import file_label
from feeworth.jobs.catalog import UNIVERSE_STAGE, universe_table
from feeworth.jobs.stages import Stage, rebuild_changed_schemes, run_stages
from feeworth.operators.balance import cpu_bound_partition_count
from feeworth.operators.changes import content_digest
from feeworth.operators.indexes import index_series
from feeworth.operators.prices import ENTRY_ORDER, explode_with_returns
from feeworth.operators.ranking import preview
from feeworth.operators.screening import semi_join_keys
from feeworth.session import materialize, run_concurrently
from feeworth.sources import payloads
from feeworth.sources.index_csv import explode_valid_quotes, inspect_files
from feeworth.sources.scheme_files import SchemeFiles
from feeworth.sources.tables import Table
from feeworth.workspace import Workspace

MASTER_TABLE = "master_nav"
HISTORIES_SCHEMA = "schemecode BIGINT, schemename STRING, prices ARRAY<STRUCT<nav_date: DATE, entry_no: INT, nav: DOUBLE>>"


def master_table(workspace: Workspace) -> Table:
    """Return the table of the universe's prices and daily returns. In Parquet it is bucketed by scheme and sorted."""
    return workspace.table(
        MASTER_TABLE,
        schemas.MASTER_NAV_SCHEMA,
        clustered_by=["schemecode", *ENTRY_ORDER],
    )


def history_table(workspace: Workspace) -> Table:
    """Return the table that stores the `universe_histories` output from the last pipeline run."""
    return workspace.table("histories", HISTORIES_SCHEMA, clustered_by=["schemecode"])


def _scheme_files(workspace: Workspace) -> SchemeFiles:
    return SchemeFiles(workspace.spark, workspace.path("scheme_files"))


def universe_histories(workspace: Workspace, universe: DataFrame) -> DataFrame:
    """Return each universe scheme with the `prices` from its latest usable fetch, or null if it has none.

    Other schemes' payloads are filtered out before parsing. Each history is shuffled once, as a single row,
    into its scheme's partition. Histories compress so well that Spark would broadcast them without the merge hint.
    """
    scheme_names = materialize(universe.select("schemecode", "schemename"))
    universe_payloads = semi_join_keys(
        workspace.read("nav_payloads"), scheme_names, "schemecode", spread_by="fetch_id"
    )
    latest_fetches = payloads.get_latest_usable_fetches(
        payloads.validate_fetches(universe_payloads)
    ).hint("merge")
    fetches = scheme_names.repartition(
        cpu_bound_partition_count(scheme_names), "schemecode"
    ).join(latest_fetches, "schemecode", "left")
    return fetches.select(
        "schemecode", "schemename", payloads.build_price_array().alias("prices")
    )


def _report_skipped_schemes(
    workspace: Workspace, histories: DataFrame, allow_all_skipped: bool = False
) -> None:
    workspace.write(
        "skipped_schemes", histories.filter("prices IS NULL").drop("prices"), "csv"
    )
    if not allow_all_skipped and histories.filter("prices IS NOT NULL").isEmpty():
        raise InputError(
            "No scheme of the universe has a usable fetch, so there are no prices to store."
        )


def _report_master(workspace: Workspace, histories: DataFrame) -> None:
    non_empty_histories = histories.filter(F.size("prices") > 0)
    counts = non_empty_histories.agg(
        F.coalesce(F.sum(F.size("prices")), F.lit(0)).alias("prices"),
        F.count("*").alias("schemes"),
    )
    preview_rows = preview(
        explode_with_returns(preview(non_empty_histories, ["schemecode"])),
        ["schemecode", *ENTRY_ORDER],
    )
    workspace.report_all(master_size=counts, master_preview=preview_rows)


def write_master(workspace: Workspace, may_be_empty: bool = False) -> None:
    """Write the master table for the stored universe as Parquet, parsing only schemes whose fetches have changed."""
    universe = universe_table(workspace).read()
    fetch_digest = content_digest("fetch_id", "status_code", "payload")
    payload_digests = (
        workspace.read("nav_payloads")
        .groupBy("schemecode")
        .agg(fetch_digest.alias("fetched"))
    )
    source_digests = universe.join(payload_digests, "schemecode", "left")
    source_digests = source_digests.select(
        "schemecode", F.xxhash64("schemename", "fetched").alias("digest")
    )
    parse_histories = partial(universe_histories, workspace)
    histories = rebuild_changed_schemes(
        workspace, history_table(workspace), source_digests, universe, parse_histories
    )
    _report_skipped_schemes(workspace, histories, may_be_empty)
    # dropDuplicates requires partitioning by scheme, which triggers a bucketed scan, so each task writes one bucket.
    write_table = partial(
        master_table(workspace).replace,
        explode_with_returns(histories.dropDuplicates(["schemecode"])),
    )
    run_concurrently(
        workspace.spark, [write_table, partial(_report_master, workspace, histories)]
    )


MASTER_STAGE = Stage(
    "master", write_master, inputs=("nav_payloads",), outputs=(MASTER_TABLE,)
)


def build_master_nav(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the universe's fetched histories into one CSV table with daily returns, and one file per scheme.

    Reads the universe from the output directory, building it first if it is missing or the catalogue has changed.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    if workspace.has("scheme_catalog") or not universe_table(workspace).exists():
        run_stages(workspace, [UNIVERSE_STAGE])
    histories = materialize(
        universe_histories(workspace, universe_table(workspace).read())
    )
    _report_skipped_schemes(workspace, histories)
    write_tasks = [
        partial(
            master_table(workspace).replace, explode_with_returns(histories), "csv"
        ),
        partial(_scheme_files(workspace).replace, histories),
        partial(_report_master, workspace, histories),
    ]
    return run_concurrently(spark, write_tasks)[0]


def export_scheme_nav_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each universe scheme's prices to its own CSV, and return totals read back from those files."""
    workspace = Workspace(spark, input_dir, output_dir)
    scheme_files = _scheme_files(workspace)
    scheme_files.replace(
        materialize(universe_histories(workspace, workspace.universe()))
    )
    return (
        scheme_files.read_all()
        .groupBy("schemecode", "schemename")
        .agg(
            file_label("schemecode", "schemename").alias("file_label"),
            F.count("*").alias("price_rows"),
            F.min("nav_date").alias("first_date"),
            F.max("nav_date").alias("last_date"),
            F.sum("nav").alias("nav_sum"),
        )
        .drop("schemename")
    )


def audit_nav_fetches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation result for every fetch, and write schemes with no usable fetch to `schemes_to_refetch`."""
    workspace = Workspace(spark, input_dir, output_dir)
    audit = payloads.build_fetch_audit(workspace.read("nav_payloads"))
    scheme_summary = audit.groupBy("schemecode").agg(
        F.count("*").alias("fetches"),
        F.max_by("verdict", "fetch_id").alias("last_verdict"),
        F.bool_or(payloads.is_usable()).alias("is_served"),
    )
    workspace.write(
        "schemes_to_refetch",
        scheme_summary.filter(~F.col("is_served")).drop("is_served"),
        "csv",
    )
    return audit


def quarantine_nav_entries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid entries from all usable fetches, and quarantine and return those that fail to parse."""
    workspace = Workspace(spark, input_dir, output_dir)
    quoted_payloads = payloads.quote_numeric_fields(workspace.read("nav_payloads"))
    fetches = payloads.validate_fetches(quoted_payloads).filter(payloads.is_usable())
    entries = materialize(
        payloads.flatten_entries(fetches.select("fetch_id", "schemecode", "entries"))
    )

    key_columns = ["fetch_id", "entry_no", "schemecode"]
    is_valid = F.col("reason").isNull()
    tables = {
        "nav_entries_quarantine": entries.filter(~is_valid).select(
            *key_columns, "reason", "raw_date", "raw_nav"
        ),
        "nav_entries": entries.filter(is_valid).select(*key_columns, "nav_date", "nav"),
    }
    quarantined, _ = run_concurrently(
        spark, [partial(workspace.write, *table) for table in tables.items()]
    )
    return quarantined


def load_index_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load index files of any layout into one table of closing prices and returns, and list the rejected files."""
    workspace = Workspace(spark, input_dir, output_dir)
    inspected_files = materialize(inspect_files(workspace.read("index_files")))
    workspace.write(
        "rejected_index_files",
        inspected_files.filter(F.col("verdict") != "ok").drop("quotes"),
        "csv",
    )
    return workspace.write(
        "index_returns", index_series(explode_valid_quotes(inspected_files))
    )
