"""Scheme catalogue jobs: select the fund universe and ingest new catalogue downloads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth import schemas
from feeworth.functions.names import fund_house
from feeworth.jobs.stages import Stage, mark_first_stage_complete, run_stages
from feeworth.operators.ranking import preview
from feeworth.operators.universe import (
    deduplicate_listings,
    upsert_schemes,
    write_universe_with_funnel,
    select_universe,
    universe_changes,
)
from feeworth.sources.catalog_json import PAGE_ORDER_COLUMNS, catalog_entries
from feeworth.sources.partitioned import PARTITION_BY_SCHEME, Layout
from feeworth.sources.tables import Table
from feeworth.workspace import Workspace

UNIVERSE_TABLE = "universe"
SCHEMES_LAYOUT = Layout(
    "schemes",
    "schemecode BIGINT, schemename STRING, isin STRING",
    ["schemecode"],
    PARTITION_BY_SCHEME,
)
SCHEME_CHANGES_LAYOUT = Layout(
    "changes", f"{SCHEMES_LAYOUT.schema}, change_type STRING, previous_name STRING"
)


def universe_table(workspace: Workspace) -> Table:
    """Return the stored universe table, which determines which schemes' price histories are loaded."""
    return workspace.table(UNIVERSE_TABLE, schemas.UNIVERSE_SCHEMA)


def _write_universe(workspace: Workspace) -> None:
    write = partial(universe_table(workspace).replace, file_format="csv")
    universe, funnel = write_universe_with_funnel(
        workspace.read("scheme_catalog"), write
    )
    fund_house_count = F.count_distinct(fund_house("schemename")).alias("fund_houses")
    workspace.report_all(
        universe_funnel=funnel,
        universe_size=universe.agg(F.count("*").alias("schemes"), fund_house_count),
        universe_preview=preview(universe, ["schemecode"]),
    )


UNIVERSE_STAGE = Stage(
    "universe", _write_universe, inputs=("scheme_catalog",), outputs=(UNIVERSE_TABLE,)
)


def build_fund_universe(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the equity growth plans that share a fund with another plan, and write them as CSV.

    Also reports the listing count after each filter, the number of fund houses, and a preview.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    run_stages(workspace, [UNIVERSE_STAGE], named=UNIVERSE_STAGE.name)
    return universe_table(workspace).read()


def ingest_catalog_json(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the downloaded catalogue pages into a typed table. Fails before writing if a page is malformed."""
    workspace = Workspace(spark, input_dir, output_dir)
    return workspace.write("catalog_entries", _read_catalog_entries(workspace))


def upsert_scheme_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the downloaded catalogue into the stored scheme table, and return each scheme's change type.

    The first run initialises the table from `scheme_catalog`. Only partitions with changed schemes are rewritten.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    tables = workspace.tables("schemes")
    fingerprint = workspace.fingerprint(["catalog_pages"])
    if tables.current().tag != fingerprint:
        incoming = deduplicate_listings(
            _read_catalog_entries(workspace).drop("extra_keys"), PAGE_ORDER_COLUMNS
        )
        if tables.current().tag is None:
            with tables.batch("initial") as batch:
                batch.replace(
                    SCHEMES_LAYOUT,
                    deduplicate_listings(workspace.read("scheme_catalog")),
                )
        with tables.batch(fingerprint) as batch:
            batch.replace(
                SCHEME_CHANGES_LAYOUT,
                upsert_schemes(batch.read(SCHEMES_LAYOUT), incoming),
            )
            batch.upsert(
                SCHEMES_LAYOUT,
                batch.read(SCHEME_CHANGES_LAYOUT).filter(
                    F.col("change_type").isin("inserted", "updated")
                ),
            )
    return tables.current().read(SCHEME_CHANGES_LAYOUT)


def refresh_fund_universe(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored universe from the downloaded catalogue, and return the changes.

    Changes are relative to the universe derived from `scheme_catalog`. Added schemes are written to
    `schemes_to_fetch` because their price histories are still missing. The study pipeline uses the
    new universe until `scheme_catalog` changes or `build_fund_universe` is run.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    table = universe_table(workspace)
    fingerprint = workspace.fingerprint(["catalog_pages"])
    if not table.is_tagged(fingerprint):
        listings = _read_catalog_entries(workspace).drop("extra_keys")
        table.replace(select_universe(listings, PAGE_ORDER_COLUMNS), "csv", fingerprint)
    mark_first_stage_complete(workspace, UNIVERSE_STAGE)
    changes = workspace.write(
        "universe_changes", universe_changes(workspace.universe(), table.read())
    )
    added = changes.filter(F.col("change_type") == "added").select(
        "schemecode", F.col("new_name").alias("schemename")
    )
    workspace.write("schemes_to_fetch", added, "csv")
    return changes


def _read_catalog_entries(workspace: Workspace) -> DataFrame:
    return catalog_entries(workspace.read("catalog_pages"))
