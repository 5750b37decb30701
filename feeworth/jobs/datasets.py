"""Model dataset sources, and the single entry point that training and scoring jobs use to load them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeworth import schemas
from feeworth.errors import InputError
from feeworth.jobs.catalog import UNIVERSE_STAGE, universe_table
from feeworth.jobs.feed import DATASET_LAYOUT, refresh_store, load_or_build_dataset
from feeworth.jobs.histories import MASTER_STAGE, history_table, master_table
from feeworth.jobs.stages import (
    Stage,
    rebuild_changed_schemes,
    source_digests_table,
    run_stages,
)
from feeworth.operators.features import build_panel
from feeworth.operators.prices import ENTRY_ORDER
from feeworth.sources import files
from feeworth.sources.dataset_csv import read_dataset_csv
from feeworth.sources.tables import Table
from feeworth.sources.versions import resolve_versioned_path
from feeworth.workspace import Workspace

# The outputs of `build_model_dataset`, `model_dataset_from_payloads` and `refresh_model_dataset`, respectively.
DATASET_SOURCES = FEED, PAYLOADS, REFRESHED = "feed", "payloads", "refreshed"

UNIVERSE_DATASET = "universe_dataset"


def universe_dataset(workspace: Workspace) -> Table:
    """Return the model dataset table built from the fetched histories of the universe's schemes."""
    return workspace.table(UNIVERSE_DATASET, schemas.NAMED_MODEL_DATASET_SCHEMA)


def build_data_stages(workspace: Workspace) -> list[Stage]:
    """Return the pipeline stages that build `universe_dataset` from the catalogue and the payloads."""
    settings = workspace.assumptions.dataset_settings
    dataset_stage = Stage(
        "dataset", _write_dataset, ("index_quotes",), (UNIVERSE_DATASET,), settings
    )
    return [UNIVERSE_STAGE, MASTER_STAGE, dataset_stage]


def load_current_dataset(
    workspace: Workspace, source: str = FEED, rebuild: bool = True
) -> DataFrame:
    """Load the up-to-date dataset for one of `DATASET_SOURCES`, or read the CSV at the path `source`.

    `rebuild` is passed to `load_or_build_dataset`.
    """
    if source == FEED:
        return load_or_build_dataset(workspace, rebuild)
    if source == PAYLOADS:
        run_stages(workspace, build_data_stages(workspace))
        return universe_dataset(workspace).read()
    if source == REFRESHED:
        return refresh_store(workspace).read(DATASET_LAYOUT)
    if not files.exists(workspace.spark, source):
        raise InputError(
            f"There is no dataset {source!r}; give the path of a CSV or choose from {', '.join(DATASET_SOURCES)}."
        )
    return read_supplied_dataset(workspace, source)


def read_supplied_dataset(workspace: Workspace, path: str) -> DataFrame:
    """Read a user-supplied dataset CSV. Its `line_no` orders the train/test split and breaks ties."""
    return read_dataset_csv(
        workspace.spark,
        resolve_versioned_path(workspace.spark, path),
        workspace.date_layouts,
    )


def dataset_of_master(workspace: Workspace, master: DataFrame) -> DataFrame:
    """Build dataset rows, with scheme names, from a subset of the master table. Its bucketing avoids shuffling prices."""
    scheme_names = universe_table(workspace).read().select("schemecode", "schemename")
    return workspace.dataset(
        build_panel(master, workspace.benchmark()), ENTRY_ORDER
    ).join(scheme_names, "schemecode")


def _write_dataset(workspace: Workspace) -> None:
    shared_fingerprint = F.lit(
        workspace.fingerprint(["index_quotes"], workspace.assumptions.dataset_settings)
    )
    history_digests = source_digests_table(workspace, history_table(workspace)).read()
    source_digests = history_digests.withColumn(
        "digest", F.xxhash64("digest", shared_fingerprint)
    )
    master = master_table(workspace).read()
    build_fn = partial(dataset_of_master, workspace)
    rebuild_changed_schemes(
        workspace, universe_dataset(workspace), source_digests, master, build_fn
    )
