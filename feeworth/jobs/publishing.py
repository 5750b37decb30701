"""Publish the study's tables for downstream consumers."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.assumptions import AssumptionOverrides
from feeworth.jobs.catalog import universe_table
from feeworth.jobs.datasets import PAYLOADS, load_current_dataset
from feeworth.jobs.histories import master_table
from feeworth.jobs.scoring import load_stored_model, write_backtest, write_ranking
from feeworth.session import run_concurrently
from feeworth.sources.published import profile_columns, publish_csv
from feeworth.workspace import Workspace

log = logging.getLogger(__name__)


def publish_study_outputs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    assumptions: AssumptionOverrides | None = None,
) -> DataFrame:
    """Publish the study's five tables as CSV at fixed paths, and return column profiles of the published files.

    The profiles are also written to `published_columns`, with each table's `full_path`.
    """
    workspace = Workspace(spark, input_dir, output_dir, assumptions)
    trees = load_stored_model(workspace, model_dir)
    dataset = load_current_dataset(workspace, PAYLOADS)
    table_factories = {
        "data/processed/equity_fund_universe.csv": universe_table(workspace).read,
        "data/processed/master_nav_dataset.csv": master_table(workspace).read,
        "data/processed/final_model_dataset.csv": lambda: dataset,
        "reports/feature_importance.csv": partial(
            write_ranking, workspace, trees, dataset
        ),
        "reports/sip_backtest_results.csv": partial(
            write_backtest, workspace, trees, dataset
        ),
    }

    def publish_and_profile(path: str) -> DataFrame:
        published = publish_csv(
            table_factories[path](),
            workspace.output_dir,
            path,
            as_one_file=path.startswith("reports/"),
        )
        log.info("Published %s", workspace.path(path))
        return profile_columns(published).select(
            F.lit(path).alias("path"),
            "*",
            F.lit(workspace.path(path)).alias("full_path"),
        )

    profiles = run_concurrently(
        spark, [partial(publish_and_profile, path) for path in table_factories]
    )
    return workspace.write(
        "published_columns", reduce(DataFrame.unionByName, profiles), "csv"
    ).drop("full_path")
