"""The whole study as one restartable chain: universe, master, dataset, train, explain, backtest."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth import schemas
from feeworth.assumptions import AssumptionOverrides
from feeworth.functions.numeric import floor_fraction
from feeworth.jobs import scoring
from feeworth.jobs.catalog import universe_table
from feeworth.jobs.datasets import build_data_stages, universe_dataset
from feeworth.jobs.histories import master_table
from feeworth.jobs.stages import Stage, run_stages
from feeworth.jobs.training import (
    COMPARISON_TABLE,
    ModelSettings,
    compare_classifiers,
    comparison_table,
)
from feeworth.ml.classifiers import BOOSTED, DEFAULT_HYPERPARAMS
from feeworth.ml.splits import TRAIN_SHARE
from feeworth.ml.trees import load_trees
from feeworth.operators.backtests import HOLD_ALL
from feeworth.sources.tables import empty_dataframe
from feeworth.workspace import MODELS_FOLDER, Workspace

REPORT_SCHEMA = (
    "measure STRING, subject STRING, exact_value DOUBLE, learned_value DOUBLE"
)


def _train(workspace: Workspace, settings: Mapping[str, ModelSettings] | None) -> None:
    compare_classifiers(workspace, universe_dataset(workspace).read(), settings)


def _build_scoring_stage(
    name: str,
    write_fn: Callable[..., DataFrame],
    table_name: str,
    schema: str,
    settings: str = "",
) -> Stage:
    """Build a stage that applies the saved boosted model, or writes an empty table if training produced no model."""

    def run(workspace: Workspace) -> None:
        if comparison_table(workspace).read().isEmpty():
            workspace.write(table_name, empty_dataframe(workspace.spark, schema), "csv")
        else:
            write_fn(
                workspace,
                load_trees(workspace.model(BOOSTED).trees()),
                universe_dataset(workspace).read(),
            )

    return Stage(name, run, outputs=(table_name,), settings=settings)


def _build_study_stages(
    workspace: Workspace, settings: Mapping[str, ModelSettings] | None
) -> list[Stage]:
    assumptions_repr = repr(workspace.assumptions)
    training_outputs = (
        COMPARISON_TABLE,
        *(f"{MODELS_FOLDER}/{name}" for name in DEFAULT_HYPERPARAMS),
    )
    return [
        *build_data_stages(workspace),
        Stage(
            "train",
            partial(_train, settings=settings),
            outputs=training_outputs,
            settings=repr(settings),
        ),
        _build_scoring_stage(
            "explain",
            scoring.write_ranking,
            scoring.RANKING_TABLE,
            scoring.RANKING_SCHEMA,
        ),
        _build_scoring_stage(
            "backtest",
            scoring.write_backtest,
            scoring.BACKTEST_TABLE,
            scoring.BACKTEST_SCHEMA,
            assumptions_repr,
        ),
    ]


def model_dataset_from_payloads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    assumptions: AssumptionOverrides | None = None,
) -> DataFrame:
    """Build the universe's labelled quarterly dataset from the catalogue and raw fetches.

    Up-to-date stages are skipped. If `stage` is given, rerun that stage and stop after it; the result
    is then empty unless it is the last stage.
    """
    workspace = Workspace(spark, input_dir, output_dir, assumptions)
    stages = build_data_stages(workspace)
    run_stages(workspace, stages, stage)
    is_complete = stage in (None, stages[-1].name)
    return (
        universe_dataset(workspace).read()
        if is_complete
        else empty_dataframe(spark, schemas.NAMED_MODEL_DATASET_SCHEMA)
    )


def run_commission_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    settings: Mapping[str, ModelSettings] | None = None,
    assumptions: AssumptionOverrides | None = None,
) -> DataFrame:
    """Run all six stages and return a report of row counts, model metrics, feature importances and backtest results.

    Metrics derived from the data alone are in `exact_value`, and those that depend on a fitted model
    are in `learned_value`. `stage` works as in `model_dataset_from_payloads`.
    """
    workspace = Workspace(spark, input_dir, output_dir, assumptions)
    stages = _build_study_stages(workspace, settings)
    run_stages(workspace, stages, stage)
    if stage not in (None, stages[-1].name):
        return empty_dataframe(spark, REPORT_SCHEMA)
    return workspace.write_summary(
        "study_report", _build_study_report(workspace), "measure"
    )


def _build_study_report(workspace: Workspace) -> DataFrame:
    def to_report_rows(
        df: DataFrame, measure_col: str, subject_col: str, is_exact: Column
    ) -> DataFrame:
        value = F.col(measure_col).cast("double")
        return df.select(
            F.lit(measure_col),
            subject_col,
            F.when(is_exact, value),
            F.when(~is_exact, value),
        )

    ranking = workspace.table(scoring.RANKING_TABLE, scoring.RANKING_SCHEMA).read()
    backtest = workspace.table(scoring.BACKTEST_TABLE, scoring.BACKTEST_SCHEMA).read()
    is_model_independent = F.col("strategy") == HOLD_ALL
    sections = [
        to_report_rows(_count_table_rows(workspace), "rows", "table", F.lit(True)),
        to_report_rows(
            comparison_table(workspace).read(), "roc_auc", "model_name", F.lit(False)
        ),
        to_report_rows(ranking, "mean_abs_shap", "feature", F.lit(False)),
        to_report_rows(
            backtest, "final_portfolio_value", "strategy", is_model_independent
        ),
        to_report_rows(backtest, "xirr", "strategy", is_model_independent),
    ]
    return reduce(
        DataFrame.union, sections, empty_dataframe(workspace.spark, REPORT_SCHEMA)
    )


def _count_table_rows(workspace: Workspace) -> DataFrame:
    universe, master, dataset = (
        get_table(workspace).read()
        for get_table in (universe_table, master_table, universe_dataset)
    )
    row_count = F.count("*")
    train_count = floor_fraction(row_count, TRAIN_SHARE)
    count_dfs = [
        universe.agg(row_count.alias("universe")),
        master.agg(row_count.alias("master")),
        dataset.agg(
            row_count.alias("dataset"),
            train_count.alias("train"),
            (row_count - train_count).alias("test"),
        ),
    ]
    return reduce(
        DataFrame.union, [df.unpivot([], None, "table", "rows") for df in count_dfs]
    )
