"""Jobs that apply a saved gradient-boosted model to the stored model dataset.

The model comes from the `saved_trees` input, or from `model_dir` if a training job saved it there. It is
loaded and validated before any other work starts. `dataset` names one of `datasets.DATASET_SOURCES`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feeworth.assumptions import AssumptionOverrides
from feeworth.jobs.datasets import FEED, load_current_dataset
from feeworth.ml.explain import attributions, feature_ranking, with_scores
from feeworth.ml.store import SavedModel
from feeworth.ml.trees import Tree, load_trees
from feeworth.operators.backtests import strategy_results, strategy_returns
from feeworth.workspace import Workspace

RANKING_TABLE = "feature_ranking"
BACKTEST_TABLE = "backtest_results"
RANKING_SCHEMA = "feature STRING, mean_abs_shap DOUBLE, importance_rank INT"
BACKTEST_SCHEMA = "strategy STRING, final_portfolio_value DOUBLE, xirr DOUBLE"


def load_stored_model(workspace: Workspace, model_dir: str | None) -> list[Tree]:
    """Load the boosted model from `model_dir` if given, otherwise from the `saved_trees` input."""
    return (
        load_trees(SavedModel(workspace.spark, model_dir).trees())
        if model_dir
        else workspace.trees()
    )


def write_ranking(
    workspace: Workspace, trees: Sequence[Tree], dataset: DataFrame
) -> DataFrame:
    """Compute SHAP values for every row, and write the feature importance ranking."""
    return workspace.write_summary(
        RANKING_TABLE, feature_ranking(attributions(dataset, trees)), "importance_rank"
    )


def write_backtest(
    workspace: Workspace, trees: Sequence[Tree], dataset: DataFrame
) -> DataFrame:
    """Score every row, and write the final portfolio value and XIRR of both strategies."""
    returns = strategy_returns(
        with_scores(dataset, trees), share=workspace.assumptions.top_share
    )
    results = strategy_results(returns, workspace.assumptions.deposit)
    return workspace.write_summary(BACKTEST_TABLE, results, "strategy")


def score_with_saved_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    dataset: str = FEED,
    assumptions: AssumptionOverrides | None = None,
) -> DataFrame:
    """Write the dataset with each row's predicted probability of justifying its commission, and return the scores."""
    workspace = Workspace(spark, input_dir, output_dir, assumptions)
    trees = load_stored_model(workspace, model_dir)
    scored = workspace.write(
        "scored_dataset", with_scores(load_current_dataset(workspace, dataset), trees)
    )
    return scored.select(
        "schemecode", "quarter", "log_odds", "prediction_prob", "prediction"
    )


def tree_attributions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    dataset: str = FEED,
    assumptions: AssumptionOverrides | None = None,
) -> DataFrame:
    """Write each feature's contribution (SHAP value) to each row's log-odds."""
    workspace = Workspace(spark, input_dir, output_dir, assumptions)
    trees = load_stored_model(workspace, model_dir)
    return workspace.write(
        "attributions", attributions(load_current_dataset(workspace, dataset), trees)
    )


def explain_saved_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    dataset: str = FEED,
    assumptions: AssumptionOverrides | None = None,
) -> DataFrame:
    """Rank the features by mean absolute SHAP value, and write the ranking as a single CSV."""
    workspace = Workspace(spark, input_dir, output_dir, assumptions)
    trees = load_stored_model(workspace, model_dir)
    return write_ranking(
        workspace, trees, load_current_dataset(workspace, dataset, rebuild=False)
    )


def backtest_sip_strategies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    dataset: str = FEED,
    assumptions: AssumptionOverrides | None = None,
) -> DataFrame:
    """Backtest quarterly deposits into the model's top decile against deposits into all funds, and write a single CSV."""
    workspace = Workspace(spark, input_dir, output_dir, assumptions)
    trees = load_stored_model(workspace, model_dir)
    return write_backtest(
        workspace, trees, load_current_dataset(workspace, dataset, rebuild=False)
    )
