"""Run the modelling pipeline on an externally supplied dataset, without the underlying price data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.errors import InputError
from feeworth.functions.dates import DateLayoutSpec
from feeworth.jobs.datasets import read_supplied_dataset
from feeworth.jobs.scoring import load_stored_model, write_backtest, write_ranking
from feeworth.jobs.training import ModelSettings, compare_classifiers
from feeworth.ml.classifiers import BOOSTED, FOREST, LOGISTIC, with_predictions
from feeworth.ml.explain import with_scores
from feeworth.ml.splits import LINE_ORDER, ordered_split
from feeworth.ml.trees import load_trees
from feeworth.operators.selection import with_pick_flag
from feeworth.schemas import DATASET_KEY, LABEL
from feeworth.session import materialize, run_concurrently
from feeworth.workspace import Workspace

DEFAULT_DATASET = "model_dataset.csv"
REPORTED_MODELS = STORED, TRAINED = "stored", "trained"
PROBABILITY_COLUMNS = {
    LOGISTIC: "logistic_prob",
    FOREST: "forest_prob",
    BOOSTED: "boosted_prob",
}


def train_and_score_supplied_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    dataset: str | None = None,
    model_dir: str | None = None,
    report_on: str = STORED,
    settings: Mapping[str, ModelSettings] | None = None,
    date_layouts: DateLayoutSpec | None = None,
) -> DataFrame:
    """Train on the first 80% of a CSV dataset, score every row with all models, and explain and backtest one model.

    `dataset` is a file or directory path and defaults to `model_dataset.csv` in `input_dir`. `stored_prob`
    and `picked` come from the stored boosted model, as do the feature ranking and the backtest unless
    `report_on` is "trained". If the training set lacks either class, the new models' probabilities are null.
    """
    if report_on not in REPORTED_MODELS:
        raise InputError(
            f"report_on must be one of {', '.join(REPORTED_MODELS)}, not {report_on!r}."
        )
    workspace = Workspace(spark, input_dir, output_dir, date_layouts=date_layouts)
    stored_trees = load_stored_model(workspace, model_dir)
    dataset_df = read_supplied_dataset(
        workspace, dataset or f"{input_dir}/{DEFAULT_DATASET}"
    )
    has_models = not compare_classifiers(workspace, dataset_df, settings).isEmpty()
    if report_on == TRAINED and not has_models:
        raise InputError(
            "The training lines hold only one class, so there is no trained model to report on."
        )

    def write_scores() -> DataFrame:
        df = ordered_split(dataset_df, LINE_ORDER).drop("position")
        for name, column in PROBABILITY_COLUMNS.items():
            if has_models:
                df = with_predictions(
                    workspace.model(name).load(), df
                ).withColumnRenamed("prediction_prob", column)
            else:
                df = df.withColumn(column, F.lit(None).cast("double"))
        flagged_df = with_pick_flag(
            materialize(with_scores(df, stored_trees)), ["quarter"]
        )
        stored_model_cols = [
            F.col("prediction_prob").alias("stored_prob"),
            F.col("is_pick").alias("picked"),
        ]
        output_cols = [
            "line_no",
            *DATASET_KEY,
            LABEL,
            "split",
            *PROBABILITY_COLUMNS.values(),
            *stored_model_cols,
        ]
        return workspace.write("supplied_scores", flagged_df.select(output_cols))

    report_trees = (
        load_trees(workspace.model(BOOSTED).trees())
        if report_on == TRAINED
        else stored_trees
    )
    report_tasks = [
        partial(write, workspace, report_trees, dataset_df)
        for write in (write_ranking, write_backtest)
    ]
    return run_concurrently(spark, [write_scores, *report_tasks])[0]
