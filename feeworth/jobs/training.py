"""Jobs that fit classifiers on the persisted model dataset and save them under `models/`.

Each job returns an empty DataFrame and saves nothing if its training set lacks either class.
`settings` overrides the default hyperparameters, using Spark ML parameter names. `dataset` names one of
`datasets.DATASET_SOURCES`. All training rows are used unless `max_training_rows` limits them to a sample.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.assumptions import AssumptionOverrides
from feeworth.jobs.datasets import FEED, load_current_dataset
from feeworth.ml import validation
from feeworth.ml.classifiers import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    DEFAULT_HYPERPARAMS,
    TrainingSet,
    fit_classifier,
    logistic_coefficients,
    with_predictions,
)
from feeworth.ml.splits import TIME_ORDER, is_training_row, ordered_split
from feeworth.ml.trees import load_trees
from feeworth.operators.metrics import class_report, roc_auc
from feeworth.schemas import LABEL
from feeworth.session import materialize, run_concurrently
from feeworth.sources.tables import Table, empty_dataframe
from feeworth.workspace import Workspace

ModelSettings = Mapping[str, object]

TUNING_DEPTHS = (3, 5)
TUNING_ROUNDS = (50, 100, 200)

COMPARISON_TABLE = "model_comparison"
COMPARISON_SCHEMA = (
    "model_name STRING, train_rows BIGINT, test_rows BIGINT, accuracy DOUBLE, precision DOUBLE, recall DOUBLE, "
    "f1 DOUBLE, roc_auc DOUBLE, precision_top_decile DOUBLE"
)
TIME_COMPARISON_SCHEMA = (
    "model_name STRING, train_rows BIGINT, test_rows BIGINT, last_train_date DATE, first_test_date DATE, "
    "test_positives BIGINT, test_without_future BIGINT, accuracy DOUBLE, precision DOUBLE, recall DOUBLE, "
    "f1 DOUBLE, roc_auc DOUBLE, precision_top_decile DOUBLE, known_roc_auc DOUBLE"
)
COEFFICIENTS_SCHEMA = (
    "term STRING, coefficient DOUBLE, train_rows BIGINT, objective DOUBLE"
)
PREDICTIONS_SCHEMA = f"schemecode BIGINT, quarter STRING, split STRING, {LABEL} INT, prediction_prob DOUBLE, prediction INT"
TUNING_SCHEMA = (
    "max_depth INT, rounds INT, fit_rows BIGINT, validation_rows BIGINT, log_loss DOUBLE, roc_auc DOUBLE, "
    "is_best BOOLEAN"
)


def comparison_table(workspace: Workspace) -> Table:
    """Return the table of evaluation metrics for the three models, which is empty if none could be trained."""
    return workspace.table(COMPARISON_TABLE, COMPARISON_SCHEMA)


def compare_classifiers(
    workspace: Workspace,
    dataset: DataFrame,
    settings: Mapping[str, ModelSettings] | None = None,
    order: Sequence[str] | None = None,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Fit and save all three models, then evaluate the saved models on the same holdout set."""
    split_df = ordered_split(dataset, order)
    training_set = TrainingSet.of(split_df.filter(is_training_row()), max_training_rows)
    if training_set is None:
        return comparison_table(workspace).replace(
            empty_dataframe(workspace.spark, COMPARISON_SCHEMA), "csv"
        )
    scores_df = validation.score_holdout(
        _fit_all(workspace, training_set, settings), split_df.filter(~is_training_row())
    )
    workspace.report("class_report", class_report(scores_df))
    comparison_df = validation.model_comparison(scores_df).withColumn(
        "train_rows", F.lit(training_set.size)
    )
    return comparison_table(workspace).replace(comparison_df, "csv")


def train_and_compare_classifiers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Mapping[str, ModelSettings] | None = None,
    order: Sequence[str] | None = None,
    dataset: str = FEED,
    assumptions: AssumptionOverrides | None = None,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Fit the logistic, forest and boosted models on the first 80% of rows and compare them on the rest.

    `settings` is keyed by model name. Pass `splits.TIME_ORDER` as `order` to hold out the latest dates.
    """
    workspace = Workspace(spark, input_dir, output_dir, assumptions)
    dataset_df = load_current_dataset(workspace, dataset, rebuild=False)
    return compare_classifiers(
        workspace, dataset_df, settings, order, max_training_rows
    )


def compare_classifiers_in_time_order(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Mapping[str, ModelSettings] | None = None,
    dataset: str = FEED,
    assumptions: AssumptionOverrides | None = None,
) -> DataFrame:
    """Fit the three models on the earliest 80% of rows and compare them on the rest (out-of-time validation).

    Many of the latest rows are labelled 0 only because their outcome is not yet known, so `known_roc_auc`
    excludes them. The models are saved under `models/time_order/`, and all holdout scores are written.
    """
    workspace = Workspace(spark, input_dir, output_dir, assumptions)
    split_df = ordered_split(load_current_dataset(workspace, dataset), TIME_ORDER)
    training_set = TrainingSet.of(split_df.filter(is_training_row()))
    if training_set is None:
        return empty_dataframe(spark, TIME_COMPARISON_SCHEMA)
    models = _fit_all(workspace, training_set, settings, folder="time_order/")
    scores_df = workspace.write(
        "time_order_scores",
        validation.score_holdout(models, split_df.filter(~is_training_row())),
    )
    workspace.report("time_order_class_report", class_report(scores_df))

    split_stats_df = scores_df.groupBy("model_name").agg(
        F.lit(training_set.size).alias("train_rows"),
        F.lit(
            split_df.filter(is_training_row()).agg(F.max("nav_date")).first()[0]
        ).alias("last_train_date"),
        F.min("nav_date").alias("first_test_date"),
        F.sum("outcome").alias("test_positives"),
        F.count_if(~F.col("has_future")).alias("test_without_future"),
    )
    known_auc_df = roc_auc(scores_df.filter("has_future")).select(
        "model_name", F.col("roc_auc").alias("known_roc_auc")
    )
    comparison_df = (
        validation.model_comparison(scores_df)
        .join(split_stats_df, "model_name")
        .join(known_auc_df, "model_name", "left")
    )
    return workspace.table("time_order_comparison", TIME_COMPARISON_SCHEMA).replace(
        comparison_df, "csv"
    )


def train_logistic_regression(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings | None = None,
    dataset: str = FEED,
    assumptions: AssumptionOverrides | None = None,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Fit and save the L2-regularised logistic regression model, and return its coefficients."""
    workspace = Workspace(spark, input_dir, output_dir, assumptions)
    split_df = ordered_split(load_current_dataset(workspace, dataset))
    training_set = TrainingSet.of(split_df.filter(is_training_row()), max_training_rows)
    if training_set is None:
        return empty_dataframe(spark, COEFFICIENTS_SCHEMA)
    return logistic_coefficients(
        _fit_and_save(workspace, LOGISTIC, training_set, settings), training_set
    )


def train_random_forest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings | None = None,
    dataset: str = FEED,
    assumptions: AssumptionOverrides | None = None,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Fit and save the random forest, and return predictions for both training and holdout rows."""
    workspace = Workspace(spark, input_dir, output_dir, assumptions)
    return _train_and_predict(
        workspace,
        load_current_dataset(workspace, dataset),
        FOREST,
        settings,
        max_training_rows,
    )


def train_boosted_trees(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings | None = None,
    dataset: str = FEED,
    assumptions: AssumptionOverrides | None = None,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Fit and save the boosted trees, and return predictions for both training and holdout rows.

    To use the saved model in the scoring jobs, pass `model_dir=<output_dir>/models/boosted_trees`.
    """
    workspace = Workspace(spark, input_dir, output_dir, assumptions)
    return _train_and_predict(
        workspace,
        load_current_dataset(workspace, dataset),
        BOOSTED,
        settings,
        max_training_rows,
    )


def walk_forward_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings | None = None,
    dataset: str = FEED,
    assumptions: AssumptionOverrides | None = None,
) -> DataFrame:
    """Evaluate the boosted model year by year without look-ahead bias, and write the row-level scores."""
    workspace = Workspace(spark, input_dir, output_dir, assumptions)
    scores_df = validation.walk_forward_scores(
        load_current_dataset(workspace, dataset), **(settings or {})
    )
    return validation.yearly_metrics(workspace.write("walk_forward_scores", scores_df))


def tune_boosted_trees(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = TUNING_DEPTHS,
    lengths: Sequence[int] = TUNING_ROUNDS,
    dataset: str = FEED,
    assumptions: AssumptionOverrides | None = None,
) -> DataFrame:
    """Grid-search tree depth and count, validating on the last 20% of the training rows, and save the best model.

    Only one model is fitted per depth. The holdout test set is not used.
    """
    workspace = Workspace(spark, input_dir, output_dir, assumptions)
    train_df = ordered_split(load_current_dataset(workspace, dataset)).filter(
        is_training_row()
    )
    split_df = ordered_split(train_df)
    training_set = TrainingSet.of(split_df.filter(is_training_row()))
    if training_set is None:
        return empty_dataframe(spark, TUNING_SCHEMA)

    def fit_at_depth(depth: int) -> DataFrame:
        candidate = workspace.model(f"tuning_depth_{depth}")
        candidate.save(
            fit_classifier(BOOSTED, training_set, maxDepth=depth, maxIter=max(lengths))
        )
        return candidate.trees()

    trees_by_depth = dict(
        zip(
            depths,
            run_concurrently(spark, [partial(fit_at_depth, depth) for depth in depths]),
        )
    )
    models = {depth: load_trees(trees_df) for depth, trees_df in trees_by_depth.items()}
    metrics_df = materialize(
        validation.staged_metrics(models, lengths, split_df.filter(~is_training_row()))
    )

    best = metrics_df.orderBy("log_loss", "rounds", "max_depth").first()
    workspace.model("tuned_boosted_trees").save_trees(
        trees_by_depth[best.max_depth].filter(F.col("tree_no") < best.rounds),
        {
            **DEFAULT_HYPERPARAMS[BOOSTED],
            "maxDepth": best.max_depth,
            "maxIter": best.rounds,
        },
    )
    is_best = (F.col("max_depth") == best.max_depth) & (F.col("rounds") == best.rounds)
    results_df = metrics_df.withColumns(
        {"fit_rows": F.lit(training_set.size), "is_best": is_best}
    )
    return workspace.table("tuning_results", TUNING_SCHEMA).replace(results_df, "csv")


def _fit_and_save(
    workspace: Workspace,
    name: str,
    training_set: TrainingSet,
    settings: ModelSettings | None,
) -> PipelineModel:
    model = fit_classifier(name, training_set, **(settings or {}))
    workspace.model(name).save(model)
    return model


def _fit_all(
    workspace: Workspace,
    training_set: TrainingSet,
    settings: Mapping[str, ModelSettings] | None,
    folder: str = "",
) -> dict[str, PipelineModel]:
    """Fit and save the three models concurrently, and return them reloaded from storage."""

    def fit_and_reload(name: str) -> PipelineModel:
        model_store = workspace.model(f"{folder}{name}")
        model_store.save(
            fit_classifier(name, training_set, **(settings or {}).get(name, {}))
        )
        return model_store.load()

    return dict(
        zip(
            DEFAULT_HYPERPARAMS,
            run_concurrently(
                workspace.spark,
                [partial(fit_and_reload, name) for name in DEFAULT_HYPERPARAMS],
            ),
        )
    )


def _train_and_predict(
    workspace: Workspace,
    dataset: DataFrame,
    name: str,
    settings: ModelSettings | None,
    max_rows: int | None,
) -> DataFrame:
    empty_df = empty_dataframe(workspace.spark, PREDICTIONS_SCHEMA)
    split_df = ordered_split(dataset)
    training_set = TrainingSet.of(split_df.filter(is_training_row()), max_rows)
    if training_set is None:
        return empty_df
    return with_predictions(
        _fit_and_save(workspace, name, training_set, settings), split_df
    ).select(empty_df.columns)
