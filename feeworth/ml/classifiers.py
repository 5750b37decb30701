"""Spark ML pipelines for logistic regression, random forest and gradient-boosted trees on unscaled features."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeworth.functions.numeric import ColumnOrName, as_column, varies
from feeworth.operators.metrics import predicted_class
from feeworth.operators.ranking import with_position
from feeworth.schemas import FEATURES, LABEL
from feeworth.session import materialize

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTED = "boosted_trees"

# Hyperparameters for each model, keyed by Spark ML param name.
DEFAULT_HYPERPARAMS = {
    LOGISTIC: {"maxIter": 1_000, "standardization": False, "tol": 1e-7},
    FOREST: {
        "numTrees": 100,
        "maxDepth": 6,
        "featureSubsetStrategy": "sqrt",
        "seed": 42,
    },
    BOOSTED: {
        "maxIter": 200,
        "maxDepth": 5,
        "stepSize": 0.05,
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "0.8",
        "seed": 42,
    },
}

ROW_KEY = ("schemecode", "nav_date")
SINGLE_TASK_MAX_ROWS = 10_000
MAX_ROWS_PER_TASK = 500_000


def training_partition_count(row_count: int) -> int:
    """Derive the partition count from the row count, not the cluster size, since Spark ML seeds sampling per partition.

    Boosting makes about 1,000 passes. The square root balances task work against overhead, up to `MAX_ROWS_PER_TASK`.
    """
    return math.ceil(
        max(math.sqrt(row_count / SINGLE_TASK_MAX_ROWS), row_count / MAX_ROWS_PER_TASK)
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows, partitioned and sorted deterministically so that the fitted model depends only on the data."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, max_rows: int | None = None) -> TrainingSet | None:
        """Build a training set, or return None if the data lacks one of the two classes needed for training.

        Uses all rows by default. If `max_rows` is set, samples that many rows with the lowest key hashes.
        """
        if max_rows is not None:
            projected = df.select(*ROW_KEY, *FEATURES, LABEL)
            df = with_position(projected, [F.xxhash64(*ROW_KEY), *ROW_KEY]).filter(
                F.col("position") <= max_rows
            )
        row_count, has_both_classes = df.agg(F.count("*"), varies(LABEL)).first()
        if not has_both_classes:
            return None

        all_cols = [*ROW_KEY, *FEATURES, LABEL]
        partitioned = df.repartition(
            training_partition_count(row_count), *all_cols
        ).sortWithinPartitions(*all_cols)
        return cls(materialize(partitioned.select(*FEATURES, LABEL)), row_count)


def fit_classifier(
    name: str, training_set: TrainingSet, **overrides: object
) -> PipelineModel:
    """Fit the named model with its default hyperparameters and any `overrides`."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = Pipeline(
        stages=[assembler, _build_estimator(name, training_set.size, overrides)]
    ).fit(training_set.rows)
    if name != BOOSTED:
        # Clear the training summary: it references the session, which is not serializable once it has used an Observation.
        model.stages[-1]._java_obj.setSummary(
            getattr(training_set.rows.sparkSession._jvm, "scala.Option").empty()
        )
    return model


def _build_estimator(
    name: str, row_count: int, overrides: dict[str, object]
) -> Estimator:
    params = {
        "labelCol": LABEL,
        "predictionCol": "",
        **DEFAULT_HYPERPARAMS[name],
        **overrides,
    }
    if name == LOGISTIC:
        # Spark minimizes the mean loss. With regParam = 1/n, this is equivalent to the summed loss plus 0.5 * ||w||^2.
        return LogisticRegression(**{"regParam": 1 / row_count, **params})
    return (
        RandomForestClassifier(**params) if name == FOREST else GBTClassifier(**params)
    )


def with_predictions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `prediction_prob` (the probability of class 1) and `prediction`."""
    scored = model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("prediction_prob")
    )
    return scored.withColumn("prediction", predicted_class())


def log_loss(log_odds: ColumnOrName, label_col: str = LABEL) -> Column:
    """Compute the per-row log loss in a numerically stable form that avoids overflow."""
    negative_margin = as_column(log_odds) * (1 - 2 * F.col(label_col))
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )


def logistic_coefficients(model: PipelineModel, training_set: TrainingSet) -> DataFrame:
    """Return one row per logistic regression coefficient, along with the value of the training objective."""
    classifier = model.stages[-1]
    weights = dict(zip(FEATURES, classifier.coefficients.toArray().tolist()))
    log_odds = sum(
        (F.col(name) * weight for name, weight in weights.items()),
        F.lit(classifier.intercept),
    )
    objective = (
        F.sum(log_loss(log_odds)) + sum(weight**2 for weight in weights.values()) / 2
    )

    terms = {**weights, "intercept": classifier.intercept}
    coefficients = F.map_from_arrays(F.lit(list(terms)), F.lit(list(terms.values())))
    totals = training_set.rows.agg(
        F.count("*").alias("train_rows"), objective.alias("objective")
    )
    return totals.select(
        F.explode(coefficients).alias("term", "coefficient"), "train_rows", "objective"
    )
