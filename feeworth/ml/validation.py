"""Out-of-sample evaluation: holdout model comparison, walk-forward validation, and hyperparameter comparison."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeworth.functions.periods import quarter_start
from feeworth.ml.classifiers import (
    BOOSTED,
    TrainingSet,
    fit_classifier,
    log_loss,
    with_predictions,
)
from feeworth.ml.explain import probability
from feeworth.ml.trees import Tree, log_odds
from feeworth.operators.metrics import confusion_metrics, roc_auc, top_precision
from feeworth.operators.prices import adjacent_quarter_value
from feeworth.schemas import FEATURES, LABEL
from feeworth.session import materialize, run_concurrently
from feeworth.sources.tables import empty_dataframe

YEARLY_SCORES_SCHEMA = "test_year INT, train_rows BIGINT, schemecode BIGINT, quarter STRING, outcome INT, prediction_prob DOUBLE"


def score_holdout(models: Mapping[str, PipelineModel], holdout: DataFrame) -> DataFrame:
    """Score the holdout set with every model. Returns labelled predictions, with the split position as `row_no`."""
    eval_columns = {
        "row_no": F.col("position"),
        "outcome": F.col(LABEL),
        "has_future": F.col("future_net_alpha").isNotNull(),
    }
    inputs = holdout.withColumns(eval_columns).select(
        "schemecode", "nav_date", *eval_columns, *FEATURES
    )
    scored = [
        with_predictions(model, inputs)
        .drop(*FEATURES, "prediction")
        .withColumn("model_name", F.lit(name))
        for name, model in models.items()
    ]
    return materialize(reduce(DataFrame.unionByName, scored))


def model_comparison(predictions: DataFrame) -> DataFrame:
    """Compute one row of metrics per model from the output of `score_holdout`."""
    metric_fns = [
        confusion_metrics,
        roc_auc,
        partial(top_precision, tie_break=["row_no"]),
    ]
    confusion, auc, precision = run_concurrently(
        predictions.sparkSession, [partial(fn, predictions) for fn in metric_fns]
    )
    return confusion.join(auc, "model_name").join(
        precision.withColumnRenamed("row_count", "test_rows"), "model_name"
    )


def walk_forward_scores(dataset: DataFrame, **settings: object) -> DataFrame:
    """Score each year's rows with a boosted model trained only on labels known before that year began.

    A label is known once the following quarter ends, so rows without that quarter are dropped and training
    stops before the last quarter of the previous year. Years whose training data lacks a class are skipped.
    """
    labelled = materialize(
        dataset.withColumn("quarter_start", quarter_start("nav_date"))
        .withColumn("label_date", adjacent_quarter_value("nav_date", 1))
        .dropna(subset="label_date")
        .withColumn("test_year", F.year("nav_date"))
    )
    empty_scores = empty_dataframe(dataset.sparkSession, YEARLY_SCORES_SCHEMA)

    def score_year(year: int) -> DataFrame:
        training = TrainingSet.of(
            labelled.filter(F.col("nav_date") < datetime.date(year - 1, 10, 1))
        )
        if training is None:
            return empty_scores
        model = fit_classifier(BOOSTED, training, **settings)
        scored = with_predictions(model, labelled.filter(F.col("test_year") == year))
        return scored.withColumns(
            {"train_rows": F.lit(training.size), "outcome": F.col(LABEL)}
        ).select(empty_scores.columns)

    years = labelled.agg(F.collect_set("test_year")).first()[0]
    scored_years = run_concurrently(
        dataset.sparkSession, [partial(score_year, year) for year in years]
    )
    return reduce(DataFrame.unionByName, scored_years, empty_scores)


def yearly_metrics(scores: DataFrame) -> DataFrame:
    """Compute row counts, accuracy and ROC AUC per test year from the output of `walk_forward_scores`."""
    group_keys = ["test_year", "train_rows"]
    metrics = confusion_metrics(scores, group_keys).join(
        roc_auc(scores, group_keys), group_keys
    )
    test_rows = (F.col("positives") + F.col("negatives")).alias("test_rows")
    return metrics.select(
        *group_keys,
        test_rows,
        F.col("positives").alias("test_positives"),
        "accuracy",
        "roc_auc",
    )


def staged_metrics(
    models: Mapping[int, Sequence[Tree]],
    round_counts: Sequence[int],
    holdout: DataFrame,
) -> DataFrame:
    """Compute log loss and ROC AUC for each depth's model, truncated to each number of boosting rounds.

    Boosting only appends trees, so the first n trees of a model equal the model trained for n rounds.
    """
    candidates = [
        F.struct(
            F.lit(depth).alias("max_depth"),
            F.lit(rounds).alias("rounds"),
            log_odds(trees[:rounds]).alias("odds"),
        )
        for depth, trees in models.items()
        for rounds in round_counts
    ]
    predictions = materialize(
        holdout.select(
            F.col(LABEL).alias("outcome"), F.array(*candidates).alias("candidates")
        )
        .select("outcome", F.inline("candidates"))
        .withColumn("prediction_prob", probability("odds"))
    )
    group_keys = ["max_depth", "rounds"]
    losses = predictions.groupBy(*group_keys).agg(
        F.count("*").alias("validation_rows"),
        F.avg(log_loss("odds", "outcome")).alias("log_loss"),
    )
    return losses.join(
        roc_auc(predictions, group_keys).select(*group_keys, "roc_auc"), group_keys
    )
