"""Exact evaluation metrics for binary classifiers, computed for any number of models at once.

The `judged` input holds labelled predictions: a `prediction_prob` from 0 to 1 and an `outcome` of 0 or 1.
`by` lists the grouping columns that identify a model. No metric sorts a model's rows in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeworth.functions.numeric import divide_or_zero, floor_fraction
from feeworth.operators.ranking import TOP_SHARE, with_running_totals, top_share

BY_MODEL = ("model_name",)
DECISION_THRESHOLD = 0.5


def has_valid_score() -> Column:
    """Check whether the score is a valid probability. Null and NaN are not."""
    return F.col("prediction_prob").between(0, 1)


def has_outcome() -> Column:
    """Check whether the true class is known."""
    return F.col("outcome").isin(0, 1)


def predicted_class() -> Column:
    """Return 1 for scores above the decision threshold, and 0 for scores at or below it."""
    return (F.col("prediction_prob") > DECISION_THRESHOLD).cast("int")


def confusion_metrics(judged: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the confusion matrix, accuracy, and class 1 precision, recall and F1. A zero denominator gives 0."""
    confusion_cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    counts = judged.groupBy(*by).agg(
        *[
            F.count_if(
                (predicted_class() == predicted) & (F.col("outcome") == actual)
            ).alias(name)
            for name, (predicted, actual) in confusion_cells.items()
        ]
    )
    tp, fp, fn, tn = map(F.col, confusion_cells)
    return counts.withColumns(
        {
            "accuracy": divide_or_zero(tp + tn, tp + fp + fn + tn),
            **_precision_recall_f1(tp, fp, fn),
        }
    )


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def class_report(judged: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Build a five-row classification report per model: each class, accuracy (in `f1`), macro and weighted average."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    class_0 = _precision_recall_f1(tn, fn, fp)
    class_1 = _precision_recall_f1(tp, fp, fn)
    negatives = tn + fp
    positives = tp + fn
    total = tp + fp + fn + tn
    null_metric = F.lit(None).cast("double")
    report_lines = {
        "0": (class_0, negatives),
        "1": (class_1, positives),
        "accuracy": (
            {"precision": null_metric, "recall": null_metric, "f1": F.col("accuracy")},
            total,
        ),
        "macro avg": (
            {name: (class_0[name] + class_1[name]) / 2 for name in class_1},
            total,
        ),
        "weighted avg": (
            {
                name: divide_or_zero(
                    class_0[name] * negatives + class_1[name] * positives, total
                )
                for name in class_1
            },
            total,
        ),
    }
    structs = [
        F.struct(
            F.lit(line).alias("report_line"),
            *[metric.alias(name) for name, metric in metrics.items()],
            support.alias("support"),
        )
        for line, (metrics, support) in report_lines.items()
    ]
    return confusion_metrics(judged, by).select(*by, F.inline(F.array(*structs)))


def score_counts(judged: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Count `positives` and `negatives` per distinct score. Tied scores are combined map-side, before the shuffle."""
    return judged.groupBy(*by, "prediction_prob").agg(
        F.count_if(F.col("outcome") == 1).alias("positives"),
        F.count_if(F.col("outcome") == 0).alias("negatives"),
    )


def _cumulative_score_counts(judged: DataFrame, by: Sequence[str]) -> DataFrame:
    sum_columns = {"positives": "positives", "negatives": "negatives"}
    return with_running_totals(
        score_counts(judged, by), sum_columns, [F.desc("prediction_prob")], by
    )


def roc_auc(judged: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute ROC AUC as the share of concordant positive-negative pairs, ties counting half; null with one class."""
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("positives_so_far") - F.col("positives") / 2)
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return (
        _cumulative_score_counts(judged, by)
        .groupBy(*by)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
                "roc_auc"
            ),
        )
    )


def roc_pr_curve_points(judged: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute ROC and precision-recall curve points, using each distinct score as an inclusive threshold."""
    tp = F.col("positives_so_far")
    fp = F.col("negatives_so_far")
    return _cumulative_score_counts(judged, by).select(
        *by,
        F.col("prediction_prob").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        F.try_divide(tp, "positives_total").alias("recall"),
        F.try_divide(fp, "negatives_total").alias("false_positive_rate"),
    )


def top_precision(
    judged: DataFrame,
    tie_break: Sequence[str],
    by: Sequence[str] = BY_MODEL,
    share: float = TOP_SHARE,
) -> DataFrame:
    """Compute precision over the highest-scoring `share` of rows; null if that is less than one row."""
    projected = judged.select(*by, *tie_break, "prediction_prob", "outcome")
    top_metrics = (
        top_share(projected, "prediction_prob", tie_break, by, share)
        .groupBy(*by)
        .agg(
            F.avg("outcome").alias("precision_top_decile"),
            F.min("prediction_prob").alias("cutoff_prob"),
        )
    )
    totals = projected.groupBy(*by).agg(
        F.count("*").alias("row_count"), F.avg("outcome").alias("base_rate")
    )
    joined = totals.join(top_metrics, list(by), "left").withColumn(
        "top_rows", floor_fraction("row_count", share)
    )
    return joined.select(
        *by, "row_count", "top_rows", "precision_top_decile", "cutoff_prob", "base_rate"
    )


def compare_models_pairwise(quarter_scores: DataFrame) -> DataFrame:
    """Compare each pair of models per quarter, on the schemes that both scored and that have an outcome.

    Expects at most one row per scheme, quarter and model. Schemes are first aggregated by their pattern of
    correct and incorrect models, so model pairs are generated once per pattern instead of once per scheme.
    """
    model_result = F.struct(
        "model_name", (predicted_class() == F.col("outcome")).alias("is_right")
    )
    patterns = (
        quarter_scores.filter(has_outcome())
        .groupBy("quarter", "schemecode")
        .agg(F.sort_array(F.collect_list(model_result)).alias("verdicts"))
        .groupBy("quarter", "verdicts")
        .agg(F.count("*").alias("schemes"))
    )
    model_pairs = patterns.select(
        "*", F.posexplode("verdicts").alias("at", "a")
    ).select(
        "quarter",
        "schemes",
        "a",
        F.explode(F.slice("verdicts", F.col("at") + 2, F.size("verdicts"))).alias("b"),
    )

    def count_schemes_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("schemes")).otherwise(0))

    a_correct = F.col("a.is_right")
    b_correct = F.col("b.is_right")
    shared_schemes = F.sum("schemes")
    return model_pairs.groupBy(
        F.col("a.model_name").alias("model_a"),
        F.col("b.model_name").alias("model_b"),
        "quarter",
    ).agg(
        shared_schemes.alias("shared_schemes"),
        count_schemes_if(a_correct & b_correct).alias("both_right"),
        count_schemes_if(a_correct & ~b_correct).alias("only_a_right"),
        count_schemes_if(~a_correct & b_correct).alias("only_b_right"),
        count_schemes_if(~a_correct & ~b_correct).alias("both_wrong"),
        (count_schemes_if(a_correct) / shared_schemes).alias("accuracy_a"),
        (count_schemes_if(b_correct) / shared_schemes).alias("accuracy_b"),
    )
