"""Analyses of the prediction log: evaluation metrics and scheme selections for each deployed model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeworth.data import FundData
from feeworth.functions.periods import quarter_label
from feeworth.operators import metrics, selection, sketches
from feeworth.operators.bootstrap import auc_interval
from feeworth.operators.calibration import calibrate_scores

MODEL_QUARTER_KEY = ("model_name", "quarter")


def classification_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's confusion matrix counts, accuracy, precision, recall and F1."""
    return metrics.confusion_metrics(FundData(spark, input_dir).judged_predictions())


def per_class_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and support per class, with accuracy and averages."""
    return metrics.class_report(FundData(spark, input_dir).judged_predictions())


def roc_auc_by_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return metrics.roc_auc(FundData(spark, input_dir).judged_predictions())


def bootstrap_auc_interval(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's ROC AUC, to separate real differences from noise."""
    return auc_interval(FundData(spark, input_dir).judged_predictions())


def approx_roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC per quarter in a single pass, to within 0.003."""
    labelled_predictions = FundData(spark, input_dir).judged_predictions()
    return sketches.approx_auc(
        labelled_predictions.withColumn("quarter", quarter_label("snapshot_date")),
        MODEL_QUARTER_KEY,
    )


def top_decile_precision(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the precision of each model's top decile of predictions, alongside the base rate."""
    return metrics.top_precision(
        FundData(spark, input_dir).judged_predictions(), tie_break=["prediction_id"]
    )


def threshold_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's precision, recall and false positive rate at every score, for threshold selection."""
    return metrics.roc_pr_curve_points(FundData(spark, input_dir).judged_predictions())


def calibrate_logged_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit an isotonic mapping from each model's scores to the observed share of justified commissions."""
    return calibrate_scores(FundData(spark, input_dir).judged_predictions())


def compare_models_by_quarter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare models pairwise in each quarter, on the schemes that both scored."""
    return metrics.compare_models_pairwise(FundData(spark, input_dir).quarter_scores())


def top_funds_per_quarter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the top decile of schemes by score for each model and quarter."""
    top_schemes = selection.top_schemes(
        FundData(spark, input_dir).quarter_scores().drop("outcome"), MODEL_QUARTER_KEY
    )
    return top_schemes.select(
        *MODEL_QUARTER_KEY, "schemecode", "pick_rank", "prediction_prob", "candidates"
    )


def approx_top_decile_cutoff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate the top-decile score cutoff for each model and quarter."""
    return sketches.approx_cutoff(
        FundData(spark, input_dir).quarter_scores(), MODEL_QUARTER_KEY
    )


def selection_turnover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the quarter-over-quarter turnover of each model's top decile."""
    return selection.turnover(top_funds_per_quarter(spark, input_dir))
