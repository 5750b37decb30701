"""Analyses of the labelled quarterly dataset and the stored model's predictions on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.data import FundData
from feeworth.ml import explain
from feeworth.ml.drift import drift_by_quarter
from feeworth.ml.splits import with_scheme_and_time_splits
from feeworth.operators import labels
from feeworth.operators.snapshots import dropped_snapshots
from feeworth.operators.twins import pair_plans
from feeworth.session import materialize


def dropped_snapshot_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the quarterly snapshots dropped from the dataset due to an undefined feature, with the reason."""
    return dropped_snapshots(FundData(spark, input_dir).panel())


def whole_quarter_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute an alternative label: whether next quarter's return beat the benchmark by more than the commission."""
    data = FundData(spark, input_dir)
    return labels.quarter_labels(data.prices(), data.benchmark())


def label_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the agreement rate between the one-day training label and the whole-quarter label."""
    return labels.compare_daily_and_quarter_labels(
        FundData(spark, input_dir).dataset(), whole_quarter_labels(spark, input_dir)
    )


def expense_gap_sensitivity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the yearly share of quarters that justified the commission, for expense gaps from 0% to 2%."""
    return labels.gap_sensitivity(whole_quarter_labels(spark, input_dir))


def label_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the class balance of the label, per quarter and overall."""
    return labels.label_shares(FundData(spark, input_dir).dataset())


def label_persistence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute how often a scheme has the same label one to four quarters later."""
    return labels.label_transitions(FundData(spark, input_dir).dataset())


def feature_decile_lift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the lift in the share of justified commissions across each feature's deciles."""
    return labels.decile_lift(FundData(spark, input_dir).dataset())


def feature_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate features with each other and with future net alpha, to identify redundant and predictive ones."""
    return labels.column_correlations(FundData(spark, input_dir).dataset())


def house_commission_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank fund houses by how often their schemes justified the commission, per year and overall."""
    data = FundData(spark, input_dir)
    return labels.fund_house_scorecard(data.dataset(), data.universe())


def ordered_train_test_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each row to an 80/20 train/test split, both in scheme order and in time order."""
    return with_scheme_and_time_splits(FundData(spark, input_dir).dataset())


def attribution_by_feature_level(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the stored model's feature attributions by feature decile."""
    data = FundData(spark, input_dir)
    return explain.attributions_by_decile(
        explain.attributions(data.dataset(), data.trees())
    )


def current_fund_shortlist(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the stored model's current top-scoring regular plans, with their direct plan and top SHAP feature."""
    data = FundData(spark, input_dir)
    trees = data.trees()
    universe = materialize(data.universe())
    regular_plans = pair_plans(universe).select(
        F.col("regular_code").alias("schemecode"), "direct_code"
    )
    candidates = regular_plans.join(
        universe.select("schemecode", "schemename"), "schemecode"
    )
    shortlist = explain.build_shortlist(data.dataset(), candidates, trees)
    id_columns = ["schemecode", "quarter", "pick_rank", "schemename", "direct_code"]
    return shortlist.select(*id_columns, "prediction_prob", "main_feature", "main_shap")


def feature_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each feature's quarterly distribution drift against earlier rows, to signal when to retrain."""
    return drift_by_quarter(FundData(spark, input_dir).dataset())
