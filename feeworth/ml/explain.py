"""Applies a saved gradient-boosted model to the dataset to produce scores, SHAP values and SHAP summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeworth.functions.numeric import ColumnOrName, as_column
from feeworth.ml.trees import Tree, log_odds, shapley_values
from feeworth.operators.balance import aggregate_by_keys
from feeworth.operators.metrics import predicted_class
from feeworth.operators.ranking import with_decile
from feeworth.operators.selection import top_schemes
from feeworth.schemas import DATASET_KEY, FEATURES
from feeworth.session import materialize, materialize_with_metrics


def probability(log_odds_col: ColumnOrName) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-as_column(log_odds_col)))


def with_scores(dataset: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Add `log_odds`, `prediction_prob` and `prediction`."""
    scored = dataset.withColumn("log_odds", log_odds(trees)).withColumn(
        "prediction_prob", probability("log_odds")
    )
    return scored.withColumn("prediction", predicted_class())


def attributions(
    dataset: DataFrame, trees: Sequence[Tree], keep: Sequence[str] = DATASET_KEY
) -> DataFrame:
    """Return one row per input row and feature. An input row's `shap_value`s and `base_value` sum to its log-odds."""
    shap_values, base_value = shapley_values(trees)
    feature_structs = F.arrays_zip(
        F.lit(list(FEATURES)).alias("feature"),
        F.array(*FEATURES).alias("feature_value"),
        F.col("shap_value"),
    )
    shap_df = dataset.withColumn("shap_value", shap_values).select(
        *keep, F.inline(feature_structs)
    )
    return shap_df.withColumn("base_value", F.lit(base_value))


def feature_ranking(shap_df: DataFrame) -> DataFrame:
    """Rank features by mean absolute SHAP value in descending order, breaking ties by name."""
    importances = shap_df.groupBy("feature").agg(
        F.avg(F.abs("shap_value")).alias("mean_abs_shap")
    )
    sorted_features = F.sort_array(
        F.collect_list(F.struct(-F.col("mean_abs_shap"), "feature", "mean_abs_shap"))
    )
    ranked = importances.agg(sorted_features.alias("ranking")).select(
        F.posexplode("ranking").alias("at", "entry")
    )
    return ranked.select(
        "entry.feature",
        "entry.mean_abs_shap",
        (F.col("at") + 1).alias("importance_rank"),
    )


def attributions_by_decile(shap_df: DataFrame) -> DataFrame:
    """Summarize each feature's signed SHAP values by decile of the feature value."""
    shap_df, metrics = materialize_with_metrics(
        shap_df.select("feature", "feature_value", "shap_value"), count=F.count("*")
    )
    shap_aggs = {"shap_sum": F.sum, "min_shap": F.min, "max_shap": F.max}
    agg_inputs = shap_df.withColumns(
        {"row_count": F.lit(1)} | dict.fromkeys(shap_aggs, F.col("shap_value"))
    )
    value_stats = aggregate_by_keys(
        agg_inputs,
        metrics["count"],
        ["feature", "feature_value"],
        {"row_count": F.sum} | shap_aggs,
    )
    row_count = F.sum("row_count")
    return (
        with_decile(
            value_stats, "feature_value", by=["feature"], row_count=metrics["count"]
        )
        .groupBy("feature", "decile")
        .agg(
            row_count.alias("row_count"),
            (F.sum(F.col("feature_value") * F.col("row_count")) / row_count).alias(
                "mean_value"
            ),
            (F.sum("shap_sum") / row_count).alias("mean_shap"),
            F.min("min_shap").alias("min_shap"),
            F.max("max_shap").alias("max_shap"),
        )
    )


def build_shortlist(
    dataset: DataFrame, candidates: DataFrame, trees: Sequence[Tree]
) -> DataFrame:
    """Return the top decile of `candidates` in the dataset's latest quarter, each with its highest-SHAP feature.

    Only that quarter's candidates are scored, and SHAP values are computed only for the selected schemes.
    """
    dataset = materialize(
        dataset.select("schemecode", "quarter", "nav_date", *FEATURES)
    )
    latest_quarter = dataset.agg(F.max_by("quarter", "nav_date")).first()[0]
    latest_candidates = dataset.filter(F.col("quarter") == latest_quarter).join(
        candidates, "schemecode"
    )
    shortlist = top_schemes(
        materialize(with_scores(latest_candidates, trees)), ["quarter"]
    )

    shap_values, _ = shapley_values(trees)
    negated_shap = F.transform("shares", lambda value: -value).alias("negated")
    top_feature = F.array_min(
        F.arrays_zip(negated_shap, F.lit(list(FEATURES)).alias("name"))
    )
    return shortlist.withColumn("shares", shap_values).withColumns(
        {"main_feature": top_feature["name"], "main_shap": -top_feature["negated"]}
    )
