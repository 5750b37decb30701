"""Approximate aggregations using mergeable sketches: a single pass, with shuffle size independent of row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeworth.functions.periods import quarter_label, quarter_start
from feeworth.operators.balance import broadcast_if_small
from feeworth.operators.prices import is_valid_record
from feeworth.operators.ranking import TOP_SHARE
from feeworth.session import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Distinct counts are exact up to 2 ** DISTINCT_BITS values; above that, the standard error is 0.8%.
DISTINCT_BITS = 14
# Quantiles per class. The AUC error is at most 1 / AUC_QUANTILES + 2 / QUANTILE_ACCURACY.
AUC_QUANTILES = 500


def return_quantiles(returns: DataFrame) -> DataFrame:
    """Compute the count and approximate 1st, 50th and 99th percentiles of daily returns per quarter."""
    quantiles = F.percentile_approx(
        "daily_return", [0.01, 0.5, 0.99], QUANTILE_ACCURACY
    )
    quarterly_stats = (
        returns.dropna(subset="daily_return")
        .groupBy(quarter_start("nav_date").alias("quarter"))
        .agg(
            F.count("*").alias("return_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(["p01", "p50", "p99"])],
        )
    )
    return quarterly_stats.withColumn("quarter", quarter_label("quarter"))


def priced_schemes(feed: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct schemes per quarter, per year and overall ("ALL").

    The yearly and overall estimates merge the quarterly sketches.
    """
    quarterly_sketches = (
        feed.filter(is_valid_record())
        .groupBy(quarter_start("nav_date").alias("start"))
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg("schemecode", DISTINCT_BITS).alias("schemes"),
        )
    )
    periods = F.array(
        quarter_label("start"), F.year("start").cast("string"), F.lit("ALL")
    )
    return (
        quarterly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("rows").alias("delivered_rows"),
            F.theta_sketch_estimate(F.theta_union_agg("schemes", DISTINCT_BITS)).alias(
                "approx_schemes"
            ),
        )
    )


def approx_auc(labeled_scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC per group, representing each class by evenly spaced quantiles of its scores.

    Unlike fixed-width bins, quantiles preserve the error bound even when the scores are tightly clustered.
    """
    quantile_levels = F.expr(
        f"array({', '.join(f'{(i + 0.5) / AUC_QUANTILES}D' for i in range(AUC_QUANTILES))})"
    )
    class_stats = labeled_scores.groupBy(*group_cols, "outcome").agg(
        F.count("*").alias("rows"),
        F.percentile_approx(
            "prediction_prob", quantile_levels, QUANTILE_ACCURACY
        ).alias("scores"),
    )
    quantile_scores = class_stats.select(
        *group_cols, "outcome", "rows", F.explode("scores").alias("score")
    )

    is_positive = F.col("outcome") == 1
    score_window = Window.partitionBy(*group_cols).orderBy("score")
    tie_window = score_window.rangeBetween(Window.currentRow, Window.currentRow)
    negatives_below = (
        F.count_if(~is_positive).over(score_window)
        - F.count_if(~is_positive).over(tie_window) / 2
    )
    positives, negatives = (
        F.max(F.when(in_class, F.col("rows")).otherwise(0))
        for in_class in (is_positive, ~is_positive)
    )
    auc = F.when(
        negatives > 0, F.avg(F.when(is_positive, F.col("beaten"))) / AUC_QUANTILES
    )
    return (
        quantile_scores.withColumn("beaten", negatives_below)
        .groupBy(*group_cols)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            auc.alias("approx_auc"),
        )
    )


def approx_cutoff(
    scores: DataFrame, group_cols: Sequence[str], top_share: float = TOP_SHARE
) -> DataFrame:
    """Estimate the score threshold for each group's `top_share`, with an exact count of rows at or above it."""
    scores = materialize(scores.select(*group_cols, "prediction_prob"))
    cutoffs = scores.groupBy(*group_cols).agg(
        F.percentile_approx("prediction_prob", 1 - top_share, QUANTILE_ACCURACY).alias(
            "cutoff_prob"
        )
    )
    return (
        scores.join(broadcast_if_small(cutoffs), list(group_cols))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("candidates"),
            F.max("cutoff_prob").alias("cutoff_prob"),
            F.count_if(F.col("prediction_prob") >= F.col("cutoff_prob")).alias(
                "at_or_above"
            ),
        )
    )
