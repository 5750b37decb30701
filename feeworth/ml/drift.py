"""Measures each quarter's feature drift relative to the training baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeworth.ml.splits import TIME_ORDER, is_training_row, ordered_split
from feeworth.operators.balance import aggregate_by_keys
from feeworth.operators.ranking import with_running_totals
from feeworth.schemas import FEATURES
from feeworth.session import materialize_with_metrics

BINS = 10
# Lower bound on a bin's proportion, so that empty bins do not cause log(0) in the PSI.
MIN_SHARE = 0.0001


def drift_by_quarter(dataset: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance and population stability index (PSI) per quarter and feature.

    The baseline is the earliest 80% of rows. The largest gap between the two CDFs occurs at or just before one
    of the quarter's values, so the baseline CDF is evaluated once per value rather than again for every quarter.
    """
    dataset, metrics = materialize_with_metrics(
        dataset.select(*TIME_ORDER, "quarter", *FEATURES), count=F.count("*")
    )
    unpivoted_count = metrics["count"] * len(FEATURES)
    unpivoted = (
        ordered_split(dataset, TIME_ORDER, row_count=metrics["count"])
        .unpivot(["quarter", "split"], list(FEATURES), "feature", "value")
        .withColumns({"own": F.lit(1), "own_baseline": is_training_row().cast("int")})
    )
    value_counts = (
        aggregate_by_keys(
            unpivoted,
            unpivoted_count,
            ["feature", "value"],
            {"own": F.sum, "own_baseline": F.sum},
            within=["quarter"],
        )
        .groupBy("feature", "value")
        .agg(
            F.sum("own_baseline").alias("baseline"),
            F.collect_list(F.struct("quarter", "own", "own_baseline")).alias(
                "quarters"
            ),
        )
    )
    baseline_cumulative = with_running_totals(
        value_counts,
        {"baseline": "baseline"},
        ["value"],
        by=["feature"],
        row_count=unpivoted_count,
    )
    per_quarter = (
        baseline_cumulative.filter("baseline_total > 0")
        .select("*", F.inline("quarters"))
        .drop("quarters")
    )
    cumulative = with_running_totals(
        per_quarter,
        {"own": "own"},
        ["value"],
        by=["feature", "quarter"],
        row_count=unpivoted_count,
    )

    cdf_diff_at_value = F.expr(
        "own_so_far / own_total - baseline_so_far / baseline_total"
    )
    cdf_diff_before_value = F.expr(
        "(own_so_far - own) / own_total - (baseline_so_far - baseline) / baseline_total"
    )
    bin_idx = F.expr(
        f"least({BINS} * (baseline_so_far - baseline) DIV baseline_total, {BINS - 1})"
    )

    def build_histogram(count_col: str) -> Column:
        return F.array(
            *[
                F.sum(F.when(bin_idx == i, F.col(count_col)).otherwise(0))
                for i in range(BINS)
            ]
        ).alias(count_col)

    quarter_stats = cumulative.groupBy("quarter", "feature", "baseline_total").agg(
        F.sum("own").alias("row_count"),
        F.max(F.greatest(F.abs(cdf_diff_at_value), F.abs(cdf_diff_before_value))).alias(
            "ks_distance"
        ),
        build_histogram("own"),
        build_histogram("own_baseline"),
    )

    def compute_bin_psi(i: int) -> Column:
        baseline_count = F.sum(F.col("own_baseline")[i]).over(
            Window.partitionBy("feature")
        )
        actual = F.greatest(F.col("own")[i] / F.col("row_count"), F.lit(MIN_SHARE))
        expected = F.greatest(
            baseline_count / F.col("baseline_total"), F.lit(MIN_SHARE)
        )
        return (actual - expected) * F.log(actual / expected)

    psi = sum(map(compute_bin_psi, range(BINS))).alias("psi")
    return quarter_stats.select("quarter", "feature", "row_count", "ks_distance", psi)
