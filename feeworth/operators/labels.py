"""Exploratory analysis of the labelled dataset: class balance, label persistence, lift and correlation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeworth.functions.names import fund_house
from feeworth.functions.numeric import simple_return, varies
from feeworth.functions.periods import label_start
from feeworth.functions.risk import DEFAULT_RISK
from feeworth.operators.balance import aggregate_by_keys
from feeworth.operators.indexes import join_by_date
from feeworth.operators.prices import (
    scheme_window,
    adjacent_quarter_value,
    quarter_ends,
)
from feeworth.operators.ranking import with_decile, with_rank
from feeworth.schemas import DATASET_KEY, FEATURES, LABEL
from feeworth.session import materialize_with_metrics

OVERALL = "ALL"
QUARTERS_PER_YEAR = 4
SENSITIVITY_GAPS = (0.0, 0.005, 0.01, 0.015, 0.02)
CORRELATION_COLUMNS = (
    *(name for name in FEATURES if name != "expense_gap"),
    "future_net_alpha",
)


def label_shares(dataset: DataFrame) -> DataFrame:
    """Compute each label's row count, share and null `future_net_alpha` count, per quarter and for "ALL"."""
    counts = (
        dataset.withColumn("quarter", F.explode(F.array("quarter", F.lit(OVERALL))))
        .groupBy("quarter", LABEL)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("future_net_alpha").isNull()).alias("without_future"),
        )
    )
    share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy("quarter"))
    return counts.select(
        "quarter", LABEL, "row_count", share.alias("share"), "without_future"
    )


def label_transitions(
    dataset: DataFrame, horizon: int = QUARTERS_PER_YEAR
) -> DataFrame:
    """Compute label transition counts and probabilities for 1 to `horizon` calendar quarters ahead."""
    labelled = dataset.dropna(subset="future_net_alpha").withColumn(
        "quarter_no", F.year("nav_date") * QUARTERS_PER_YEAR + F.quarter("nav_date")
    )
    window = scheme_window()
    future_labels = [
        F.struct(
            (F.lead("quarter_no", offset).over(window) - F.col("quarter_no")).alias(
                "quarters_apart"
            ),
            F.lead(LABEL, offset).over(window).alias("to_label"),
        )
        for offset in range(1, horizon + 1)
    ]
    counts = (
        labelled.select(
            F.col(LABEL).alias("from_label"), F.array(*future_labels).alias("followers")
        )
        .select("from_label", F.inline("followers"))
        .filter(F.col("quarters_apart") <= horizon)
        .groupBy("quarters_apart", "from_label", "to_label")
        .agg(F.count("*").alias("pairs"))
    )
    from_label_window = Window.partitionBy("quarters_apart", "from_label")
    return counts.withColumn(
        "share", F.col("pairs") / F.sum("pairs").over(from_label_window)
    )


def quarter_labels(
    prices: DataFrame,
    benchmark: DataFrame,
    expense_gap: float = DEFAULT_RISK.expense_gap,
) -> DataFrame:
    """Label each quarter by the next quarter's net excess return, which is less noisy than one-day alpha."""
    closes = benchmark.select("trade_date", "close_value")
    quarter_end_prices = join_by_date(
        quarter_ends(join_by_date(prices, closes, "left_semi")), closes
    )
    net_alpha = (
        F.col("quarter_return")
        - F.col("index_return")
        - expense_gap / QUARTERS_PER_YEAR
    )
    return (
        quarter_end_prices.withColumn(
            "index_return",
            simple_return("close_value", adjacent_quarter_value("close_value", -1)),
        )
        .withColumn("quarter_net_alpha", net_alpha)
        .select(
            "schemecode",
            "quarter",
            F.col("quarter_return").alias("fund_return"),
            "index_return",
            "quarter_net_alpha",
            (adjacent_quarter_value("quarter_net_alpha", 1) > 0)
            .cast("int")
            .alias("next_quarter_justified"),
        )
    )


def compare_daily_and_quarter_labels(
    dataset: DataFrame, quarterly_labels: DataFrame
) -> DataFrame:
    """Compare the dataset's one-day label with the `quarter_labels` label per quarter, where both are known."""
    daily_positive = F.col(LABEL) == 1
    quarterly_positive = F.col("next_quarter_justified") == 1
    joined = dataset.join(quarterly_labels, list(DATASET_KEY)).dropna(
        subset=["future_net_alpha", "next_quarter_justified"]
    )
    return joined.groupBy("quarter").agg(
        F.count("*").alias("row_count"),
        F.count_if(daily_positive & quarterly_positive).alias("both_justified"),
        F.count_if(daily_positive & ~quarterly_positive).alias("only_by_day"),
        F.count_if(~daily_positive & quarterly_positive).alias("only_by_quarter"),
        F.avg((daily_positive == quarterly_positive).cast("int")).alias("agreement"),
    )


def gap_sensitivity(
    quarterly_labels: DataFrame, gaps: Sequence[float] = SENSITIVITY_GAPS
) -> DataFrame:
    """Compute, per year and assumed gap, the share of `quarter_labels` rows whose excess return exceeds the gap."""
    excess_returns = quarterly_labels.select(
        F.year(label_start("quarter")).alias("year"),
        (F.col("fund_return") - F.col("index_return")).alias("lead"),
        F.explode(F.lit([float(gap) for gap in gaps])).alias("expense_gap"),
    )
    exceeds_gap = F.col("lead") - F.col("expense_gap") / QUARTERS_PER_YEAR > 0
    return (
        excess_returns.dropna()
        .groupBy("year", "expense_gap")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(exceeds_gap.cast("int")).alias("justified_share"),
        )
    )


def decile_lift(dataset: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the positive label rate in each decile of each feature, and its lift over the dataset's base rate."""
    df, metrics = materialize_with_metrics(
        dataset.select(F.col(LABEL).alias("justified"), *features), count=F.count("*")
    )
    unpivoted = df.unpivot("justified", list(features), "feature", "value").withColumn(
        "row_count", F.lit(1)
    )
    unpivoted_count = metrics["count"] * len(features)
    value_counts = aggregate_by_keys(
        unpivoted,
        unpivoted_count,
        ["feature", "value"],
        {"row_count": F.sum, "justified": F.sum},
    )
    deciles = (
        with_decile(value_counts, "value", by=["feature"], row_count=unpivoted_count)
        .groupBy("feature", "decile")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("justified").alias("justified"),
        )
    )
    feature_window = Window.partitionBy("feature")
    share = F.col("justified") / F.col("row_count")
    base_rate = F.sum("justified").over(feature_window) / F.sum("row_count").over(
        feature_window
    )
    return deciles.withColumns(
        {"justified_share": share, "lift": F.try_divide(share, base_rate)}
    ).drop("justified")


def column_correlations(
    dataset: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Compute pairwise Pearson correlations over rows where both columns are non-null; null if either is constant."""
    pair_template = (
        "struct('{0}' AS column_a, '{1}' AS column_b, `{0}` AS a, `{1}` AS b)"
    )
    pairs = F.array(
        *[
            F.expr(pair_template.format(*names))
            for names in combinations(sorted(columns), 2)
        ]
    )

    # Append an all-null row so that every pair appears in the output even when the dataset is empty.
    null_row = dataset.sparkSession.range(0, 1, 1, 1).select(
        *[F.lit(None).alias(name) for name in columns]
    )
    a = F.when(F.col("b").isNotNull(), F.col("a"))
    b = F.when(F.col("a").isNotNull(), F.col("b"))
    correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    clamped = F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(
        correlation
    )
    return (
        dataset.select(*columns)
        .unionByName(null_row)
        .select(F.inline(pairs))
        .groupBy("column_a", "column_b")
        .agg(
            F.count(a).alias("row_count"),
            F.when(varies(a) & varies(b), clamped).alias("correlation"),
        )
    )


def fund_house_scorecard(dataset: DataFrame, universe: DataFrame) -> DataFrame:
    """Rank fund houses by their share of positive labels, per year and for "ALL". Ties share a rank."""
    fund_houses = universe.select(
        "schemecode", fund_house("schemename").alias("fund_house")
    )
    periods = F.array(F.year("nav_date").cast("string"), F.lit(OVERALL))
    scorecards = (
        dataset.dropna(subset="future_net_alpha")
        .join(fund_houses, "schemecode")
        .withColumn("period", F.explode(periods))
        .groupBy("fund_house", "period")
        .agg(
            F.count_distinct("schemecode").alias("schemes"),
            F.count("*").alias("row_count"),
            F.avg(LABEL).alias("justified_share"),
            F.avg("future_net_alpha").alias("mean_future_net_alpha"),
        )
    )
    ranked = with_rank(
        scorecards, "justified_share", by=["period"], spread_by="fund_house"
    )
    return ranked.withColumnRenamed("rank", "house_rank").drop("group_size")
