"""The extra cost of a regular plan over its paired direct plan, derived from fee filings and from prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeworth.functions.numeric import is_finite
from feeworth.functions.rates import DAYS_PER_YEAR
from feeworth.functions.risk import DEFAULT_RISK, RiskSettings, net_of_fees
from feeworth.operators.balance import salted_join

GAP_DECIMALS = 6


def gap_history(pairs: DataFrame, filings: DataFrame) -> DataFrame:
    """Build each plan pair's annual expense gap history (SCD Type 2). `valid_to` is exclusive, and null if current."""
    fees = (
        filings.filter(F.col("effective_date").isNotNull() & is_finite("ter_pct"))
        .groupBy("schemecode", F.col("effective_date").alias("valid_from"))
        .agg(F.max_by("ter_pct", "filing_id").alias("fee"))
    )
    plans = pairs.select(
        "regular_code",
        "direct_code",
        F.explode(F.array("regular_code", "direct_code")).alias("schemecode"),
    )
    fee_changes = salted_join(plans, fees, "schemecode", spread_by="regular_code")

    # The default RANGE frame includes all rows with the same date, so two changes on one day yield the same gap.
    pair_window = Window.partitionBy("regular_code").orderBy("valid_from")
    regular_fee, direct_fee = (
        F.last(
            F.when(F.col("schemecode") == F.col(code_column), F.col("fee")),
            ignorenulls=True,
        ).over(pair_window)
        for code_column in ("regular_code", "direct_code")
    )
    gap = F.col("expense_gap")
    return (
        fee_changes.withColumn(
            "expense_gap", F.round((regular_fee - direct_fee) / 100, GAP_DECIMALS)
        )
        .withColumn("is_new", ~gap.eqNullSafe(F.lag(gap).over(pair_window)))
        .filter("is_new")
        .select(
            "regular_code",
            "valid_from",
            F.lead("valid_from").over(pair_window).alias("valid_to"),
            "direct_code",
            gap,
        )
    )


def with_filed_gap(
    dataset: DataFrame,
    pairs: DataFrame,
    history: DataFrame,
    risk: RiskSettings = DEFAULT_RISK,
) -> DataFrame:
    """Recompute regular plans' net alpha with the filed gap as of each row's date, defaulting to the dataset's gap."""
    regular_rows = dataset.join(
        pairs.select(F.col("regular_code").alias("schemecode")),
        "schemecode",
        "left_semi",
    )
    as_of_condition = (
        (F.col("schemecode") == F.col("regular_code"))
        & (F.col("nav_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("nav_date") < F.col("valid_to")))
    )
    gap = F.coalesce("filed_gap", "expense_gap")
    net_alpha = net_of_fees("alpha", gap, risk)
    return regular_rows.join(
        history.withColumnRenamed("expense_gap", "filed_gap"), as_of_condition, "left"
    ).select(
        "schemecode",
        "quarter",
        gap.alias("expense_gap"),
        F.col("filed_gap").isNull().alias("is_estimate"),
        net_alpha.alias("net_alpha"),
        (net_alpha > 0).alias("covers_fee"),
        ((net_alpha > 0) != (F.col("net_alpha") > 0)).alias("verdict_changed"),
    )


def commission_drag(paired_prices: DataFrame) -> DataFrame:
    """Compute each direct plan's annualised outperformance of its regular plan. Prices must be positive."""
    pair_growth = paired_prices.groupBy("regular_code", "direct_code").agg(
        F.count("*").alias("shared_dates"),
        F.min("nav_date").alias("first_date"),
        F.max("nav_date").alias("last_date"),
        *[
            (
                F.max_by(f"{plan}_nav", "nav_date")
                / F.min_by(f"{plan}_nav", "nav_date")
            ).alias(f"{plan}_growth")
            for plan in ("regular", "direct")
        ],
    )
    periods_per_year = DAYS_PER_YEAR / F.datediff("last_date", "first_date")
    drag = F.pow(F.try_divide("direct_growth", "regular_growth"), periods_per_year) - 1
    return pair_growth.filter(F.col("shared_dates") >= 2).withColumn(
        "annual_drag", drag
    )


def compare_drag_to_filings(drag: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each pair's `commission_drag` with its mean filed gap, over days in its price history that have one."""
    overlap_days = F.datediff(
        F.least("valid_to", "last_date"), F.greatest("valid_from", "first_date")
    )
    filed_gap = F.sum(F.col("expense_gap") * overlap_days) / F.sum(overlap_days)
    return (
        drag.join(history.drop("direct_code"), "regular_code")
        .filter(overlap_days > 0)
        .groupBy("regular_code", "direct_code")
        .agg(
            F.max(F.datediff("last_date", "first_date"))
            .cast("bigint")
            .alias("priced_days"),
            F.sum(overlap_days).alias("filed_days"),
            filed_gap.alias("filed_gap"),
            F.max("annual_drag").alias("annual_drag"),
            (F.max("annual_drag") - filed_gap).alias("unexplained_drag"),
        )
    )
