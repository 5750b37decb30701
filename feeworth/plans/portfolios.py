"""Analyses of recurring deposits (SIPs): strategy backtests, investor mandates and portfolio ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.data import FundData
from feeworth.functions.periods import quarter_label
from feeworth.ml.explain import with_scores
from feeworth.operators import backtests, chance, indexes, mandates, portfolios


def strategy_value_path(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the stored model, reporting holdings, return, deposits and portfolio value per quarter."""
    data = FundData(spark, input_dir)
    value_history = portfolios.with_portfolio_value(
        backtests.strategy_returns(with_scores(data.dataset(), data.trees())),
        ["strategy"],
    )
    return value_history.select(
        "strategy",
        quarter_label("quarter_start").alias("quarter"),
        F.col("quarter_start").alias("deposit_date"),
        "holdings",
        "period_return",
        "deposited",
        "portfolio_value",
    )


def sip_backtest_per_scheme(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the SIP backtest for each scheme, under both the study's return scale and the consistent one."""
    return backtests.backtest_schemes(FundData(spark, input_dir).dataset())


def forward_return_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the next-quarter realised returns of each logged model's picks with those of all schemes it scored."""
    data = FundData(spark, input_dir)
    return backtests.backtest_forward_returns(
        data.quarter_scores(), data.quarter_ends()
    )


def picks_vs_random_portfolios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each logged model's picks with 1,000 random portfolios of the same size."""
    data = FundData(spark, input_dir)
    return chance.compare_to_random_portfolios(
        backtests.forward_candidates(data.quarter_scores(), data.quarter_ends())
    )


def rolling_sip_xirr(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest two years of quarterly deposits for every scheme and starting quarter."""
    return backtests.backtest_rolling_windows(FundData(spark, input_dir).quarter_ends())


def investor_quarterly_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each investor's mean, minimum and maximum quarterly return across schemes with an active mandate."""
    data = FundData(spark, input_dir)
    returns = mandates.investor_returns(data.read("sip_mandates"), data.quarter_ends())
    return returns.withColumnRenamed("quarter_start", "quarter").withColumn(
        "quarter", quarter_label("quarter")
    )


def sip_holdings_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the units each monthly mandate has bought at actual prices, and their current value."""
    data = FundData(spark, input_dir)
    return mandates.holdings_value(data.read("sip_mandates"), data.prices())


def xirr_grid_per_portfolio(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each portfolio's XIRR by grid search over 10,000 evenly spaced rates."""
    xirr_df = portfolios.with_grid_search_xirr(
        portfolios.aggregate_ledger(FundData(spark, input_dir).read("cash_flows"))
    )
    return xirr_df.select(
        "portfolio_id", "flow_count", "net_amount", "grid_index", "xirr"
    )


def xirr_root_per_portfolio(spark: SparkSession, input_dir: str) -> DataFrame:
    """Solve for each portfolio's XIRR to 12 decimal places, or null if no root lies between -99% and 500%."""
    xirr_df = portfolios.with_root_finding_xirr(
        portfolios.aggregate_ledger(FundData(spark, input_dir).read("cash_flows"))
    )
    return xirr_df.select("portfolio_id", "bracketed", "xirr")


def portfolios_against_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each portfolio's annual return with that of the same cash flows invested in the benchmark."""
    data = FundData(spark, input_dir)
    ledger = data.read("cash_flows")
    return portfolios.compare_to_index(
        ledger, indexes.index_levels_as_of(ledger, "flow_date", data.benchmark())
    )
