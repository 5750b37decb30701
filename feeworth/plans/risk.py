"""Returns and rolling risk metrics for the benchmark and every scheme."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeworth.data import FundData
from feeworth.operators import features, performance
from feeworth.operators.indexes import find_best_fit_index, join_by_date


def benchmark_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the benchmark's close and daily return per trading day, with blank closes forward-filled."""
    return FundData(spark, input_dir).benchmark()


def rolling_return_and_sharpe(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean return, volatility and Sharpe ratio over the preceding 252 days, per scheme and trading day."""
    data = FundData(spark, input_dir)
    return features.daily_sharpe(join_by_date(data.returns(), data.trading_days()))


def rolling_beta_and_net_alpha(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute beta over the preceding 252 days and daily alpha before and after fees, per scheme and trading day."""
    return features.daily_alpha(FundData(spark, input_dir).panel())


def rolling_information_ratio(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the information ratio against the benchmark over the last 252 days, per scheme and trading day."""
    return features.daily_information_ratio(FundData(spark, input_dir).panel())


def nav_momentum(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the price change over the preceding 90 trading days, per scheme and trading day."""
    data = FundData(spark, input_dir)
    return features.daily_momentum(join_by_date(data.prices(), data.trading_days()))


def quarter_end_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each scheme's last price in every calendar quarter, with the quarter-over-quarter return."""
    return FundData(spark, input_dir).quarter_ends()


def best_fit_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the index that each scheme tracks most closely, with its beta and alpha against that index."""
    data = FundData(spark, input_dir)
    return find_best_fit_index(data.returns(), data.other_indexes())


def drawdown_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each scheme's drawdowns, with their depth and recovery time."""
    return performance.drawdowns(FundData(spark, input_dir).prices())


def category_peer_ranks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each scheme's one- and three-year returns within its peer group at every quarter end."""
    data = FundData(spark, input_dir)
    return performance.peer_ranks(data.quarter_ends(), data.universe())


def net_alpha_significance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test whether each scheme's alpha significantly exceeds the commission, correcting for multiple testing."""
    return performance.alpha_significance(FundData(spark, input_dir).panel())
