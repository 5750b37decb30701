"""Daily risk and return formulas and their shared settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from feeworth.functions.numeric import ColumnOrName, as_column, simple_return


@dataclass(frozen=True)
class RiskSettings:
    """Window lengths (in rows per scheme) and annual rates.

    `expense_gap` is the extra annual cost of a regular plan over its matching direct plan. It is either
    a constant for all schemes or the name of a column in the price data.
    """

    window: int = 252
    momentum_window: int = 90
    trading_days: int = 252
    risk_free_rate: float = 0.06
    expense_gap: float | str = 0.01

    @property
    def expense_gap_column(self) -> Column:
        return (
            F.col(self.expense_gap)
            if isinstance(self.expense_gap, str)
            else F.lit(float(self.expense_gap))
        )


DEFAULT_RISK = RiskSettings()


def sharpe_ratio(
    mean_return: ColumnOrName,
    volatility: ColumnOrName,
    risk: RiskSettings = DEFAULT_RISK,
) -> Column:
    """Compute excess return over the risk-free rate per unit of volatility; null if volatility is zero or null."""
    return F.try_divide(
        as_column(mean_return) - risk.risk_free_rate / risk.trading_days, volatility
    )


def one_day_alpha(beta: ColumnOrName) -> Column:
    """Compute the part of `daily_return` not explained by exposure to `benchmark_return`."""
    return F.col("daily_return") - as_column(beta) * F.col("benchmark_return")


def net_of_fees(
    alpha: ColumnOrName, expense_gap: ColumnOrName, risk: RiskSettings = DEFAULT_RISK
) -> Column:
    """Subtract the daily share of the annual expense gap from daily alpha."""
    return as_column(alpha) - as_column(expense_gap) / risk.trading_days


def lagged_momentum(
    window_spec: WindowSpec, risk: RiskSettings = DEFAULT_RISK
) -> Column:
    """Compute the `nav` return over the momentum window ending at the previous row."""
    return simple_return(
        F.lag("nav").over(window_spec),
        F.lag("nav", risk.momentum_window + 1).over(window_spec),
    )
