"""Daily rolling risk and return features.

The input is a panel: prices with their `daily_return`, joined with that day's `benchmark_return`.
Returns are computed before the join, and rolling windows count only the rows that remain after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeworth.functions.numeric import simple_return
from feeworth.functions.periods import quarter_start
from feeworth.functions.risk import (
    DEFAULT_RISK,
    RiskSettings,
    net_of_fees,
    lagged_momentum,
    one_day_alpha,
    sharpe_ratio,
)
from feeworth.operators.indexes import join_by_date
from feeworth.operators.prices import DATE_ORDER, scheme_window
from feeworth.operators.rolling import with_rolling_moments


def build_panel(returns: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add `benchmark_return` and `quarter_start` to each price, dropping dates missing from the benchmark."""
    benchmark_days = benchmark.select(
        "trade_date",
        "benchmark_return",
        quarter_start("trade_date").alias("quarter_start"),
    )
    return join_by_date(returns, benchmark_days)


def daily_sharpe(prices: DataFrame, risk: RiskSettings = DEFAULT_RISK) -> DataFrame:
    """Compute the rolling mean return, volatility and Sharpe ratio over the window preceding each row."""
    volatility = F.sqrt("variance")
    return with_rolling_moments(
        prices, "schemecode", DATE_ORDER, risk.window, "daily_return", lag=1
    ).select(
        "schemecode",
        "nav_date",
        F.col("mean").alias("rolling_252d_return"),
        volatility.alias("rolling_volatility"),
        sharpe_ratio("mean", volatility, risk).alias("rolling_sharpe"),
    )


def daily_alpha(panel: DataFrame, risk: RiskSettings = DEFAULT_RISK) -> DataFrame:
    """Compute beta over the window preceding each row, and the row's one-day alpha gross and net of fees."""
    beta = F.try_divide("covariance", "variance")
    alpha = one_day_alpha(beta)
    moments = with_rolling_moments(
        panel,
        "schemecode",
        DATE_ORDER,
        risk.window,
        "benchmark_return",
        "daily_return",
        lag=1,
    )
    return moments.select(
        "schemecode",
        "nav_date",
        beta.alias("beta"),
        alpha.alias("alpha"),
        net_of_fees(alpha, risk.expense_gap_column, risk).alias("net_alpha"),
    )


def daily_information_ratio(
    panel: DataFrame, risk: RiskSettings = DEFAULT_RISK
) -> DataFrame:
    """Compute mean excess return divided by tracking error, over the window up to and including each row."""
    excess_returns = panel.withColumn(
        "excess_return", F.col("daily_return") - F.col("benchmark_return")
    )
    tracking_error = F.sqrt("variance")
    return with_rolling_moments(
        excess_returns, "schemecode", DATE_ORDER, risk.window, "excess_return"
    ).select(
        "schemecode",
        "nav_date",
        "excess_return",
        tracking_error.alias("tracking_error"),
        F.try_divide("mean", tracking_error).alias("information_ratio"),
    )


def daily_momentum(prices: DataFrame, risk: RiskSettings = DEFAULT_RISK) -> DataFrame:
    """Compute the price change over the momentum window preceding each row, along with its base date."""
    return prices.select(
        "schemecode",
        "nav_date",
        F.lag("nav_date", risk.momentum_window + 1)
        .over(scheme_window())
        .alias("base_date"),
        lagged_momentum(scheme_window(), risk).alias("momentum_90d"),
    )


def current_risk(
    incoming: DataFrame, stored: DataFrame, risk: RiskSettings = DEFAULT_RISK
) -> DataFrame:
    """Incrementally compute the latest price and rolling risk metrics for each scheme in `incoming`.

    `stored` holds previous results of this function. Their `recent` array (the window's prices plus the one
    before) is the only state needed: prices are never deleted, so an older one cannot re-enter the window.
    """
    new_prices = incoming.groupBy("schemecode").agg(
        F.collect_list(F.struct("nav_date", "record_id", "nav")).alias("new")
    )
    newest_first = F.sort_array(F.coalesce(F.concat("new", "recent"), "new"), asc=False)
    deduplicated = F.filter(
        "offers",
        lambda price, i: ~price["nav_date"].eqNullSafe(
            F.get("offers", i - 1)["nav_date"]
        ),
    )
    returns = F.transform(
        "recent",
        lambda price, i: simple_return(price["nav"], F.get("recent", i + 1)["nav"]),
    )

    return_sum = F.aggregate("returns", F.lit(0.0), lambda acc, x: acc + x)
    sum_of_squares = F.aggregate(
        "returns", F.lit(0.0), lambda acc, x: acc + (x - F.col("mean_return")) ** 2
    )
    has_full_window = F.size("returns") == risk.window
    variance = F.when(F.array_min("returns") == F.array_max("returns"), 0.0).otherwise(
        sum_of_squares / (risk.window - 1)
    )
    return (
        new_prices.join(
            stored.select("schemecode", "recent").hint("merge"), "schemecode", "left"
        )
        .select("schemecode", newest_first.alias("offers"))
        .withColumn("recent", F.slice(deduplicated, 1, risk.window + 1))
        .withColumn("returns", F.array_compact(returns))
        .withColumn("mean_return", F.when(has_full_window, return_sum / risk.window))
        .withColumn("volatility", F.when(has_full_window, F.sqrt(variance)))
        .withColumn("sharpe", sharpe_ratio("mean_return", "volatility", risk))
        .withColumns({name: F.get("recent", 0)[name] for name in ("nav_date", "nav")})
        .drop("offers", "returns")
    )
