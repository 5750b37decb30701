"""Recurring-deposit backtests: a model's picks against a hold-all baseline, and individual schemes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeworth.functions.periods import add_quarters, label_start
from feeworth.operators.portfolios import (
    QUARTERLY_DEPOSIT,
    deposit_outcomes,
    period_returns,
    with_root_finding_xirr,
)
from feeworth.operators.prices import scheme_window
from feeworth.operators.ranking import TOP_SHARE
from feeworth.operators.selection import tie_break_column, top_schemes, with_pick_flag
from feeworth.session import materialize

HOLD_ALL, HOLD_PICKS = "Baseline", "ML Strategy"
TRAILING_RETURN = "rolling_252d_return"

# Factors that convert the trailing mean return to a quarterly return. The study divides by four, as if the
# mean were annual. It is daily, so the consistent factor is the number of trading days in a quarter.
RETURN_SCALES = {"original": 0.25, "consistent": 63.0}

MONEY_DECIMALS, RATE_DECIMALS = 2, 4
TWO_YEARS_OF_QUARTERS = 8


def strategy_holdings(
    scores: DataFrame, group_keys: Sequence[str], share: float = TOP_SHARE
) -> DataFrame:
    """Return each scored row once per `strategy` that holds it, so both strategies run in one query plan."""
    picks = top_schemes(scores, group_keys, share).select(scores.columns)
    return scores.withColumn("strategy", F.lit(HOLD_ALL)).union(
        picks.withColumn("strategy", F.lit(HOLD_PICKS))
    )


def _explode_strategies(ranked: DataFrame) -> DataFrame:
    strategies = F.when(F.col("is_pick"), F.lit([HOLD_ALL, HOLD_PICKS])).otherwise(
        F.lit([HOLD_ALL])
    )
    return ranked.withColumn("strategy", F.explode(strategies))


def strategy_returns(
    scored: DataFrame,
    return_col: str = TRAILING_RETURN,
    scale: float = RETURN_SCALES["original"],
    share: float = TOP_SHARE,
) -> DataFrame:
    """Compute each strategy's equal-weight return per quarter from a scored dataset."""
    scores = scored.select(
        tie_break_column(scored),
        label_start("quarter").alias("quarter_start"),
        "prediction_prob",
        return_col,
    )
    holdings = strategy_holdings(materialize(scores), ["quarter_start"], share)
    return period_returns(holdings, ["strategy"], return_col, scale)


def strategy_results(
    returns: DataFrame, deposit: float = QUARTERLY_DEPOSIT
) -> DataFrame:
    """Compute each strategy's final value and XIRR, rounded half to even for the report."""
    return deposit_outcomes(returns, ["strategy"], deposit).select(
        "strategy",
        F.bround("final_portfolio_value", MONEY_DECIMALS).alias(
            "final_portfolio_value"
        ),
        F.bround("xirr", RATE_DECIMALS).alias("xirr"),
    )


def backtest_schemes(
    dataset: DataFrame, scales: Mapping[str, float] = RETURN_SCALES
) -> DataFrame:
    """Backtest every scheme as its own portfolio, once per named return scale."""
    scalings = [
        F.struct(F.lit(name).alias("scaling"), F.lit(scale).alias("scale"))
        for name, scale in scales.items()
    ]
    periods = dataset.select(
        "schemecode", "quarter", TRAILING_RETURN, F.inline(F.array(*scalings))
    ).withColumns(
        {
            "quarter_start": label_start("quarter"),
            "period_return": F.col("scale") * F.col(TRAILING_RETURN),
        }
    )
    return deposit_outcomes(periods, ["schemecode", "scaling"])


def forward_candidates(quarter_scores: DataFrame, quarter_ends: DataFrame) -> DataFrame:
    """Add `is_pick` and the next quarter's `quarter_return` to each model's scores, dropping rows with no return."""
    scores = quarter_scores.select(
        "model_name",
        add_quarters(label_start("quarter"), 1).alias("quarter_start"),
        "schemecode",
        "prediction_prob",
    )
    realised_returns = quarter_ends.select(
        "schemecode", "quarter_start", "quarter_return"
    ).dropna()
    flagged_scores = with_pick_flag(
        materialize(scores), ["model_name", "quarter_start"]
    )
    return flagged_scores.join(realised_returns, ["schemecode", "quarter_start"])


def backtest_forward_returns(
    quarter_scores: DataFrame, quarter_ends: DataFrame
) -> DataFrame:
    """Backtest both strategies for each model, using realised returns from the quarter after scoring."""
    holdings = _explode_strategies(forward_candidates(quarter_scores, quarter_ends))
    portfolio_key = ["model_name", "strategy"]
    return deposit_outcomes(
        period_returns(holdings, portfolio_key, "quarter_return"),
        portfolio_key,
        deposit_first=True,
    )


def backtest_rolling_windows(
    quarter_ends: DataFrame,
    num_deposits: int = TWO_YEARS_OF_QUARTERS,
    deposit: float = QUARTERLY_DEPOSIT,
) -> DataFrame:
    """Per scheme and start quarter, backtest buying at `num_deposits` consecutive quarter ends and selling at the next."""
    window = scheme_window(["quarter_start"])
    forward_prices = F.collect_list(F.struct("nav_date", "nav")).over(
        window.rowsBetween(Window.currentRow, num_deposits)
    )
    is_contiguous = F.lead("quarter_start", num_deposits).over(window) == add_quarters(
        "quarter_start", num_deposits
    )
    valid_prices = quarter_ends.filter(F.col("nav") > 0)
    full_windows = valid_prices.withColumns(
        {"prices": forward_prices, "is_unbroken": is_contiguous}
    ).filter("is_unbroken")

    units = F.aggregate(
        F.slice("prices", 1, num_deposits),
        F.lit(0.0),
        lambda acc, price: acc + deposit / price["nav"],
    )
    cash_flows = F.transform(
        "prices",
        lambda price, i: F.struct(
            price["nav_date"].alias("flow_date"),
            F.when(i < num_deposits, -deposit)
            .otherwise(F.col("final_value"))
            .alias("amount"),
        ),
    )
    valued = full_windows.withColumn(
        "final_value", units * F.element_at("prices", -1)["nav"]
    ).withColumn("flows", cash_flows)
    return with_root_finding_xirr(valued).select(
        "schemecode", F.col("quarter").alias("start_quarter"), "final_value", "xirr"
    )
