"""Monte Carlo comparison of a model's picks with random portfolios of the same size.

Each quarter's candidates are numbered and split into blocks. A portfolio's sample size is allocated to
the blocks by recursive bisection, with one seeded hypergeometric draw per split. Each task replays only
the splits that lead to its own block, so no task needs a whole quarter and all agree without coordination.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeworth.functions.rates import compound_deposits
from feeworth.operators.portfolios import (
    QUARTERLY_DEPOSIT,
    collect_periods,
    period_returns,
)
from feeworth.operators.ranking import with_position
from feeworth.session import materialize

RANDOM_PORTFOLIOS = 1_000
BLOCK_SCHEMES = 2_048
INTERVAL_QUANTILES = (0.025, 0.975)
# A random portfolio whose final value is within this tolerance of the picks' value counts as a tie.
MONEY_TOLERANCE = 0.01

_MODEL_QUARTER_KEY = ["model_name", "quarter_start"]


def compare_to_random_portfolios(
    candidates: DataFrame,
    num_portfolios: int = RANDOM_PORTFOLIOS,
    block_schemes: int = BLOCK_SCHEMES,
) -> DataFrame:
    """Test whether each model's picks beat random portfolios, given quarterly candidates with `quarter_return` and `is_pick`.

    Quarters are sampled independently, so the expected final value comes from compounding the mean candidate return.
    """
    candidates = materialize(
        candidates.select(
            *_MODEL_QUARTER_KEY, "schemecode", "quarter_return", "is_pick"
        )
    )
    pick_returns = materialize(
        period_returns(candidates.where("is_pick"), ["model_name"], "quarter_return")
    )
    mean_returns = period_returns(candidates, ["model_name"], "quarter_return").join(
        pick_returns, _MODEL_QUARTER_KEY, "left_semi"
    )

    def with_final_value(
        periods: DataFrame, output_col: str, *group_keys: str
    ) -> DataFrame:
        value = compound_deposits(
            "periods.period_return", QUARTERLY_DEPOSIT, deposit_first=True
        )
        return collect_periods(periods, ["model_name", *group_keys]).withColumn(
            output_col, value
        )

    pick_values = with_final_value(pick_returns, "final_portfolio_value").withColumn(
        "quarters", F.size("periods").cast("bigint")
    )
    random_values = with_final_value(
        _simulate_random_returns(
            candidates, pick_returns, num_portfolios, block_schemes
        ),
        "value",
        "draw",
    )
    ties_or_beats_picks = (
        F.col("value") >= F.col("final_portfolio_value") - MONEY_TOLERANCE
    )
    return (
        random_values.join(pick_values, "model_name")
        .join(with_final_value(mean_returns, "expected_value"), "model_name")
        .groupBy("model_name", "quarters", "final_portfolio_value", "expected_value")
        .agg(
            F.percentile("value", INTERVAL_QUANTILES[0]).alias("random_low"),
            F.percentile("value", INTERVAL_QUANTILES[1]).alias("random_high"),
            F.avg(ties_or_beats_picks.cast("int")).alias("p_value"),
        )
    )


def _simulate_random_returns(
    candidates: DataFrame,
    pick_returns: DataFrame,
    num_portfolios: int,
    block_schemes: int,
) -> DataFrame:
    def sample_block_sums(blocks: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [
                _block_sums(*row, num_portfolios, block_schemes)
                for row in blocks.itertuples(index=False)
            ]
        )

    returns = F.sort_array(F.collect_list(F.struct("position", "quarter_return")))[
        "quarter_return"
    ]
    block_struct = F.struct(
        "returns",
        "block",
        "group_size",
        "holdings",
        F.xxhash64(*_MODEL_QUARTER_KEY).alias("seed"),
    )
    return (
        with_position(candidates, ["schemecode"], _MODEL_QUARTER_KEY)
        .groupBy(
            *_MODEL_QUARTER_KEY,
            "group_size",
            F.expr(f"(position - 1) DIV {block_schemes}").alias("block"),
        )
        .agg(returns.alias("returns"))
        .join(pick_returns, _MODEL_QUARTER_KEY)
        .withColumn(
            "sums", F.pandas_udf(sample_block_sums, "array<double>")(block_struct)
        )
        .select(
            *_MODEL_QUARTER_KEY,
            "holdings",
            F.posexplode("sums").alias("draw", "earned"),
        )
        .groupBy(*_MODEL_QUARTER_KEY, "draw", "holdings")
        .agg((F.sum("earned") / F.col("holdings")).alias("period_return"))
    )


def _block_sums(
    returns: np.ndarray,
    block_index: int,
    num_schemes: int,
    num_holdings: int,
    seed: int,
    num_portfolios: int,
    block_schemes: int,
) -> np.ndarray:
    """For each random portfolio, sum the returns of the schemes it samples from this block."""
    start = 0
    stop = -(-num_schemes // block_schemes)
    sample_sizes = np.full(num_portfolios, num_holdings)
    while True:
        rng = np.random.default_rng([seed % 2**64, start, stop])
        if stop - start == 1:
            shuffled = rng.permuted(np.tile(returns, (num_portfolios, 1)), axis=1)
            return shuffled.sum(
                axis=1, where=np.arange(len(returns)) < sample_sizes[:, None]
            )
        mid = (start + stop) // 2
        half_sizes = (mid - start) * block_schemes, min(
            stop * block_schemes, num_schemes
        ) - mid * block_schemes
        left_counts = rng.hypergeometric(*half_sizes, sample_sizes)
        start, stop, sample_sizes = (
            (start, mid, left_counts)
            if block_index < mid
            else (mid, stop, sample_sizes - left_counts)
        )
