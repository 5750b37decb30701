"""Performance of each scheme over its full history: drawdowns, peer rankings and alpha significance."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeworth.functions.names import is_direct_plan
from feeworth.functions.numeric import varies
from feeworth.functions.risk import DEFAULT_RISK, RiskSettings
from feeworth.operators.balance import salted_join
from feeworth.operators.labels import QUARTERS_PER_YEAR
from feeworth.operators.prices import scheme_window
from feeworth.operators.ranking import (
    with_running_minimum,
    with_running_totals,
    with_rank,
)
from feeworth.session import materialize

# Order matters: a scheme is assigned the first of these categories that its name contains.
CATEGORIES = (
    "flexi cap",
    "mid cap",
    "small cap",
    "large cap",
    "multi cap",
    "contra",
    "focused",
    "value",
    "equity",
)
HORIZON_YEARS = (1, 3)

# A scheme that tracks the benchmark more closely than this has too little residual variance to test.
MAX_R_SQUARED = 0.999999
MIN_P_VALUE = 1e-9
FALSE_DISCOVERY_RATE = 0.05


def drawdowns(prices: DataFrame) -> DataFrame:
    """Return one row per drawdown (consecutive positive prices below the peak), with its trough and any recovery."""
    window = scheme_window()
    window_columns = {
        "row_no": F.row_number(),
        "next_date": F.lead("nav_date"),
        "next_nav": F.lead("nav"),
    }
    # The running maximum price (latest on ties) immediately precedes a drawdown, so it identifies that drawdown.
    peak = F.max(F.struct("nav", "nav_date", "row_no"))
    # The current drawdown's minimum price (earliest on ties). The last row of a drawdown then holds all of
    # its statistics, so the prices are sorted once and no groupBy is needed.
    trough = F.max(
        F.struct("peak.row_no", -F.col("nav"), -F.col("row_no"), "nav", "nav_date")
    )
    return (
        prices.filter(F.col("nav") > 0)
        .withColumns({name: x.over(window) for name, x in window_columns.items()})
        .withColumn("peak", peak.over(window))
        .filter("nav < peak.nav")
        .withColumn("trough", trough.over(window))
        .filter("next_nav IS NULL OR next_nav >= peak.nav")
        .select(
            "schemecode",
            F.col("peak.nav_date").alias("peak_date"),
            F.col("peak.nav").alias("peak_nav"),
            (F.col("row_no") - F.col("peak.row_no"))
            .cast("bigint")
            .alias("prices_below"),
            F.col("trough.nav_date").alias("trough_date"),
            F.col("trough.nav").alias("trough_nav"),
            (1 - F.col("trough.nav") / F.col("peak.nav")).alias("depth"),
            F.col("next_date").alias("recovery_date"),
            F.datediff(F.coalesce("next_date", "nav_date"), "peak.nav_date").alias(
                "duration_days"
            ),
        )
    )


def peer_ranks(quarter_ends: DataFrame, universe: DataFrame) -> DataFrame:
    """Rank each scheme's annualised return over each horizon within its category, plan type and quarter."""
    category = F.coalesce(
        *[F.when(F.col("scheme_lower").contains(name), name) for name in CATEGORIES]
    )
    plan_type = F.when(is_direct_plan("schemename"), "direct").otherwise("regular")
    schemes = universe.select(
        "schemecode", category.alias("category"), plan_type.alias("plan_type")
    )

    def compute_growth(years: int) -> Column:
        offset = -QUARTERS_PER_YEAR * years
        base_nav = F.max("nav").over(
            scheme_window(["quarter_no"]).rangeBetween(offset, offset)
        )
        return F.struct(
            F.lit(years).alias("horizon_years"),
            (F.col("nav") / base_nav).alias("growth"),
        )

    peer_group_keys = ["quarter", "horizon_years", "category", "plan_type"]
    growth_factors = (
        quarter_ends.filter(F.col("nav") > 0)
        .join(schemes, "schemecode")
        .withColumn(
            "quarter_no", F.year("nav_date") * QUARTERS_PER_YEAR + F.quarter("nav_date")
        )
        .withColumn("horizons", F.array(*map(compute_growth, HORIZON_YEARS)))
        .select("schemecode", "quarter", "category", "plan_type", F.inline("horizons"))
        .dropna(subset="growth")
    )
    return with_rank(
        growth_factors, "growth", by=peer_group_keys, spread_by="schemecode"
    ).select(
        "schemecode",
        *peer_group_keys,
        (F.pow("growth", 1 / F.col("horizon_years")) - 1).alias("annual_return"),
        F.col("group_size").alias("peers"),
        F.col("rank").alias("peer_rank"),
        F.expr("CAST(1 + 4 * (rank - 1) DIV group_size AS INT)").alias("quartile"),
    )


def alpha_significance(
    panel: DataFrame, risk: RiskSettings = DEFAULT_RISK
) -> DataFrame:
    """Regress each scheme's returns on the benchmark's, and test whether the intercept exceeds the commission."""
    fund_col = "daily_return"
    market_col = "benchmark_return"
    day_count = F.count("*")
    covariance = F.covar_pop(fund_col, market_col)
    market_variance = F.var_pop(market_col)
    beta = F.try_divide(covariance, market_variance)
    net_alpha = (
        F.avg(fund_col)
        - beta * F.avg(market_col)
        - F.avg(risk.expense_gap_column) / risk.trading_days
    )
    residual_variance = F.try_divide(
        F.var_pop(fund_col) - beta * covariance, day_count - 2
    )
    standard_error = F.sqrt(
        residual_variance * (1 + F.try_divide(F.avg(market_col) ** 2, market_variance))
    )
    is_testable = (
        varies(fund_col)
        & varies(market_col)
        & (beta * covariance < MAX_R_SQUARED * F.var_pop(fund_col))
    )
    regressions = (
        panel.dropna(subset=[fund_col, market_col])
        .groupBy("schemecode")
        .agg(
            day_count.alias("shared_days"),
            beta.alias("beta"),
            (net_alpha * risk.trading_days).alias("annual_net_alpha"),
            F.when(
                is_testable & (day_count >= risk.window),
                F.try_divide(net_alpha, standard_error),
            ).alias("t_stat"),
        )
        .dropna(subset="t_stat")
        .withColumn(
            "p_value", F.greatest(_normal_survival(F.col("t_stat")), F.lit(MIN_P_VALUE))
        )
    )
    fdr_adjusted = with_q_value(materialize(regressions)).select(
        *regressions.columns, "q_value"
    )
    return fdr_adjusted.withColumn(
        "beats_commission", F.col("q_value") <= FALSE_DISCOVERY_RATE
    )


def with_q_value(tests: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg `q_value` of each scheme's `p_value`, without sorting all tests in one task."""
    cumulative_counts = with_running_totals(
        tests.groupBy("p_value").count(), {"tests": "count"}, ["p_value"]
    )
    adjusted_p = F.col("tests_total") * F.col("p_value") / F.col("tests_so_far")
    q_values = with_running_minimum(
        cumulative_counts, "q_value", adjusted_p, [F.desc("p_value")]
    ).select("p_value", "q_value")
    return salted_join(tests, q_values, "p_value", spread_by="schemecode")


def _normal_survival(z: Column) -> Column:
    """Compute the standard normal survival function P(Z > z), using the Apache Commons Math bundled with Spark."""
    erfc = F.java_method(
        F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), z / math.sqrt(2)
    )
    return erfc.cast("double") / 2
