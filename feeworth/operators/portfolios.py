"""Recurring deposit simulation and annualized returns (XIRR) for many portfolios at once.

`by` lists the columns that identify a portfolio. Holdings are averaged per quarter and ledger entries
are summed per day before being collected, so array sizes are bounded by the number of quarters or days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeworth.functions.numeric import ColumnOrName, as_column, is_finite
from feeworth.functions.periods import quarter_end
from feeworth.functions.rates import (
    DEFAULT_GRID,
    RateGrid,
    best_grid_index,
    compound_deposits,
    to_timed_flows,
    solve_irr_by_bisection,
)
from feeworth.operators.balance import with_pushdown_barrier, cpu_bound_partition_count

MONTHS_PER_QUARTER = 3
MONTHLY_DEPOSIT = 5_000.0
QUARTERLY_DEPOSIT = MONTHS_PER_QUARTER * MONTHLY_DEPOSIT


def period_returns(
    holdings: DataFrame, by: Sequence[str], return_col: str, scale: float = 1.0
) -> DataFrame:
    """Return the mean `return_col` times `scale` per portfolio and `quarter_start`, dropping non-finite results."""
    quarters = holdings.groupBy(*by, "quarter_start").agg(
        F.count("*").alias("holdings"),
        (F.avg(return_col) * scale).alias("period_return"),
    )
    return quarters.filter(is_finite("period_return"))


def collect_periods(periods: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect each portfolio's `(quarter_start, period_return)` rows into a sorted `periods` array."""
    period = F.struct("quarter_start", "period_return")
    return periods.groupBy(*by).agg(
        F.sort_array(F.collect_list(period)).alias("periods")
    )


def with_portfolio_value(
    periods: DataFrame, by: Sequence[str], deposit: float = QUARTERLY_DEPOSIT
) -> DataFrame:
    """Add the cumulative `deposited` amount and the `portfolio_value` as of each quarter."""
    running_window = Window.partitionBy(*by).orderBy("quarter_start")
    return periods.withColumns(
        {
            "deposited": F.count("*").over(running_window) * float(deposit),
            "portfolio_value": compound_deposits(
                F.collect_list("period_return").over(running_window), deposit
            ),
        }
    )


def deposit_cash_flows(
    periods: ColumnOrName, deposit: Column, deposit_first: bool = False
) -> Column:
    """Build an array of `(flow_date, kind, amount)` cash flows: one deposit per period, then the redemption.

    `periods` must be non-empty. Deposits are dated on the first day of each quarter, and the redemption
    on the day of the last deposit. With `deposit_first`, deposits earn their own quarter's return and
    the redemption is dated at the end of the last quarter instead.
    """

    def build_flow(flow_date: Column, kind: str, amount: Column) -> Column:
        return F.struct(
            flow_date.alias("flow_date"),
            F.lit(kind).alias("kind"),
            amount.alias("amount"),
        )

    periods = as_column(periods)
    last_start = F.element_at(periods, -1)["quarter_start"]
    final_value = compound_deposits(periods["period_return"], deposit, deposit_first)
    return F.concat(
        F.transform(
            periods,
            lambda period: build_flow(period["quarter_start"], "deposit", -deposit),
        ),
        F.array(
            build_flow(
                quarter_end(last_start) if deposit_first else last_start,
                "redemption",
                final_value,
            )
        ),
    )


def deposit_outcomes(
    periods: DataFrame,
    by: Sequence[str],
    deposit: float = QUARTERLY_DEPOSIT,
    deposit_first: bool = False,
    grid: RateGrid = DEFAULT_GRID,
) -> DataFrame:
    """Simulate quarterly deposits and return each portfolio's `quarters`, `final_portfolio_value` and grid `xirr`."""
    flows = deposit_cash_flows("periods", F.lit(float(deposit)), deposit_first)
    return with_grid_search_xirr(
        collect_periods(periods, by).withColumn("flows", flows), grid
    ).select(
        *by,
        F.size("periods").cast("bigint").alias("quarters"),
        F.element_at("flows", -1)["amount"].alias("final_portfolio_value"),
        "xirr",
    )


def _clean_cash_flows(ledger: DataFrame) -> DataFrame:
    return ledger.filter(
        F.col("flow_date").isNotNull() & is_finite("amount")
    ).dropDuplicates(["flow_id"])


def aggregate_ledger(ledger: DataFrame) -> DataFrame:
    """Return each portfolio's `flow_count`, `net_amount` and daily `flows`, after deduplicating on `flow_id`."""
    daily_flows = (
        _clean_cash_flows(ledger)
        .groupBy("portfolio_id", "flow_date")
        .agg(F.count("*").alias("flow_count"), F.sum("amount").alias("amount"))
    )
    return (
        daily_flows.repartition(cpu_bound_partition_count(daily_flows), "portfolio_id")
        .groupBy("portfolio_id")
        .agg(
            F.sum("flow_count").alias("flow_count"),
            F.sum("amount").alias("net_amount"),
            F.sort_array(F.collect_list(F.struct("flow_date", "amount"))).alias(
                "flows"
            ),
        )
    )


def with_grid_search_xirr(
    portfolios: DataFrame, grid: RateGrid = DEFAULT_GRID
) -> DataFrame:
    """Add the `grid_index` and rate (`xirr`) at which the net present value of `flows` is closest to zero."""
    indexed = portfolios.withColumn(
        "grid_index", best_grid_index(to_timed_flows("flows"), grid)
    )
    return indexed.withColumn("xirr", grid.rate_at(F.col("grid_index")))


def with_root_finding_xirr(
    portfolios: DataFrame, grid: RateGrid = DEFAULT_GRID
) -> DataFrame:
    """Add the `xirr` of each row's `flows`, solved by bisection, and whether the grid's range `bracketed` a root."""
    with_timed_flows = with_pushdown_barrier(
        portfolios, timed_flows=to_timed_flows("flows")
    )
    solved = with_pushdown_barrier(
        with_timed_flows, xirr=solve_irr_by_bisection("timed_flows", grid)
    )
    return solved.withColumn("bracketed", F.col("xirr").isNotNull()).drop("timed_flows")


def compare_to_index(ledger: DataFrame, index_levels: DataFrame) -> DataFrame:
    """Benchmark each portfolio against the same deposits and withdrawals invested in an index.

    `index_levels` must have a `level` row for every `flow_date`. Each flow is compounded at the index return
    to the portfolio's last flow date. `wealth_ratio` is compounded proceeds divided by compounded deposits
    (Kaplan and Schoar, 2005), and `annual_excess` is the IRR of the compounded flows (Gredil, Griffiths and
    Stucke, 2014). Both are null for a portfolio with a flow that predates the index.
    """
    amount = F.col("amount")
    is_priced = F.col("unpriced_flows") == 0
    daily = (
        _clean_cash_flows(ledger)
        .groupBy("portfolio_id", "flow_date")
        .agg(
            F.count("*").alias("flow_count"),
            F.sum(amount).alias("amount"),
            F.sum(F.when(amount < 0, -amount).otherwise(0.0)).alias("deposits"),
            F.sum(F.when(amount > 0, amount).otherwise(0.0)).alias("proceeds"),
        )
    )
    sorted_days = F.sort_array(
        F.collect_list(F.struct("flow_date", "amount", "deposits", "proceeds", "level"))
    )
    priced = daily.join(index_levels, "flow_date").repartition(
        cpu_bound_partition_count(daily), "portfolio_id"
    )
    portfolios = priced.groupBy("portfolio_id").agg(
        F.sum("flow_count").alias("flow_count"),
        F.sum(F.when(F.col("level").isNull(), F.col("flow_count")).otherwise(0)).alias(
            "unpriced_flows"
        ),
        F.max("flow_date").alias("end_date"),
        F.max_by("level", "flow_date").alias("end_level"),
        sorted_days.alias("days"),
    )

    def compound(day: Column, field: str) -> Column:
        return day[field] * (F.col("end_level") / day["level"])

    def total_fv(field: str) -> Column:
        """Sum the future values of `field` at the end date, or return null if any flow is unpriced."""
        return F.when(
            is_priced,
            F.aggregate(
                "days", F.lit(0.0), lambda acc, day: acc + compound(day, field)
            ),
        )

    flows = F.transform(
        "days",
        lambda day: day.withField(
            "amount", F.coalesce(compound(day, "amount"), F.lit(0.0))
        ),
    )
    valued = portfolios.withColumns(
        {"grown_deposits": total_fv("deposits"), "grown_proceeds": total_fv("proceeds")}
    )
    ratio = F.try_divide(
        F.nullif("grown_proceeds", F.lit(0.0)), "grown_deposits"
    ).alias("wealth_ratio")
    return with_root_finding_xirr(valued.withColumn("flows", flows)).select(
        *valued.drop("end_level", "days").columns,
        ratio,
        F.when(is_priced, F.col("xirr")).alias("annual_excess"),
    )
