"""Valuation of monthly investment mandates against historical prices.

Each scheme's history is collected into one row, whose size is bounded by the number of calendar days. It is
joined to the mandates with salting, since popular schemes skew the join key. Instalments are then computed
with array functions within each mandate's row and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeworth.functions.numeric import is_finite
from feeworth.functions.periods import quarter_label, quarter_start
from feeworth.functions.risk import DEFAULT_RISK, RiskSettings
from feeworth.operators.backtests import MONEY_DECIMALS
from feeworth.operators.balance import with_pushdown_barrier, salted_join
from feeworth.operators.portfolios import (
    MONTHS_PER_QUARTER,
    deposit_cash_flows,
    collect_periods,
)
from feeworth.operators.prices import scheme_window
from feeworth.session import materialize

# Longer intervals between prices are recorded as gaps instead of being backfilled day by day.
MAX_FILL_DAYS = 31


def filter_funded_mandates(mandates: DataFrame) -> DataFrame:
    """Return the mandates with a finite, positive monthly amount."""
    return mandates.filter(is_finite("monthly_amount") & (F.col("monthly_amount") > 0))


def investor_returns(mandates: DataFrame, quarter_ends: DataFrame) -> DataFrame:
    """Summarise returns per investor and quarter, over the distinct schemes with a mandate active on any day of it."""
    ever_active = mandates.filter(_has_not_ended(F.col("start_date")))
    holdings = (
        _with_active_quarters(quarter_start("start_date"), ever_active, quarter_ends)
        .select("investor_id", "schemecode", F.inline("periods"))
        .distinct()
    )
    return holdings.groupBy("investor_id", "quarter_start").agg(
        F.count("*").alias("schemes"),
        F.avg("period_return").alias("mean_return"),
        F.min("period_return").alias("worst_return"),
        F.max("period_return").alias("best_return"),
    )


def mandate_cash_flows(mandates: DataFrame, quarter_ends: DataFrame) -> DataFrame:
    """Build each mandate's cash flows: three instalments per quarter that starts during its term, and a redemption."""
    cash_flows = deposit_cash_flows(
        "periods", MONTHS_PER_QUARTER * F.col("monthly_amount")
    )
    scheduled = _with_active_quarters(
        F.col("start_date"), filter_funded_mandates(mandates), quarter_ends
    )
    return scheduled.filter(F.size("periods") > 0).select(
        "mandate_id", F.inline(cash_flows)
    )


def holdings_value(mandates: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each funded mandate's instalment count, units purchased and market value at the latest price."""
    holdings = _with_purchased_units(
        filter_funded_mandates(mandates),
        prices.filter(F.col("nav") > 0),
        ["nav"],
        how="left",
    )
    return holdings.select(
        "mandate_id",
        F.col("instalments").cast("bigint"),
        "invested",
        F.col("nav_units").alias("units"),
        F.col("nav_value").alias("market_value"),
    )


def commission_cost(mandates: DataFrame, paired_prices: DataFrame) -> DataFrame:
    """Compare the value of each investor's regular-plan instalments with their value in the paired direct plans."""
    prices = paired_prices.withColumnRenamed("regular_code", "schemecode")
    holdings = _with_purchased_units(
        filter_funded_mandates(mandates),
        prices,
        ["regular_nav", "direct_nav"],
        how="inner",
    )
    regular_value = F.sum("regular_nav_value")
    direct_value = F.sum("direct_nav_value")
    return (
        holdings.filter(F.col("instalments") > 0)
        .groupBy("investor_id")
        .agg(
            F.count("*").alias("mandates"),
            F.sum("invested").alias("invested"),
            regular_value.alias("regular_value"),
            direct_value.alias("direct_value"),
            F.bround(direct_value - regular_value, MONEY_DECIMALS).alias(
                "commission_cost"
            ),
        )
    )


def accrued_commission(
    mandates: DataFrame,
    prices: DataFrame,
    history: DataFrame,
    risk: RiskSettings = DEFAULT_RISK,
) -> DataFrame:
    """Compute the commission accrued on cumulative units per regular plan and quarter. `prices` must be positive.

    `history` holds the filed gaps from `fees.gap_history`; the assumed gap applies before the first filing.
    Instalments and new investors are aggregated per scheme and day, then unioned with prices and fee changes
    into one timeline per scheme. Its size is bounded by the number of calendar days, and individual holdings
    are never expanded to daily rows.
    """
    last_dates = prices.groupBy("schemecode").agg(F.max("nav_date").alias("last_date"))
    priced_mandates = salted_join(
        filter_funded_mandates(mandates),
        last_dates,
        "schemecode",
        spread_by="mandate_id",
    )
    started_mandates = materialize(
        priced_mandates.filter(F.col("start_date") <= F.least("last_date", "end_date"))
    )
    instalments = started_mandates.withColumn("day", F.explode(_due_dates()))
    first_investments = started_mandates.groupBy("schemecode", "investor_id").agg(
        F.min("start_date").alias("day")
    )
    events = [
        instalments.groupBy("schemecode", "day").agg(
            F.sum("monthly_amount").alias("paid")
        ),
        first_investments.groupBy("schemecode", "day").agg(
            F.count("*").alias("newcomers")
        ),
        history.selectExpr(
            "regular_code AS schemecode", "valid_from AS day", "expense_gap"
        ),
        prices.selectExpr("schemecode", "nav_date AS day", "nav"),
    ]
    # The default RANGE frame includes all rows with the same date, so a price row picks up same-day instalments and fees.
    asc_window, desc_window = (
        Window.partitionBy("schemecode").orderBy(order("day"))
        for order in (F.asc, F.desc)
    )
    running_columns = {
        "units": F.sum(
            F.col("paid") / F.last("nav", ignorenulls=True).over(desc_window)
        ).over(asc_window),
        "investors": F.sum("newcomers").over(asc_window),
        "filed_gap": F.last("expense_gap", ignorenulls=True).over(asc_window),
    }
    timeline = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), events
    ).withColumns(running_columns)
    assets = F.col("units") * F.col("nav")
    return (
        timeline.dropna(subset=["nav", "units"])
        .groupBy(
            F.col("schemecode").alias("regular_code"),
            quarter_label("day").alias("quarter"),
        )
        .agg(
            F.count("*").alias("accrual_days"),
            F.count_if(F.col("filed_gap").isNull()).alias("estimated_days"),
            F.max("investors").alias("investors"),
            F.max_by(assets, "day").alias("closing_assets"),
            F.sum(
                assets
                * F.coalesce("filed_gap", risk.expense_gap_column)
                / risk.trading_days
            ).alias("commission"),
        )
    )


def _has_not_ended(day: Column) -> Column:
    return F.col("end_date").isNull() | (day <= F.col("end_date"))


def _with_active_quarters(
    first_day: Column, mandates: DataFrame, quarter_ends: DataFrame
) -> DataFrame:
    """Add `periods`: the scheme's quarters that have a return and start between `first_day` and `end_date` inclusive."""
    returns = quarter_ends.select(
        "schemecode", "quarter_start", F.col("quarter_return").alias("period_return")
    )
    histories = collect_periods(returns.dropna(), ["schemecode"]).withColumnRenamed(
        "periods", "history"
    )
    joined = salted_join(
        mandates.withColumn("first_day", first_day),
        histories,
        "schemecode",
        spread_by="mandate_id",
    )
    active_periods = F.filter(
        "history",
        lambda period: (period["quarter_start"] >= F.col("first_day"))
        & _has_not_ended(period["quarter_start"]),
    )
    return with_pushdown_barrier(joined, periods=active_periods).drop(
        "history", "first_day"
    )


def _build_price_calendars(prices: DataFrame, nav_columns: Sequence[str]) -> DataFrame:
    """Build one row per scheme, turning each of `nav_columns` into an array of daily execution prices.

    The arrays run from `first_date` through `last_date`; days without a price are backfilled from the next one.
    Each entry in `gaps` omits `skipped` days from its `start`, so an outlier date adds only one element.
    """
    days_since_previous = F.coalesce(
        F.datediff("nav_date", F.lag("nav_date").over(scheme_window())), F.lit(1)
    )
    skipped_days = F.col("days") - 1
    follows_gap = F.col("days") > MAX_FILL_DAYS
    gap = F.struct(
        F.date_sub("nav_date", skipped_days).alias("start"),
        skipped_days.alias("skipped"),
    )
    histories = (
        prices.withColumn("days", days_since_previous)
        .withColumns(
            {
                "gap": F.when(follows_gap, gap),
                "days": F.when(follows_gap, 1).otherwise(F.col("days")),
            }
        )
        .groupBy("schemecode")
        .agg(
            F.min("nav_date").alias("first_date"),
            F.max("nav_date").alias("last_date"),
            F.collect_list("gap").alias("gaps"),
            F.sort_array(
                F.collect_list(F.struct("nav_date", "days", *nav_columns))
            ).alias("history"),
        )
    )

    def backfill_daily(nav_column: str) -> Column:
        return F.flatten(
            F.transform(
                "history",
                lambda price: F.array_repeat(price[nav_column], price["days"]),
            )
        )

    return histories.withColumns(
        {nav_column: backfill_daily(nav_column) for nav_column in nav_columns}
    ).drop("history")


def _due_dates() -> Column:
    """Return a mandate's due dates up to its scheme's `last_date`, after which no price is available."""
    start = F.col("start_date")
    cutoff_date = F.when(
        F.col("last_date").isNotNull(), F.least("last_date", "end_date")
    )
    months = (
        (F.year(cutoff_date) - F.year(start)) * 12
        + F.month(cutoff_date)
        - F.month(start)
    )
    instalment_count = F.greatest(
        months + (F.add_months(start, months) <= cutoff_date).cast("int"), F.lit(0)
    )
    return F.transform(
        F.array_repeat(start, instalment_count),
        lambda first_due, month: F.add_months(first_due, month),
    )


def _with_purchased_units(
    mandates: DataFrame, prices: DataFrame, nav_columns: Sequence[str], how: str
) -> DataFrame:
    """Add `instalments` and `invested`, plus the purchased `<nav>_units` and `<nav>_value` for each NAV column."""

    def get_price_index(due_date: Column) -> Column:
        """Return a due date's price array index. Dates before the first price or in a gap map to the next price."""

        def subtract_gap(offset: Column, gap: Column) -> Column:
            return offset - F.least(
                F.greatest(F.datediff(due_date, gap["start"]), F.lit(0)), gap["skipped"]
            )

        return F.aggregate(
            "gaps",
            F.greatest(F.datediff(due_date, "first_date"), F.lit(0)),
            subtract_gap,
        )

    def sum_units(nav_column: str) -> Column:
        return F.aggregate(
            _due_dates(),
            F.lit(0.0),
            lambda acc, due: acc + amount / F.get(nav_column, get_price_index(due)),
        )

    amount = F.col("monthly_amount")
    joined = salted_join(
        mandates,
        _build_price_calendars(prices, nav_columns),
        "schemecode",
        spread_by="mandate_id",
        how=how,
    )
    counted = joined.withColumn("instalments", F.size(_due_dates()))
    holdings = counted.withColumns(
        {"invested": F.col("instalments") * amount}
        | {f"{n}_units": sum_units(n) for n in nav_columns}
    )
    market_values = {
        f"{n}_value": F.col(f"{n}_units") * F.coalesce(F.element_at(n, -1), F.lit(0.0))
        for n in nav_columns
    }
    return holdings.withColumns(market_values).drop(*nav_columns)
