"""Analyses of the actual cost of commissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeworth.data import FundData
from feeworth.operators import fees
from feeworth.operators.mandates import accrued_commission, commission_cost
from feeworth.operators.prices import latest_prices
from feeworth.session import materialize, materialize_as_table


def expense_gap_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive each regular plan's annual expense gap over its direct plan from fee filings, as date intervals."""
    data = FundData(spark, input_dir)
    return fees.gap_history(materialize(data.pairs()), data.read("expense_ratios"))


def net_alpha_with_actual_fees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recompute regular plans' net alpha with the filed expense gap instead of the assumed 1%, flagging label flips."""
    data = FundData(spark, input_dir)
    pairs = materialize(data.pairs())
    return fees.with_filed_gap(
        data.dataset(), pairs, fees.gap_history(pairs, data.read("expense_ratios"))
    )


def realised_commission_drag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each regular plan's annualised underperformance against its direct plan from prices."""
    return fees.commission_drag(FundData(spark, input_dir).twin_prices())


def reconcile_fee_drag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the part of each regular plan's realised commission drag that its filed fees do not explain."""
    data = FundData(spark, input_dir)
    pairs = materialize(data.pairs())
    gap_history = fees.gap_history(pairs, data.read("expense_ratios"))
    return fees.compare_drag_to_filings(
        fees.commission_drag(data.twin_prices(pairs)), gap_history
    )


def investor_commission_cost(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each investor's cost of investing in regular plans instead of the matching direct plans."""
    data = FundData(spark, input_dir)
    return commission_cost(data.read("sip_mandates"), data.twin_prices())


def accrued_commission_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the commission accrued daily on investors' units at the filed fees, per regular plan and quarter."""
    data = FundData(spark, input_dir)
    pairs = materialize(data.pairs())
    prices = latest_prices(
        data.read("nav_feed"), pairs.selectExpr("regular_code AS schemecode")
    ).filter("nav > 0")
    gap_history = fees.gap_history(pairs, data.read("expense_ratios"))
    return accrued_commission(
        data.read("sip_mandates"),
        materialize_as_table(prices.drop("record_id")),
        gap_history,
    )
