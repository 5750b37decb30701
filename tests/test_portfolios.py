"""Tests for deposits and rates of return against hand-calculated values."""

from __future__ import annotations

import math

import pytest

from feeworth.functions.rates import RateGrid
from feeworth.operators import portfolios
from tests.helpers import day, make_df, collect_sorted_rows

PERIODS_SCHEMA = "portfolio STRING, quarter_start DATE, period_return DOUBLE"
QUARTERS = [day("2021-01-01"), day("2021-04-01"), day("2021-07-01")]


def make_periods_df(spark, **returns):
    return make_df(
        spark,
        [
            (name, *period)
            for name, series in returns.items()
            for period in zip(QUARTERS, series)
        ],
        PERIODS_SCHEMA,
    )


def make_ledger_df(spark, *portfolio_flows):
    flows = [
        (portfolio_id, day(date), amount)
        for portfolio_id, amounts_by_date in enumerate(portfolio_flows)
        for date, amount in amounts_by_date.items()
    ]
    return portfolios.aggregate_ledger(
        make_df(
            spark,
            [(flow_id, *flow) for flow_id, flow in enumerate(flows)],
            "cash_flows",
        )
    )


def test_period_return_is_applied_before_each_deposit(spark):
    values_df = portfolios.with_portfolio_value(
        make_periods_df(spark, a=[0.5, 0.1, -0.2]), ["portfolio"]
    )
    assert collect_sorted_rows(values_df, "deposited", "portfolio_value") == [
        (15_000, 15_000),
        (30_000, 31_500),
        (45_000, 40_200),
    ]


def test_deposit_outcomes_for_partial_loss_total_loss_and_single_quarter(spark):
    periods = make_periods_df(
        spark, losing=[0.5, 0.1, -0.2], ruined=[0.0, -1.0, -3.0], single=[0.3]
    )
    partial_loss, total_loss, single_quarter = collect_sorted_rows(
        portfolios.deposit_outcomes(periods, ["portfolio"])
    )
    assert partial_loss[1:] == pytest.approx((3, 40_200, -0.3766), abs=5e-5)
    assert total_loss[1:3] == (3, -15_000)
    assert single_quarter[1:] == (1, 15_000, -0.99)


def test_deposit_first_applies_the_period_return_after_each_deposit(spark):
    outcome = portfolios.deposit_outcomes(
        make_periods_df(spark, a=[0.1, 0.1]), ["portfolio"], 100, deposit_first=True
    )
    assert outcome.first().final_portfolio_value == pytest.approx(231)


def test_period_returns_drops_quarters_with_null_or_infinite_returns(spark):
    holdings = make_periods_df(spark, a=[0.4, math.inf, None]).withColumnRenamed(
        "period_return", "earned"
    )
    assert collect_sorted_rows(
        portfolios.period_returns(holdings, ["portfolio"], "earned", 0.25)
    ) == [("a", QUARTERS[0], 1, 0.1)]


def test_grid_search_xirr_returns_the_nearest_point_even_without_a_root(spark):
    ledger = make_ledger_df(
        spark,
        {"2021-01-01": -1e3, "2022-01-01": 1.1e3},
        {"2021-01-01": -1e3, "2022-01-01": -1e3},
    )
    assert collect_sorted_rows(
        portfolios.with_grid_search_xirr(ledger), "portfolio_id", "grid_index"
    ) == [(0, 1_820), (1, 9_999)]
    assert collect_sorted_rows(
        portfolios.with_grid_search_xirr(ledger, RateGrid(0.0, 1.0, 11)), "xirr"
    ) == [(0.1,), (1.0,)]


def test_root_finding_xirr_is_precise_when_bracketed_and_null_otherwise(spark):
    ledger = make_ledger_df(
        spark,
        {"2021-01-01": -1e3, "2022-01-01": 1.1e3},
        {"2021-01-01": -1e3, "2022-01-01": -1e3},
    )
    expected = [(0, True, pytest.approx(0.1, abs=1e-12)), (1, False, None)]
    assert (
        collect_sorted_rows(
            portfolios.with_root_finding_xirr(ledger),
            "portfolio_id",
            "bracketed",
            "xirr",
        )
        == expected
    )
