"""Tests for significance, feature drift and the random portfolio baseline, checked against NumPy and brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from feeworth.operators.chance import compare_to_random_portfolios
from feeworth.operators.performance import with_q_value
from feeworth.plans.dataset import feature_drift
from feeworth.plans.portfolios import picks_vs_random_portfolios
from feeworth.plans.risk import net_alpha_significance
from feeworth.schemas import FEATURES
from tests.helpers import (
    assert_same_rows,
    day,
    make_df,
    collect_sorted_rows,
    run_reference_query,
)

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.fixture(params=["small_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_alpha_significance_matches_least_squares(spark, folder):
    expected = []
    for code, scheme_pdf in (
        run_reference_query("feed_panel", folder)
        .to_pandas()
        .dropna()
        .groupby("schemecode")
    ):
        fund = scheme_pdf.daily_return.to_numpy()
        market = scheme_pdf.benchmark_return.to_numpy()
        if (
            len(scheme_pdf) >= 252
            and np.ptp(fund)
            and np.ptp(market)
            and np.corrcoef(fund, market)[0, 1] ** 2 < 0.999999
        ):
            (beta, alpha), covariance = np.polyfit(market, fund, 1, cov=True)
            t_stat = (alpha - 0.01 / 252) / math.sqrt(covariance[1, 1])
            expected.append(
                (
                    code,
                    len(scheme_pdf),
                    beta,
                    252 * alpha - 0.01,
                    t_stat,
                    max(math.erfc(t_stat / math.sqrt(2)) / 2, 1e-9),
                )
            )
    actual = [
        row[:6] for row in collect_sorted_rows(net_alpha_significance(spark, folder))
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-12)


def test_q_values_are_monotonic_in_p_values(spark):
    p_values_df = make_df(
        spark,
        enumerate([0.001, 0.03, 0.03, 0.032, 0.9]),
        "schemecode BIGINT, p_value DOUBLE",
    )
    actual = [
        q
        for _, q in collect_sorted_rows(
            with_q_value(p_values_df), "schemecode", "q_value"
        )
    ]
    assert actual == pytest.approx([0.005, 0.04, 0.04, 0.04, 0.9])


def test_feature_drift_matches_exact_ks_statistic_and_psi(spark, folder):
    dataset = (
        run_reference_query("build_model_dataset", folder)
        .to_pandas()
        .sort_values(["nav_date", "schemecode"])
    )
    expected = []
    for (quarter, quarter_pdf), feature in itertools.product(
        dataset.groupby("quarter"), sorted(FEATURES)
    ):
        current, baseline = np.sort(quarter_pdf[feature]), np.sort(
            dataset[feature].iloc[: len(dataset) * 4 // 5]
        )
        ecdfs = [
            np.searchsorted(values, dataset[feature], "right") / len(values)
            for values in (current, baseline)
        ]
        bins = [
            np.minimum(10 * np.searchsorted(baseline, values) // len(baseline), 9)
            for values in (current, baseline)
        ]
        p, q = (
            np.maximum(np.bincount(bin_ids, minlength=10) / len(bin_ids), 0.0001)
            for bin_ids in bins
        )
        drift_metrics = (
            np.abs(ecdfs[0] - ecdfs[1]).max(),
            ((p - q) * np.log(p / q)).sum(),
        )
        expected.append(
            (quarter, feature, len(current), *map(pytest.approx, drift_metrics))
        )
    assert collect_sorted_rows(feature_drift(spark, folder)) == expected


def test_random_portfolios_match_enumerated_distribution(spark):
    returns = {
        day("2021-01-01"): [0.3, -0.2, 0.1, 0.0, 0.25, -0.1, 0.5],
        day("2021-04-01"): [0.1, 0.2, -0.3, 0.4, 0.0],
    }
    rows = [
        ("m", start, code, x, code in (0, 1, 2))
        for start, fund_returns in returns.items()
        for code, x in enumerate(fund_returns)
    ]
    schema = "model_name STRING, quarter_start DATE, schemecode BIGINT, quarter_return DOUBLE, is_pick BOOLEAN"
    actual = compare_to_random_portfolios(
        make_df(spark, rows, schema), block_schemes=2
    ).first()

    q1_growth, q2_growth = (
        [1 + np.mean(combo) for combo in itertools.combinations(fund_returns, 3)]
        for fund_returns in returns.values()
    )
    final_values = np.array(
        [(15_000 * a + 15_000) * b for a in q1_growth for b in q2_growth]
    )
    assert actual[1:4] == pytest.approx((2, final_values[0], final_values.mean()))
    assert (
        np.quantile(final_values, 0.005)
        <= actual.random_low
        <= np.quantile(final_values, 0.06)
    )
    assert (
        np.quantile(final_values, 0.94)
        <= actual.random_high
        <= np.quantile(final_values, 0.995)
    )
    assert actual.p_value == pytest.approx(
        (final_values >= final_values[0] - 0.01).mean(), abs=0.06
    )
    reordered = compare_to_random_portfolios(
        make_df(spark, rows[::-1], schema).repartition(3), block_schemes=2
    ).first()
    assert reordered[1:] == pytest.approx(actual[1:], rel=1e-12)


def test_random_portfolio_comparison_uses_forward_backtest_picks(spark, small_dir):
    columns = ["model_name", "quarters", "final_portfolio_value"]
    backtest_df = spark.createDataFrame(
        run_reference_query("forward_return_backtest", small_dir)
    )
    expected_df = backtest_df.where("strategy = 'ML Strategy'").select(columns)
    assert_same_rows(
        picks_vs_random_portfolios(spark, small_dir).select(columns), expected_df
    )
