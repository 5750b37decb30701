"""Tests for rolling statistics and the quarterly dataset, checked against direct computation and known values."""

from __future__ import annotations

import datetime
import random
import statistics

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feeworth.functions.risk import RiskSettings
from feeworth.operators import features
from feeworth.operators.indexes import benchmark_series
from feeworth.operators.prices import latest_prices, with_daily_return
from feeworth.operators.rolling import with_rolling_moments
from feeworth.operators.snapshots import model_dataset, quarterly_snapshots
from tests.awkward_tables import random_walk
from tests.helpers import (
    assert_same_rows,
    day,
    make_df,
    utc_timestamp,
    collect_sorted_rows,
)

SHORT_WINDOW_SETTINGS = RiskSettings(window=5, momentum_window=2)
DAYS = [day("2020-01-01") + datetime.timedelta(23 * step) for step in range(60)]


def make_panel_df(spark, histories, closes=None):
    price_rows = [
        (code, date, nav)
        for code, history in histories.items()
        for date, nav in history.items()
    ]
    quote_rows = [
        (i, date, str(close))
        for i, (date, close) in enumerate((closes or random_walk(0, DAYS)).items())
    ]
    returns_df = with_daily_return(
        make_df(spark, price_rows, "schemecode BIGINT, nav_date DATE, nav DOUBLE")
    )
    return features.build_panel(
        returns_df, benchmark_series(make_df(spark, quote_rows, "index_quotes"))
    )


@pytest.mark.parametrize(("width", "lag"), [(2, 0), (5, 0), (5, 1), (7, 9)])
def test_rolling_moments_match_direct_computation(spark, width, lag):
    rng = random.Random(width)
    xs = (
        [rng.gauss(1_000, 1) for _ in range(20)]
        + [1e15, None]
        + [0.1] * 12
        + [rng.random() for _ in range(30)]
    )
    ys = [None if i == 50 else rng.random() for i in range(len(xs))]
    rows = [
        (key, i, xs[i], ys[i])
        for key, length in enumerate((len(xs), 23, 1))
        for i in range(length)
    ]
    series_df = make_df(spark, rows, "series INT, step INT, x DOUBLE, y DOUBLE")

    for row in with_rolling_moments(
        series_df, "series", ["step"], width, "x", "y", lag
    ).collect():
        end = row.step - lag + 1
        x = xs[end - width : end]
        y = ys[end - width : end]
        if end < width or None in x + y:
            assert (row["mean"], row.variance, row.covariance) == (None, None, None)
        else:
            assert row["mean"] == pytest.approx(statistics.mean(x))
            assert row.variance == pytest.approx(
                statistics.variance(x), rel=1e-9, abs=0
            )
            assert row.covariance == pytest.approx(
                statistics.covariance(x, y), rel=1e-9
            )


@pytest.mark.parametrize(
    "risk",
    [
        SHORT_WINDOW_SETTINGS,
        RiskSettings(window=2, momentum_window=1),
        RiskSettings(window=17),
    ],
)
def test_snapshots_match_daily_features_on_same_date(spark, risk):
    histories = {
        1: random_walk(1, DAYS),
        2: random_walk(2, DAYS[::4]),
        3: random_walk(3, DAYS[:20] + DAYS[35:]) | {DAYS[8]: 0.0, DAYS[40]: 1e-9},
        4: random_walk(4, DAYS) | dict.fromkeys(DAYS[10:40], 3.0),
    }
    panel_df = make_panel_df(spark, histories)
    join_keys = ["schemecode", "nav_date"]
    daily_df = features.daily_sharpe(panel_df, risk)
    for feature_fn in (
        features.daily_alpha,
        features.daily_information_ratio,
        features.daily_momentum,
    ):
        daily_df = daily_df.join(feature_fn(panel_df, risk), join_keys)
    snapshots_df = quarterly_snapshots(panel_df, risk=risk)
    common_cols = [name for name in snapshots_df.columns if name in daily_df.columns]
    assert_same_rows(
        snapshots_df.select(common_cols),
        daily_df.join(snapshots_df, join_keys, "left_semi").select(common_cols),
    )


def test_fund_with_twice_market_return_has_beta_two_and_zero_alpha(spark):
    closes = random_walk(0, DAYS)
    navs = {DAYS[0]: 10.0}
    for prev_date, date in zip(DAYS, DAYS[1:]):
        navs[date] = navs[prev_date] * (1 + 2 * (closes[date] / closes[prev_date] - 1))
    rows = model_dataset(
        make_panel_df(spark, {1: navs}, closes), risk=SHORT_WINDOW_SETTINGS
    ).collect()
    assert len(rows) == 14
    for row in rows:
        assert (row.beta, row.alpha, row.net_alpha) == pytest.approx(
            (2, 0, -0.01 / 252)
        )
        assert row.commission_justified == 0


def test_require_future_drops_rows_with_null_future_net_alpha(spark):
    panel_df = make_panel_df(spark, {1: random_walk(1, DAYS)})
    full_df, filtered_df = (
        model_dataset(panel_df, risk=SHORT_WINDOW_SETTINGS, require_future=required)
        for required in (False, True)
    )
    dropped_df = full_df.exceptAll(filtered_df)
    assert collect_sorted_rows(
        dropped_df, "nav_date", "future_net_alpha", "commission_justified"
    ) == [(DAYS[-1], None, 0)]


def test_expense_gap_accepts_column_name(spark):
    panel_df = make_panel_df(
        spark, {1: random_walk(1, DAYS), 2: random_walk(1, DAYS)}
    ).withColumn("fee", F.col("schemecode") * 0.252)
    dataset_df = model_dataset(
        panel_df, risk=RiskSettings(window=5, momentum_window=2, expense_gap="fee")
    )
    costs_df = dataset_df.select(
        "schemecode", F.round(F.col("alpha") - F.col("net_alpha"), 9).alias("cost")
    ).distinct()
    assert collect_sorted_rows(costs_df) == [(1, 0.001), (2, 0.002)]


def test_keeps_latest_valid_record_for_each_day_of_week_before_and_after_epoch(spark):
    dates = [day("1969-12-24") + datetime.timedelta(step) for step in range(16)]
    records = [(date, nav) for nav in (1.0, 2.0, None) for date in dates]
    feed_df = make_df(
        spark,
        [
            (i, 1, *record, utc_timestamp("2020-01-01"))
            for i, record in enumerate(records)
        ],
        "nav_feed",
    )
    expected = [(date, 16 + i, 2.0) for i, date in enumerate(dates)]
    assert (
        collect_sorted_rows(latest_prices(feed_df), "nav_date", "record_id", "nav")
        == expected
    )


def test_return_after_zero_price_is_null(spark):
    prices_df = make_df(
        spark,
        zip([1] * 3, DAYS, [10.0, 0.0, 5.0]),
        "schemecode BIGINT, nav_date DATE, nav DOUBLE",
    )
    assert collect_sorted_rows(
        with_daily_return(prices_df), "nav_date", "daily_return"
    ) == list(zip(DAYS, [None, -1.0, None]))


@pytest.mark.parametrize("close", ["holiday", "NaN", "12d"])
def test_non_numeric_benchmark_close_raises(spark, close):
    quotes_df = make_df(
        spark, [(1, DAYS[0], "1,000"), (2, DAYS[1], close)], "index_quotes"
    )
    with pytest.raises(
        PySparkException, match=f"close '{close}' on 2020-01-24 is not a number"
    ):
        benchmark_series(quotes_df).collect()
