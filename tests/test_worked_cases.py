"""Tests for fees, mandates, labels, data quality and model comparisons on inputs small enough to verify by hand."""

from __future__ import annotations

import math

import pytest
from pytest import approx

from feeworth.operators import (
    balance,
    fees,
    labels,
    mandates,
    metrics,
    performance,
    quality,
)
from feeworth.operators.indexes import find_best_fit_index
from feeworth.operators.prices import with_daily_return
from feeworth.operators.selection import turnover
from feeworth.schemas import LABEL
from tests.helpers import day, make_df, utc_timestamp, collect_sorted_rows

NOW = utc_timestamp("2022-01-01")
EXPENSE_GAPS_SCHEMA = "regular_code BIGINT, valid_from DATE, valid_to DATE, direct_code BIGINT, expense_gap DOUBLE"
PAIRED_PRICES_SCHEMA = "regular_code BIGINT, direct_code BIGINT, nav_date DATE, regular_nav DOUBLE, direct_nav DOUBLE"
LABELLED_SCHEMA = f"schemecode BIGINT, quarter STRING, nav_date DATE, future_net_alpha DOUBLE, {LABEL} INT"


def date_in_2021(month_day: str):
    return day(f"2021-{month_day}")


def make_prices_df(spark, *histories: dict[str, float]):
    rows = [
        (code, date_in_2021(date), float(nav))
        for code, navs in enumerate(histories, 1)
        for date, nav in navs.items()
    ]
    return make_df(spark, rows, "schemecode BIGINT, nav_date DATE, nav DOUBLE")


def make_labelled_df(spark, *histories: dict[int, int | None]):
    """Build a DataFrame of labels per scheme and 2021 quarter. None gives a null future_net_alpha and label 0."""
    rows = [
        (
            code,
            f"2021Q{quarter}",
            date_in_2021(f"{3 * quarter:02}-28"),
            None if label is None else label - 0.5,
            label or 0,
        )
        for code, history in enumerate(histories, 1)
        for quarter, label in history.items()
    ]
    return make_df(spark, rows, LABELLED_SCHEMA)


@pytest.fixture
def pair(spark):
    return make_df(spark, [(1, 2)], "regular_code BIGINT, direct_code BIGINT")


def test_gap_history_starts_once_both_fees_are_known_and_merges_unchanged_gaps(
    spark, pair
):
    ratios = [
        (1, "01-01", 2),
        (2, "02-01", 1),
        (1, "03-01", 2.5),
        (2, "03-01", 1.5),
        (1, "04-01", 9),
        (1, "04-01", 1),
    ]
    filings = [
        (seq, code, date_in_2021(date), float(fee), NOW)
        for seq, (code, date, fee) in enumerate(ratios)
    ]
    history_df = fees.gap_history(pair, make_df(spark, filings, "expense_ratios"))
    assert collect_sorted_rows(history_df) == [
        (1, date_in_2021("02-01"), date_in_2021("04-01"), 2, 0.01),
        (1, date_in_2021("04-01"), None, 2, -0.005),
    ]


def test_filed_gap_includes_valid_from_and_excludes_valid_to(spark, pair):
    history_df = make_df(
        spark,
        [
            (1, date_in_2021("06-30"), date_in_2021("09-30"), 2, 0.0504),
            (1, date_in_2021("09-30"), None, 2, 0.0),
        ],
        EXPENSE_GAPS_SCHEMA,
    )
    rows = [
        (1, date, date_in_2021(date), 0.0001, 0.01, 0.00006)
        for date in ("06-29", "06-30", "09-30")
    ]
    schema = "schemecode BIGINT, quarter STRING, nav_date DATE, alpha DOUBLE, expense_gap DOUBLE, net_alpha DOUBLE"
    actual = collect_sorted_rows(
        fees.with_filed_gap(make_df(spark, rows, schema), pair, history_df)
    )
    assert [row[2:] for row in actual] == [
        (0.01, True, approx(0.0001 - 0.01 / 252), True, False),
        (0.0504, False, approx(-0.0001), False, True),
        (0.0, False, 0.0001, True, False),
    ]


def test_drag_is_annualised_and_filed_gaps_are_day_weighted(spark):
    prices_df = make_df(
        spark,
        [
            (1, 2, date_in_2021("01-01"), 10.0, 20.0),
            (1, 2, day("2023-01-01"), 20.0, 48.4),
        ],
        PAIRED_PRICES_SCHEMA,
    )
    history_df = make_df(
        spark,
        [
            (1, day("2019-01-01"), date_in_2021("03-15"), 2, 0.2),
            (1, date_in_2021("03-15"), None, 2, 0.0),
        ],
        EXPENSE_GAPS_SCHEMA,
    )
    comparison_df = fees.compare_drag_to_filings(
        fees.commission_drag(prices_df), history_df
    )
    assert collect_sorted_rows(comparison_df) == [
        (1, 2, 730, 730, approx(0.02), approx(0.1), approx(0.08))
    ]


def test_month_end_instalments_buy_at_next_available_price_regardless_of_delay(spark):
    prices_df = make_prices_df(
        spark,
        {"02-01": 10, "02-27": 99, "02-28": 20, "03-30": 99, "06-15": 50, "06-29": 40},
    )
    mandate_rows = [
        (1, 1, 1, date_in_2021("01-31"), None, 100.0),
        (2, 1, 1, date_in_2021("01-31"), date_in_2021("02-28"), 100.0),
        (3, 1, 1, date_in_2021("01-31"), date_in_2021("01-30"), 100.0),
        (4, 1, 9, date_in_2021("01-31"), None, 100.0),
        (5, 1, 1, date_in_2021("01-31"), None, 0.0),
    ]
    # Mandate 1's five instalments buy 10, 5, 2, 2 and 2 units; the sixth is due one day after the last price.
    expected = [
        (1, 5, 500, 21, 840),
        (2, 2, 200, 15, 600),
        (3, 0, 0, 0, 0),
        (4, 0, 0, 0, 0),
    ]
    assert (
        collect_sorted_rows(
            mandates.holdings_value(
                make_df(spark, mandate_rows, "sip_mandates"), prices_df
            )
        )
        == expected
    )


def test_commission_cost_is_direct_value_minus_regular_value(spark):
    prices_df = make_df(
        spark,
        [
            (1, 2, date_in_2021("01-04"), 10.0, 10.0),
            (1, 2, date_in_2021("02-04"), 20.0, 25.0),
        ],
        PAIRED_PRICES_SCHEMA,
    )
    mandates_df = make_df(
        spark,
        [
            (1, 7, 1, date_in_2021("01-04"), None, 100.0),
            (2, 7, 1, date_in_2021("02-04"), None, 50.0),
        ],
        "sip_mandates",
    )
    assert collect_sorted_rows(mandates.commission_cost(mandates_df, prices_df)) == [
        (7, 2, 250, 350, 400, 50)
    ]


def test_commission_accrues_on_all_units_from_purchase_date(spark):
    prices_df = make_prices_df(
        spark, {"03-01": 5, "03-30": 10, "03-31": 20, "04-01": 20}
    )
    mandate_rows = [
        (1, 7, 1, date_in_2021("03-02"), date_in_2021("03-02"), 252.0),
        (2, 8, 1, date_in_2021("04-01"), None, 504.0),
    ]
    history_df = make_df(
        spark, [(1, date_in_2021("03-31"), None, 2, 0.02)], EXPENSE_GAPS_SCHEMA
    )
    accrued_df = mandates.accrued_commission(
        make_df(spark, mandate_rows, "sip_mandates"), prices_df, history_df
    )
    assert collect_sorted_rows(accrued_df) == [
        (1, "2021Q1", 2, 1, 1, 504, approx(0.05)),
        (1, "2021Q2", 1, 0, 2, 1008, approx(0.08)),
    ]


def test_returns_use_overlapping_quarters_and_cash_flows_require_active_mandate_at_quarter_start(
    spark,
):
    quarters = [
        (1, date_in_2021("01-01"), 0.5),
        (1, date_in_2021("04-01"), 0.1),
        (1, date_in_2021("07-01"), 0.2),
        (2, date_in_2021("04-01"), -0.3),
    ]
    quarter_returns_df = make_df(
        spark, quarters, "schemecode BIGINT, quarter_start DATE, quarter_return DOUBLE"
    )
    mandate_rows = [
        (1, 7, 1, date_in_2021("03-31"), date_in_2021("07-01"), 10.0),
        (2, 7, 2, date_in_2021("05-01"), None, 1.0),
    ]
    mandates_df = make_df(spark, mandate_rows, "sip_mandates")
    returns = collect_sorted_rows(
        mandates.investor_returns(mandates_df, quarter_returns_df),
        "quarter_start",
        "schemes",
        "mean_return",
    )
    assert returns == [
        (date_in_2021("01-01"), 1, 0.5),
        (date_in_2021("04-01"), 2, approx(-0.1)),
        (date_in_2021("07-01"), 1, 0.2),
    ]
    flows = collect_sorted_rows(
        mandates.mandate_cash_flows(mandates_df, quarter_returns_df),
        "flow_date",
        "amount",
    )
    assert flows == [
        (date_in_2021("04-01"), -30),
        (date_in_2021("07-01"), -30),
        (date_in_2021("07-01"), 66),
    ]


def test_label_shares_and_transitions(spark):
    labelled_df = make_labelled_df(spark, {1: 1, 2: 1, 4: 0}, {1: 1, 2: 0, 3: None})
    assert collect_sorted_rows(labels.label_shares(labelled_df))[-2:] == [
        ("ALL", 0, 3, 0.5, 1),
        ("ALL", 1, 3, 0.5, 0),
    ]
    expected = [(1, 1, 0, 1, 0.5), (1, 1, 1, 1, 0.5), (2, 1, 0, 1, 1), (3, 1, 0, 1, 1)]
    assert collect_sorted_rows(labels.label_transitions(labelled_df)) == expected


def test_fund_houses_with_equal_label_share_have_equal_rank(spark):
    labelled_df = make_labelled_df(
        spark, {1: 1, 2: 0}, {1: 1}, {1: 0}, {1: 1}, {1: 0, 2: None}
    )
    names_df = make_df(
        spark,
        enumerate(["Ash", "Elm 1", "Elm 2", "Oak", "Yew"], 1),
        "schemecode BIGINT, schemename STRING",
    )
    scorecard_df = labels.fund_house_scorecard(labelled_df, names_df).filter(
        "period = 'ALL'"
    )
    assert collect_sorted_rows(scorecard_df, "fund_house", "house_rank") == [
        ("Ash", 2),
        ("Elm", 2),
        ("Oak", 1),
        ("Yew", 4),
    ]


def test_quarter_labels_gap_sensitivity_and_agreement_with_daily_labels(spark):
    prices_df = make_prices_df(
        spark, {"03-31": 100, "06-29": 110, "06-30": 999, "09-30": 110.22}
    )
    closes = [
        (date_in_2021("03-31"), 100.0),
        (date_in_2021("06-29"), 105.0),
        (date_in_2021("09-30"), 105.0),
    ]
    quarter_labels_df = labels.quarter_labels(
        prices_df, make_df(spark, closes, "trade_date DATE, close_value DOUBLE")
    )
    expected = [
        ("2021Q1", None, 1),
        ("2021Q2", approx(0.0475), 0),
        ("2021Q3", approx(-0.0005), None),
    ]
    assert (
        collect_sorted_rows(
            quarter_labels_df, "quarter", "quarter_net_alpha", "next_quarter_justified"
        )
        == expected
    )
    assert collect_sorted_rows(
        labels.gap_sensitivity(quarter_labels_df, [0.005, 0.01])
    ) == [(2021, 0.005, 2, 1), (2021, 0.01, 2, 0.5)]
    agreement_df = labels.compare_daily_and_quarter_labels(
        make_labelled_df(spark, {1: 1, 2: 1, 3: 0}), quarter_labels_df
    )
    assert collect_sorted_rows(agreement_df) == [
        ("2021Q1", 1, 1, 0, 0, 1),
        ("2021Q2", 1, 0, 1, 0, 0),
    ]


def test_equal_values_share_a_decile_and_correlations_skip_nulls(spark):
    rows = [(1.0, 0, 1.0), (1.0, 0, 3.0), (1.0, 1, None), (4.0, 1, 5.0)]
    df = make_df(spark, rows, f"x DOUBLE, {LABEL} INT, y DOUBLE")
    assert collect_sorted_rows(
        labels.decile_lift(df, ["x"]), "decile", "row_count", "lift"
    ) == [(1, 3, 2 / 3), (8, 1, 2)]
    assert collect_sorted_rows(labels.column_correlations(df, ["y", "x"])) == [
        ("x", "y", 3, approx(math.sqrt(3) / 2))
    ]


def test_price_gaps_span_holidays_and_ignore_holiday_prices(spark):
    calendar_df = make_df(
        spark,
        [(date_in_2021(f"01-{day_no:02}"),) for day_no in (4, 5, 7, 8, 11, 12, 13)],
        "trade_date DATE",
    )
    prices_df = make_prices_df(
        spark, {"01-04": 1, "01-06": 1, "01-08": 1, "01-11": 1, "01-13": 1}
    )
    expected_gaps = [
        (1, date_in_2021("01-05"), date_in_2021("01-07"), 2),
        (1, date_in_2021("01-12"), date_in_2021("01-12"), 1),
    ]
    assert (
        collect_sorted_rows(quality.find_price_gaps(prices_df, calendar_df))
        == expected_gaps
    )
    assert collect_sorted_rows(quality.calendar_coverage(prices_df, calendar_df)) == [
        (1, 5, 4, 1, 2, 0.8)
    ]


def test_suspect_prices_at_threshold_boundaries(spark):
    navs = [100, 120, 120, 120, 120, 120, 145, 0, 9]
    returns_df = with_daily_return(
        make_prices_df(
            spark, {f"01-{day_no:02}": nav for day_no, nav in enumerate(navs, 1)}
        )
    )
    expected = [
        (date_in_2021("01-06"), "frozen"),
        (date_in_2021("01-07"), "jump"),
        (date_in_2021("01-08"), "not_positive"),
    ]
    assert (
        collect_sorted_rows(
            quality.find_suspect_prices(returns_df), "nav_date", "reason"
        )
        == expected
    )


def test_feed_quality_counts_late_records_and_source_reconciliation(spark):
    records = [
        (1, "01-04", 1.0),
        (1, "01-04", 1.0),
        (2, "01-04", 2.0),
        (3, "01-05", 3.0),
        (4, "01-05", math.nan),
    ]
    feed_df = make_df(
        spark,
        [
            (seq, 1, date_in_2021(date), nav, utc_timestamp("2021-01-06 23:59"))
            for seq, date, nav in records
        ],
        "nav_feed",
    )
    assert collect_sorted_rows(quality.feed_quality_counts(feed_df)) == [
        (1, 5, 4, 1, 1, 2, 1, date_in_2021("01-04"), date_in_2021("01-05"))
    ]
    assert collect_sorted_rows(
        quality.daily_late_record_counts(quality.delivery_delays(feed_df))
    ) == [(date_in_2021("01-06"), 4, 1, 2, 2)]
    entries = [
        (1, 0, date_in_2021("01-12"), 1.0),
        (1, 1, date_in_2021("01-04"), 2.5),
        (1, 2, date_in_2021("01-04"), 2.0),
    ]
    fetched_df = make_df(
        spark, entries, "schemecode BIGINT, entry_no INT, nav_date DATE, nav DOUBLE"
    )
    assert collect_sorted_rows(quality.reconcile_sources(feed_df, fetched_df)) == [
        (1, 1, 1, 1, 1, 0.5)
    ]


def test_class_report_and_pairwise_model_comparison(spark):
    outcomes = [1, 1, 1, 0]
    scores_by_model = {"a": [0.9, 0.6, 0.5, 0.1], "b": [0.1, 0.9, 0.9]}
    rows = [
        (name, "Q", code, score, outcomes[code])
        for name, scores in scores_by_model.items()
        for code, score in enumerate(scores)
    ]
    schema = "model_name STRING, quarter STRING, schemecode INT, prediction_prob DOUBLE, outcome INT"
    predictions_df = make_df(spark, rows, schema)
    assert [
        row[1:] for row in collect_sorted_rows(metrics.class_report(predictions_df))[:5]
    ] == [
        ("0", 0.5, 1, approx(2 / 3), 1),
        ("1", 1, approx(2 / 3), 0.8, 3),
        ("accuracy", None, None, 0.75, 4),
        ("macro avg", 0.75, approx(5 / 6), approx(11 / 15), 4),
        ("weighted avg", 0.875, 0.75, approx(23 / 30), 4),
    ]
    assert collect_sorted_rows(metrics.compare_models_pairwise(predictions_df)) == [
        ("a", "b", "Q", 3, 1, 1, 1, 0, 2 / 3, 2 / 3)
    ]


def test_turnover_compares_only_consecutive_quarters(spark):
    holdings = {"2021Q4": [1, 2, 3], "2022Q1": [3, 4], "2022Q3": [3]}
    rows = [
        ("m", quarter, code) for quarter, codes in holdings.items() for code in codes
    ]
    actual = collect_sorted_rows(
        turnover(
            make_df(spark, rows, "model_name STRING, quarter STRING, schemecode BIGINT")
        )
    )
    assert [row[2:] for row in actual] == [
        (3, 0, 3, 0, None),
        (2, 1, 1, 2, 0.5),
        (1, 0, 1, 0, None),
    ]


@pytest.mark.parametrize("max_broadcast_rows", [balance.MAX_BROADCAST_ROWS, 0])
def test_best_fit_index_has_highest_correlation_with_ties_broken_by_name(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(balance, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    monkeypatch.setattr(balance, "ROWS_PER_SALT", 2)
    dates = [date_in_2021("01-04"), date_in_2021("01-05"), date_in_2021("01-06")]
    base_returns = [0.25, -0.25, 0.5]
    returns_by_index = {
        "flat": [0.5] * 3,
        "inverse": [-x for x in base_returns],
        "twin a": base_returns,
        "twin b": base_returns,
    }
    quotes = [
        (name, *quote)
        for name, returns in returns_by_index.items()
        for quote in zip(dates, returns)
    ]
    indexes_df = make_df(
        spark, quotes, "index_name STRING, trade_date DATE, index_return DOUBLE"
    )
    fund_rows = [
        (code, date, 2 * base_return + 0.125)
        for code in range(9)
        for date, base_return in zip(dates, base_returns)
    ]
    returns_df = make_df(
        spark, fund_rows, "schemecode BIGINT, nav_date DATE, daily_return DOUBLE"
    )
    best_fits = collect_sorted_rows(
        find_best_fit_index(returns_df, indexes_df, min_days=3)
    )
    assert best_fits == [
        (code, "twin a", 3, approx(1), approx(2), approx(0.125)) for code in range(9)
    ]


def test_drawdown_spans_latest_peak_to_first_recovery(spark):
    navs = [10, 10, 8, 0, 8, 9, 10, 5]
    drawdowns_df = performance.drawdowns(
        make_prices_df(
            spark,
            {f"01-{day_no:02}": nav for day_no, nav in enumerate(navs, 1)},
            {"01-01": 1},
        )
    )
    assert [row[1:] for row in collect_sorted_rows(drawdowns_df)] == [
        (
            date_in_2021("01-02"),
            10,
            3,
            date_in_2021("01-03"),
            8,
            approx(0.2),
            date_in_2021("01-07"),
            5,
        ),
        (date_in_2021("01-07"), 10, 1, date_in_2021("01-08"), 5, 0.5, None, 1),
    ]
