"""End-to-end analysis tests on inputs small enough to verify by hand. All names and prices are synthetic."""

from __future__ import annotations

import pytest
from pytest import approx

from feeworth.jobs.price_imports import consolidate_price_sources
from feeworth.plans import catalog, dataset, portfolios, quality, risk
from tests.awkward_tables import (
    WEEKDAYS,
    publish_timestamp,
    build_history_payload,
    with_row_numbers,
    random_walk,
)
from tests.helpers import day, utc_timestamp, collect_sorted_rows, write_input

LISTINGS = [
    (1, "Oak Value Fund - Growth", "A"),
    (3, "Oak Value Fund Direct Growth", None),
    (2, "OAK VALUE FUND (DIRECT) GROWTH", ""),
    (1, "Oak Value Fund Growth Plan", None),
    (4, "Elm Contra Growth", "A"),
    (5, "Elm Contra Growth Bonus", "B"),
    (6, "Elm Contra IDCW", "B"),
    (7, "Ash Equity Index Growth", ""),
    (8, "Ash Bond Growth", None),
    (9, None, None),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs an analysis on LISTINGS plus any input tables passed by keyword."""

    def run_analysis(analysis, *columns: str, **inputs: list[tuple]) -> list[tuple]:
        for name, rows in {"scheme_catalog": LISTINGS, **inputs}.items():
            write_input(tmp_path, name, with_row_numbers(rows))
        return collect_sorted_rows(analysis(spark, str(tmp_path)), *columns)

    return run_analysis


def punctual(histories: dict[int, dict[str, float]]) -> list[tuple]:
    return [
        (code, day(x), float(navs[x]), publish_timestamp(day(x)))
        for code, navs in histories.items()
        for x in navs
    ]


def test_listings_are_classified_by_first_matching_rule(run):
    assert [row[2:] for row in run(catalog.classify_catalog_listings)] == [
        ("oak value fund", "Oak", "kept"),
        ("oak value fund", "Oak", "kept"),
        ("oak value fund", "OAK", "kept"),
        ("oak value fund", "Oak", "repeated_code"),
        ("elm contra", "Elm", "unpaired"),
        ("elm contra bonus", "Elm", "payout_plan"),
        ("elm contra", "Elm", "not_growth"),
        ("ash equity index", "Ash", "excluded_category"),
        ("ash bond", "Ash", "not_equity"),
        (None, None, "incomplete"),
    ]


def test_regular_plan_is_paired_with_lowest_matching_direct_code(run):
    assert run(catalog.pair_direct_regular_plans) == [(1, 2, "oak value fund", 2)]


def test_lineage_links_schemes_by_non_empty_names_and_ids(run):
    assert run(catalog.fund_lineage_groups) == [
        (code, 1, 6) for code in range(1, 7)
    ] + [(x, x, 1) for x in (7, 8, 9)]


def test_fund_house_summary_is_case_sensitive_and_deduplicates_corrected_prices(run):
    feed = punctual(
        {1: {"2021-01-04": 10, "2021-01-05": 11}, 4: {"2020-01-01": 1}}
    ) + punctual({1: {"2021-01-05": 9}})
    assert run(catalog.fund_house_summary, nav_feed=feed) == [
        ("OAK", 1, 1, 0, 0, None, None),
        ("Oak", 2, 1, 1, 2, day("2021-01-04"), day("2021-01-05")),
    ]


def test_peer_ranks_are_partitioned_by_category_and_plan_type(run):
    final_navs = {1: 27, 2: 8, 3: 64}
    feed = punctual(
        {
            code: {"2018-03-30": 1, "2020-03-31": 4, "2021-03-31": nav}
            for code, nav in final_navs.items()
        }
    )
    assert run(risk.category_peer_ranks, nav_feed=feed) == [
        (1, "2021Q1", 1, "value", "regular", approx(5.75), 1, 1, 1),
        (1, "2021Q1", 3, "value", "regular", approx(2), 1, 1, 1),
        (2, "2021Q1", 1, "value", "direct", approx(1), 2, 2, 3),
        (2, "2021Q1", 3, "value", "direct", approx(1), 2, 2, 3),
        (3, "2021Q1", 1, "value", "direct", approx(15), 2, 1, 1),
        (3, "2021Q1", 3, "value", "direct", approx(3), 2, 1, 1),
    ]


def test_sip_xirr_equals_constant_annual_nav_growth_rate(run):
    dates = [
        day(f"{year}-{month:02}-28")
        for year in (2020, 2021, 2022)
        for month in (3, 6, 9, 12)
    ][:9]
    navs = {str(date): 1.1 ** ((date - dates[0]).days / 365) for date in dates}
    expected_value = sum(
        15_000 * 1.1 ** ((dates[8] - date).days / 365) for date in dates[:8]
    )
    feed = punctual({1: navs, 2: navs | {"2021-03-28": 0}})
    assert run(portfolios.rolling_sip_xirr, nav_feed=feed) == [
        (1, "2020Q1", approx(expected_value), approx(0.1, abs=1e-11))
    ]


def test_backtest_uses_return_of_quarter_after_scoring(run):
    feed = punctual(
        {
            1: {"2021-03-31": 10, "2021-06-30": 11},
            2: {"2021-03-31": 10, "2021-06-30": 9},
        }
    )
    predictions = [
        ("m", code, day("2021-03-31"), score, None, utc_timestamp("2021-04-01"))
        for code, score in ((1, 0.9), (2, 0.2))
    ]
    assert run(
        portfolios.forward_return_backtest, nav_feed=feed, prediction_log=predictions
    ) == [
        ("m", "Baseline", 1, approx(15_000), approx(0, abs=0.0003)),
        (
            "m",
            "ML Strategy",
            1,
            approx(16_500),
            approx(1.1 ** (365 / 90) - 1, abs=0.0003),
        ),
    ]


def test_point_in_time_snapshot_excludes_price_published_at_start_of_next_quarter(run):
    quarter_end = day("2021-03-31")
    previous_day = day("2021-03-30")
    cutoff = utc_timestamp("2021-04-01")
    feed = punctual({1: {"2021-03-30": 10}, 2: {"2021-03-31": 5}}) + [
        (x, quarter_end, 5.0, cutoff) for x in (1, 2, 3)
    ]
    assert run(quality.point_in_time_snapshots, nav_feed=feed) == [
        (1, "2021Q1", quarter_end, 5, previous_day, 10, True),
        (2, "2021Q1", quarter_end, 5, quarter_end, 5, False),
        (3, "2021Q1", quarter_end, 5, None, None, True),
    ]


def test_snapshots_are_dropped_for_short_history_missing_return_or_constant_price(run):
    days = WEEKDAYS[:254]
    base_navs = {str(date): nav for date, nav in random_walk(1, days).items()}
    histories = {
        1: base_navs,
        2: base_navs | {str(days[9]): 0},
        3: dict.fromkeys(base_navs, 5),
        4: dict([*base_navs.items()][2:]),
    }
    quotes = [(date, str(close)) for date, close in random_walk(9, days).items()]
    audit_rows = run(
        dataset.dropped_snapshot_audit,
        nav_feed=punctual(histories),
        index_quotes=quotes,
    )
    rolling_features = "rolling_252d_return,rolling_volatility,rolling_sharpe,beta,alpha,information_ratio,net_alpha"
    assert [(row[0], *row[3:]) for row in audit_rows if row[2] == days[-1]] == [
        (2, 253, "missing_return", rolling_features),
        (3, 253, "zero_divisor", "rolling_sharpe"),
        (4, 251, "short_history", rolling_features),
    ]


def test_consolidation_replaces_spike_with_fetched_price_and_keeps_level_shift(run):
    feed = punctual(
        {
            1: {
                "2021-01-04": 10,
                "2021-01-05": 100,
                "2021-01-06": 0,
                "2021-01-07": 10,
                "2021-01-08": 5,
            }
        }
    )
    payloads = [
        (
            1,
            utc_timestamp("2021-02-01"),
            200,
            build_history_payload({day("2021-01-04"): 9.0, day("2021-01-05"): 8.0}),
        )
    ]
    assert [
        row[2:]
        for row in run(consolidate_price_sources, nav_feed=feed, nav_payloads=payloads)
    ] == [
        (10, "feed", 9, None),
        (8, "fetch", None, approx(-0.2)),
        (10, "feed", None, 0.25),
        (5, "feed", None, -0.5),
    ]


def test_portfolio_outperforms_by_50_percent_when_it_triples_and_benchmark_doubles(run):
    quotes = [
        (day("2021-01-01"), "100"),
        (day("2021-12-30"), "200"),
        (day("2021-12-31"), "0"),
    ]
    start, end = day("2021-01-02"), day("2022-01-02")
    flows = [
        (1, start, -10.0),
        (1, end, 30.0),
        (2, start, -10.0),
        (3, day("2020-12-31"), -1.0),
        (3, end, 9.0),
    ]
    assert run(
        portfolios.portfolios_against_benchmark, cash_flows=flows, index_quotes=quotes
    ) == [
        (1, 2, 0, end, 20, 30, 1.5, approx(0.5, abs=1e-11)),
        (2, 1, 0, start, 10, 0, None, None),
        (3, 2, 1, end, None, None, None, None),
    ]
