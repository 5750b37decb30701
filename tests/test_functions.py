"""Tests for column expressions against known expected values."""

from __future__ import annotations

import math
from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feeworth.functions import names, numeric, parsing, periods, rates
from tests.helpers import day, make_df, utc_timestamp


def assert_column_mapping(spark, function, cases, input_type="STRING"):
    input_df = make_df(spark, enumerate(cases), f"position INT, value {input_type}")
    results = dict(input_df.select("position", function("value")).collect())
    assert {value: results[i] for i, value in enumerate(cases)} == cases


def test_base_fund_name_removes_plan_markers_in_order_including_inside_words(spark):
    cases = {
        "Acme Flexi Cap Fund - Direct Plan - Growth": "acme flexi cap fund",
        "ACME\xa0Flexi\tCap  Fund (Regular) Growth Option": "acme flexi cap fund",
        "Planet Contra Fund": "et contra fund",
        "pdirectlan": "",
        "diplanrect": "direct",
        "A – B": "a – b",
        None: None,
    }
    assert_column_mapping(spark, names.base_fund_name, cases)


def test_fund_house_is_the_first_word(spark):
    assert_column_mapping(
        spark,
        names.fund_house,
        {"\xa0 Acme\xa0Fund": "Acme", "ACME": "ACME", " ": None, "": None},
    )


def test_file_label_replaces_only_unsafe_characters(spark):
    assert_column_mapping(
        spark,
        lambda name: names.file_label(F.lit(7), name),
        {'a/\\:*?"<>| é,': "7_a_________ é,"},
    )


def test_decimals_are_parsed_strictly(spark):
    valid = {"12.5": 12.5, " -1e2 ": -100.0, "+.5": 0.5, "5.": 5.0, "0": 0.0}
    invalid = [
        "12d",
        "1f",
        "NaN",
        "Infinity",
        "1e999",
        "1,024",
        "",
        "-",
        "1 2",
        "1\n",
        "١٢",
        None,
    ]
    assert_column_mapping(spark, parsing.parse_decimal, valid | dict.fromkeys(invalid))


def test_parse_price_date_rejects_invalid_dates(spark):
    valid = {
        "22-11-2024": day("2024-11-22"),
        "1-2-2020": day("2020-02-01"),
        "29-02-2020": day("2020-02-29"),
    }
    invalid = [
        "29-02-2021",
        "29-02-1500",
        "0-1-2020",
        "1-13-2020",
        "1-1-0000",
        "2020-01-02",
        "1-2-20",
        "1-2-2020 ",
        None,
    ]
    assert_column_mapping(
        spark, parsing.parse_price_date, valid | dict.fromkeys(invalid)
    )


def test_parse_index_date_supports_three_formats(spark):
    valid = dict.fromkeys(
        ["2021-03-04", "03/04/2021", "04-MAR-2021", "04-mar-2021"], day("2021-03-04")
    )
    assert_column_mapping(
        spark,
        parsing.parse_index_date,
        valid | dict.fromkeys(["24/03/2021", "31-Apr-2021", "04-Foo-2021", ""]),
    )


def test_parse_json_requires_a_single_complete_value_matching_the_schema(spark):
    invalid = [
        "[1] x",
        "[1], [2]",
        "[1]]",
        "[1",
        "['1']",
        "[NaN]",
        '["a"]',
        "{}",
        "",
        None,
    ]
    invalid += ['[1]],"x":[1', '[1]],"x":[[1]', "[1]]}}", '[1]]},"sealed":{"x":[[2]']
    assert_column_mapping(
        spark,
        lambda text: parsing.parse_json(text, "ARRAY<INT>"),
        {" [1, 2]\n": [1, 2]} | dict.fromkeys(invalid),
    )


def test_csv_fields_handles_quoted_values(spark):
    cases = {
        'a, "b,c" ,,"say ""x"""': ["a", "b,c", "", 'say "x"'],
        "": [""],
        'a,5" disc,': ["a", '5" disc', ""],
    }
    assert_column_mapping(spark, parsing.csv_fields, cases)


def test_quarter_labels_and_boundaries(spark):
    assert_column_mapping(
        spark,
        periods.quarter_label,
        {day("2021-09-30"): "2021Q3", day("2021-10-01"): "2021Q4"},
        "DATE",
    )
    assert_column_mapping(
        spark, periods.quarter_end, {day("2020-01-31"): day("2020-03-31")}, "DATE"
    )
    assert_column_mapping(spark, periods.label_start, {"2021Q4": day("2021-10-01")})


def test_utc_day_ignores_the_session_time_zone(spark):
    cases = {
        utc_timestamp("2021-03-31 23:59:59.999"): day("2021-03-31"),
        utc_timestamp("1969-12-31 23:00"): day("1969-12-31"),
    }
    assert_column_mapping(spark, periods.utc_day, cases, "TIMESTAMP")


def test_non_finite_numbers_become_null(spark):
    assert_column_mapping(
        spark,
        numeric.finite_or_null,
        {1.5: 1.5} | dict.fromkeys([math.nan, math.inf, -math.inf]),
        "DOUBLE",
    )


def test_floor_fraction_avoids_floating_point_error(spark):
    assert_column_mapping(
        spark,
        lambda count: numeric.floor_fraction(count, 0.29),
        {100: 29, 3: 0, 10**15: 29 * 10**13},
        "BIGINT",
    )


@settings(max_examples=120, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(
            st.integers(0, 9_000), st.integers(-50_000, 50_000), min_size=1, max_size=12
        ),
        min_size=1,
    ),
    st.sampled_from([300, rates.TERMS_AT_ONCE]),
)
def test_pruned_grid_search_matches_brute_force_on_a_mixed_batch(
    portfolios, terms_per_batch
):
    years = [(np.array(sorted(flows)) - min(flows)) / 365 for flows in portfolios]
    amounts = [
        np.array([float(flows[day_offset]) for day_offset in sorted(flows)])
        for flows in portfolios
    ]
    log_discounts = -np.log(
        1 + rates.DEFAULT_GRID.rate_at(np.arange(rates.DEFAULT_GRID.points))
    )
    npvs = [
        np.add.reduceat(np.exp(np.outer(log_discounts, x)) * y, [0], axis=1)
        for x, y in zip(years, amounts)
    ]
    with mock.patch.object(rates, "TERMS_AT_ONCE", terms_per_batch):
        best_indices = rates._search_grid(
            log_discounts,
            np.array([*map(len, years)]),
            np.hstack(years),
            np.hstack(amounts),
        )
    assert best_indices.tolist() == [np.abs(npv).argmin() for npv in npvs]


def test_grid_search_skips_overflowing_rates_and_returns_null_without_a_valid_rate(
    spark,
):
    schema = "flows ARRAY<STRUCT<years: DOUBLE, amount: DOUBLE>>"
    cases = [([(0.0, -1.0), (400.0, 1.0)],), ([(0.0, math.inf)],), ([],)]
    results = (
        spark.createDataFrame(cases, schema)
        .select(rates.best_grid_index("flows"))
        .collect()
    )
    assert [index for (index,) in results] == [1_653, None, None]
