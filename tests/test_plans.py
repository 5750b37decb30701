"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from feeworth.data import FundData
from feeworth.functions.risk import DEFAULT_RISK
from feeworth.jobs import catalog, study
from feeworth.jobs.datasets import dataset_of_master
from feeworth.jobs.histories import master_table, universe_histories
from feeworth.operators import mandates, snapshots
from feeworth.operators.vintages import vintage_prices
from feeworth.plans import dataset, portfolios, quality, risk
from feeworth.session import materialize
from feeworth.sources import catalog_json, payloads, scheme_files
from feeworth.workspace import Workspace
from tests.helpers import day, make_df, spark_settings


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a physical plan, with auto-broadcast joins disabled to simulate large inputs."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with spark_settings(spark, settings):
        yield explain


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]


@pytest.mark.parametrize(
    "analysis",
    [
        lambda spark, input_dir: FundData(spark, input_dir).dataset(),
        dataset.dropped_snapshot_audit,
        dataset.whole_quarter_labels,
        risk.rolling_return_and_sharpe,
        risk.rolling_beta_and_net_alpha,
        risk.rolling_information_ratio,
        risk.nav_momentum,
        risk.quarter_end_snapshots,
        risk.best_fit_index,
        quality.missing_price_gaps,
        quality.suspect_price_moves,
        quality.benchmark_join_coverage,
        portfolios.rolling_sip_xirr,
    ],
)
def test_feed_is_aggregated_by_week_then_shuffled_once_by_scheme(
    spark, small_dir, plan_of, analysis
):
    plan = plan_of(analysis(spark, small_dir))
    assert [keys for keys in extract_shuffle_keys(plan) if "schemecode" in keys] == [
        ["schemecode"],
        ["schemecode", "week"],
    ]
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


def test_feed_scan_uses_column_pruning_and_predicate_pushdown(
    spark, small_dir, plan_of
):
    plan = plan_of(FundData(spark, small_dir).prices())
    assert re.search(
        r"PushedFilters: \[IsNotNull\(nav_date\).*LessThanOrEqual\(nav,", plan
    )
    assert "published_at" not in plan


def test_payloads_are_parsed_in_a_single_plan_node(spark, small_dir, plan_of):
    fetches = payloads.validate_fetches(FundData(spark, small_dir).read("nav_payloads"))
    plan = plan_of(payloads.good_entries(payloads.get_latest_usable_fetches(fetches)))
    assert sum("from_json" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize(
    "analysis", [portfolios.sip_holdings_value, portfolios.investor_quarterly_returns]
)
def test_mandates_join_schemes_on_a_salted_key(spark, small_dir, plan_of, analysis):
    assert ["schemecode", "salt"] in extract_shuffle_keys(
        plan_of(analysis(spark, small_dir))
    )


def test_payloads_are_filtered_to_the_universe_before_parsing(
    spark, small_dir, plan_of
):
    workspace = Workspace(spark, small_dir)
    plan = plan_of(universe_histories(workspace, workspace.universe()))
    assert plan.index("from_json") < plan.index("LeftSemi") < plan.index("nav_payloads")


def test_dataset_is_built_from_bucketed_master_without_a_shuffle(
    spark, small_dir, tmp_path, plan_of
):
    study.model_dataset_from_payloads(
        spark, small_dir, str(tmp_path / "it's 100%"), stage="master"
    )
    workspace = Workspace(spark, small_dir, str(tmp_path / "it's 100%"))
    plan = plan_of(dataset_of_master(workspace, master_table(workspace).read()))
    assert "Exchange" not in plan[: plan.index("Bucketed: true")]
    assert len(list(tmp_path.glob("*/master_nav/*/*.parquet"))) == 4
    assert spark.catalog.listTables() == []


def test_scheme_files_are_written_without_a_shuffle_or_aggregation(
    spark, small_dir, tmp_path, plan_of
):
    workspace = Workspace(spark, small_dir)
    histories = materialize(universe_histories(workspace, workspace.universe()))
    with mock.patch.object(scheme_files, "csv_writer") as writer_mock:
        scheme_files.SchemeFiles(spark, str(tmp_path)).replace(histories)
    assert not re.search(
        "Exchange|Aggregate", plan_of(writer_mock.call_args_list[0].args[0])
    )


def test_catalog_pages_are_validated_and_typed_in_one_parse(spark, small_dir):
    with mock.patch.object(
        catalog_json, "parse_json", wraps=catalog_json.parse_json
    ) as parse_spy:
        assert not catalog.ingest_catalog_json(spark, small_dir).isEmpty()
    assert parse_spy.call_count == 1


def test_vintage_rows_scale_linearly_with_history_length(spark):
    def copies_per_price(years: int) -> float:
        days = spark.range(365 * years).selectExpr(
            "id AS record_id", "date_add('1990-01-01', int(id)) AS nav_date"
        )
        published_at_expr = (
            "timestamp_seconds(86400L * unix_date(nav_date)) AS published_at"
        )
        feed = days.selectExpr("*", "1 AS schemecode", "1D AS nav", published_at_expr)
        return vintage_prices(
            feed, days.selectExpr("nav_date AS trade_date"), 252
        ).count() / (365 * years)

    assert 2.9 < copies_per_price(30) <= 3


def test_window_assignments_scale_linearly_with_history_length(spark):
    def count_window_assignments(years: int) -> int:
        days = spark.range(365 * years).selectExpr(
            "1 AS schemecode", "date_add('1990-01-01', int(id)) AS nav_date"
        )
        metric_exprs = [f"1D AS {name}" for name in snapshots.DAILY_METRICS]
        panel = days.selectExpr(
            "*", "trunc(nav_date, 'quarter') AS quarter_start", *metric_exprs
        )
        return snapshots._assign_segments_to_windows(
            snapshots._summarize_segments(panel, ["nav_date"], DEFAULT_RISK), 252
        ).count()

    assert count_window_assignments(30) < 3.2 * count_window_assignments(10)


def test_outlier_date_adds_only_one_day_to_the_price_calendar(spark):
    rows = [(1, day(date), 1.0) for date in ("1701-01-04", "2021-01-04", "2021-01-08")]
    calendar = mandates._build_price_calendars(
        make_df(spark, rows, "schemecode BIGINT, nav_date DATE, nav DOUBLE"), ["nav"]
    )
    assert len(calendar.first().nav) == 6
