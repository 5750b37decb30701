"""Large inputs must mean more tasks and few shuffles. Small thresholds let a few rows take the paths of many."""

from __future__ import annotations

import io
import re
from collections import defaultdict
from contextlib import redirect_stdout
from unittest import mock

import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from feeworth import duckdb_sql
from feeworth.data import FundData
from feeworth.functions.dates import DateLayouts
from feeworth.jobs import histories, scenarios, scoring
from feeworth.jobs.feed import build_model_dataset
from feeworth.ml.explain import attributions_by_decile
from feeworth.operators import balance
from feeworth.operators.performance import drawdowns
from feeworth.operators.prices import is_valid_record
from feeworth.operators.ranking import top_share
from feeworth.operators.snapshots import model_dataset
from feeworth.operators.vintages import point_in_time_dataset, vintage_prices
from feeworth.plans import catalog, dataset, portfolios, quality, risk
from feeworth.schemas import FEATURES
from feeworth.session import materialize
from feeworth.sources import partitioned
from feeworth.sources.arrivals import list_files
from feeworth.sources.inputs import read_feed_files
from feeworth.sources.partitioned import Layout, PartitionedTables
from feeworth.sources.scheme_files import SchemeFiles
from feeworth.streaming import prices as streams
from tests import awkward_tables
from tests.helpers import (
    assert_same_rows,
    day,
    make_df,
    utc_timestamp,
    collect_sorted_rows,
    spark_settings,
    run_reference_query,
    write_files,
)

ROWS_PER_TASK = 500


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(balance, "ROWS_PER_TASK", ROWS_PER_TASK)


def explain_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as printed:
        rows.explain()
    return printed.getvalue()


def test_filters_on_price_files_parse_no_text_again(spark, tmp_path):
    write_files(
        tmp_path, {"a b.csv": "schemecode,date,nav\n7,2021-01-04,10\n7,2021-01-05,N.A."}
    )
    records = read_feed_files(
        spark, str(tmp_path), DateLayouts(), list_files(spark, str(tmp_path))
    )
    usable = records.filter(is_valid_record())
    assert not re.search("RLIKE|UrlCodec", explain_plan(usable))
    assert [
        (nav, path[-8:])
        for nav, path in collect_sorted_rows(usable, "nav", "ranking_file")
    ] == [(10, "/a b.csv")]


def test_vintages_are_not_shuffled(spark, awkward_dir):
    data = FundData(spark, awkward_dir)
    plan = explain_plan(point_in_time_dataset(data.read("nav_feed"), data.benchmark()))
    assert "Exchange" not in plan[: plan.index("explode(vintages")]


def test_a_vintage_has_the_newest_record_that_was_known(spark):
    dates = [day(f"2021-{month:02}-01") for month in (1, 4, 7, 10)]
    versions = [
        (record, 1, dates[0], float(record), utc_timestamp(str(x)))
        for record, x in zip((5, 7, 6, 8), dates)
    ]
    feed = make_df(
        spark,
        versions
        + [(10 + x.month, 1, x, 1.0, utc_timestamp(str(x))) for x in dates[1:]],
        "nav_feed",
    )
    known = vintage_prices(
        feed, make_df(spark, zip(dates), "trade_date DATE"), 252
    ).filter("nav_date = '2021-01-01'")
    assert collect_sorted_rows(known, "vintage", "nav") == list(
        zip(dates, (5, 7, 7, 8))
    )


def feed_rows_per_task(rows: DataFrame) -> float:
    (tasks,) = re.findall(
        r"Exchange hashpartitioning\(schemecode#\w+, (\d+)\)", explain_plan(rows)
    )
    return len(awkward_tables.nav_feed()) / int(tasks)


DAILY_ANALYSES = [
    risk.rolling_beta_and_net_alpha,
    risk.rolling_information_ratio,
    risk.rolling_return_and_sharpe,
    risk.drawdown_episodes,
]


@pytest.mark.parametrize("analysis", DAILY_ANALYSES)
def test_daily_figures_get_tasks_in_step_with_the_feed(spark, awkward_dir, analysis):
    assert feed_rows_per_task(analysis(spark, awkward_dir)) <= ROWS_PER_TASK


def feed_rows_per_weekly_task(rows: DataFrame) -> float:
    plan = explain_plan(rows)
    shuffle = re.search(
        r"Exchange hashpartitioning\(schemecode#\w+, week#\w+, (\d+)\)", plan
    )
    assert (
        "Aggregate" not in plan[shuffle.end() : plan.index("FileScan", shuffle.end())]
    )
    return len(awkward_tables.nav_feed()) / int(shuffle[1])


@pytest.mark.parametrize("analysis", DAILY_ANALYSES)
def test_the_weeks_behind_daily_figures_are_grouped_in_tasks_of_bounded_size(
    spark, awkward_dir, analysis
):
    figures = analysis(spark, awkward_dir)
    assert feed_rows_per_weekly_task(figures) <= ROWS_PER_TASK
    assert_same_rows(figures, run_reference_query(analysis.__name__, awkward_dir))


@pytest.mark.parametrize(
    "analysis", [catalog.fund_house_summary, quality.reconcile_nav_sources]
)
def test_other_readers_of_the_feed_group_its_weeks_likewise(
    spark, awkward_dir, analysis
):
    with mock.patch("feeworth.operators.prices.deal", wraps=balance.deal) as deal:
        assert_same_rows(
            analysis(spark, awkward_dir),
            run_reference_query(analysis.__name__, awkward_dir),
        )
    assert {call.args[1:] for call in deal.call_args_list} == {
        (len(awkward_tables.nav_feed()), "schemecode", "week")
    }


@pytest.fixture
def write_plans(monkeypatch) -> dict[str, list[str]]:
    """The plans of all Parquet writes, by the name of their folder."""
    plans = defaultdict(list)
    write = DataFrameWriter.parquet

    def recording(writer: DataFrameWriter, path: str) -> None:
        plans[path.rpartition("/")[2]].append(
            writer._df._jdf.queryExecution().simpleString()
        )
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording)
    monkeypatch.setattr(partitioned, "MIN_ROWS_PER_FILE", 10)
    return plans


def copies_without_a_shuffle(plan: str) -> bool:
    return "FileScan" in plan and "Exchange" not in plan[: plan.index("FileScan")]


def test_partitions_with_few_changes_are_not_shuffled_until_their_files_are_small(
    spark, tmp_path, monkeypatch, write_plans
):
    monkeypatch.setattr(partitioned, "MAX_BROADCAST_ROWS", 10)
    tables = PartitionedTables(spark, str(tmp_path))
    table = Layout("t", "id BIGINT, x INT", ["id"], "id DIV 1000")
    with tables.batch() as batch:
        batch.replace(table, spark.range(4_000).selectExpr("id", "0 AS x"))
    changed = [5, 1_005, 2_005, *range(3_900, 4_100)]
    changes = make_df(
        spark,
        [(key, 1, key == 5) for key in changed],
        "id BIGINT, x INT, is_deleted BOOLEAN",
    )
    assert collect_sorted_rows(
        tables.current().matching(table, changes.select("id"))
    ) == [(key, 0) for key in changed[:103]]

    for min_rows in (10, 1_000):
        monkeypatch.setattr(partitioned, "MIN_ROWS_PER_FILE", min_rows)
        with tables.batch() as batch:
            batch.upsert(table, changes)
        assert collect_sorted_rows(tables.current().read(table)) == [
            (key, key in changed) for key in range(4_100) if key != 5
        ]
    assert list(map(copies_without_a_shuffle, write_plans["t"][1:])) == [True, False]
    assert len(list(tmp_path.glob("v000003*/t/*/*.parquet"))) == 5


def test_the_scenarios_panel_gets_buckets_in_step_with_the_feed(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        scenarios,
        "_run_scenario",
        lambda name, workspace, panel, trees: workspace.dataset(panel),
    )
    plan = explain_plan(
        scenarios.run_study_scenarios(
            spark, awkward_dir, str(tmp_path), {"default": {}}
        )
    )
    (buckets,) = (
        int(path.read_text()) for path in tmp_path.glob("scenario_panel/*/_BUCKETS")
    )
    assert len(awkward_tables.nav_feed()) / buckets <= ROWS_PER_TASK
    assert "Exchange" not in plan


def test_an_export_to_a_mounted_disk_opens_no_hadoop_writer_per_scheme(
    spark, awkward_dir, tmp_path
):
    with mock.patch.object(DataFrameWriter, "partitionBy", side_effect=AssertionError):
        totals = histories.export_scheme_nav_files(
            spark, awkward_dir, tmp_path.as_uri()
        )
    assert_same_rows(
        totals, run_reference_query("export_scheme_nav_files", awkward_dir)
    )


def test_delays_are_sorted_and_counted_in_tasks_of_bounded_size(
    spark, awkward_dir, write_plans
):
    with mock.patch.object(
        streams, "materialize", wraps=streams.materialize
    ) as counted:
        lateness = streams.stream_feed_lateness(spark, awkward_dir)
    assert_same_rows(lateness, run_reference_query("stream_feed_lateness", awkward_dir))
    assert "REPARTITION_BY_NUM" in write_plans["seen_records"][0]
    assert re.search(
        r"hashpartitioning\(record_id.*REPARTITION_BY_NUM",
        explain_plan(counted.call_args.args[0]),
    )


def test_streamed_prices_are_stored_without_a_shuffle(spark, awkward_dir, write_plans):
    assert_same_rows(
        streams.stream_fund_scores(spark, awkward_dir),
        run_reference_query("stream_fund_scores", awkward_dir),
    )
    assert {"Exchange" in plan for plan in write_plans["scored_prices"]} == {False}


DATASET_ANALYSES = [
    dataset.feature_decile_lift,
    dataset.current_fund_shortlist,
    dataset.feature_drift,
    dataset.ordered_train_test_split,
    portfolios.sip_backtest_per_scheme,
    portfolios.strategy_value_path,
    scoring.backtest_sip_strategies,
    build_model_dataset,
]


@pytest.mark.parametrize("analysis", DATASET_ANALYSES)
def test_the_dataset_gets_tasks_in_step_with_the_feed(spark, awkward_dir, analysis):
    with mock.patch(
        "feeworth.data.model_dataset", side_effect=InterruptedError
    ) as build:
        with pytest.raises(InterruptedError):
            analysis(spark, awkward_dir)
    assert feed_rows_per_task(build.call_args.args[0]) <= ROWS_PER_TASK
    assert feed_rows_per_weekly_task(build.call_args.args[0]) <= ROWS_PER_TASK


def test_changes_that_fill_files_are_written_where_they_lie(
    spark, tmp_path, write_plans
):
    tables = PartitionedTables(spark, str(tmp_path))
    table = Layout("t", "id BIGINT, x INT", ["id"], "id DIV 1000")
    with tables.batch() as batch:
        batch.replace(table, spark.range(1_500).selectExpr("id", "0 AS x"))
    keys = spark.range(3_002).filter("id IN (5, 6) OR id >= 1400").repartition(8, "id")
    with tables.batch() as batch:
        batch.upsert(
            table,
            materialize(
                keys.selectExpr("id", "1 AS x", "id IN (5, 1400) AS is_deleted")
            ),
        )

    expected = [
        (key, key == 6 or key > 1_400) for key in range(3_002) if key not in (5, 1_400)
    ]
    assert collect_sorted_rows(tables.current().read(table)) == expected
    plan = write_plans["t"][-1]
    unmoved, moved = plan.split("REBALANCE_PARTITIONS_BY_COL")
    assert "IN (1,2)" in unmoved and "IN (0,3)" in moved and "IN (1,2)" not in moved
    assert [
        len(list(tmp_path.glob(f"v000002*/t/part={number}/*.parquet")))
        for number in (2, 3)
    ] == [4, 1]


def test_more_scheme_files_do_not_mean_more_reading_tasks(spark, tmp_path):
    names = {code: "A, B" for code in range(60)} | {60: 'long "name" ' * 5_000}
    rows = [(code, name, [(day("2021-01-04"), 0, 1.0)]) for code, name in names.items()]
    exported = SchemeFiles(spark, str(tmp_path))
    exported.replace(make_df(spark, rows, histories.HISTORIES_SCHEMA))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        assert exported.read_all().rdd.getNumPartitions() <= 16
        assert collect_sorted_rows(
            exported.read_all(), "schemecode", "schemename"
        ) == list(names.items())


WINDOW_BUFFER_THRESHOLD = 5


@pytest.fixture
def few_unbuffered_partitions(monkeypatch):
    """Has the library see a cluster whose shuffles buffer their rows from a few partitions on."""
    get_conf = SparkContext.getConf
    setting = ("spark.shuffle.sort.bypassMergeThreshold", str(WINDOW_BUFFER_THRESHOLD))
    monkeypatch.setattr(
        SparkContext, "getConf", lambda context: get_conf(context).set(*setting)
    )


def count_weekly_tasks(rows: DataFrame) -> int:
    return round(len(awkward_tables.nav_feed()) / feed_rows_per_weekly_task(rows))


@pytest.mark.parametrize("analysis", DAILY_ANALYSES)
def test_daily_figures_buffer_no_file_split(
    spark, awkward_dir, few_unbuffered_partitions, analysis
):
    figures = analysis(spark, awkward_dir)
    assert count_weekly_tasks(figures) == WINDOW_BUFFER_THRESHOLD
    assert feed_rows_per_task(figures) <= ROWS_PER_TASK
    assert_same_rows(figures, run_reference_query(analysis.__name__, awkward_dir))


def test_a_weekly_task_never_gets_more_than_a_file_split(
    spark, awkward_dir, few_unbuffered_partitions, monkeypatch
):
    data = FundData(spark, awkward_dir)
    share = len(awkward_tables.nav_feed()) // WINDOW_BUFFER_THRESHOLD
    monkeypatch.setattr(balance, "ROWS_PER_SPLIT", share + 1)
    assert count_weekly_tasks(data.prices()) == WINDOW_BUFFER_THRESHOLD
    monkeypatch.setattr(balance, "ROWS_PER_SPLIT", share - 1)
    assert feed_rows_per_weekly_task(data.prices()) <= ROWS_PER_TASK


def test_drawdowns_sort_the_prices_once_and_group_nothing(spark):
    navs = {1: [9, 1, 1, 9, 7, 8, 6, 6, 12, 12, 11], 2: [1, 2, 2, 3]}
    days = [day(f"2021-01-{at:02}") for at in range(1, 12)]
    rows = [
        (code, date, float(nav))
        for code, series in navs.items()
        for date, nav in zip(days, series)
    ]
    falls = drawdowns(
        make_df(spark, rows, "schemecode BIGINT, nav_date DATE, nav DOUBLE")
    )
    plan = explain_plan(falls)
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
    assert collect_sorted_rows(
        falls, "schemecode", "peak_date", "prices_below", "trough_date", "recovery_date"
    ) == [
        (1, days[0], 2, days[1], days[3]),
        (1, days[3], 4, days[6], days[8]),
        (1, days[9], 1, days[10], None),
    ]


@pytest.fixture
def check_sizing(spark, awkward_dir, few_unbuffered_partitions, monkeypatch):
    """Checks an analysis of the dataset: its rows, that it buffers no file split, and the size of its slices."""
    task_rows = 20
    monkeypatch.setattr(balance, "ROWS_PER_TASK", task_rows)
    # The feed keeps its tasks of TASK_ROWS, since it is far longer than the dataset.
    monkeypatch.setattr(
        "feeworth.operators.prices.deal",
        lambda rows, count, *keys, **options: balance.deal(
            rows, count * task_rows // ROWS_PER_TASK, *keys, **options
        ),
    )

    def expected(analysis):
        if duckdb_sql.has_statement(analysis.__name__):
            return run_reference_query(analysis.__name__, awkward_dir)
        with mock.patch.object(balance, "ROWS_PER_TASK", 10**9):
            return analysis(spark, awkward_dir).toArrow()

    def check(analysis, *sorted_rows: int) -> None:
        frame_type = type(spark.range(0))
        with (
            mock.patch("feeworth.data.model_dataset", wraps=model_dataset) as build,
            mock.patch.object(
                frame_type,
                "checkpoint",
                autospec=True,
                side_effect=frame_type.checkpoint,
            ) as store,
        ):
            result = analysis(spark, awkward_dir)
        assert_same_rows(result, expected(analysis))
        assert count_weekly_tasks(build.call_args.args[0]) == WINDOW_BUFFER_THRESHOLD
        plans = [explain_plan(call.args[0]) for call in store.call_args_list]
        sorts = [
            re.search(r"rangepartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan)
            for plan in plans
        ]
        for sort, row_count in zip(filter(None, sorts), sorted_rows, strict=True):
            assert row_count / int(sort[1]) <= task_rows

    return check


@pytest.fixture(scope="module")
def dataset_rows(awkward_dir) -> int:
    return run_reference_query("build_model_dataset", awkward_dir).num_rows


def test_deciles_are_sorted_in_slices_of_bounded_size(check_sizing, dataset_rows):
    check_sizing(dataset.feature_decile_lift, dataset_rows * len(FEATURES))


def test_attribution_levels_are_the_same_in_slices_of_bounded_size(spark, monkeypatch):
    columns = [
        "string(id % 2) AS feature",
        "double(id % 301) AS feature_value",
        "id / 8 AS shap_value",
    ]
    parts = spark.range(4_000).selectExpr(*columns)
    sliced = attributions_by_decile(parts)
    assert re.search(r"passthrough\(.*, 8\)", explain_plan(sliced), re.IGNORECASE)
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 4_000)
    assert_same_rows(sliced, attributions_by_decile(parts))


def test_a_hot_key_is_combined_in_many_tasks(spark):
    rows = spark.range(0, 8_000, 1, 40).selectExpr(
        "IF(id % 4 = 0, id, NULL) key", "id % 3 kind", "id x", "id y"
    )
    with mock.patch.object(balance, "deal", wraps=balance.deal) as deal:
        combined = balance.aggregate_by_keys(
            rows, 8_000, ["key"], {"x": F.sum, "y": F.min}, within=["kind"]
        )
    assert explain_plan(combined).count("Exchange") == 2
    assert_same_rows(
        combined,
        rows.groupBy("key", "kind").agg(F.sum("x").alias("x"), F.min("y").alias("y")),
    )
    loads = (
        balance.deal(*deal.call_args_list[0].args)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(collect_sorted_rows(loads, "count")) < (2_000,)


def test_the_shortlist_buffers_no_file_split(check_sizing):
    check_sizing(dataset.current_fund_shortlist)


def test_a_top_share_of_tied_scores_is_sorted_in_slices_of_bounded_size(spark):
    tied = spark.range(6_000).selectExpr("id", "id % 2 AS key", "0.5D AS score")
    top = top_share(tied, "score", ["id"], ["key"], 0.1)
    assert 6_000 / top.rdd.getNumPartitions() <= ROWS_PER_TASK
    assert collect_sorted_rows(top, "id", "position") == [
        (row, row // 2 + 1) for row in range(600)
    ]


def test_drift_is_sorted_in_slices_of_bounded_size(check_sizing, dataset_rows):
    cells = dataset_rows * len(FEATURES)
    check_sizing(dataset.feature_drift, dataset_rows, cells, cells)


def test_both_splits_are_sorted_in_slices_of_bounded_size(check_sizing, dataset_rows):
    check_sizing(dataset.ordered_train_test_split, dataset_rows, dataset_rows)


def test_the_backtest_per_scheme_buffers_no_file_split(check_sizing):
    check_sizing(portfolios.sip_backtest_per_scheme)


def test_the_value_path_picks_in_slices_of_bounded_size(check_sizing, dataset_rows):
    check_sizing(portfolios.strategy_value_path, dataset_rows)


def test_the_strategy_backtest_picks_in_slices_of_bounded_size(
    check_sizing, dataset_rows
):
    check_sizing(scoring.backtest_sip_strategies, dataset_rows)


def test_building_the_dataset_buffers_no_file_split(check_sizing):
    check_sizing(build_model_dataset)
