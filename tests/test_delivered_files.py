"""Tests for ingesting external price and dataset CSVs: date formats, file splitting, quarantine and errors.

All malformed records are synthetic.
"""

from __future__ import annotations

import json
import shutil

import pytest
from pyspark.errors import PySparkException

from feeworth.data import FundData
from feeworth.errors import InputError
from feeworth.functions.dates import DateLayouts
from feeworth.jobs import scoring, training
from feeworth.jobs.feed import build_model_dataset
from feeworth.jobs.price_imports import (
    consolidate_price_sources,
    import_price_deliveries,
)
from feeworth.jobs.supplied import train_and_score_supplied_dataset
from feeworth.ml.classifiers import BOOSTED, FOREST
from feeworth.schemas import FEATURES, LABEL
from feeworth.sources import delivered_csv
from feeworth.sources.dataset_csv import read_dataset_csv
from feeworth.sources.inputs import read_input
from feeworth.sources.price_files import read_price_files
from feeworth.sources.tables import Table
from tests.helpers import day, collect_sorted_rows, spark_settings, write_files
from tests.test_training import make_synthetic_dataset

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.files.openCostInBytes": "1",
}


def make_prices_csv(*dates: str) -> str:
    return "schemecode,date,nav\n" + "".join(
        f'7,"{date}",{nav}\n' for nav, date in enumerate(dates, start=1)
    )


def test_infers_date_layout_per_file_and_quarantines_invalid_rows_with_reason(
    spark, tmp_path
):
    dirty_lines = ["1,7,20210601,2", "2,7,,2", "3,7,20210602,N.A.", "4,x,20210603,2"]
    dirty_lines += ["5,7,20210604,1,024.50", "y,7,20210605,2"]
    files = {
        "a.csv": make_prices_csv("03/04/2021", "13/04/2021"),
        "b.csv": make_prices_csv("03/04/2021", "04/04/2021"),
        "c.csv": make_prices_csv("05/05/2021"),
        "d.csv": make_prices_csv("2021-02-27", "2021-02-30"),
        "e.csv": "﻿" + make_prices_csv("Mar 04, 2021").replace("\n", "\r\n"),
        "f.csv": make_prices_csv(),
        "g.csv": "\n".join(["record_id,schemecode,nav_date,nav", *dirty_lines]),
        "us/h.csv": make_prices_csv("03/05/2021"),
    }
    write_files(tmp_path / "nav_feed", files)
    file_statuses = import_price_deliveries(
        spark, str(tmp_path), f"{tmp_path}/out", date_layouts={"us": "month_first"}
    )
    assert [row[1:] for row in collect_sorted_rows(file_statuses)] == [
        (2, "ok", "day_first", 2, day("2021-04-03"), day("2021-04-13")),
        (2, "ambiguous", None, None, None, None),
        (1, "ok", "day_first", 1, day("2021-05-05"), day("2021-05-05")),
        (2, "bad_date", None, None, None, None),
        (1, "ok", "named", 1, day("2021-03-04"), day("2021-03-04")),
        (0, "bad_date", None, None, None, None),
        (6, "ok", "compact", 1, day("2021-06-01"), day("2021-06-01")),
        (1, "ok", "month_first", 1, day("2021-03-05"), day("2021-03-05")),
    ]
    reasons = [
        row[2]
        for row in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/import_quarantine/v*")
        )
    ]
    row_errors = ["no_date", "bad_nav", "bad_code", "surplus_fields", "bad_record_id"]
    assert reasons == ["file_ambiguous"] * 2 + ["file_bad_date"] * 2 + row_errors
    assert (
        FundData(spark, str(tmp_path), prices_dir=f"{tmp_path}/out/imported_prices")
        .prices()
        .count()
        == 6
    )

    with pytest.raises(InputError, match="b.csv is rejected as ambiguous"):
        import_price_deliveries(
            spark, str(tmp_path), prices_dir=f"{tmp_path}/nav_feed/b.csv"
        )


def test_unparseable_dates_raise_unless_layout_is_configured(spark, tmp_path):
    files = {
        "nav_feed/a.csv": make_prices_csv("04.03.2021"),
        "index_quotes/a.csv": "Date,Close\n04/03/2021,5",
        "cash_flows.csv": "flow_id,portfolio_id,flow_date,amount\n1,1,4 March 2021,5",
    }
    write_files(tmp_path, files)
    with pytest.raises(
        InputError,
        match="a.csv is rejected as bad_date: its dates, such as '04.03.2021'",
    ):
        read_input(spark, str(tmp_path), "nav_feed")
    with pytest.raises(
        PySparkException, match="flow_date '4 March 2021' is not written as iso"
    ):
        FundData(spark, str(tmp_path), date_layouts={"*": "iso"}).read(
            "cash_flows"
        ).collect()

    layout_config = {
        "*": "dd.MM.yyyy",
        "index_quotes": "day_first",
        "cash_flows": ["iso", "d MMMM yyyy"],
    }
    write_files(tmp_path, {"date_layouts.json": json.dumps(layout_config)})
    for name, column in {
        "nav_feed": "nav_date",
        "index_quotes": "trade_date",
        "cash_flows": "flow_date",
    }.items():
        assert collect_sorted_rows(read_input(spark, str(tmp_path), name), column) == [
            (day("2021-03-04"),)
        ]


@pytest.mark.parametrize(
    "stated", ["european", "dd/mm/yyyy", "MM/yyyy", [], {"a": "YYYY-MM-dd"}]
)
def test_date_layout_requires_day_month_and_year(stated):
    with pytest.raises(InputError, match="is no date layout"):
        DateLayouts.of(stated)


def test_large_price_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, monkeypatch
):
    csv_text = "name,schemecode,date,nav\n" + "".join(
        f'"A, B",7,2021-03-04,{i}\n' for i in range(1, 5_001)
    )
    write_files(
        tmp_path,
        {"plain.csv": csv_text, "spanning.csv": csv_text.replace("A, B", "A\nB")},
    )
    original_materialize = delivered_csv.materialize_as_table
    block_counts = []

    def materialize_spy(records):
        block_counts.extend(
            collect_sorted_rows(
                records.select("source_file", "block")
                .distinct()
                .groupBy("source_file")
                .count()
            )
        )
        return original_materialize(records)

    monkeypatch.setattr(delivered_csv, "materialize_as_table", materialize_spy)
    with spark_settings(spark, SMALL_SPLIT_CONF):
        lines_df = read_price_files(spark, str(tmp_path), DateLayouts()).lines
    assert [count > 5 for _, count in block_counts] == [True, False]
    assert collect_sorted_rows(lines_df, "line_no", "nav") == sorted(
        [(i, i) for i in range(1, 5_001)] * 2
    )


@pytest.mark.parametrize("name", ["A, B", "A\nB"])
def test_csv_tables_are_split_unless_they_have_multiline_fields(spark, tmp_path, name):
    df = spark.range(5_000, numPartitions=1).selectExpr(
        "id listing_no", "id schemecode", f"'{name}' schemename"
    )
    df = df.withColumn("isin", df.schemename)
    with spark_settings(spark, SMALL_SPLIT_CONF):
        written_df = Table(spark, f"{tmp_path}/table", df.schema).replace(df, "csv")
        shutil.copy(*tmp_path.glob("table/*/*.csv"), tmp_path / "scheme_catalog.csv")
        for loaded_df in (
            written_df,
            read_input(spark, str(tmp_path), "scheme_catalog"),
        ):
            assert (loaded_df.rdd.getNumPartitions() > 5) == ("\n" not in name)
            assert collect_sorted_rows(loaded_df) == collect_sorted_rows(df)


def test_consolidated_prices_feed_dataset_job_and_rejected_prices_are_saved(
    spark, awkward_dir, tmp_path
):
    consolidate_price_sources(spark, awkward_dir, str(tmp_path))
    rejected = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejected_prices/v*"),
        "source",
        "schemecode",
        "nav",
        "reason",
    )
    assert {("feed", 7, 0, "not_positive"), ("feed", 3, 1e-9, "spike")} <= set(rejected)
    baseline_df = FundData(spark, awkward_dir).dataset()
    consolidated_df = build_model_dataset(
        spark, awkward_dir, prices_dir=f"{tmp_path}/consolidated_prices"
    )
    assert (
        consolidated_df.where("schemecode = 7").count()
        > baseline_df.where("schemecode = 7").count()
    )


@pytest.mark.parametrize(
    ("column", "value", "message"),
    [
        ("beta", None, r"Columns \['beta'\] are missing"),
        (
            "nav_date",
            "2021-02-30",
            "Data line 3 .* has an unreadable date '2021-02-30'",
        ),
        ("alpha", "NaN", "Data line 3 .* has an unreadable alpha 'NaN'"),
        (LABEL, "2", f"Data line 3 .* has an unreadable {LABEL} '2'"),
    ],
)
def test_dataset_error_identifies_missing_column_or_invalid_value(
    spark, tmp_path, column, value, message
):
    dataset = make_synthetic_dataset(schemes=1).astype(str)
    dataset.loc[2:3, column] = value
    dataset.dropna(axis="columns").to_csv(tmp_path / "mine.txt")
    with pytest.raises(InputError, match=message):
        read_dataset_csv(spark, f"{tmp_path}/mine.txt")


def test_supplied_dataset_uses_line_order_for_split_and_picks_and_works_in_standalone_jobs(
    spark, awkward_dir, tmp_path
):
    dataset = make_synthetic_dataset(schemes=30).sample(
        frac=1, random_state=1, ignore_index=True
    )
    dataset.loc[dataset.quarter == "2021Q1", list(FEATURES)] = 0.01
    (tmp_path / "mine").mkdir()
    dataset[:100].to_csv(tmp_path / "mine/a.csv")
    dataset[100:].rename(columns={"nav_date": "Date"}).iloc[:, ::-1].to_csv(
        tmp_path / "mine/b.csv", index=False
    )
    job_args = (spark, awkward_dir, f"{tmp_path}/out")
    dataset_path = f"{tmp_path}/mine"
    fast_params = {BOOSTED: {"maxIter": 3}, FOREST: {"numTrees": 5}}

    scored = train_and_score_supplied_dataset(
        *job_args, dataset_path, report_on="trained", settings=fast_params
    ).toPandas()
    scored = scored.sort_values("line_no", ignore_index=True)
    assert (
        scored[["schemecode", "quarter", LABEL]].values.tolist()
        == dataset[scored.columns[1:4]].values.tolist()
    )
    assert scored.split.tolist() == ["train"] * 384 + ["test"] * 96
    expected_picks = (
        scored.sort_values("stored_prob", ascending=False, kind="stable")
        .groupby("quarter")
        .head(3)
    )
    assert sorted(expected_picks.line_no) == scored[scored.picked].line_no.tolist()

    standalone_args = (spark, f"{tmp_path}/nothing", f"{tmp_path}/alone")
    model_path = f"{tmp_path}/out/models/{BOOSTED}"
    retrained_scores = training.train_boosted_trees(
        *standalone_args, fast_params[BOOSTED], dataset=dataset_path
    )
    for scores in (
        scoring.score_with_saved_model(
            *standalone_args, model_path, dataset=dataset_path
        ),
        retrained_scores,
    ):
        merged = scored.merge(scores.toPandas(), on=["schemecode", "quarter"])
        assert merged.prediction_prob.tolist() == pytest.approx(
            scored.boosted_prob.tolist()
        )
    report_jobs = {
        "backtest_results": scoring.backtest_sip_strategies,
        "feature_ranking": scoring.explain_saved_model,
    }
    for table, job in report_jobs.items():
        standalone_df = job(*standalone_args, model_path, dataset=dataset_path)
        written_df = Table(
            spark, f"{tmp_path}/out/{table}", standalone_df.schema
        ).read()
        assert collect_sorted_rows(written_df) == list(
            map(pytest.approx, collect_sorted_rows(standalone_df))
        )
