"""Tests for table storage, CSV round trips and supported input layouts. All malformed test data is synthetic."""

from __future__ import annotations

import csv
import json
from unittest import mock
from urllib.parse import unquote

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from feeworth.data import FundData
from feeworth.errors import InputError
from feeworth.jobs.catalog import ingest_catalog_json
from feeworth.jobs.histories import HISTORIES_SCHEMA, build_master_nav, load_index_files
from feeworth.session import new_scratch_path
from feeworth.sources.index_csv import parse_benchmark_quotes
from feeworth.sources.inputs import read_input
from feeworth.sources.partitioned import Layout, PartitionedTables
from feeworth.sources.scheme_files import SchemeFiles
from feeworth.sources.tables import Table
from tests.awkward_tables import build_history_payload
from tests.helpers import day, make_df, collect_sorted_rows, unreadable, write_files

CODE_NAME_SCHEMA = "code BIGINT, name STRING"
KEYED = Layout("keyed", CODE_NAME_SCHEMA, ["code"], "code DIV 10")
LOG = Layout("log", CODE_NAME_SCHEMA)
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded\t",
    'a,"b"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "a\r\nb\r",
    "#é😀",
    "null",
    "\\N",
]
EDGE_CASE_STRINGS += ['"\0', "\uffff"]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_table_round_trips_edge_case_strings_and_numbers(spark, tmp_path, file_format):
    rows = [
        (i, text, 0.1 * 10 ** (40 - 9 * i), day("2021-03-04"))
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    schema = f"{CODE_NAME_SCHEMA}, amount DOUBLE, due DATE"
    rows.append((99, "", None, None))
    assert (
        collect_sorted_rows(
            Table(spark, str(tmp_path), schema).replace(
                make_df(spark, rows, schema), file_format
            )
        )
        == rows
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, str(tmp_path), CODE_NAME_SCHEMA)
    with pytest.raises(InputError, match="Nothing has been written"):
        table.read()
    table.replace(make_df(spark, [(1, "old")], CODE_NAME_SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "id AS code", "IF(id < 7, 'new', raise_error('lost')) AS name"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, "old")]

    table.replace(make_df(spark, [(2, "new")], CODE_NAME_SCHEMA), "csv")
    assert collect_sorted_rows(table.read()) == [(2, "new")]
    assert f"{tmp_path}/v000001.parquet" in table.versions.superseded()
    assert table.versions.current().path not in table.versions.superseded()


def test_upsert_replaces_or_deletes_all_rows_for_matching_keys(spark, tmp_path):
    tables = PartitionedTables(spark, str(tmp_path))
    batches = [
        [(1, "x", False), (1, "y", False), (2, "x", False), (-30, "x", False)],
        [(1, "z", False), (2, None, True)],
        [(-30, None, True), (4, "x", False), (4, "y", False)],
        [],
    ]
    assert tables.current().read(KEYED).isEmpty()
    for batch_id, changes in enumerate(batches):
        with tables.batch(f"batch{batch_id}") as batch:
            batch.upsert(
                KEYED,
                make_df(spark, changes, f"{CODE_NAME_SCHEMA}, is_deleted BOOLEAN"),
            )
    assert collect_sorted_rows(tables.current().read(KEYED)) == [
        (1, "z"),
        (4, "x"),
        (4, "y"),
    ]
    assert tables.current().tag == "batch3"


def test_upsert_reads_and_writes_only_affected_partitions(spark, tmp_path):
    tables = PartitionedTables(spark, str(tmp_path))
    with tables.batch() as batch:
        batch.replace(KEYED, spark.range(30).selectExpr("id AS code", "'old' AS name"))
    for code in (11, 12):
        with unreadable(
            *tmp_path.glob("*/keyed/part=[02]/*.parquet")
        ), tables.batch() as batch:
            batch.upsert(KEYED, make_df(spark, [(code, "new")], CODE_NAME_SCHEMA))
    assert collect_sorted_rows(tables.current().read(KEYED)) == [
        (x, "new" if x in (11, 12) else "old") for x in range(30)
    ]
    assert [folder.name for folder in tmp_path.glob("v000003*/keyed/part=*")] == [
        "part=1"
    ]
    assert tables.versions.superseded() == [f"{tmp_path}/v000002.parquet"]


def test_batch_commits_atomically_across_tables(spark, tmp_path):
    tables = PartitionedTables(spark, str(tmp_path))
    single_row_df = make_df(spark, [(1, "x")], CODE_NAME_SCHEMA)

    def count_rows(snapshot) -> list[int]:
        return [snapshot.read(table).count() for table in (KEYED, LOG)]

    with pytest.raises(RuntimeError), tables.batch() as batch:
        batch.append(LOG, single_row_df)
        raise RuntimeError
    with tables.batch() as batch:
        batch.upsert(KEYED, batch.append(LOG, single_row_df))
        assert (count_rows(batch), count_rows(tables.current())) == ([1, 1], [0, 0])
    previous_snapshot = tables.current()
    with tables.batch() as batch:
        batch.upsert(KEYED, batch.append(LOG, single_row_df))
    assert (count_rows(previous_snapshot), count_rows(tables.current())) == (
        [1, 1],
        [1, 2],
    )


def test_scheme_files_are_sorted_indexed_by_label_and_overwritten(spark, tmp_path):
    names = {
        7: ' Ünï (L&T), "Q"/{x}[y]%41=#^\'+😀. ',
        107: "long " * 200,
        207: "Plain (A & B)",
    }
    labels = {
        7: "7_ Ünï (L&T), _Q__{x}[y]%41=#^'+😀. ",
        107: f"107_{names[107]}",
        207: "207_Plain (A & B)",
    }
    rows = [
        (code, i, day(f"2021-01-0{3 - i // 2}"), float(i), names[code])
        for code in names
        for i in range(4)
    ]
    master_df = make_df(
        spark,
        rows,
        "schemecode BIGINT, entry_no INT, nav_date DATE, nav DOUBLE, schemename STRING",
    )
    prices_col = F.sort_array(
        F.collect_list(F.struct("nav_date", "entry_no", "nav"))
    ).alias("prices")
    master_df = master_df.groupBy("schemecode", "schemename").agg(prices_col)
    scheme_files = SchemeFiles(spark, str(tmp_path))
    scheme_files.replace(master_df)

    def read_csv_rows(folder):
        return [
            row
            for path in folder.glob("*.csv")
            for row in csv.DictReader(path.read_text("utf-8").splitlines())
        ]

    root = tmp_path / "v000001.csv"
    folder_by_label = {
        row["file_label"]: root / row["folder"]
        for row in read_csv_rows(root / "_labels")
    }
    for code, label in labels.items():
        actual = [
            (row["schemename"], float(row["nav"]))
            for row in read_csv_rows(folder_by_label[label])
        ]
        assert actual == [(names[code], nav) for nav in (2, 3, 0, 1)]
        assert (
            collect_sorted_rows(scheme_files.read_one(label), "schemename")
            == [(names[code],)] * 4
        )
    assert folder_by_label[labels[207]].name == "label=207_Plain (A & B)"
    assert unquote(unquote(folder_by_label[labels[7]].name)) == f"label={labels[7]}"

    scheme_files.replace(master_df.filter("schemecode = 7"))
    assert collect_sorted_rows(scheme_files.read_all(), "schemecode") == [(7,)] * 4


def test_mounted_disk_and_hadoop_writers_produce_identical_scheme_files(
    spark, tmp_path
):
    navs = {
        "2021-03-04": 1e-7,
        "0001-01-01": -0.0,
        "9999-12-31": 123456789.25,
        "1582-10-10": 0.1 + 0.2,
    }
    prices = [
        (day(date), i, nav)
        for i, (date, nav) in enumerate([*navs.items(), ("2021-03-04", -3.0)])
    ]
    histories_df = make_df(
        spark,
        [(code, name, prices) for code, name in enumerate(EDGE_CASE_STRINGS)],
        HISTORIES_SCHEMA,
    )

    def write_and_read_bytes(dir_name: str) -> dict:
        SchemeFiles(spark, str(tmp_path / dir_name)).replace(histories_df)
        return {
            path.parts[-3:-1]: path.read_bytes()
            for path in (tmp_path / dir_name).glob("*/shelf=*/*/*")
        }

    with mock.patch.object(DataFrameWriter, "partitionBy", side_effect=AssertionError):
        mounted_files = write_and_read_bytes("it's 100% mounted")
    with mock.patch("feeworth.sources.files.mounted_path", return_value=None):
        assert mounted_files == write_and_read_bytes("store")
    assert len(mounted_files) == len(EDGE_CASE_STRINGS)


def test_header_matching_ignores_case_whitespace_and_order(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "scheme_catalog.csv": ' SchemeName,ISIN,Extra,schemeCode ,LISTING_NO\n"A, B",,x,5,1\n'
        },
    )
    assert collect_sorted_rows(read_input(spark, str(tmp_path), "scheme_catalog")) == [
        (1, 5, "A, B", None)
    ]


def test_error_message_names_missing_input_or_columns(spark, tmp_path):
    write_files(tmp_path, {"cash_flows.csv": "flow_id,portfolio_id,flow_date\n"})
    with pytest.raises(InputError, match=r"\['amount'\] are missing"):
        read_input(spark, str(tmp_path), "cash_flows")
    with pytest.raises(InputError, match="Input nav_feed is missing"):
        read_input(spark, str(tmp_path), "nav_feed")


def test_ingests_catalog_pages_from_folder(spark, tmp_path):
    pages = {
        "catalog_pages/b.json": '[{"schemeCode": 2},\n{"schemeCode": 3}]',
        "catalog_pages/a.json": '\ufeff[{"isin": "X"}]',
    }
    write_files(tmp_path, pages)
    entries_df = ingest_catalog_json(spark, str(tmp_path))
    assert collect_sorted_rows(entries_df, "page_id", "entry_no", "schemecode") == [
        (1, 0, None),
        (2, 0, 2),
        (2, 1, 3),
    ]

    write_files(tmp_path, {"catalog_pages/c.json": "[{"})
    with pytest.raises(InputError, match="c.json is not a valid JSON array"):
        ingest_catalog_json(spark, str(tmp_path))


def test_builds_master_table_from_raw_downloads(spark, tmp_path):
    catalog = [
        {"schemeCode": code, "schemeName": f"A Value {plan} Growth"}
        for code, plan in enumerate(["", "Direct"])
    ]
    downloads = {
        "scheme_catalog/all.json": json.dumps(catalog),
        "nav_payloads/2021-01/1.json": build_history_payload({day("2021-01-01"): 9.0}),
        "nav_payloads/2021-02/1.json": build_history_payload(
            {day("2021-01-01"): 10.0, day("2021-01-02"): 15.0}
        ),
    }
    write_files(tmp_path, downloads)
    master_df = build_master_nav(spark, str(tmp_path))
    assert collect_sorted_rows(master_df, "schemecode", "nav", "daily_return") == [
        (1, 10.0, None),
        (1, 15.0, 0.5),
    ]


def test_reads_nav_feed_from_price_csvs(spark, tmp_path):
    csv_files = {
        "nav_feed/a.csv": 'Date,NAV,schemecode,schemename\n2021-01-05,3,7,"A, B"\n2021-01-04,2,7,"A, B"\n',
        "nav_feed/b.csv": "Date,NAV,schemecode,schemename\n2021-01-05,2.5,7,\n2021-01-04,,7,\n",
    }
    write_files(tmp_path, csv_files)
    assert collect_sorted_rows(
        FundData(spark, str(tmp_path)).returns(), "nav", "daily_return"
    ) == [(2, None), (2.5, 0.25)]


def test_price_csv_keeps_last_duplicate_and_skips_malformed_rows(spark, tmp_path):
    lines = [
        "date,nav,schemecode",
        "2021-01-04,100,7",
        "2021-01-04,10,7",
        "2021-01-05,N.A.,7",
        "soon,5,7",
    ]
    write_files(tmp_path, {"nav_feed/a.csv": "\n".join(lines)})
    assert collect_sorted_rows(
        FundData(spark, str(tmp_path)).prices(), "nav_date", "nav"
    ) == [(day("2021-01-04"), 10)]


def test_loads_index_files_from_folder_and_reports_rejected_files(spark, tmp_path):
    csv_files = {
        "index_files/Broad 50/2020.csv": "Date,Close\n2020-12-30,1\n2020-12-31,7",
        "index_files/Broad 50/2021.csv": "Price,Trade Date\n2,12/31/2020",
        "index_files/Mid/all.csv": "Day,Close\n2020-12-31,7",
    }
    write_files(tmp_path, csv_files)
    loaded_df = load_index_files(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_sorted_rows(
        loaded_df, "index_name", "close_value", "index_return"
    ) == [("Broad 50", 1, None), ("Broad 50", 2, 1)]
    rejected_df = spark.read.csv(f"{tmp_path}/out/rejected_index_files/*", header=True)
    assert collect_sorted_rows(rejected_df, "index_name", "verdict") == [
        ("Mid", "missing_column")
    ]


def test_infers_benchmark_csv_layout(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "index_quotes/market.csv": 'Open,CLOSE ,Date\n1,"1,500",02-Jan-2020\n1,"1,000",01-Jan-2020'
        },
    )
    benchmark_df = FundData(spark, str(tmp_path)).benchmark()
    assert collect_sorted_rows(benchmark_df, "close_value", "benchmark_return") == [
        (1_000, None),
        (1_500, 0.5),
    ]


def test_ambiguous_close_columns_require_explicit_header(spark):
    index_files_df = make_df(
        spark, [(1, "Market", "Date,Close,Adj Close\n2020-01-01,1,2")], "index_files"
    )
    with pytest.raises(InputError, match="ambiguous_column"):
        parse_benchmark_quotes(index_files_df)
    assert collect_sorted_rows(
        parse_benchmark_quotes(index_files_df, close_header="adj close"), "close_text"
    ) == [("2",)]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path
    assert second_path.startswith(checkpoint_dir)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        new_scratch_path(mock_spark)
