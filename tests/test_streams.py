"""Tests that streaming jobs match the reference queries regardless of arrival order, failures and restarts."""

from __future__ import annotations

import random
import shutil
from contextlib import nullcontext

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from feeworth.errors import InputError
from feeworth.streaming import fetches, predictions, prices
from tests import awkward_tables
from tests.helpers import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_query,
    stop_at_output,
    unreadable,
    write_input,
)

STREAMS = [
    (fetches.stream_payload_ingest, "nav_payloads", "fetched_prices"),
    (predictions.stream_model_metrics, "prediction_log", "model_metrics"),
    (prices.stream_quarter_snapshots, "nav_feed", "quarter_snapshots"),
    (prices.stream_rolling_risk, "nav_feed", "current_risk"),
    (prices.stream_plan_price_ratio, "nav_feed", "price_ratios"),
    (prices.stream_fund_scores, "nav_feed", "current_scores"),
    (prices.stream_feed_lateness, "nav_feed", "feed_lateness"),
]


def copy_inputs_without(input_name, awkward_dir, tmp_path):
    return shutil.copytree(
        awkward_dir, tmp_path / "in", ignore=shutil.ignore_patterns(f"{input_name}.*")
    )


@pytest.mark.parametrize(("job", "source", "table"), STREAMS)
def test_handles_out_of_order_input_and_mid_batch_failures(
    spark, awkward_dir, tmp_path, job, source, table
):
    input_dir = copy_inputs_without(source, awkward_dir, tmp_path)
    rows = getattr(awkward_tables, source)()
    random.Random(1).shuffle(rows)
    job_args = spark, str(input_dir), str(tmp_path / "out")

    write_input(input_dir, source, rows[0::3], part="first")
    write_input(input_dir, source, rows[1::3], part="second")
    with stop_at_output(f"{table}/v000002"):
        job(*job_args)
    with stop_at_output(f"{table}/v000003", published=True):
        job(*job_args)
    write_input(input_dir, source, rows[2::3], part="third")

    assert_same_rows(job(*job_args), run_reference_query(job.__name__, input_dir))
    assert len(list(tmp_path.glob(f"out/{table}/*/_PUBLISHED"))) == 3


def test_removes_scheme_when_correction_invalidates_last_valid_quarter(
    spark, awkward_dir, tmp_path
):
    input_dir = copy_inputs_without("nav_feed", awkward_dir, tmp_path)
    days = awkward_tables.WEEKDAYS[:300]
    job_args = spark, str(input_dir), str(tmp_path / "out")
    history = [
        (1, date, nav, awkward_tables.publish_timestamp(date))
        for date, nav in awkward_tables.random_walk(1, days).items()
    ]
    write_input(
        input_dir, "nav_feed", awkward_tables.with_row_numbers(history), part="history"
    )
    assert collect_sorted_rows(
        prices.stream_fund_scores(*job_args), "schemecode", "nav_date"
    ) == [(1, days[-1])]

    write_input(
        input_dir,
        "nav_feed",
        [(999, 1, days[200], 0.0, awkward_tables.publish_timestamp(days[-1]))],
        part="correction",
    )
    assert prices.stream_fund_scores(*job_args).isEmpty()


def test_scoring_reads_history_only_when_correction_invalidates_recent_prices(
    spark, awkward_dir, tmp_path
):
    input_dir = copy_inputs_without("nav_feed", awkward_dir, tmp_path)
    days = awkward_tables.WEEKDAYS[:700]
    published_at = awkward_tables.publish_timestamp(days[-1])
    history = [
        (i, 1, *price, published_at)
        for i, price in enumerate(awkward_tables.random_walk(1, days).items())
    ]

    def ingest_and_verify(part: str, rows: list[tuple], may_read_history: bool) -> None:
        write_input(input_dir, "nav_feed", rows, part)
        with (
            nullcontext()
            if may_read_history
            else unreadable(*tmp_path.glob("out/*/*/scored_prices/*/*.parquet"))
        ):
            scores_df = prices.stream_fund_scores(
                spark, str(input_dir), str(tmp_path / "out")
            )
        assert_same_rows(
            scores_df, run_reference_query("stream_fund_scores", input_dir)
        )
        assert scores_df.count() == 1

    ingest_and_verify("history", history[:698], may_read_history=True)
    ingest_and_verify(
        "next_day",
        [history[698], (900, 1, days[3], 7.0, published_at)],
        may_read_history=False,
    )
    ingest_and_verify(
        "spoilt", [(901, 1, days[600], 0.0, published_at)], may_read_history=True
    )
    ingest_and_verify("day_after", history[699:], may_read_history=False)


def test_ignores_stale_late_fetch_and_quarantines_invalid_payloads(spark, tmp_path):
    job_args = (spark, str(tmp_path), str(tmp_path / "out"))
    payloads = awkward_tables.nav_payloads()
    older, newer = (payload for payload in payloads if payload[1] == 3)
    for part, rows in {"first": [newer], "second": [older, payloads[-1]]}.items():
        write_input(tmp_path, "nav_payloads", rows, part)
        assert fetches.stream_payload_ingest(*job_args).isEmpty()
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/out/fetched_prices/*/quarantine/part=0"
    )
    assert collect_sorted_rows(quarantine_df, "payload", "verdict") == [
        ("{}", "no_data")
    ]


def test_single_file_source_raises_if_modified_after_stream_starts(spark, tmp_path):
    job_args = (spark, str(tmp_path), str(tmp_path / "out"))
    log_rows = awkward_tables.prediction_log()
    write_input(tmp_path, "prediction_log", log_rows[:30])
    assert collect_sorted_rows(
        predictions.stream_model_metrics(*job_args)
    ) == collect_sorted_rows(predictions.stream_model_metrics(*job_args))
    write_input(tmp_path, "prediction_log", log_rows)
    with pytest.raises(InputError, match="changed after streaming began"):
        predictions.stream_model_metrics(*job_args)


def test_folder_source_reads_recursively_allows_deletes_and_rejects_modifications(
    spark, awkward_dir, tmp_path
):
    input_dir = copy_inputs_without("prediction_log", awkward_dir, tmp_path)
    log_rows = awkward_tables.prediction_log()
    job_args = (spark, str(input_dir), str(tmp_path / "out"))
    expected = run_reference_query("stream_model_metrics", awkward_dir)
    (input_dir / "prediction_log.parquet/2024/11").mkdir(parents=True)
    write_input(input_dir, "prediction_log", log_rows[:30], part="first")
    write_input(input_dir, "prediction_log", log_rows[30:], part="2024/11/second")
    assert_same_rows(predictions.stream_model_metrics(*job_args), expected)

    (input_dir / "prediction_log.parquet/first.parquet").unlink()
    assert_same_rows(predictions.stream_model_metrics(*job_args), expected)

    write_input(input_dir, "prediction_log", log_rows[31:], part="2024/11/second")
    for _ in range(2):
        with pytest.raises(
            InputError, match="2024/11/second.parquet changed after streaming began"
        ):
            predictions.stream_model_metrics(*job_args)


def test_stored_scores_refresh_when_benchmark_or_model_changes(
    spark, awkward_dir, tmp_path
):
    input_dir = copy_inputs_without("nav_feed", awkward_dir, tmp_path)
    days = awkward_tables.WEEKDAYS[:700]
    history = [
        (1, date, nav, awkward_tables.publish_timestamp(date))
        for date, nav in awkward_tables.random_walk(1, days).items()
    ]
    write_input(
        input_dir, "nav_feed", awkward_tables.with_row_numbers(history), part="history"
    )
    quotes, trees = (
        pq.read_table(input_dir / f"{name}.parquet")
        for name in ("index_quotes", "saved_trees")
    )

    def overwrite_and_score(input_name: str, table: pa.Table) -> tuple:
        pq.write_table(table, input_dir / f"{input_name}.parquet")
        scores = prices.stream_fund_scores(
            spark, str(input_dir), str(tmp_path / "out")
        ).toArrow()
        assert_same_rows(scores, run_reference_query("stream_fund_scores", input_dir))
        return tuple(scores.to_pylist()[0].values())

    results = [
        overwrite_and_score(
            "index_quotes", quotes.filter(pc.field("trade_date") < days[690])
        )
    ]
    with unreadable(*tmp_path.glob("out/*/*/scored_prices/*/*.parquet")):
        results.append(overwrite_and_score("index_quotes", quotes))
    results.append(
        overwrite_and_score(
            "index_quotes", quotes.filter(~pc.field("trade_date").isin(days[600:610]))
        )
    )
    results.append(overwrite_and_score("saved_trees", trees[:1]))
    assert len(set(results)) == 4


def test_stored_ratios_refresh_when_catalog_changes(spark, awkward_dir, tmp_path):
    input_dir = copy_inputs_without("nav_feed", awkward_dir, tmp_path)
    write_input(input_dir, "nav_feed", awkward_tables.nav_feed(), part="all")
    catalog = pq.read_table(input_dir / "scheme_catalog.parquet")
    regular_codes = sorted(
        set(
            run_reference_query("stream_plan_price_ratio", input_dir)[
                "regular_code"
            ].to_pylist()
        )
    )
    assert len(regular_codes) > 1

    for removed_code in (regular_codes[0], regular_codes[-1]):
        pq.write_table(
            catalog.filter(pc.field("schemecode") != removed_code),
            input_dir / "scheme_catalog.parquet",
        )
        ratios_df = prices.stream_plan_price_ratio(
            spark, str(input_dir), str(tmp_path / "out")
        )
        assert_same_rows(
            ratios_df, run_reference_query("stream_plan_price_ratio", input_dir)
        )
