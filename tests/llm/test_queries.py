"""Test the queries and the end-to-end pipeline on the sample corpus."""

from __future__ import annotations

import hashlib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feeworth.llm import __main__ as command_line
from feeworth.llm import queries
from feeworth.llm.corpus import read_table, stored
from feeworth.llm.licenses import scan_licenses
from feeworth.llm.quality import measure_texts, quality_verdicts
from tests.helpers import assert_same_rows, collect_sorted_rows


def test_repeated_passages_match_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).where("held_out")
    joined_df = predictions_df.join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        joined_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.98
    )


def test_toxicity_f1_score_on_held_out_documents(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir).where("held_out")
    outcomes = collect_sorted_rows(
        scores_df.join(read_table(spark, medium_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    true_positives = outcomes.count((1, 1))
    misclassified = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + misclassified) > 0.9


def test_base_digest_covers_rule_based_pii_spans(spark, small_dir):
    rows = queries.personal_data_spans(spark, small_dir).collect()
    rule_only_rows = [
        row
        for row in rows
        if row.spans.count(":")
        == 2 * (row.n_email + row.n_ip + row.n_card + row.n_phone)
    ]
    assert any(row.spans for row in rule_only_rows)
    assert all(
        row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for row in rule_only_rows
    )


@pytest.mark.parametrize("operator", [measure_texts, quality_verdicts, scan_licenses])
def test_quality_and_license_plans_have_no_python_udfs_or_cross_joins(
    spark, small_dir, capsys, operator
):
    operator(read_table(spark, small_dir, "documents")).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "RDD", "Cartesian", "NestedLoop")
    )


def test_cli_writes_shards_and_shard_assignments(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["document_shards", "--input", small_dir, "--output", str(tmp_path)]
    )
    shards_df, assignments_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("shards", "document_shards")
    )
    assert collect_sorted_rows(shards_df, "doc_id", "text") == collect_sorted_rows(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        assignments_df, "doc_id", "shard"
    ) == collect_sorted_rows(shards_df, "doc_id", "shard")


def test_each_pipeline_stage_takes_effect(spark, small_dir):
    tables = [read_table(spark, small_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(stored(stage(spark, tables[-1], small_dir)))
    raw, non_toxic, deduplicated, decontaminated, masked = (
        dict(collect_sorted_rows(table, "doc_id", "text")) for table in tables[:-1]
    )
    benchmark_items = [
        text
        for _, text in collect_sorted_rows(read_table(spark, small_dir, "benchmark"))
    ]

    assert (
        raw.items() > non_toxic.items() > deduplicated.items() > decontaminated.items()
    )
    assert len(set(deduplicated.values())) == len(deduplicated) and len(
        decontaminated
    ) > 0.7 * len(raw)
    assert not any(
        item in text for item in benchmark_items for text in decontaminated.values()
    )
    assert masked.keys() == decontaminated.keys() and masked != decontaminated
    assert not any("@" in text for text in masked.values())
    assert collect_sorted_rows(tables[-1].where("start = 0"), "doc_id") == [
        (doc_id,) for doc_id in sorted(masked)
    ]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, small_dir)
    ) == collect_sorted_rows(tables[-1])


def test_stored_cleans_up_only_its_own_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    stored_df = stored(spark.range(100).repartition(3))
    assert list_shuffle_files() <= files_before
    repartitioned_df = stored_df.repartition(2)
    assert (
        len(repartitioned_df.collect()) == 100 and list_shuffle_files() - files_before
    )
