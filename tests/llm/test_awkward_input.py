"""Test every operator and pipeline stage on nulls, unusual text, duplicates, empty input and column name conflicts."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feeworth.llm import (
    decontamination,
    language,
    licenses,
    packing,
    personal_data,
    quality,
    sharding,
    simhash,
)
from feeworth.llm.corpus import TABLE_SCHEMAS
from feeworth.llm.manifest import build_manifest, verify_documents
from feeworth.llm.minhash import similar_groups
from feeworth.llm.queries import default_tokenizer_path
from feeworth.llm.substrings import remove_repeats
from feeworth.llm.toxicity import score_toxicity
from feeworth.llm.toxicity_training import fit_toxicity
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.texts import generate_text

ROWS = [
    (1, None, "north", "web", None),
    (2, "", None, "web", 0),
    (3, " \t\n", "north", None, 3),
    (4, generate_text(4, 60), "north", "web", 1),
    (4, generate_text(4, 60), "north", "web", 1),
    (4, generate_text(5, 60), "north", "web", 1),
    (-5, "\x00 😀 \u2028 ß", "east", "web", 7),
    (6, generate_text(0, 1000) + " and then once more" * 120_000, "north", "web", 1),
    (None, generate_text(7, 60), "south", "web", 1),
    (None, None, None, None, None),
]
CONFLICTING_COLUMNS = """doc digest hash slot entry row found page shard Score lang_pred fingerprint bucket first count anchor
    shared start words lines group kept license spans lane turn ids toxic n_words salt a.b node size leaf""".split()

OPERATORS = {
    "sharding": lambda docs: sharding.assign_shards(docs, 1000),
    "language": lambda docs: language.identify_languages(
        docs, language.fit_language_model(docs)
    ),
    "packing": lambda docs: packing.pack_documents(
        docs, default_tokenizer_path()
    ).filter("start = 0"),
    "decontamination": lambda docs: decontamination.build_contamination_report(
        docs,
        docs.filter("doc_id IS DISTINCT FROM 6").withColumnRenamed("doc_id", "item_id"),
    ),
    "quality": lambda docs: quality.quality_verdicts(docs).select("doc.doc_id", "kept"),
    "personal_data": lambda docs: personal_data.find_personal_data(
        docs, personal_data.starter_model()
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, docs.withColumn("toxic", docs.doc_id % 3))
    ),
    "simhash": simhash.near_duplicate_groups,
    "substrings": remove_repeats,
    "licenses": licenses.scan_licenses,
    "minhash": similar_groups,
    "manifest": lambda docs: verify_documents(build_manifest(docs), docs),
}

# Each operator's documented behavior, as a SQL expression and its expected value per row of ROWS. `...` is a wildcard.
EXPECTED_VALUES = {
    "sharding": ("doc_bytes", [len((text or "").encode()) + 8 for _, text, *_ in ROWS]),
    "language": ("lang_pred = 'und' AND score = 0", [True] * 3 + [False] * 6 + [True]),
    "packing": ("doc_tokens = 1", [True, True, ...] + [False] * 6 + [True]),
    "decontamination": (
        "contaminated",
        [False] * 3 + [True] * 3 + [False, False, True, False],
    ),
    "quality": ("kept", [False] * 3 + [True] * 3 + [False, False, ..., False]),
    "personal_data": ("size(spans)", [0] * 10),
    "toxicity": ("n_tokens", [0, 0, 0, 60, 60, 60, 1, 481_000, 60, 0]),
    "simhash": ("component_id", [1, 1, 1, 4, 4, 4, -5, 6, None, 1]),
    "substrings": ("n_words", [0, 0, 0, 60, 60, 60, 4, 481_000, 60, 0]),
    "licenses": (
        f"canonical_sha256 = '{hashlib.sha256().hexdigest()}'",
        [True] * 3 + [False] * 6 + [True],
    ),
    "minhash": ("component_id", [1, 2, 3, 4, 4, 4, -5, 6, None, None]),
    "manifest": ("verified", [True] * 10),
}


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    make_df(spark, ROWS, TABLE_SCHEMAS["documents"]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    ).write.parquet(path)
    return spark.read.parquet(path)


def collect_doc_ids(df) -> list:
    return sorted(df.toArrow()["doc_id"].to_pylist(), key=str)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_expected_value_for_each_row(awkward, name):
    expected_df, (expression, expected_values) = (
        awkward.distinct() if name == "licenses" else awkward
    ), EXPECTED_VALUES[name]
    result_df = OPERATORS[name](awkward)
    actual_rows = collect_sorted_rows(
        result_df.selectExpr("doc_id", f"{expression} AS value")
    )
    assert sorted((doc_id for doc_id, _ in actual_rows), key=str) == collect_doc_ids(
        expected_df
    )
    assert {
        (row[0], value)
        for row, value in zip(ROWS, expected_values, strict=True)
        if value is not ...
    } <= set(actual_rows)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(awkward, name):
    assert collect_doc_ids(OPERATORS[name](awkward.filter("doc_id = 99"))) == []


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_table_with_only_null_or_empty_text(awkward, name):
    assert collect_doc_ids(OPERATORS[name](awkward.filter("doc_id IN (1, 2)"))) == [
        1,
        2,
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_clean_rows_and_schema(spark, awkward, small_dir, name, stage):
    result_df = stage(spark, awkward, small_dir)
    if name == "packing":
        assert collect_doc_ids(result_df.filter("start = 0")) == collect_doc_ids(
            awkward
        )
    else:
        expected_rows = (
            [ROWS[i] for i in (0, 3, 5, 6, 7, 8)] if name == "near_duplicates" else ROWS
        )
        assert result_df.dtypes == awkward.dtypes
        assert collect_sorted_rows(result_df, "doc_id", "text") == collect_sorted_rows(
            make_df(spark, expected_rows, TABLE_SCHEMAS["documents"]), "doc_id", "text"
        )
    assert stage(spark, awkward.filter("doc_id = 99"), small_dir).collect() == []
