"""Queries that run each operator with default settings on a directory's `documents` and return one row per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.llm.conversations import repair_conversations, extract_repaired_turns
from feeworth.llm.corpus import in_fold, read_table
from feeworth.llm.decontamination import BenchmarkIndex, build_contamination_report
from feeworth.llm.language import fit_language_model, identify_languages
from feeworth.llm.licenses import scan_licenses
from feeworth.llm.manifest import build_manifest, build_inclusion_proofs
from feeworth.llm.minhash import SimilarityConfig, similar_groups
from feeworth.llm.packing import pack_documents
from feeworth.llm.personal_data import BASE_PATTERNS, find_personal_data, starter_model
from feeworth.llm.quality import quality_verdicts
from feeworth.llm.sharding import write_shards
from feeworth.llm.simhash import near_duplicate_groups
from feeworth.llm.substrings import remove_repeats
from feeworth.llm.toxicity import REJECT_THRESHOLD, ToxicityModel, score_toxicity
from feeworth.llm.toxicity_training import fit_toxicity
from feeworth.session import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"

# Brute-force DuckDB SQL equivalent of `repeated_passages` that compares all word windows.
REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM numbered
), judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS again
    FROM windows
), marked AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def default_tokenizer_path() -> str:
    """Return the path of the tokenizer file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the `labels` table, holding out a third of the labels for evaluation."""
    train_labels_df = read_table(spark, input_dir, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return fit_toxicity(read_table(spark, input_dir, "documents"), train_labels_df)


def document_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards of at most 64 MB and read back each document's shard assignment."""
    sharded_df = write_shards(
        read_table(spark, input_dir, "documents"), output_dir or new_scratch_path(spark)
    )
    return sharded_df.select("doc_id", "shard", "shard_depth", "doc_bytes")


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus; the rest is marked `held_out`."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def packed_sequences(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's location and token ID checksum."""
    chunks_df = pack_documents(
        read_table(spark, input_dir, "documents"),
        tokenizer_path or default_tokenizer_path(),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the `benchmark` item classes found in each document, even with different numbers, names or units.

    Each class's items are written to `class_members`, and items too short to match to `unchecked_items`.
    """
    index = BenchmarkIndex.of(read_table(spark, input_dir, "benchmark"))
    report_dir = output_dir or new_scratch_path(spark)
    index.members().write.parquet(f"{report_dir}/class_members")
    index.unchecked_items().write.parquet(f"{report_dir}/unchecked_items")
    return build_contamination_report(read_table(spark, input_dir, "documents"), index)


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results_df = quality_verdicts(read_table(spark, input_dir, "documents"))
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results_df.select(
        "doc.doc_id", *metric_columns, "base_failed", "kept", failed_rules
    )


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans as "kind:start:end", with counts and a digest of the regex matches."""

    def format_spans(column_name: str) -> Column:
        return F.array_join(
            F.transform(
                column_name,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    spans_df = find_personal_data(
        read_table(spark, input_dir, "documents"), starter_model()
    )
    digest = F.sha2(format_spans("base_spans"), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_base_spans, BASE_PATTERNS),
        digest,
        format_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity probability from `toxicity_model` and whether it meets the reject threshold."""
    scored_df = score_toxicity(
        read_table(spark, input_dir, "documents"), toxicity_model(spark, input_dir)
    )
    predicted = (F.col("score") >= REJECT_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        predicted,
        "n_hits",
        "n_misspelt",
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest ID in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, input_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a digest of the remaining words."""
    # Most whitespace is already a single space, so the pattern skips that case.
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated_df = remove_repeats(read_table(spark, input_dir, "documents"))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the license that each document matches as a whole, if any, and all licenses it declares."""
    licenses_df = scan_licenses(read_table(spark, input_dir, "documents"))
    return licenses_df.withColumn("licenses", F.array_join("licenses", ","))


def repaired_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the turns of all `conversations` after the minimum-cost edits that make user and assistant alternate."""
    return extract_repaired_turns(
        repair_conversations(read_table(spark, input_dir, "conversations"))
    )


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents at a word-bigram similarity threshold of 0.8 and report which ones are kept."""
    return similar_groups(
        read_table(spark, input_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def corpus_manifest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus's Merkle manifest and build each document's inclusion proof from the written files."""
    manifest = build_manifest(read_table(spark, input_dir, "documents"))
    return build_inclusion_proofs(manifest.write(output_dir or new_scratch_path(spark)))


def _is_toxicity_holdout() -> Column:
    return in_fold(1, 3)
