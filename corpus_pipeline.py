"""Five-stage pipeline that turns raw documents into packed training sequences. Each stage reads the previous output.

Every stage except the last preserves its input columns, including extra ones. Null or empty texts
are treated as non-toxic, uncontaminated, free of personal data, and duplicates of one another.
No stage truncates long texts; packing splits them across as many sequences as needed.
Ties follow each operator's rules: a toxicity score equal to the threshold is rejected, each duplicate
group keeps its smallest id, and identical rows collapse to one. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.llm.corpus import read_table, stored
from feeworth.llm.decontamination import drop_contaminated
from feeworth.llm.packing import pack_documents
from feeworth.llm.personal_data import redact_personal_data, starter_model
from feeworth.llm.queries import default_tokenizer_path, toxicity_model
from feeworth.llm.simhash import drop_near_duplicates
from feeworth.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash similarity, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with its entity type and update `n_chars` for modified texts."""
    return redact_personal_data(docs, starter_model())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning one row per chunk with its token ids and their checksum."""
    return pack_documents(docs, default_tokenizer_path()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
