"""Corpus table schemas, and helpers for joining results back to their source documents."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.operators.balance import salted_join, with_join_hint
from feeworth.session import new_scratch_path

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_LOOKUP_ROWS = 200_000
MAX_ROWS_PER_ID = 32

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{folder.rstrip('/')}/{name}.parquet"
    )


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def document_key() -> Column:
    """Return `doc`, a null-safe join key of `doc_id` and a text hash that distinguishes rows sharing an id."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("doc")


def in_fold(fold_index: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold_index`. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold_index)


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except `names`, matched case-insensitively as Spark does."""
    excluded = {name.lower() for name in names}
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in rows.columns
        if name.lower() not in excluded
    ]


def stored(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` as Parquet in shared scratch storage and read it back, so that it survives executor loss.

    Upstream shuffle files are then cleaned up, so a long job needs disk space for only one step at a time.
    Cleanup is enabled in a cloned session, so concurrent queries are unaffected.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession)
    cleanup_session = spark._jsparkSession.cloneSession()
    cleanup_session.conf().set(_SHUFFLE_CLEANUP_CONF, "true")
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    DataFrame(
        dataset_class.ofRows(cleanup_session, rows._jdf.logicalPlan()), spark
    ).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow, checkpointed lookup table: broadcast it if its row count is small, otherwise use a salted join."""
    if lookup_df.count() <= MAX_LOOKUP_ROWS:
        return fact_df.join(F.broadcast(lookup_df), key, how)
    return salted_join(stored(fact_df), lookup_df, key, spread_by, how)


def select_documents(
    docs: DataFrame, listed: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep documents whose `document_key` is in the `doc` column of `listed`, or exclude them with "left_anti"."""
    join_key = temp_column_name()
    return docs.join(
        listed.select(F.col("doc").alias(join_key)),
        document_key() == F.col(join_key),
        how,
    )


def split_skewed_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `doc_id` (including null) occurs at most MAX_ROWS_PER_ID times, and the skewed rest.

    Ids are normally unique, but a missing or default id can cover much of a corpus. Those rows must be
    pre-aggregated or salted before any shuffle by document. Skew detection reads only the id column.
    """
    join_key = temp_column_name()
    doc_id = F.struct(F.col("doc_id").alias("id"))
    skewed_ids_df = stored(
        docs.groupBy(doc_id.alias(join_key))
        .count()
        .filter(F.col("count") > MAX_ROWS_PER_ID)
        .select(join_key)
    )
    if skewed_ids_df.isEmpty():
        return docs, docs.filter(F.lit(False))
    skewed_ids_df = with_join_hint(skewed_ids_df)
    return docs.join(skewed_ids_df, doc_id == F.col(join_key), "left_anti"), docs.join(
        skewed_ids_df, doc_id == F.col(join_key), "left_semi"
    )
