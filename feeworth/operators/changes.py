"""Change detection between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeworth.functions.numeric import ColumnOrName
from feeworth.schemas import DATASET_KEY, LABEL


def content_digest(*columns: ColumnOrName) -> Column:
    """Return an aggregate checksum that depends on row values and row count, but not on row order."""
    return F.sum(F.xxhash64(*columns).cast("decimal(28, 0)"))


def _join_old_and_new(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full outer join two snapshots on `key`, packing the non-key columns into the structs `old` and `new`."""
    values = F.struct(*new.drop(*key).columns)
    return old.select(*key, values.alias("old")).join(
        new.select(*key, values.alias("new")), list(key), "full"
    )


def diff_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the changeset from `old` to `new`: inserts, updates, and deletes flagged with `is_deleted`."""
    changed = _join_old_and_new(old, new, key).filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return changed.select(*key, "new.*", F.col("new").isNull().alias("is_deleted"))


def diff_labels(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two model datasets, classifying each row as "inserted", "deleted", "relabelled" or "same_label"."""
    old_label = F.col(f"old.{LABEL}")
    new_label = F.col(f"new.{LABEL}")
    change_type = (
        F.when(old_label.isNull(), "inserted")
        .when(new_label.isNull(), "deleted")
        .when(old_label != new_label, "relabelled")
        .otherwise("same_label")
    )
    return _join_old_and_new(old, new, DATASET_KEY).select(
        "schemecode",
        "quarter",
        change_type.alias("change_type"),
        old_label.alias("old_label"),
        new_label.alias("new_label"),
        "new.net_alpha",
        "new.future_net_alpha",
    )


def mark_labels_unchanged(dataset: DataFrame) -> DataFrame:
    """Return the `diff_labels` output for rows that are known to be unchanged."""
    label_exprs = [
        "'same_label' AS change_type",
        f"{LABEL} AS old_label",
        f"{LABEL} AS new_label",
    ]
    return dataset.selectExpr(
        *DATASET_KEY, *label_exprs, "net_alpha", "future_net_alpha"
    )
