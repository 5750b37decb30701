"""Splits the model dataset into train and test sets deterministically, by row position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeworth.operators.ranking import is_in_top_share, with_position
from feeworth.session import materialize_with_metrics

TRAIN_SHARE = 0.8

# Scheme order holds out different funds over the same dates. Time order holds out the latest dates.
SCHEME_ORDER = ("schemecode", "nav_date")
TIME_ORDER = ("nav_date", "schemecode")
LINE_ORDER = ("line_no",)


def ordered_split(
    dataset: DataFrame,
    order_by: Sequence[str] | None = None,
    train_share: float = TRAIN_SHARE,
    row_count: int = 0,
) -> DataFrame:
    """Add each row's `position` under `order_by`, and `split`: "train" for the first `train_share`, else "test".

    By default, a supplied dataset (one with `line_no`) keeps its line order, and any other uses scheme order.
    Pass `row_count` for potentially large datasets so that the sort runs in slices of bounded size.
    """
    order_by = order_by or (
        LINE_ORDER if "line_no" in dataset.columns else SCHEME_ORDER
    )
    split = F.when(is_in_top_share(train_share), "train").otherwise("test")
    ranked = with_position(
        dataset.drop("position", "split"), order_by, row_count=row_count
    )
    return ranked.withColumn("split", split).drop("group_size")


def is_training_row() -> Column:
    """Return whether the row is in the training set. Requires the `split` column from `ordered_split`."""
    return F.col("split") == "train"


def with_scheme_and_time_splits(
    dataset: DataFrame, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Return each row's position and train/test assignment under both scheme order and time order."""
    df, metrics = materialize_with_metrics(
        dataset.select("schemecode", "quarter", "nav_date"), count=F.count("*")
    )
    for prefix, order_by in (("scheme", SCHEME_ORDER), ("time", TIME_ORDER)):
        renames = {"position": f"{prefix}_position", "split": f"{prefix}_split"}
        df = ordered_split(
            df, order_by, train_share, metrics["count"]
        ).withColumnsRenamed(renames)
    return df
