"""Isotonic calibration: a non-decreasing mapping from a model's scores to the observed positive rate.

The pool adjacent violators algorithm (PAVA) reaches the same fit in whatever order blocks are pooled.
Sorted slices are therefore pooled independently, then merged hierarchically in groups of adjacent slices.
Unlike Spark ML's estimator, this fits all models in one job and collects nothing to the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeworth.operators.metrics import score_counts
from feeworth.operators.ranking import range_slices

SLICES_PER_MERGE = 256


def calibrate_scores(
    predictions: DataFrame, slices_per_merge: int = SLICES_PER_MERGE
) -> DataFrame:
    """Return `row_count`, `positives` and the least-squares isotonic `calibrated_prob` per model and distinct score."""
    counts = score_counts(predictions).withColumn(
        "row_count", F.col("positives") + F.col("negatives")
    )
    points = range_slices(
        counts.drop("negatives"), ["model_name", "prediction_prob"]
    ).drop("serial")

    # Each block is keyed by its lowest score and tracks the first and last slice it spans.
    blocks = points.withColumn("last_slice", F.col("slice_no"))
    span = 1
    num_slices = points.rdd.getNumPartitions()
    while True:
        slice_groups = blocks.groupBy("model_name", F.floor(F.col("slice_no") / span))
        blocks = slice_groups.applyInPandas(_pool_adjacent_violators, blocks.schema)
        if span >= num_slices:
            break
        span *= slices_per_merge

    breakpoints = blocks.select(
        "model_name",
        "prediction_prob",
        (F.col("positives") / F.col("row_count")).alias("level"),
        F.explode(F.sequence("slice_no", "last_slice")).alias("slice_no"),
    )
    forward_fill_window = Window.partitionBy("model_name", "slice_no").orderBy(
        "prediction_prob", F.asc_nulls_last("level")
    )
    return (
        points.unionByName(breakpoints, allowMissingColumns=True)
        .withColumn(
            "calibrated_prob",
            F.last("level", ignorenulls=True).over(forward_fill_window),
        )
        .where(F.col("level").isNull())
        .select(
            "model_name", "prediction_prob", "row_count", "positives", "calibrated_prob"
        )
    )


def _pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent blocks until their positive rates strictly increase, using exact integer comparisons."""
    blocks = blocks.sort_values("prediction_prob")
    # Vectorized pre-pass: pool whole runs of clear violators at once. The exact loop below handles the few blocks left.
    while True:
        rates = (blocks["positives"] / blocks["row_count"]).to_numpy()
        is_violator = (rates[1:] < rates[:-1]) | (rates[1:] == 0) | (rates[:-1] == 1)
        starts = np.flatnonzero(np.append(True, ~is_violator))
        if len(starts) > 0.9 * len(blocks):
            break
        totals = {
            name: np.add.reduceat(blocks[name].to_numpy(), starts)
            for name in ("row_count", "positives")
        }
        max_slices = np.maximum.reduceat(blocks["last_slice"].to_numpy(), starts)
        blocks = blocks.iloc[starts].assign(**totals, last_slice=max_slices)

    pooled: list[tuple[int, int, int, int]] = []
    counts = blocks[["row_count", "positives", "last_slice"]].to_numpy().tolist()
    for start, (row_count, positives, last_slice) in enumerate(counts):
        while pooled and pooled[-1][2] * row_count >= positives * pooled[-1][1]:
            start, prev_row_count, prev_positives, _ = pooled.pop()
            row_count = row_count + prev_row_count
            positives = positives + prev_positives
        pooled.append((start, row_count, positives, last_slice))
    starts, row_count, positives, last_slices = map(list, zip(*pooled))
    return blocks.iloc[starts].assign(
        row_count=row_count, positives=positives, last_slice=last_slices
    )
