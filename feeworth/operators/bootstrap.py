"""Confidence intervals for ROC AUC, using a Poisson bootstrap over schemes.

A scheme's resample weight is derived from a hash of its code, so tasks need no coordination and no rows
are replicated. Rows are sorted by score once, with heavily tied scores split across tasks. Each sorted block
is aggregated for all resamples, and only those partial aggregates are shuffled to count cross-block pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeworth.operators.balance import cpu_bound_partition_count

BLOCK_ROWS = 200_000
DRAW_BITS = 16
ORIGINAL_SAMPLE = 0

# `margin` is the weight of concordant positive-negative pairs minus the weight of discordant pairs.
_TALLIES_SCHEMA = "model_name STRING, resample INT, from_score DOUBLE, positives DOUBLE, negatives DOUBLE, margin DOUBLE"


def auc_interval(
    predictions: DataFrame,
    resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Return the `schemes` count, exact `roc_auc`, and `auc_low` and `auc_high` bounds per model with both classes.

    Whole schemes are resampled (a cluster bootstrap), because rows of the same scheme are not independent.
    """
    hashes = {
        "scheme_hash": F.xxhash64("schemecode"),
        "row_hash": F.xxhash64(*predictions.columns),
    }
    sort_keys = ["model_name", "prediction_prob"]
    tallies = (
        predictions.withColumns(hashes)
        .repartitionByRange(
            cpu_bound_partition_count(predictions), *sort_keys, "row_hash"
        )
        .sortWithinPartitions(*sort_keys)
        .select(*sort_keys, "scheme_hash", "outcome")
        .mapInPandas(
            partial(_tally_partition, resamples=resamples, seed=seed), _TALLIES_SCHEMA
        )
    )

    # The range frame includes runs with the same score. Tied pairs appear in both terms and cancel, as they should.
    cumulative_window = Window.partitionBy("model_name", "resample").orderBy(
        "from_score"
    )
    concordant = F.col("positives") * F.sum("negatives").over(cumulative_window)
    discordant = F.col("negatives") * F.sum("positives").over(cumulative_window)
    resample_aucs = (
        tallies.withColumn("margin", F.col("margin") + concordant - discordant)
        .groupBy("model_name", "resample")
        .agg(
            (
                0.5
                + F.try_divide(
                    F.sum("margin"), 2 * F.sum("positives") * F.sum("negatives")
                )
            ).alias("area")
        )
    )

    is_original = F.col("resample") == ORIGINAL_SAMPLE
    tail_prob = (1 - confidence) / 2
    bounds = F.percentile(
        F.when(~is_original, F.col("area")), [tail_prob, 1 - tail_prob]
    )
    intervals = resample_aucs.groupBy("model_name").agg(
        F.max(F.when(is_original, F.col("area"))).alias("roc_auc"),
        bounds[0].alias("auc_low"),
        bounds[1].alias("auc_high"),
    )
    scheme_counts = predictions.groupBy("model_name").agg(
        F.count_distinct("schemecode").alias("schemes")
    )
    return scheme_counts.join(intervals.dropna(subset="roc_auc"), "model_name")


def _tally_partition(
    batches: Iterator[pd.DataFrame], resamples: int, seed: int
) -> Iterator[pd.DataFrame]:
    for block in _iter_blocks(batches):
        for model_name, rows in block.groupby("model_name"):
            yield _tally_block(rows, resamples, seed).assign(model_name=model_name)


def _iter_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def _tally_block(rows: pd.DataFrame, resamples: int, seed: int) -> pd.DataFrame:
    """Aggregate a block into three runs: min score, interior scores, max score. The min and max may tie across blocks."""
    scores, score_index = np.unique(rows["prediction_prob"], return_inverse=True)
    bin_index = rows["outcome"].to_numpy() * len(scores) + score_index
    run_starts = np.unique([0, min(1, len(scores) - 1), len(scores) - 1])

    tallies = np.zeros((3, resamples + 1, len(run_starts)))
    for resample, weights in enumerate(
        _resample_weights(rows["scheme_hash"].to_numpy(), resamples, seed)
    ):
        class_counts = np.bincount(bin_index, weights, 2 * len(scores)).reshape(2, -1)
        tallies[:2, resample] = np.add.reduceat(class_counts, run_starts, axis=1)
        if len(run_starts) == 3:
            negatives, positives = class_counts[:, 1:-1]
            tallies[2, resample, 1] = (
                positives @ negatives.cumsum() - negatives @ positives.cumsum()
            )

    totals = dict(zip(["negatives", "positives", "margin"], tallies.reshape(3, -1)))
    resample, from_score = np.meshgrid(
        np.arange(resamples + 1), scores[run_starts], indexing="ij"
    )
    return pd.DataFrame(
        {"resample": resample.ravel(), "from_score": from_score.ravel(), **totals}
    )


def _resample_weights(
    scheme_hashes: np.ndarray, resamples: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield unit weights for the original sample, then a Poisson(1) weight per scheme for each resample."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(20)])
    inverse_cdf = np.searchsorted(
        cdf, (np.arange(2**DRAW_BITS) + 0.5) / 2**DRAW_BITS
    ).astype(np.uint8)
    odd_multipliers = np.random.PCG64(seed).random_raw(resamples) | np.uint64(1)

    yield np.ones(len(scheme_hashes))
    for multiplier in odd_multipliers:
        draws = (scheme_hashes.view(np.uint64) * multiplier) >> np.uint64(
            64 - DRAW_BITS
        )
        yield inverse_cdf.take(draws.view(np.int64))
