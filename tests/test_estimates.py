"""Tests that calibration, bootstrap and sketch estimates match brute-force results within their error bounds."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from feeworth.data import FundData
from feeworth.operators import metrics, sketches
from feeworth.operators.bootstrap import auc_interval
from feeworth.operators.calibration import calibrate_scores
from feeworth.plans import monitoring, quality
from tests.helpers import (
    make_df,
    collect_sorted_rows,
    spark_settings,
    run_reference_query,
)

PREDICTION_OUTCOMES_SCHEMA = (
    "model_name STRING, schemecode BIGINT, prediction_prob DOUBLE, outcome INT"
)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def pairwise_win_matrix(predictions):
    """Compare every positive/negative row pair of a pandas DataFrame.

    Each entry is 1 if the positive scores higher, 0.5 on a tie and 0 otherwise.
    """
    positive, negative = (
        predictions.prediction_prob[predictions.outcome == outcome].to_numpy()
        for outcome in (1, 0)
    )
    return (np.sign(positive[:, None] - negative) + 1) / 2


def assert_within_ranks(value, values, low_quantile, high_quantile):
    sorted_values, count = sorted(values), len(values)
    low_rank = math.floor(low_quantile * count)
    high_rank = math.ceil(high_quantile * count) + 1
    assert (
        sorted_values[max(low_rank, 1) - 1]
        <= value
        <= sorted_values[min(high_rank, count) - 1]
    )


def assert_is_isotonic_fit(calibrated):
    """Assert that the calibrated probabilities match the max-min formula for isotonic regression.

    The fit at score i is the max over start <= i of the min over end >= i of the mean outcome in [start, end].
    """
    for _, points in (
        calibrated.toPandas().sort_values("prediction_prob").groupby("model_name")
    ):
        cum_rows, cum_positives = (
            np.concatenate([[0], points[name].cumsum()])
            for name in ("row_count", "positives")
        )
        expected = [
            (
                (cum_positives[i:] - cum_positives[:i, None])
                / (cum_rows[i:] - cum_rows[:i, None])
            )
            .min(axis=1)
            .max()
            for i in range(1, len(cum_rows))
        ]
        assert points.calibrated_prob.tolist() == pytest.approx(expected)


def test_metrics_match_hand_computed_values(spark):
    predictions = make_df(
        spark,
        [("m", 1, 0.9, 1), ("m", 2, 0.6, 0), ("m", 3, 0.6, 1), ("m", 4, 0.2, 0)],
        PREDICTION_OUTCOMES_SCHEMA,
    )
    assert collect_sorted_rows(metrics.confusion_metrics(predictions)) == [
        ("m", 2, 1, 0, 1, 0.75, 2 / 3, 1, 0.8)
    ]
    assert collect_sorted_rows(metrics.roc_auc(predictions), "roc_auc") == [(0.875,)]
    assert collect_sorted_rows(
        metrics.top_precision(predictions, ["schemecode"]), "precision_top_decile"
    ) == [(None,)]


def test_logged_score_calibration_matches_isotonic_regression(spark, folder):
    calibrated = monitoring.calibrate_logged_scores(spark, folder)
    assert calibrated.count() == run_reference_query("threshold_curve", folder).num_rows
    assert_is_isotonic_fit(calibrated)


@pytest.mark.usefixtures("scattered")
def test_calibration_pools_across_slices_and_merge_levels(spark):
    rng = random.Random(2)
    prob_fns = {
        "up": lambda p: p,
        "down": lambda p: 1 - p,
        "humped": lambda p: 4 * p * (1 - p),
        "none": lambda p: 0,
    }
    scores = [round(rng.random(), 2) for _ in range(300)]
    rows = [
        (name, 1, p, int(rng.random() < prob_fn(p)))
        for name, prob_fn in prob_fns.items()
        for p in scores
    ]
    assert_is_isotonic_fit(
        calibrate_scores(
            make_df(spark, rows, PREDICTION_OUTCOMES_SCHEMA), slices_per_merge=2
        )
    )


def test_bootstrap_interval_matches_direct_simulation(spark, folder):
    predictions = run_reference_query("judged_predictions", folder).to_pandas()
    intervals = {
        row.model_name: row
        for row in monitoring.bootstrap_auc_interval(spark, folder).collect()
    }
    assert set(intervals) == {
        name
        for name, rows in predictions.groupby("model_name")
        if rows.outcome.nunique() == 2
    }

    for name, interval in intervals.items():
        rows = predictions[predictions.model_name == name]
        scheme_codes, scheme_indices = np.unique(rows.schemecode, return_inverse=True)
        weights = np.random.default_rng(0).poisson(1.0, (20_000, len(scheme_codes)))[
            :, scheme_indices
        ]
        pos_weights, neg_weights = (
            weights[:, rows.outcome == outcome] for outcome in (1, 0)
        )
        pair_counts = pos_weights.sum(axis=1) * neg_weights.sum(axis=1)
        aucs = ((pos_weights @ pairwise_win_matrix(rows)) * neg_weights).sum(axis=1)[
            pair_counts > 0
        ] / pair_counts[pair_counts > 0]

        assert (interval.schemes, interval.roc_auc) == pytest.approx(
            (len(scheme_codes), pairwise_win_matrix(rows).mean())
        )
        assert np.quantile(aucs, 0.005) <= interval.auc_low <= np.quantile(aucs, 0.06)
        assert np.quantile(aucs, 0.94) <= interval.auc_high <= np.quantile(aucs, 0.995)


def test_bootstrap_does_not_depend_on_partitioning(spark, awkward_dir):
    predictions = FundData(spark, awkward_dir).judged_predictions()
    baseline = collect_sorted_rows(auc_interval(predictions, resamples=50))
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        assert collect_sorted_rows(auc_interval(predictions, resamples=50)) == baseline


def test_approx_auc_per_quarter_is_within_tolerance(spark, folder):
    predictions = run_reference_query("judged_predictions", folder).to_pandas(
        date_as_object=False
    )
    groups = predictions.groupby(
        ["model_name", predictions.snapshot_date.dt.to_period("Q").astype(str)]
    )
    estimates = monitoring.approx_roc_auc(spark, folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        wins = pairwise_win_matrix(groups.get_group((row.model_name, row.quarter)))
        assert (row.positives, row.negatives) == wins.shape
        assert row.approx_auc == (
            pytest.approx(wins.mean(), abs=0.003) if wins.size else None
        )


def test_approx_auc_is_accurate_for_tightly_clustered_scores(spark):
    predictions = spark.range(200_000).selectExpr(
        "'m' AS model_name",
        "INT(id % 50 = 0) AS outcome",
        "0.5 + 1e-9 * (randn(1) + outcome) AS prediction_prob",
    )
    estimate = sketches.approx_auc(predictions, ["model_name"]).first().approx_auc
    assert estimate == pytest.approx(
        metrics.roc_auc(predictions).first().roc_auc, abs=0.003
    )


def test_approx_top_decile_cutoff_is_within_rank_error(spark, folder):
    groups = (
        run_reference_query("quarter_scores", folder)
        .to_pandas()
        .groupby(["model_name", "quarter"])
        .prediction_prob
    )
    cutoffs = monitoring.approx_top_decile_cutoff(spark, folder).collect()
    assert len(cutoffs) == len(groups)
    for row in cutoffs:
        scores = groups.get_group((row.model_name, row.quarter))
        assert (row.candidates, row.at_or_above) == (
            len(scores),
            (scores >= row.cutoff_prob).sum(),
        )
        assert row.cutoff_prob in scores.tolist()
        assert_within_ranks(row.cutoff_prob, scores, 0.895, 0.905)


def test_approx_return_quantiles_are_within_rank_error(spark, folder):
    returns = (
        run_reference_query("price_returns", folder)
        .to_pandas(date_as_object=False)
        .dropna()
    )
    groups = returns.groupby(
        returns.nav_date.dt.to_period("Q").astype(str)
    ).daily_return
    quarters = quality.approx_return_quantiles(spark, folder).collect()
    assert {
        row.quarter: row.return_count for row in quarters
    } == groups.size().to_dict()
    for row in quarters:
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert_within_ranks(
                estimate,
                groups.get_group(row.quarter),
                quantile - 0.001,
                quantile + 0.001,
            )


def test_approx_distinct_schemes_per_period(spark, awkward_dir):
    counts_by_period = {
        period: counts
        for period, *counts in quality.approx_distinct_schemes(
            spark, awkward_dir
        ).collect()
    }
    assert counts_by_period["2019Q4"] == counts_by_period["2019"] == [1, 1]
    assert counts_by_period["ALL"] == [
        sum(
            row_count
            for period, (row_count, _) in counts_by_period.items()
            if "Q" in period
        ),
        13,
    ]


def test_approx_scheme_count_is_within_tolerance_and_ignores_duplicates(spark):
    feed = spark.range(300_000).selectExpr(
        "id AS schemecode",
        "date_add(DATE '2020-01-01', INT(id % 700)) AS nav_date",
        "1D AS nav",
    )
    baseline = dict(
        collect_sorted_rows(sketches.priced_schemes(feed), "period", "approx_schemes")
    )
    feed_with_duplicates = feed.union(feed.where("schemecode % 3 = 0")).repartition(11)
    assert baseline["ALL"] == pytest.approx(300_000, rel=0.03)
    assert (
        dict(
            collect_sorted_rows(
                sketches.priced_schemes(feed_with_duplicates),
                "period",
                "approx_schemes",
            )
        )
        == baseline
    )
