"""Tests for training jobs on synthetic data with a known signal. Only the comparison and slow tests run all boosting rounds."""

from __future__ import annotations

import datetime
import json
import shutil
import subprocess
import sys
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feeworth import schemas
from feeworth.jobs import scoring, study, training
from feeworth.ml.classifiers import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    MAX_ROWS_PER_TASK,
    training_partition_count,
    with_predictions,
)
from feeworth.ml.splits import TIME_ORDER
from feeworth.schemas import FEATURES, LABEL
from feeworth.session import run_concurrently
from feeworth.workspace import Workspace
from tests.helpers import assert_same_rows, collect_sorted_rows

FAST_FIT_PARAMS = {"maxIter": 6}
SCORE_COLUMNS = ["schemecode", "quarter", "prediction_prob", "prediction"]
TRAIN_ROWS = 1_280

FIT_IN_NEW_SESSION_SCRIPT = """
import sys
from feeworth.jobs import training
from feeworth.session import build_session

cores, folder = sys.argv[1:]
spark = build_session(f"local[{cores}]", {"spark.default.parallelism": cores})
forest = training.train_random_forest(spark, folder, folder, {"numTrees": 5})
forest.union(training.train_boosted_trees(spark, folder, folder, {"maxIter": 4})).write.parquet(f"{folder}/fits")
"""


def make_synthetic_dataset(schemes: int = 100) -> pd.DataFrame:
    """Generate 16 quarters per scheme, ordered by scheme. High momentum and low beta make a positive label likely."""
    rng = np.random.default_rng(0)
    quarters = pd.period_range("2020Q1", "2023Q4", freq="Q")
    dataset = pd.DataFrame(
        [
            (code, str(quarter), quarter.end_time.date())
            for code in range(schemes)
            for quarter in quarters
        ],
        columns=["schemecode", "quarter", "nav_date"],
    )
    dataset[list(FEATURES)] = (
        rng.normal(size=(len(dataset), 8))
        * [0.001, 0.003, 0.05, 0.3, 0.005, 0.05, 0, 0.1]
        + 0.01
    )
    dataset[
        ["nav", "daily_return", "benchmark_return", "net_alpha", "future_net_alpha"]
    ] = 1.0
    dataset[LABEL] = (
        20 * dataset.momentum_90d - 4 * dataset.beta + rng.logistic(size=len(dataset))
        > 0
    ).astype("int32")
    return dataset


@pytest.fixture
def prepare(spark, tmp_path_factory):
    """Return a factory that writes a model dataset to a new workspace and returns (spark, input_dir, output_dir)."""

    def create_workspace(dataset: pd.DataFrame) -> tuple:
        workspace_dir = str(tmp_path_factory.mktemp("training"))
        table = Workspace(spark, workspace_dir, workspace_dir).table(
            "model_dataset", schemas.MODEL_DATASET_SCHEMA
        )
        table.replace(spark.createDataFrame(dataset))
        return spark, workspace_dir, workspace_dir

    return create_workspace


def reference_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive = scores[labels == 1].to_numpy()
    negative = scores[labels == 0].to_numpy()
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_logistic_regression_converges_to_newton_method_optimum(prepare):
    dataset = make_synthetic_dataset()
    x = np.column_stack([dataset[list(FEATURES)][:TRAIN_ROWS], np.ones(TRAIN_ROWS)])
    y = dataset[LABEL][:TRAIN_ROWS].to_numpy()
    l2_mask = np.array([1.0] * 8 + [0.0])
    newton_weights = np.zeros(9)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ newton_weights))
        newton_weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + np.diag(l2_mask),
            x.T @ (p - y) + l2_mask * newton_weights,
        )

    def objective(weights):
        return (
            np.logaddexp(0, (1 - 2 * y) * (x @ weights)).sum()
            + l2_mask @ weights**2 / 2
        )

    coefficients_pdf = (
        training.train_logistic_regression(*prepare(dataset))
        .toPandas()
        .set_index("term")
    )
    fitted_loss = objective(
        coefficients_pdf.coefficient[[*FEATURES, "intercept"]].to_numpy()
    )
    assert fitted_loss == pytest.approx(objective(newton_weights), rel=1e-6)
    assert (
        coefficients_pdf[["train_rows", "objective"]].values.tolist()
        == [[TRAIN_ROWS, pytest.approx(fitted_loss, rel=1e-12)]] * 9
    )


def test_random_forest_learns_signal_and_reloads_without_test_set_leakage(prepare):
    dataset = make_synthetic_dataset()
    job_args = prepare(dataset)
    predictions_df = training.train_random_forest(*job_args)
    test_pdf = predictions_df.where("split = 'test'").toPandas()
    assert sorted(set(test_pdf.schemecode)) == list(range(80, 100))
    assert reference_auc(test_pdf[LABEL], test_pdf.prediction_prob) > 0.8

    model = Workspace(*job_args).model(FOREST).load()
    assert model.stages[-1].getNumTrees == 100
    rescored_df = with_predictions(model, job_args[0].createDataFrame(dataset))
    assert_same_rows(
        rescored_df.select(SCORE_COLUMNS), predictions_df.select(SCORE_COLUMNS)
    )

    dataset.loc[TRAIN_ROWS:, ["beta", LABEL]] = 1
    perturbed_df = training.train_random_forest(
        *prepare(dataset.sample(frac=1, random_state=0))
    )
    assert collect_sorted_rows(
        perturbed_df.where("split = 'train'")
    ) == collect_sorted_rows(predictions_df.where("split = 'train'"))


def test_saved_boosted_trees_support_scoring_and_shap_attribution(prepare):
    job_args = prepare(make_synthetic_dataset())
    predictions_df = training.train_boosted_trees(*job_args, settings=FAST_FIT_PARAMS)
    test_pdf = predictions_df.where("split = 'test'").toPandas()
    assert reference_auc(test_pdf[LABEL], test_pdf.prediction_prob) > 0.8

    model_dir = f"{job_args[2]}/models/{BOOSTED}"
    scores_df = scoring.score_with_saved_model(*job_args, model_dir=model_dir)
    assert_same_rows(
        scores_df.select(SCORE_COLUMNS), predictions_df.select(SCORE_COLUMNS)
    )
    grouped_attributions = scoring.tree_attributions(
        *job_args, model_dir=model_dir
    ).groupBy("schemecode", "quarter")
    totals_df = grouped_attributions.agg(
        (F.sum("shap_value") + F.max("base_value")).alias("log_odds")
    )
    assert_same_rows(totals_df, scores_df.select(totals_df.columns))


def test_comparison_metrics_are_reproducible_from_saved_models(prepare):
    dataset = make_synthetic_dataset()
    spark, _, output_dir = job_args = prepare(dataset)
    comparison_rows = training.train_and_compare_classifiers(
        *job_args, order=TIME_ORDER
    ).collect()
    assert {row.model_name for row in comparison_rows} == {LOGISTIC, FOREST, BOOSTED}

    test_df = spark.createDataFrame(dataset.sort_values(list(TIME_ORDER))[TRAIN_ROWS:])
    for model_name, *metrics in comparison_rows:
        scored_pdf = with_predictions(
            Workspace(*job_args).model(model_name).load(), test_df
        ).toPandas()
        labels = scored_pdf[LABEL]
        predicted = scored_pdf.prediction
        true_positives = (labels & predicted).sum()
        top_decile = scored_pdf.sort_values(
            "prediction_prob", ascending=False, kind="stable"
        )[:32]
        precision_recall_f1 = [
            true_positives / predicted.sum(),
            true_positives / labels.sum(),
            2 * true_positives / (predicted.sum() + labels.sum()),
        ]
        accuracy = (labels == predicted).mean()
        auc = reference_auc(labels, scored_pdf.prediction_prob)
        assert metrics == pytest.approx(
            [
                TRAIN_ROWS,
                320,
                accuracy,
                *precision_recall_f1,
                auc,
                top_decile[LABEL].mean(),
            ]
        )
        assert auc > 0.8
    assert (
        spark.read.csv(f"{output_dir}/reports/class_report/*", header=True).count()
        == 15
    )


def test_time_ordered_comparison_metrics_are_reproducible_from_saved_scores(prepare):
    dataset = make_synthetic_dataset()
    dataset.loc[dataset.quarter == "2023Q4", ["future_net_alpha", LABEL]] = [np.nan, 0]
    spark, _, output_dir = job_args = prepare(dataset)
    dataset_table = Workspace(*job_args).table(
        "model_dataset", schemas.MODEL_DATASET_SCHEMA
    )
    dataset_table.replace(dataset_table.read().replace(np.nan, None))
    comparison_df = training.compare_classifiers_in_time_order(
        *job_args, {BOOSTED: FAST_FIT_PARAMS, FOREST: {"numTrees": 9}}
    )

    scores_by_model = (
        spark.read.parquet(f"{output_dir}/time_order_scores/v*")
        .toPandas()
        .groupby("model_name")
    )
    split_date = datetime.date(2023, 3, 31)
    positive_count = dataset.sort_values(list(TIME_ORDER))[LABEL][TRAIN_ROWS:].sum()
    assert comparison_df.count() == 3
    for row in comparison_df.collect():
        test_pdf = scores_by_model.get_group(row.model_name)
        known_outcomes_pdf = test_pdf[test_pdf.has_future]
        assert row[1:7] == (
            TRAIN_ROWS,
            320,
            split_date,
            split_date,
            positive_count,
            100,
        )
        assert row.roc_auc == pytest.approx(
            reference_auc(test_pdf.outcome, test_pdf.prediction_prob)
        )
        assert row.known_roc_auc == pytest.approx(
            reference_auc(
                known_outcomes_pdf.outcome, known_outcomes_pdf.prediction_prob
            )
        )
        assert row.known_roc_auc > 0.8


def test_max_training_rows_limits_training_sample(prepare):
    coefficients_df = training.train_logistic_regression(
        *prepare(make_synthetic_dataset()), max_training_rows=500
    )
    assert coefficients_df.first().train_rows == 500


def test_tree_models_are_deterministic_across_core_counts(prepare):
    spark, workspace_dir, _ = prepare(make_synthetic_dataset(schemes=1_000))
    dir_by_cores = {
        cores: shutil.copytree(workspace_dir, f"{workspace_dir}-{cores}")
        for cores in ("1", "4")
    }
    repo_root = Path(__file__).parents[1]
    processes = [
        subprocess.Popen(
            [sys.executable, "-c", FIT_IN_NEW_SESSION_SCRIPT, *args], cwd=repo_root
        )
        for args in dir_by_cores.items()
    ]
    assert [process.wait(timeout=600) for process in processes] == [0, 0]
    assert collect_sorted_rows(
        spark.read.parquet(f"{dir_by_cores['1']}/fits")
    ) == collect_sorted_rows(spark.read.parquet(f"{dir_by_cores['4']}/fits"))


def test_training_partition_count_caps_rows_per_task():
    assert all(
        0 < 10**power / training_partition_count(10**power) <= MAX_ROWS_PER_TASK
        for power in range(13)
    )


@pytest.mark.slow
def test_models_learn_signal_on_large_dataset(spark, large_dir):
    def run_job(job) -> pd.DataFrame:
        return job(spark, large_dir).toPandas()

    jobs = [
        training.train_and_compare_classifiers,
        training.walk_forward_validation,
        training.tune_boosted_trees,
    ]
    jobs.append(study.run_commission_study)
    comparison_pdf, walk_forward_pdf, tuning_pdf, report_pdf = run_concurrently(
        spark, [partial(run_job, job) for job in jobs]
    )
    auc_by_model = comparison_pdf.set_index("model_name").roc_auc
    assert auc_by_model[LOGISTIC] > 0.6
    assert min(auc_by_model[FOREST], auc_by_model[BOOSTED]) > 0.65
    assert walk_forward_pdf.roc_auc.max() > 0.6
    assert tuning_pdf[tuning_pdf.is_best].roc_auc.item() > 0.65
    assert (
        report_pdf.set_index(["measure", "subject"]).learned_value["roc_auc", BOOSTED]
        > 0.6
    )


def test_walk_forward_trains_only_on_labels_known_before_each_year(prepare):
    dataset = make_synthetic_dataset().query("schemecode != 5 or quarter != '2021Q2'")
    spark, _, output_dir = job_args = prepare(dataset)
    yearly_metrics_df = training.walk_forward_validation(
        *job_args, settings=FAST_FIT_PARAMS
    )
    expected_counts = [(2021, 300, 398), (2022, 698, 400), (2023, 1_098, 300)]
    assert (
        collect_sorted_rows(yearly_metrics_df, "test_year", "train_rows", "test_rows")
        == expected_counts
    )

    scores_by_year = (
        spark.read.parquet(f"{output_dir}/walk_forward_scores/*")
        .toPandas()
        .groupby("test_year")
    )
    for row in yearly_metrics_df.collect():
        year_pdf = scores_by_year.get_group(row.test_year)
        accuracy = ((year_pdf.prediction_prob > 0.5) == year_pdf.outcome).mean()
        auc = reference_auc(year_pdf.outcome, year_pdf.prediction_prob)
        assert row[3:] == pytest.approx((year_pdf.outcome.sum(), accuracy, auc))
        assert row.roc_auc > 0.7


def test_tuning_saves_hyperparameters_with_lowest_validation_loss(prepare):
    dataset = make_synthetic_dataset()
    job_args = prepare(dataset)
    results = training.tune_boosted_trees(
        *job_args, depths=(1, 3), lengths=(2, 6)
    ).collect()
    (best,) = [row for row in results if row.is_best]
    assert sorted(row[:4] for row in results) == [
        (depth, rounds, 1_024, 256) for depth in (1, 3) for rounds in (2, 6)
    ]
    assert best.log_loss == min(row.log_loss for row in results)

    model_versions = Workspace(*job_args).model("tuned_boosted_trees").versions
    with open(f"{model_versions.current().path}/settings.json") as file:
        settings = json.load(file)
    assert (settings["maxDepth"], settings["maxIter"]) == (best.max_depth, best.rounds)
    validation_pdf = dataset[1_024:TRAIN_ROWS].merge(
        scoring.score_with_saved_model(
            *job_args, model_dir=model_versions.root
        ).toPandas()
    )
    assert best.log_loss == pytest.approx(
        -np.log(
            np.abs(1 - validation_pdf[LABEL] - validation_pdf.prediction_prob)
        ).mean()
    )
    assert best.roc_auc == pytest.approx(
        reference_auc(validation_pdf[LABEL], validation_pdf.prediction_prob)
    )


@pytest.mark.parametrize(
    "job",
    [
        training.train_and_compare_classifiers,
        training.compare_classifiers_in_time_order,
        training.train_logistic_regression,
        training.train_random_forest,
        training.train_boosted_trees,
        training.walk_forward_validation,
        training.tune_boosted_trees,
    ],
)
def test_single_class_training_set_returns_empty_result(prepare, job):
    dataset = make_synthetic_dataset()
    dataset[LABEL] = (
        (dataset.schemecode == 99) & (dataset.nav_date > datetime.date(2023, 1, 1))
    ).astype("int32")
    assert job(*prepare(dataset)).collect() == []
