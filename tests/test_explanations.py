"""Tests for saved-model scores and feature attributions, checked against brute-force Shapley values."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from feeworth.errors import InputError
from feeworth.jobs import scoring
from feeworth.ml.explain import attributions, with_scores
from feeworth.ml.trees import _broadcast_trees, load_trees
from feeworth.plans.dataset import attribution_by_feature_level, current_fund_shortlist
from feeworth.schemas import FEATURES
from tests.helpers import make_df, collect_sorted_rows, run_reference_query

KEY = ["schemecode", "quarter"]
FEATURE_SUBSETS = np.arange(2 ** len(FEATURES))


def subtree_expected_values(nodes, node_idx, dataset):
    """Return the expected value of the subtree rooted at `node_idx` for each row and each subset of known features."""
    node = nodes[node_idx]
    if node["feature"] is None:
        return node["leaf_value"]
    children = node["left_child"], node["right_child"]
    (left, right), covers = (
        subtree_expected_values(nodes, child, dataset) for child in children
    ), [nodes[c]["cover"] for c in children]
    branch_value = np.where(
        dataset[[node["feature"]]].to_numpy() < node["threshold"], left, right
    )
    weighted_mean = (left * covers[0] + right * covers[1]) / sum(covers)
    return np.where(
        FEATURE_SUBSETS >> FEATURES.index(node["feature"]) & 1,
        branch_value,
        weighted_mean,
    )


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(folder):
    """Compute attributions by summing each feature's weighted marginal contribution over all subsets without it."""
    dataset = run_reference_query("build_model_dataset", folder).to_pandas()
    trees = pq.read_table(f"{folder}/saved_trees.parquet")["nodes"].to_pylist()
    subset_values = sum(subtree_expected_values(nodes, 0, dataset) for nodes in trees)
    shap_values = []
    for feature_bit in 1 << np.arange(len(FEATURES)):
        subsets_without = FEATURE_SUBSETS[FEATURE_SUBSETS & feature_bit == 0]
        weights = [
            1 / (len(FEATURES) * math.comb(len(FEATURES) - 1, int(subset).bit_count()))
            for subset in subsets_without
        ]
        shap_values.append(
            (
                subset_values[:, subsets_without | feature_bit]
                - subset_values[:, subsets_without]
            )
            @ weights
        )
    melted = dataset.melt(KEY, list(FEATURES), "feature", "feature_value")
    return melted.assign(
        shap_value=np.concatenate(shap_values), base_value=subset_values[0, 0]
    ).sort_values([*KEY, "feature"])


def test_attributions_match_shapley_values(spark, folder, expected):
    actual = (
        scoring.tree_attributions(spark, folder)
        .toPandas()
        .sort_values([*KEY, "feature"])
    )
    assert (
        actual[[*KEY, "feature"]].values.tolist()
        == expected[[*KEY, "feature"]].values.tolist()
    )
    numeric_cols = ["feature_value", "shap_value", "base_value"]
    np.testing.assert_allclose(
        actual[numeric_cols], expected[numeric_cols], rtol=1e-9, atol=1e-12
    )


def test_features_are_ranked_by_mean_absolute_attribution(
    spark, folder, expected, tmp_path
):
    mean_abs_shap = (
        expected.shap_value.abs()
        .groupby(expected.feature)
        .mean()
        .sort_values(ascending=False)
    )
    importance_df = scoring.explain_saved_model(spark, folder, str(tmp_path))
    ranking = collect_sorted_rows(
        importance_df, "importance_rank", "feature", "mean_abs_shap"
    )
    assert ranking == [
        (rank, name, pytest.approx(mean))
        for rank, (name, mean) in enumerate(mean_abs_shap.items(), start=1)
    ]

    (csv_path,) = tmp_path.glob("feature_ranking/*/*.csv")
    assert [line.split(",")[0] for line in csv_path.read_text().splitlines()] == [
        "feature",
        *mean_abs_shap.index,
    ]


def test_attributions_are_aggregated_by_feature_decile(spark, folder, expected):
    values = expected.groupby("feature").feature_value
    decile = 1 + 10 * (values.rank(method="min") - 1) // values.transform("size")
    aggregations = {
        "feature_value": ["size", "mean"],
        "shap_value": ["mean", "min", "max"],
    }
    decile_stats = expected.groupby(["feature", decile.astype(int)]).agg(aggregations)
    actual = collect_sorted_rows(attribution_by_feature_level(spark, folder))
    assert [row[:2] for row in actual] == decile_stats.index.tolist()
    np.testing.assert_allclose(
        [row[2:] for row in actual], decile_stats, rtol=1e-9, atol=1e-12
    )


def test_shortlist_returns_top_regular_plans_with_top_contributing_feature(
    spark, folder, expected
):
    scores, pairs, universe = (
        run_reference_query(name, folder)
        .to_pandas()
        .rename(columns={"regular_code": "schemecode"})
        for name in (
            "score_with_saved_model",
            "pair_direct_regular_plans",
            "build_fund_universe",
        )
    )
    candidates = (
        scores[scores.quarter == scores.quarter.max()].merge(pairs).merge(universe)
    )
    picks = candidates.sort_values(
        ["prediction_prob", "schemecode"], ascending=[False, True]
    )
    picks = picks.head(max(1, len(candidates) // 10))
    top_features = expected.sort_values(
        ["shap_value", "feature"], ascending=[False, True]
    ).drop_duplicates(KEY)
    shortlist = picks.merge(top_features).assign(pick_rank=range(1, len(picks) + 1))
    shortlist = shortlist[
        [
            *KEY,
            "pick_rank",
            "schemename",
            "direct_code",
            "prediction_prob",
            "feature",
            "shap_value",
        ]
    ]
    actual = current_fund_shortlist(spark, folder).orderBy("pick_rank").collect()
    assert actual
    assert [list(row) for row in actual] == [
        pytest.approx(row) for row in shortlist.values.tolist()
    ]


def leaf(value, cover=1):
    return (None, None, None, None, value, cover)


def test_threshold_and_null_values_go_right_and_unused_features_get_zero_attribution(
    spark,
):
    trees = load_trees(
        make_df(
            spark,
            [(0, [("beta", 1.0, 1, 2, None, 4), leaf(-1.0, 0), leaf(2.0, 4)])],
            "saved_trees",
        )
    )
    features_df = make_df(
        spark,
        [[value] * 8 for value in (0.5, 1.0, None)],
        ", ".join(f"{name} DOUBLE" for name in FEATURES),
    )
    scored = with_scores(features_df, trees)
    assert collect_sorted_rows(scored, "beta", "log_odds", "prediction") == [
        (None, 2, 1),
        (0.5, -1, 0),
        (1, 2, 1),
    ]
    assert collect_sorted_rows(
        attributions(features_df, trees, keep=[]).where("shap_value != 0")
    ) == [("beta", 0.5, -3, 2)]


@pytest.mark.parametrize(
    ("nodes", "fault"),
    [
        ([], "lacks node 0"),
        ([("beta", 1.0, 1, 5, None, 2), leaf(1.0)], "lacks node 5"),
        ([("beta", 1.0, 1, None, None, 2), leaf(1.0)], "lacks a child"),
        ([("beta", 1.0, 1, 0, None, 2), leaf(1.0)], "reaches node 0 twice"),
        (
            [("future_net_alpha", 1.0, 1, 2, None, 2), leaf(1.0), leaf(1.0)],
            "splits on the unknown feature",
        ),
        ([("beta", math.nan, 1, 2, None, 2), leaf(1.0), leaf(1.0)], "has no threshold"),
        (
            [("beta", 1.0, 1, 2, None, 2), leaf(1.0, 0), leaf(1.0, 0)],
            "has a split that no training row reached",
        ),
        ([leaf(None)], "has no value"),
        ([leaf(1.0, None)], "has no cover"),
    ],
)
def test_error_identifies_malformed_tree(spark, nodes, fault):
    with pytest.raises(InputError, match=f"tree 3 {fault}"):
        load_trees(make_df(spark, [(1, [leaf(1.0)]), (3, nodes)], "saved_trees"))


def test_model_without_trees_raises(spark):
    with pytest.raises(InputError, match="no trees"):
        load_trees(make_df(spark, [], "saved_trees"))


def test_model_over_250_000_nodes_is_scored_and_explained_in_batches(spark):
    rng = np.random.default_rng(0)
    num_splits = 2**10 - 1

    def make_full_tree() -> list[tuple]:
        splits = zip(
            rng.choice(FEATURES[:3], num_splits).tolist(),
            rng.normal(size=num_splits).tolist(),
        )
        internal_nodes = [
            (*split, 2 * i + 1, 2 * i + 2, None, 2) for i, split in enumerate(splits)
        ]
        return internal_nodes + [
            (None, None, None, None, value, 1)
            for value in rng.normal(size=num_splits + 1).tolist()
        ]

    def predict_tree(nodes: list[tuple], row: dict, node_idx: int = 0) -> float:
        feature, threshold, left, right, value, _ = nodes[node_idx]
        return (
            value
            if feature is None
            else predict_tree(nodes, row, left if row[feature] < threshold else right)
        )

    model = [make_full_tree() for _ in range(125)]
    row = dict(zip(FEATURES, rng.normal(size=8).tolist()))
    trees = load_trees(make_df(spark, enumerate(model), "saved_trees"))
    assert [len(batch.value) for batch in _broadcast_trees(trees)] == [48, 49, 28]

    dataset = spark.createDataFrame([row]).coalesce(1)
    expected = sum(predict_tree(nodes, row) for nodes in model)
    shap_rows = attributions(dataset, trees, keep=[]).collect()
    assert with_scores(dataset, trees).first().log_odds == pytest.approx(expected)
    assert shap_rows[0].base_value + sum(
        shap_row.shap_value for shap_row in shap_rows
    ) == pytest.approx(expected)
