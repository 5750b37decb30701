"""Tests that distributed operators match their naive equivalents regardless of partitioning."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feeworth.operators import ranking
from feeworth.operators.balance import broadcast_if_small, salted_join
from feeworth.operators.components import connected_components
from feeworth.operators.ranking import (
    with_running_minimum,
    with_running_totals,
    with_position,
    with_rank,
)
from feeworth.operators.screening import apply_bloom_filter, semi_join_keys
from feeworth.operators.selection import with_pick_flag
from feeworth.operators.similarity import generate_candidate_pairs, find_nearest_targets
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows, spark_settings

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.fixture
def skewed(spark):
    """Return 900 skewed rows: two thirds share the same key and half share the same score."""
    return spark.range(900).selectExpr(
        "id",
        "IF(id % 3 = 0, id % 41, 0) AS key",
        "IF(id % 2 = 0, 5, xxhash64(id) % 9) AS score",
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_positions_match_row_number_window(skewed, by):
    order = [F.desc("score"), "id"]
    position = (
        F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("bigint")
    )
    expected = skewed.withColumns(
        {"position": position, "group_size": F.count("*").over(Window.partitionBy(*by))}
    )
    assert_same_rows(with_position(skewed, order, by), expected)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_window_sum(skewed, by):
    window = Window.partitionBy(*by)
    sums = {
        "x_so_far": F.sum("score").over(window.orderBy(F.desc("id"))),
        "x_total": F.sum("score").over(window),
    }
    assert_same_rows(
        with_running_totals(skewed, {"x": "score"}, [F.desc("id")], by),
        skewed.withColumns(sums),
    )


def test_tied_ranks_and_running_minimum_match_window_functions(skewed):
    expected_ranks = skewed.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(F.desc("score")))
    )
    assert collect_sorted_rows(
        with_rank(skewed, "score", ["key"], "id"), "id", "rank"
    ) == collect_sorted_rows(expected_ranks, "id", "rank")
    expected_min = skewed.withColumn(
        "least", F.min(F.xxhash64("id")).over(Window.orderBy(F.desc("id")))
    )
    assert collect_sorted_rows(
        with_running_minimum(skewed, "least", F.xxhash64("id"), [F.desc("id")])
    ) == collect_sorted_rows(expected_min)


def test_ranking_handles_empty_input(skewed):
    assert with_position(skewed.limit(0), ["id"]).isEmpty()
    assert with_running_totals(
        skewed.where("score > 99"), {"x": "score"}, ["id"], ["key"]
    ).isEmpty()


def test_picks_top_decile_rounded_down_with_minimum_of_one(spark):
    rows = [(size, code, 0.5) for size in (1, 9, 19, 20) for code in range(size)]
    picks = with_pick_flag(
        make_df(spark, rows, "size INT, schemecode BIGINT, prediction_prob DOUBLE"),
        ["size"],
    )
    assert collect_sorted_rows(picks.where("is_pick"), "size", "schemecode") == [
        (1, 0),
        (9, 0),
        (19, 0),
        (20, 0),
        (20, 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(spark, skewed, how):
    lookup = spark.range(40).selectExpr("id % 20 AS key", "id AS detail")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = salted_join(
            skewed, lookup, "key", spread_by="id", how=how, rows_per_salt=20
        )
        assert_same_rows(joined, skewed.join(lookup, "key", how))
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_salted_join_uses_sort_merge_join_even_for_small_fact_table(
    spark, skewed, capsys
):
    salted_join(skewed, spark.range(10**9).toDF("key"), "key", spread_by="id").explain()
    assert "SortMergeJoin" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("max_rows", "join"), [(900, "BroadcastHashJoin"), (899, "SortMergeJoin")]
)
def test_broadcasts_only_when_row_count_is_within_limit(
    spark, skewed, capsys, max_rows, join
):
    spark.range(5_000).join(broadcast_if_small(skewed, max_rows), "id").explain()
    assert join in capsys.readouterr().out


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = random.Random(1).sample(range(-(10**12), 10**12), 460)
    chain = nodes[:300]
    star = nodes[300:450]
    cycle = nodes[450:]
    sorted_chain = list(range(100))
    edges = [
        *itertools.pairwise(chain),
        *[(star[0], node) for node in star],
        *itertools.pairwise(cycle + cycle),
    ]
    edges += [*itertools.pairwise(sorted_chain), (-1, -1)]
    components = connected_components(make_df(spark, edges, "a BIGINT, b BIGINT"))
    groups = [
        sorted(members)
        for _, members in components.groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    ]
    assert sorted(groups) == sorted(map(sorted, [chain, star, cycle, sorted_chain]))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize(("max_edits", "max_pairs"), [(2, 10_000), (2, 2), (1, 2)])
def test_nearest_targets_match_brute_force_regardless_of_bucket_splitting(
    spark, max_edits, max_pairs
):
    rng = random.Random(5)
    patterns = [
        ("x", "{}"),
        ("x", "oak {} fund"),
        ("y", "{}"),
        ("z", "aaaaaaaa{}😀😀😀😀😀😀"),
    ]

    def generate_rows():
        infixes = {"".join(rng.choices("ab😀", k=rng.randint(0, 5))) for _ in range(40)}
        rows = [
            (block, pattern.format(infix))
            for infix in sorted(infixes)
            for block, pattern in patterns
        ]
        return [(row_id, *row) for row_id, row in enumerate(rows)]

    probes = generate_rows()
    targets = generate_rows()
    schema = "id BIGINT, block STRING, text STRING"
    nearest = [
        (p[0], *min((edit_distance(p[2], t[2]), t[0]) for t in targets if p[1] == t[1]))
        for p in probes
    ]
    actual = find_nearest_targets(
        make_df(spark, probes, schema),
        make_df(spark, targets, schema),
        max_edits,
        max_pairs,
    )
    assert collect_sorted_rows(actual, "probe_id", "edit_distance", "target_id") == [
        row for row in nearest if row[1] <= max_edits
    ]


def test_candidate_pairs_avoid_cross_join_when_all_names_are_one_edit_apart(spark):
    def make_names_df(start_id: int):
        rows = [
            (i, "x", f"oak fund {chr(0x4E00 + i)}")
            for i in range(start_id, start_id + 900)
        ]
        return make_df(spark, rows, "id BIGINT, block STRING, text STRING")

    pairs = collect_sorted_rows(
        generate_candidate_pairs(
            make_names_df(0), make_names_df(890), max_edits=2, max_pairs=1_024
        )
    )
    assert len(pairs) <= 2 * 900
    assert {(0, 890), (895, 895)} <= set(pairs)


@pytest.mark.parametrize("margin", [ranking.BRACKET_MARGIN, -0.05])
@pytest.mark.parametrize("levels", [3, 10**9])
def test_top_share_matches_full_sort_with_ties_or_inaccurate_sketch(
    spark, monkeypatch, levels, margin
):
    df = spark.range(20_000).selectExpr(
        "id", "least(id % 50, 2) AS key", f"double(xxhash64(id) % {levels}) AS score"
    )
    original_range_slices = ranking.range_slices
    sorted_row_counts = []
    window = Window.partitionBy("key").orderBy(F.desc("score"), "id")

    def range_slices_spy(candidates, *args):
        sorted_row_counts.append(candidates.count())
        return original_range_slices(candidates, *args)

    monkeypatch.setattr(ranking, "range_slices", range_slices_spy)
    monkeypatch.setattr(ranking, "BRACKET_MARGIN", margin)
    position_cols = {
        "position": F.row_number().over(window),
        "group_size": F.count("*").over(Window.partitionBy("key")),
    }
    expected = df.withColumns(position_cols).where("position <= group_size DIV 10")
    assert collect_sorted_rows(
        ranking.top_share(df, "score", ["id"], ["key"], 0.1)
    ) == collect_sorted_rows(expected)
    if levels > 3:
        assert sorted_row_counts[0] < 2_100 and len(sorted_row_counts) == 1 + (
            margin < 0
        )


def test_semi_join_without_broadcast_filters_unmatched_rows_and_distributes_hot_key(
    spark, scattered
):
    df = spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    keys = spark.range(0, 60_000, 10).toDF("key")
    expected = df.join(keys, "key", "left_semi").count()
    assert (
        expected
        <= apply_bloom_filter(df, keys, "key", 6_000).count()
        < expected + 0.01 * (60_000 - expected)
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched = (
            semi_join_keys(df, keys, "key", "id")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert (
        len(matched) == matched.id.nunique() == expected
        and (matched.key % 10 == 0).all()
    )
    assert matched.task.value_counts().max() < expected / 2
