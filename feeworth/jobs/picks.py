"""Incrementally refresh each quarter's picks from an updated catalogue and new fetches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.functions.periods import utc_day
from feeworth.jobs.catalog import UNIVERSE_STAGE, refresh_fund_universe, universe_table
from feeworth.jobs.datasets import build_data_stages, universe_dataset
from feeworth.jobs.histories import MASTER_STAGE, write_master
from feeworth.jobs.stages import Stage, run_stages
from feeworth.ml.explain import with_scores
from feeworth.ml.trees import Tree
from feeworth.operators.selection import with_pick_flag
from feeworth.schemas import DATASET_KEY
from feeworth.sources.tables import empty_dataframe
from feeworth.workspace import Workspace

SCORES_TABLE = "universe_scores"
PICKS_TABLE = "universe_picks"
SCORES_SCHEMA = (
    "schemecode BIGINT, quarter STRING, schemename STRING, prediction_prob DOUBLE"
)
PICKS_SCHEMA = f"{SCORES_SCHEMA}, is_pick BOOLEAN"
PICK_CHANGES_SCHEMA = "schemecode BIGINT, quarter STRING, schemename STRING, old_prob DOUBLE, new_prob DOUBLE, pick_change STRING"


class _PreviousDayWorkspace(Workspace):
    """A workspace that excludes fetches from the latest UTC day."""

    def read(self, name: str) -> DataFrame:
        df = super().read(name)
        if name != "nav_payloads":
            return df
        latest_day = df.agg(utc_day(F.max("fetched_at"))).first()[0]
        return df.filter(utc_day("fetched_at") < F.lit(latest_day))


def refresh_study_picks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Refresh the universe, prices, dataset, scores and picks, and return how the picks changed from the baseline.

    The baseline uses `scheme_catalog` and the fetches before the latest day, and is computed first
    unless it is already stored. Each pass parses and rebuilds only the schemes whose fetches or
    universe membership changed. If `stage` is given, rerun that stage and stop after it.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    scoring_stage = Stage(
        "scores",
        partial(_write_scores, trees=workspace.trees()),
        ("saved_trees",),
        (SCORES_TABLE,),
    )
    stages = [
        *build_data_stages(workspace),
        scoring_stage,
        Stage("picks", _write_picks, outputs=(PICKS_TABLE,)),
    ]
    picks_table = workspace.table(PICKS_TABLE, PICKS_SCHEMA)
    baseline_table = workspace.table("earlier_picks", PICKS_SCHEMA)

    fingerprint = workspace.fingerprint([name for s in stages for name in s.inputs])
    if not baseline_table.is_tagged(fingerprint):
        baseline_workspace = _PreviousDayWorkspace(
            spark, input_dir, workspace.output_dir
        )
        baseline_master_stage = replace(
            MASTER_STAGE,
            run=partial(write_master, may_be_empty=True),
            settings="day before",
        )
        run_stages(baseline_workspace, [UNIVERSE_STAGE], named=UNIVERSE_STAGE.name)
        run_stages(
            baseline_workspace,
            [baseline_master_stage if s is MASTER_STAGE else s for s in stages],
        )
        baseline_table.replace(picks_table.read(), tag=fingerprint)

    refresh_fund_universe(spark, input_dir, workspace.output_dir)
    run_stages(workspace, stages, stage)
    if stage not in (None, stages[-1].name):
        return empty_dataframe(spark, PICK_CHANGES_SCHEMA)
    return _diff_picks(
        baseline_table.read(), picks_table.read(), universe_table(workspace).read()
    )


def _write_scores(workspace: Workspace, trees: Sequence[Tree]) -> None:
    workspace.table(SCORES_TABLE, SCORES_SCHEMA).replace(
        with_scores(universe_dataset(workspace).read(), trees)
    )


def _write_picks(workspace: Workspace) -> None:
    workspace.table(PICKS_TABLE, PICKS_SCHEMA).replace(
        with_pick_flag(workspace.table(SCORES_TABLE, SCORES_SCHEMA).read(), ["quarter"])
    )


def _diff_picks(
    old_picks: DataFrame, new_picks: DataFrame, universe: DataFrame
) -> DataFrame:
    was_pick = F.col("old.is_pick")
    is_pick = F.col("new.is_pick")
    change_type = (
        F.when(was_pick & is_pick, "stayed")
        .when(is_pick, "entered")
        .when(was_pick, "exited")
    )
    joined = old_picks.alias("old").join(
        new_picks.alias("new"), list(DATASET_KEY), "full"
    )
    return joined.join(universe.alias("listed"), "schemecode", "left").select(
        *DATASET_KEY,
        F.coalesce("listed.schemename", "old.schemename").alias("schemename"),
        F.col("old.prediction_prob").alias("old_prob"),
        F.col("new.prediction_prob").alias("new_prob"),
        change_type.otherwise("unpicked").alias("pick_change"),
    )
