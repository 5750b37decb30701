"""Point-in-time backfill of past quarters, free of look-ahead bias."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feeworth.jobs.scoring import load_stored_model
from feeworth.ml.explain import with_scores
from feeworth.operators.selection import with_pick_flag
from feeworth.operators.vintages import point_in_time_dataset
from feeworth.schemas import DATASET_KEY, FEATURES
from feeworth.session import materialize, run_concurrently
from feeworth.workspace import Workspace

POINT_IN_TIME_COLUMNS = (
    "nav_date",
    *(name for name in FEATURES if name != "expense_gap"),
)


def backfill_picks_as_known(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare point-in-time picks, using only prices published by each quarter end, with picks from the current feed.

    A mismatch between `known_pick` and `final_pick` indicates look-ahead bias: because of late-arriving
    or corrected prices, a backtest on current data holds a fund that could not have been picked at the time.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    trees = load_stored_model(workspace, model_dir)

    def score_and_pick(
        prefix: str, dataset: DataFrame, *extra_columns: str
    ) -> DataFrame:
        scores = materialize(
            with_scores(dataset, trees).select(
                *DATASET_KEY, *extra_columns, "prediction_prob"
            )
        )
        renames = {"prediction_prob": f"{prefix}_prob", "is_pick": f"{prefix}_pick"}
        return with_pick_flag(scores, ["quarter"]).withColumnsRenamed(renames)

    point_in_time_df = point_in_time_dataset(
        workspace.read("nav_feed"), workspace.benchmark()
    )
    tasks = [
        partial(score_and_pick, "known", point_in_time_df, *POINT_IN_TIME_COLUMNS),
        partial(score_and_pick, "final", workspace.dataset()),
    ]
    known_picks, final_picks = run_concurrently(spark, tasks)
    joined = known_picks.join(final_picks, list(DATASET_KEY), "full").fillna(
        False, ["known_pick", "final_pick"]
    )
    columns = [
        *DATASET_KEY,
        *POINT_IN_TIME_COLUMNS,
        "known_prob",
        "final_prob",
        "known_pick",
        "final_pick",
    ]
    return workspace.write("picks_as_known", joined.select(columns))
