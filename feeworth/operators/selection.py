"""Select the top-scoring schemes for each quarter and measure turnover between quarters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeworth.functions.periods import (
    add_quarters,
    label_start,
    quarter_label,
    quarter_start,
)
from feeworth.operators.balance import broadcast_if_small
from feeworth.operators.metrics import has_valid_score
from feeworth.operators.ranking import TOP_SHARE, top_share


def latest_scores(prediction_log: DataFrame) -> DataFrame:
    """Return the latest valid score and its outcome for each model, scheme and quarter."""
    latest = (
        prediction_log.filter(has_valid_score())
        .groupBy(
            "model_name", quarter_start("snapshot_date").alias("quarter"), "schemecode"
        )
        .agg(
            *[
                F.max_by(name, "prediction_id").alias(name)
                for name in ("prediction_prob", "outcome")
            ]
        )
    )
    return latest.withColumn("quarter", quarter_label("quarter"))


def tie_break_column(scores: DataFrame) -> str:
    """Return the ascending tie-break column: `line_no` for a supplied dataset, otherwise `schemecode`."""
    return "line_no" if "line_no" in scores.columns else "schemecode"


def top_schemes(
    scores: DataFrame, by: Sequence[str], share: float = TOP_SHARE
) -> DataFrame:
    """Return the top `share` of each group by predicted probability, with `pick_rank` and `candidates`.

    At least one scheme is selected per group. `scores` should be materialized.
    """
    picks = top_share(
        scores, "prediction_prob", [tie_break_column(scores)], by, share, at_least=1
    )
    return picks.withColumnsRenamed(
        {"position": "pick_rank", "group_size": "candidates"}
    )


def with_pick_flag(
    scores: DataFrame, by: Sequence[str], share: float = TOP_SHARE
) -> DataFrame:
    """Add `is_pick`, true for rows in `top_schemes`. Each row is compared only with its group's lowest-ranked pick."""
    sort_key = F.struct(
        (-F.col("prediction_prob")).alias("doubt"), tie_break_column(scores)
    )
    cutoffs = broadcast_if_small(
        top_schemes(scores, by, share)
        .groupBy(*by)
        .agg(F.max(sort_key).alias("cut_off"))
    )
    return scores.join(cutoffs, list(by)).select(
        *scores.columns, (sort_key <= F.col("cut_off")).alias("is_pick")
    )


def turnover(picks: DataFrame) -> DataFrame:
    """Count the picks that stayed, entered and exited since the previous quarter, per model and quarter."""

    def is_consecutive_quarter(*partition_cols: str) -> Column:
        quarter_window = Window.partitionBy(*partition_cols).orderBy(
            label_start("quarter")
        )
        return label_start(F.lag("quarter").over(quarter_window)) == add_quarters(
            label_start("quarter"), -1
        )

    counts = (
        picks.withColumn("stayed", is_consecutive_quarter("model_name", "schemecode"))
        .groupBy("model_name", "quarter")
        .agg(F.count("*").alias("picks"), F.count_if("stayed").alias("stayed"))
    )
    previous_pick_count = F.lag("picks").over(
        Window.partitionBy("model_name").orderBy(label_start("quarter"))
    )
    has_previous_quarter = is_consecutive_quarter("model_name")
    entered = F.col("picks") - F.col("stayed")
    return counts.withColumns(
        {
            "entered": entered,
            "exited": F.when(
                has_previous_quarter, previous_pick_count - F.col("stayed")
            ).otherwise(0),
            "turnover": F.when(has_previous_quarter, entered / F.col("picks")),
        }
    )
