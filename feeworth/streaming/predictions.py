"""Streaming model metrics computed from the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.functions.periods import quarter_label
from feeworth.operators.metrics import has_outcome, has_valid_score, predicted_class
from feeworth.streaming.runner import read_input_stream, write_streaming_aggregate
from feeworth.workspace import Workspace


def stream_model_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each model's mean score and accuracy per quarter, for drift monitoring."""
    workspace = Workspace(spark, input_dir, output_dir)
    outcome = F.when(has_outcome(), F.col("outcome"))
    quarterly_metrics_df = (
        read_input_stream(workspace, "prediction_log")
        .filter(has_valid_score())
        .groupBy("model_name", quarter_label("snapshot_date").alias("quarter"))
        .agg(
            F.count("*").alias("scored_rows"),
            F.avg("prediction_prob").alias("mean_prob"),
            F.count(outcome).alias("judged_rows"),
            F.avg(outcome).alias("positive_share"),
            F.avg((predicted_class() == outcome).cast("int")).alias("accuracy"),
        )
    )
    return write_streaming_aggregate(
        workspace, "model_metrics", quarterly_metrics_df, key=["model_name", "quarter"]
    )
