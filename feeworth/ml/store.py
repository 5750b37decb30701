"""Model persistence. Each save atomically replaces the previous model with the same name."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.schemas import FEATURES
from feeworth.sources import files
from feeworth.sources.inputs import read_input
from feeworth.sources.versions import VersionedFolder

PIPELINE = "pipeline"
TREES = "saved_trees"
SETTINGS_FILE = "settings.json"


class SavedModel:
    """Storage for one named model: its Spark ML pipeline and, for boosted models, a `saved_trees` table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, root)

    def save(self, model: PipelineModel) -> None:
        """Save a fitted pipeline, replacing the previous model."""

        def write(version_dir: str) -> None:
            model.save(f"{version_dir}/{PIPELINE}")
            classifier = model.stages[-1]
            if isinstance(classifier, GBTClassificationModel):
                stages_dir = f"{version_dir}/{PIPELINE}/stages"
                nodes = self.spark.read.parquet(
                    f"{stages_dir}/{max(files.list_child_names(self.spark, stages_dir))}/data"
                )
                _to_tree_table(nodes, classifier.treeWeights).write.parquet(
                    f"{version_dir}/{TREES}.parquet"
                )

        self.versions.publish(write, "model")

    def save_trees(self, trees: DataFrame, settings: Mapping[str, object]) -> None:
        """Save only the trees of a boosted model, along with the settings needed to retrain it."""

        def write(version_dir: str) -> None:
            trees.write.parquet(f"{version_dir}/{TREES}.parquet")
            files.write_text(
                self.spark, f"{version_dir}/{SETTINGS_FILE}", json.dumps(settings)
            )

        self.versions.publish(write, "model")

    def load(self) -> PipelineModel:
        """Load the saved pipeline."""
        return PipelineModel.load(f"{self.versions.current().path}/{PIPELINE}")

    def trees(self) -> DataFrame:
        """Load the saved trees of a boosted model."""
        return read_input(self.spark, self.versions.current().path, TREES)


def _to_tree_table(saved_nodes: DataFrame, tree_weights: list[float]) -> DataFrame:
    """Convert Spark ML's saved nodes to the `saved_trees` schema used for scoring and explanation.

    Spark branches left on `value <= threshold` and this schema on `value < threshold`, so thresholds are raised
    to the next representable double. Spark's log-odds are twice the weighted sum of the leaf predictions.
    """
    node = F.col("nodeData")
    is_split = node["leftChild"] >= 0
    threshold = F.get(node["split"]["leftCategoriesOrThreshold"], 0)
    split_fields = {
        "feature": F.get(F.lit(list(FEATURES)), node["split"]["featureIndex"]),
        "threshold": F.java_method(
            F.lit("java.lang.Math"), F.lit("nextUp"), threshold
        ).cast("double"),
        "left_child": node["leftChild"],
        "right_child": node["rightChild"],
    }
    node_struct = F.struct(
        *[F.when(is_split, value).alias(name) for name, value in split_fields.items()],
        F.when(
            ~is_split, 2 * F.get(F.lit(tree_weights), "treeID") * node["prediction"]
        ).alias("leaf_value"),
        node["rawCount"].alias("cover"),
    )
    tree_no = F.col("treeID").cast("bigint").alias("tree_no")
    converted_nodes = saved_nodes.select(
        tree_no, "nodeData.id", node_struct.alias("node")
    )
    return converted_nodes.groupBy("tree_no").agg(
        F.sort_array(F.collect_list(F.struct("id", "node")))["node"].alias("nodes")
    )
