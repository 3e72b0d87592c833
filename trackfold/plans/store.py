"""Trained models in a folder, so that another process predicts from them and fits nothing.

A store is a folder of tables.  Four are what predictions need: ``saved_models`` (tree nodes of the
classifiers), ``saved_rules``, ``saved_outlier_trees`` and ``saved_settings`` (baseline, metric moments
and the outlier score's cutoff).  A manifest with the number of rows of each table is written last, so
a store without one is an interrupted write.  Folders that came from elsewhere may lack it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.config import OUTLIER_METRICS
from trackfold.operators import detect, learn
from trackfold.operators.trees import LEAF
from trackfold.plans.training import Training
from trackfold.sources.tables import read_table

TREES = "tree int, node int, metric string, threshold double, left_node int, right_node int, n_runs long"


def outlier_trees(training: Training) -> DataFrame:
    """The outlier forest in the form in which it is saved: values up to a node's threshold go left."""
    spark, fitted = training.spark, training.forest
    if fitted is None:
        return spark.createDataFrame([], TREES)
    nodes = pd.DataFrame(fitted.nodes)
    metric = [OUTLIER_METRICS[f] if f >= 0 else LEAF for f in nodes["feature"]]
    return spark.createDataFrame(pd.DataFrame({
        "tree": nodes["tree"], "node": nodes["node"], "metric": metric,
        "threshold": np.nextafter(nodes["threshold"].astype(float).fillna(0.0), -np.inf),
        "left_node": nodes["left"], "right_node": nodes["right"], "n_runs": nodes["size"]}), TREES)


def settings_rows(training: Training) -> list[tuple[str, float]]:
    """The numbers that detectors need besides their trees."""
    base = training.fleet.baseline.first()
    rows = [("pos_error.mean", base["mean_pos_error"]), ("pos_error.std", base["std_pos_error"])]
    for metric, (mean, std) in detect.metric_moments(training.fleet.run_metrics).items():
        rows += [(f"{metric}.mean", mean), (f"{metric}.std", std)]
    if training.forest is not None:
        rows += [("outlier_score.cutoff", training.forest.offset), ("outlier_forest.sample", training.forest.sample)]
    return [(name, None if value is None else float(value)) for name, value in rows]


def tables_of(training: Training) -> dict[str, DataFrame]:
    """Everything that a store keeps of a training."""
    nodes = training.nodes.withColumnRenamed("value", "positive_share")
    return {
        "saved_models": nodes,
        "saved_rules": training.rules.select("mode", "label", "rank", "conditions", "confidence", "support"),
        "saved_outlier_trees": outlier_trees(training),
        "saved_settings": training.spark.createDataFrame(settings_rows(training), "name string, value double"),
        "surrogates": training.surrogate_nodes,
        "importance": training.importance,
        "thresholds": training.rule_thresholds,
        "selection": training.selection,
    }


def save_models(training: Training, folder: str) -> None:
    """Write a training's models and tables to a new folder, the manifest last."""
    counts = []
    for name, table in tables_of(training).items():
        table.write.parquet(f"{folder}/{name}.parquet")
        counts.append((name, read_table(training.spark, folder, name).count()))
    training.spark.createDataFrame(counts, "name string, n_rows long").coalesce(1).write.json(f"{folder}/manifest")


class ModelStore:
    """Saved models, read back. ``own`` demands the manifest that :func:`save_models` writes."""

    def __init__(self, spark: SparkSession, folder: str, own: bool = False):
        self.spark, self.folder = spark, folder
        if own:
            for r in spark.read.schema("name string, n_rows long").json(f"{folder}/manifest").collect():
                if read_table(spark, folder, r["name"]).count() != r["n_rows"]:
                    raise ValueError(f"table {r['name']} of the store {folder} is incomplete")

    @property
    def nodes(self) -> DataFrame:
        """Nodes of the classifiers; trees are averaged unless they say otherwise."""
        saved = read_table(self.spark, self.folder, "saved_models")
        combine = F.col("combine") if "combine" in saved.columns else F.lit("mean")
        return saved.select("mode", "label", combine.alias("combine"), "tree", "node", "feature", "threshold", "left_node",
                            "right_node", F.col("positive_share").alias("value"))

    @property
    def rules(self) -> DataFrame:
        """Rules with their logic text (fol) and sentence (prose)."""
        return learn.describe_rules(read_table(self.spark, self.folder, "saved_rules"))

    @property
    def settings(self) -> DataFrame:
        return read_table(self.spark, self.folder, "saved_settings")

    @property
    def trees(self) -> DataFrame:
        return read_table(self.spark, self.folder, "saved_outlier_trees")
