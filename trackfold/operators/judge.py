"""Judging runs by a saved error baseline and a saved outlier forest; nothing is fitted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.config import OUTLIER_METRICS
from trackfold.operators.detect import apply_standardization
from trackfold.operators.forest import Forest, score_forest

K = ["scenario", "run_id"]
OUTLIER_LABEL = "Isolation Forest"


def saved_baseline(numbers: DataFrame) -> DataFrame:
    """The error baseline (one row) among the saved numbers (name, value)."""
    return numbers.agg(*[F.max(F.when(F.col("name") == f"pos_error.{part}", F.col("value"))).alias(f"{part}_pos_error")
                         for part in ("mean", "std")])


def saved_forest(trees: DataFrame, cutoff: float, sample: int = 256) -> Forest:
    """A forest from its saved nodes: tree, node (0 is the root), metric, threshold, left_node, right_node, n_runs.

    A forest has at most ``2 * sample`` nodes per tree, however many runs it was fitted on.
    """
    t = trees.toPandas().sort_values(["tree", "node"], ignore_index=True)
    order = {name: k for k, name in enumerate(OUTLIER_METRICS)}
    t["place"] = t.groupby("tree").cumcount()
    places = t.set_index(["tree", "node"])["place"]
    side = {s: places.reindex(pd.MultiIndex.from_frame(t[["tree", f"{s}_node"]])).fillna(-1).astype(int).to_numpy()
            for s in ("left", "right")}
    depth = np.full(len(t), -1)
    first = (t.index - t["place"]).to_numpy()  # of the node's tree
    level, d = np.flatnonzero(t["place"] == 0), 0
    while len(level):
        depth[level] = d
        inner = level[(t["metric"].to_numpy()[level] != "leaf")]
        level, d = np.concatenate([first[inner] + side[s][inner] for s in side]), d + 1
    nodes = pd.DataFrame({
        "tree": t["tree"], "node": t["place"], "depth": depth, "feature": t["metric"].map(order).fillna(-1).astype(int),
        # Saved trees send a value equal to the threshold left; the scorer sends only smaller ones there.
        "threshold": np.nextafter(t["threshold"].astype(float), np.inf), **side, "size": t["n_runs"]})
    return Forest.from_nodes(nodes, [f"z_{c}" for c in OUTLIER_METRICS], sample, cutoff)


def judge_runs(labelled: DataFrame, metrics: DataFrame, numbers: DataFrame, trees: DataFrame) -> DataFrame:
    """Labels and outlier score of every run of ``labelled``, the outlier label last.

    ``numbers`` holds the mean and deviation of each metric and the score's cutoff, about 20 rows.
    A missing metric counts as its mean.
    """
    saved = {r["name"]: r["value"] for r in numbers.collect()}
    moments = {c: (saved[f"{c}.mean"], saved[f"{c}.std"]) for c in OUTLIER_METRICS}
    forest = None  # the saved fleet may have been too small for one
    if saved.get("outlier_score.cutoff") is not None:
        forest = saved_forest(trees, saved["outlier_score.cutoff"], int(saved.get("outlier_forest.sample", 256)))
    scores = score_forest(apply_standardization(metrics, moments), forest)
    outlier = F.when(F.col("outlier"), F.array(F.lit(OUTLIER_LABEL))).otherwise(F.array().cast("array<string>"))
    return labelled.join(scores, K, "left").select(*K, F.concat("labels", outlier).alias("labels"), "outlier_score")
