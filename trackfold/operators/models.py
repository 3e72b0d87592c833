"""Anomaly forecasters: candidate classifiers, cross-validated selection, importances, surrogates and rules.

One model per feature mode and label.  A training table has one row per run, at most about
``Settings.train_rows`` per mode and label, so each fit is one bounded group: a single Spark
job fits every (mode, label, candidate, fold) side by side, another refits the winners.
Fitted models are tables of tree nodes (:mod:`trackfold.operators.trees`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfold.config import CONTEXT_FEATURES
from trackfold.operators import trees

K = ["scenario", "run_id"]
ML = ["mode", "label"]
CANDIDATES = ("decision_tree", "random_forest", "gradient_boosting")
NODES = f"mode string, label string, candidate string, {trees.NODE_COLUMNS}"


def min_leaf(n: int, floor_: int, share: float) -> int:
    return max(floor_, int(math.floor(share * n)))


def matrix(rows: pd.DataFrame, names=CONTEXT_FEATURES) -> np.ndarray:
    """Feature values of the rows; missing ones count as 0."""
    return np.nan_to_num(rows[list(names)].to_numpy(float), nan=0.0)


def fit(candidate: str, rows: pd.DataFrame, seed: int, names=CONTEXT_FEATURES) -> pd.DataFrame:
    """Nodes of one candidate; trees and forests are class-balanced by ``weight``, boosting is not."""
    rows = rows.sort_values(K)
    x, y, names = matrix(rows, names), rows["target"].to_numpy(float), list(names)
    leaf = min_leaf(len(rows), 2, 0.02)
    if candidate == "decision_tree":
        tree, _ = trees.grow(trees.Binned(x), y, rows["weight"].to_numpy(float), trees.Shape(5, leaf), names)
        return trees.joined([tree], "mean")
    if candidate == "random_forest":
        shape = trees.Shape(6, leaf, max(1, int(math.sqrt(len(names)))))
        return trees.forest(x, y, rows["weight"].to_numpy(float), shape, names, 100, seed)
    return trees.boosted(x, y, trees.Shape(4, leaf), names, 100, 0.1)


def bounded(train: DataFrame, most: int) -> DataFrame:
    """At most about ``most`` rows per mode and label, chosen by a hash of the run; all rows of smaller tables."""
    sizes = train.groupBy(*ML).agg(F.count(F.lit(1)).alias("_n"))
    keep = F.pmod(F.xxhash64(*K), F.lit(1_000_000)) / 1e6 * F.col("_n") < most
    return train.join(F.broadcast(sizes), ML).filter((F.col("_n") <= most) | keep).drop("_n")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal groups of rows over all cores: fitting costs far more than the few rows that it reads suggest."""
    return rows.repartition(4 * rows.sparkSession.sparkContext.defaultParallelism, *keys)


def cross_validate(train: DataFrame, seed: int = 42) -> DataFrame:
    """Positive-class F1 of every candidate on every fold: mode, label, candidate, held_out, f1.

    ``train`` has mode, label, run key, target, weight, fold and the context features.
    """
    def score(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        test = rows["fold"] == first["held_out"]
        model = trees.Model(fit(first["candidate"], rows[~test], seed), list(CONTEXT_FEATURES))
        hit, y = model.probability(matrix(rows[test])) >= 0.5, rows.loc[test, "target"].to_numpy() == 1
        total = hit.sum() + y.sum()
        return pd.DataFrame([[*first[[*ML, "candidate", "held_out"]], 2.0 * (hit & y).sum() / total if total else 0.0]],
                            columns=[*ML, "candidate", "held_out", "f1"])

    tasks = train.groupBy(*ML).agg(F.max("fold").alias("last")).select(
        *ML, F.explode(F.sequence(F.lit(0), "last")).alias("held_out"),
        F.array(*[F.lit(c) for c in CANDIDATES]).alias("candidates")).select(
        *ML, "held_out", F.explode("candidates").alias("candidate"))
    # One row per mode, label, fold and candidate.
    group = [*ML, "candidate", "held_out"]
    return spread(train.join(F.broadcast(tasks), ML), *group).groupBy(*group).applyInPandas(
        score, "mode string, label string, candidate string, held_out int, f1 double")


def select_models(scores: DataFrame, sizes: DataFrame) -> DataFrame:
    """Mean and deviation of each candidate's F1, and the chosen one: the best mean, the earlier candidate on ties."""
    order = F.array_position(F.array(*[F.lit(c) for c in CANDIDATES]), F.col("candidate"))
    mean = scores.groupBy(*ML, "candidate").agg(
        F.avg("f1").alias("mean_f1"), F.stddev_pop("f1").alias("std_f1"), F.count(F.lit(1)).cast("int").alias("folds"))
    best = F.row_number().over(Window.partitionBy(*ML).orderBy(F.round("mean_f1", 12).desc(), order))
    return mean.withColumn("chosen", best == 1).join(sizes, ML).select(
        *ML, "candidate", "mean_f1", "std_f1", "folds", "chosen", "n_rows")


def refit(train: DataFrame, selection: DataFrame, seed: int = 42) -> DataFrame:
    """Nodes of the chosen candidate of every mode and label, fitted on all its rows."""
    columns = [c.split()[0] for c in NODES.split(", ")]

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        return fit(first["candidate"], rows, seed).assign(**first[[*ML, "candidate"]])[columns]

    chosen = F.broadcast(selection.filter("chosen").select(*ML, "candidate"))  # one row per mode and label
    return spread(train.join(chosen, ML), *ML).groupBy(*ML).applyInPandas(one, NODES)


def score_with(nodes: DataFrame, features_by_mode: dict[str, DataFrame]) -> DataFrame:
    """Predicted class and positive probability of every run: mode, label, run key, predicted, probability.

    Each mode's models score the table of the same mode.  The nodes, at most a few thousand per
    model, are read once and sent to every task.
    """
    needed = ["mode", "label", "combine", "tree", "node", "feature", "threshold", "left_node", "right_node", "value"]
    table = nodes.select(needed).toPandas()
    schema = "mode string, label string, scenario string, run_id int, predicted int, probability double"
    out = nodes.sparkSession.createDataFrame([], schema)
    for mode, features in features_by_mode.items():
        models = {label: trees.Model(part, list(CONTEXT_FEATURES)) for label, part in table[table["mode"] == mode].groupby("label")}
        if not models:
            continue

        def score(batches: Iterator[pd.DataFrame], mode=mode, models=models) -> Iterator[pd.DataFrame]:
            for rows in batches:
                x = matrix(rows)
                for label, model in models.items():
                    p = model.probability(x)
                    yield rows[K].assign(mode=mode, label=label, predicted=(p >= 0.5).astype(int), probability=p)[
                        [*ML, *K, "predicted", "probability"]]

        out = out.unionByName(features.select(*K, *[F.col(n).cast("double").alias(n) for n in CONTEXT_FEATURES]).mapInPandas(
            score, schema))
    return out


def impurity_importance(nodes: DataFrame) -> DataFrame:
    """Each feature's share of the impurity that a model's trees remove, every tree counting alike."""
    tree, model = Window.partitionBy(*ML, "tree"), Window.partitionBy(*ML)
    share = nodes.filter(F.col("feature") != trees.LEAF).withColumn("share", F.col("gain") / F.sum("gain").over(tree))
    return share.groupBy(*ML, "feature").agg(F.sum("share").alias("share")).select(
        *ML, "feature", (F.col("share") / F.sum("share").over(model)).alias("impurity"))


def permutation_drops(model: trees.Model, x: np.ndarray, y: np.ndarray, repeats: int, seed: int) -> np.ndarray:
    """The mean drop of accuracy when one feature's values are dealt anew over the rows, per feature."""
    def accuracy(x: np.ndarray) -> float:
        return float(((model.probability(x) >= 0.5) == (y == 1)).mean())

    base, draw = accuracy(x), np.random.default_rng(seed)
    drops = np.zeros(x.shape[1])
    orders = [draw.permutation(len(x)) for _ in range(repeats)]
    for f in np.unique(model.feature[model.inner]):  # a feature that no node asks for can't matter
        moved = x.copy()
        for order in orders:
            moved[:, f] = x[order, f]
            drops[f] += (base - accuracy(moved)) / repeats
    return drops


def permutation_importance(nodes: DataFrame, train: DataFrame, repeats: int = 10, seed: int = 42) -> DataFrame:
    """Permutation importance of every feature for each model on its own training table."""
    def drops(model: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if model.empty or rows.empty:
            return pd.DataFrame(columns=[*ML, "feature", "permutation"])
        rows = rows.sort_values(K)
        found = permutation_drops(trees.Model(model, list(CONTEXT_FEATURES)), matrix(rows), rows["target"].to_numpy(), repeats, seed)
        return pd.DataFrame({"mode": model["mode"].iloc[0], "label": model["label"].iloc[0], "feature": CONTEXT_FEATURES,
                             "permutation": found})

    return nodes.groupBy(*ML).cogroup(train.groupBy(*ML)).applyInPandas(
        drops, "mode string, label string, feature string, permutation double")


def combined_importance(impurity: DataFrame, permutation: DataFrame, top: int = 5) -> DataFrame:
    """Impurity + normalised permutation importance, divided by its max; rank per mode and label."""
    w = Window.partitionBy(*ML)
    df = permutation.join(impurity, [*ML, "feature"], "left").fillna(0.0, ["impurity"])
    pmax = F.max("permutation").over(w)
    df = df.withColumn("permutation_norm", F.when(pmax > 0, F.col("permutation") / pmax).otherwise(F.col("permutation")))
    df = df.withColumn("raw", F.col("impurity") + F.col("permutation_norm"))
    rmax = F.max("raw").over(w)
    df = df.withColumn("importance", F.when(rmax > 0, F.col("raw") / rmax).otherwise(F.col("raw")))
    ranked = df.withColumn("rank", F.row_number().over(w.orderBy(F.col("importance").desc(), F.col("feature"))))
    return ranked.withColumn("top", F.col("rank") <= top).select(
        *ML, "feature", "impurity", "permutation", "importance", F.col("rank").cast("int"), "top")


# ---- surrogates and rules ----------------------------------------------------------
def fit_surrogates(train: DataFrame, teacher: DataFrame) -> DataFrame:
    """Nodes of a depth-4 tree per mode and label that imitates the teacher's predictions, its classes balanced.

    ``teacher`` has mode, label, run key and predicted.
    """
    columns = [c.split()[0] for c in NODES.split(", ")]

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(K)
        y = rows["predicted"].to_numpy(float)
        weight = len(y) / (2.0 * np.where(y == 1, max((y == 1).sum(), 1), max((y == 0).sum(), 1)))
        tree, _ = trees.grow(trees.Binned(matrix(rows)), y, weight, trees.Shape(4, min_leaf(len(y), 5, 0.02)), list(CONTEXT_FEATURES))
        return trees.joined([tree], "mean").assign(candidate="surrogate", **rows.iloc[0][ML])[columns]

    return train.join(teacher.select(*ML, *K, "predicted"), [*ML, *K]).groupBy(*ML).applyInPandas(one, NODES)


def imitation(train: DataFrame, teacher: DataFrame, surrogate: DataFrame) -> DataFrame:
    """The true target, the teacher's and the surrogate's prediction of every training row."""
    return train.select(*ML, *K, F.col("target").cast("double").alias("y")).join(
        teacher.select(*ML, *K, F.col("predicted").cast("double").alias("teacher")), [*ML, *K]).join(
        surrogate.select(*ML, *K, F.col("predicted").cast("double").alias("surrogate")), [*ML, *K])


def surrogate_quality(scored: DataFrame, nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Fidelity to the teacher, and precision, recall, F1 and accuracy on the true labels (in-sample)."""
    agg = scored.groupBy(*ML).agg(
        F.avg((F.col("surrogate") == F.col("teacher")).cast("double")).alias("fidelity"),
        F.count_if((F.col("surrogate") == 1) & (F.col("y") == 1)).alias("tp"),
        F.count_if((F.col("surrogate") == 1) & (F.col("y") == 0)).alias("fp"),
        F.count_if((F.col("surrogate") == 0) & (F.col("y") == 1)).alias("fn"),
        F.avg((F.col("surrogate") == F.col("y")).cast("double")).alias("accuracy"),
    )
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0))
    shape = nodes.groupBy(*ML).agg(F.max("depth").alias("tree_depth"), F.count_if(F.col("feature") == trees.LEAF).alias("n_leaves"))
    n_rules = rules.groupBy(*ML).agg(F.count(F.lit(1)).alias("n_rules"))
    return agg.join(shape, ML).join(n_rules, ML, "left").select(
        *ML, "fidelity", precision.cast("double").alias("precision"), recall.cast("double").alias("recall"),
        f1.cast("double").alias("f1"), "accuracy", F.coalesce(F.col("n_rules"), F.lit(0)).cast("int").alias("n_rules"),
        "tree_depth", F.col("n_leaves").cast("int"))


def extract_rules(nodes: DataFrame, max_depth: int = 4, min_share: float = 0.5, min_rows: int = 3) -> DataFrame:
    """One rule per leaf with weighted positive share >= ``min_share`` and >= ``min_rows`` rows.

    Conditions run from the root to the leaf (left ``<=``, right ``>``).  Rules are
    ranked by confidence, then support, both descending, then leaf order.  A tree
    without positive leaves yields no rule.
    """
    inner = nodes.filter(F.col("feature") != trees.LEAF)
    children = None
    for side, op in (("left_node", "<="), ("right_node", ">")):
        part = inner.select(*ML, "node", F.col(side).alias("child"), F.struct("feature", F.lit(op).alias("op"), "threshold").alias("cond"))
        children = part if children is None else children.unionByName(part)
    cond_type = "array<struct<feature:string,op:string,threshold:double>>"
    frontier = done = nodes.filter(F.col("node") == 0).select(*ML, "node", F.expr(f"CAST(array() AS {cond_type})").alias("conditions"))
    for _ in range(max_depth):
        frontier = frontier.join(children, [*ML, "node"]).select(
            *ML, F.col("child").alias("node"), F.concat("conditions", F.array(F.col("cond"))).alias("conditions"))
        done = done.unionByName(frontier)
    leaves = nodes.filter((F.col("feature") == trees.LEAF) & (F.col("value") >= min_share) & (F.col("support") >= min_rows)).select(
        *ML, "node", F.col("value").alias("confidence"), "support")
    rank = Window.partitionBy(*ML).orderBy(F.col("confidence").desc(), F.col("support").desc(), F.col("node"))
    return done.join(leaves, [*ML, "node"]).select(
        *ML, F.row_number().over(rank).cast("int").alias("rank"), "node", "conditions", "confidence", "support",
        F.size("conditions").cast("int").alias("depth"))
