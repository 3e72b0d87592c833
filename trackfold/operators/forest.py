"""Isolation forest over standardised run metrics (Liu, Ting and Zhou, ICDM 2008).

Fitting: a seeded hash draws a bounded pool of ``trees * psi`` runs (a top-k, which
Spark computes per task before merging), each tree takes the ``psi`` pool rows of
lowest per-tree hash, and ``groupBy(tree).applyInPandas`` grows the trees, so no
task ever sees more than ``psi`` rows.  The nodes form a small table
(``trees * (2 psi - 1)`` rows at most) that is collected as the model.

Scoring: the node arrays ride along with a ``mapInPandas`` function; every run's
expected path length is evaluated in vectorised numpy over Arrow batches.  The
flagging cutoff is the training score at the contamination quantile, found with an
exact distributed rank.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackfold.functions.ranking import rank_within

K = ["scenario", "run_id"]
EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
    ]
)


def average_path(n):
    """Expected path length of an unsuccessful search in a binary search tree of ``n`` items."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[n == 2] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def _grow(tree_id: int, x: np.ndarray, seed: int, max_depth: int) -> list[tuple]:
    rng = np.random.default_rng([seed, tree_id])
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([tree_id, me, depth, -1, 0.0, -1, -1, int(idx.size)])
        if depth >= max_depth or idx.size <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return me
        f = int(rng.choice(usable))
        cut = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < cut
        nodes[me][3] = f
        nodes[me][4] = cut
        nodes[me][5] = build(idx[go_left], depth + 1)
        nodes[me][6] = build(idx[~go_left], depth + 1)
        return me

    build(np.arange(x.shape[0]), 0)
    return [tuple(n) for n in nodes]


def fit_forest(z: DataFrame, columns: list[str], trees: int = 100, psi: int = 256, seed: int = 42) -> DataFrame:
    """Grow ``trees`` isolation trees; returns the node table (one row per node)."""
    rows = z.select(*K, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in columns])
    total = rows.count()
    sample = min(psi, total)
    max_depth = int(math.ceil(math.log2(max(sample, 2))))
    # Every tree draws its rows from the whole table: those with its smallest hashes.  A hash limit that about
    # four times the sample passes keeps the ranking small; only if it ever passed too few would a tree be smaller.
    drawn = rows.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).withColumn(
        "_ht", F.xxhash64(F.lit(seed), "tree", *K))
    if total > 4 * psi:
        drawn = drawn.filter(F.pmod(F.col("_ht"), F.lit(1 << 30)) < int((1 << 30) * 4 * psi / total))
    per_tree = rank_within(drawn, ["tree"], ["_ht", *K], "_r").filter(F.col("_r") < sample)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_ht", "scenario", "run_id"])
        x = pdf[columns].to_numpy(dtype=float)
        rows = _grow(int(pdf["tree"].iloc[0]), x, seed, max_depth)
        return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])

    return per_tree.select("tree", "_ht", *K, *columns).groupBy("tree").applyInPandas(grow, NODE_SCHEMA)


@dataclass
class Forest:
    """A fitted forest: node arrays, the training sample size, the feature order and the cutoff."""

    nodes: pd.DataFrame
    sample: int
    columns: list[str]
    offset: float | None = None

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, columns: list[str], sample: int, offset: float | None = None):
        return cls(nodes.sort_values(["tree", "node"]).reset_index(drop=True), sample, list(columns), offset)


def path_scores(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Anomaly score ``-2^(-E[h]/c(psi))`` per row: more negative is more isolated."""
    nodes = forest.nodes
    total = np.zeros(x.shape[0])
    trees = nodes["tree"].unique()
    for t in trees:
        tn = nodes[nodes["tree"] == t].sort_values("node")
        feat = tn["feature"].to_numpy()
        thr = tn["threshold"].to_numpy()
        left = tn["left"].to_numpy()
        right = tn["right"].to_numpy()
        size = tn["size"].to_numpy()
        depth = tn["depth"].to_numpy()
        at = np.zeros(x.shape[0], dtype=int)
        for _ in range(int(depth.max()) + 1):
            f = feat[at]
            inner = f >= 0
            if not inner.any():
                break
            fx = x[np.arange(x.shape[0]), np.where(inner, f, 0)]
            nxt = np.where(fx < thr[at], left[at], right[at])
            at = np.where(inner, nxt, at)
        total += depth[at] + average_path(size[at])
    mean_h = total / max(len(trees), 1)
    return -np.power(2.0, -mean_h / average_path([forest.sample])[0])


def score_forest(z: DataFrame, forest: Forest | None) -> DataFrame:
    """Score every row of ``z``: ``outlier_score`` and ``outlier`` (score below the cutoff).

    An unfitted forest scores 0.0 and flags nothing.
    """
    if forest is None:
        return z.select(*K, F.lit(0.0).alias("outlier_score"), F.lit(False).alias("outlier"))
    cols = forest.columns
    schema = T.StructType(
        [T.StructField("scenario", T.StringType()), T.StructField("run_id", T.IntegerType()),
         T.StructField("outlier_score", T.DoubleType())]
    )

    def score(batches):
        for pdf in batches:
            x = pdf[cols].fillna(0.0).to_numpy(dtype=float)
            yield pd.DataFrame(
                {"scenario": pdf["scenario"], "run_id": pdf["run_id"], "outlier_score": path_scores(forest, x)}
            )

    scored = z.select(*K, *cols).mapInPandas(score, schema)
    offset = forest.offset if forest.offset is not None else float("-inf")
    return scored.withColumn("outlier", F.col("outlier_score") < F.lit(offset))


def quantile_cutoff(scores: DataFrame, q: float, col: str = "outlier_score") -> float | None:
    """Linear-interpolated ``q`` quantile of a score column, from an exact distributed rank."""
    n = scores.count()
    if n == 0:
        return None
    pos = q * (n - 1)
    lo, hi = int(math.floor(pos)), int(math.ceil(pos))
    ranked = rank_within(scores.select(col, *K).withColumn("_all", F.lit(0)), ["_all"], [col, *K], "_r")
    picked = {r["_r"]: r[col] for r in ranked.filter(F.col("_r").isin(lo, hi)).collect()}
    return float(picked[lo] + (picked[hi] - picked[lo]) * (pos - lo))


def fit_isolation_forest(z: DataFrame, columns: list[str], trees: int = 100, contamination: float = 0.15,
                         seed: int = 42, psi: int = 256, min_rows: int = 10) -> Forest | None:
    """Fit the forest and its contamination cutoff; ``None`` below ``min_rows`` runs."""
    n = z.count()
    if n < min_rows:
        return None
    nodes = fit_forest(z, columns, trees, psi, seed).toPandas()
    forest = Forest.from_nodes(nodes, columns, min(psi, n))
    train_scores = score_forest(z, forest)
    forest.offset = quantile_cutoff(train_scores, contamination)
    return forest
