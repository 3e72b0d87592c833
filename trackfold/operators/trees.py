"""Decision trees, forests and boosted trees as tables of nodes.

A model is a set of rows, one per node, so it can be stored, joined, turned into rules or sent
to every task like any other table.  Growing works on one bounded training table inside a
task; scoring walks all trees of a model at once over a batch of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

LEAF = "leaf"
NODE_COLUMNS = ("combine string, tree int, node int, depth int, feature string, threshold double, left_node int, "
                "right_node int, value double, support bigint, gain double")
MOST_BINS = 256


class Binned:
    """Feature values as bin numbers: a value is at most ``cuts[f][b]`` exactly if its bin is at most b."""

    def __init__(self, x: np.ndarray):
        self.cuts = []
        for column in x.T:
            known = np.unique(column)
            if len(known) > MOST_BINS:
                known = np.unique(np.quantile(column, np.linspace(0, 1, MOST_BINS), method="nearest"))
            self.cuts.append((known[1:] + known[:-1]) / 2)
        self.codes = np.stack([np.searchsorted(c, column) for c, column in zip(self.cuts, x.T, strict=True)], 1)
        self.width = int(self.codes.max(initial=0)) + 1


@dataclass(frozen=True)
class Shape:
    """Limits of a tree: its depth, the rows of a leaf, and how many features each split may choose from."""

    depth: int
    leaf: int
    tried: int | None = None


def best_split(data: Binned, rows: np.ndarray, target: np.ndarray, weight: np.ndarray, shape: Shape,
               draw: np.random.Generator | None) -> tuple[float, int, int]:
    """The largest drop of the weighted squared error (for 0/1 targets half the Gini impurity): drop, feature, bin."""
    features = np.arange(len(data.cuts))
    if shape.tried and draw is not None:
        features = np.sort(draw.choice(features, min(shape.tried, len(features)), replace=False))
    at = (data.codes[np.ix_(rows, features)] + np.arange(len(features)) * data.width).ravel()
    size = len(features) * data.width

    def below(values: np.ndarray | None) -> np.ndarray:
        spread = None if values is None else np.repeat(values, len(features))
        return np.bincount(at, spread, size).reshape(len(features), -1).cumsum(1)

    n, w, s = below(None), below(weight[rows]), below(weight[rows] * target[rows])
    all_w, all_s = w[:, -1:], s[:, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        drop = s**2 / w + (all_s - s) ** 2 / (all_w - w) - all_s**2 / all_w
    drop[(n < shape.leaf) | (len(rows) - n < shape.leaf) | ~np.isfinite(drop)] = 0
    k = int(drop.argmax())
    return float(drop.flat[k]), int(features[k // data.width]), k % data.width


def grow(data: Binned, target: np.ndarray, weight: np.ndarray, shape: Shape, names: list[str],
         draw: np.random.Generator | None = None) -> tuple[pd.DataFrame, list[tuple[int, np.ndarray]]]:
    """One tree, its nodes in depth-first order, and the rows of each leaf. Rows without weight don't count."""
    nodes, leaves = [], []

    def add(rows: np.ndarray, depth: int) -> int:
        node = len(nodes)
        value = float(np.average(target[rows], weights=weight[rows])) if len(rows) else 0.0
        nodes.append([node, depth, LEAF, 0.0, -1, -1, value, len(rows), 0.0])
        drop, feature, cut = best_split(data, rows, target, weight, shape, draw) if depth < shape.depth and len(rows) else (0, 0, 0)
        if drop <= 1e-9 * max(weight[rows].sum(), 1e-300):
            leaves.append((node, rows))
            return node
        low = data.codes[rows, feature] <= cut
        left, right = add(rows[low], depth + 1), add(rows[~low], depth + 1)
        nodes[node][2:6], nodes[node][8] = [names[feature], float(data.cuts[feature][cut]), left, right], drop
        return node

    add(np.flatnonzero(weight > 0), 0)
    return pd.DataFrame(nodes, columns=["node", "depth", "feature", "threshold", "left_node", "right_node", "value",
                                        "support", "gain"]), leaves


def joined(trees: list[pd.DataFrame], combine: str) -> pd.DataFrame:
    out = pd.concat([t.assign(tree=k) for k, t in enumerate(trees)], ignore_index=True)
    return out.assign(combine=combine)


def forest(x: np.ndarray, target: np.ndarray, weight: np.ndarray, shape: Shape, names: list[str], trees: int, seed: int) -> pd.DataFrame:
    """A random forest: every tree sees rows drawn with replacement and a share of the features at each split."""
    data, draw = Binned(x), np.random.default_rng(seed)
    return joined([grow(data, target, weight * np.bincount(draw.integers(0, len(x), len(x)), minlength=len(x)), shape,
                        names, draw)[0] for _ in range(trees)], "mean")


def boosted(x: np.ndarray, target: np.ndarray, shape: Shape, names: list[str], rounds: int, rate: float) -> pd.DataFrame:
    """Gradient boosting of the log-odds; tree 0 is a single leaf with the log-odds of the whole table."""
    data, even = Binned(x), np.ones(len(x))
    share = np.clip(target.mean(), 1e-6, 1 - 1e-6)
    odds = np.full(len(x), np.log(share / (1 - share)))
    trees = [grow(data, odds, even, Shape(0, 1), names)[0]]
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-odds))
        tree, leaves = grow(data, target - p, even, shape, names)
        tree["value"] = 0.0
        for node, rows in leaves:
            step = rate * float((target[rows] - p[rows]).sum() / max((p[rows] * (1 - p[rows])).sum(), 1e-12))
            tree.loc[node, "value"] = step
            odds[rows] += step
        trees.append(tree)
    return joined(trees, "log_odds")


class Model:
    """A model ready to score, from its nodes (see ``NODE_COLUMNS``; ``combine`` is mean or log_odds)."""

    def __init__(self, nodes: pd.DataFrame, names: list[str]):
        nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
        place = pd.Series(nodes.index, index=pd.MultiIndex.from_frame(nodes[["tree", "node"]]))
        self.roots = nodes.index[nodes["node"] == 0].to_numpy()
        self.inner = (nodes["feature"] != LEAF).to_numpy()
        order = {name: k for k, name in enumerate(names)}
        self.feature = np.array([order[f] if f != LEAF else 0 for f in nodes["feature"]], np.int64)
        self.threshold, self.value = nodes["threshold"].to_numpy(float), nodes["value"].to_numpy(float)
        self.left, self.right = (
            place.reindex(pd.MultiIndex.from_arrays([nodes["tree"], nodes[side]])).fillna(0).to_numpy(np.int64)
            for side in ("left_node", "right_node"))
        self.log_odds = bool((nodes["combine"] == "log_odds").any())

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of each row: values up to a node's threshold go left."""
        at = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        while self.inner[at].any():
            low = x[rows, self.feature[at]] <= self.threshold[at]
            at = np.where(self.inner[at], np.where(low, self.left[at], self.right[at]), at)
        values = self.value[at]
        return 1 / (1 + np.exp(-values.sum(1))) if self.log_odds else values.mean(1)
