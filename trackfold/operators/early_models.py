"""Early-warning classifiers: per label, a balanced L2 logistic regression on the 28 early features.

Preprocessing is fitted on the training rows only: exact per-feature medians fill
missing values, then population z-scores (a constant feature scores 0).  The fit is
the ``C = 1`` L2 objective of the usual formulation with balanced class weights and
a free intercept.  All models (every label, and every fold of it) are fitted side by
side by Newton's method: each step is one job that sums slopes and curvatures over
the runs.  Cross-validation scores held-out folds with the rank metrics of
:func:`trackfold.functions.stats.rank_quality` (exact ROC-AUC and step-wise average
precision, both from grouped running sums).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackfold.config import EARLY_FEATURES, RULE_LABELS
from trackfold.functions.numeric import finite_or_null
from trackfold.functions.ranking import rank_within
from trackfold.functions.stats import rank_quality

K = ["scenario", "run_id"]
TASK_RUNS = 20_000
NEWTON_STEPS = 100


@dataclass
class Preprocess:
    medians: dict
    means: dict
    stds: dict

    def apply(self, df: DataFrame, names=EARLY_FEATURES) -> DataFrame:
        other = [c for c in df.columns if c not in names]
        return df.select(*other, *[self.standardised(n).alias(n) for n in names])

    def standardised(self, name: str) -> Column:
        """The feature with its median where missing, as a z-score; 0 if it was constant."""
        filled = F.coalesce(finite_or_null(F.col(name)), F.lit(self.medians.get(name) or 0.0))
        std = self.stds.get(name)
        z = (filled - F.lit(self.means.get(name) or 0.0)) / F.lit(std) if std else F.lit(0.0)
        return z.cast("double")


    def matrix(self, x: np.ndarray) -> np.ndarray:
        """Rows of raw features (NaN where missing) as z-scores, with a last column of ones."""
        medians, means, stds = (np.array([part[n] or 0.0 for n in part]) for part in (self.medians, self.means, self.stds))
        z = (np.where(np.isnan(x), medians, x) - means) / np.where(stds > 0, stds, np.inf)
        return np.column_stack([z, np.ones(len(x))])


@dataclass
class Logistic:
    coefficients: DenseVector
    intercept: float

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with the ``probability`` of not having and of having the label, for its vector of ``features``."""
        weights = F.array(*[F.lit(float(c)) for c in self.coefficients])
        terms = F.zip_with(vector_to_array("features"), weights, lambda x, c: x * c)
        p = 1 / (1 + F.exp(-F.aggregate(terms, F.lit(self.intercept), lambda total, term: total + term)))
        return df.withColumn("probability", array_to_vector(F.array(1 - p, p)))

    def probability(self, z: np.ndarray) -> np.ndarray:
        """Probability of the label for each row of z-scores; summed row by row, so that equal runs get equal scores."""
        return _sigmoid((z[:, :-1] * self.coefficients.toArray()).sum(axis=1) + self.intercept)


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logit))


def by_label(features: DataFrame, labels: list[str], names=EARLY_FEATURES) -> DataFrame:
    """One row per run and label: ``y`` (1 if the run has the label) and its features ``x``, null where not finite."""
    cases = F.array(*[F.struct(F.lit(n).alias("label"), F.col(f"label_{n}").cast("int").alias("y")) for n in labels])
    x = F.array(*[finite_or_null(F.col(n)).cast("double") for n in names])
    return features.select(*K, x.alias("x"), F.explode(cases).alias("c")).select(*K, "c.label", "c.y", "x")


def fit_preprocess(rows: DataFrame, held: list[int], names=EARLY_FEATURES) -> dict:
    """``{(label, held-out fold): (preprocess, {y: number of rows})}``, each from the rows of the other folds.

    Exact medians of the finite values, then mean and population std after filling.
    """
    case = ["label", "held"]
    values = [F.get("x", F.lit(i)).alias(n) for i, n in enumerate(names)]
    train = rows.withColumn("held", F.explode(F.array(*[F.lit(f) for f in held]))).filter("fold != held").select(
        *case, "y", *values)
    medians = train.groupBy(*case).agg(*[F.median(n).alias(f"median_{n}") for n in names]).persist()
    filled = train.join(F.broadcast(medians), case).select(
        *case, "y", *[F.coalesce(n, f"median_{n}", F.lit(0.0)).alias(n) for n in names])
    spread = filled.groupBy(*case).agg(
        F.count_if(F.col("y") == 0).alias("n0"), F.count_if(F.col("y") == 1).alias("n1"),
        *[F.avg(n).alias(f"mean_{n}") for n in names], *[F.stddev_pop(n).alias(f"std_{n}") for n in names])
    out = {}
    for r in spread.join(F.broadcast(medians), case).collect():
        parts = ({n: r[f"{part}_{n}"] for n in names} for part in ("median", "mean", "std"))
        out[r["label"], r["held"]] = Preprocess(*parts), {0: r["n0"], 1: r["n1"]}
    medians.unpersist()
    return out


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """``(label, fold, y, x)`` of the runs of each label and fold in a batch."""
    for batch in batches:
        for (label, fold), part in batch.groupby(["label", "fold"]):
            yield label, fold, part["y"].to_numpy(), np.array(part["x"].tolist(), dtype=float)


def _slopes(rows: DataFrame, prepared: dict, points: dict) -> dict:
    """Weighted loss, gradient and curvature of every case at its point, summed over its training rows."""
    cases = list(points)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for label, fold, y, x in _blocks(batches):
            for i, case in enumerate(cases):
                if case[0] != label or case[1] == fold:
                    continue
                pre, counts = prepared[case]
                z = pre.matrix(x)
                weight = sum(counts.values()) / (2.0 * np.where(y == 1, counts[1], counts[0]))
                logit = z @ points[case]
                p = _sigmoid(logit)
                loss = weight @ (np.logaddexp(0.0, logit) - y * logit)
                part = np.concatenate([[loss], z.T @ (weight * (p - y)), ((z.T * (weight * p * (1 - p))) @ z).ravel()])
                total[i] = total.get(i, 0.0) + part
        if total:
            yield pd.DataFrame({"i": list(total), "total": [t.tolist() for t in total.values()]})

    out: dict = {}
    for r in rows.select("label", "fold", "y", "x").mapInPandas(sums, "i int, total array<double>").collect():
        out[cases[r["i"]]] = out.get(cases[r["i"]], 0.0) + np.array(r["total"])
    return out


def fit_logistic(rows: DataFrame, held: list[int], names=EARLY_FEATURES) -> dict:
    """``{(label, held-out fold): (preprocess, model)}``, fitted on the rows of the other folds.

    ``rows`` are those of :func:`by_label` with their ``fold``; they are read once per Newton step.  A step that
    raises a model's loss is halved.
    """
    prepared = fit_preprocess(rows, held, names)
    size = len(names) + 1
    best = {case: (math.inf, np.zeros(size)) for case, (_, counts) in prepared.items() if counts[0] and counts[1]}
    step = {case: np.zeros(size) for case in best}
    for _ in range(NEWTON_STEPS):
        if not step:
            break
        points = {case: best[case][1] + d for case, d in step.items()}
        for case, total in _slopes(rows, prepared, points).items():
            point = points[case]
            ridge = np.append(np.ones(size - 1), 0.0)
            loss = total[0] + 0.5 * ridge @ point**2
            if loss > best[case][0] + 1e-12 * abs(loss):
                step[case] = step[case] / 2
                continue
            best[case] = loss, point
            slope = total[1:size + 1] + ridge * point
            step[case] = -np.linalg.solve(total[size + 1:].reshape(size, size) + np.diag(ridge), slope)
            if -slope @ step[case] <= 1e-12 * (1 + loss):
                del step[case]
    models = {}
    for case, (pre, counts) in prepared.items():
        # With one class only, that class is certain.
        point = best[case][1] if case in best else np.append(np.zeros(size - 1), math.inf if counts[1] else -math.inf)
        models[case] = pre, Logistic(DenseVector(point[:-1]), float(point[-1]))
    return models


def eligible_labels(features: DataFrame, label_names=RULE_LABELS, min_class: int = 12) -> list[str]:
    """Labels with at least ``min_class`` runs in each class."""
    row = features.agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"label_{n}").alias(n) for n in label_names]).first()
    out = []
    for n in label_names:
        pos = row[n] or 0
        if pos >= min_class and row["n"] - pos >= min_class:
            out.append(n)
    return out


def packed(features: DataFrame) -> DataFrame:
    """``features`` in memory, in as few parts as their number asks for.

    A fit reads its rows hundreds of times, and each time costs one task per part.
    """
    return features.repartition(1 + features.count() // TASK_RUNS).persist()


def fit_early_models(features: DataFrame, label_names=RULE_LABELS, min_class: int = 12) -> dict:
    """``{label: (preprocess, model)}`` for every label with enough runs in both classes."""
    labels = eligible_labels(features, label_names, min_class)
    if not labels:
        return {}
    rows = packed(by_label(features, labels).withColumn("fold", F.lit(0)))
    models = fit_logistic(rows, [-1])
    rows.unpersist()
    return {label: models[label, -1] for label in labels}


def coefficient_table(spark: SparkSession, models: dict, names=EARLY_FEATURES) -> DataFrame:
    rows = []
    for label, (_, model) in models.items():
        coef = model.coefficients.toArray()
        rows += [(label, names[i], float(coef[i])) for i in range(len(names))]
        rows.append((label, "(intercept)", float(model.intercept)))
    return spark.createDataFrame(rows, "label string, feature string, coefficient double")


def saved_form(spark: SparkSession, models: dict, names=EARLY_FEATURES) -> DataFrame:
    """Everything needed to apply the models: label, feature, coefficient, median, mean, std.

    The intercept is a row of its own without the last three.
    """
    rows = []
    for label, (pre, model) in models.items():
        rows += [(label, n, float(c), pre.medians[n], pre.means[n], pre.stds[n])
                 for n, c in zip(names, model.coefficients.toArray(), strict=True)]
        rows.append((label, "(intercept)", float(model.intercept), None, None, None))
    return spark.createDataFrame(
        rows, "label string, feature string, coefficient double, median double, mean double, std double")


def warnings(features: DataFrame, saved: DataFrame, cut: float = 0.5) -> DataFrame:
    """Probability of each saved model's label for every run of ``features``, and whether it reaches ``cut``.

    ``saved`` (see :func:`saved_form`) has about 30 rows per label.
    """
    models: dict[str, list] = {}
    for r in saved.collect():
        models.setdefault(r["label"], []).append(r)
    scores = []
    for label, parts in sorted(models.items()):
        pre = Preprocess(*({r["feature"]: r[part] for r in parts} for part in ("median", "mean", "std")))
        z = {n: pre.standardised(n) for n in EARLY_FEATURES}
        logit = sum((r["coefficient"] * z.get(r["feature"], F.lit(1.0)) for r in parts), F.lit(0.0))
        scores.append(F.struct(F.lit(label).alias("label"), (1 / (1 + F.exp(-logit))).alias("probability")))
    none = F.array().cast("array<struct<label:string,probability:double>>")
    return features.select(*K, F.explode(F.array(*scores) if scores else none).alias("s")).select(
        *K, "s.label", "s.probability", (F.col("s.probability") >= cut).alias("warned"))


def rank_coefficients(coefficients: DataFrame, top_overall: int = 15, top_per_label: int = 3) -> DataFrame:
    """Top features by their largest absolute standardised coefficient, and the top 3 per label with sign."""
    coef = coefficients.filter(F.col("feature") != "(intercept)")
    overall = coef.groupBy("feature").agg(F.max(F.abs("coefficient")).alias("max_abs"))
    overall = overall.withColumn(
        "overall_rank", F.row_number().over(Window.orderBy(F.col("max_abs").desc(), "feature"))
    )
    per = Window.partitionBy("label").orderBy(F.abs("coefficient").desc(), "feature")
    ranked = coef.withColumn("label_rank", F.row_number().over(per))
    return ranked.join(overall, "feature").filter(
        (F.col("overall_rank") <= top_overall) | (F.col("label_rank") <= top_per_label)
    ).select(
        "label", "feature", "coefficient",
        F.when(F.col("coefficient") > 0, F.lit("+")).otherwise(F.lit("-")).alias("sign"),
        F.col("label_rank").cast("int"), F.col("overall_rank").cast("int"), "max_abs",
        (F.col("overall_rank") <= top_overall).alias("top_overall"),
        (F.col("label_rank") <= top_per_label).alias("top_for_label"),
    )


def evaluate_early_models(features: DataFrame, label_names=RULE_LABELS, k: int = 5, seed: int = 42,
                          min_class: int = 12) -> DataFrame:
    """Stratified k-fold ROC-AUC and average precision per label, refitting preprocessing per fold.

    Returns mean and population std of both over folds, the base rate and a verdict:
    ``yes`` if AP > 0.3 and ROC > 0.6, ``partial`` if ROC > 0.55, else ``weak``.
    """
    spark = features.sparkSession
    labels = eligible_labels(features, label_names, min_class)
    per_fold, base = [], {}
    if labels:
        hashed = by_label(features, labels).withColumn("_h", F.xxhash64(F.lit(seed), "label", *K))
        ranked = rank_within(hashed, ["label", "y"], ["_h", *K], "_r")
        data = packed(ranked.withColumn("fold", F.pmod(F.col("_r"), F.lit(k)).cast("int")).drop("_h", "_r"))
        models = fit_logistic(data, list(range(k)))

        def held_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for label, fold, y, x in _blocks(batches):
                pre, model = models[label, fold]
                yield pd.DataFrame({"label": label, "fold": fold, "score": model.probability(pre.matrix(x)), "y": y})

        scores = data.select("label", "fold", "y", "x").mapInPandas(held_out, "label string, fold int, score double, y int")
        per_fold = rank_quality(scores, ["label", "fold"], "score", "y").collect()
        base = {r["label"]: r["base"] for r in data.groupBy("label").agg(F.avg("y").alias("base")).collect()}
        data.unpersist()
    rows = []
    for label in labels:
        aucs = [r["roc_auc"] for r in per_fold if r["label"] == label]
        aps = [r["average_precision"] for r in per_fold if r["label"] == label]
        if not aucs:
            continue
        m_auc, m_ap = sum(aucs) / len(aucs), sum(aps) / len(aps)
        s_auc = math.sqrt(sum((a - m_auc) ** 2 for a in aucs) / len(aucs))
        s_ap = math.sqrt(sum((a - m_ap) ** 2 for a in aps) / len(aps))
        verdict = "yes" if (m_ap > 0.3 and m_auc > 0.6) else ("partial" if m_auc > 0.55 else "weak")
        rows.append((label, len(aucs), m_auc, s_auc, m_ap, s_ap, float(base[label]), verdict))
    df = spark.createDataFrame(
        rows,
        "label string, folds int, roc_auc_mean double, roc_auc_std double, ap_mean double, ap_std double, "
        "base_rate double, verdict string",
    )
    return df.withColumn(
        "ap_rank", F.row_number().over(Window.orderBy(F.col("ap_mean").desc(), "label")).cast("int")
    ).withColumn("top5", F.col("ap_rank") <= 5)
