"""Threshold mining, rule text, folds, rank metrics, p-values and the outlier forest."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from trackfold.functions.ranking import rank_within
from trackfold.functions.stats import correlation_p_value, rank_quality
from trackfold.operators import forest, learn
from trackfold.operators.early import feature_label_correlation

K = ["scenario", "run_id"]


def test_mine_thresholds_example(spark):
    rows = [("log", "x", f"s{i}", i, t, "f", float(i + 1)) for i, t in enumerate([0, 0, 0, 1, 1, 1])]
    long = spark.createDataFrame(rows, "mode string, label string, scenario string, run_id int, target int, "
                                       "feature string, value double")
    got = learn.mine_thresholds(long).collect()
    assert [(r["threshold"], r["direction"], r["gap"]) for r in got] == [(3.5, ">", 1.0)]


def test_mine_thresholds_only_lowest_candidates(spark):
    # 60 distinct values: the best split (between 55 and 56) is beyond the lowest 50 candidates
    rows = [("log", "x", f"s{i}", i, int(i >= 55), "f", float(i)) for i in range(60)]
    long = spark.createDataFrame(rows, "mode string, label string, scenario string, run_id int, target int, "
                                       "feature string, value double")
    r = learn.mine_thresholds(long, candidates=50).first()
    assert r["threshold"] <= 49.5


def test_describe_rules_text(spark):
    rules = spark.createDataFrame(
        [("log", "stuck", [("min_wall_distance", ">", 1.5), ("near_wall", "<=", 0.5)]),
         ("log", "stuck", [("noise_level", "<=", 0.0625)]),
         ("log", "stuck", [])],
        "mode string, label string, conditions array<struct<feature:string,op:string,threshold:double>>",
    )
    got = [(r["fol"], r["prose"]) for r in learn.describe_rules(rules).collect()]
    assert got[0] == ("∀t : min_wall_distance(t) > 1.500 ∧ ¬near_wall(t) ⇒ stuck",
                      "IF min wall distance > 1.500 AND robot is NOT near wall THEN stuck")
    assert got[1][0].startswith("∀t : noise_level(t) <= 0.06")
    assert got[2] == ("∀t : TRUE ⇒ stuck", "Always predict stuck")


def test_stratified_folds_balance_and_determinism(spark):
    rng = random.Random(7)
    rows = [("log", "x", f"s{i % 13}", i, int(rng.random() < 0.2), 1.0) for i in range(500)]
    train = spark.createDataFrame(rows, "mode string, label string, scenario string, run_id int, target int, "
                                        "weight double")
    a = learn.stratified_folds(train, 5, 42)
    b = learn.stratified_folds(train.repartition(11), 5, 42)
    key = lambda df: sorted((r["scenario"], r["run_id"], r["fold"]) for r in df.collect())
    assert key(a) == key(b)
    sizes = a.join(train, ["mode", "label", *K]).groupBy("target", "fold").count().collect()
    for t in (0, 1):
        counts = [r["count"] for r in sizes if r["target"] == t]
        assert max(counts) - min(counts) <= 1


def test_rank_within_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.random(), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double, i int").repartition(9)
    got = rank_within(df, ["g"], ["v", "i"], "r")
    expect = {}
    for g in "ab":
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        expect.update({r[2]: n for n, r in enumerate(ordered)})
    assert {r["i"]: r["r"] for r in got.collect()} == expect


def test_rank_quality_example(spark):
    df = spark.createDataFrame([("f", 0.1, 0), ("f", 0.4, 0), ("f", 0.35, 1), ("f", 0.8, 1)],
                               "g string, score double, y int")
    r = rank_quality(df, ["g"], "score", "y").first()
    assert math.isclose(r["roc_auc"], 0.75) and math.isclose(r["average_precision"], 0.8333333333, rel_tol=1e-6)


def test_correlation_p_value_example(spark):
    p = spark.range(1).select(correlation_p_value(F.lit(0.5), F.lit(20)).alias("p")).first()["p"]
    assert abs(p - 0.024770) < 1e-6


def test_isolation_forest_flags_planted_outlier(spark):
    rng = random.Random(1)
    cols = ["a", "b", "c"]
    rows = [(f"s{i}", i, rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1)) for i in range(300)]
    rows.append(("planted", 0, 9.0, -9.0, 9.0))
    z = spark.createDataFrame(rows, "scenario string, run_id int, a double, b double, c double")
    fo = forest.fit_isolation_forest(z, cols, trees=50, contamination=0.05, seed=42)
    scored = forest.score_forest(z, fo).orderBy("outlier_score").collect()
    assert scored[0]["scenario"] == "planted" and scored[0]["outlier"]
    flagged = sum(r["outlier"] for r in scored)
    assert 10 <= flagged <= 20
    again = forest.fit_isolation_forest(z.repartition(5), cols, trees=50, contamination=0.05, seed=42)
    assert again.nodes.equals(fo.nodes)


def test_correlation_keeps_features_of_any_magnitude(spark):
    rows = [(f"s{i}", i, i % 2, 1e-8 * (i % 2 + i % 5), 1e6 + 0.5 * (i % 2) + 0.1 * (i % 5), 3.0) for i in range(40)]
    df = spark.createDataFrame(rows, "scenario string, run_id long, label_x int, tiny double, offset double, flat double")
    got = {r["feature"]: r["r"] for r in feature_label_correlation(
        df, feature_names=("tiny", "offset", "flat"), label_names=("x",)).collect()}
    y = np.array([r[2] for r in rows])
    assert set(got) == {"tiny", "offset"}
    assert abs(got["tiny"] - np.corrcoef([r[3] for r in rows], y)[0, 1]) < 1e-9
    assert abs(got["offset"] - np.corrcoef([r[4] for r in rows], y)[0, 1]) < 1e-6
