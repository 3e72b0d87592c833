"""Trained models on a made-up fleet in which one planted rule causes an anomaly."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trackfold.config import CONTEXT_FEATURES, EARLY_FEATURES, METRIC_COLUMNS, Settings
from trackfold.operators import early_models, models, reports, trees
from trackfold.plans.predict import explained
from trackfold.plans.store import ModelStore, save_models
from trackfold.plans.training import Training

K = ["scenario", "run_id"]
NAMES = list(CONTEXT_FEATURES)


def planted(value: dict) -> bool:
    return value["min_wall_distance"] <= 1.0 and value["near_wall"] > 0.5


@pytest.fixture(scope="module")
def training(spark):
    """A training whose tables are given: 240 runs, two modes, 2 % of the labels turned."""
    draw = random.Random(5)
    rows, labels = [], []
    for i in range(240):
        value = {n: draw.random() * 3 if k < 12 else float(draw.random() < 0.5) for k, n in enumerate(NAMES)}
        rows.append((f"s{i % 40}", i, *value.values()))
        labels.append(int(planted(value) != (draw.random() < 0.02)))
    features = spark.createDataFrame(rows, "scenario string, run_id int, " + ", ".join(f"{n} double" for n in NAMES)).cache()
    metrics = spark.createDataFrame([(*r[:2], *[draw.gauss(0, 1) for _ in METRIC_COLUMNS]) for r in rows],
                                    "scenario string, run_id int, " + ", ".join(f"{m} double" for m in METRIC_COLUMNS))
    baseline = spark.createDataFrame([(0.2, 0.1)], "mean_pos_error double, std_pos_error double")
    tr = Training(SimpleNamespace(spark=spark, settings=Settings(), run_metrics=metrics, baseline=baseline))
    share = sum(labels) / len(labels)
    tr.training_sets = spark.createDataFrame(
        [(mode, "stuck", *r[:2], y, 0.5 / (share if y else 1 - share)) for mode in ("log", "scenario") for r, y in
         zip(rows, labels, strict=True)], "mode string, label string, scenario string, run_id int, target int, weight double").cache()
    tr.features_by_mode = {"log": features, "scenario": features}
    return tr


def test_splits_equal_trying_every_threshold():
    draw = np.random.default_rng(2)
    for _ in range(60):
        x, y, w = draw.integers(0, 6, (30, 4)).astype(float), draw.integers(0, 2, 30).astype(float), draw.random(30) + 0.1

        def error(rows, y=y, w=w):
            return (w[rows] * (y[rows] - np.average(y[rows], weights=w[rows])) ** 2).sum()

        best = max((error(np.arange(30)) - error(np.flatnonzero(low)) - error(np.flatnonzero(~low)) for f in range(4)
                    for t in np.unique(x[:, f]) for low in [x[:, f] <= t] if 3 <= low.sum() <= 27), default=0)
        drop, feature, cut = trees.best_split(trees.Binned(x), np.arange(30), y, w, trees.Shape(1, 3), None)
        assert drop == pytest.approx(best)


def test_scores_equal_a_plain_walk_through_the_nodes(spark, data_root):
    """Every saved classifier, on made-up runs, some of them exactly on a threshold."""
    saved = ModelStore(spark, f"{data_root}/sf0.001").nodes
    table = saved.toPandas()
    draw = np.random.default_rng(1)
    x = draw.choice([0.0, 0.5, 1.0, *table["threshold"].head(40)], (50, len(NAMES)))
    features = spark.createDataFrame(pd.DataFrame(x, columns=NAMES).assign(scenario="s", run_id=range(50))).withColumn(
        "run_id", F.col("run_id").cast("int"))
    nodes = {(r.mode, r.label, r.tree, r.node): r for r in table.itertuples()}

    def walk(mode, label, tree, run):
        node = nodes[mode, label, tree, 0]
        while node.feature != "leaf":
            low = x[run, NAMES.index(node.feature)] <= node.threshold
            node = nodes[mode, label, tree, node.left_node if low else node.right_node]
        return node.value

    count = table.groupby(["mode", "label"])["tree"].nunique()
    got = models.score_with(saved, {"log": features, "scenario": features}).collect()
    assert len(got) == 50 * len(count)
    for r in got:
        want = np.mean([walk(r["mode"], r["label"], t, r["run_id"]) for t in range(count[r["mode"], r["label"]])])
        assert r["probability"] == pytest.approx(want) and r["predicted"] == (r["probability"] >= 0.5)


def test_every_candidate_learns_the_planted_rule(training):
    chosen = training.selection.collect()
    assert len(chosen) == 6 and sum(r["chosen"] for r in chosen) == 2 and all(r["mean_f1"] > 0.7 and r["folds"] == 5 for r in chosen)
    best = {r["mode"]: r["mean_f1"] for r in chosen if r["chosen"]}
    assert all(r["mean_f1"] <= best[r["mode"]] + 1e-9 for r in chosen)
    top = {r["feature"] for r in training.importance.filter("rank <= 2").collect()}
    assert top == {"min_wall_distance", "near_wall"}


def test_permutation_importance_equals_permuting_plainly():
    draw = np.random.default_rng(4)
    x = draw.random((80, 3))
    y = (x[:, 1] > 0.4).astype(int)
    rows = pd.DataFrame(x, columns=list("abc")).assign(scenario="s", run_id=range(80), target=y, weight=1.0)
    model = trees.Model(models.fit("decision_tree", rows, 1, "abc"), list("abc"))
    got = models.permutation_drops(model, x, y, 10, seed=9)
    orders = np.random.default_rng(9)
    orders = [orders.permutation(80) for _ in range(10)]
    for f in range(3):
        right = [((model.probability(np.column_stack([x[o, k] if k == f else x[:, k] for k in range(3)])) >= 0.5) == y).mean() for o in orders]
        assert got[f] == pytest.approx(((model.probability(x) >= 0.5) == y).mean() - np.mean(right))


def test_surrogates_give_readable_rules_and_true_measures(training):
    rules = training.rules.filter("mode = 'log' and rank = 1").first()
    met = {(c["feature"], c["op"]) for c in rules["conditions"]}
    assert {("min_wall_distance", "<="), ("near_wall", ">")} <= met and rules["confidence"] > 0.9
    assert training.top_rules.filter("mode = 'log'").count() == min(3, training.rules.filter("mode = 'log'").count())
    rows = [r for r in training.surrogate_scored.collect() if r["mode"] == "log"]
    hits, real = [r["surrogate"] == 1 for r in rows], [r["y"] == 1 for r in rows]
    both = sum(h and y for h, y in zip(hits, real, strict=True))
    card = {(r["mode"], r["label"]): r for r in reports.model_scorecard(training.quality).collect()}
    got = card["log", "stuck"]
    assert len(card) == 14 and got["trained"] and not card["log", "goal_failure"]["trained"]
    assert got["fidelity"] == pytest.approx(np.mean([r["surrogate"] == r["teacher"] for r in rows])) and got["fidelity"] > 0.9
    assert (got["precision"], got["recall"]) == pytest.approx((both / sum(hits), both / sum(real)))
    importance = {r["feature"]: r["impurity"] for r in models.impurity_importance(training.surrogate_nodes).filter("mode = 'log'").collect()}
    assert sum(importance.values()) == pytest.approx(1) and importance["min_wall_distance"] + importance["near_wall"] > 0.8


def test_a_store_predicts_alike_and_notices_missing_rows(spark, training, tmp_path):
    folder = str(tmp_path / "store")
    save_models(training, folder)
    store = ModelStore(spark, folder, own=True)
    again = models.score_with(store.nodes, training.features_by_mode)
    assert again.exceptAll(training.scores).isEmpty() and again.count() == 480
    features = training.features_by_mode["log"]
    told = explained(again.filter("mode = 'log'"), store.rules.filter("mode = 'log'"), features).join(features, K).collect()
    for r in told:
        assert (r["model_labels"] == ["stuck"]) == (r["probabilities"]["stuck"] >= 0.5) == ("stuck" in r["explanations"])
    assert any(r["matched_rules"] for r in told)
    store.rules.limit(0).select("mode").write.mode("overwrite").parquet(f"{folder}/importance.parquet")
    with pytest.raises(ValueError, match="importance"):
        ModelStore(spark, folder, own=True)


def test_large_training_tables_are_sampled(training):
    kept = models.bounded(training.training_sets, 60).groupBy("mode").count().collect()
    assert all(30 <= r["count"] <= 90 for r in kept) and models.bounded(training.training_sets, 240).count() == 480


def test_early_models_find_the_signal(spark):
    """60 made-up runs; one feature tells the label, another speaks against it."""
    draw = random.Random(8)
    rows = []
    for i in range(60):
        y = i % 3 == 0
        value = {n: draw.gauss(0, 1) for n in EARLY_FEATURES}
        value |= {"early_max_pos_error": draw.gauss(3 * y, 1), "early_path_length": draw.gauss(-3 * y, 1)}
        rows.append((f"s{i}", i, int(y), *value.values()))
    table = spark.createDataFrame(rows, "scenario string, run_id int, label_stuck int, " + ", ".join(f"{n} double" for n in EARLY_FEATURES))
    got = early_models.evaluate_early_models(table, ("stuck",)).first()
    assert got["folds"] == 5 and got["roc_auc_mean"] > 0.85 and got["ap_mean"] > 0.7 and got["base_rate"] == pytest.approx(1 / 3)
    assert got["verdict"] == "yes" and got["top5"]
    # Each of a fit's many passes over so few runs is one task, however scattered they came.
    assert early_models.packed(table.repartition(40)).rdd.getNumPartitions() == 1
    fitted = early_models.coefficient_table(spark, early_models.fit_early_models(table, ("stuck",)))
    first = {r["feature"]: r["sign"] for r in early_models.rank_coefficients(fitted).filter("label_rank <= 2").collect()}
    assert first == {"early_max_pos_error": "+", "early_path_length": "-"}


def test_early_models_of_all_labels_and_folds_share_their_jobs(spark):
    """80 made-up runs with four labels: the 20 fits must not each read the runs again for every step."""
    draw = random.Random(3)
    labels = ("stuck", "oscillation", "goal_failure", "no_initiation")
    rows = [(f"s{i}", i, *[int(draw.random() < 0.4) for _ in labels], *[draw.gauss(0, 1) for _ in EARLY_FEATURES]) for i in range(80)]
    table = spark.createDataFrame(rows, "scenario string, run_id int, " + ", ".join(
        [f"label_{n} int" for n in labels] + [f"{n} double" for n in EARLY_FEATURES]))
    before = max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)
    assert early_models.evaluate_early_models(table, labels).count() == 4
    assert max(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - before < 80
