"""Predictions from saved models: for recorded runs and for planned scenarios. Nothing is fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfold.config import CONTEXT_FEATURES
from trackfold.operators import detect, judge, learn, models
from trackfold.plans.fleet import Fleet
from trackfold.plans.store import ModelStore

K = ["scenario", "run_id"]
METRIC_RECORD = ["mean_pos_error", "rmse_pos", "mean_yaw_error", "path_efficiency", "duration",
                 "mean_amcl_uncertainty"]
TEXTS = "map<string,string>"


def explained(scores: DataFrame, rules: DataFrame, features: DataFrame, cut: float = 0.5) -> DataFrame:
    """One row per run: model_labels (probability of at least ``cut``), probabilities of all labels, and texts by label.

    ``explanations`` and ``fol_rules`` give the top rule of each predicted label as a sentence and as logic;
    ``matched_rules`` the best rule that the run satisfies.  ``rules`` has a few rows per label.
    """
    values = features.select(*K, F.create_map(*[x for n in CONTEXT_FEATURES for x in (F.lit(n), F.col(n).cast("double"))]).alias("values"))
    best = rules.groupBy("label").agg(F.sort_array(F.collect_list(F.struct("rank", "fol", "prose", "conditions"))).alias("rules"))
    scored = scores.join(F.broadcast(best), "label", "left").join(values, K)
    holds = F.filter("rules", lambda r: learn.rule_matches(r["conditions"]))
    scored = scored.select(
        *K, "label", "probability", F.try_element_at("rules", F.lit(1)).alias("top"), F.try_element_at(holds, F.lit(1)).alias("met"))
    hit = F.col("probability") >= cut

    def by_label(value: str, when: Column) -> Column:
        return F.map_from_entries(F.sort_array(F.collect_list(F.when(when & F.col(value).isNotNull(), F.struct("label", F.col(value))))))

    return scored.groupBy(*K).agg(
        F.sort_array(F.collect_list(F.when(hit, F.col("label")))).alias("model_labels"),
        by_label("probability", F.lit(True)).alias("probabilities"), by_label("top.prose", hit).alias("explanations"),
        by_label("top.fol", hit).alias("fol_rules"), by_label("met.fol", hit).alias("matched_rules"))


def record(runs: DataFrame, mode: str, labels: Column, metrics: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Prediction records; confidence is the mean probability of the labels, 1 for those without a model."""
    def or_empty(name: str, kind: str) -> Column:
        return F.coalesce(name, F.create_map().cast(kind))

    runs = runs.withColumn("predicted_anomalies", labels).withColumn(
        "anomaly_probabilities", or_empty("probabilities", "map<string,double>"))
    chance = F.transform("predicted_anomalies", lambda name: F.coalesce(F.element_at("anomaly_probabilities", name), F.lit(1.0)))
    mean = F.try_divide(F.aggregate(chance, F.lit(0.0), lambda a, x: a + x), F.size("predicted_anomalies"))
    return runs.select(
        F.col("scenario").alias("scenario_name"), "run_id", F.lit(mode).alias("mode"), *keep, "predicted_anomalies",
        "anomaly_probabilities", *[or_empty(c, TEXTS).alias(c) for c in ("explanations", "fol_rules", "matched_rules")],
        metrics.alias("metrics"), F.coalesce(mean, F.lit(0.0)).alias("confidence"))


def predict_scenarios(fleet: Fleet, store: ModelStore) -> DataFrame:
    """Anomalies to expect of every planned scenario; labels without a scenario model use their log model."""
    # One row per label: the mode whose model answers.
    source = store.nodes.groupBy("label").agg(F.max("mode").alias("mode"))
    nodes, rules = (t.join(F.broadcast(source), ["mode", "label"]).withColumn("mode", F.lit("scenario")) for t in (store.nodes, store.rules))
    features = fleet.scenario_features
    runs = features.select(*K).join(explained(models.score_with(nodes, {"scenario": features}), rules, features,
                                              fleet.settings.probability_cut), K, "left")
    none = F.lit(None).cast("struct<" + ",".join(f"{m}:double" for m in METRIC_RECORD) + ">")
    return record(runs, "scenario", F.coalesce("model_labels", F.array().cast("array<string>")), none)


def predict_logs(fleet: Fleet, store: ModelStore) -> DataFrame:
    """Anomalies of every recorded run: what the detectors find, then what the models add.

    The detectors use the saved error baseline and outlier forest.  Invalid runs are returned with
    their reason and no labels.
    """
    s = fleet.settings
    spike = detect.flag_error_spike(fleet.samples, judge.saved_baseline(store.settings), s.spike_sigma, s.spike_k)
    found = judge.judge_runs(fleet.labels_given(spike), fleet.run_metrics, store.settings, store.trees).select(*K, "labels")
    features = fleet.log_features
    scores = models.score_with(store.nodes.filter("mode = 'log'"), {"log": features})
    runs = fleet.validity.select(*K, "valid", "reason").join(found, K, "left").join(
        fleet.run_metrics.select(*K, *METRIC_RECORD), K, "left").join(
        explained(scores, store.rules.filter("mode = 'log'"), features, s.probability_cut), K, "left")
    none = F.array().cast("array<string>")
    return record(runs, "log", F.array_union(F.coalesce("labels", none), F.coalesce("model_labels", none)),
                  F.when(F.col("valid"), F.struct(*METRIC_RECORD)), ("valid", "reason"))
