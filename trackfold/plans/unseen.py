"""Models of one fleet tested on another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.functions.stats import rank_quality
from trackfold.operators import learn, models
from trackfold.plans.fleet import Fleet
from trackfold.plans.training import Training

K = ["scenario", "run_id"]
ML = ["mode", "label"]


def tested_on(training: Training, fleet: Fleet) -> DataFrame:
    """Precision, recall, F1 and ROC-AUC of a training's models on the valid runs of another fleet.

    One row per mode and label with a training set.  Each fleet labels its runs by its own error
    baseline.  A run that both fleets know by the same key would leak into the test, so it is left
    out there.
    """
    known = training.training_sets.select(*K).distinct()
    features = {mode: table.join(fleet.valid_runs, K, "left_semi").join(known, K, "left_anti") for mode, table in
                {"log": fleet.log_features, "scenario": fleet.scenario_features}.items()}
    truth = learn.label_long(fleet.labels, training.label_names)
    scored = models.score_with(training.nodes, features).join(truth, [*K, "label"])
    hit, real = F.col("predicted") == 1, F.col("target") == 1
    counts = scored.groupBy(*ML).agg(
        F.count(F.lit(1)).alias("test_runs"), F.count_if(real).alias("test_positives"), F.count_if(hit).alias("hits"),
        F.count_if(hit & real).alias("right"))
    ranks = rank_quality(scored, ML, "probability", "target").select(*ML, "roc_auc")
    trained = training.training_sets.groupBy(*ML).agg(F.count(F.lit(1)).alias("train_runs"), F.sum("target").alias("train_positives"))

    def share(part, whole):
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")

    return trained.join(counts, ML, "left").join(ranks, ML, "left").fillna(
        0, ["test_runs", "test_positives", "hits", "right"]).select(
        *ML, "train_runs", F.col("train_positives").cast("long"), "test_runs", "test_positives",
        share(F.col("right"), F.col("hits")).alias("precision"), share(F.col("right"), F.col("test_positives")).alias("recall"),
        share(2 * F.col("right"), F.col("hits") + F.col("test_positives")).alias("f1"), "roc_auc")
