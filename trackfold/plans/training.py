"""The training workflow: labelled sets, model selection, surrogates and rules.

A :class:`Training` sits on a :class:`~trackfold.plans.fleet.Fleet` and builds each artefact
once.  Everything it fits is a table: models are tables of tree nodes, staged like any other.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.config import OUTLIER_LABEL, OUTLIER_METRICS, TRAINED_LABELS
from trackfold.operators import detect, forest, learn, models
from trackfold.plans.fleet import Fleet
from trackfold.plans.staging import stage

K = ["scenario", "run_id"]
ML = ["mode", "label"]
OUTLIER_COLUMN = "isolation_forest"


class Training:
    """Everything the training job fits, for one fleet."""

    def __init__(self, fleet: Fleet, with_outlier_label: bool = False):
        self.fleet = fleet
        self.spark = fleet.spark
        self.s = fleet.settings
        self.with_outlier_label = with_outlier_label

    # ---- outlier forest ------------------------------------------------------
    @cached_property
    def z(self) -> DataFrame:
        return stage(detect.standardize_metrics(self.fleet.run_metrics))

    @cached_property
    def z_columns(self) -> list[str]:
        return [f"z_{c}" for c in OUTLIER_METRICS]

    @cached_property
    def forest(self):
        s = self.s
        return forest.fit_isolation_forest(self.z, self.z_columns, s.forest_trees, s.forest_contamination,
                                           s.forest_seed, s.forest_sample, s.forest_min_runs)

    @cached_property
    def outliers(self) -> DataFrame:
        return stage(forest.score_forest(self.z, self.forest))

    # ---- training tables -----------------------------------------------------
    @cached_property
    def features_by_mode(self) -> dict[str, DataFrame]:
        return {"log": self.fleet.log_features, "scenario": self.fleet.scenario_features}

    @cached_property
    def labels(self) -> DataFrame:
        table = self.fleet.labels
        if self.with_outlier_label:
            table = table.join(self.outliers.select(*K, F.col("outlier").alias(OUTLIER_COLUMN)), K, "left")
        return table

    @cached_property
    def label_names(self) -> tuple:
        return TRAINED_LABELS + ((OUTLIER_COLUMN,) if self.with_outlier_label else ())

    @cached_property
    def training_sets(self) -> DataFrame:
        rows = learn.mode_rows(self.features_by_mode, self.fleet.valid_runs)
        table = learn.training_sets(rows, self.labels, self.label_names, self.s.min_positives)
        return stage(table.withColumn("label", _display_label(F.col("label"))))

    @cached_property
    def folds(self) -> DataFrame:
        return stage(learn.stratified_folds(self.training_sets, self.s.folds, self.s.seed))

    @cached_property
    def train_features(self) -> DataFrame:
        return stage(learn.with_features(self.training_sets, self.features_by_mode))

    # ---- models ----------------------------------------------------------------
    @cached_property
    def fit_rows(self) -> DataFrame:
        """The rows that models are fitted on: all, or a sample of very large training tables."""
        rows = self.train_features.join(self.folds, [*ML, *K])
        return stage(models.bounded(rows, self.s.train_rows))

    @cached_property
    def selection(self) -> DataFrame:
        """Every candidate with its cross-validated F1, and which one was chosen."""
        sizes = self.training_sets.groupBy(*ML).agg(F.count(F.lit(1)).cast("int").alias("n_rows"))
        return stage(models.select_models(models.cross_validate(self.fit_rows, self.s.seed), sizes))

    @cached_property
    def nodes(self) -> DataFrame:
        """The chosen models, refitted on all their rows, as tree nodes."""
        return stage(models.refit(self.fit_rows, self.selection, self.s.seed))

    @cached_property
    def scores(self) -> DataFrame:
        return stage(models.score_with(self.nodes, self.features_by_mode))

    @cached_property
    def importance(self) -> DataFrame:
        return stage(models.combined_importance(
            models.impurity_importance(self.nodes),
            models.permutation_importance(self.nodes, self.fit_rows, 10, self.s.seed), 5))

    @cached_property
    def feature_values(self) -> DataFrame:
        return learn.feature_long(self.train_features)

    @cached_property
    def all_thresholds(self) -> DataFrame:
        s = self.s
        return stage(learn.mine_thresholds(self.feature_values, s.threshold_candidates, s.threshold_min_side))

    @cached_property
    def rule_thresholds(self) -> DataFrame:
        """Thresholds of the top 10 features with importance > 0.1, as training keeps them."""
        top = self.importance.filter((F.col("importance") > 0.1) & (F.col("rank") <= 10)).select(*ML, "feature")
        return self.all_thresholds.join(top, [*ML, "feature"], "left_semi")

    # ---- surrogates and rules ------------------------------------------------
    @cached_property
    def surrogate_nodes(self) -> DataFrame:
        return stage(models.fit_surrogates(self.fit_rows, self.scores))

    @cached_property
    def surrogate_scored(self) -> DataFrame:
        return stage(models.imitation(self.training_sets, self.scores,
                                      models.score_with(self.surrogate_nodes, self.features_by_mode)))

    @cached_property
    def rules(self) -> DataFrame:
        return stage(models.extract_rules(self.surrogate_nodes, 4, self.s.rule_min_share, self.s.rule_min_rows))

    @cached_property
    def quality(self) -> DataFrame:
        return models.surrogate_quality(self.surrogate_scored, self.surrogate_nodes, self.rules)

    @cached_property
    def top_rules(self) -> DataFrame:
        ranked = self.rules.filter(F.col("rank") <= self.s.top_rules)
        return learn.describe_rules(ranked).select(*ML, "rank", "fol", "prose", "confidence", "support", "conditions")


def _display_label(c):
    return F.when(c == OUTLIER_COLUMN, F.lit(OUTLIER_LABEL)).otherwise(c)
