"""Why runs fail: planned conditions as causes of anomalies, and what went wrong first in a failed run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.config import PREDICATE_FEATURES, RULE_LABELS
from trackfold.functions.joins import spread_join

K = ["scenario", "run_id"]


def adjusted_causes(runs: DataFrame, labels=RULE_LABELS, conditions=PREDICATE_FEATURES) -> DataFrame:
    """How much more often each label occurs under each condition, one row per label and condition.

    ``runs`` has one row per run: ``category`` and a boolean column per label and condition (a null
    condition leaves the run out of that comparison; a null label counts as absent).
    ``crude_difference`` compares all runs.  ``adjusted_difference`` is the Mantel-Haenszel risk
    difference over categories, so a condition that is merely common in a troubled category shows
    none.  Either is null where no two groups of runs can be compared.
    """
    spark = runs.sparkSession
    met = F.explode(F.array(*[F.struct(F.lit(c).alias("condition"), F.col(c).alias("met")) for c in conditions]))
    # One row per category and condition: all later steps are small.
    counts = runs.select("category", *labels, met.alias("c")).groupBy("category", "c.condition").agg(
        F.count_if("c.met").alias("n1"), F.count_if(~F.col("c.met")).alias("n0"),
        F.array(*[F.struct(F.lit(lb).alias("label"), F.count_if(F.col(lb) & F.col("c.met")).alias("hit1"),
                           F.count_if(F.col(lb) & ~F.col("c.met")).alias("hit0")) for lb in labels]).alias("hits"))
    strata = counts.select("condition", "n1", "n0", F.explode("hits").alias("h")).select(
        "condition", "n1", "n0", "h.label", "h.hit1", "h.hit0")
    total = F.col("n1") + F.col("n0")
    sums = strata.groupBy("label", "condition").agg(
        F.sum("n1").alias("n_with"), F.sum("n0").alias("n_without"), F.sum("hit1").alias("hit1"),
        F.sum("hit0").alias("hit0"),
        F.sum(F.try_divide(F.col("hit1") * F.col("n0") - F.col("hit0") * F.col("n1"), total)).alias("excess"),
        F.sum(F.try_divide(F.col("n1") * F.col("n0"), total)).alias("weight"))
    every = spark.createDataFrame([(lb, c) for lb in labels for c in conditions], "label string, condition string")
    return every.join(sums, ["label", "condition"], "left").select(
        "label", "condition", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_with", "n_without")],
        (F.try_divide("hit1", "n_with") - F.try_divide("hit0", "n_without")).alias("crude_difference"),
        F.try_divide("excess", "weight").alias("adjusted_difference"))


def final_planner_failure(behaviors: DataFrame, marker: str = "compute_path") -> DataFrame:
    """When the planner began to fail for good: planning_t, for runs whose last planner event is a failure.

    It is the earliest known time among the failures after the last planner event that did not fail.
    """
    events = behaviors.filter(F.instr("behavior_name", marker) > 0).withColumn(
        "failed", F.coalesce(F.col("status_name") == "FAILURE", F.lit(False)))
    recovered = events.groupBy(*K).agg(F.max(F.when(~F.col("failed"), F.col("seq"))).alias("good_seq"))
    final = spread_join(events.filter("failed"), recovered, K, F.col("seq")).filter("good_seq is null or seq > good_seq")
    return final.groupBy(*K).agg(F.min("t").alias("planning_t"))


def classify_failures(outcomes: DataFrame, episodes: DataFrame, behaviors: DataFrame) -> DataFrame:
    """The first thing that went wrong in each failed run: it got stuck, lost its position or found no route.

    ``episodes`` are the runs' anomaly episodes.  Equal times rank in this order; a run
    without any of the three is ``unexplained``.
    """
    began = episodes.groupBy(*K).agg(
        F.min(F.when(F.col("kind") == "stuck", F.col("start_t"))).alias("stuck_t"),
        F.min(F.when(F.col("kind") == "position_error_spike", F.col("start_t"))).alias("divergence_t"))
    times = ("stuck_t", "divergence_t", "planning_t")
    first = F.least(*times)
    reason = F.lit("unexplained")
    for time, name in reversed(list(zip(times, ("stuck", "localization_divergence", "planning_failure")))):
        reason = F.when(F.col(time) == first, name).otherwise(reason)
    return outcomes.filter("outcome = 'failure'").select(*K).join(began, K, "left").join(
        final_planner_failure(behaviors), K, "left").select(*K, *times, reason.alias("reason"))
