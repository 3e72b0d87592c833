"""Training tables for the anomaly forecasters: labelled sets, folds, threshold mining and rules.

Everything here is run-level (one row per run, mode and label), so the tables are
small next to the sample tables; still, no step gathers a whole class or label into
one task: class counts are grouped aggregates, fold ranks come from a distributed
range sort, and threshold candidates are cut to the lowest values per feature with a
window group limit that Spark applies before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfold.config import CONTEXT_FEATURES, PREDICATE_FEATURES, TRAINED_LABELS
from trackfold.functions.ranking import rank_within

K = ["scenario", "run_id"]
ML = ["mode", "label"]


def mode_rows(features_by_mode: dict[str, DataFrame], valid_runs: DataFrame | None = None) -> DataFrame:
    """Run keys of every feature mode, stacked with a ``mode`` column."""
    parts = []
    for mode, df in features_by_mode.items():
        rows = df.select(*K)
        if valid_runs is not None:
            rows = rows.join(valid_runs.select(*K), K, "left_semi")
        parts.append(rows.withColumn("mode", F.lit(mode)))
    return reduce(DataFrame.unionByName, parts)


def label_long(labels: DataFrame, names) -> DataFrame:
    """One row per run and label with a 0/1 target, from a table of boolean label columns."""
    stack = ", ".join(f"'{n}', CAST(coalesce(`{n}`, false) AS INT)" for n in names)
    return labels.selectExpr("scenario", "run_id", f"stack({len(names)}, {stack}) AS (label, target)")


def training_sets(rows: DataFrame, labels: DataFrame, names=TRAINED_LABELS, min_positives: int = 5) -> DataFrame:
    """One row per mode, label and run with a 0/1 target and a balancing weight.

    ``weight = n / (2 * rows of the same target)`` within the mode and label; a mode and
    label with fewer than ``min_positives`` positive runs is left out.  Class counts are
    a grouped aggregate of at most ``2 * modes * labels`` rows, joined back by broadcast.
    """
    long = rows.join(label_long(labels, names), K)
    counts = long.groupBy(*ML, "target").agg(F.count(F.lit(1)).alias("n_class"))
    totals = counts.groupBy(*ML).agg(
        F.sum("n_class").alias("n"), F.sum(F.when(F.col("target") == 1, F.col("n_class"))).alias("n_pos")
    )
    sizes = counts.join(totals, ML).filter(F.coalesce(F.col("n_pos"), F.lit(0)) >= min_positives)
    return long.join(F.broadcast(sizes), [*ML, "target"]).select(
        "mode",
        "label",
        *K,
        F.col("target").cast("int").alias("target"),
        (F.col("n") / (2.0 * F.col("n_class"))).alias("weight"),
    )


def stratified_folds(train: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Class-stratified folds: ``min(k, positives)`` per mode and label, sizes within a class differing by <= 1.

    Rows of each class are put in a seeded hash order (ties broken by the run key), ranked
    without a per-class window, and dealt round-robin into folds.
    """
    pos = train.groupBy(*ML).agg(F.sum("target").alias("n_pos"))
    shuffle_key = F.xxhash64(F.lit(seed), "mode", "label", "scenario", "run_id")
    ranked = rank_within(
        train.withColumn("_h", shuffle_key), [*ML, "target"], ["_h", "scenario", "run_id"], name="_rank"
    )
    folds = F.least(F.lit(k), F.col("n_pos"))
    return ranked.join(F.broadcast(pos), ML).select(
        "mode", "label", *K, F.pmod(F.col("_rank"), folds).cast("int").alias("fold")
    )


def with_features(train: DataFrame, features_by_mode: dict[str, DataFrame], names=CONTEXT_FEATURES) -> DataFrame:
    """Training rows with the mode's feature values as doubles (booleans as 0/1)."""
    parts = []
    for mode, df in features_by_mode.items():
        cols = [F.col(n).cast("double").alias(n) for n in names]
        feats = df.select(*K, *cols).withColumn("mode", F.lit(mode))
        parts.append(train.filter(F.col("mode") == mode).join(feats, ["mode", *K]))
    return reduce(DataFrame.unionByName, parts)


def feature_long(train_features: DataFrame, names=CONTEXT_FEATURES) -> DataFrame:
    """Unpivot the feature columns: one row per mode, label, run and feature."""
    return train_features.unpivot(
        [*ML, *K, "target"], list(names), "feature", "value"
    )


def mine_thresholds(long: DataFrame, candidates: int = 50, min_side: int = 3) -> DataFrame:
    """Best single split per mode, label and feature.

    Candidates are midpoints between consecutive distinct values, the lowest
    ``candidates`` of them, with at least ``min_side`` rows on each side.  The split
    maximising ``|rate above - rate at or below|`` wins, the lowest threshold on ties.
    """
    g = [*ML, "feature"]
    by_value = long.filter(F.col("value").isNotNull() & ~F.isnan("value")).groupBy(*g, "value").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("target").alias("pos")
    )
    totals = by_value.groupBy(*g).agg(F.sum("cnt").alias("n"), F.sum("pos").alias("n_pos"))
    order = Window.partitionBy(*g).orderBy("value")
    # row_number <= k is planned as a group limit applied before the shuffle.
    lowest = by_value.withColumn("rn", F.row_number().over(order)).filter(F.col("rn") <= candidates + 1)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = (
        lowest.withColumn("below", F.sum("cnt").over(running))
        .withColumn("pos_below", F.sum("pos").over(running))
        .withColumn("next_value", F.lead("value").over(order))
        .filter(F.col("next_value").isNotNull() & (F.col("rn") <= candidates))
        .join(totals, g)
    )
    above = F.col("n") - F.col("below")
    rate_below = F.col("pos_below") / F.col("below")
    rate_above = (F.col("n_pos") - F.col("pos_below")) / above
    cand = cand.filter((F.col("below") >= min_side) & (above >= min_side)).select(
        *g,
        ((F.col("value") + F.col("next_value")) / 2).alias("threshold"),
        F.abs(rate_above - rate_below).alias("gap"),
        F.when(rate_above > rate_below, F.lit(">")).otherwise(F.lit("<=")).alias("direction"),
    )
    best = Window.partitionBy(*g).orderBy(F.col("gap").desc(), F.col("threshold").asc())
    return (
        cand.withColumn("rn", F.row_number().over(best))
        .filter(F.col("rn") == 1)
        .select(*g, "threshold", "direction", "gap")
    )


def threshold_rules(thresholds: DataFrame) -> DataFrame:
    """Each mined threshold as a one-condition rule: ``conditions`` array of (feature, op, threshold)."""
    cond = F.struct(F.col("feature"), F.col("direction").alias("op"), F.col("threshold"))
    return thresholds.select(*ML, "feature", F.array(cond).alias("conditions"))


def _fol_condition(c, booleans):
    name = c["feature"]
    is_bool = F.array_contains(booleans, name)
    numeric = F.format_string("%s(t) %s %.3f", name, c["op"], c["threshold"])
    boolean = F.when(c["op"] == ">", F.format_string("%s(t)", name)).otherwise(F.format_string("¬%s(t)", name))
    return F.when(is_bool, boolean).otherwise(numeric)


def _prose_condition(c, booleans):
    name = F.regexp_replace(c["feature"], "_", " ")
    is_bool = F.array_contains(booleans, c["feature"])
    op = F.when(c["op"] == ">", F.lit(">")).otherwise(F.lit("≤"))
    numeric = F.format_string("%s %s %.3f", name, op, c["threshold"])
    boolean = F.when(c["op"] == ">", F.format_string("robot is %s", name)).otherwise(
        F.format_string("robot is NOT %s", name)
    )
    return F.when(is_bool, boolean).otherwise(numeric)


def describe_rules(rules: DataFrame, booleans=PREDICATE_FEATURES) -> DataFrame:
    """Render each rule's conditions as first-order logic and as a plain sentence.

    ``rules`` carries ``label`` and ``conditions`` (array of feature, op, threshold);
    other columns are kept.  Conditions keep their order; an empty list means the rule
    always predicts the label.
    """
    bools = F.array(*[F.lit(b) for b in booleans])
    fol_parts = F.transform("conditions", lambda c: _fol_condition(c, bools))
    prose_parts = F.transform("conditions", lambda c: _prose_condition(c, bools))
    empty = F.size("conditions") == 0
    fol = F.when(empty, F.format_string("∀t : TRUE ⇒ %s", F.col("label"))).otherwise(
        F.format_string("∀t : %s ⇒ %s", F.array_join(fol_parts, " ∧ "), F.col("label"))
    )
    prose = F.when(empty, F.format_string("Always predict %s", F.col("label"))).otherwise(
        F.format_string("IF %s THEN %s", F.array_join(prose_parts, " AND "), F.col("label"))
    )
    return rules.withColumn("fol", fol).withColumn("prose", prose)


def rule_matches(conditions_col: F.Column | str = "conditions") -> F.Column:
    """True when every condition holds on the row's ``values`` map (feature -> value)."""
    return F.forall(
        conditions_col,
        lambda c: F.coalesce(
            F.when(c["op"] == ">", F.element_at(F.col("values"), c["feature"]) > c["threshold"]).otherwise(
                F.element_at(F.col("values"), c["feature"]) <= c["threshold"]
            ),
            F.lit(False),
        ),
    )


def feature_map(train_features: DataFrame, names=CONTEXT_FEATURES) -> DataFrame:
    """Training rows with their feature values gathered into one ``values`` map."""
    pairs = [x for n in names for x in (F.lit(n), F.col(n))]
    return train_features.select(*ML, *K, "target", F.create_map(*pairs).alias("values"))


def rule_coverage(rules: DataFrame, train_values: DataFrame, rule_key=("feature",)) -> DataFrame:
    """Matches, confusion counts, precision, recall, coverage and scenario spread of each rule.

    Rules (a few per mode and label) are broadcast after a size check by the caller and
    evaluated against every training row of their mode and label.
    """
    key = list(rule_key)
    joined = train_values.join(F.broadcast(rules.select(*ML, *key, "conditions")), ML)
    scored = joined.withColumn("hit", rule_matches())
    agg = scored.groupBy(*ML, *key).agg(
        F.count_if("hit").alias("n_matches"),
        F.count_if(F.col("hit") & (F.col("target") == 1)).alias("tp"),
        F.count_if(F.col("hit") & (F.col("target") == 0)).alias("fp"),
        F.count_if(~F.col("hit") & (F.col("target") == 1)).alias("fn"),
        F.count_if(~F.col("hit") & (F.col("target") == 0)).alias("tn"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("hit"), F.col("scenario"))).alias("scenario_hits"),
        F.count_distinct("scenario").alias("scenarios"),
    )
    return agg.filter(F.col("n_matches") > 0).select(
        *ML,
        *key,
        F.col("n_matches").cast("bigint"),
        F.col("tp").cast("bigint"),
        F.col("fp").cast("bigint"),
        F.col("fn").cast("bigint"),
        F.col("tn").cast("bigint"),
        (F.col("tp") / F.col("n_matches")).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0)).cast("double").alias("recall"),
        (F.col("n_matches") / F.col("rows")).alias("coverage"),
        F.col("scenario_hits").cast("bigint"),
        (F.col("scenario_hits") / F.col("scenarios")).alias("scenario_frequency"),
    )
