"""Report tables over runs, metrics and labels.

Fleet-wide matrices (label correlation, co-occurrence) are built from a single
global aggregate of flag sums and pair products, so their cost is one pass over
the runs whatever the fleet size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.config import OUTLIER_LABEL, RULE_LABELS, TRAINED_LABELS
from trackfold.functions.sequences import SEG, run_totals
from trackfold.operators.spatial import small

K = ["scenario", "run_id"]

SUMMARY_METRICS = (
    "mean_pos_error",
    "rmse_pos",
    "mean_yaw_error",
    "duration",
    "path_efficiency",
    "mean_velocity",
    "smoothness",
    "amcl_uncertainty",
)


def run_summary(valid_runs: DataFrame, categories: DataFrame, outcomes: DataFrame,
                metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per valid run: category, outcome, eight metrics and its labels."""
    df = (
        valid_runs.select(*K)
        .join(categories, K, "left")
        .join(outcomes, K, "left")
        .join(metrics, K, "left")
        .join(labels.select(*K, "labels", "n_labels"), K, "left")
    )
    return df.select(
        *K,
        "category",
        "outcome",
        "mean_pos_error",
        "rmse_pos",
        "mean_yaw_error",
        "duration",
        "path_efficiency",
        F.col("mean_linear_velocity").alias("mean_velocity"),
        F.col("trajectory_smoothness").alias("smoothness"),
        F.col("mean_amcl_uncertainty").alias("amcl_uncertainty"),
        F.coalesce(F.col("n_labels"), F.lit(0)).alias("anomaly_count"),
        F.when(F.coalesce(F.col("n_labels"), F.lit(0)) == 0, F.lit("none"))
        .otherwise(F.array_join("labels", ","))
        .alias("anomalies"),
    )


def dataset_overview(runs: DataFrame, localizer: DataFrame, validity: DataFrame,
                     outcomes: DataFrame, categories: DataFrame) -> DataFrame:
    """Counts of runs loaded, with a bag, with localizer rows and valid; valid runs per outcome and category."""
    with_loc = localizer.select(*K).distinct().withColumn("has_loc", F.lit(True))
    base = (
        runs.select(*K, "has_bag")
        .join(with_loc, K, "left")
        .join(validity.select(*K, "valid"), K, "left")
        .join(outcomes, K, "left")
        .join(categories, K, "left")
    )
    totals = base.agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("has_bag")).alias("with_bag"),
        F.count_if(F.coalesce(F.col("has_loc"), F.lit(False))).alias("with_localizer"),
        F.count_if(F.coalesce(F.col("valid"), F.lit(False))).alias("valid"),
    ).selectExpr(
        "stack(4, 'runs', runs, 'with_bag', with_bag, 'with_localizer', with_localizer, 'valid', valid) AS (value, n)"
    ).select(F.lit("total").alias("grouping"), "value", "n")
    valid = base.filter(F.coalesce(F.col("valid"), F.lit(False)))
    by_outcome = valid.groupBy(F.col("outcome").alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("outcome").alias("grouping"), "value", "n"
    )
    by_category = valid.groupBy(F.col("category").alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("category").alias("grouping"), "value", "n"
    )
    return totals.unionByName(by_outcome).unionByName(by_category).filter(F.col("n") > 0).select(
        "grouping", "value", F.col("n").cast("bigint").alias("n")
    )


def anomalies_by_category(labels: DataFrame, categories: DataFrame, label_names=RULE_LABELS) -> DataFrame:
    """Zero-filled label x category counts over categories with at least one labelled run."""
    df = labels.join(categories, K, "left")
    agg = df.groupBy("category").agg(
        F.count_if(F.col("n_labels") > 0).alias("n_labelled"),
        *[F.count_if(F.col(n)).alias(n) for n in label_names],
    ).filter(F.col("n_labelled") > 0)
    stack = ", ".join(f"'{n}', `{n}`" for n in label_names)
    return agg.selectExpr("category", f"stack({len(label_names)}, {stack}) AS (label, n)").select(
        "category", "label", F.col("n").cast("bigint").alias("n")
    )


def metric_histograms(summary: DataFrame, bins: int = 30, metric_names=SUMMARY_METRICS) -> DataFrame:
    """Equal-width histograms per metric and outcome (success, failure), over each group's own range."""
    stack = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metric_names)
    long = (
        summary.filter(F.col("outcome").isin("success", "failure"))
        .selectExpr("outcome", f"stack({len(metric_names)}, {stack}) AS (metric, v)")
        .filter(F.col("v").isNotNull() & ~F.isnan("v"))
    )
    ranges = long.groupBy("metric", "outcome").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = long.join(F.broadcast(ranges), ["metric", "outcome"]).withColumn(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
            F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(bins - 1)).cast("int")
        ),
    )
    counts = binned.groupBy("metric", "outcome", "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("n"))
    lower = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width)
    upper = F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * width)
    )
    return counts.select(
        "metric", "outcome", "bin", lower.alias("lower"), upper.alias("upper"), F.col("n").cast("bigint").alias("n")
    )


def _pair_sums(labels: DataFrame, label_names) -> DataFrame:
    """One row: run count, flag sums and pairwise flag-product sums of all labels."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for a in label_names:
        aggs.append(F.count_if(F.col(a)).alias(f"s__{a}"))
    for i, a in enumerate(label_names):
        for b in label_names[i + 1:]:
            aggs.append(F.count_if(F.col(a) & F.col(b)).alias(f"p__{a}__{b}"))
    return labels.agg(*aggs)


def _pairs_long(sums: DataFrame, label_names, ordered: bool) -> DataFrame:
    entries = []
    for i, a in enumerate(label_names):
        for j, b in enumerate(label_names):
            if not ordered and j <= i:
                continue
            if a == b:
                both = f"`s__{a}`"
            else:
                lo, hi = (a, b) if i < j else (b, a)
                both = f"`p__{lo}__{hi}`"
            entries.append(f"'{a}', '{b}', `s__{a}`, `s__{b}`, {both}")
    stack = f"stack({len(entries)}, {', '.join(entries)}) AS (label_a, label_b, sa, sb, sab)"
    return sums.selectExpr("n", stack)


def label_correlation(labels: DataFrame, label_names=RULE_LABELS) -> DataFrame:
    """Pearson correlation of every ordered pair of label flags; null for a constant flag."""
    pairs = _pairs_long(_pair_sums(labels, list(label_names)), list(label_names), ordered=True)
    n, sa, sb, sab = (F.col(c).cast("double") for c in ("n", "sa", "sb", "sab"))
    va = n * sa - sa * sa
    vb = n * sb - sb * sb
    r = F.when((va > 0) & (vb > 0), (n * sab - sa * sb) / F.sqrt(va * vb))
    return pairs.select("label_a", "label_b", r.alias("r"))


def label_cooccurrence(labels: DataFrame, label_names=RULE_LABELS) -> DataFrame:
    """Jaccard similarity of every unordered label pair, with notable (> 0.3) and cluster (> 0.4) marks."""
    pairs = _pairs_long(_pair_sums(labels, list(label_names)), list(label_names), ordered=False)
    either = F.col("sa") + F.col("sb") - F.col("sab")
    j = F.when(either == 0, F.lit(0.0)).otherwise(F.col("sab") / either)
    return pairs.select(
        "label_a",
        "label_b",
        F.col("sab").cast("bigint").alias("shared"),
        either.cast("bigint").alias("either"),
        j.alias("jaccard"),
        (j > 0.3).alias("notable"),
        (j > 0.4).alias("cluster"),
    )


def sample_trajectories(samples: DataFrame, valid_outcomes: DataFrame, n: int = 2) -> DataFrame:
    """Full trimmed trajectories of the first ``n`` successful and first ``n`` failed valid runs."""
    picks = None
    for outcome in ("success", "failure"):
        top = valid_outcomes.filter(F.col("outcome") == outcome).orderBy("scenario", "run_id").limit(n)
        picks = top if picks is None else picks.unionByName(top)
    df = samples.join(F.broadcast(picks), K)
    if SEG in df.columns:
        df = run_totals(df, K, {"_t0": ("min", F.col("t")), "_tN": ("max", F.col("t"))})
    else:
        df = df.join(df.groupBy(*K).agg(F.min("t").alias("_t0"), F.max("t").alias("_tN")), K)
    return df.select(
        *K,
        "outcome",
        "t",
        "est_x",
        "est_y",
        "gt_x",
        "gt_y",
        "pos_error",
        (F.col("t") == F.col("_t0")).alias("is_start"),
        (F.col("t") == F.col("_tN")).alias("is_end"),
    )


def success_rates(valid_runs: DataFrame, categories: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Runs, successes and success rate per category plus an overall row ``all``."""
    df = valid_runs.select(*K).join(categories, K, "left").join(outcomes, K, "left")
    agg = df.rollup("category").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("outcome") == "success").alias("successes")
    )
    rate = F.col("successes") / F.col("runs")
    return agg.select(
        F.coalesce(F.col("category"), F.lit("all")).alias("category"),
        F.col("runs").cast("bigint").alias("runs"),
        F.col("successes").cast("bigint").alias("successes"),
        rate.alias("success_rate"),
        (1 - rate).alias("failure_rate"),
    )


def fleet_error_percentiles(samples: DataFrame, categories: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of position error per category and over the fleet.

    ``percentile_approx`` is a mergeable quantile sketch, so each map task
    pre-aggregates and only sketches cross the network; the rank error is at most
    ``n / accuracy``.
    """
    df = samples.select(*K, "pos_error").join(small(categories), K, "left")
    agg = df.rollup("category").agg(
        F.count("pos_error").alias("n_samples"),
        F.percentile_approx("pos_error", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        F.coalesce(F.col("category"), F.lit("all")).alias("category"),
        F.col("n_samples").cast("bigint").alias("n_samples"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    ).filter(F.col("n_samples") > 0)


def error_hotspots(samples: DataFrame, run_maps: DataFrame, cell: float = 0.5) -> DataFrame:
    """Localization error per map and square cell of ``cell`` metres, over the runs whose map is known.

    Samples are summed per run and cell before the run's map is looked up, so only those sums move.
    """
    place = [F.floor(F.col(f"gt_{a}") / cell).cast("int").alias(f"cell_{a}") for a in "xy"]
    cells = ["cell_x", "cell_y"]
    per_run = samples.select(*K, *place, "pos_error", "yaw_error").groupBy(*K, *cells).agg(
        F.count(F.lit(1)).alias("n"), F.sum("pos_error").alias("pos"), F.max("pos_error").alias("top"),
        F.sum("yaw_error").alias("yaw"))
    return per_run.join(run_maps.filter("map_matched").select(*K, "map"), K).groupBy("map", *cells).agg(
        F.sum("n").alias("n_samples"),
        F.count(F.lit(1)).alias("n_runs"),
        (F.sum("pos") / F.sum("n")).alias("mean_pos_error"),
        F.max("top").alias("max_pos_error"),
        (F.sum("yaw") / F.sum("n")).alias("mean_yaw_error"),
    )


def model_scorecard(quality: DataFrame) -> DataFrame:
    """Every mode and label with the measures of its surrogate, 0 where none was trained."""
    measures = ["fidelity", "accuracy", "precision", "recall", "f1"]
    grid = quality.sparkSession.createDataFrame(
        [(m, lb) for m in ("log", "scenario") for lb in (*TRAINED_LABELS, OUTLIER_LABEL)], "mode string, label string")
    return grid.join(quality.select("mode", "label", *measures), ["mode", "label"], "left").select(
        "mode", "label", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in measures],
        F.col("fidelity").isNotNull().alias("trained"))
