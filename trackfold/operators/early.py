"""Early warning: features of each run's opening window and how well they foretell labels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfold.config import EARLY_FEATURES, RULE_LABELS
from trackfold.functions.numeric import hypot, is_finite, nonzero_dt
from trackfold.functions.sequences import SEG, default_pin, run_totals, segmented, with_neighbours, with_running
from trackfold.functions.joins import spread_join
from trackfold.functions.stats import correlation_p_value, exact_median, rank_quality

K = ["scenario", "run_id"]
WINDOW_COLUMNS = ["scenario", "run_id", "t", "pos_error", "yaw_error", "linear_vel", "angular_vel",
                  "est_x", "est_y", "gt_x", "gt_y"]


def early_window(samples: DataFrame, fraction: float = 0.3, min_samples: int = 5,
                 pin: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The opening ``fraction`` of every run's duration (at least 3 samples).

    Runs with under ``min_samples`` samples or no duration give no rows.  Run-wide
    times and counts and each sample's position come from segment summaries, so a
    long run spans many tasks.  The segment column is kept.
    """
    df = segmented(samples, K, ["t"], pin or default_pin).select(*WINDOW_COLUMNS, SEG)
    df = run_totals(df, K, {"t0": ("min", F.col("t")), "tN": ("max", F.col("t")), "n": ("count", F.lit(1))})
    df = df.filter((F.col("n") >= min_samples) & (F.col("tN") > F.col("t0")))
    cut = F.col("t0") + fraction * (F.col("tN") - F.col("t0"))
    df = df.withColumn("inside", F.col("t") <= cut)
    df = run_totals(df, K, {"n_inside": ("sum", F.col("inside").cast("int"))})
    df = with_running(df, K, ["t"], "rn", "count", F.lit(1))
    fallback = F.greatest(F.lit(3), F.floor(F.col("n") * fraction))
    keep = F.when(F.col("n_inside") >= 3, F.col("inside")).otherwise(F.col("rn") <= fallback)
    return df.filter(keep).select(*WINDOW_COLUMNS, SEG)


def early_statistics(window: DataFrame) -> DataFrame:
    """Sixteen summaries of error, speed and path over each opening window."""
    df = with_neighbours(segmented(window, K, ["t"], default_pin), K, "t", ["est_x", "est_y", "gt_x", "gt_y"],
                         lags=1, prefix="_")
    df = df.withColumns(
        {
            "est_step": hypot(F.col("est_x") - F.col("_prev1_est_x"), F.col("est_y") - F.col("_prev1_est_y")),
            "gt_step": hypot(F.col("gt_x") - F.col("_prev1_gt_x"), F.col("gt_y") - F.col("_prev1_gt_y")),
        }
    )
    agg = df.groupBy(*K).agg(
        F.avg("pos_error").alias("early_mean_pos_error"),
        F.sqrt(F.avg(F.col("pos_error") * F.col("pos_error"))).alias("early_rmse_pos"),
        F.max("pos_error").alias("early_max_pos_error"),
        F.stddev_pop("pos_error").alias("early_std_pos_error"),
        F.avg("yaw_error").alias("early_mean_yaw_error"),
        F.max("yaw_error").alias("early_max_yaw_error"),
        F.stddev_pop("yaw_error").alias("early_std_yaw_error"),
        F.coalesce(F.sum("est_step"), F.lit(0.0)).alias("early_path_length"),
        F.coalesce(F.sum("gt_step"), F.lit(0.0)).alias("gt_length"),
        (F.max("t") - F.min("t")).alias("early_duration"),
        F.avg("linear_vel").alias("early_mean_velocity"),
        F.max("linear_vel").alias("early_max_velocity"),
        F.stddev_pop("linear_vel").alias("early_std_velocity"),
        F.avg("angular_vel").alias("early_mean_angular_vel"),
        F.max("angular_vel").alias("early_max_angular_vel"),
    )
    return agg.select(
        *K,
        "early_mean_pos_error",
        "early_rmse_pos",
        "early_max_pos_error",
        "early_std_pos_error",
        F.when(F.col("early_mean_pos_error") > 0, F.col("early_std_pos_error") / F.col("early_mean_pos_error"))
        .otherwise(F.lit(0.0))
        .alias("early_pos_error_cv"),
        "early_mean_yaw_error",
        "early_max_yaw_error",
        "early_std_yaw_error",
        "early_path_length",
        "early_duration",
        F.when(F.col("early_path_length") == 0, F.lit(0.0))
        .otherwise(F.col("gt_length") / F.col("early_path_length"))
        .alias("early_path_efficiency"),
        "early_mean_velocity",
        "early_max_velocity",
        "early_std_velocity",
        "early_mean_angular_vel",
        "early_max_angular_vel",
    )


def early_trends(window: DataFrame) -> DataFrame:
    """Least-squares slopes over time of error and speed; 0 below 3 finite pairs."""

    def slope(col: str):
        y = F.when(is_finite(F.col(col)) & is_finite(F.col("t")), F.col(col))
        x = F.when(is_finite(F.col(col)) & is_finite(F.col("t")), F.col("t"))
        s = F.regr_slope(y, x)
        ok = (F.regr_count(y, x) >= 3) & is_finite(s)
        return F.when(ok, s).otherwise(F.lit(0.0))

    return window.groupBy(*K).agg(
        slope("pos_error").alias("early_pos_error_trend"),
        slope("yaw_error").alias("early_yaw_error_trend"),
        slope("linear_vel").alias("early_velocity_trend"),
    )


def early_dynamics(window: DataFrame, zero_dt: float = 1e-6, slow: float = 0.01) -> DataFrame:
    """Acceleration, turning jerk, stopping share and oscillation rate over each opening window."""
    df = with_neighbours(segmented(window, K, ["t"], default_pin), K, "t", ["t", "linear_vel", "angular_vel"],
                         lags=0, leads=1, prefix="_")
    df = run_totals(df, K, {"_w_sum": ("sum", F.col("angular_vel")), "_w_n": ("count", F.col("angular_vel"))})
    df = df.withColumns(
        {
            "dt_next": nonzero_dt(F.col("_next1_t") - F.col("t"), zero_dt),
            "v_next": F.col("_next1_linear_vel"),
            "w_next": F.col("_next1_angular_vel"),
            "w_mean": F.col("_w_sum") / F.col("_w_n"),
        }
    )
    df = df.withColumns(
        {
            "acc": F.abs(F.col("v_next") - F.col("linear_vel")) / F.col("dt_next"),
            "jerk": F.abs(F.col("w_next") - F.col("angular_vel")) / F.col("dt_next"),
            "flip": F.signum(F.col("w_next") - F.col("w_mean")) != F.signum(F.col("angular_vel") - F.col("w_mean")),
        }
    )
    agg = df.groupBy(*K).agg(
        F.count(F.lit(1)).alias("n"),
        (F.max("t") - F.min("t")).alias("duration"),
        F.avg("acc").alias("mean_acc"),
        F.max("acc").alias("max_acc"),
        F.avg("jerk").alias("smooth"),
        F.avg(F.when(F.col("linear_vel").isNotNull(), (F.col("linear_vel") < slow).cast("double"))).alias("stuck"),
        F.count_if(F.col("flip")).alias("flips"),
    )
    return agg.select(
        *K,
        F.when(F.col("n") >= 3, F.coalesce(F.col("smooth"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("early_smoothness"),
        F.coalesce(F.col("mean_acc"), F.lit(0.0)).alias("early_mean_lin_acc"),
        F.coalesce(F.col("max_acc"), F.lit(0.0)).alias("early_max_lin_acc"),
        F.coalesce(F.col("stuck"), F.lit(0.0)).alias("early_stuck_ratio"),
        F.when((F.col("n") >= 3) & (F.col("duration") > 0), F.col("flips") / F.col("duration"))
        .otherwise(F.lit(0.0))
        .alias("early_oscillation_freq"),
    )


def early_uncertainty(window: DataFrame, beliefs: DataFrame,
                      pin: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Localizer uncertainty inside each closed opening span: an interval join on run and time.

    ``beliefs`` has the run key, t and cov (the cleaned covariance) of every localizer row.  The one number needed
    of each is pinned, since the median reads it several times.
    """
    spans = window.groupBy(*K).agg(F.min("t").alias("t_lo"), F.max("t").alias("t_hi"))
    u = F.sqrt(F.col("cov")[0] + F.col("cov")[7])
    inside = (
        spread_join(beliefs.select(*K, "t", u.alias("u")), spans, K, F.col("t"))
        .filter((F.col("t") >= F.col("t_lo")) & (F.col("t") <= F.col("t_hi")))
        .select(*K, "u")
    )
    inside = (pin or default_pin)(inside).filter(is_finite(F.col("u")))
    stats = inside.groupBy(*K).agg(
        F.avg("u").alias("early_amcl_mean"),
        F.max("u").alias("early_amcl_max"),
        F.stddev_pop("u").alias("early_amcl_std"),
    )
    med = exact_median(inside, K, "u", "early_amcl_median")
    return (
        spans.select(*K)
        .join(stats, K, "left")
        .join(med, K, "left")
        .select(*K, "early_amcl_mean", "early_amcl_max", "early_amcl_std", "early_amcl_median")
    )


def early_features(stats: DataFrame, trends: DataFrame, dynamics: DataFrame, uncertainty: DataFrame,
                   labels: DataFrame, label_names=RULE_LABELS) -> DataFrame:
    """The 28 early features and one 0/1 column per label for every run with an opening window."""
    df = stats.join(trends, K, "left").join(dynamics, K, "left").join(uncertainty, K, "left")
    df = df.join(labels.select(*K, *label_names), K, "left")
    return df.select(
        *K,
        *EARLY_FEATURES,
        *[F.coalesce(F.col(n), F.lit(False)).cast("int").alias(f"label_{n}") for n in label_names],
    )


def label_prevalence(features: DataFrame, label_names=RULE_LABELS) -> DataFrame:
    """Count and percentage of runs carrying each label."""
    agg = features.agg(F.count(F.lit(1)).alias("runs"), *[F.sum(f"label_{n}").alias(n) for n in label_names])
    stack = ", ".join(f"'{n}', `{n}`" for n in label_names)
    return agg.selectExpr("runs", f"stack({len(label_names)}, {stack}) AS (label, n)").select(
        "label",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("runs") > 0, 100.0 * F.coalesce(F.col("n"), F.lit(0)) / F.col("runs")).alias("percent"),
    )


def _feature_long(features: DataFrame, feature_names) -> DataFrame:
    stack = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in feature_names)
    labels = [c for c in features.columns if c.startswith("label_")]
    return features.selectExpr(*K, *labels, f"stack({len(feature_names)}, {stack}) AS (feature, x)")


def feature_label_correlation(features: DataFrame, min_pairs: int = 20, feature_names=EARLY_FEATURES,
                              label_names=RULE_LABELS) -> DataFrame:
    """Pearson r and two-sided p of every feature against every label over runs with a finite feature.

    Pairs with fewer than ``min_pairs`` runs, or where either side is constant, have no row.
    One pass: the features are unpivoted and aggregated per feature with partial aggregation.
    """
    long = _feature_long(features, feature_names).filter(is_finite(F.col("x")))
    aggs = [F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"), F.stddev_pop("x").alias("sx")]
    for n in label_names:
        y = F.col(f"label_{n}").cast("double")
        aggs += [F.stddev_pop(y).alias(f"sy__{n}"), F.covar_pop("x", y).alias(f"sxy__{n}")]
    sums = long.groupBy("feature").agg(*aggs)
    stack = ", ".join(f"'{n}', `sy__{n}`, `sxy__{n}`" for n in label_names)
    pairs = sums.filter("lo < hi").selectExpr("feature", "n", "sx", f"stack({len(label_names)}, {stack}) AS (label, sy, sxy)")
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / (F.col("sx") * F.col("sy"))))
    out = pairs.filter((F.col("n") >= min_pairs) & (F.col("sx") > 0) & (F.col("sy") > 0)).withColumn("r", r)
    out = out.withColumn("p", correlation_p_value(F.col("r"), F.col("n")))
    return out.select(
        "feature", "label", F.col("n").cast("bigint").alias("n"), "r", "p", (F.col("p") < 0.05).alias("significant")
    )


def top_correlations(corr: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` features with the largest |r| per label, with significance stars and sign."""
    w = Window.partitionBy("label").orderBy(F.abs("r").desc(), F.col("feature").asc())
    ranked = corr.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    stars = (
        F.when(F.col("p") < 0.001, F.lit("***"))
        .when(F.col("p") < 0.01, F.lit("**"))
        .when(F.col("p") < 0.05, F.lit("*"))
        .otherwise(F.lit(""))
    )
    return ranked.select(
        "label",
        F.col("rank").cast("int").alias("rank"),
        "feature",
        "r",
        "p",
        stars.alias("stars"),
        F.when(F.col("r") > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("direction"),
    )


def top_significant_pairs(corr: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` strongest significant links over all labels, ranked by |r|, then feature and label."""
    strongest = corr.filter("significant").orderBy(F.abs("r").desc(), "feature", "label").limit(k)
    rank = F.row_number().over(Window.orderBy(F.abs("r").desc(), "feature", "label"))  # of k rows
    direction = F.when(F.col("r") > 0, F.lit("Higher")).otherwise(F.lit("Lower"))
    return strongest.select(rank.alias("rank"), "feature", "label", "r", "p", direction.alias("direction"))


def feature_rank_quality(features: DataFrame, feature_names=EARLY_FEATURES, label_names=RULE_LABELS) -> DataFrame:
    """ROC-AUC and average precision of every feature used as a risk score for every label."""
    stack = ", ".join(f"'{n}', `label_{n}`" for n in label_names)
    long = _feature_long(features, feature_names).filter(is_finite(F.col("x")))
    long = long.selectExpr("feature", "x", f"stack({len(label_names)}, {stack}) AS (label, y)")
    return rank_quality(long, ["feature", "label"], "x", "y").select(
        "feature", "label", "n", "roc_auc", "average_precision"
    )
