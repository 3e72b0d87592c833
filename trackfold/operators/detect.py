"""Rule detectors that label anomalous runs, and fleet-wide standardisation of metrics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfold.config import OUTLIER_METRICS, RULE_LABELS
from trackfold.functions.sequences import SEG, default_pin, segmented, with_neighbours, with_running

K = ["scenario", "run_id"]


def flag_goal_failure(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(*K, F.coalesce(F.col("outcome") == "failure", F.lit(False)).alias("goal_failure"))


def flag_no_initiation(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(
        *K, F.coalesce(F.col("outcome").isin("no_data", "no_navigation"), F.lit(False)).alias("no_initiation")
    )


def error_limit(baseline: DataFrame, sigma: float = 3.0) -> Column:
    """``mean + sigma * std`` of the one-row baseline, read back as a literal; null without samples."""
    row = baseline.first()
    if row is None or row["mean_pos_error"] is None:
        return F.lit(None).cast("double")
    return F.lit(float(row["mean_pos_error"]) + sigma * float(row["std_pos_error"] or 0.0))


def flag_error_spike(samples_df: DataFrame, baseline: DataFrame, sigma: float = 3.0, k: int = 3,
                     pin: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """True when some ``k`` consecutive samples all exceed ``mean + sigma * std`` of the fleet.

    The one-row baseline is read back as two numbers and inlined as a literal.  Each
    sample's hit is added to the hits of the ``k - 1`` samples before it (taken from
    neighbouring segments near a segment's edge); the sum equals ``k`` exactly where a
    long enough streak ends.
    """
    limit = error_limit(baseline, sigma)
    hit = F.when(F.col("pos_error") > limit, 1).otherwise(0)
    df = segmented(samples_df, K, ["t"], pin or default_pin).select(*K, SEG, "t", hit.alias("hit"))
    if k > 1:
        df = with_neighbours(df, K, "t", ["hit"], lags=k - 1, prefix="_")
    streak = F.col("hit")
    for j in range(1, k):
        streak = streak + F.coalesce(F.col(f"_prev{j}_hit"), F.lit(0))
    return df.groupBy(*K).agg(F.coalesce(F.max(streak >= k), F.lit(False)).alias("position_error_spike"))


def with_streaks(samples_df: DataFrame, on: Column, keep: Sequence[str] = (),
                 pin: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Samples with ``on``, ``closes`` (the first sample after a streak of ``on``) and ``began`` (when that streak began)."""
    df = segmented(samples_df, K, ["t"], pin or default_pin).select(
        *K, SEG, "t", *keep, F.coalesce(on, F.lit(False)).alias("on"))
    df = with_neighbours(df, K, "t", ["on"], lags=1, prefix="_")
    df = df.withColumn("was_on", F.coalesce(F.col("_prev1_on"), F.lit(False)))
    df = df.withColumn("closes", ~F.col("on") & F.col("was_on"))
    return with_running(df, K, ["t"], "began", "max", F.when(F.col("on") & ~F.col("was_on"), F.col("t")))


def flag_stuck(samples_df: DataFrame, v: float = 0.01, secs: float = 5.0,
               pin: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """True when a slow episode lasts longer than ``secs``.

    An episode runs from its first slow sample to the first non-slow sample after it
    (gaps and islands: the start time is carried forward by a running max, across
    segments through their summary, and the episode is measured on its closing row).
    Episodes still open at the end are ignored.
    """
    df = with_streaks(samples_df, F.col("linear_vel") < v, pin=pin)
    long_episode = F.col("closes") & ((F.col("t") - F.col("began")) > secs)
    return df.groupBy(*K).agg(F.coalesce(F.max(long_episode), F.lit(False)).alias("stuck"))


def anomaly_episodes(samples_df: DataFrame, baseline: DataFrame, early_window: DataFrame, v: float = 0.01,
                     secs: float = 5.0, sigma: float = 3.0, k: int = 3,
                     pin: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Begin and end of every standstill and error spike, and how long after the early window it began.

    Episodes are numbered by start time per run and kind. ``n_samples`` and ``max_pos_error``
    cover the slow or high samples only. ``lead_time`` is negative for an episode that began
    inside the window and null for a run without one.
    """
    found = []
    for kind, on in (("stuck", F.col("linear_vel") < v), ("position_error_spike",
                                                          F.col("pos_error") > error_limit(baseline, sigma))):
        rows = with_streaks(samples_df, on, ["pos_error"], pin).filter(F.col("on") | F.col("closes"))
        episodes = rows.groupBy(*K, F.col("began").alias("start_t")).agg(
            F.max(F.when(F.col("on"), F.col("t"))).alias("last_t"),
            F.max(F.when(F.col("closes"), F.col("t"))).alias("closed_t"),
            F.count_if("on").alias("n_samples"),
            F.max(F.when(F.col("on"), F.col("pos_error"))).alias("max_pos_error"),
        )
        if kind == "stuck":
            episodes = episodes.filter(F.col("closed_t") - F.col("start_t") > secs).withColumn("end_t", F.col("closed_t"))
        else:
            episodes = episodes.filter(F.col("n_samples") >= k).withColumn("end_t", F.col("last_t"))
        found.append(episodes.withColumn("kind", F.lit(kind)))
    series = [*K, "kind"]
    every = segmented(found[0].unionByName(found[1]), series, ["start_t"], pin or default_pin)
    numbered = with_running(every, series, ["start_t"], "episode", "count", F.lit(1))
    window_end = early_window.groupBy(*K).agg(F.max("t").alias("window_t"))
    return numbered.join(window_end, K, "left").select(
        *K, "kind", F.col("episode").cast("int").alias("episode"), "start_t", "end_t", "n_samples",
        "max_pos_error", (F.col("start_t") - F.col("window_t")).alias("lead_time"))


def metric_flags(metrics: DataFrame, uncertainty: float = 0.5, yaw: float = 0.5,
                 efficiency: float = 0.6, smoothness: float = 2.0) -> DataFrame:
    """Threshold detectors on the run metrics; a null or NaN metric never fires."""

    def strict(col: str, op: str, limit: float):
        c = F.col(col)
        cond = (c > limit) if op == ">" else (c < limit)
        return F.coalesce(cond & ~F.isnan(c), F.lit(False))

    return metrics.select(
        *K,
        strict("mean_amcl_uncertainty", ">", uncertainty).alias("high_amcl_uncertainty"),
        strict("mean_yaw_error", ">", yaw).alias("high_yaw_error"),
        strict("path_efficiency", "<", efficiency).alias("path_inefficiency"),
        strict("trajectory_smoothness", ">", smoothness).alias("oscillation"),
    )


def label_runs(valid_runs: DataFrame, *flag_tables: DataFrame, labels=RULE_LABELS) -> DataFrame:
    """All detector flags per valid run plus the ordered list of true labels.

    Every flag table is one row per run, so the joins are run-level; a run missing
    from a flag table gets false.
    """
    df = valid_runs.select(*K)
    for t in flag_tables:
        df = df.join(t, K, "left")
    df = df.fillna(False, list(labels))
    names = F.array_compact(F.array(*[F.when(F.col(n), F.lit(n)) for n in labels]))
    return df.select(*K, *labels, names.alias("labels"), F.size(names).alias("n_labels"))


def labels_long(labelled: DataFrame, labels=RULE_LABELS) -> DataFrame:
    """Long form of the label table: one row per run and label with its flag."""
    stack = ", ".join(f"'{n}', `{n}`" for n in labels)
    return labelled.selectExpr("scenario", "run_id", f"stack({len(labels)}, {stack}) AS (label, flag)")


def standardize_metrics(metrics: DataFrame, columns=OUTLIER_METRICS) -> DataFrame:
    """Fleet-wide z-scores; a constant column scores 0 and a null value stays null.

    Means and population deviations are one global aggregate whose single row is
    read back and inlined as literals.
    """
    stats = metric_moments(metrics, columns)
    return apply_standardization(metrics, stats, columns)


def metric_moments(metrics: DataFrame, columns=OUTLIER_METRICS) -> dict:
    """Mean and population std of each column over all rows: ``{col: (mean, std)}``."""
    row = metrics.agg(
        *[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]
    ).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def apply_standardization(df: DataFrame, stats: dict, columns=OUTLIER_METRICS, keep=K) -> DataFrame:
    """z-scores from stored moments; a zero or missing spread gives 0."""
    out = []
    for c in columns:
        mean, std = stats[c]
        if mean is None or not std:
            z = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(c) - F.lit(float(mean))) / F.lit(float(std))
        out.append(z.cast("double").alias(f"z_{c}"))
    return df.select(*keep, *out)
