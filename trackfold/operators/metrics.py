"""Trajectory metrics: per-sample errors and speeds, then one metrics row per run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.config import METRIC_COLUMNS
from trackfold.functions.angles import angle_gap
from trackfold.functions.numeric import hypot, is_finite, nonzero_dt
from trackfold.functions.sequences import SEG, default_pin, segmented, with_neighbours

K = ["scenario", "run_id"]


def pose_errors(trimmed: DataFrame) -> DataFrame:
    """Planar position error and absolute wrapped heading error per sample."""
    return trimmed.select(
        *K,
        "t",
        hypot(F.col("est_x") - F.col("gt_x"), F.col("est_y") - F.col("gt_y")).alias("pos_error"),
        angle_gap(F.col("est_yaw"), F.col("gt_yaw")).alias("yaw_error"),
    )


def kinematics(trimmed: DataFrame, zero_dt: float = 1e-6) -> DataFrame:
    """Backward-difference linear and angular speed of the estimate per sample.

    Raw values are null on each run's first row; the padded columns copy the second
    row there.
    """
    return samples(trimmed, zero_dt).select(*K, "t", "dt", "linear_vel_raw", "angular_vel_raw", "linear_vel",
                                            "angular_vel")


def samples(trimmed: DataFrame, zero_dt: float = 1e-6, keep: tuple = (),
            pin: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every trimmed sample with positions, errors and speeds in one row.

    The previous two and the next sample of each row come through one segment
    summary (``with_neighbours``), so a long run spans many tasks and no per-row
    join is needed.  The segment column is kept for later order-dependent work.
    """
    df = segmented(trimmed, K, ["t"], pin or default_pin)
    df = with_neighbours(df, K, "t", ["t", "est_x", "est_y", "est_yaw", "gt_x", "gt_y"], lags=2, leads=1,
                         prefix="_")

    def c(name: str):
        return F.col(name)

    dt = nonzero_dt(c("t") - c("_prev1_t"), zero_dt)
    dt_before = nonzero_dt(c("_prev1_t") - c("_prev2_t"), zero_dt)
    dt_after = nonzero_dt(c("_next1_t") - c("t"), zero_dt)
    est_step = hypot(c("est_x") - c("_prev1_est_x"), c("est_y") - c("_prev1_est_y"))
    w_raw = angle_gap(c("est_yaw"), c("_prev1_est_yaw")) / dt
    w_before = angle_gap(c("_prev1_est_yaw"), c("_prev2_est_yaw")) / dt_before
    v_after = hypot(c("_next1_est_x") - c("est_x"), c("_next1_est_y") - c("est_y")) / dt_after
    w_after = angle_gap(c("_next1_est_yaw"), c("est_yaw")) / dt_after
    df = df.withColumns(
        {
            "dt": dt,
            "pos_error": hypot(c("est_x") - c("gt_x"), c("est_y") - c("gt_y")),
            "yaw_error": angle_gap(c("est_yaw"), c("gt_yaw")),
            "est_step": est_step,
            "gt_step": hypot(c("gt_x") - c("_prev1_gt_x"), c("gt_y") - c("_prev1_gt_y")),
            "angular_vel_raw": w_raw,
            "linear_vel_raw": est_step / dt,
            # the first row of a run borrows the second row's speeds
            "linear_vel": F.coalesce(est_step / dt, F.when(c("_prev1_t").isNull(), v_after)),
            "angular_vel": F.coalesce(w_raw, F.when(c("_prev1_t").isNull(), w_after)),
            # smoothness term: change of raw turning rate over the earlier interval
            "smooth_term": F.abs(w_raw - w_before) / dt_before,
        }
    )
    return df.select(
        *K,
        "t",
        "est_x",
        "est_y",
        "est_yaw",
        "gt_x",
        "gt_y",
        "gt_yaw",
        "pos_error",
        "yaw_error",
        "dt",
        "est_step",
        "gt_step",
        "linear_vel_raw",
        "angular_vel_raw",
        "linear_vel",
        "angular_vel",
        "smooth_term",
        SEG,
        *keep,
    )


def path_efficiency(samples_df: DataFrame) -> DataFrame:
    """Executed (estimate) and true path lengths; efficiency = true / executed, 0 if nothing executed."""
    agg = samples_df.groupBy(*K).agg(
        F.coalesce(F.sum("est_step"), F.lit(0.0)).alias("est_length"),
        F.coalesce(F.sum("gt_step"), F.lit(0.0)).alias("gt_length"),
    )
    return agg.withColumn(
        "path_efficiency",
        F.when(F.col("est_length") == 0, F.lit(0.0)).otherwise(F.col("gt_length") / F.col("est_length")),
    )


def trajectory_smoothness(samples_df: DataFrame) -> DataFrame:
    """Mean absolute change of the raw turning rate per second; 0 below two raw values."""
    return samples_df.groupBy(*K).agg(
        F.coalesce(F.avg("smooth_term"), F.lit(0.0)).alias("trajectory_smoothness")
    )


def localizer_uncertainty(runs: DataFrame, covariances: DataFrame, cap: float = 100.0) -> DataFrame:
    """Mean planar uncertainty ``sqrt(var_x + var_y)`` over the whole localizer log of each run."""
    vx = F.col("cov")[0]
    vy = F.col("cov")[7]
    u = F.sqrt(vx + vy)
    ok = is_finite(vx) & (vx >= 0) & is_finite(vy) & (vy >= 0) & is_finite(u) & (u < cap)
    per_run = (
        covariances.withColumn("u", F.when(ok, u))
        .groupBy(*K)
        .agg(F.avg("u").alias("mean_u"), F.count("u").alias("n_used"))
    )
    return (
        runs.select(*K)
        .join(per_run, K, "left")
        .select(
            *K,
            F.coalesce(F.col("mean_u"), F.lit(0.0)).alias("mean_amcl_uncertainty"),
            F.coalesce(F.col("n_used"), F.lit(0)).cast("bigint").alias("n_used"),
        )
    )


def run_metrics(samples_df: DataFrame, uncertainty: DataFrame) -> DataFrame:
    """The ten localization and motion metrics of every run present in ``samples_df``.

    One grouped aggregation with partial (map-side) combining, joined to the
    run-level uncertainty table.
    """
    agg = samples_df.groupBy(*K).agg(
        F.avg("pos_error").alias("mean_pos_error"),
        F.sqrt(F.avg(F.col("pos_error") * F.col("pos_error"))).alias("rmse_pos"),
        F.avg("yaw_error").alias("mean_yaw_error"),
        F.coalesce(F.sum("est_step"), F.lit(0.0)).alias("executed_path_length"),
        F.coalesce(F.sum("gt_step"), F.lit(0.0)).alias("gt_length"),
        F.avg("linear_vel_raw").alias("mean_linear_velocity"),
        F.avg("angular_vel_raw").alias("mean_angular_velocity"),
        F.coalesce(F.avg("smooth_term"), F.lit(0.0)).alias("trajectory_smoothness"),
        (F.max("t") - F.min("t")).alias("duration"),
    )
    agg = agg.withColumn(
        "path_efficiency",
        F.when(F.col("executed_path_length") == 0, F.lit(0.0)).otherwise(
            F.col("gt_length") / F.col("executed_path_length")
        ),
    )
    return agg.join(uncertainty.select(*K, "mean_amcl_uncertainty"), K, "left").select(*K, *METRIC_COLUMNS)


def error_baseline(samples_df: DataFrame) -> DataFrame:
    """Fleet-wide mean and population std of the position error: a one-row table."""
    return samples_df.agg(
        F.avg("pos_error").alias("mean_pos_error"),
        F.stddev_pop("pos_error").alias("std_pos_error"),
        F.count("pos_error").alias("n_samples"),
    )
