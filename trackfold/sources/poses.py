"""Pose log ingest: typed per-run pose rows, copy removal and a quarantine of bad rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.functions.numeric import is_finite
from trackfold.functions.sequences import default_pin, segmented, with_running
from trackfold.sources.runs import run_file_rows

POSE_COLUMNS = ("scenario", "run_id", "seq", "frame", "t", "x", "y", "yaw")
_FINITE_FIELDS = (("timestamp", "t"), ("position_x", "x"), ("position_y", "y"), ("orientation_yaw", "yaw"))


def pose_rows(poses_raw: DataFrame, root: str) -> DataFrame:
    """Pose rows of every run, copies included, with a ``finite`` flag and a quarantine reason."""
    rows = run_file_rows(
        poses_raw.select("path", "line", "frame", "timestamp", "position_x", "position_y", "orientation_yaw"),
        root,
        "poses.csv",
    ).filter(F.col("run_id").isNotNull())
    reason = None
    for raw, short in _FINITE_FIELDS:
        bad = ~is_finite(F.col(raw))
        label = F.lit(f"non-finite {short}")
        reason = F.when(bad, label) if reason is None else reason.when(bad, label)
    return rows.withColumn("reason", reason).withColumn("finite", F.col("reason").isNull())


def keyed_pose_lines(poses_raw: DataFrame, root: str) -> DataFrame:
    """Distinct ``(path, line)`` pose rows with a ``finite`` flag and a quarantine reason.

    Copies are removed by grouping on ``(path, line)``: map-side combining collapses
    repeated deliveries before the shuffle, and no run is gathered into one task.
    """
    return pose_rows(poses_raw, root).dropDuplicates(["path", "line"])


def finite_poses(lines: DataFrame) -> DataFrame:
    """Pose rows whose time, x, y and yaw are all finite, under their short names."""
    return lines.filter("finite").select(
        "scenario",
        "run_id",
        F.col("line").alias("seq"),
        "frame",
        F.col("timestamp").alias("t"),
        F.col("position_x").alias("x"),
        F.col("position_y").alias("y"),
        F.col("orientation_yaw").alias("yaw"),
    )


def read_poses(poses_raw: DataFrame, root: str) -> DataFrame:
    """Clean pose rows: one per distinct line whose time, x, y and yaw are all finite."""
    return finite_poses(keyed_pose_lines(poses_raw, root))


def quarantined_poses(poses_raw: DataFrame, root: str) -> DataFrame:
    """Pose lines that failed the finiteness test, with their file, line and reason."""
    lines = keyed_pose_lines(poses_raw, root)
    return lines.filter(~F.col("finite")).select("scenario", "run_id", "path", "line", "reason")


def pose_quality_report(poses_raw: DataFrame, root: str, truth_frame: str, est_frame: str,
                        pin: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Defect counts of every run's pose log.

    Copies, non-finite lines, foreign frames, timestamps repeated within a frame and
    late lines (earlier in time than some earlier line of the same frame).  All counts
    are per-run aggregates with map-side combining; the running maximum behind "late"
    runs over segments of each (run, frame) in line order, so no run is gathered into
    one task.
    """
    keyed = run_file_rows(
        poses_raw.select("path", "line", "frame", "timestamp", "position_x", "position_y", "orientation_yaw"),
        root,
        "poses.csv",
    ).filter(F.col("run_id").isNotNull())
    raw_counts = keyed.groupBy("scenario", "run_id").agg(F.count(F.lit(1)).alias("n_rows"))
    lines = keyed.dropDuplicates(["path", "line"])
    finite = is_finite(F.col("timestamp")) & is_finite(F.col("position_x")) & is_finite(
        F.col("position_y")) & is_finite(F.col("orientation_yaw"))
    lines = lines.withColumn("finite", finite).withColumn(
        "own", F.col("frame").isin(truth_frame, est_frame)
    )
    own = lines.filter(F.col("finite") & F.col("own")).select("scenario", "run_id", "frame", "line", "timestamp")
    series = ["scenario", "run_id", "frame"]
    own = with_running(segmented(own, series, ["line"], pin or default_pin), series, ["line"], "max_before", "max",
                       F.col("timestamp"), include_current=False)
    own = own.withColumn("late", F.coalesce(F.col("timestamp") < F.col("max_before"), F.lit(False)))
    own_counts = own.groupBy("scenario", "run_id").agg(
        F.count(F.lit(1)).alias("n_own"),
        F.count_distinct("frame", "timestamp").alias("n_distinct_t"),
        F.count_if("late").alias("n_late"),
    )
    line_counts = lines.groupBy("scenario", "run_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("finite")).alias("n_nonfinite"),
        F.count_if(F.col("finite") & ~F.col("own")).alias("n_other_frames"),
    )
    df = raw_counts.join(line_counts, ["scenario", "run_id"]).join(own_counts, ["scenario", "run_id"], "left")
    return df.select(
        "scenario",
        "run_id",
        F.col("n_rows").cast("bigint"),
        (F.col("n_rows") - F.col("n_lines")).cast("bigint").alias("n_copies"),
        F.col("n_nonfinite").cast("bigint"),
        F.col("n_other_frames").cast("bigint"),
        F.coalesce(F.col("n_own") - F.col("n_distinct_t"), F.lit(0)).cast("bigint").alias("n_repeated_t"),
        F.coalesce(F.col("n_late"), F.lit(0)).cast("bigint").alias("n_late"),
    )
