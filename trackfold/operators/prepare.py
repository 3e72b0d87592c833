"""Run preparation: frame split, as-of alignment with ground truth, idle trimming, validity.

Per-sample windows run over segments of each run (``functions/sequences.py``), so a
run holding a large share of the fleet's samples is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackfold.config import Settings
from trackfold.functions.angles import wrap_angle
from trackfold.functions.joins import spread_join
from trackfold.functions.numeric import hypot, nonzero_dt
from trackfold.functions.sequences import SEG, WHOLE, default_pin, run_totals, segmented, with_neighbours, within

K = ["scenario", "run_id"]
ALIGNED_COLUMNS = ["scenario", "run_id", "t", "est_x", "est_y", "est_yaw", "gt_x", "gt_y", "gt_yaw"]


def split_pose_frames(poses: DataFrame, truth_frame: str, est_frame: str) -> DataFrame:
    """Truth and estimate rows, one per run, role and timestamp (the lowest ``seq`` wins).

    ``tie`` puts truth first among rows of the same time.  Poses that are cut into segments by
    time and ``tie`` stay so.
    """
    tie = F.when(F.col("frame") == truth_frame, 0).when(F.col("frame") == est_frame, 1)
    cut = [SEG] if SEG in poses.columns else []
    first = F.min(F.struct("seq", "x", "y", "yaw")).alias("first")
    return (
        poses.withColumn("tie", tie)
        .filter(F.col("tie").isNotNull())
        .groupBy("scenario", "run_id", *cut, "t", "tie")
        .agg(first)
        .select("scenario", "run_id", *cut, F.when(F.col("tie") == 0, "gt").otherwise("est").alias("role"), "t", "tie",
                "first.seq", "first.x", "first.y", "first.yaw")
    )


def with_tie(frames: DataFrame) -> DataFrame:
    """Frames with ``tie``, which puts truth first among rows of the same time."""
    return frames.withColumn("tie", F.when(F.col("role") == "gt", F.lit(0)).otherwise(F.lit(1)))


def align_poses(frames: DataFrame, shortest_arc: bool = False, count_col: str | None = None,
                pin: Callable[[DataFrame], DataFrame] | None = None, keep: tuple = (),
                min_estimates: int = 2) -> DataFrame:
    """Two-sided as-of join of every estimate with the truth before and after it.

    Both roles share one table ordered by time with truth first on ties, cut into
    segments so a long run spans many tasks.  The last truth seen walking forward is
    the one at or before the estimate, the last seen walking backward the one at or
    after it; a segment without one takes it from the nearest earlier (later)
    segment through a per-segment summary.  Truth is then linearly interpolated in
    time.  With ``shortest_arc`` the heading is interpolated along the shorter arc
    instead of as a plain number.  Runs with fewer than 2 truths or ``min_estimates``
    estimates have no rows.  The result keeps the segment column and the estimates'
    columns named in ``keep``.
    """
    df = segmented(frames if "tie" in frames.columns else with_tie(frames), K, ["t", "tie"], pin or default_pin)
    truth = F.when(F.col("role") == "gt", F.struct("t", "x", "y", "yaw"))
    df = df.withColumn("_truth", truth)
    up = within(K, F.col("t").asc(), F.col("tie").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = within(K, F.col("t").desc(), F.col("tie").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("prev", F.last("_truth", ignorenulls=True).over(up)).withColumn(
        "next", F.last("_truth", ignorenulls=True).over(down)
    )
    # one row per (run, segment) of runs in several segments: its last and first truth and truth count, with what the
    # neighbouring segments carry in
    df = df.withColumn("_own_gt", F.count("_truth").over(Window.partitionBy(*K, SEG)))
    summary = df.filter(F.col(SEG) != WHOLE).groupBy(*K, SEG).agg(
        F.max("_truth").alias("_last"), F.min("_truth").alias("_first"), F.count("_truth").alias("_n_gt")
    )
    across = Window.partitionBy(*K).orderBy(SEG)
    summary = summary.select(
        *K,
        SEG,
        F.last("_last", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_prev"),
        F.first("_first", ignorenulls=True).over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_carry_next"),
        F.sum("_n_gt").over(Window.partitionBy(*K)).alias("_all_gt"),
    )
    df = df.filter(F.col("role") == "est").join(summary, [*K, SEG], "left")
    df = df.withColumn("n_truth", F.when(F.col(SEG) == WHOLE, F.col("_own_gt")).otherwise(F.col("_all_gt")))
    prev = F.coalesce(F.col("prev"), F.col("_carry_prev"))
    # truth at the estimate's own time is both its previous and its next truth
    nxt = F.when(prev["t"] == F.col("t"), prev).otherwise(F.coalesce(F.col("next"), F.col("_carry_next")))
    est = df.withColumn("prev", prev).withColumn("next", nxt)
    est = est.filter(F.col("prev").isNotNull() & F.col("next").isNotNull())
    span = F.col("next.t") - F.col("prev.t")
    w = F.when(span > 0, (F.col("t") - F.col("prev.t")) / span).otherwise(F.lit(0.0))

    def lerp(field: str):
        return F.when(F.col("prev.t") == F.col("t"), F.col(f"prev.{field}")).otherwise(
            F.col(f"prev.{field}") + (F.col(f"next.{field}") - F.col(f"prev.{field}")) * w
        )

    if shortest_arc:
        dyaw = wrap_angle(F.col("next.yaw") - F.col("prev.yaw"))
        gt_yaw = F.when(F.col("prev.t") == F.col("t"), F.col("prev.yaw")).otherwise(F.col("prev.yaw") + dyaw * w)
    else:
        gt_yaw = lerp("yaw")
    est = est.select(
        *K,
        SEG,
        "t",
        F.col("x").alias("est_x"),
        F.col("y").alias("est_y"),
        wrap_angle(F.col("yaw")).alias("est_yaw"),
        lerp("x").alias("gt_x"),
        lerp("y").alias("gt_y"),
        wrap_angle(gt_yaw).alias("gt_yaw"),
        "n_truth",
        *keep,
    )
    est = run_totals(est, K, {"n_est": ("count", F.lit(1))})
    kept = est.filter((F.col("n_truth") >= 2) & (F.col("n_est") >= min_estimates))
    if count_col:
        return kept.select(*ALIGNED_COLUMNS, SEG, *keep, F.col("n_est").alias(count_col))
    return kept.select(*ALIGNED_COLUMNS, SEG, *keep)


def trim_idle(aligned: DataFrame, v: float = 0.01, zero_dt: float = 1e-6, keep: tuple = (),
              pin: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Keep each run from its first through its last sample moving faster than ``v``.

    Speed is a backward difference of the estimate; the first row borrows the second
    row's speed.  Runs with under 3 rows or without motion stay whole.  Neighbouring
    rows and the run-wide first and last moving times come through segment summaries.
    """
    df = segmented(aligned, K, ["t"], pin or default_pin)
    df = with_neighbours(df, K, "t", ["t", "est_x", "est_y"], lags=1, leads=1, prefix="_")
    back = hypot(F.col("est_x") - F.col("_prev1_est_x"), F.col("est_y") - F.col("_prev1_est_y")) / nonzero_dt(
        F.col("t") - F.col("_prev1_t"), zero_dt
    )
    ahead = hypot(F.col("_next1_est_x") - F.col("est_x"), F.col("_next1_est_y") - F.col("est_y")) / nonzero_dt(
        F.col("_next1_t") - F.col("t"), zero_dt
    )
    df = df.withColumn("speed", F.coalesce(back, F.when(F.col("_prev1_t").isNull(), ahead)))
    moving = F.when(F.col("speed") > v, F.col("t"))
    df = run_totals(df, K, {"first_move": ("min", moving), "last_move": ("max", moving), "n": ("count", F.lit(1))})
    keep_rows = (
        (F.col("n") < 3)
        | F.col("first_move").isNull()
        | ((F.col("t") >= F.col("first_move")) & (F.col("t") <= F.col("last_move")))
    )
    return df.filter(keep_rows).select(*ALIGNED_COLUMNS, SEG, *keep)


def validate_from_counts(runs: DataFrame, line_counts: DataFrame, sample_counts: DataFrame,
                         min_aligned: int = 10, min_trimmed: int = 5) -> DataFrame:
    """Validity verdict from per-run counts: ``n_lines`` (distinct pose lines, quarantined included)
    and ``n_aligned`` / ``n_trimmed``."""
    df = (
        runs.select(*K, "has_poses")
        .join(line_counts, K, "left")
        .join(sample_counts, K, "left")
        .fillna(0, ["n_lines", "n_aligned", "n_trimmed"])
    )
    reason = (
        F.when(~F.col("has_poses"), F.lit("Missing poses.csv"))
        .when(F.col("n_lines") == 0, F.lit("Empty poses.csv"))
        .when(F.col("n_aligned") < min_aligned, F.lit("Sync failed"))
        .when(F.col("n_trimmed") < min_trimmed, F.lit("Too few points after filtering"))
    )
    return df.select(
        *K,
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.col("n_aligned").cast("bigint").alias("n_aligned"),
        F.col("n_trimmed").cast("bigint").alias("n_trimmed"),
    )


def median_above(c: Column, limit: float) -> Column:
    """Does the exact median of a group exceed ``limit``?  An aggregate of four numbers; no values are kept or sorted.

    With as many values above as not, the two middle ones are the nearest on either side.
    """
    above = c > limit
    n, higher = F.count(c), F.count_if(above)
    middle = (F.max(F.when(~above, c)).cast("double") + F.min(F.when(above, c)).cast("double")) / 2
    return F.when(n == 0, False).when(2 * higher == n, middle > limit).otherwise(2 * higher > n)


def normalize_time_units(series: DataFrame, series_keys: list[str], time_col: str = "t") -> DataFrame:
    """Divide a series' times by 1e9 when its exact median exceeds 1e8 (nanoseconds)."""
    units = series.groupBy(*series_keys).agg(median_above(F.col(time_col), 1e8).alias("divided"))
    return spread_join(series, units, series_keys, F.col(time_col), "left").withColumn(
        "divided", F.coalesce("divided", F.lit(False))).withColumn(
        "t_s", F.when(F.col("divided"), F.col(time_col) / 1e9).otherwise(F.col(time_col).cast("double")))
