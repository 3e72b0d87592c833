"""Navigator status events and the navigation outcome of each run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.sources.runs import run_file_rows


def read_behaviors(behaviors_raw: DataFrame, root: str) -> DataFrame:
    """One row per distinct line of each run's ``behaviors.csv``; ``seq`` carries file order."""
    rows = run_file_rows(
        behaviors_raw.select("path", "line", "timestamp", "behavior_name", "status_name"), root, "behaviors.csv"
    ).filter(F.col("run_id").isNotNull())
    return rows.dropDuplicates(["path", "line"]).select(
        "scenario",
        "run_id",
        F.col("line").alias("seq"),
        F.col("timestamp").alias("t"),
        "behavior_name",
        "status_name",
    )


def run_outcomes(runs: DataFrame, behaviors: DataFrame, marker: str = "nav_through_poses") -> DataFrame:
    """Outcome from the navigation row with the greatest ``seq``.

    ``success`` / ``failure`` for an exact final status, ``incomplete`` otherwise,
    ``no_navigation`` when the log has no navigation row and ``no_data`` without a log.
    The last status is found with a partial ``max_by`` aggregate, so only one row per
    run leaves each map task.
    """
    is_nav = F.coalesce(F.instr(F.col("behavior_name"), marker) > 0, F.lit(False))
    per_run = behaviors.groupBy("scenario", "run_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.max_by(F.col("status_name"), F.when(is_nav, F.col("seq"))).alias("last_status"),
        F.max(is_nav).alias("has_nav"),
    )
    outcome = (
        F.when(F.col("n_events").isNull(), F.lit("no_data"))
        .when(~F.col("has_nav"), F.lit("no_navigation"))
        .when(F.col("last_status") == "SUCCESS", F.lit("success"))
        .when(F.col("last_status") == "FAILURE", F.lit("failure"))
        .otherwise(F.lit("incomplete"))
    )
    return runs.select("scenario", "run_id").join(per_run, ["scenario", "run_id"], "left").select(
        "scenario", "run_id", outcome.alias("outcome")
    )
