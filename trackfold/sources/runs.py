"""Run discovery: which run directories exist, which files they hold, their category.

A run is a directory ``<root>/<scenario>/<dir>/`` whose ``dir`` is all ASCII
digits.  Every raw table keeps the source file ``path``, so the run key
``(scenario, run_id)`` is derived from the path with one regular expression and no
join.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfold.config import CATEGORY_PATTERNS, OTHER_CATEGORY

_RUN_FILE = r"^([^/]+)/([0-9]+)/([^/]+)$"


def _relative(path: Column, root: str) -> Column:
    prefix = root.rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))


def with_run_key(df: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """Add ``scenario``, ``run_dir``, ``run_id`` and ``file_name`` parsed from a file path.

    Rows whose file does not sit directly in a run directory get a NULL scenario.
    """
    rel = _relative(F.col(path_col), root)
    hit = rel.rlike(_RUN_FILE)
    return df.withColumns(
        {
            "scenario": F.when(hit, F.regexp_extract(rel, _RUN_FILE, 1)),
            "run_dir": F.when(hit, F.regexp_extract(rel, _RUN_FILE, 2)),
            "file_name": F.when(hit, F.regexp_extract(rel, _RUN_FILE, 3)),
        }
    ).withColumn("run_id", F.expr("try_cast(run_dir AS INT)"))


def run_file_rows(df: DataFrame, root: str, file_name: str) -> DataFrame:
    """Rows of one kind of run file (``poses.csv`` ...), keyed by run; their scenario is never null.

    Log tables repeat a path on every row, so the path is matched once and then cut at its slashes.
    """
    path = F.col("path")

    def part(from_end: int) -> Column:
        return F.substring_index(F.substring_index(path, "/", -from_end), "/", 1)

    whole = rf"^{re.escape(root.rstrip('/'))}/[^/]+/[0-9]+/{re.escape(file_name)}$"
    own = df.filter(path.endswith(f"/{file_name}") & path.rlike(whole))
    return own.withColumns({"scenario": part(3), "run_dir": part(2), "file_name": F.lit(file_name)}).withColumn(
        "run_id", F.expr("try_cast(run_dir AS INT)"))


def log_files(log: DataFrame, root: str, file_name: str) -> DataFrame:
    """Number of raw rows ``n`` that a log table has per file of a run, copies included, with the file's path and run."""
    files = log.groupBy("path").agg(F.count("line").alias("n"))
    # A path that depends on the count is looked at once per file; else Spark would match the path of every row.
    counted = files.select(F.when(F.col("n") >= 0, F.col("path")).alias("path"), "n")
    return run_file_rows(counted, root, file_name).filter(F.col("run_id").isNotNull()).select(
        "path", "scenario", "run_id", "n")


def log_sizes(log: DataFrame, root: str, file_name: str) -> DataFrame:
    """Number of raw rows ``n`` that a log table has per run, copies included: counted per file, then per run."""
    return log_files(log, root, file_name).groupBy("scenario", "run_id").agg(F.sum("n").alias("n"))


def discover_runs(run_files: DataFrame, root: str, max_scenarios: int = 0) -> DataFrame:
    """One row per run directory holding at least one listed file, with file presence flags.

    ``max_scenarios`` > 0 keeps only the first N scenario names in code-point order;
    the cut is a small distinct list joined back as a semi join.
    """
    files = with_run_key(run_files.select("path", "size_bytes"), root).filter(F.col("scenario").isNotNull())
    name = F.col("file_name")
    runs = files.groupBy("scenario", "run_dir").agg(
        F.first("run_id").alias("run_id"),
        F.count(F.lit(1)).alias("n_files"),
        F.max((name == "poses.csv") & (F.col("size_bytes") > 0)).alias("has_poses"),
        F.max(name == "behaviors.csv").alias("has_behaviors"),
        F.max(name == "rosbag2.csv").alias("has_bag"),
        F.max(name == "scenario.config").alias("has_config"),
    )
    if max_scenarios and max_scenarios > 0:
        chosen = runs.select("scenario").distinct().orderBy("scenario").limit(max_scenarios)
        runs = runs.join(F.broadcast(chosen), "scenario", "left_semi")
    return runs.select(
        "scenario",
        F.col("run_id").cast("int").alias("run_id"),
        "run_dir",
        F.col("n_files").cast("bigint").alias("n_files"),
        "has_poses",
        "has_behaviors",
        "has_bag",
        "has_config",
    )


def category_of(scenario: Column) -> Column:
    """First category whose literal pattern occurs in the lower-cased scenario name."""
    lowered = F.lower(scenario)
    expr = None
    for category, patterns in CATEGORY_PATTERNS:
        cond = None
        for p in patterns:
            c = F.instr(lowered, p) > 0
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(OTHER_CATEGORY))


def categorize_runs(runs: DataFrame) -> DataFrame:
    """Scenario category per run by ordered literal substring rules."""
    return runs.select("scenario", "run_id", category_of(F.col("scenario")).alias("category"))
