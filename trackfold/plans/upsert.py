"""Merge re-delivered or newly listed runs into an existing run metrics table.

Only runs whose file listing changed (a file added, removed, resized or re-stamped)
are recomputed, from raw rows narrowed to those runs; all other rows of the
existing table are kept as they are.  The merge is an anti-join plus a union on the
run key, so it touches run-level rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.config import Settings
from trackfold.sources.runs import with_run_key
from trackfold.streaming.run_metrics import merge_runs, recompute

K = ["scenario", "run_id"]


def changed_runs(old_listing: DataFrame, new_listing: DataFrame, root: str) -> DataFrame:
    """Run keys with any listed file added, removed, or changed in ``size_bytes`` or ``modified``."""
    cols = ["path", "size_bytes", "modified"]
    old = old_listing.select(*cols)
    new = new_listing.select(*cols)
    diff = old.exceptAll(new).unionByName(new.exceptAll(old)).select("path")
    return with_run_key(diff, root).filter(F.col("scenario").isNotNull() & F.col("run_id").isNotNull()).select(
        *K).distinct()


def upsert_run_metrics(spark: SparkSession, existing: DataFrame, old_listing: DataFrame,
                       tables: dict[str, DataFrame], settings: Settings | None = None) -> DataFrame:
    """The existing metrics with changed or new runs recomputed and runs no longer valid removed.

    ``tables`` holds the current raw tables (``poses``, ``bag_messages``, ``run_files``).
    """
    s = settings or Settings()
    touched = changed_runs(old_listing, tables["run_files"], s.root)
    fresh = recompute(spark, tables, touched, s).run_metrics
    return merge_runs(existing, touched, fresh)
