"""Access to the raw fleet tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "poses",
    "behaviors",
    "bag_messages",
    "scenario_configs",
    "run_files",
    "floor_plans",
    "map_aliases",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
