"""Publishing a fleet's tables for other teams, one complete version at a time."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.operators import detect, early
from trackfold.plans.fleet import Fleet
from trackfold.sources import poses, scenarios

K = ["scenario", "run_id"]


def fleet_tables(fleet: Fleet) -> dict[str, DataFrame]:
    """The published tables by name: cleaned, refused, measured and labelled rows."""
    return {
        "poses": fleet.poses,
        "quarantined_poses": poses.quarantined_poses(fleet.raw("poses"), fleet.settings.root),
        "failed_configs": scenarios.failed_configs(fleet.parsed_configs),
        "run_validity": fleet.validity,
        "samples": fleet.samples.select(*K, "t", "pos_error", "yaw_error", "dt", "linear_vel_raw", "angular_vel_raw",
                                        "linear_vel", "angular_vel"),
        "run_metrics": fleet.run_metrics,
        "run_labels": fleet.labels,
        "run_labels_long": detect.labels_long(fleet.labels),
        "early_features": fleet.early_features,
        "label_prevalence": early.label_prevalence(fleet.early_features),
    }


def publish(fleet: Fleet, folder: str) -> DataFrame:
    """Write all tables as a new version under ``folder``, read them back and return table_name and n_rows.

    A version counts once its table of contents is written, which comes last; readers take the
    latest one (:func:`latest_version`).  So publishing again replaces what readers see, a failed
    attempt changes nothing, and no earlier file is touched.
    """
    spark, version = fleet.spark, f"{folder.rstrip('/')}/version={time.time_ns()}"
    counts = []
    for name, df in fleet_tables(fleet).items():
        writer = df.write.partitionBy("scenario") if name == "poses" else df.write
        writer.parquet(f"{version}/{name}")
        back = spark.read.schema(df.schema).parquet(f"{version}/{name}")
        counts.append(back.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")))
    contents = reduce(DataFrame.union, counts)
    contents.coalesce(1).write.parquet(f"{version}/contents")
    return spark.read.schema(contents.schema).parquet(f"{version}/contents")


def latest_version(spark: SparkSession, folder: str) -> str:
    """The folder of the latest complete version published under ``folder``."""
    base = folder.rstrip("/")
    done = spark.read.option("basePath", base).parquet(f"{base}/version=*/contents")
    return f"{base}/version={done.agg(F.max('version')).first()[0]}"
