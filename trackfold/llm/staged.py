"""Intermediate tables as Parquet in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackfold.plans.staging import shared_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage, survives lost executors, and later readers get column
    pruning and pushed-down filters.
    """
    spark = df.sparkSession
    path = shared_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
