"""Materialising shared intermediate tables so that long plans survive lost executors.

A table read by several downstream jobs is written once to the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), which cuts its lineage; without such a
folder it is persisted in memory and on disk and recomputed from lineage if lost.
Models and other artefacts are saved under the same shared folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder of the session, if the cluster names one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for artefacts under the shared checkpoint folder.

    A single-machine session without a checkpoint folder gets one of its own in the
    system temporary area; a cluster session must name ``spark.checkpoint.dir``.
    """
    base = checkpoint_dir(spark)
    if base is None:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="trackfold-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, reliable: bool = True) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder, or persist it when none is set."""
    if reliable and checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
