"""Distributed ranks within groups, without gathering a group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts each group in a
single task, which does not hold when one group is a large share of a table.  Here
the table is range-partitioned on ``(g, o)`` instead, so one group may span many
tasks; each task numbers its rows locally, and a small table of per-task counts
turns those local numbers into exact ranks with a running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackfold.functions.sequences import default_pin


def rank_within(df: DataFrame, groups: list[str], order: list[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name`` = 0-based position of each row within its group in ``order``.

    ``order`` must break every tie, so that the rank does not depend on partitioning.
    Meant for few groups (one, the classes, the trees of a forest): the table of
    per-task spans that is broadcast has at most tasks x groups rows.  The
    range-partitioned table is pinned, so the spans and the rows see the same cuts.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sorted_df = df.repartitionByRange(*[F.col(g) for g in groups], *order_cols).sortWithinPartitions(
        *groups, *order_cols
    )
    tagged = default_pin(
        sorted_df.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    )
    # One row per task and group: where the group starts in the task and how many rows it has there.
    spans = tagged.groupBy("_part", *groups).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        tagged.join(F.broadcast(spans.select("_part", *groups, "_first", "_offset")), ["_part", *groups])
        .withColumn(name, F.col("_offset") + F.col("_row") - F.col("_first"))
        .drop("_part", "_row", "_first", "_offset")
    )
