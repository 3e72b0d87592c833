"""Joins of many rows per run with one row per run, where a single run may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 16


def spread_join(rows: DataFrame, runs: DataFrame, keys: list[str], within: Column, how: str = "inner",
                parts: int = PARTS) -> DataFrame:
    """Join ``rows`` with ``runs`` (at most one row per key) on ``keys``, each run's rows dealt over ``parts`` tasks.

    ``within`` tells the rows of a run apart, such as their time.  The result is that of the plain
    join; ``runs`` is repeated ``parts`` times for it.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(within), F.lit(parts)).cast("int"))
    copies = runs.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [*keys, "_part"], how).drop("_part")
