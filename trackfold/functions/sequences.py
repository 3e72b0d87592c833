"""Order-dependent work inside runs that may span many tasks.

A window ``PARTITION BY run ORDER BY t`` sorts a whole run in one task, which fails
when one run holds a large share of the table.  Here a table is first
range-partitioned on ``(run, order)``: the sampler cuts a large run into
contiguous slices (segments) spread over many tasks, while a small run stays in
one.  Every window then runs per ``(run, segment)``, and whatever a row needs
from outside its segment (neighbouring rows, running totals, the last value of a
kind, run-wide totals) comes from a summary table with one row per segment,
joined back on ``(run, segment)``.  That summary grows with the number of
segments, not with the number of rows.

Runs that fit one task need none of this: :func:`by_run` keeps each of them whole,
as a segment numbered ``WHOLE``, for which no summary is made.

A segmented table must be pinned (checkpointed or persisted) before it is read
twice: range boundaries come from sampling, so two independent evaluations could
cut the same run differently.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEG = "seg"
WHOLE = -1


def default_pin(df: DataFrame) -> DataFrame:
    """Persist a segmented table so that every reader sees the same segments."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def segment(df: DataFrame, keys: list[str], order: list[str | Column], parts: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``keys`` then ``order`` and tag each row with its segment.

    ``order`` must break ties within a key, so that segments are contiguous slices.  Without ``parts``
    Spark chooses how many there are.
    """
    number = [parts] if parts else []
    return df.repartitionByRange(*number, *keys, *order).withColumn(SEG, F.spark_partition_id())


def segmented(df: DataFrame, keys: list[str], order: list[str | Column],
              pin: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``df`` itself when it already carries segments, else segmented and pinned."""
    if SEG in df.columns:
        return df
    out = segment(df, keys, order)
    return pin(out) if pin else out


def by_run(df: DataFrame, keys: list[str], order: list[str | Column], sizes: DataFrame, whole_rows: int,
           task_rows: int = 250_000, pin: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``df`` with each run in one task, except that runs of over ``whole_rows`` rows are cut into segments."""
    return together(parts_by_run(df, keys, order, sizes, whole_rows, task_rows, pin))


def parts_by_run(df: DataFrame, keys: list[str], order: list[str | Column], sizes: DataFrame, whole_rows: int,
                 task_rows: int = 250_000, pin: Callable[[DataFrame], DataFrame] | None = None) -> list[DataFrame]:
    """The runs of ``df`` that stay whole, each in one task, then those of over ``whole_rows`` rows, if any, in segments.

    ``sizes`` has the number of rows ``n`` per key.  Only those of large runs are read back, of which
    there are at most as many as ``df`` has times ``whole_rows`` rows.
    """
    total = sizes.agg(F.sum("n")).first()[0] or 0
    large = sizes.filter(F.col("n") > whole_rows).select(*keys, "n")
    found = large.collect()
    if not found:
        return [whole_runs(df, keys, total, task_rows)]
    large = F.broadcast(df.sparkSession.createDataFrame(found, large.schema).drop("n"))
    return [whole_runs(df.join(large, keys, "left_anti"), keys, total, task_rows),
            cut_runs(df.join(large, keys, "left_semi"), keys, order, sum(r["n"] for r in found), task_rows, pin)]


def whole_runs(df: DataFrame, keys: list[str], total: int, task_rows: int = 250_000) -> DataFrame:
    """``df``, of about ``total`` rows, with each run in one task."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, total // task_rows)
    return df.repartition(parts, *keys).withColumn(SEG, F.lit(WHOLE))


def cut_runs(df: DataFrame, keys: list[str], order: list[str | Column], total: int, task_rows: int = 250_000,
             pin: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``df``, of about ``total`` rows, with its runs cut into segments, and pinned."""
    # A fixed number of segments: merged by their compressed size, they would hold millions of rows each.
    slices = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // task_rows)
    return (pin or default_pin)(segment(df, keys, order, slices))


def together(parts: list[DataFrame]) -> DataFrame:
    """The rows of all parts."""
    return reduce(DataFrame.unionByName, parts)


def in_steps(parts: list[DataFrame], keys: list[str], steps: list[Callable[[DataFrame], DataFrame]],
             pin: Callable[[DataFrame], DataFrame] | None = None) -> list[DataFrame]:
    """The parts of :func:`parts_by_run` after all ``steps``.

    A step reads segments again for each of their summaries, and a later step would repeat all steps before it each
    time.  So the large runs are pinned after every step, and only they are; whole runs pass all steps in one go.
    Every step deals out the segments anew, to as many tasks as there are segments.
    """
    whole, *cut = parts
    tasks = [1 + (df.agg(F.max(SEG)).first()[0] or 0) for df in cut]
    for step in steps:
        whole = step(whole)
        cut = [(pin or default_pin)(step(df.repartition(n, *keys, SEG))) for df, n in zip(cut, tasks, strict=True)]
    return [whole, *cut]


def _cut(df: DataFrame) -> DataFrame:
    """Rows of runs that are cut into segments."""
    return df.filter(F.col(SEG) > WHOLE)


def within(keys: list[str], *order: str | Column):
    """Window over one segment of one key, in ``order``."""
    return Window.partitionBy(*keys, SEG).orderBy(*order)


def _across(keys: list[str]):
    return Window.partitionBy(*keys).orderBy(SEG)


def run_totals(df: DataFrame, keys: list[str], totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add key-wide totals as columns; ``totals`` maps a name to ``(kind, column)``, kind one of
    ``sum``, ``min``, ``max`` or ``count``.

    Each total is computed per segment and combined across the key's segments.
    """
    first = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
    then = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}
    summary = _cut(df).groupBy(*keys, SEG).agg(*[first[k](c).alias(f"_p_{n}") for n, (k, c) in totals.items()])
    whole = Window.partitionBy(*keys)
    summary = summary.select(
        *keys, SEG, *[then[k](f"_p_{n}").over(whole).alias(f"_all_{n}") for n, (k, _) in totals.items()]
    )
    own = Window.partitionBy(*keys, SEG)
    df = df.withColumns({n: first[k](c).over(own) for n, (k, c) in totals.items()}).join(summary, [*keys, SEG], "left")
    return df.withColumns({n: F.when(F.col(SEG) == WHOLE, F.col(n)).otherwise(F.col(f"_all_{n}")) for n in totals}).drop(
        *[f"_all_{n}" for n in totals])


def with_neighbours(df: DataFrame, keys: list[str], order: str, columns: list[str], lags: int = 1,
                    leads: int = 0, prefix: str = "") -> DataFrame:
    """Add ``prev{k}_<c>`` (k rows earlier) and ``next{k}_<c>`` (k rows later) within each key.

    Inside a segment these are plain ``lag``/``lead``; near a segment's edge they come
    from the last ``lags`` and first ``leads`` rows of the neighbouring segments.
    Rows with no such neighbour get null.
    """
    depth = max(lags, leads)
    w = within(keys, order)
    row = F.struct(*[F.col(c) for c in columns])
    rn = F.row_number().over(w)
    n_seg = F.count(F.lit(1)).over(Window.partitionBy(*keys, SEG)).cast("int")
    tagged = df.withColumn("_rn", rn).withColumn("_nseg", n_seg)
    summary = _cut(tagged).groupBy(*keys, SEG).agg(
        F.array_sort(F.collect_list(F.when(F.col("_rn") > F.col("_nseg") - depth,
                                           F.struct(F.col("_rn"), row.alias("r"))))).alias("_tail"),
        F.array_sort(F.collect_list(F.when(F.col("_rn") <= depth,
                                           F.struct(F.col("_rn"), row.alias("r"))))).alias("_head"),
    )
    across = _across(keys)
    summary = summary.select(
        *keys,
        SEG,
        F.transform(
            F.flatten(F.collect_list("_tail").over(across.rowsBetween(-depth, -1))), lambda s: s["r"]
        ).alias("_carry_prev"),
        F.transform(
            F.flatten(F.collect_list("_head").over(across.rowsBetween(1, depth))), lambda s: s["r"]
        ).alias("_carry_next"),
    )
    out = tagged.join(summary, [*keys, SEG], "left")
    adds = {}
    for k in range(1, lags + 1):
        for c in columns:
            carried = F.try_element_at(F.col("_carry_prev"), (F.col("_rn") - F.lit(k + 1)).cast("int"))
            adds[f"{prefix}prev{k}_{c}"] = F.when(F.col("_rn") > k, F.lag(c, k).over(w)).otherwise(carried[c])
    for k in range(1, leads + 1):
        for c in columns:
            left = F.col("_nseg") - F.col("_rn")
            carried = F.try_element_at(F.col("_carry_next"), (F.lit(k) - left).cast("int"))
            adds[f"{prefix}next{k}_{c}"] = F.when(left >= k, F.lead(c, k).over(w)).otherwise(carried[c])
    return out.withColumns(adds).drop("_rn", "_nseg", "_carry_prev", "_carry_next")


def with_running(df: DataFrame, keys: list[str], order: list[str | Column], name: str, agg: str, value: Column,
                 include_current: bool = True) -> DataFrame:
    """Add ``name`` = running ``agg`` (``max``, ``min``, ``sum``, ``count``) of ``value`` within each key.

    Each segment's own running value is combined with the total of all earlier segments.
    """
    fn = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}[agg]
    upper = Window.currentRow if include_current else -1
    w = within(keys, *order).rowsBetween(Window.unboundedPreceding, upper)
    tagged = df.withColumn("_v", value)
    summary = _cut(tagged).groupBy(*keys, SEG).agg(fn("_v").alias("_seg_total"))
    before = _across(keys).rowsBetween(Window.unboundedPreceding, -1)
    combine = F.sum if agg in ("sum", "count") else fn
    summary = summary.select(*keys, SEG, combine("_seg_total").over(before).alias("_carry"))
    local = fn("_v").over(w)
    if agg in ("sum", "count"):
        total = F.coalesce(local, F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    elif agg == "max":
        total = F.greatest(local, F.col("_carry"))
    else:
        total = F.least(local, F.col("_carry"))
    return tagged.join(summary, [*keys, SEG], "left").withColumn(name, total).drop("_v", "_carry")
