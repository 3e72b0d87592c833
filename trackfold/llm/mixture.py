"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix.  Among all
rates that give each source its target number of words, the balanced ones stay closest
to 1 in relative entropy; they have the form exp(tilt * size), at most ``cap``, with one
tilt per source.  The tilts solve a convex dual problem by Newton's method: every step is
one aggregation over the table of sizes.  Rates are then rounded to whole copies with one
hash threshold per source, found by counting, so that the totals still meet the targets.

Everything is DataFrame work; only tables with a row per source are ever joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackfold.llm.staged import staged, table

WORD = r"[^\x20\x09-\x0D]+"
#: Thresholds are found in three rounds of 10 bits each.
ROUNDS, BITS = 3, 10
#: A step ends the search when every source is this close to its target.
CLOSE = 1e-4


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """A weight for every source: the given ones in turn, over the sources in code point order, null last."""
    ordered = docs.select("source").distinct().select(
        "source", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).alias("place"))
    return ordered.select("source", F.element_at(
        F.array(*map(F.lit, weights)), (F.col("place") % len(weights)).cast("int") + 1).alias("weight"))


def targets(sizes: DataFrame, weights: DataFrame, cap: float) -> DataFrame:
    """Words wanted of each source: number, source, source_size, scale (mean size), target.

    The targets share the total size by weight.  No target exceeds ``cap`` times its source's
    size; what is above is shared by the others, again by weight.  So target = min(cap * size,
    weight * level) with one common level, which is read off the sources in the order in
    which they reach their caps.
    """
    found = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"),
                                        F.sum(F.col("size") * F.col("size")).alias("squares"))
    w = weights.select(F.col("source").alias("named"), "weight").groupBy("named").agg(F.max("weight").alias("weight"))
    found = found.join(w, F.col("source").eqNullSafe(F.col("named")), "left").select(
        "source", "source_size", "squares", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    capped = cap * F.col("source_size")
    order = Window.orderBy("full", F.col("source").asc_nulls_last())
    sources = found.withColumn(
        "full", F.when(F.col("weight") > 0, capped / F.col("weight")).otherwise(float("inf")))
    # If all sources before this one are full, the others share the rest at this level.
    before = F.coalesce(F.sum(capped).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    sources = sources.withColumn("level", F.when(sharing > 0, (total - before) / sharing))
    common = F.first(F.when(F.col("level") <= F.col("full"), F.col("level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    wanted = F.when(F.col("weight") > 0, F.least(capped, F.coalesce(F.col("common") * F.col("weight"), capped)))
    return sources.withColumn("common", common).select(
        F.row_number().over(order).alias("number"), "source",
        F.col("source_size").cast("long").alias("source_size"),
        # Tilts apply to sizes measured in this unit, the mean document size seen by a word.
        F.greatest(F.lit(1.0), F.col("squares") / F.greatest("source_size", F.lit(1.0))).alias("unit"),
        F.coalesce(wanted, F.lit(0.0)).alias("target"))


def rate(cap: float) -> Column:
    """A document's rate from the columns size, unit and tilt."""
    return F.least(F.lit(cap), F.exp(F.least(F.lit(50.0), F.col("tilt") * F.col("size") / F.col("unit"))))


def balance(profile: DataFrame, sources: DataFrame, cap: float, steps: int = 60) -> DataFrame:
    """Add ``tilt`` to the sources so that the rates give each its target.

    ``profile`` has number, size and documents (how many have that size).  A Newton step that
    leaves the bracket known to hold the solution is replaced by halving the bracket.
    """
    state = staged(sources.select(
        "*", F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"), (F.log(F.lit(cap)) * F.col("unit")).alias("high"),
    ), "tilts")
    words = F.col("documents") * F.col("size") * rate(cap)
    slope = F.when(rate(cap) < cap, words * F.col("size") / F.col("unit")).otherwise(0.0)
    for _ in range(steps):
        sums = profile.join(state.select("number", "unit", "tilt"), "number").groupBy("number").agg(
            F.sum(words).alias("given"), F.sum(slope).alias("slope"))
        state = state.join(sums, "number").withColumn("over", F.col("given") - F.col("target"))
        step = F.col("tilt") - F.col("over") / F.col("slope")
        state = (
            state.withColumn("low", F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("open", (F.abs("over") > CLOSE * F.greatest("target", F.lit(1.0)))
                        & (F.col("high") - F.col("low") > 1e-9))
            .withColumn("tilt", F.when(~F.col("open"), F.col("tilt"))
                        .when((F.col("slope") > 0) & (step > F.col("low")) & (step < F.col("high")), step)
                        .otherwise((F.col("low") + F.col("high")) / 2))
        )
        state = staged(state.drop("given", "slope", "over"), "tilts")
        if state.filter("open").isEmpty():
            break
        state = state.drop("open")
    return state.select("number", "source", "source_size", "unit", "target", "tilt")


def draw(cap: float) -> tuple[Column, Column]:
    """A document's sure copies, and the place in 0 .. 2**30 that decides about one more.

    The place is a hash of doc_id minus the rate's fraction: below the middle it is drawn with
    just that fraction's probability, and higher thresholds take in ever less likely documents.
    """
    sure = F.floor(rate(cap))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 29)) / float(1 << 29)
    at = F.floor((chance - (rate(cap) - sure) + 1) * (1 << (ROUNDS * BITS - 1)))
    return sure, F.when(sure < cap, F.least(F.greatest(at, F.lit(0)), F.lit((1 << (ROUNDS * BITS)) - 1)))


def thresholds(sizes: DataFrame, sources: DataFrame, cap: float) -> DataFrame:
    """Add ``threshold`` to the sources: documents placed below it get one more copy.

    Found by counting words per cell of places, then within the cell where the target is met.
    That leaves a gap of up to half a document, which one more change narrows: ``adjusted``, the
    document whose size fits the gap best, gets one copy more or less (``adjustment``).
    """
    sure, at = draw(cap)
    drawn = staged(sizes.join(sources, "number").select(
        "doc_id", "number", "size", sure.alias("sure"), at.alias("at")), "draws")
    sure_words = drawn.groupBy("number").agg(F.sum(F.col("sure") * F.col("size")).alias("sure_words"))
    state = sources.join(sure_words, "number").select(
        "number", (F.col("target") - F.col("sure_words")).alias("need"), F.lit(0).cast("long").alias("cell"))
    for k in reversed(range(ROUNDS)):
        state = staged(state, "cells")
        cell = F.shiftright("at", k * BITS)
        cells = drawn.filter("at is not null").join(state, "number").filter(
            F.shiftright("at", (k + 1) * BITS) == F.col("cell")).groupBy("number", cell.alias("next")).agg(
            F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("number").orderBy("next"))
        # The last round takes the whole cell if that brings the total nearer to the target.
        part = F.col("words") if k else F.col("words") / 2
        cells = cells.withColumn("before", upto - F.col("words")).withColumn("enough", F.col("before") + part)
        crossing = cells.join(state, "number").filter(F.col("enough") > F.col("need")).groupBy("number").agg(
            F.min(F.struct("next", "before")).alias("at_cell"))
        state = state.join(crossing, "number", "left").select(
            "number", (F.col("need") - F.coalesce("at_cell.before", F.lit(0))).alias("need"),
            # Without a crossing, everything in the cell is taken: go on at its end.
            F.coalesce("at_cell.next", F.shiftleft(F.col("cell") + 1, BITS)).alias("cell"))
    found = sources.join(state.select("number", F.col("cell").alias("threshold")), "number")
    taken = drawn.join(found.select("number", "target", "threshold"), "number").withColumn(
        "copies", F.col("sure") + F.coalesce((F.col("at") < F.col("threshold")).cast("long"), F.lit(0)))
    gaps = taken.groupBy("number").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    misfit = F.abs(F.col("size") - F.abs("gap"))
    able = F.when(F.col("gap") > 0, F.col("copies") < cap).otherwise(F.col("copies") > 0)
    best = taken.join(gaps, "number").filter(able & (misfit < F.abs("gap"))).groupBy("number").agg(
        F.min(F.struct(misfit.alias("misfit"), "doc_id", F.signum("gap").cast("long").alias("by"))).alias("best"))
    return staged(found.join(best, "number", "left").select(
        *found.columns, F.col("best.doc_id").alias("adjusted"), F.col("best.by").alias("adjustment")), "mixture")


def plan_mixture(docs: DataFrame, weights: DataFrame, cap: int = 3) -> DataFrame:
    """The mix, one row per source: source, source_size, unit, target, tilt, threshold, adjusted, adjustment.

    ``docs`` has doc_id, source and text; ``weights`` has source and weight (missing, null or
    negative: 0).  A null source is a source like any other.  Documents without words take part
    but never count.  An empty table gives an empty plan.
    """
    sized = docs.select("doc_id", F.col("source").alias("from"), word_count(F.col("text")).alias("size"))
    sized = staged(sized, "sizes")
    sources = staged(targets(sized.withColumnRenamed("from", "source"), weights, cap), "sources")
    sizes = sized.join(sources.select("number", "source"), F.col("from").eqNullSafe(F.col("source"))).select(
        "doc_id", "number", "size")
    profile = staged(sizes.groupBy("number", "size").agg(F.count(F.lit(1)).alias("documents")), "profile")
    return thresholds(sizes, balance(profile, sources, cap), cap)


def with_copies(docs: DataFrame, plan: DataFrame, cap: int = 3) -> DataFrame:
    """Add to ``docs`` (doc_id, source, size) its source's row of the plan and its number of copies."""
    sure, at = draw(cap)
    named = plan.withColumnRenamed("source", "planned_source")
    extra = F.coalesce((at < F.col("threshold")).cast("long"), F.lit(0))
    change = F.when(F.col("doc_id") == F.col("adjusted"), F.col("adjustment")).otherwise(0)
    return docs.join(named, F.col("source").eqNullSafe(F.col("planned_source"))).withColumn(
        "copies", sure + extra + change)


def mixed(docs: DataFrame, weights: DataFrame, cap: int = 3) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as it is taken, with its own columns only."""
    plan = plan_mixture(docs, weights, cap)
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    copies = with_copies(rows, plan, cap).filter("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when the sources are mixed at weights 5, 2, 1, 5, 2, 1 and so on."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    plan = plan_mixture(docs, cycled_weights(docs))
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return with_copies(rows, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
