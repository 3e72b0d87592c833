"""Two fleets compared metric by metric with a rank test."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfold.config import METRIC_COLUMNS
from trackfold.functions.sequences import default_pin, run_totals, segmented, with_running

G = ["category", "metric"]


def compare_fleets(old: DataFrame, new: DataFrame, metrics=METRIC_COLUMNS, level: float = 0.05,
                   pin: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Does the new fleet differ from the old one?  One row per category that both have, and metric.

    ``old`` and ``new`` have one row per run: category and the metrics; null values are left out.
    ``share_higher`` is the share of pairs of an old and a new value where the new one is higher,
    ties counting half, and ``z`` its normal score with ties taken into account (null if all values
    are equal or one side has none).  ``significant`` bounds the share of false alarms among all
    rows by ``level`` (Benjamini and Hochberg's step-up rule).

    Runs are first counted per distinct value; ranks then are running counts over
    segments of the values, so no task needs to hold a whole metric.
    """
    both = old.select("category", *metrics, F.lit(0).alias("is_new")).unionByName(
        new.select("category", *metrics, F.lit(1).alias("is_new")))
    long = both.unpivot(["category", "is_new"], list(metrics), "metric", "x")
    sizes = long.groupBy(*G).agg(
        F.count_if(F.expr("is_new = 0")).alias("old_runs"), F.count_if(F.expr("is_new = 1")).alias("new_runs"),
        F.count_if(F.expr("is_new = 0 and x is not null")).alias("n_old"),
        F.count_if(F.expr("is_new = 1 and x is not null")).alias("n_new")).filter("old_runs > 0 and new_runs > 0")

    values = long.filter("x is not null").groupBy(*G, "x").agg(
        F.count_if(F.expr("is_new = 0")).alias("o"), F.count_if(F.expr("is_new = 1")).alias("n"))
    ranked = segmented(values, G, ["x"], pin or default_pin)
    for side in ("o", "n"):
        ranked = with_running(ranked, G, ["x"], f"{side}_upto", "sum", F.col(side))
    ranked = run_totals(ranked, G, {"o_all": ("sum", F.col("o")), "n_all": ("sum", F.col("n"))})

    def median(side: str):
        """Mean of the values at the two middle ranks, which are one for an odd count."""
        upto, total = F.col(f"{side}_upto"), F.col(f"{side}_all")
        low, high = (F.min(F.when(upto >= rank, F.col("x"))) for rank in (F.ceil(total / 2), F.floor(total / 2) + 1))
        return F.when(F.max(total) > 0, (low + high) / 2)

    tied = (F.col("o") + F.col("n")).cast("double")
    tests = ranked.groupBy(*G).agg(
        median("o").alias("median_old"), median("n").alias("median_new"),
        F.sum(F.col("n") * (F.col("o_upto") - F.col("o") / 2)).alias("higher"),
        F.sum(tied * tied * tied - tied).alias("ties"))
    pairs, total = F.col("n_old").cast("double") * F.col("n_new"), F.col("n_old") + F.col("n_new")
    variance = pairs / 12 * (total + 1 - F.try_divide(F.col("ties"), total * (total - 1.0)))
    rows = sizes.join(tests, G, "left").withColumn("share_higher", F.try_divide(F.col("higher"), pairs)).withColumn(
        "z", F.when((pairs > 0) & (variance > 1e-9 * pairs), (F.col("higher") - pairs / 2) / F.sqrt(variance)))
    tail = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                           F.coalesce(F.abs("z") / F.sqrt(F.lit(2.0)), F.lit(0.0)))
    rows = rows.withColumn("p", F.when(F.col("z").isNotNull(), tail.cast("double")))
    # One row per category and metric from here on: windows over the whole table are small.
    tested = Window.partitionBy(F.col("z").isNotNull())
    order = tested.orderBy("p", *G)
    rows = rows.withColumn("limit", F.row_number().over(order) * F.lit(level) / F.count("*").over(tested))
    passed = F.max(F.when(F.col("p") < F.col("limit"), F.col("p"))).over(tested)
    return rows.withColumn("significant", F.coalesce(F.col("p") <= passed, F.lit(False))).select(
        *G, "n_old", "n_new", "median_old", "median_new", "share_higher", "z", "significant")
