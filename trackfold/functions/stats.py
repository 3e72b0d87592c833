"""Statistics as Spark expressions and plans: exact medians, p-values, rank metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackfold.functions.sequences import default_pin, run_totals, segmented, with_running


def exact_median(df: DataFrame, keys: list[str], value: str, alias: str = "median",
                 pin: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Exact median of ``value`` per key (mean of the middle two for an even count).

    Values are range-partitioned on ``(key, value)`` so a large group spans many
    tasks; each value's rank is its running count in value order, carried across
    segments, and only the one or two middle rows reach the final aggregate.
    """
    vals = segmented(df.select(*keys, value).filter(F.col(value).isNotNull()), keys, [value], pin or default_pin)
    ranked = run_totals(with_running(vals, keys, [value], "_rn", "count", F.lit(1)), keys,
                        {"_n": ("count", F.lit(1))})
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    return (
        ranked.filter((F.col("_rn") == lo) | (F.col("_rn") == hi))
        .groupBy(*keys)
        .agg(F.avg(value).alias(alias))
    )


def correlation_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of a Pearson r under Student's t with n - 2 degrees of freedom.

    Equals the regularised incomplete beta I(1 - r^2; (n-2)/2, 1/2), evaluated on the
    JVM by the commons-math3 library that ships with Spark.
    """
    x = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - r * r))
    a = (n.cast("double") - 2) / 2
    beta = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        F.lit(0.5).cast("double"),
    )
    return beta.cast("double")


def rank_quality(scored: DataFrame, group: list[str], score: str, target: str) -> DataFrame:
    """ROC-AUC (ties count one half) and step-wise average precision per group.

    Scores are first reduced to one row per distinct value with its positive and
    negative counts (a partial aggregate), then cumulated with running windows.
    Groups without a positive or without a negative give no row.
    """
    by_score = scored.groupBy(*group, score).agg(
        F.count_if(F.col(target) == 1).alias("pos"), F.count_if(F.col(target) == 0).alias("neg")
    )
    whole = Window.partitionBy(*group)
    asc_before = Window.partitionBy(*group).orderBy(F.col(score).asc()).rowsBetween(Window.unboundedPreceding, -1)
    desc_upto = Window.partitionBy(*group).orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = by_score.withColumns(
        {
            "n_pos": F.sum("pos").over(whole),
            "n_neg": F.sum("neg").over(whole),
            "neg_below": F.coalesce(F.sum("neg").over(asc_before), F.lit(0)),
            "tp": F.sum("pos").over(desc_upto),
            "fp": F.sum("neg").over(desc_upto),
        }
    )
    df = df.withColumns(
        {
            "auc_part": F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg")),
            "ap_part": F.when(F.col("pos") > 0, (F.col("pos") / F.col("n_pos")) * (F.col("tp") / (F.col("tp") + F.col("fp")))),
        }
    )
    agg = df.groupBy(*group).agg(
        F.first("n_pos").alias("n_pos"),
        F.first("n_neg").alias("n_neg"),
        F.sum("auc_part").alias("auc_sum"),
        F.coalesce(F.sum("ap_part"), F.lit(0.0)).alias("average_precision"),
        (F.sum(F.col("pos") + F.col("neg"))).alias("n"),
    )
    return agg.filter((F.col("n_pos") > 0) & (F.col("n_neg") > 0)).select(
        *group,
        F.col("n").cast("bigint").alias("n"),
        (F.col("auc_sum") / (F.col("n_pos") * F.col("n_neg"))).alias("roc_auc"),
        "average_precision",
    )
