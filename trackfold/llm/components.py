"""Connected components of a link table, by distributed label passing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.llm.staged import staged


def components(links: DataFrame) -> DataFrame:
    """The class of every node of ``links`` (columns a, b): node, root (the smallest node of its component).

    Every pass gives each node the smallest label among its own and its neighbours',
    then follows that label one step further, so long chains shorten quickly.  All data
    stay in the cluster; a pass moves the links and one row per node.
    """
    both = staged(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .filter("a is not null and b is not null and a <> b").distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("root")), "labels")
    while True:
        seen = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("root").alias("near"))
        nearer = labels.join(seen, labels["node"] == seen["a"]).select(
            "node", F.col("root").alias("was"), F.least("root", "near").alias("root"))
        roots = labels.select(F.col("node").alias("root"), F.col("root").alias("beyond"))
        nearer = staged(nearer.join(roots, "root", "left").select(
            "node", "was", F.least("root", F.coalesce("beyond", "root")).alias("root")), "labels")
        labels = nearer.select("node", "root")
        if nearer.filter("root <> was").isEmpty():
            return labels
