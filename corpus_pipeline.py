"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists the stages in order. Each takes (spark, docs, data_dir) and returns a
DataFrame that is written as Parquet and read again as the next stage's ``docs``; all but
the last return the columns of ``docs``.  ``data_dir`` holds the other tables a stage needs:
quality labels and benchmark passages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.llm import leaks, mixture, near, packing, quality
from trackfold.llm.staged import staged, table


def without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The documents whose id isn't among ``doc_ids`` (one column)."""
    gone = doc_ids.select(F.col(doc_ids.columns[0]).alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality.train(docs.select("doc_id", "text"), labels)
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")  # its columns may be named like the score's
    return quality.score(whole, weights, ["document"]).filter("predicted = 1").select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    classes = near.near_duplicates(docs.select("doc_id", "text"))
    return without(docs, classes.filter("doc_id <> class_id").select("doc_id"))


def no_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage of five words or more; shorter ones are ordinary language."""
    passages = table(spark, data_dir, "benchmark").filter(F.size(F.split(F.trim("text"), r"\s+")) >= 5)
    return without(docs, leaks.find_leaks(docs, passages).select("doc_id"))


def balanced_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights: documents are left out or repeated."""
    return mixture.mixed(docs, mixture.cycled_weights(docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack the documents into training sequences."""
    return packing.pack_tokens(docs, packing.default_vocabulary())


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark leaks", no_benchmarks),
    ("source mixture", balanced_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
