"""Exact duplicates by content-defined chunk recipes.

Each text is cut into chunks at sentence and line ends.  Equal chunks get one
identifier, checked against the chunks' own bytes, and a document becomes its
*recipe*: the ordered list of its chunk identifiers.  Documents are equal exactly
when their recipes are.  Chunks travel once, de-duplicated before the shuffle; whole
documents never travel, and the comparison of documents moves only recipes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.llm.staged import table

#: A chunk ends with the first sentence or line end after 1,024 characters, or after 8,192 characters.
CHUNK = r"(?s).{1024,8192}?[.\n]|(?s).{1,8192}"


def chunk_hash(chunk: Column, k: int) -> Column:
    """The k-th 64-bit hash of a chunk: k comes first, so chunks that share one hash differ in the next."""
    return F.xxhash64(F.lit(k), chunk)


def chunks(text: Column, pattern: str = CHUNK) -> Column:
    """The chunks of a text in order; together they are the text. An empty text has none."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def identifier_width(docs: DataFrame, hash_of: Callable[[Column, int], Column] = chunk_hash,
                     pattern: str = CHUNK) -> int:
    """How many hashes an identifier needs so that no two different chunks share one.

    The distinct chunks are compared byte by byte.  Where two share an identifier, all
    identifiers are lengthened by one more hash and compared again.
    """
    width = 1
    while True:
        store = docs.select(F.explode(chunks("text", pattern)).alias("chunk")).select(
            F.struct(*[hash_of(F.col("chunk"), k) for k in range(width)]).alias("id"), "chunk").distinct()
        if store.groupBy("id").count().filter("count > 1").isEmpty():
            return width
        width += 1


def exact_duplicates(docs: DataFrame, hash_of: Callable[[Column, int], Column] = chunk_hash,
                     pattern: str = CHUNK) -> DataFrame:
    """Which document stays of every group of equal texts: the one with the largest doc_id.

    ``docs`` has doc_id and text; other columns are ignored.  Returns one row per row of
    ``docs``: doc_id, keep_id (the document that stays), group_size, kept, text_sha256.
    Texts are compared as they are; a null text equals an empty one.  Rows that repeat a
    doc_id count as members of their groups and share that id's fate.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    width = identifier_width(docs, hash_of, pattern)
    recipes = docs.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks("text", pattern),
                    lambda c: F.struct(*[hash_of(c, k) for k in range(width)])).alias("recipe"),
    )
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates over the whole documents table."""
    return exact_duplicates(table(spark, data_dir, "documents"))
