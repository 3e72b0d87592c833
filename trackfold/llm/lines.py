"""Repeated passages of several lines, found by content-defined chunks of lines.

A rolling hash over the hashes of neighbouring lines cuts each text into chunks, so that a
passage is cut alike wherever it stands.  Chunks that occur more than once go as a whole, but
for their first occurrence.  What is left, the first occurrences and the seams between
chunks, is compared by every few consecutive lines: this extends the matches line by line and
finds passages too short to hold a chunk.  Lines are told apart by hashes for which the lines
themselves were compared and no two different ones share a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.llm.staged import staged, table

#: Bytes of a line's hash.
WIDTH = 8
#: Odd factor of the rolling hash.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: A key that holds more than one in so many rows is joined by broadcast; there are never more such keys than this.
HOT = 200


@dataclass(frozen=True)
class LineSettings:
    least: int = 2  # lines a passage needs to be removed
    spacing: int = 4  # lines of a chunk, on average
    longest: int = 64  # lines of a chunk, at most


def distinct_lines(docs: DataFrame, how: LineSettings, seed: int) -> DataFrame:
    """The distinct lines of texts with ``how.least`` lines or more: print (a hash), line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                texts = (text.split("\n") for text in batch.column(0)[a : a + 1000].to_pylist() if text)
                found = list({line for lines in texts if len(lines) >= how.least for line in lines})
                yield pa.RecordBatch.from_arrays(
                    [pa.array([xxhash.xxh3_64_digest(line, seed) for line in found], pa.binary()),
                     pa.array(found, pa.string())], names=["print", "line"])

    return docs.select("text").mapInArrow(run, "print binary, line string").distinct()


def safe_seed(docs: DataFrame, how: LineSettings) -> int:
    """A hash seed for which no two different lines of the corpus have the same hash.

    The distinct lines are compared as they are; each moves once, however often it occurs.
    """
    seed = 0
    while not distinct_lines(docs, how, seed).groupBy("print").count().filter("count > 1").isEmpty():
        seed += 1
    return seed


def chunk_starts(prints: np.ndarray, how: LineSettings) -> list[int]:
    """Where chunks of lines begin, and the number of lines; two neighbouring lines decide on a cut behind them."""
    rolled = prints.copy()
    rolled[1:] += prints[:-1] * FACTOR
    cuts = np.flatnonzero((rolled >> np.uint64(32)) % np.uint64(how.spacing) == 0) + 1
    starts = [0]
    for cut in [*cuts.tolist(), len(prints)]:
        starts += range(starts[-1] + how.longest, cut, how.longest)
        if cut > starts[-1]:
            starts.append(cut)
    return starts


def line_chunks(docs: DataFrame, how: LineSettings, seed: int) -> DataFrame:
    """The chunks of texts with ``how.least`` lines or more.

    Columns: doc_id, version (of the text, as ids may repeat), place (the first line), print
    (the lines' hashes), before (hashes of the ``how.least - 1`` lines ahead of the chunk).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                out = [[], [], [], [], []]
                for doc_id, version, text in zip(*(c[a : a + 1000].to_pylist() for c in batch.columns), strict=True):
                    lines = (text or "").split("\n")
                    if len(lines) < how.least:
                        continue
                    digests = b"".join([xxhash.xxh3_64_digest(line, seed) for line in lines])
                    starts = chunk_starts(np.frombuffer(digests, ">u8").astype(np.uint64), how)
                    for start, stop in zip(starts, starts[1:]):
                        row = (doc_id, version, start, digests[start * WIDTH : stop * WIDTH],
                               digests[max(0, start - how.least + 1) * WIDTH : start * WIDTH])
                        for column, value in zip(out, row):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in
                     zip(out, (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                    names=["doc_id", "version", "place", "print", "before"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").mapInArrow(
        run, "doc_id long, version long, place int, print binary, before binary")


def with_repeats(marks: DataFrame) -> DataFrame:
    """Add ``again`` to a staged table: does the row's print also occur earlier, by doc_id and place?

    Prints that hold a large share of all rows are few by definition; they are looked up by
    broadcast, so that no task receives all rows of one print.
    """
    firsts = staged(marks.groupBy("print").agg(F.min(F.struct("doc_id", "place")).alias("first"),
                                               F.count("*").alias("n")).filter("n > 1"), "first-places")
    least = marks.count() // HOT
    common = marks.join(F.broadcast(firsts.filter(F.col("n") > least).drop("n")), "print", "left")
    rest = common.filter("first is null").drop("first").join(firsts.filter(F.col("n") <= least).drop("n"), "print", "left")
    return common.filter("first is not null").unionByName(rest).withColumn(
        "again", F.coalesce(F.struct("doc_id", "place") > F.col("first"), F.lit(False))).drop("first")


def open_windows(chunks: DataFrame, how: LineSettings) -> DataFrame:
    """Every ``how.least`` consecutive lines that still need a comparison: doc_id, version, place, print.

    Windows inside a repeated chunk are left out: its first occurrence holds the same ones, earlier.
    """
    ahead, inside = (F.length(name) / WIDTH for name in ("before", "print"))
    number = (ahead + inside - how.least + 1).cast("int")
    number = F.when(F.col("again"), F.least(number, ahead.cast("int"))).otherwise(number)

    def window(k: Column) -> Column:
        return F.struct((F.col("place") - ahead + k).cast("int").alias("place"),
                        F.substring(F.concat("before", "print"), k * WIDTH + 1, F.lit(how.least * WIDTH)).alias("print"))

    return chunks.filter(number > 0).select(
        "doc_id", "version", F.explode(F.transform(F.sequence(F.lit(0), number - 1), window)).alias("w")).select(
        "doc_id", "version", "w.place", "w.print")


def drop_repeated_chunks(docs: DataFrame, how: LineSettings = LineSettings()) -> DataFrame:
    """Remove repeated passages of lines: doc_id, text (what is left), n_lines, removed_lines.

    A line is removed if it lies in ``how.least`` consecutive lines that also occur earlier, by
    doc_id and place.  Passages are judged on the input, and overlaps count.  ``docs`` has an
    integer doc_id and text; other columns are ignored.  Texts without repeats come back
    unchanged; null texts stay null, with 0 lines.  A null doc_id comes before all others.  Equal
    rows are treated alike: none of them is the earlier one.
    """
    chunks = staged(with_repeats(staged(line_chunks(docs, how, safe_seed(docs, how)), "line-chunks")), "judged-chunks")
    windows = with_repeats(staged(open_windows(chunks, how), "line-windows"))
    spans = chunks.filter("again").select(
        "doc_id", "version", "place", (F.length("print") / WIDTH).cast("int").alias("n")).filter(
        F.col("n") >= how.least).unionByName(
        windows.filter("again").select("doc_id", "version", "place", F.lit(how.least).alias("n")))
    removals = spans.groupBy(F.col("doc_id").alias("id"), "version").agg(F.collect_set(F.struct("place", "n")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                ids, texts, spans = (c[a : a + 1000] for c in batch.columns)
                left, total, removed = [], [], []
                for text, gone in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
                    total.append(0 if text is None else text.count("\n") + 1)
                    removed.append(0)
                    if gone:
                        covered = {k for span in gone for k in range(span["place"], span["place"] + span["n"])}
                        kept = [line for k, line in enumerate(text.split("\n")) if k not in covered]
                        removed[-1] = total[-1] - len(kept)
                        text = "\n".join(kept)
                    left.append(text)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(left, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                    names=["doc_id", "text", "n_lines", "removed_lines"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.join(removals, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("version")), "left").select(
        "doc_id", "text", "spans").mapInArrow(run, "doc_id long, text string, n_lines long, removed_lines long")


def line_chunk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table without repeated passages of lines."""
    return drop_repeated_chunks(table(spark, data_dir, "documents"))
