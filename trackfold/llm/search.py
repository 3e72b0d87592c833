"""Ranked lexical search: the best documents for each query, by exact search of sparse ball trees.

A document is a sparse vector over the terms that any query asks for, and its score is the
inner product with the query's vector.  Blocks of documents are arranged in trees of balls:
every subtree has a centre and a radius that holds all its documents.  For a query q, no
document of a ball scores more than q . centre + |q| * radius, so subtrees are visited best
first and left out once even that bound, rounded up, is below the last place of the ranking.
At the leaves, scores are computed in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackfold.llm.arrays import LOWER, equal_spans, span_hashes, text_slices, word_spans
from trackfold.llm.staged import staged, table


NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which comes after all others


@dataclass(frozen=True)
class SearchSettings:
    top: int = 10  # documents per query
    tree: int = 8192  # documents per tree
    leaf: int = 256  # documents per leaf, at most
    block: int = 4_000_000  # about so many characters of queries are searched for in one pass


@dataclass(frozen=True)
class Corpus:
    """What the weights of terms and lengths depend on."""

    documents: int  # with at least one term
    terms: int  # of all documents
    holding: np.ndarray  # documents that hold each query term

    def weights(self) -> np.ndarray:
        """The weight of each query term: rare terms weigh more."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1)))
                         for df in self.holding.tolist()], np.int64)

    def parts(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What each occurrence count adds to a document's score, before the term's weight; long documents get less."""
        relative = 25 + 75 * length * self.documents // max(self.terms, 1)
        return 1_000_000_000 * times // (1000 * times + 8 * relative)


class Queries:
    """The terms of a block of queries, and how often each query asks for each."""

    def __init__(self, texts: list[str]):
        counts = []
        for text in texts:
            data = LOWER[np.frombuffer((text or "").encode(), np.uint8)]
            starts, ends, _ = word_spans(data, np.array([0, len(data)]))
            counts.append(Counter(data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)))
        terms = sorted(set().union(*counts))
        self.data = np.frombuffer(b"".join(terms), np.uint8)
        self.ends = np.cumsum([len(t) for t in terms], dtype=np.int64)
        self.starts = self.ends - np.array([len(t) for t in terms], np.int64)
        hashes = span_hashes(self.data, self.starts, self.ends)
        self.order = np.argsort(hashes)
        self.keys = hashes[self.order]
        number = {t: k for k, t in enumerate(terms)}
        self.asks = [(np.array([number[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for c in counts]

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of the query term that each word of ``data`` is, or -1."""
        if not len(self.keys):
            return np.full(len(starts), -1)
        hashes = span_hashes(data, starts, ends)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        term = np.where(self.keys[at] == hashes, self.order[at], -1)
        hit = np.flatnonzero(term >= 0)
        t, shift = term[hit], len(self.data)
        same = (self.ends - self.starts)[t] == (ends - starts)[hit]
        same &= equal_spans(np.append(self.data, data), starts[hit] + shift, ends[hit] + shift, self.starts[t])
        term[hit[~same]] = -1
        return term


def term_counts(docs: DataFrame, queries) -> DataFrame:
    """One row per document: doc_id, length (all its terms), and the query terms it holds with their times.

    ``queries`` is a broadcast of ``Queries``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(1)):
                data = LOWER[data]
                starts, ends, bounds = word_spans(data, offsets)
                term = asked.find(data, starts, ends)
                text = np.repeat(np.arange(b - a), np.diff(bounds))[term >= 0]
                key, times = np.unique((text << 32) | term[term >= 0], return_counts=True)
                cuts = np.searchsorted(key >> 32, np.arange(b - a + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(cuts, pa.array((key & 0xFFFFFFFF).astype(np.int32))),
                     pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32)))],
                    names=["doc_id", "length", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, length long, terms array<int>, times array<int>")


class BallTree:
    """Documents in a tree of balls; row k of the sparse matrix is ``cuts[k]:cuts[k + 1]`` of ``term`` and ``part``."""

    def __init__(self, ids: np.ndarray, cuts: np.ndarray, term: np.ndarray, part: np.ndarray, weights: np.ndarray,
                 leaf: int):
        self.leaf, self.scale = leaf, np.sqrt(weights.astype(float))
        value = part * self.scale[term]
        norm = np.add.reduceat(value * value, cuts[:-1])
        size = np.diff(cuts)
        rows = np.arange(len(ids))
        self.nodes: list[tuple[int, int, int]] = []  # first and last row, and the left child; the right one follows it
        self.centres, self.radii = [], []

        def entries(rows: np.ndarray) -> np.ndarray:
            n = size[rows]
            return np.repeat(cuts[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())

        def add(low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            """A node of rows low to high; returns their entries and distances from the centre, for splitting."""
            at = entries(rows[low:high])
            heads = np.cumsum(size[rows[low:high]]) - size[rows[low:high]]
            centre = (np.bincount(term[at], value[at], len(weights)) / (high - low)).astype(np.float32)
            wide = centre.astype(float)
            away = norm[rows[low:high]] - 2 * np.add.reduceat(value[at] * wide[term[at]], heads) + wide @ wide
            self.nodes.append((low, high, -1))
            self.centres.append(centre)
            # Rounding errors of the sums are far below this margin.
            self.radii.append(math.sqrt(max(float(away.max()), 0.0) + 1e-9 * float(norm[rows[low:high]].max() + wide @ wide)))
            return at, heads, away

        waiting = [(0, *add(0, len(ids)))]
        while waiting:
            node, at, heads, away = waiting.pop()
            low, high, _ = self.nodes[node]
            if high - low <= leaf:
                continue

            def row(k: int, low: int = low) -> np.ndarray:
                r = rows[low + k]
                out = np.zeros(len(weights))
                out[term[cuts[r] : cuts[r + 1]]] = value[cuts[r] : cuts[r + 1]]
                return out

            # Split between two documents far apart.
            one = row(int(away.argmax()))
            gap = norm[rows[low:high]] - 2 * np.add.reduceat(value[at] * one[term[at]], heads)
            side = np.add.reduceat(value[at] * (row(int(gap.argmax())) - one)[term[at]], heads)
            middle = (high - low) // 2
            rows[low:high] = rows[low:high][np.argpartition(side, middle)]
            left = len(self.nodes)
            self.nodes[node] = (low, high, left)
            first, second = add(low, low + middle), add(low + middle, high)
            waiting += [(left, *first), (left + 1, *second)]
        at = entries(rows)
        self.ids, self.term, self.part = ids[rows], term[at], part[at]
        self.cuts = np.append(0, np.cumsum(size[rows]))
        self.centres = np.array(self.centres)

    def best(self, terms: np.ndarray, times: np.ndarray, weights: np.ndarray, top: int) -> list[tuple[int, int]]:
        """The ``top`` documents for a query, (score, doc_id) each: highest scores above 0, of equal ones the lowest ids."""
        asked = np.zeros(len(weights), np.int64)
        asked[terms] = times * weights[terms]
        vector = times * self.scale[terms]
        length = math.sqrt(float(vector @ vector))

        def bound(node: int) -> float:
            return (float(self.centres[node, terms] @ vector) + length * self.radii[node]) * (1 + 1e-9) + 1

        found: list[tuple[int, int]] = []  # a heap of (score, -doc_id): the worst comes first
        floor, heap = 1, [(-bound(0), 0)]
        while heap:
            most, node = heapq.heappop(heap)
            if -most < floor:
                break
            low, high, left = self.nodes[node]
            if left >= 0:
                for child in (left, left + 1):
                    if (b := bound(child)) >= floor:
                        heapq.heappush(heap, (-b, child))
                continue
            a, b = self.cuts[low], self.cuts[high]
            scores = np.add.reduceat(asked[self.term[a:b]] * self.part[a:b], self.cuts[low:high] - a)
            for k in np.flatnonzero(scores >= floor).tolist():
                heapq.heappush(found, (int(scores[k]), -int(self.ids[low + k])))
                if len(found) > top:
                    heapq.heappop(found)
            if len(found) == top:
                floor = max(floor, found[0][0])
        return [(s, -i) for s, i in found]


def search_trees(counts: DataFrame, corpus: Corpus, queries, how: SearchSettings) -> DataFrame:
    """The best documents of every tree for every query: query (its number), doc_id, score."""
    def best(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        size = rows["terms"].combine_chunks().value_lengths().to_numpy()
        term, times = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        tree = BallTree(rows["doc_id"].fill_null(NO_ID).to_numpy(), np.append(0, np.cumsum(size)), term,
                        corpus.parts(times, np.repeat(rows["length"].to_numpy(), size)), weights, how.leaf)
        found = [(k, None if i == NO_ID else i, s) for k, (asked, often) in enumerate(queries.value.asks) if len(asked)
                 for s, i in tree.best(asked, often, weights, how.top)]
        columns = list(zip(*found, strict=True)) or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, how.tree - size)
                batch, size = batch.slice(len(part)), size + len(part)
                waiting.append(part)
                if size == how.tree:
                    yield best(waiting)
                    waiting, size = [], 0
        if waiting:
            yield best(waiting)

    weights = corpus.weights()
    return counts.filter(F.size("terms") > 0).mapInArrow(run, "query long, doc_id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, how: SearchSettings = SearchSettings()) -> DataFrame:
    """The highest-scoring documents for each query: item_id, rank, doc_id, score.

    ``docs`` has an integer doc_id and text, ``queries`` an integer item_id and text; other
    columns are ignored.  Terms are runs of letters, digits and non-ASCII characters; only A-Z
    equal their lower case.  Every document is ranked by its whole text.  Only scores above 0
    count; equal scores go by doc_id, a null one last.  Null and empty texts have no terms,
    so they match nothing.  Repeated documents are ranked each; repeated queries are answered
    once, and different texts that share an item_id each have a ranking.

    The queries are sent to the tasks in blocks of about ``how.block`` characters, and the
    documents are read once per block.  Neither texts nor vectors are shuffled.
    """
    spark = docs.sparkSession
    items = queries.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // how.block
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        asked = Queries([r["text"] for r in rows])
        sent = spark.sparkContext.broadcast(asked)
        counts = staged(term_counts(docs, sent), "term-counts")
        totals = counts.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        holding = np.zeros(len(asked.keys), np.int64)
        # One row per query term, of which a block has a bounded number.
        for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        ids = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(rows)], "query long, item_id long")
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        best = search_trees(counts, Corpus(*totals, holding), sent, how).withColumn("rank", F.row_number().over(order)).filter(
            F.col("rank") <= how.top).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")
        found = best if found is None else found.unionByName(best)
    return found


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
