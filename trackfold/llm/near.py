"""Near duplicates by ProbMinHash signatures, banding and exact verification.

Documents are weighted sets of word shingles.  ProbMinHash lets every shingle arrive at
the signature's slots as a Poisson process whose rate is its weight, and stops once no
later arrival can win a slot; the share of equal slots estimates the probability Jaccard
similarity.  Texts that repeat shingles get a second signature in which every shingle
weighs 1, so that texts which differ in how often a line repeats meet as well.  Bands of
slots give candidate pairs, whose exact similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.llm.arrays import PRIME, mix, text_slices, word_ngrams, words
from trackfold.llm.components import components
from trackfold.llm.staged import staged, table


@dataclass(frozen=True)
class NearSettings:
    """What counts as a near duplicate, and the shape of the signatures."""

    words: int = 5  # words per shingle
    similarity: float = 0.8  # least Jaccard similarity of two documents' shingle sets
    bands: int = 20
    slots: int = 4  # per band


SMALL = 16  # members of a bucket whose pairs are all compared at once
EMPTY_SLOT = np.uint64((0x7F800000 << 32) | 0xFFFFFFFF)  # an arrival at infinity


def prob_minhash(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int, m: int) -> np.ndarray:
    """ProbMinHash signatures of n texts with m slots: in each slot, 32 bits of the shingle that arrived first.

    ``text``, ``shingle`` and ``weight`` describe one shingle per entry.  A slot holds the
    arrival time in its upper half, so the smaller number is the earlier arrival.
    """
    slots = np.full(n * m, EMPTY_SLOT)
    time, state = np.zeros(len(text)), shingle.copy()
    while len(text):
        state = mix(state + np.uint64(PRIME))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weight
        latest = (slots.reshape(n, m).max(1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
        live = time <= latest[text]
        text, shingle, weight, time, state = text[live], shingle[live], weight[live], time[live], state[live]
        slot = ((mix(state ^ np.uint64(PRIME)) >> np.uint64(32)) * np.uint64(m)) >> np.uint64(32)
        arrival = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(slots, text * m + slot.astype(np.int64), arrival | (shingle & np.uint64(0xFFFFFFFF)))
    return (slots & np.uint64(0xFFFFFFFF)).reshape(n, m)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text, 52-bit hash, number of times. Sorted by both."""
    hashes, _, bounds = words(data, offsets)
    grams, text = word_ngrams(hashes, bounds, size)
    key, count = np.unique((text.astype(np.uint64) << np.uint64(52)) | (grams >> np.uint64(12)), return_counts=True)
    return (key >> np.uint64(52)).astype(np.int64), key & np.uint64((1 << 52) - 1), count


def signatures(docs: DataFrame, how: NearSettings) -> DataFrame:
    """One row per document: doc_id, shingles (number), set_a and set_b (a digest of its shingle set), bands.

    Texts without repeated shingles have the same bands with and without weights, so they have them once.
    """
    size, bands, per_band = how.words, how.bands, how.slots

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(1)):
                n = b - a
                text, shingle, count = shingle_sets(data, offsets, size)
                again = np.bincount(text, count > 1, n) > 0
                part = again[text]
                slots = np.concatenate([
                    prob_minhash(text, shingle, count.astype(float), n, bands * per_band),
                    prob_minhash((np.cumsum(again) - 1)[text[part]], shingle[part], np.ones(part.sum()), again.sum(),
                                 bands * per_band)])
                keys = np.tile(salts, (len(slots), 1))
                for k in range(per_band):
                    keys = mix(keys ^ slots[:, k::per_band]) + np.uint64(PRIME)
                keys = keys[np.argsort(np.append(np.arange(n), np.flatnonzero(again)), kind="stable")]
                ends = np.append(0, np.cumsum(bands * (1 + again))).astype(np.int32)
                number = np.bincount(text, minlength=n)
                digests = []
                for salt in (1, 2):
                    total = np.zeros(n, np.uint64)
                    np.add.at(total, text, mix(shingle * np.uint64(4) + np.uint64(salt)))
                    digests.append(pa.array(total.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(number), *digests,
                     pa.ListArray.from_arrays(ends, keys.ravel().view(np.int64))],
                    names=["doc_id", "shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text")).mapInArrow(
        run, "doc_id long, shingles long, set_a long, set_b long, bands array<long>")


def shingle_lists(docs: DataFrame, how: NearSettings) -> DataFrame:
    """doc_id (as node) and its distinct shingles as 32-bit hashes, which halve what a comparison moves.

    Two texts of 20,000 words share a hash by chance once in ten comparisons, which moves their
    similarity by less than 0.00001.
    """
    size = how.words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(1)):
                text, shingle, _ = shingle_sets(data, offsets, size)
                cuts = np.searchsorted(text, np.arange(b - a + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.ListArray.from_arrays(
                        cuts, (shingle & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))],
                    names=["node", "hashes"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text")).mapInArrow(
        run, "node long, hashes array<int>")


def similar(pairs: DataFrame, lists: DataFrame, least: float) -> DataFrame:
    """Of the pairs (a, b), those whose shingle sets have a Jaccard similarity of ``least`` or more."""
    left = lists.select(F.col("node").alias("a"), F.col("hashes").alias("of_a"))
    right = lists.select(F.col("node").alias("b"), F.col("hashes").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .withColumn("shared", shared)
        .filter(F.col("shared") >= least * (F.size("of_a") + F.size("of_b") - F.col("shared")))
        .select("a", "b")
    )


def candidate_pairs(buckets: DataFrame, least: float, small: int = SMALL) -> DataFrame:
    """Pairs (a, b) worth comparing, from ``buckets`` (band, node, shingles, members: the bucket's size).

    Texts whose numbers of shingles differ too much for a similarity of ``least`` are no pair.

    A bucket of at most ``small`` members gives all its pairs.  In a larger one every member
    meets the bucket's leader, the member with the most company over all its buckets: of
    many edited copies that is the one closest to their common origin.  So the number of
    pairs grows with the number of members, however large a bucket is.  What the leader
    doesn't bring together is left to ``links_across``.
    """
    few = buckets.filter(F.col("members") <= small)
    pairs = few.select("band", F.col("node").alias("a"), F.col("shingles").alias("of_a")).join(
        few.select("band", F.col("node").alias("b"), F.col("shingles").alias("of_b")), "band")
    many = buckets.filter(F.col("members") > small)
    company = many.groupBy("node").agg(F.sum("members").alias("company"))
    leaders = many.join(company, "node").groupBy("band").agg(
        F.max(F.struct("company", F.negative("node").alias("last"), "shingles")).alias("lead"))
    stars = many.join(leaders.select("band", F.negative("lead.last").alias("a"), F.col("lead.shingles").alias("of_a")),
                      "band").select("a", F.col("node").alias("b"), "of_a", F.col("shingles").alias("of_b"))
    both = pairs.filter("a < b").select("a", "b", "of_a", "of_b").union(stars.filter("a <> b")).filter(
        F.least("of_a", "of_b") >= least * F.greatest("of_a", "of_b"))
    return both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def joining_links(cell: pa.Table, least: float) -> pa.Table:
    """Links (a, b) between texts of different classes that join all classes of a cell that belong together.

    ``cell`` has node, root (its class), seeks and hashes; each text that seeks is compared
    with all that don't and aren't yet in its class.
    """
    def lists(seeks: bool) -> tuple[np.ndarray, ...]:
        part = cell.filter(pc.equal(cell["seeks"], seeks))
        part = part.append_column("size", pc.list_value_length(part["hashes"])).sort_by([("size", "ascending"),
                                                                                         ("node", "ascending")])
        size = part["size"].to_numpy().astype(np.int64)
        return (part["node"].to_numpy(), part["root"].to_numpy().copy(), size, np.append(0, np.cumsum(size)),
                pc.list_flatten(part["hashes"]).to_numpy())

    node, root, size, start, hashes = lists(False)
    seeker, own_root, own_size, own_start, own_hashes = lists(True)
    known, code = np.unique(hashes, return_inverse=True)
    pairs = []
    for k in range(len(seeker) if len(node) else 0):
        low, high = np.searchsorted(size, own_size[k] * least), np.searchsorted(size, own_size[k] / least, "right")
        if (root[low:high] == own_root[k]).all():
            continue
        mine = np.isin(known, own_hashes[own_start[k] : own_start[k + 1]]).astype(np.int32)
        shared = np.add.reduceat(mine[code[start[low] : start[high]]], start[low:high] - start[low])
        near = shared >= least * (own_size[k] + size[low:high] - shared)
        near = low + np.flatnonzero(near & (root[low:high] != own_root[k]))
        joined, first = np.unique(root[near], return_index=True)
        pairs += [(seeker[k], node[i]) for i in near[first]]
        for roots in (root, own_root):
            roots[np.isin(roots, joined)] = own_root[k]
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def links_across(buckets: DataFrame, classes: DataFrame, lists: DataFrame, least: float, cell: int = 1 << 20) -> DataFrame:
    """Links (a, b) that join the classes found so far, from all pairs of each large bucket that lie in two classes.

    The texts outside a bucket's largest class seek among all its texts.  Both sides are
    dealt over a grid of cells with about ``cell`` shingles a side, so no task holds a whole
    bucket, and a bucket that is nearly one class costs little more than reading it.
    """
    many = buckets.filter(F.col("members") > SMALL).join(classes, "node", "left").select(
        "band", "node", "shingles", F.coalesce("root", "node").alias("root"))
    grids = (
        many.groupBy("band", "root").agg(F.sum("shingles").alias("size"))
        .groupBy("band").agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("size"),
                             F.count(F.lit(1)).alias("classes")).filter("classes > 1")
        .select("band", F.col("main.root").alias("main"), F.ceil(F.col("size") / cell).alias("columns"),
                F.ceil((F.col("size") - F.col("main.size")) / cell).alias("rows")))
    placed = many.join(grids, "band")
    side = F.xxhash64("node")
    seek = placed.filter("root <> main").select(
        "band", F.pmod(side, "rows").alias("row"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1))
        .alias("column"), "node", "root", F.lit(True).alias("seeks"))
    stay = placed.select(
        "band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("row"),
        F.pmod(side, "columns").alias("column"), "node", "root", F.lit(False).alias("seeks"))
    return (
        seek.union(stay).join(lists, "node").groupBy("band", "row", "column")
        .applyInArrow(lambda table: joining_links(table.select(["node", "root", "seeks", "hashes"]), least),
                      "a long, b long").distinct())


def in_buckets(members: DataFrame) -> DataFrame:
    """Keep rows (band, node, shingles) whose band has more than one member, with the number of members."""
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    return members.join(sizes, "band").select("band", "node", "shingles", "members")


def near_duplicates(docs: DataFrame, how: NearSettings = NearSettings()) -> DataFrame:
    """Classes of near duplicates: doc_id, class_id (the smallest doc_id of the class), class_size.

    ``docs`` has an integer doc_id and text; other columns are ignored.  Two documents are
    linked when the sets of their word shingles (lower case, without punctuation) have a
    Jaccard similarity of ``how.similarity`` or more; classes are the connected documents.
    ``class_size`` counts the class's rows.  Rows with equal shingle sets form a class at once,
    however many they are.  A text of fewer than ``how.words`` words is one shingle; a text
    without words, or null, is alone.  A row with a null doc_id gets the class of the texts equal
    to it, without being counted there, else null; rows that repeat a doc_id are all returned.
    """
    signed = staged(signatures(docs, how), "signatures")
    sets = staged(
        signed.filter("shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("shingles").alias("shingles"), F.first("bands").alias("bands")),
        "shingle-sets")
    buckets = staged(in_buckets(sets.select("node", "shingles", F.explode(F.array_distinct("bands")).alias("band"))), "buckets")
    # The candidates grow with the corpus, so their ids are never broadcast: the texts move to them once.
    lists = staged(shingle_lists(docs.select("doc_id", "text").join(
        buckets.select(F.col("node").alias("doc_id")).distinct().hint("shuffle_hash"), "doc_id", "left_semi"), how)
        .dropDuplicates(["node"]), "shingle-lists")
    links = staged(similar(candidate_pairs(buckets, how.similarity), lists, how.similarity), "similar")
    found = staged(links_across(buckets, components(links), lists, how.similarity), "similar-across")
    links = links.union(found)
    classes = components(links)
    named = sets.join(classes, "node", "left").select("set_a", "set_b", "copies", F.coalesce("root", "node").alias("class_id"))
    sizes = named.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    named = named.drop("copies").join(sizes, "class_id")
    known = F.when(F.col("shingles") > 0, F.col("set_a"))
    return (
        signed.select("doc_id", known.alias("set_a"), "set_b").join(named, ["set_a", "set_b"], "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"))
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes over the whole documents table."""
    return near_duplicates(table(spark, data_dir, "documents"))
