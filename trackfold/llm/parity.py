"""An exact similarity join of texts by parity sketches.

A text is a set of word shingles.  Its *parity sketch* deals the set over a number of parts
and keeps the exclusive-or of the hashes in each.  A shingle that only one of two sets holds
changes one part, so two sets differ in no more parts than in shingles.  Texts of similar
size have sketches with more parts than similar sets may differ in shingles; therefore
similar texts agree in a part that isn't empty, and an equi-join of parts finds every pair.

Two ways keep this small.  A text whose parts are mostly empty by chance gets another sketch,
from other hashes: its partner in a missed pair must have had the same bad luck.  And a part that
very many texts share, as part of a common passage, is left out unless a text has too few other
parts: again this must then hold for both texts of a pair.  A second, plain sketch of single
bits refuses most chance pairs before whole sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.llm.arrays import LOWER, PRIME, VISIBLE_BYTES, mix, span_hashes, text_slices, word_ngrams, word_spans
from trackfold.llm.components import components
from trackfold.llm.staged import staged, table

#: Bits of a key that name the size band and the sketch; 64-bit words of the plain sketch.
CODE_BITS, WORDS = 10, 16


@dataclass(frozen=True)
class JoinSettings:
    words: int = 4  # per shingle
    percent: int = 85  # least Jaccard similarity
    crowd: int = 64  # texts that share a part before it counts as common
    cell: int = 2048  # texts on each side that one task compares, for parts shared by a crowd

    def differing(self, sizes):
        """The most shingles that only one of two similar sets holds, from the sum of their sizes."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def bands(self, largest: int) -> np.ndarray:
        """Overlapping size bands (first and last size): any two similar sets lie together in one."""
        rows, low = [], 1
        while self.differing(low + 100 * low // self.percent) == 0:
            low += 1  # smaller sets are similar only if they are equal
        while low <= largest:
            above = max(low + 1, low * 13 // 9)
            rows.append((low, 100 * (above - 1) // self.percent))
            low = above
        return np.array(rows, np.int64).reshape(-1, 2)


def shingles(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text and hash, by text."""
    data = LOWER[data]
    starts, ends, bounds = word_spans(data, offsets, VISIBLE_BYTES)
    grams, text = word_ngrams(span_hashes(data, starts, ends), bounds, n)
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return text[new], grams[new]


def spans_of(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each span, one span after another."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def part_keys(size: np.ndarray, hashes: np.ndarray, how: JoinSettings) -> tuple[np.ndarray, ...]:
    """The parts of all texts that are not empty: text and key; and for each sketch its text, code and spare parts.

    ``size`` has the shingles per text, ``hashes`` all of them in order.  A sketch is good if it has
    more such parts than the text may differ in shingles from a similar one; ``spare`` is by how many.
    """
    bands, first = how.bands(int(size.max(initial=0))), np.cumsum(size) - size
    low, high = np.searchsorted(bands[:, 1], size), np.searchsorted(bands[:, 0], size, "right")
    text, band = np.repeat(np.arange(len(size)), high - low), spans_of(low, high - low)
    most = how.differing(2 * bands[:, 1])
    parts = most + most // 10 + 3
    keys, sketches = [], []
    again = 0
    while len(text):
        n, p = size[text], parts[band]
        base = np.cumsum(p) - p
        code = band * 16 + again
        sketch = np.repeat(np.arange(len(text)), n)
        spread = mix(hashes[spans_of(first[text], n)] + (code + 1).astype(np.uint64)[sketch] * np.uint64(PRIME))
        part = base[sketch] + ((spread >> np.uint64(32)) * p[sketch].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        total = np.zeros(p.sum(), np.uint64)
        np.bitwise_xor.at(total, part, mix(spread))
        filled = np.bincount(part, minlength=len(total)) > 0
        owner = np.repeat(np.arange(len(text)), p)
        partner = np.minimum(100 * n // how.percent, bands[band, 1])
        spare = np.bincount(owner[filled], minlength=len(text)) - how.differing(n + partner)
        value = mix(total + (np.arange(len(total)) - base[owner]).astype(np.uint64) * np.uint64(PRIME))
        value = (value >> np.uint64(CODE_BITS) << np.uint64(CODE_BITS)) | (code[owner] % (1 << CODE_BITS)).astype(np.uint64)
        keys.append((text[owner[filled]], value[filled]))
        sketches.append((text, code % (1 << CODE_BITS), spare))
        text, band, again = text[spare <= 0], band[spare <= 0], again + 1
    if not keys:
        return (np.empty(0, np.int64), np.empty(0, np.uint64)) + (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(c) for c in (*zip(*keys, strict=True), *zip(*sketches, strict=True)))


def plain_sketch(text: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """A row of ``WORDS`` 64-bit words per text: each shingle flips one bit."""
    bits = 64 * WORDS
    at = text * bits + (mix(hashes) % np.uint64(bits)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=n * bits).astype(np.uint8) & 1, bitorder="little").view("<u8").reshape(n, WORDS)


def lists(cuts: np.ndarray, values: np.ndarray) -> pa.Array:
    """Lists of values cut at ``cuts``; unsigned numbers become signed ones of the same bits."""
    return pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(values.view(np.int64)))


def over_texts(docs: DataFrame, schema: str, columns) -> DataFrame:
    """Run ``columns(n, data, offsets)`` on n texts at a time; the arrays it returns follow doc_id in ``schema``."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *columns(b - a, data, offsets)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def digests(docs: DataFrame, how: JoinSettings) -> DataFrame:
    """doc_id, size (its distinct shingles), set_a and set_b (a digest of the set)."""
    def columns(n: int, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        text, hashes = shingles(data, offsets, how.words)
        out = [pa.array(np.bincount(text, minlength=n))]
        for salt in (1, 2):
            total = np.zeros(n, np.uint64)
            np.add.at(total, text, mix(hashes + np.uint64(salt)))
            out.append(pa.array(total.view(np.int64)))
        return out

    return over_texts(docs, "doc_id long, size long, set_a long, set_b long", columns)


def sketches(docs: DataFrame, how: JoinSettings) -> DataFrame:
    """doc_id, size, bits (the plain sketch), keys (of all parts), codes and spare (of each parity sketch)."""
    def columns(n: int, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        text, hashes = shingles(data, offsets, how.words)
        size = np.bincount(text, minlength=n)
        owner, key, of, code, spare = part_keys(size, hashes, how)
        one, two = np.argsort(owner, kind="stable"), np.argsort(of, kind="stable")
        ends, more = (np.searchsorted(c, np.arange(n + 1)) for c in (owner[one], of[two]))
        return [pa.array(size), lists(np.arange(n + 1) * WORDS, plain_sketch(text, hashes, n).ravel()),
                lists(ends, key[one]), lists(more, code[two]), lists(more, spare[two])]

    return over_texts(docs, "doc_id long, size long, bits array<long>, keys array<long>, codes array<long>, spare array<long>",
                      columns)


def shingle_lists(docs: DataFrame, how: JoinSettings) -> DataFrame:
    """doc_id and its distinct shingles."""
    def columns(n: int, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        text, hashes = shingles(data, offsets, how.words)
        return [lists(np.searchsorted(text, np.arange(n + 1)), hashes)]

    return over_texts(docs, "doc_id long, hashes array<long>", columns)


def distance(one: Column, other: Column) -> Column:
    """The bits in which two plain sketches differ."""
    return F.aggregate(F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda a, b: a + b)


def similar(pairs: DataFrame, marks: DataFrame, docs: DataFrame, how: JoinSettings, name: str) -> DataFrame:
    """Of the pairs (a, b), those whose sets are similar enough. ``marks`` has node, size and bits."""
    def with_ends(pairs: DataFrame, of: DataFrame) -> DataFrame:
        for end in "ab":
            pairs = pairs.join(of.select(*[F.col(c).alias(end if c == "node" else f"{c}_{end}") for c in of.columns]), end)
        return pairs

    sizes = F.col("size_a") + F.col("size_b")
    likely = staged(with_ends(pairs, marks).filter(
        (100 * F.least("size_a", "size_b") >= how.percent * F.greatest("size_a", "size_b"))
        & (distance(F.col("bits_a"), F.col("bits_b")) * (100 + how.percent) <= (100 - how.percent) * sizes)
    ).select("a", "b"), f"likely-{name}")
    # Likely pairs grow with the corpus, so their ids are never broadcast: the texts move to them once.
    ends = likely.select(F.col("a").alias("doc_id")).union(likely.select(F.col("b").alias("doc_id"))).distinct()
    sets = staged(shingle_lists(docs.join(ends.hint("shuffle_hash"), "doc_id", "left_semi"), how)
                  .withColumnRenamed("doc_id", "node").dropDuplicates(["node"]), f"sets-{name}")
    shared = F.size(F.array_intersect("hashes_a", "hashes_b"))
    return staged(with_ends(likely, sets).withColumn("shared", shared).filter(
        100 * F.col("shared") >= how.percent * (F.size("hashes_a") + F.size("hashes_b") - F.col("shared"))).select("a", "b"),
        f"links-{name}")


def crowded(members: DataFrame, marks: DataFrame, how: JoinSettings) -> DataFrame:
    """Which texts (node, code) have too few parts besides common ones to be found without them."""
    common = members.filter(F.col("texts") > how.crowd).groupBy("node", F.col("key").bitwiseAND((1 << CODE_BITS) - 1).alias("code")).agg(
        F.count(F.lit(1)).alias("parts"))
    spare = marks.select("node", F.explode(F.arrays_zip("codes", "spare")).alias("s")).select("node", "s.codes", "s.spare")
    return common.join(spare.withColumnRenamed("codes", "code"), ["node", "code"]).filter("parts >= spare").select("node", "code")


def links_in_cell(cell: pa.Table, how: JoinSettings) -> pa.Table:
    """Links (a, b) that join all classes of a cell that belong together.

    ``cell`` has node, root (its class), seeks, bits and hashes.  Texts that seek are compared with
    those that don't, unless both are in one class by then.
    """
    def side(seeks: bool) -> tuple[np.ndarray, ...]:
        part = cell.filter(pc.equal(cell["seeks"], seeks)).combine_chunks()
        sets = part["hashes"].combine_chunks() if part.num_rows else pa.array([], pa.list_(pa.int64()))
        size = pc.list_value_length(sets).to_numpy(zero_copy_only=False).astype(np.int64)
        bits = pc.list_flatten(part["bits"]).to_numpy().astype(np.int64).view(np.uint64).reshape(-1, WORDS)
        return part["node"].to_numpy(), part["root"].to_numpy().copy(), size, bits, np.split(
            sets.flatten().to_numpy(), np.cumsum(size)[:-1])

    node, root, size, bits, sets = side(False)
    seeker, own_root, own_size, own_bits, own_sets = side(True)
    pairs = []
    for k in range(len(seeker) if len(node) else 0):
        likely = np.flatnonzero((root != own_root[k]) & (100 * np.minimum(size, own_size[k]) >= how.percent * np.maximum(size, own_size[k])))
        apart = np.bitwise_count(bits[likely] ^ own_bits[k]).sum(1, dtype=np.int64)
        for i in likely[apart <= how.differing(size[likely] + own_size[k])].tolist():
            if root[i] == own_root[k]:
                continue
            shared = len(np.intersect1d(sets[i], own_sets[k], assume_unique=True))
            if 100 * shared >= how.percent * (size[i] + own_size[k] - shared):
                pairs.append((min(node[i], seeker[k]), max(node[i], seeker[k])))
                for roots in (root, own_root):
                    roots[roots == root[i]] = own_root[k]
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def links_in_crowds(parts: DataFrame, marks: DataFrame, docs: DataFrame, how: JoinSettings) -> DataFrame:
    """Links between the classes of each part that a crowd shares; ``parts`` has key, node and root.

    Texts outside the largest class of a part seek among all its texts.  Both sides are dealt over a grid
    of cells, so no task holds a whole crowd, and a part that is nearly one class costs little.
    """
    grids = (
        parts.groupBy("key", "root").agg(F.count(F.lit(1)).alias("texts"))
        .groupBy("key").agg(F.max(F.struct("texts", "root")).alias("main"), F.sum("texts").alias("texts"), F.count(F.lit(1)).alias("classes"))
        .filter("classes > 1").select("key", F.col("main.root").alias("main"), F.ceil(F.col("texts") / how.cell).alias("columns"),
                                      F.ceil((F.col("texts") - F.col("main.texts")) / how.cell).alias("rows")))
    placed = staged(parts.join(grids, "key"), "crowds")
    side = F.xxhash64("node")
    seek = placed.filter("root <> main").select("key", F.pmod(side, "rows").alias("row"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)).alias("column"), "node", "root", F.lit(True).alias("seeks"))
    stay = placed.select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("row"),
                         F.pmod(side, "columns").alias("column"), "node", "root", F.lit(False).alias("seeks"))
    nodes = placed.select(F.col("node").alias("doc_id")).distinct()
    sets = staged(shingle_lists(docs.join(nodes.hint("shuffle_hash"), "doc_id", "left_semi"), how).withColumnRenamed("doc_id", "node")
                  .dropDuplicates(["node"]).join(marks.select("node", "bits"), "node"), "crowd-sets")
    return seek.union(stay).join(sets, "node").groupBy("key", "row", "column").applyInArrow(
        lambda cell: links_in_cell(cell, how), "a long, b long").distinct()


def similarity_join(docs: DataFrame, how: JoinSettings = JoinSettings()) -> DataFrame:
    """Groups of linked texts: doc_id, n_shingles, component_id (the smallest doc_id that links lead to).

    ``docs`` has an integer doc_id and text; other columns are ignored.  Words are what stands
    between white space, A-Z equal to their lower case.  A text's set has its distinct runs of
    ``how.words`` words; a shorter text is one run, and a text without words, or null, has none
    and is linked with nothing.  Two texts are linked when their sets have a Jaccard similarity of
    ``how.percent`` % or more, without exception.

    Equal sets are one node from the start, however many texts have them.  Rows with a null
    doc_id are returned with a null component.  Repeated rows are returned each.  Different texts
    that share a doc_id share a component, for which one of them is compared.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = staged(digests(docs, how), "digests")
    sets = staged(signed.filter("size > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")), "sets")
    marks = staged(sketches(docs, how).filter("size > 0").join(
        sets.select(F.col("node").alias("doc_id")).hint("shuffle_hash"), "doc_id", "left_semi")
        .withColumnRenamed("doc_id", "node").dropDuplicates(["node"]), "sketches")

    keys = marks.select("node", F.explode("keys").alias("key"))
    shared = staged(keys.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1"), "shared-parts")
    members = staged(keys.join(shared, "key"), "members")
    crowd = crowded(members, marks, how).withColumn("crowded", F.lit(True))
    few = F.col("texts") <= how.crowd
    members = staged(members.filter(few).unionByName(
        members.filter(~few).withColumn("code", F.col("key").bitwiseAND((1 << CODE_BITS) - 1))
        .join(crowd, ["node", "code"], "left_semi").select(members.columns)), "parts")

    # First every text meets one other of each part; then only texts of different classes are left to compare.
    leads = members.groupBy("key").agg(F.min("node").alias("a"))
    stars = members.join(leads, "key").filter("a <> node").select("a", F.col("node").alias("b")).distinct()
    links = similar(stars, marks, docs, how, "first")
    classes = components(links)
    parts = staged(members.join(classes, "node", "left").select("key", "texts", "node", F.coalesce("root", "node").alias("root")), "classes")
    mixed = parts.filter(few).groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    open_parts = parts.join(mixed.select("key"), "key", "left_semi")
    pairs = open_parts.select("key", F.col("node").alias("a"), F.col("root").alias("root_a")).join(
        open_parts.select("key", F.col("node").alias("b"), F.col("root").alias("root_b")), "key").filter(
        "a < b and root_a <> root_b").select("a", "b").distinct()
    links = links.union(similar(pairs, marks, docs, how, "second")).union(
        staged(links_in_crowds(parts.filter(~few).drop("texts"), marks, docs, how), "links-crowds"))

    named = sets.join(components(links), "node", "left").select("set_a", "set_b", F.coalesce("root", "node").alias("component"))
    # Empty texts are kept out of the join, where they would all meet.
    known = F.when(F.col("size") > 0, F.col("set_a"))
    return signed.select("doc_id", "size", known.alias("set_a"), "set_b").join(named, ["set_a", "set_b"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similarity join over the whole documents table."""
    return similarity_join(table(spark, data_dir, "documents"))
