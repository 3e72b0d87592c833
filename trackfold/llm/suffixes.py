"""Repeated byte strings across a corpus, by merging Burrows-Wheeler transforms.

Every string of ``length`` bytes that occurred earlier in the corpus is removed.  To spread
the work, texts are cut into *runs*: a run holds the consecutive strings whose smallest
q-gram hash is the same.  Equal strings always have the same smallest hash, so they meet in
one partition, whatever documents they come from.

- Runs that are equal as a whole need no comparison: all but the first are repeats.
- The distinct runs that share a hash are sorted shard by shard, and the shards' transforms
  are merged by refining their interleave: each step makes it right for one more byte or for
  twice as many, without sorting the suffixes of any shard again.  The blocks left at
  ``length`` bytes are the intervals of suffixes with a common prefix of that length.
- A hash can have more different runs than one task can hold, such as those at the edges of a
  passage that very many texts quote.  Their strings are spread over all tasks by a 128-bit
  hash of each whole string instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackfold.llm.arrays import PRIME, byte_grams, mix, powers, text_slices
from trackfold.llm.staged import staged, table


@dataclass(frozen=True)
class SuffixSettings:
    length: int = 100  # bytes that must repeat; 40 or more
    shard: int = 1 << 18  # bytes sorted at once
    task: int = 1 << 22  # bytes compared in one task, about
    hot: int = 1 << 22  # bytes of different runs with one hash that are still compared in one task


GRAM = 32  # bytes per hash
END = 0xFF  # ends a run in a shard; never part of UTF-8 text


def slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest (``pick``) of every ``width`` consecutive values."""
    n, span, out = len(values) - width + 1, 1, values
    while 2 * span <= width:
        out = pick(out[:-span], out[span:])
        span *= 2
    return pick(out[:n], out[width - span : width - span + n])


def runs_of(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The runs of the texts: text, start, number of strings, hash, digest, and whether strings may repeat inside."""
    width = length - GRAM + 1
    half = byte_grams(data, GRAM // 2)
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2 + (np.empty(0, bool),)
    grams = mix(half[: -GRAM // 2] * np.uint64(3) + (half[GRAM // 2 :] ^ np.uint64(PRIME)))
    least = slide(grams, width, np.minimum)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    inside = np.arange(len(least)) + length <= offsets[text + 1]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(least)))
    # Strings can only repeat within a run if its smallest hash occurs in it twice.
    edge = np.zeros(width - 1, np.uint64)
    largest = slide(np.concatenate([edge, np.where(inside, least, np.uint64(0)), edge]), width, np.maximum)
    place = np.flatnonzero(largest == grams)
    run = np.searchsorted(first, place, "right") - 1
    while len(off := np.flatnonzero((run > 0) & (least[first[run]] != grams[place]))):
        run[off] -= 1
    loops = np.bincount(run, minlength=len(first)) > 1
    up, down = powers(len(data) + 1)
    sums = np.append(np.uint64(0), np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * up[: len(data)],
                                             dtype=np.uint64))
    size = count + length - 1
    kept = inside[first]
    first, count, size, loops = first[kept], count[kept], size[kept], loops[kept]
    digest = mix((sums[first + size] - sums[first]) * down[first] + size.astype(np.uint64))
    return text[first], first - offsets[text[first]], count, least[first], digest, loops


def find_runs(docs: DataFrame, how: SuffixSettings) -> DataFrame:
    """All runs of the corpus: key, digest, doc_id, start, strings (how many), loops."""
    length = how.length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, _, data, offsets in text_slices(batch.column(1)):
                text, start, count, key, digest, loops = runs_of(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(digest.view(np.int64)), batch.column(0).take(
                        pa.array(text + a)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array(loops)], names=["key", "digest", "doc_id", "start", "strings", "loops"])

    return docs.mapInArrow(run, "key long, digest long, doc_id long, start int, strings int, loops boolean")


def sorted_shard(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of a shard, ordered by ``depth`` bytes or more, by doubling the compared length.

    The text is read as a ring.  Suffixes that agree so far may stand in any order: merging looks
    at no more than ``depth`` bytes, so it finds the same blocks whichever of them comes first.
    """
    n, span = len(text), 8
    ring = np.append(text, np.resize(text, span))
    key = np.zeros(n, np.uint64)
    for k in range(span):
        key = (key << np.uint64(8)) | ring[k : n + k].astype(np.uint64)
    while True:
        order = np.argsort(key)
        sorted_key = key[order]
        ranks = np.empty(n, np.uint64)
        step = np.cumsum(np.append(False, sorted_key[1:] != sorted_key[:-1]))
        ranks[order] = step
        if step[-1] == n - 1 or span >= min(depth, n):
            return order
        key = (ranks << np.uint64(32)) | np.roll(ranks, -span)
        span *= 2


def transforms(shards: list[np.ndarray], orders: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shards' transforms, joined: the byte before each suffix, and the place of the suffix that begins there."""
    places, base = [], 0
    for order in orders:
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(base, base + len(order))
        places.append(place[order - 1])
        base += len(order)
    return np.concatenate([s[o - 1] for s, o in zip(shards, orders, strict=True)]), np.concatenate(places)


def merged_blocks(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the shards' transforms: all suffixes ordered by their first ``depth`` bytes, and where blocks begin.

    A suffix is given by its place in the joined shards. Suffixes of a block share those bytes.

    Once the interleave is right for the first n bytes, its blocks name every string of n bytes.  So a
    step refines it either by the byte before each suffix or by the name of the n bytes before it, which
    doubles n; the bits of ``depth`` say which steps lead there.
    """
    orders = [sorted_shard(s, depth) for s in shards]
    before, longer = transforms(shards, orders)
    size = len(before)
    interleave, block = np.arange(size, dtype=np.int32), np.zeros(size, np.int32)
    row = np.arange(size, dtype=np.uint64)
    jump = interleave  # the suffix that begins as many bytes earlier as the interleave is right for

    def refine(letters: np.ndarray, places: np.ndarray) -> None:
        nonlocal interleave, block
        # The row number keeps suffixes with equal letters in the order they have.
        ranked = np.sort((letters[interleave].astype(np.uint64) << np.uint64(32)) | row)
        order, letter = (ranked & np.uint64(0xFFFFFFFF)).astype(np.int64), ranked >> np.uint64(32)
        interleave, block = places[interleave[order]], block[order]
        new = (letter[1:] != letter[:-1]) | (block[1:] != block[:-1])
        np.cumsum(new, out=block[1:])
        block[0] = 0

    for k, bit in enumerate(f"{depth:b}"):
        if k:
            name = np.empty(size, np.int32)
            name[interleave] = block
            refine(name[jump], jump)
            jump = jump[jump]
        if bit == "1":
            refine(before, longer)
            jump = longer[jump]
    suffixes = np.concatenate(
        [o + b for o, b in zip(orders, np.cumsum([0, *map(len, shards[:-1])]), strict=True)])[interleave]
    return suffixes, np.flatnonzero(np.append(True, block[1:] != block[:-1]))


def repeats_in(pieces: list[bytes], length: int, shard: int) -> list[tuple[int, int, int]]:
    """Spans of repeated strings in runs, of which equal ones are in corpus order: piece, from, to."""
    shards, part, size = [], [], 0
    for k, piece in enumerate(pieces):
        part.append(np.append(np.frombuffer(piece, np.uint8), np.uint8(END)))
        size += len(piece) + 1
        if size >= shard or k == len(pieces) - 1:
            shards.append(np.concatenate(part))
            part, size = [], 0
    while len(shards) > 200:  # the interleave numbers shards by one byte
        shards = [np.concatenate(shards[k : k + 2]) for k in range(0, len(shards), 2)]
    suffixes, blocks = merged_blocks(shards, length)
    sizes = np.array([len(p) + 1 for p in pieces])
    ends = np.cumsum(sizes)
    whole = np.repeat(ends - length, sizes) > np.arange(ends[-1])  # a string of full length starts here
    # Places follow the corpus order, so a block's smallest place is the first occurrence.
    first = np.repeat(np.minimum.reduceat(suffixes, blocks), np.diff(np.append(blocks, len(suffixes))))
    repeated = np.zeros(ends[-1] + 1, bool)
    repeated[suffixes] = suffixes > first
    repeated[:-1] &= whole
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated]).astype(np.int8)))
    piece = np.searchsorted(ends, edges[::2], "right")
    base = (ends - sizes)[piece]
    return list(zip(piece.tolist(), (edges[::2] - base).tolist(), (edges[1::2] - base + length - 1).tolist(),
                    strict=True))


def drop_repeats(docs: DataFrame, how: SuffixSettings = SuffixSettings()) -> DataFrame:
    """Remove every byte covered by a string of ``how.length`` bytes that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further left in the same one.  Strings
    are judged on the input, overlaps count, and no match crosses documents.  ``docs`` has an
    integer doc_id and text; other columns are ignored; a null text is empty.  Returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the remaining bytes,
    which may cut a character).  Rows that repeat a doc_id count as one document.
    """
    length, shard = how.length, how.shard
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    by_key = Window.partitionBy("key").orderBy("digest", "doc_id", "start")
    same = (F.lag("digest").over(by_key) == F.col("digest"))
    again = F.coalesce(same & ((F.lag("doc_id").over(by_key) != F.col("doc_id"))
                               | (F.lag("start").over(by_key) != F.col("start"))), F.lit(False))
    every = Window.partitionBy("key")
    judged = find_runs(docs, how).withColumn("again", again).withColumn(
        "mixed", F.min("digest").over(every) != F.max("digest").over(every)).withColumn(
        "hot", F.sum(F.when(~F.col("again"), F.col("strings") + length - 1)).over(every) > how.hot).filter(
        "again or mixed or loops")
    runs = staged(judged.groupBy("doc_id").agg(F.collect_set(F.struct(
        "start", (F.col("strings") + length - 1).alias("size"), "again", "hot", "key")).alias("runs")), "runs")
    waiting = F.filter("runs", lambda r: ~r["again"] & ~r["hot"])
    crowded = F.filter("runs", lambda r: ~r["again"] & r["hot"])
    total, any_hot = runs.select(F.sum(F.aggregate(waiting, F.lit(0).cast("long"), lambda s, r: s + r["size"])),
                                 F.max(F.size(crowded) > 0)).first()
    parts = max(1, (total or 0) // how.task)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*batch.columns, strict=True):
                if found.is_valid and len(found):
                    data = text.as_py().encode()
                    rows += [(r["key"], doc_id.as_py(), r["start"], data[r["start"] : r["start"] + r["size"]])
                             for r in found.as_py()]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("key", "doc_id", "start", "piece"), r, strict=True)) for r in rows],
                pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("piece", pa.binary())]))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, found in zip(*batch.columns, strict=True):
                data = text.as_py().encode()
                for r in found.as_py():
                    for a in range(r["start"], end := r["start"] + r["size"] - length + 1, 100_000):
                        places = range(a, min(a + 100_000, end))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([xxhash.xxh3_128_digest(data[k : k + length]) for k in places], pa.binary()),
                             pa.array([doc_id.as_py()] * len(places), pa.int64()), pa.array(places, pa.int32())],
                            names=["string", "doc_id", "start"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by key, then in corpus order. Keys are compared together until they fill a shard.
        places, texts, size, last = [], [], 0, None
        for batch in batches:
            for key, *place, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= shard and key != last:
                    yield spans_of(places, texts)
                    places, texts, size = [], [], 0
                if key != last or place != places[-1]:  # a repeated row has the same place
                    places.append(place)
                    texts.append(text)
                    size += len(text)
                last = key
        if texts:
            yield spans_of(places, texts)

    def spans_of(places: list[list[int]], texts: list[bytes]) -> pa.RecordBatch:
        spans = repeats_in(texts, length, shard)
        return pa.RecordBatch.from_arrays(
            [pa.array([places[k][0] for k, _, _ in spans], pa.int64()),
             pa.array([places[k][1] + a for k, a, _ in spans], pa.int32()),
             pa.array([places[k][1] + b for k, _, b in spans], pa.int32())], names=["doc_id", "first", "last"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                ids, texts, spans = (c[a : a + 1000].to_pylist() for c in batch.columns)
                rows = []
                for doc_id, text, found in zip(ids, texts, spans, strict=True):
                    data, kept, at, removed, number = text.encode(), [], 0, 0, 0
                    for s in sorted(found or [], key=lambda s: (s["first"], s["last"])):
                        if s["first"] > at or not number:
                            kept.append(data[at : s["first"]])
                            number, at = number + 1, s["first"]
                        removed += max(0, s["last"] - at)
                        at = max(at, s["last"])
                    left = b"".join([*kept, data[at:]])
                    rows.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": removed, "n_spans": number,
                                 "kept_sha256": hashlib.sha256(left).hexdigest(), "kept": left})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                    ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())]))

    # Both joins read the same exchange of the texts, so these move once.
    found = (
        docs.join(runs.select("doc_id", waiting.alias("runs")), "doc_id", "left")
        .mapInArrow(pieces, "key long, doc_id long, start int, piece binary")
        .repartition(parts, "key").sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(merge, "doc_id long, first int, last int"))
    known = runs.select("doc_id", F.explode(F.filter("runs", lambda r: r["again"])).alias("r")).select(
        "doc_id", F.col("r.start").alias("first"), (F.col("r.start") + F.col("r.size")).alias("last"))
    if any_hot:
        single = staged(docs.join(runs.select("doc_id", crowded.alias("runs")).filter(F.size("runs") > 0), "doc_id")
                        .mapInArrow(strings, "string binary, doc_id long, start int"), "strings")
        place = F.struct("doc_id", "start")
        firsts = single.groupBy("string").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).filter(
            "earliest < latest")
        # Repeats that start at consecutive places have the same difference to their rank: they are one span.
        rank = F.dense_rank().over(Window.partitionBy("doc_id").orderBy("start"))
        known = known.union(
            single.join(firsts, "string").filter(place > F.col("earliest"))
            .select("doc_id", "start", (F.col("start") - rank).alias("span")).groupBy("doc_id", "span")
            .agg(F.min("start").alias("first"), (F.max("start") + length).alias("last")).drop("span"))
    spans = found.union(known).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return docs.join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings does to every document."""
    return drop_repeats(table(spark, data_dir, "documents")).drop("kept")
