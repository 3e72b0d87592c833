"""Benchmark passages in training documents, by q-gram counting and banded alignment.

A passage of m characters that occurs with at most e edits shares at least
m + 1 - q (e + 1) of its q-grams with the document, all within e diagonals of each other
(the q-gram lemma).  So shared q-grams are counted in overlapping bands of diagonals;
only regions that reach the bound are aligned, and only alignments within the budget count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.llm.arrays import byte_grams, plain_bytes, text_slices
from trackfold.llm.staged import table


@dataclass(frozen=True)
class LeakSettings:
    """What counts as a leaked passage."""

    q: int = 12  # characters per q-gram; passages too short for their edits have shorter ones
    short: int = 8  # characters of those; passages of fewer than ``q`` characters must occur word for word
    edits: float = 0.05  # edits allowed per character of the passage
    block: int = 10_000  # benchmark items searched for in one pass over the documents


FILTER_BITS = 22


class PassageIndex:
    """The q-grams of a block of benchmark passages, ready to be looked up in document bytes."""

    def __init__(self, items: list[tuple[int, bytes]], q: int, edits: float):
        self.q = q
        self.ids, self.texts = [i for i, _ in items], [t for _, t in items]
        self.budget = np.array([int(len(t) * edits) for t in self.texts], np.int64)
        self.length = np.array([len(t) for t in self.texts], np.int64)
        self.bound = self.length + 1 - q * (self.budget + 1)
        grams = [byte_grams(np.frombuffer(t, np.uint8), q) for t in self.texts]
        all_grams = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        at = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.empty(0, np.int64)
        order = np.argsort(all_grams, kind="stable")
        self.item, self.at = item[order], at[order]
        self.keys, first = np.unique(all_grams[order], return_index=True)
        self.first = np.append(first, len(all_grams))
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def regions(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Regions that meet the q-gram bound: text, passage, first and last diagonal (relative to the text)."""
        grams = byte_grams(data, self.q)
        place = np.flatnonzero(self.filter[grams >> np.uint64(64 - FILTER_BITS)])
        key = np.minimum(np.searchsorted(self.keys, grams[place]), max(len(self.keys) - 1, 0))
        found = self.keys[key] == grams[place] if len(self.keys) else np.zeros(len(place), bool)
        place, key = place[found], key[found]
        text = np.searchsorted(offsets, place, "right") - 1
        inside = place + self.q <= offsets[text + 1]
        place, key, text = place[inside], key[inside], text[inside]
        times = self.first[key + 1] - self.first[key]
        entry = np.repeat(self.first[key] - np.cumsum(times) + times, times) + np.arange(times.sum())
        place, text = np.repeat(place - offsets[text], times), np.repeat(text, times)
        item = self.item[entry]
        step = self.budget[item] + 1
        band = (place - self.at[entry] + self.length[item]) // step  # not negative
        # Bands are two steps wide and start at every step, so any e + 1 diagonals lie within one band.
        keys = np.stack([np.tile(text, 2), np.tile(item, 2), np.concatenate([band, band - 1])])
        order = np.lexsort(keys[::-1])
        keys = keys[:, order]
        if not keys.shape[1]:
            return []
        new = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))
        count = np.diff(np.append(new, keys.shape[1]))
        hit = new[count >= self.bound[keys[1, new]]]
        out: list[tuple[int, int, int, int]] = []
        for t, i, b in keys[:, hit].T.tolist():
            low = b * int(self.budget[i] + 1) - int(self.length[i])
            high = low + 2 * int(self.budget[i] + 1) - 1
            if out and out[-1][:2] == (t, i) and low <= out[-1][3] + 1:
                out[-1] = (t, i, out[-1][2], high)
            else:
                out.append((t, i, low, high))
        return out


def align(passage: bytes, text: bytes, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """The best alignment of the whole passage within diagonals low..high of the text: start, end, edits.

    None if it needs more than ``budget`` edits.  Memory is one row of the band.
    """
    at = text.find(passage, max(0, low), min(len(text), high + len(passage) + 1))
    if at >= 0:
        return at, at + len(passage), 0
    low, high = low - budget, high + budget
    width = high - low + 1
    ramp = np.arange(width)
    padded = np.zeros(width + len(passage) + 1, np.uint8)
    a, b = max(low, 0), min(len(text), high + len(passage))
    padded[a - low : b - low] = np.frombuffer(text, np.uint8)[a:b]
    big = len(passage) + 1
    ends = low + ramp  # the text position reached by column j before row i is ends + i
    cost = np.where((ends >= 0) & (ends <= len(text)), 0, big)
    start = ends.copy()
    for i, letter in enumerate(passage):
        step = cost + (padded[i : i + width] != letter)
        down = np.append(cost[1:] + 1, big)  # a passage letter missing from the text
        from_down = down < step
        step, start = np.where(from_down, down, step), np.where(from_down, np.append(start[1:], 0), start)
        # Extra text letters: the cheapest column to the left, plus one edit per column.
        code = (step - ramp) * (2 * width) + (width - ramp)
        best = width - np.minimum.accumulate(code) % (2 * width)
        cost, start = step[best] + ramp - best, start[best]
    valid = ends + len(passage)
    cost = np.where((valid >= 0) & (valid <= len(text)), cost, big)
    j = int(cost.argmin())
    return (int(start[j]), int(valid[j]), int(cost[j])) if cost[j] <= budget else None


class Passages:
    """All passages of a block, each searched for in the way that its length allows."""

    def __init__(self, items: list[tuple[int, str]], how: LeakSettings):
        found = []
        for item, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            found.append((item, plain_bytes(data, np.array([0, len(data)]))[0].tobytes().strip()))
        self.whole = [(i, t) for i, t in found if 0 < len(t) < how.q]
        rest = [(i, t) for i, t in found if len(t) >= how.q]
        fits = [len(t) + 1 > how.q * (int(len(t) * how.edits) + 1) for _, t in rest]
        self.indexes = [PassageIndex([r for r, f in zip(rest, fits, strict=True) if f == long], q, how.edits)
                        for long, q in ((True, how.q), (False, how.short))]

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Every passage found: text, item, start and end in the text, edits."""
        for index in self.indexes:
            for t, i, low, high in index.regions(data, offsets) if index.ids else ():
                text = data[offsets[t] : offsets[t + 1]].tobytes()
                if hit := align(index.texts[i], text, low, high, int(index.budget[i])):
                    yield t, index.ids[i], *hit
        plain = data.tobytes() if self.whole else b""
        for item, passage in self.whole:
            at = plain.find(passage)
            while at >= 0:
                end, t = at + len(passage), int(np.searchsorted(offsets, at, "right")) - 1
                first, last = int(offsets[t]), int(offsets[t + 1])
                if end <= last and (at == first or plain[at - 1] == 32) and (end == last or plain[end] == 32):
                    yield t, item, at - first, end - first, 0
                at = plain.find(passage, at + 1)


def find_leaks(docs: DataFrame, benchmark: DataFrame, how: LeakSettings = LeakSettings()) -> DataFrame:
    """Every place where a document repeats a benchmark passage with few edits.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Case, punctuation and spacing don't count.  Returns doc_id, item_id, start and end_at
    (byte offsets in the document's UTF-8 text) and edits; clean documents have no row.
    A passage of fewer than ``how.q`` characters must occur word for word; ordinary text may hold
    it by chance.  Null and empty texts match nothing.  Repeated rows are reported each.

    The documents are read once per block of ``how.block`` benchmark items and never shuffled.
    """
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = max(1, -(-items.count() // how.block))
    sc = docs.sparkSession.sparkContext
    found = None
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text")
        sent = sc.broadcast([(r["item_id"], r["text"]) for r in block.collect()])

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            passages = Passages(sent.value, how)
            for batch in batches:
                rows = []
                for a, _, raw, raw_offsets in text_slices(batch.column(1)):
                    data, offsets, places = plain_bytes(raw, raw_offsets)
                    for t, item, start, end, edits in passages.find(data, offsets):
                        first, last = places[offsets[t] + start], places[offsets[t] + end - 1]
                        rows.append((batch.column(0)[a + t].as_py(), item, int(first - raw_offsets[t]),
                                     int(last - raw_offsets[t]) + 1, edits))
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["doc_id", "item_id", "start", "end_at", "edits"])

        part = given.mapInArrow(run, "doc_id long, item_id long, start long, end_at long, edits long")
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the whole documents table."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
