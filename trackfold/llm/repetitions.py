"""Runs of words that repeat themselves, caught as the words arrive.

Every completed block of 2**k words that begins at a multiple of 2**k becomes a *catcher*:
it waits for its words to come again within a narrow range of distances, which grows with k.
A word that is appended completes one suffix of 2**k words per level, and only one catcher
of the level can be at the right distance, so a word costs one comparison of hashes a level,
however long the periods.  A suffix that is caught is a square; squares of one distance in
neighbouring blocks merge into a run, whose two ends are then compared word by word.  The
comparisons of all words of a batch are made together, level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.llm.arrays import PRIME, VISIBLE_BYTES, mix, span_hashes, text_slices, word_spans


@dataclass(frozen=True)
class RunSettings:
    """What counts as a run."""

    length: int = 6  # words, at least
    times: int = 4  # the period fits in so often, at least; 3 or more


def nearest_distance(block: int, times: int) -> int:
    """The least period whose runs surely hold a whole aligned block of this size and its next copy."""
    return -(-(2 * block - 1) // (times - 1))


def catches(words: np.ndarray, longest: int, how: RunSettings) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every level its block size, and the catchers and distances of all suffixes caught."""
    block, hashes = 1, words
    while (low := nearest_distance(block, how.times)) * how.times <= longest:
        far = nearest_distance(2 * block, how.times)
        suffix = np.arange(low, len(hashes))
        catcher = (suffix - low) & -block
        caught = hashes[suffix] == hashes[catcher]
        caught &= suffix - catcher < far
        yield block, catcher[caught], (suffix - catcher)[caught]
        hashes = mix(hashes[: len(hashes) - block] * np.uint64(PRIME) + hashes[block:])
        block *= 2


def find_runs(words: np.ndarray, longest: int, how: RunSettings = RunSettings()) -> np.ndarray:
    """All runs in a sequence of word hashes: rows of start, length and period, by start, then period.

    ``longest`` bounds the length of a run.
    """
    reach = np.zeros(len(words), np.int64)  # where the run over a word ends, of those found so far
    period = np.ones(len(words), np.int64)
    runs = []
    for block, catcher, distance in catches(words, longest, how):
        # Multiples of a known run's period tell nothing new.
        new = (reach[catcher] < catcher + block + distance) | (distance % period[catcher] > 0)
        catcher, distance = catcher[new], distance[new]
        order = np.lexsort((catcher, distance))
        catcher, distance = catcher[order], distance[order]
        head = np.flatnonzero(np.append(True, (np.diff(distance) > 0) | (np.diff(catcher) != block))[: len(catcher)])
        blocks = np.diff(np.append(head, len(catcher)))
        q = distance[head]
        enough = blocks >= (np.maximum(how.length, how.times * q) - block - q + 1) // block
        for a, n, q in zip(catcher[head][enough].tolist(), blocks[enough].tolist(), q[enough].tolist(), strict=True):
            b = a + n * block  # words a to b equal those q later; the next block on either side has one that doesn't
            if reach[a] >= b + q and q % period[a] == 0:
                continue
            left = max(a - block, 0)
            other = np.flatnonzero(words[left:a] != words[left + q : a + q])
            start = left + int(other[-1]) + 1 if len(other) else left
            right = min(b + block, len(words) - q)
            other = np.flatnonzero(words[b:right] != words[b + q : right + q])
            end = (b + int(other[0]) if len(other) else right) + q
            if end - start >= max(how.length, how.times * q):
                runs.append((start, end - start, q))
                wider = np.flatnonzero(reach[start:end] < end) + start
                reach[wider], period[wider] = end, q
    found = np.array(runs, np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repeated_runs(docs: DataFrame, how: RunSettings = RunSettings()) -> DataFrame:
    """The runs of every text, and the text without their repetitions: doc_id, n_words, runs, text.

    ``docs`` has an integer doc_id and text; other columns are ignored.  Words are what stands
    between white space.  A run is a stretch of words whose smallest period fits in at least
    ``how.times`` times, of at least ``how.length`` words, which no neighbouring word extends.
    ``runs`` has start (word number from 0), length and period of each, by start, then period.  ``text``
    joins by one space the words that no run contains after its first period.

    A null text counts as empty and has no words.  Repeated rows are returned each.  Texts are
    never shuffled or cut; a task needs about ten bytes per byte of its longest text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(1)):
                starts, ends, bounds = word_spans(data, offsets, VISIBLE_BYTES)
                counts = np.diff(bounds)
                # A mark of its own after each text keeps runs within texts.
                first = bounds[:-1] + np.arange(b - a)
                words = np.empty(len(starts) + b - a, np.uint64)
                words[first + counts] = mix(np.arange(b - a, dtype=np.uint64))
                text = np.repeat(np.arange(b - a), counts)
                words[np.arange(len(starts)) + text] = span_hashes(data, starts, ends)
                runs = find_runs(words, int(counts.max(initial=0)), how)
                of = np.searchsorted(first, runs[:, 0], "right") - 1
                # Words after the first period of a run are left out.
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                kept = np.flatnonzero(np.cumsum(change)[np.arange(len(starts)) + text] == 0)
                plain, shown = data.copy(), np.zeros(len(data) + 1, np.int8)
                gap = starts[kept[1:][text[kept[1:]] == text[kept[:-1]]]] - 1  # the space before a word, but a text's first
                plain[gap] = 32
                shown[starts[kept]] = 1
                shown[ends[kept]] -= 1
                shown = np.cumsum(shown, dtype=np.int8)[:-1].astype(bool)
                shown[gap] = True
                cuts = np.append(0, np.cumsum(shown))[offsets].astype(np.int32)
                numbers = [pa.array(c) for c in (runs[:, 0] - first[of], runs[:, 1], runs[:, 2])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(counts),
                     pa.ListArray.from_arrays(np.searchsorted(of, np.arange(b - a + 1)).astype(np.int32),
                                              pa.StructArray.from_arrays(numbers, ["start", "length", "period"])),
                     pa.Array.from_buffers(pa.string(), b - a, [None, pa.py_buffer(cuts), pa.py_buffer(plain[shown])])],
                    names=["doc_id", "n_words", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")


def run_digests(docs: DataFrame, how: RunSettings = RunSettings()) -> DataFrame:
    """What repeats most in each document, and digests of all its runs and of the shortened text.

    Returns doc_id, n_runs; start, length, period and exponent_milli (1000 * length / period) of the run that repeats
    most often, of equal ones the earliest, or null; runs_sha256 and collapsed_sha256.
    """
    # Lengths below 90 million words give different quotients whenever the fractions differ.
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    return repeated_runs(docs, how).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
