"""Runs of repeated words against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from trackfold.llm.arrays import mix
from trackfold.llm.repetitions import RunSettings, find_runs, repeated_runs, run_digests


def runs_of(words: list, length: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """All runs by comparing every word with that each distance later."""
    found, n = [], len(words)
    for q in range(1, n // times + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            run = words[i : j + q]
            if j > i and len(run) >= max(length, times * q) and not any(
                    run[p:] == run[:-p] for p in range(1, q)):
                found.append((i, len(run), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("times", [3, 4, 5])
def test_runs_equal_brute_force(times):
    draw = random.Random(times)
    for length in (1, 6, 9) * 150:
        words = []
        for _ in range(draw.randint(0, 5)):
            block = [draw.randrange(draw.randint(1, 4)) for _ in range(draw.randint(1, 12))]
            words += (block * 7)[: draw.randint(1, 60)]
        got = find_runs(mix(np.array(words, np.uint64)), len(words), RunSettings(length, times))
        assert [tuple(r) for r in got.tolist()] == runs_of(words, length, times)


def test_texts_of_a_batch_are_kept_apart(spark):
    """Null, empty, very long, repeated and periodic texts, some next to one that goes on with their words."""
    rows = [(1, "a b " * 3), (2, "a b " * 3), (3, None), (4, ""), (5, " \n"), (6, "ha " * 5 + "été  ha\tha\nha ha ha ha"),
            (6, "ha " * 5), (7, "x y z w " * 20_000 + "end"), (8, "one two\tthree\n" * 4 + "A a A a A a A a"), (None, "no " * 9)]
    docs = spark.createDataFrame([(i, t, 0, "s") for i, t in rows], "doc_id long, text string, runs int, n_words string")
    got = repeated_runs(docs.coalesce(1)).collect()
    digests = run_digests(docs.coalesce(1)).collect()
    for (doc_id, text), row, digest in zip(rows, got, digests, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words) if len(words) < 1000 else [(0, 80_000, 4)]
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        plain = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (row["doc_id"], row["n_words"], [tuple(r) for r in row["runs"]], row["text"]) == (
            doc_id, len(words), runs, plain)
        start, length, period = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert tuple(digest) == (
            doc_id, len(runs), start, length, period, length and 1000 * length // period,
            hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest(),
            hashlib.sha256(plain.encode()).hexdigest())


def test_no_documents(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
