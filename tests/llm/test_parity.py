"""The parity-sketch join against comparing all pairs of texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from trackfold.llm.arrays import mix
from trackfold.llm.parity import JoinSettings, part_keys, similarity_join


def shingle_set(text: str | None, n: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def components(rows: list[tuple], how: JoinSettings) -> list[tuple]:
    sets = [(i, shingle_set(t, how.words)) for i, t in rows]
    root = {i: i for i, _ in sets}
    for k, (a, one) in enumerate(sets):
        for b, other in sets[:k]:
            if one and root[a] != root[b] and 100 * len(one & other) >= how.percent * len(one | other):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return [(i, len(s), root[i]) for i, s in sets]


def edited(draw: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        k = draw.randrange(len(words))
        words[k : k + draw.randint(0, 2)] = [f"new{draw.randrange(10**6)}"] * draw.randint(0, 2)
    return words


@pytest.mark.parametrize("how", [JoinSettings(), JoinSettings(words=2, percent=70, crowd=3, cell=5)])
def test_components_equal_brute_force(spark, how):
    """Chains of edited copies near the limit, common passages, copies, and odd rows."""
    draw = random.Random(how.words)
    passage = [f"common{k}" for k in range(60)]
    rows = []
    for _ in range(45):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([3, 5, 8, 9, 12, 20, 60, 150, 400]))]
        for _ in range(draw.randint(1, 9)):
            rows.append(" ".join(words))
            words = edited(draw, words, draw.randint(0, 1 + len(words) // 50)) or ["x"]
    rows += [" ".join([f"a{k}x{j}" for j in range(90)] + passage) for k in range(40)]  # alike, not similar
    rows += [" ".join(edited(draw, passage * 3, 4)) for _ in range(30)]
    rows += [None, "", " \n", "one", "ONE", "one  two", "é É", rows[0].upper(), "y z " * 30_000]
    rows = [(7 * k, t) for k, t in enumerate(rows)]
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "doc_id long, text string, key int, node string")
    got = similarity_join(docs, how).collect()
    assert sorted(tuple(r) for r in got) == sorted(components(rows, how))


def test_every_similar_pair_shares_a_part():
    """Sets of all sizes with as many differences as are allowed."""
    draw, how = np.random.default_rng(5), JoinSettings()
    size, hashes = [], []
    for k in range(3000):
        n = int(draw.integers(6, 40)) if k % 10 else int(draw.integers(40, 3000))
        one = mix(draw.integers(0, 2**62, 2 * n).astype(np.uint64))
        away = (how.differing(2 * n) // 2) if k % 2 else 0  # replaced shingles, or else ones that are missing
        missing = 0 if k % 2 else n - -(-n * how.percent // 100)
        size += [n, n - missing]
        hashes += [one[:n], one[away : away + n - missing]]
    text, key, *_ = part_keys(np.array(size), np.concatenate(hashes), how)
    parts = [set() for _ in size]
    for t, k in zip(text.tolist(), key.tolist(), strict=True):
        parts[t].add(k)
    assert all(parts[k] & parts[k + 1] for k in range(0, len(size), 2))


def test_rows_without_an_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (2, "a b c d e"), (2, "a b c d e"), (3, None)], "doc_id long, text string")
    assert sorted(map(str, similarity_join(docs).collect())) == [
        "Row(doc_id=2, n_shingles=2, component_id=2)"] * 2 + [
        "Row(doc_id=3, n_shingles=0, component_id=3)", "Row(doc_id=None, n_shingles=2, component_id=None)"]
    assert similarity_join(docs.limit(0)).count() == 0
