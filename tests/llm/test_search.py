"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from trackfold.llm.search import SearchSettings, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def rankings(docs: list[tuple], queries: list[tuple], top: int) -> set[tuple]:
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, b in bags if b), sum(sum(b.values()) for _, b in bags)
    out = set()
    for item, text in set(queries):
        scored = []
        for doc_id, bag in bags:
            m = 25 + 75 * sum(bag.values()) * n // max(total, 1)
            score = 0
            for term in terms(text):
                if tf := bag[term]:
                    df = sum(term in b for _, b in bags)
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out |= {(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scored, key=lambda r: r[:2] + (r[2] or 0,))[:top])}
    return out


def test_rankings_equal_brute_force(spark):
    """Ties, copies, null and empty texts, a long text, repeated queries, and columns that clash with the operator's."""
    draw = random.Random(3)
    letters = ["alpha", "Beta", "gamma", "DELTA", "été", "x1", "Öl", "öl", "zeta", "eta", "theta", "iota"]
    docs = [(i, " ".join(draw.choices(letters[: draw.randint(2, 12)], k=draw.randint(1, 40)))) for i in range(300)]
    docs += [(400 + k, docs[7][1]) for k in range(15)] + [(500, None), (501, ""), (502, "?!"), (None, docs[7][1]),
                                                         (503, "alpha rare " * 20_000), (9, docs[9][1])]
    queries = [(k, ", ".join(draw.choices([*letters, "unseen"], k=draw.randint(1, 9)))) for k in range(12)]
    queries += [(20, docs[7][1]), (20, docs[7][1]), (21, None), (22, "unseen"), (23, "RARE rare"), (None, "zeta")]
    frame = spark.createDataFrame([(i, t, 1, "q") for i, t in docs], "doc_id long, text string, score int, terms string")
    items = spark.createDataFrame([(*q, 5) for q in queries], "item_id long, text string, rank int")
    for how in (SearchSettings(), SearchSettings(top=4, tree=50, leaf=3, block=200)):
        got = ranked_search(frame, items, how).collect()
        assert {tuple(r) for r in got} == rankings(docs, queries, how.top) and len(got) == len(set(got))


def test_no_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0
