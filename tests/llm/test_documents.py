"""Duplicates, quality, leaks, mixture and packing on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from trackfold.llm import exact, leaks, lines, mixture, near, packing, quality, suffixes

SCHEMA = "doc_id long, text string, source string, row int"


def prose(seed: int, n: int) -> str:
    """Invented words, a line break after every twelfth."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n)]
    return "".join(w + ("\n" if k % 12 == 11 else " ") for k, w in enumerate(words))


BASE = prose(1, 300)
DOCS = [
    (1, BASE, "a", 0), (2, BASE, "b", 0), (3, BASE.replace(BASE.split()[150], "changed"), "a", 0),
    (4, prose(2, 200), "b", 0), (5, None, None, 0), (6, "", "a", 0), (7, "short", "b", 0), (8, "x" * 200_000, "a", 0),
    (9, prose(3, 60) + BASE[300:1200] + prose(4, 60), "c", 0),
]


@pytest.fixture(scope="module")
def docs(spark):
    # The column "row" clashes with names used inside the operators.
    return spark.createDataFrame(DOCS, SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates_keep_the_largest_id_even_when_hashes_collide(docs):
    for hash_of in (exact.chunk_hash, lambda c, k: F.pmod(exact.chunk_hash(c, k), F.lit(3))):
        got = by_id(exact.exact_duplicates(docs, hash_of))
        assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in got.items() if r["group_size"] > 1} == {
            1: (2, 2, False), 2: (2, 2, True), 5: (6, 2, False), 6: (6, 2, True)}
        assert got[1]["text_sha256"] == hashlib.sha256(BASE.encode()).hexdigest()


def test_texts_that_share_a_chunk_hash_stay_apart(spark):
    """These two made-up texts collide under the hash in use when it starts from its default seed."""
    rows = [(1, "first, a sample."), (2, "uucobevb]~0)6<Fo")]
    got = by_id(exact.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(r["kept"] and r["group_size"] == 1 for r in got.values())


def test_near_duplicates_link_edited_copies_only(docs):
    got = by_id(near.near_duplicates(docs))
    assert {i: r["class_id"] for i, r in got.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9}


def test_near_duplicate_classes_and_their_sizes_equal_brute_force(spark):
    """Invented texts and copies with 0 to 8 changed words, on both sides of the limit, among them copies of copies."""
    rng, rows = random.Random(12), []
    for k in range(25):
        words = prose(400 + k, 150).split()
        for i in range(6):
            for n in range(rng.randrange(9)):
                words[rng.randrange(150)] = f"new{k}x{i}x{n}"
            rows.append((len(rows), " ".join(words)))
            words = words if i % 2 else prose(400 + k, 150).split()
    rows += [(900, None), (901, ""), (902, "two words"), (903, "Two words!"), (None, "alone here")]
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, w in
            ((i, (t or "").lower().replace("!", "").split()) for i, t in rows if i is not None) if w}
    root = {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and root[a] != root[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["class_id"], r["class_size"]) for r in got} == {
        i: (r, 1 if i is None else list(root.values()).count(r)) for i, r in root.items()}
    assert 30 < len(set(root.values())) < 140


def test_near_duplicates_in_a_large_bucket_are_linked_through_any_member(spark):
    """Windows of one text, each similar to its neighbours only; a repeated word puts all in the same buckets."""
    stream = prose(6, 700).split()
    rows = [(k, "la " * 3000 + " ".join(stream[10 * k : 10 * k + 300])) for k in range(40)]
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["class_id"] for r in got.collect()} == {0}


def test_near_duplicates_may_repeat_a_line_often(spark):
    """Pairs of a text and its copy with one more line, written 100 times."""
    rows = [(2 * k + i, prose(200 + k, 300) + i * (prose(300 + k, 10) + "\n") * 100) for k in range(20) for i in (0, 1)]
    got = by_id(near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(r["class_id"] == i - i % 2 for i, r in got.items())


def test_joining_links_equal_brute_force():
    rng = random.Random(8)
    sets = [sorted(rng.sample(range(14), rng.randint(8, 12))) for _ in range(60)]
    cell = near.pa.table({"node": [*range(60)] * 2, "root": [*range(60)] * 2, "seeks": [True] * 60 + [False] * 60,
                          "hashes": near.pa.array(sets * 2, near.pa.list_(near.pa.int32()))})

    def classes(pairs):
        root = list(range(60))
        for a, b in pairs:
            root = [root[a] if r == root[b] else r for r in root]
        return {frozenset(k for k in range(60) if root[k] == r) for r in root}

    near_pairs = [(a, b) for a in range(60) for b in range(a)
                  if len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})]
    found = near.joining_links(cell, 0.8).to_pylist()
    assert classes((r["a"], r["b"]) for r in found) == classes(near_pairs) and len(found) < 60


def test_leaks_are_found_despite_edits_case_and_punctuation(spark, docs):
    passage = " ".join(BASE.split()[100:140])
    items = spark.createDataFrame(
        [(1, passage.upper().replace(" ", ", ")), (2, passage[:50] + "zz" + passage[51:]), (3, prose(9, 40)), (4, None)],
        "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in leaks.find_leaks(docs, items).collect()}
    assert {(d, i) for d, i, _ in found} >= {(1, 1), (2, 1), (3, 1), (1, 2)}
    assert {d for d, _, _ in found} <= {1, 2, 3, 9} and all(i in (1, 2) for _, i, _ in found)


def test_short_passages_are_found(spark):
    """A few letters, one edit in 22 characters, and words that only look alike; all made up."""
    items = [(1, "No!"), (2, "it was"), (3, "nineteen letters ok"), (4, "twenty two letters, ok"), (5, "tea")]
    texts = [(1, "no"), (2, "Said: no, it was."), (3, "nono it wasp"), (4, "say nineteen letters ok now"),
             (5, "so twenty twu letters ok"), (6, "steam tea"), (7, None), (8, "tea")]
    found = leaks.find_leaks(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1),
                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {
        (1, 1, 0), (2, 1, 0), (2, 2, 0), (4, 3, 0), (5, 4, 1), (6, 5, 0), (8, 5, 0)}
    assert all(texts[r["doc_id"] - 1][1][r["start"] : r["end_at"]].strip(",.").lower() for r in found)


def test_repeated_strings_match_brute_force(docs):
    check_repeated_strings(by_id(suffixes.drop_repeats(docs)), DOCS)


def test_repeated_strings_of_a_passage_in_many_surroundings_match_brute_force(spark, docs):
    """The runs at the passage's edges differ in every text and are too many for one task."""
    rows = DOCS + [(20 + k, prose(20 + k, 30) + BASE[500:700] + prose(90 + k, 30), "a", 0) for k in range(40)]
    got = suffixes.drop_repeats(spark.createDataFrame(rows, SCHEMA), suffixes.SuffixSettings(hot=1000))
    check_repeated_strings(by_id(got), rows)


def check_repeated_strings(got, rows):
    seen = set()
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        assert got[doc_id]["n_removed"] == gone.sum()
        assert bytes(got[doc_id]["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes()


def test_merging_shards_equals_one_shard():
    rng = random.Random(4)
    pieces = [bytes(rng.choices(b"ab", k=rng.randint(8, 50))) for _ in range(30)]
    assert sorted(suffixes.repeats_in(pieces, 8, 1 << 20)) == sorted(suffixes.repeats_in(pieces, 8, 60))


def test_repeats_in_repetitive_pieces_match_brute_force():
    """Made-up pieces of few letters, doubled and overlapping, compared in one shard and in many."""
    draw = random.Random(5)
    for length in (40, 64, 100) * 8:
        base = ["".join(draw.choices("ab", k=300)).encode() for _ in range(2)] + [b"a" * 300]
        pieces = [draw.choice(base)[draw.randint(0, 90) : draw.randint(200, 300)] * draw.randint(1, 2) for _ in range(8)]
        seen, want = set(), set()
        for k, piece in enumerate(pieces):
            for i in range(len(piece) - length + 1):
                if piece[i : i + length] in seen:
                    want |= {(k, j) for j in range(i, i + length)}
                seen.add(piece[i : i + length])
        for shard in (300, 1 << 18):
            assert {(k, j) for k, a, b in suffixes.repeats_in(pieces, length, shard) for j in range(a, b)} == want


def test_repeated_passages_of_lines_leave_the_first_occurrence(spark, docs):
    """Whole copies, and short passages of 2 to 5 lines in ever new surroundings, against brute force."""
    passages = [[f"line {k} of passage {n}" for k in range(n)] for n in (2, 3, 4, 5)]
    more = [(20 + i, "\n".join([f"before {i}", *passages[i % 4], f"after {i}", "a line alone"]), "a", 0) for i in range(12)]
    got = by_id(lines.drop_repeated_chunks(docs.union(spark.createDataFrame(more, SCHEMA))))
    assert got[1]["text"] == BASE and got[5]["text"] is None and got[4]["removed_lines"] == 0
    assert got[2]["text"] == "" and got[2]["removed_lines"] == got[2]["n_lines"] == BASE.count("\n") + 1
    seen = set()
    for doc_id, text, *_ in DOCS + more:
        rows, gone = (text or "").split("\n"), set()
        for k in range(len(rows) - 1):
            if (rows[k], rows[k + 1]) in seen:
                gone |= {k, k + 1}
            seen.add((rows[k], rows[k + 1]))
        assert got[doc_id]["removed_lines"] == len(gone)
        assert (got[doc_id]["text"] or "") == "\n".join(r for k, r in enumerate(rows) if k not in gone)
    assert all(got[24 + i]["text"] == f"before {4 + i}\nafter {4 + i}\na line alone" for i in range(8))


@pytest.mark.parametrize("how", [lines.LineSettings(), lines.LineSettings(least=3, spacing=2, longest=5)])
def test_chunks_of_lines_equal_brute_force(spark, how):
    """Texts of few different lines, with long copied parts, one line repeated often, and ids that are null or repeat."""
    rng = random.Random(5)
    words = [f"line {k}" for k in range(40)]
    shared = [rng.choice(words) for _ in range(60)]
    rows = [(90, "same\n" * 300), (91, "same\n" * 200), (None, "\n".join(shared[:9])), (5, "a\nb\nc\nd"), (5, "x\ny\nz\nv")]
    for i in range(60, 0, -1):
        start = rng.randrange(50)
        own = [f"{i} {rng.choice(words)}" for _ in range(rng.randrange(6))]
        rows.append((10 + i, "\n".join([*own, *shared[start : start + rng.randrange(20)], *own[:2], rng.choice(words)])))
    got = {(r["doc_id"], r["text"], r["removed_lines"]) for r in lines.drop_repeated_chunks(
        spark.createDataFrame(rows, "doc_id long, text string"), how).collect()}
    seen, want = set(), set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        cut, gone = text.split("\n"), set()
        for k in range(len(cut) - how.least + 1):
            window = tuple(cut[k : k + how.least])
            if window in seen:
                gone |= set(range(k, k + how.least))
            seen.add(window)
        want.add((doc_id, "\n".join(line for k, line in enumerate(cut) if k not in gone), len(gone)))
    assert got == want


def test_mixture_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 37), f"s{i % 4}" if i % 5 else None, 0) for i in range(800)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixture.plan_mixture(docs, mixture.cycled_weights(docs))
    targets = {r["source"]: r["target"] for r in plan.collect()}
    taken = {r["source"]: r["n"] for r in mixture.mixed(docs, mixture.cycled_weights(docs)).groupBy("source").agg(
        F.sum(mixture.word_count(F.col("text"))).alias("n")).collect()}
    assert sum(targets.values()) == pytest.approx(sum(1 + i % 37 for i in range(800)))
    assert all(taken[s] == pytest.approx(t, abs=10) for s, t in targets.items())


def test_packing_gives_every_text_back(docs):
    import tiktoken

    vocabulary = packing.default_vocabulary()
    coder = tiktoken.Encoding("test", pat_str=packing.SPLIT, mergeable_ranks=packing.load_ranks(vocabulary),
                              special_tokens={})
    how = packing.PackSettings(length=256)
    parts: dict[int, dict[int, list[int]]] = {}
    for r in packing.pack_tokens(docs, vocabulary, how).collect():
        ids, places = (np.frombuffer(bytes(r[c]), "<i4") for c in ("input_ids", "position_ids"))
        assert len(ids) == 256
        for doc_id, start, a, b in zip(r["doc_ids"], r["starts"], r["cu_seqlens"], r["cu_seqlens"][1:], strict=False):
            assert places[a:b].tolist() == list(range(b - a))
            parts.setdefault(doc_id, {})[start] = ids[a:b].tolist()
    for doc_id, text, *_ in DOCS:
        ids = [i for _, part in sorted(parts[doc_id].items()) for i in part]
        assert ids[-1] == how.end and coder.decode(ids[:-1]) == (text or "")


def test_packing_keeps_units_apart_that_defeat_polynomial_hashes(spark):
    """A Thue-Morse string and its mirror: any polynomial hash modulo 2**64 takes them for equal."""
    bits = [bin(k).count("1") % 2 for k in range(1024)]
    rows = [(i, "".join("ab"[b ^ i] for b in bits)) for i in (0, 1)]
    vocabulary = packing.default_vocabulary()
    texts = {t: i for i, t in packing.load_ranks(vocabulary).items()}
    (packed,) = packing.pack_tokens(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), vocabulary).collect()
    ids, ends = np.frombuffer(bytes(packed["input_ids"]), "<i4"), packed["cu_seqlens"]
    for doc_id, a, b in zip(packed["doc_ids"], ends, ends[1:], strict=False):
        assert b"".join(texts[i] for i in ids[a : b - 1].tolist()).decode() == rows[doc_id][1]


def test_packing_survives_a_shared_hash(monkeypatch):
    data = np.frombuffer(b"one two three one", np.uint8)
    coder = packing.UnitCoder(packing.load_ranks(packing.default_vocabulary()))
    want = coder.encode(data, np.array([0, len(data)]))[0].tolist()
    monkeypatch.setattr(packing, "span_hashes", lambda data, starts, ends: np.zeros(len(starts), np.uint64))
    assert coder.encode(data, np.array([0, len(data)]))[0].tolist() == want


def test_quality_ignores_other_columns_of_the_documents(spark):
    docs = spark.createDataFrame([(k, f"text {k}", "x", 0.5) for k in range(9)], "doc_id long, text string, label string, score double")
    assert len(quality.train(docs, docs.selectExpr("doc_id", "doc_id % 2 as label"))) > 1


def test_quality_is_learned_and_scores_empty_texts(spark, data_root):
    got = quality.quality_scores(spark, f"{data_root}/sf0.01").join(
        spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id").filter("held_out")
    assert got.filter("predicted = quality").count() / got.count() > 0.9
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    scores = [r["score"] for r in quality.score(odd, np.zeros((1 << 10) + 1), ["doc_id"]).collect()]
    assert scores == [0.5, 0.5]


def test_training_reads_the_documents_in_parallel(spark, tmp_path):
    def mark(batches):
        (tmp_path / str(TaskContext.get().partitionId())).touch()
        yield from batches

    docs = spark.createDataFrame([(k, f"text {k}") for k in range(40)], "doc_id long, text string").repartition(4)
    quality.train(docs.mapInArrow(mark, docs.schema), docs.selectExpr("doc_id", "doc_id % 2 as label"))
    assert len(list(tmp_path.iterdir())) == 4


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    for df in (exact.exact_duplicates(none), near.near_duplicates(none), leaks.find_leaks(none, items),
               suffixes.drop_repeats(none), lines.drop_repeated_chunks(none),
               mixture.mixed(none, mixture.cycled_weights(none)),
               packing.pack_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))):
        assert df.count() == 0
