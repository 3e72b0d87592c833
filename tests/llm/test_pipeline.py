"""The whole chain of corpus steps on a small made-up corpus."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from trackfold.llm import packing


def text(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n)).capitalize() + "."


def test_bad_copied_and_leaked_documents_go_and_the_rest_is_packed(spark, tmp_path):
    draw = random.Random(2)
    good = [text(draw, 120) for _ in range(60)]
    bad = ["$$ CLICK!!! 000 " * 30 + str(k) for k in range(40)]  # made-up junk
    passage = text(draw, 30)
    rows = [(k, t, f"s{k % 2}") for k, t in enumerate(good + bad)]
    rows += [(200, good[0], "s0"), (201, good[1] + " more", "s1"), (202, good[2] + " " + passage + " " + text(draw, 90), "s0"),
             (203, text(draw, 60) + passage + text(draw, 60), "s1"), (204, None, None), (205, "", "s0")]
    # Columns named like those that the steps add.
    docs = spark.createDataFrame([(*r, 0.5, "x", 7) for r in rows],
                                 "doc_id long, text string, source string, score double, label string, predicted int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, int(k < 60), 0) for k in range(100)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage), (2, "a b"), (3, None)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    ids = {r["doc_id"] for r in kept.collect()}
    assert ids >= set(range(60)) and not ids & {*range(60, 100), 200, 201, 202, 203}

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {i for r in packed for i in r["doc_ids"]} <= ids
    names = {i: t for t, i in packing.load_ranks(packing.default_vocabulary()).items()}
    words = b"".join(names.get(i, b"\n") for r in packed for i in np.frombuffer(bytes(r["input_ids"]), "<i4").tolist())
    assert sum(t.encode() in words for t in good) > 40


def test_an_empty_corpus_passes_through(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string, source string"), ("labels", "doc_id long, quality int"),
                         ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
