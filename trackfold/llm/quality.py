"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Texts become counts of hashed tokens: words, word pairs, and the same for word *shapes*
(letter case, length, digits, attached symbols, repetition), so that damage such as
symbol litter, shouting or stuck words shows even in words never seen in training.
The sequential training runs in one task on a bounded sample of labelled rows; scoring
runs over all documents, with the small weight vector sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.llm.arrays import PRIME, mix, span_hashes, text_slices, word_ngrams, word_spans
from trackfold.llm.staged import table

#: Byte classes: 0 space, 1 lower case and non-ASCII letters, 2 upper case, 3 digits, 4 symbols.
BYTE_CLASSES = np.array([0 if c <= 32 else 3 if chr(c).isdigit() else 2 if chr(c).isupper() and c < 128
                         else 1 if c >= 128 or chr(c).isalpha() else 4 for c in range(256)], np.uint8)


@dataclass(frozen=True)
class Trainer:
    """Settings of the classifier."""

    bits: int = 18  # the weight vector has 2**bits entries
    max_rows: int = 20_000  # about so many labelled rows are used for training
    epochs: int = 3
    alpha: float = 0.3  # learning rate
    beta: float = 1.0
    l1: float = 1e-4
    l2: float = 1e-4


def features(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-gram features of texts given as bytes: text of each feature, its index, its value.

    Values are square roots of each feature's share in its text, so that long and short texts compare.
    """
    kinds = BYTE_CLASSES[data]
    starts, ends, bounds = word_spans(data, offsets, BYTE_CLASSES > 0)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    sums = {k: np.add.reduceat((kinds == k).astype(np.int64), starts) for k in (1, 2, 3, 4)}
    word = span_hashes(data, starts, ends)
    again = np.zeros(len(word), np.uint64)
    again[1:] = word[1:] == word[:-1]
    log_len = np.log2(sums[1] + sums[2] + 1).astype(np.uint64)
    shape = np.minimum(sums[2], 2).astype(np.uint64) + np.uint64(3) * np.minimum(sums[3], 2).astype(np.uint64) \
        + np.uint64(9) * np.minimum(sums[4], 3).astype(np.uint64) + np.uint64(36) * again \
        + np.uint64(72) * (sums[1] > 0).astype(np.uint64) + np.uint64(144) * log_len
    parts = []
    for salt, (tokens, size) in enumerate(((word, 1), (word, 2), (mix(shape + np.uint64(1)), 1),
                                           (mix(shape + np.uint64(1)), 2))):
        grams, text = word_ngrams(tokens, bounds, size)
        parts.append((text, (mix(grams + np.uint64(salt * PRIME % (1 << 64))) >> np.uint64(64 - bits)).astype(np.int64)))
    key = np.concatenate([(t << bits) | i for t, i in parts])
    key, count = np.unique(key, return_counts=True)
    text = key >> bits
    return text, key & ((1 << bits) - 1), np.sqrt(count / np.maximum(np.diff(bounds), 1)[text])


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, how: Trainer) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates, row by row; the last weight is the bias.

    Rows of the rarer label weigh more, so that both labels count alike.
    """
    size = (1 << how.bits) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(i):
        zi = z[i]
        return np.where(np.abs(zi) <= how.l1, 0.0,
                        -(zi - np.sign(zi) * how.l1) / ((how.beta + np.sqrt(n[i])) / how.alpha + how.l2))

    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    order = np.random.default_rng(7)
    for _ in range(how.epochs):
        for k in order.permutation(len(rows)):
            i, x = rows[k]
            w = weights(i)
            error = (sigmoid(float(w @ x)) - labels[k]) * (0.5 / share if labels[k] else 0.5 / (1 - share))
            g = error * x
            step = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / how.alpha
            z[i] += g - step * w
            n[i] += g * g
    return weights(np.arange(size))


def train(docs: DataFrame, labels: DataFrame, how: Trainer = Trainer()) -> np.ndarray:
    """Fit the classifier on labelled documents: ``labels`` has doc_id and label (0 or 1).

    Only about ``max_rows`` labelled rows, chosen by a hash of their id, are joined and used.
    Rows without a label are ignored; without any labelled row all weights are 0 (every score is 0.5).
    """
    spark = docs.sparkSession
    labels = labels.filter("doc_id is not null and label is not null").groupBy("doc_id").agg(
        F.max("label").alias("label"))
    total = labels.count()
    if total > how.max_rows:
        labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * how.max_rows / total))
    bits = how.bits

    def fit(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows, pa.schema([("doc_id", pa.int64()), ("text", pa.string()),
                                                       ("label", pa.float64())])).sort_by("doc_id")
        found = []
        for _, _, data, offsets in text_slices(table["text"]):
            text, index, value = features(data, offsets, bits)
            cuts = np.searchsorted(text, np.arange(len(offsets)))
            found += [(np.append(index[a:b], 1 << bits), np.append(value[a:b], 1.0)) for a, b in
                      zip(cuts[:-1], cuts[1:], strict=True)]
        weights = ftrl(found, table["label"].to_numpy(), how)
        yield pa.record_batch({"weights": pa.array([weights.astype("<f4").tobytes()])})

    # The sample's ids and labels have at most about max_rows rows, so they can be sent to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.col("label").cast("double").alias("label"))
    # The tables are read in parallel; only the sample moves to the one task that trains.
    fitted = sample.repartition(1).mapInArrow(fit, "weights binary") if spark else None
    row = fitted.first()
    return np.frombuffer(bytes(row["weights"]), "<f4").astype(float) if row else np.zeros((1 << bits) + 1)


def score(docs: DataFrame, weights: np.ndarray, keep: list[str]) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5 on) to the columns ``keep`` of ``docs``.

    The score reads nothing but the whole text; a null text counts as empty and gets the bias alone.
    """
    bits = (len(weights) - 1).bit_length() - 1
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    given = docs.select(*keep, F.col("text").alias("_scored_text"))
    out = docs.select(*keep).schema.add("score", "double").add("predicted", "integer")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = sent.value
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            scores = np.full(batch.num_rows, w[-1])
            for a, b, data, offsets in text_slices(column):
                text, index, value = features(data, offsets, bits)
                scores[a:b] += np.bincount(text, w[index] * value, b - a)
            scores = sigmoid(scores)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=[*batch.schema.names[:-1], "score", "predicted"])

    return given.mapInArrow(run, out)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring accuracy: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; labels of held-out documents are never learned."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    weights = train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score(docs, weights, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
