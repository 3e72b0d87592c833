"""Token ids packed into fixed-length training sequences.

Documents are tokenized, documents longer than a sequence are split without loss, and the
pieces are packed by best-fit decreasing: longest first, each into the fullest sequence that
still has room, which a segment tree over free capacities finds in logarithmic time.  Every
sequence comes with the cumulative lengths of its segments and with positions that start
again at each segment, so attention can be kept within documents.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.llm.arrays import equal_spans, span_hashes, text_slices
from trackfold.llm.staged import table

#: How text is split before byte pairs are merged; belongs to the vocabulary file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class PackSettings:
    length: int = 2048  # ids per sequence
    end: int = 50256  # id after the last token of each document, and in unused places
    block: int = 4_000_000  # about so many ids are packed together; bounds the memory of a task


class FreeSpace:
    """Open sequences by free capacity, in a segment tree over the capacities 0 .. length."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, sequence: int, free: int) -> None:
        self.open[free].append(sequence)
        node = self.size + free
        while node:
            self.count[node] += 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least free capacity of at least ``need``, and that capacity."""
        node = self.size + need
        if not self.count[node]:
            # Up to the first larger subtree that isn't empty, then down to its smallest capacity.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node + (not self.count[2 * node])
        free = node - self.size
        while node:
            self.count[node] -= 1
            node >>= 1
        return self.open[free].pop(), free


def best_fit_decreasing(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Pack pieces of the given sizes (1 .. length) into sequences: the pieces of each."""
    space, sequences = FreeSpace(length), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = space.take(size)
        if found is None:
            sequences.append([piece])
            found = len(sequences) - 1, length
        else:
            sequences[found[0]].append(piece)
        if found[1] > size:
            space.put(found[0], found[1] - size)
    return sequences


def load_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


#: Bytes of printable ASCII characters.
PRINTABLE = np.array([33 <= c <= 126 for c in range(256)])


class UnitCoder:
    """Tokenizes texts by their units, each encoded once and then looked up.

    A unit runs from one word's leading space to the next.  The split pattern always begins a
    new match at a single space between printable characters, so the ids of a text are those of
    its units in order.  Known units are forgotten when there are more than ``limit``.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int = 1_000_000):
        self.coder = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.limit = limit
        self.known: dict[bytes, bytes] = {}  # the ids of each unit as 32-bit integers

    def _ids(self, unit: bytes) -> bytes:
        ids = self.known[unit] = np.array(self.coder.encode_ordinary(unit.decode()), "<i4").tobytes()
        return ids

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each text, given as bytes and offsets."""
        n = len(data)
        if not n:
            return [np.empty(0, np.int32)] * (len(offsets) - 1)
        visible = PRINTABLE[data]
        visible[1:] |= data[:-1] == 0xC3  # the second byte of an accented Latin letter
        begins = np.zeros(n, bool)
        begins[1:-1] = (data[1:-1] == 32) & visible[:-2] & (PRINTABLE[data[2:]] | (data[2:] == 0xC3))
        begins[offsets[:-1][offsets[:-1] < n]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], n)
        _, first, unit = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if not (np.array_equal((ends - starts)[first][unit], ends - starts)
                and equal_spans(data, starts, ends, starts[first][unit]).all()):
            first = unit = np.arange(len(starts))  # two different units share a hash, so none are taken as equal
        if len(self.known) > self.limit:
            self.known.clear()
        raw, known = data.tobytes(), self.known
        ids = [known.get(u) or self._ids(u) for u in
               (raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True))]
        sizes = np.array([len(i) for i in ids]) // 4
        flat, size = np.frombuffer(b"".join(ids), "<i4"), sizes[unit]
        stop = np.cumsum(size)
        tokens = flat[np.repeat((np.cumsum(sizes) - sizes)[unit] - stop + size, size) + np.arange(stop[-1])]
        bounds = np.append(0, stop)[np.searchsorted(starts, offsets)]
        return [tokens[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def pack_tokens(docs: DataFrame, vocabulary: str, how: PackSettings = PackSettings()) -> DataFrame:
    """Packed sequences of all documents.

    ``docs`` has an integer doc_id and text; other columns are ignored.  ``vocabulary`` is the
    path of a rank file, read by the driver and sent to the tasks.  Per sequence:

    - input_ids: ``how.length`` ids as 32-bit little-endian integers, one row of the id matrix
    - position_ids: as many positions, starting again at 0 in each segment
    - cu_seqlens: the cumulative segment lengths, from 0; what follows the last is unused
    - doc_ids, starts: the document of each segment, and where in its ids the segment begins

    A null or empty text has one id, the end mark.  Repeated rows are packed each.  Every input
    row is in the result once; documents are never shuffled, and a task holds about
    ``how.block`` ids at a time.
    """
    sent = docs.sparkSession.sparkContext.broadcast(load_ranks(vocabulary))

    def packed(ids: list[int | None], tokens: list[np.ndarray]) -> pa.RecordBatch:
        pieces = [(k, a) for k, t in enumerate(tokens) for a in range(0, len(t), how.length)]
        sizes = np.array([min(how.length, len(tokens[k]) - a) for k, a in pieces])
        rows = {name: [] for name in ("input_ids", "position_ids", "cu_seqlens", "doc_ids", "starts")}
        for members in best_fit_decreasing(sizes, how.length):
            matrix, places = np.full(how.length, how.end, "<i4"), np.zeros(how.length, "<i4")
            ends = np.append(0, np.cumsum(sizes[members]))
            for p, a, b in zip(members, ends[:-1], ends[1:], strict=True):
                k, start = pieces[p]
                matrix[a:b] = tokens[k][start : start + b - a]
                places[a:b] = np.arange(b - a)
            rows["input_ids"].append(matrix.tobytes())
            rows["position_ids"].append(places.tobytes())
            rows["cu_seqlens"].append(ends)
            rows["doc_ids"].append([ids[pieces[p][0]] for p in members])
            rows["starts"].append([pieces[p][1] for p in members])
        kinds = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows.values(), kinds, strict=True)],
                                          names=list(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = UnitCoder(sent.value)
        ids, tokens, size = [], [], 0
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(1)):
                ids += batch.column(0)[a:b].to_pylist()
                tokens += [np.append(t, np.int32(how.end)) for t in coder.encode(data, offsets)]
                size += sum(map(len, tokens[a - b :]))
                if size >= how.block:
                    yield packed(ids, tokens)
                    ids, tokens, size = [], [], 0
        if ids:
            yield packed(ids, tokens)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, starts array<long>")


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack the whole documents table."""
    return pack_tokens(table(spark, data_dir, "documents"), vocabulary or default_vocabulary())
