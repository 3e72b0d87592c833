"""Texts of an Arrow batch as flat numpy arrays, and hashes of their words and word n-grams.

A batch of strings is one byte buffer with offsets.  Working on that buffer lets the
Python steps of this package handle whole texts at numpy speed, without a loop over
words.  Batches are handled in slices of about ``SLICE_BYTES``, so memory depends on
that size and on the longest single text, not on the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Odd 64-bit multipliers; any odd constants with well-mixed bits would do.
PRIME = 0x9E3779B97F4A7C15
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX[1])
    return x ^ (x >> np.uint64(31))


#: Letters, digits and non-ASCII bytes; everything else stands between words.
WORD_BYTES = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
#: Everything but white space.
VISIBLE_BYTES = np.array([c != 32 and not 9 <= c <= 13 for c in range(256)])
#: The lowest 0 to 8 bytes of a 64-bit number.
LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``, from its bytes, eight at a time, and their places."""
    if not len(starts):
        return np.empty(0, np.uint64)
    size = ends - starts
    steps = np.maximum((size + 7) >> 3, 1)
    first = np.cumsum(steps) - steps
    place = np.arange(first[-1] + steps[-1]) - np.repeat(first, steps)
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, "<u8", padded, 0, (1,))[np.repeat(starts, steps) + 8 * place]
    eight &= LOW_BYTES[np.minimum(np.repeat(size, steps) - 8 * place, 8)]
    eight += place.astype(np.uint64) * np.uint64(PRIME)
    return mix(np.add.reduceat(mix(eight), first) + size.astype(np.uint64) * np.uint64(PRIME))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """PRIME**i and its inverse modulo 2**64, for i below n or more."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, 2 * SLICE_BYTES)
        for name, base in (("up", PRIME), ("down", pow(PRIME, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def equal_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each span holds the same bytes as the span of equal size that starts at ``others``."""
    size = ends - starts
    steps = np.maximum((size + 7) >> 3, 1)
    place = 8 * (np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps))
    eight = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), 0, (1,))
    other = np.repeat(others, steps) + place
    differ = eight[np.repeat(starts, steps) + place] ^ eight[np.minimum(other, len(data))]
    differ &= LOW_BYTES[np.minimum(np.repeat(size, steps) - place, 8)]
    return np.bincount(np.repeat(np.arange(len(starts)), steps), differ > 0, len(starts)) == 0


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of about ``SLICE_BYTES``: first row, end row, bytes, offsets from 0.

    A null text counts as empty.  A text longer than a slice is a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column), row + 4096)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, ...]:
    """Where words start and end, and where each text's words begin among them.

    A word is a longest run of ``letters`` (a flag per byte value) that lies within one text.
    """
    inside = letters[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    tails = offsets[1:][offsets[1:] > 0] - 1
    last[tails] = inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of the texts: word hashes, their first bytes, and where each text's words begin."""
    starts, ends, bounds = word_spans(data, offsets)
    return span_hashes(data, starts, ends), starts, bounds


def word_ngrams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of n words within a text: n-gram hashes and the text each belongs to.

    A text of fewer than n words has one shorter n-gram of all its words; a text without words has none.
    """
    counts = np.diff(bounds)
    total = len(hashes)
    if not total:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(bounds[1:], counts) - np.arange(total)  # words from here to the end of the text
    grams = np.zeros(total, np.uint64)
    for k in range(n):
        part = hashes[k:] * np.uint64((PRIME * (2 * k + 1)) % (1 << 64))
        if k:
            part = np.where(left[: total - k] > k, part, np.uint64(0))
        grams[: total - k] += mix(part)
    whole = (left >= n) | (np.arange(total) == np.repeat(bounds[:-1], counts))
    return mix(grams[whole]), text[whole]


#: Lower case of ASCII letters; other bytes stay.
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def plain_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in lower case with one space between words: bytes, offsets, and each byte's place in ``data``.

    Lower case covers ASCII and the accented Latin letters of the first two-byte block.
    """
    low = LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    low[accented] += 32
    inside = WORD_BYTES[data]
    kept = inside.copy()
    kept[1:] |= inside[:-1]  # the first separator after a word
    heads = offsets[:-1][offsets[:-1] < len(data)]
    kept[heads] = inside[heads]
    places = np.flatnonzero(kept)
    low[~inside] = 32
    return low[places], np.searchsorted(places, offsets), places


def byte_grams(data: np.ndarray, q: int) -> np.ndarray:
    """A hash of every q consecutive bytes, for q from 8 to 16."""
    n = len(data) - q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    data = np.ascontiguousarray(data)
    left = np.ndarray(n, "<u8", data, 0, (1,))
    right = np.ndarray(n, "<u8", data, q - 8, (1,))
    grams = left * np.uint64(PRIME)
    grams ^= grams >> np.uint64(29)
    grams += right
    grams *= np.uint64(MIX[0])
    grams ^= grams >> np.uint64(32)
    return grams
