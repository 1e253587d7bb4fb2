"""Vectorised words and word shingles over the UTF-8 buffers of Arrow columns.

Everything here works on flat byte arrays of many documents at once; word and
shingle identities are 64-bit hashes.  Hashes depend on content only, so equal
words hash equally in every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
_SPAN = 1 << 16
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the output."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_CODES = mix((_LOWER + 1).astype(np.uint64) * np.uint64(_MULTIPLIER))

#: Bytes of words split at ASCII white space, and of words made of letters
#: (every byte of a non-ASCII character counts as a letter).
NOT_SPACE = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTER = ((_LOWER >= 97) & (_LOWER <= 122)) | (np.arange(256) >= 128)

_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd multiplier modulo 2**64, and of its inverse."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, _SPAN * 2)
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        tables = []
        for base in (_MULTIPLIER, inverse):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[:] = tables
    return _powers


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its len + 1 offsets; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about `limit` bytes of text (one row at least)."""
    for batch in batches:
        _, offsets = utf8(batch.column(text))
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in `data`, and each document's first word.

    `member` says which bytes make up words.  The last array has one entry more
    than there are documents.
    """
    low, high = int(offsets[0]), int(offsets[-1])
    if high == low:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = member[data[low:high]]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    at, to = offsets[:-1][full] - low, offsets[1:][full] - low - 1
    first[at], last[to] = inside[at], inside[to]
    starts, ends = np.flatnonzero(first) + low, np.flatnonzero(last) + low + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, base + _SPAN)))
        top = int(ends[j - 1])
        power, inverse = _power_tables(top - base + 1)
        sums = np.zeros(top - base + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[base:top]] * power[:top - base], out=sums[1:])
        at = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[at]) * inverse[at]
        i = j
    return mix(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> Iterator[np.ndarray]:
    """Each document's distinct word shingles, as sorted 64-bit hashes.

    Words are runs of non-space bytes, A-Z lower-cased.  A document of fewer
    than `width` words has its whole sequence as one shingle, one without words
    has none.
    """
    starts, ends, first = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    factors = mix(np.arange(1, width + 1)) | np.uint64(1)
    n = len(hashes)
    joined = np.zeros(n, np.uint64)
    for j in range(width):
        joined[:max(n - j, 0)] += hashes[j:] * factors[j]
    joined = mix(joined)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            s = np.sort(joined[a:b - width + 1])
            keep = np.empty(len(s), bool)
            keep[0] = True
            np.not_equal(s[1:], s[:-1], out=keep[1:])
            yield s[keep]
        elif b > a:
            yield mix(np.add.reduce(hashes[a:b] * factors[:b - a], keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
