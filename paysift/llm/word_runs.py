"""Runs of words that repeat with a fixed period, found by block convolution.

A run of period p in [B, 2B) that holds four periods covers a whole block of B
words that starts at a multiple of B, and the same words follow p words later.
So for B = 1, 2, 4, ... every such block is slid over the words after it: the
squared differences of word codes between block and window sum to zero exactly
where the block occurs again.  The sums come from number-theoretic transforms
modulo 65537, which are exact.  A sum that is a multiple of the modulus by chance
is no harm: each distance found is only the seed of a run, which is then extended
and tested on the words themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from paysift.llm import bytetext
from paysift.session import ship_package

MODULUS = 65537
_ROOT = 3  # generates all residues of MODULUS
MAX_BLOCK = 1 << 15  # longest block with a transform of twice its length
LEAST_WORDS = 6
LEAST_PERIODS = 4
_SLAB = 1 << 17  # words handled at a time

RESULT = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"


def _reduced(x: np.ndarray) -> np.ndarray:
    """x modulo MODULUS, exact for whole numbers below 2**52 held as doubles;
    the result may exceed the range of residues by one modulus."""
    x -= np.floor(x * (1.0 / MODULUS)) * MODULUS
    return x


@cache
def _powers(size: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of order `size`."""
    root = pow(_ROOT, (MODULUS - 1) // size * (size - 1 if inverse else 1), MODULUS)
    out = np.ones(size, np.int64)
    for i in range(1, size):
        out[i] = out[i - 1] * root % MODULUS
    return out


@cache
def _plan(size: int, inverse: bool) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    """size as rows x columns with the matrices that transform either, and the
    factors between the two steps."""
    bits = size.bit_length() - 1
    rows = size if size <= 128 else 1 << bits // 2
    columns = size // rows
    power = _powers(size, inverse)
    i, j = np.arange(rows), np.arange(columns)
    return (rows, columns, power[np.outer(i, i) % rows * columns].astype(float), power[np.outer(j, j) % columns * rows].astype(float),
            power[np.outer(i, j) % size].astype(float))


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row of x (whole numbers as doubles,
    a power of two of them, 65536 at most), without the factor of the inverse.

    Rows are split into a matrix, and both its sides transformed by matrix
    products, whose sums of products stay below 2**53.
    """
    rows, columns, left, right, factors = _plan(x.shape[1], inverse)
    if columns == 1:
        return _reduced(x @ left)
    y = _reduced(left @ x.reshape(-1, rows, columns))
    y = _reduced(_reduced(y * factors) @ right)
    return y.transpose(0, 2, 1).reshape(len(x), -1)


def repeats(codes: np.ndarray, step: int, max_block: int = MAX_BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Where the words at each multiple of `step` occur again step to 2 * step - 1
    words later: the places and distances, with rare false ones.

    step is a power of two.  As many words are compared as lie between two
    multiples, or max_block if that is less.
    """
    block = min(step, max_block)
    each = step // block  # blocks from one place to the next
    places = -(-len(codes) // step)
    padded = np.zeros((places + 3) * step)
    padded[:len(codes)] = codes
    squares = np.concatenate([[0], np.cumsum(padded.astype(np.int64) ** 2 % MODULUS)])
    blocks = padded.reshape(-1, block)
    sign = np.where(np.arange(2 * block) % 2, -1.0, 1.0)
    back = -np.arange(2 * block) % (2 * block)
    share = pow(2 * block, -1, MODULUS)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for low in range(0, places, max(1, _SLAB // step)):
        n = min(max(1, _SLAB // step), places - low)
        part = blocks[low * each:(low + n + 2) * each]
        spectra = transform(np.hstack([part, np.zeros_like(part)]))
        at = np.arange(low, low + n) * step
        for k in range(each, 2 * each):
            # The blocks at all places slide over the two blocks k and k + 1 further on.
            window = spectra[k:k + n * each:each] + sign * spectra[k + 1:k + 1 + n * each:each]
            cross = transform(_reduced(_reduced(window) * spectra[:n * each:each, back]), inverse=True)[:, :block]
            lag = at[:, None] + k * block + np.arange(block)
            total = (squares[at + block] - squares[at])[:, None] + squares[lag + block] - squares[lag] - 2 * (cross.astype(np.int64) * share % MODULUS)
            row, distance = np.nonzero(total % MODULUS == 0)
            found.append((at[row], distance + k * block))
    return tuple(np.concatenate(x) for x in zip(*found))


def _matching(words: np.ndarray, at: int, distance: int, low: int, high: int) -> tuple[int, int]:
    """The stretch around `at` within [low, high) whose words equal those
    `distance` later, from its first to the end of what they equal."""
    span, start, end = 64, at, at
    while end + distance < high:
        differ = np.flatnonzero(words[end:min(end + span, high - distance)] != words[end + distance:min(end + distance + span, high)])
        if len(differ):
            end += int(differ[0])
            break
        end, span = min(end + span, high - distance), span * 2
    span = 64
    while start > low:
        to = max(start - span, low)
        differ = np.flatnonzero(words[to:start] != words[to + distance:start + distance])
        if len(differ):
            start = to + int(differ[-1]) + 1
            break
        start, span = to, span * 2
    return start, end + distance


def _tripled(prefix: np.ndarray, powers: np.ndarray, at: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Whether 2 * distance words at each place equal those `distance` later, by
    polynomial hashes of all prefixes (never a wrong no)."""
    def of(start, size):
        return (prefix[start + size] - prefix[start]) * powers[len(powers) - 1 - start]
    return of(at, 2 * distance) == of(at + distance, 2 * distance)


def find_runs(words: np.ndarray, offsets: np.ndarray, max_block: int = MAX_BLOCK) -> np.ndarray:
    """All runs in documents of words, given as numbers: rows of (first word, end,
    period), by first word and then period.

    A run is a stretch of one document with smallest period q and at least
    max(6, 4 q) words that cannot be made longer.
    """
    spread = bytetext.mix(words.astype(np.uint64) + np.uint64(1))
    codes = (spread % np.uint64(MODULUS)).astype(np.int64)
    powers = np.full(len(words) + 1, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    prefix = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(spread * powers[:-1], out=prefix[1:])
    runs: dict[tuple[int, int], int] = {}
    reach = np.zeros(len(words), np.int64)  # the farthest end of a run of smaller period that holds this word
    step = 1
    while step * LEAST_PERIODS <= np.diff(offsets).max(initial=0):
        # Only documents that can hold such a run, side by side.
        long = np.flatnonzero(np.diff(offsets) >= LEAST_PERIODS * step)
        sizes = np.diff(offsets)[long]
        ends = np.cumsum(sizes)
        at, distance = repeats(codes if len(long) == len(offsets) - 1 else np.concatenate([codes[offsets[d]:offsets[d + 1]] for d in long.tolist()]), step, max_block)
        document = np.searchsorted(ends, at, "right")
        inside = at + 3 * distance <= ends[document]
        document, distance = document[inside], distance[inside]
        at = at[inside] + (offsets[long + 1] - ends)[document]
        new = reach[at] < at + distance + step  # else a shorter period explains the repeat
        new &= _tripled(prefix, powers, at, distance)
        order = np.lexsort((at[new], distance[new]))
        found, done, period = [], 0, 0
        for s, p, d in zip(*(x[new][order].tolist() for x in (at, distance, long[document]))):
            if p != period or s + p > done:  # not in the stretch found last
                start, done = _matching(words, s, p, int(offsets[d]), int(offsets[d + 1]))
                period = p
                if done - start >= max(LEAST_WORDS, LEAST_PERIODS * p) and (start, done) not in runs:
                    runs[start, done] = p
                    found.append((start, done))
        for start, done in found:
            np.maximum(reach[start:done], done, out=reach[start:done])
        step *= 2
    return np.array(sorted((start, end, p) for (start, end), p in runs.items()), np.int64).reshape(-1, 3)


def _summary(runs: list[tuple[int, int, int]], collapsed: bytes) -> tuple:
    """The result columns of one document from its runs (start, length, period)."""
    best = (None, None, None, None)
    if runs:
        start, length, period = runs[0]
        for r in runs[1:]:
            more = r[1] * period - length * r[2]
            if more > 0 or more == 0 and (r[0], r[2]) < (start, period):
                start, length, period = r
        best = (start, length, period, 1000 * length // period)
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    return len(runs), *best, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest()


def _describe(column: pa.Array) -> list[tuple]:
    data, offsets = bytetext.utf8(column)
    starts, ends, first = bytetext.words(data, offsets)
    # Word bytes without the space between them, so that Arrow can number the words.
    at = np.concatenate([[0], np.cumsum(ends - starts)])
    inside = data[offsets[0]:offsets[-1]]
    inside = inside[bytetext.NOT_SPACE[inside]]
    coded = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(inside)]).dictionary_encode()
    words = coded.indices.to_numpy()
    runs = find_runs(words, first)
    kept = np.ones(len(words), bool)
    for start, end, period in runs.tolist():
        kept[start + period:end] = False
    left = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)])[first], pa.int32()), coded.dictionary.cast(pa.string()).take(pa.array(words[kept])))
    collapsed = pc.binary_join(left, " ").cast(pa.binary())
    of = np.searchsorted(runs[:, 0], first)
    out = []
    for low, a, b, text in zip(first.tolist(), of[:-1].tolist(), of[1:].tolist(), collapsed):
        out.append(_summary([(s - low, e - s, p) for s, e, p in runs[a:b].tolist()], text.as_buffer()))
    return out


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [f.split() for f in RESULT.split(", ")]
    for batch in bytetext.blocks(batches):
        columns = zip(*_describe(batch["text"])) if len(batch) else [[]] * len(fields)
        new = [pa.array(c, pa.int64() if kind == "long" else pa.string()) for c, (_, kind) in zip(columns, fields)]
        keep = [i for i, name in enumerate(batch.schema.names) if name != "text"]
        yield pa.RecordBatch.from_arrays([batch.column(i) for i in keep] + new, [batch.schema.names[i] for i in keep] + [name for name, _ in fields])


def describe_runs(docs: DataFrame) -> DataFrame:
    """docs without text, with the runs of repeated words in it.

    Words are what lies between ASCII white space.  A run is a stretch of words
    with smallest period q (words q apart are equal) and at least max(6, 4 q)
    words that cannot be made longer.  Of the run with most periods (of equal
    ones that with the smallest start, then period): start, the number of its
    first word from 0, length, period and exponent_milli, its periods in
    thousandths.  runs_sha256 covers a line `start,length,period` for each run;
    collapsed_sha256 the words, joined by blanks, that are left when each run
    keeps only its first period.

    A null text has no words.  Columns of docs with the name of a result give way to it.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(*(f.split()[0] for f in RESULT.split(", ")))
    kept = [f for f in docs.schema if f.name != "text"]
    fields = T.StructType(kept + list(T._parse_datatype_string(RESULT)))
    return docs.mapInArrow(_apply, fields)
