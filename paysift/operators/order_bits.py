"""Exact order statistics of several columns at once, by the bits of the values.

The bits of doubles, once negative ones are flipped, order as whole numbers do.
Each pass over the rows counts the values by their next few bits, within the
prefix that is known to hold a wanted rank; the count says where to look next.
The number of passes and the size of the counts don't depend on the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import ship_package

BITS_PER_PASS = 11
_SIGN = np.uint64(1 << 63)


def sortable(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of these doubles; NaN comes last, -0.0 equals 0.0."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits & _SIGN, ~bits, bits | _SIGN)


def original(keys: np.ndarray) -> np.ndarray:
    """The doubles that sortable turned into these keys."""
    return np.where(keys & _SIGN, keys ^ _SIGN, ~keys).view(np.float64)


def _count_next_bits(sought: list[tuple[int, int]], known: int, width: int):
    """Values by the bits after the known ones, for each (column, known bits)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(sought), 1 << width), np.int64)
        for batch in batches:
            for column in {c for c, _ in sought}:
                keys = sortable(batch.column(column).drop_null().to_numpy(zero_copy_only=False))
                for at, (c, prefix) in enumerate(sought):
                    if c == column:
                        inside = keys[keys >> np.uint64(64 - known) == prefix] if known else keys
                        digits = inside >> np.uint64(64 - known - width) & np.uint64((1 << width) - 1)
                        counts[at] += np.bincount(digits.astype(np.int64), minlength=1 << width)
        at, digit = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"at": at, "digit": digit, "n": counts[at, digit]})
    return run


def column_order_statistics(df: DataFrame, targets: list[tuple[str, int]]) -> dict[tuple[str, int], float]:
    """The k-th smallest non-null value (1-based) for each (column, k).

    df is read once per BITS_PER_PASS bits.  Raises ValueError when a column has
    fewer than k values.
    """
    ship_package(df.sparkSession)
    names = sorted({c for c, _ in targets})
    values = df.select(*[F.col(f"`{c}`").cast("double").alias(f"v{i}") for i, c in enumerate(names)])
    found, known = {t: (0, t[1]) for t in targets}, 0  # known bits, rank among the values that have them
    while known < 64 and targets:
        width = min(BITS_PER_PASS, 64 - known)
        sought = sorted({(names.index(c), found[c, k][0]) for c, k in targets})
        counts = np.zeros((len(sought), 1 << width), np.int64)
        for at, digit, n in (values.mapInArrow(_count_next_bits(sought, known, width), "at long, digit long, n long")
                             .groupBy("at", "digit").agg(F.sum("n")).collect()):
            counts[at, digit] = n
        upto = counts.cumsum(1)
        for c, k in targets:
            prefix, rank = found[c, k]
            at = sought.index((names.index(c), prefix))
            digit = int(np.searchsorted(upto[at], rank))
            if rank < 1 or digit == 1 << width:
                raise ValueError(f"column {c} has no value of rank {k}")
            found[c, k] = (prefix << width | digit, rank - int(upto[at, digit] - counts[at, digit]))
        known += width
    return {t: float(original(np.array([key], np.uint64))[0]) for t, (key, _) in found.items()}
