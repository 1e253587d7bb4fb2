"""Quoted CSV files read in byte ranges, so that one file feeds many tasks.

A line break may lie inside quotes, so a range of a file cannot tell by itself
whether it starts inside a record.  A first pass follows the quotes of each range
for both cases.  Going through the ranges of a file, one small row each, then
tells which case holds and how many records come before.  A second pass numbers
the records; only the lines of those that span several are brought together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.session import ship_package

_RANGE = "file string, block long, end_0 boolean, end_1 boolean, n_0 long, n_1 long"


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a line ends inside quotes, if it starts inside them or not.

    Quotes open a field only at its start, and a doubled quote does not close it.
    """
    at = 0
    if not inside and line.startswith('"'):
        at, inside = 1, True
    while True:
        while inside:
            at = line.find('"', at)
            if at < 0:
                return True
            inside = line.startswith('""', at)
            at += 1 + inside
        at = line.find(",", at) + 1
        if not at:
            return False
        if line.startswith('"', at):
            at, inside = at + 1, True


def follow(quoted: pa.Array, inside: bool) -> np.ndarray:
    """Whether each line starts inside quotes, and whether the last ends there.
    Lines without a quote are null in `quoted`."""
    after = [inside]
    for line in quoted.drop_null().to_pylist():
        after.append(ends_inside(line, after[-1]))
    return np.array(after)[np.concatenate([[0], np.cumsum(quoted.is_valid().to_numpy(zero_copy_only=False))])]


def _by_range(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The lines of each byte range in a batch, under its file and start."""
    keys = list(zip(batch["file"].to_pylist(), batch["block"].to_pylist()))
    at = 0
    for i in range(1, len(keys) + 1):
        if i == len(keys) or keys[i] != keys[at]:
            yield keys[at], batch.slice(at, i - at)
            at = i


def _survey(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each range and both cases: whether it ends inside quotes, and how many
    records start in it."""
    def found(key, ends, counts):
        return pa.RecordBatch.from_pydict({"file": [key[0]], "block": [key[1]], "end_0": [ends[0]], "end_1": [ends[1]], "n_0": [counts[0]], "n_1": [counts[1]]})

    now = None
    for batch in batches:
        for key, lines in _by_range(batch):
            if key != now:
                if now is not None:
                    yield found(now, ends, counts)
                now, ends, counts = key, [False, True], [0, 0]
            filled = lines["filled"].to_numpy(zero_copy_only=False)
            for case in (0, 1):
                inside = follow(lines["quoted"], ends[case])
                counts[case] += int((filled & ~inside[:-1]).sum())
                ends[case] = bool(inside[-1])
    if now is not None:
        yield found(now, ends, counts)


def _place(ranges: pd.DataFrame) -> pd.DataFrame:
    """The true case of each range of one file, its records and those before it."""
    inside, before, rows = False, 0, []
    for r in ranges.sort_values("block").itertuples():
        n = r.n_1 if inside else r.n_0
        rows.append((r.file, r.block, inside, before, n))
        inside, before = (r.end_1 if inside else r.end_0), before + n
    return pd.DataFrame(rows, columns=["file", "block", "inside", "before", "n"])


def _number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with the row of their record, and whether it has other lines too.
    Header lines are left out."""
    now = None
    for batch in batches:
        for key, lines in _by_range(batch):
            if key != now:
                now, inside, before, shift = key, *(lines[c][0].as_py() for c in ("inside", "before", "shift"))
            states = follow(lines["quoted"], inside)
            starts = lines["filled"].to_numpy(zero_copy_only=False) & ~states[:-1]
            numbers = before - 1 + np.cumsum(starts)
            part = states[:-1] | states[1:]
            out = pa.RecordBatch.from_arrays([pa.array(numbers + shift), lines["block"], lines["at"], pa.array(part), lines["value"]], ["row_id", "block", "at", "part", "record"])
            yield out.filter(pa.array((numbers > 0) & (starts | part)))
            inside, before = bool(states[-1]), before + int(starts.sum())


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV files in path as text: row_id and record.

    The first record of each file is its header and left out; row_id numbers the
    others of all files from 0, in the order of the files' names.  Empty lines
    between records don't count.  A carriage return before the line break that
    ends a record is not part of it.
    """
    ship_package(spark)
    value = F.col("value")
    lines = (spark.read.text(path, lineSep="\n")
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
                     F.when(value.contains('"'), value).alias("quoted"), (~value.isin("", "\r")).alias("filled"), "value"))
    ranges = lines.drop("value", "at").mapInArrow(_survey, _RANGE)
    placed = ranges.groupBy("file").applyInPandas(_place, "file string, block long, inside boolean, before long, n long")
    # Rows of all files before this one: a window over one row for each range.
    header = ((F.col("before") == 0) & (F.col("n") > 0)).cast("int")
    earlier = F.coalesce(F.sum(F.col("n") - header).over(Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = placed.select("file", "block", "inside", "before", (earlier - F.greatest(F.col("before"), F.lit(1))).alias("shift"))
    # A join may deal the lines out anew, so each range is put back in order.
    known = lines.join(placed, ["file", "block"]).sortWithinPartitions("file", "block", "at")
    numbered = known.mapInArrow(_number, "row_id long, block long, at long, part boolean, record string")
    spanning = (numbered.where("part").groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("block", "at", "record"))).alias("lines"))
                .select("row_id", F.array_join("lines.record", "\n").alias("record")))
    records = numbered.where("not part").select("row_id", "record").unionByName(spanning)
    return records.withColumn("record", F.regexp_replace("record", "\r\\z", ""))
