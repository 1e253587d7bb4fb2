"""Near duplicates among embeddings, by comparing all pairs.

Vectors are dealt into chunks, and every pair of chunks is compared by a task of
its own, so that memory does not grow with the table.  The number of pairs is
quadratic in the number of different vectors, whatever the table's size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.components import connected
from paysift.llm.storage import stored
from paysift.session import ship_package

THRESHOLD = 0.9
CHUNK = 1 << 15  # vectors
_CELLS = 1 << 22  # pairs of which a task holds the cosines at a time
_MARGIN = 1e-3  # more than a cosine in single precision can be off


def _vectors(column: pa.Array) -> np.ndarray:
    """Unit vectors of equal length from their bytes."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(values.to_pylist()), np.float64).reshape(len(values), -1)


def _normalise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes; null for vectors that can't be compared."""
    for batch in batches:
        out = []
        for vector in batch.column("embedding"):
            x = np.array([np.nan if v is None else v for v in vector.as_py() or [np.nan]], np.float64)
            size = np.abs(x).max() if np.isfinite(x).all() else 0.0
            x = x / size if size else x
            out.append((x / np.linalg.norm(x)).tobytes() if size else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(out, pa.binary())], ["vec_id", "unit"])


def _compare(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """The links between two chunks, or within one.

    Rows with b null count the vectors that a is linked to in the other chunk, n of
    them.  The others are links that connect all vectors which the links of these chunks
    connect; there are fewer of these than vectors.
    """
    def run(table: pa.Table) -> pa.Table:
        chunk, low, high, keys, n = (table[c].to_numpy() for c in ("chunk", "low", "high", "key", "n"))
        x, left, right = _vectors(table["unit"]), np.flatnonzero(chunk == low), np.flatnonzero(chunk == high)
        group, a, b = np.arange(len(keys)), [], []
        single = x.astype(np.float32)  # twice as fast, to rule pairs out
        others = single[right].T
        linked = np.zeros(len(keys), np.int64)
        step = max(1, _CELLS // max(1, len(right)))
        for at in range(0, len(left), step):
            rows = left[at:at + step]
            close = single[rows] @ others >= threshold - _MARGIN
            for k in np.flatnonzero(close.any(1)).tolist():
                i, to = rows[k], right[close[k]]
                to = to[(x[to] @ x[i] >= threshold) & (to != i)]
                linked[i] += n[to].sum()
                if low[0] != high[0]:
                    linked[to] += n[i]
                to = to[group[to] != group[i]]
                if len(to):
                    joined, first = np.unique(group[to], return_index=True)
                    a.append(np.full(len(first), keys[i]))
                    b.append(keys[to[first]])
                    group[np.isin(group, joined)] = group[i]
        some = np.flatnonzero(linked)
        a, b = (np.concatenate(v or [np.zeros(0, np.int64)]) for v in (a, b))
        return pa.table({"a": np.concatenate([keys[some], a]),
                         "b": pa.array(np.concatenate([np.zeros(len(some), np.int64), b]), mask=np.arange(len(some) + len(b)) < len(some)),
                         "n": np.concatenate([linked[some], np.zeros(len(a), np.int64)])})
    return run


def _in_chunks(nodes: DataFrame, chunks: int) -> DataFrame:
    """nodes for each pair (low, high) of chunks that they have part in.  Vectors of
    different length share no chunk."""
    rows = nodes.withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(chunks)).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    return rows.withColumns({"size": F.octet_length("unit"), "low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}).drop("other")


def link_similar(vectors: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, float]:
    """Links between vectors (vec_id, embedding) of cosine `threshold` or more.

    Returns a row for each vector with vec_id, n_links, component_id (the smallest
    vec_id that links reach) and kept (whether that is its own), and the
    share of links that are found: 1, as all pairs are compared.  Vectors that are
    null, empty or zero, or hold null or non-finite components, are linked with
    nothing, and so are vectors of different length.  Equal vectors are one node of the graph.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    units = stored(vectors.mapInArrow(_normalise, "vec_id long, unit binary").withColumn("key", F.when(F.col("unit").isNotNull(), F.xxhash64("unit"))), "units")
    nodes = stored(units.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n"), F.first("unit").alias("unit")), "nodes")
    count = nodes.count()
    chunks = max(4, math.ceil(count / CHUNK))  # several tasks for a small table too
    pairs = _in_chunks(nodes.select("key", "n", "unit"), chunks).repartition(chunks * (chunks + 1) // 2, "size", "low", "high")
    found = stored(pairs.groupBy("size", "low", "high").applyInArrow(_compare(threshold), "a long, b long, n long"), "compared")
    labels = connected(found.where("b is not null"))
    links = found.where("b is null").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n_links"))

    named = nodes.select("key", "vec_id", "n").join(labels, nodes["key"] == labels["node"], "left").withColumn("label", F.coalesce("label", "key"))
    lowest = stored(named.groupBy("label").agg(F.min("vec_id").alias("component_id")), "component-ids")
    named = stored(named.join(lowest, "label").join(links, "key", "left").select("key", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links")), "linked-nodes")
    out = units.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))), 1.0
