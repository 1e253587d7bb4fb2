"""Pack documents into sequences of fixed length by conflict-constrained best fit."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.storage import stored
from paysift.session import ship_package

CAPACITY = 2048
PER_SOURCE = 4
GROUP_ROWS = 8192


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> list[int]:
    """The bin of each item, for items in descending size.

    Bins are kept by their free space.  Each holds a bitmap of its sources, with
    per_source bits a source set one by one, and one of its duplicate clusters
    (-1: in none).  An item goes to the bin with the least sufficient space that
    has neither its cluster nor its source's last bit; with none, to a new bin.
    """
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set while some bin has s free
    used_sources: list[int] = []
    used_clusters: list[int] = []
    out = []
    for size, source, cluster in zip(sizes, sources, clusters):
        last = 1 << (source * per_source + per_source - 1)
        mark = 1 << cluster if cluster >= 0 else 0
        rest, space, found = spaces >> size, size, -1
        while rest:
            step = (rest & -rest).bit_length() - 1
            rest >>= step
            space += step
            for at, b in enumerate(by_space[space]):
                if not (used_sources[b] & last or used_clusters[b] & mark):
                    found = b
                    by_space[space].pop(at)
                    if not by_space[space]:
                        spaces &= ~(1 << space)
                    break
            if found >= 0:
                break
            rest >>= 1
            space += 1
        if found < 0:
            found, space = len(used_sources), capacity
            used_sources.append(0)
            used_clusters.append(0)
        field = used_sources[found] >> source * per_source & (1 << per_source) - 1
        used_sources[found] |= (field + 1) << source * per_source
        used_clusters[found] |= mark
        if space > size:
            by_space[space - size].append(found)
            spaces |= 1 << space - size
        out.append(found)
    return out


def pack(docs: DataFrame, size: str, source: str, cluster: str, capacity: int = CAPACITY, per_source: int = PER_SOURCE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Assign every part of every document to a sequence of `capacity`.

    docs needs doc_id and the three named columns.  A document longer than
    capacity is cut into full parts, each a sequence of its own, and a
    remainder; documents and remainders are packed so that no sequence has two
    of one cluster or more than per_source of one source.  Null clusters are
    never duplicates; null sources are one source.  Documents without size need
    no room and aren't returned.

    Returns doc_id, part, start and length (in units of size) and sequence.
    Groups of about group_rows remainders are packed independently, so memory
    and time of a task don't grow with the table.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(size).cast("long").alias("size"),
                       F.col(source).cast("string").alias("source"), F.col(cluster).cast("string").alias("cluster")).where("size > 0")
    docs = stored(docs, "pack-sizes")
    groups = docs.count() // group_rows + 1
    parts = docs.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / capacity).cast("int"))))
    parts = parts.withColumn("start", F.col("part") * F.lit(capacity).cast("long")).withColumn("length", F.least(F.col("size") - F.col("start"), F.lit(capacity).cast("long")))
    full = parts.where(F.col("length") == capacity).select(
        "doc_id", "part", "start", "length", F.concat_ws("-", F.lit("whole"), F.hex(F.xxhash64("doc_id", "source", "cluster")), F.monotonically_increasing_id()).alias("sequence"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "source", "cluster"], ascending=[False, True, True, True])
        repeated = rows["cluster"].where(rows["cluster"].duplicated(keep=False))
        bins = best_fit(rows["length"].tolist(), pd.factorize(rows["source"], use_na_sentinel=False)[0].tolist(),
                        pd.factorize(repeated)[0].tolist(), capacity, per_source)
        group = int(rows["group"].iloc[0])
        return rows.assign(sequence=[f"{group}-{b}" for b in bins])[["doc_id", "part", "start", "length", "sequence"]]

    rest = parts.where(F.col("length") < capacity).withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(groups)).cast("int"))
    packed = rest.groupBy("group").applyInPandas(run, "doc_id long, part int, start long, length long, sequence string")
    return full.unionByName(packed)
