"""Partition sizing for inputs that iterative fits scan many times."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame

from paysift.session import written

ROWS_PER_PARTITION = 100_000


def right_sized(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """df persisted with about rows_per_partition rows per partition: a
    small input is coalesced (no shuffle) so each pass over it runs few
    tasks; a large one keeps its partitions."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.count()
    want = max(1, math.ceil(n / rows_per_partition))
    have = df.rdd.getNumPartitions()
    if want >= have:
        return df
    out = df.coalesce(want).persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    df.unpersist()
    return out


def stored_rows(df: DataFrame) -> DataFrame:
    """df right-sized, from a table written for it.  Each pass over the rows is
    planned from that table, not from all the steps that made them: a fit runs many
    passes, and Spark keeps the plan of each one in the driver."""
    return right_sized(written(df, "rows"))


def stable_layout(df: DataFrame, key: str = "txn_id", rows_per_partition: int = ROWS_PER_PARTITION,
                  order: Column | str | None = None) -> DataFrame:
    """df hash-partitioned on key into a count-derived number of partitions
    and sorted within them (by order, if given, then key), so that per-partition random draws (such as
    MLlib's bootstrap samples) depend on the rows only, not on how the
    input happened to be partitioned."""
    n = df.count()
    parts = max(1, math.ceil(n / rows_per_partition))
    return df.repartition(parts, key).sortWithinPartitions(*([] if order is None else [order]), key)
