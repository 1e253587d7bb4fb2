"""Reproducible exact-size sampling, class balancing and splits.

Random choice is a seeded hash order: rows sort by the MD5 of
'<purpose>:<seed>:<txn_id>', ties by txn_id.  The order does not depend on
partitioning, and sizes are exact, unlike `sample` or `randomSplit`.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.columns import hash_order_key
from paysift.operators.ranking import hash_positions, kth_by_hash, within_first

_H = "_h"


def _ceil_share(share: float, n: int) -> int:
    """ceil(share * n) in exact decimal arithmetic (0.3 * 10 is 3, not 4)."""
    return math.ceil(Fraction(str(share)) * n)


def first_in_hash_order(df: DataFrame, k: int, purpose: str, seed: int,
                        id_col: str = "txn_id", total: int | None = None) -> DataFrame:
    """Adds boolean `_first`: the row is among the first k in H(purpose, seed)."""
    h = df.withColumn(_H, hash_order_key(purpose, seed, id_col))
    cut = kth_by_hash(h, _H, id_col, k, total)
    return h.withColumn("_first", within_first(_H, id_col, cut)).drop(_H)


def sample_exact(df: DataFrame, k: int = 1000, seed: int = 0, id_col: str = "txn_id") -> DataFrame:
    """Exactly k rows without replacement, with `draw`, their 1-based
    position in H('sample', seed).  Raises ValueError when k exceeds the rows."""
    h = df.withColumn(_H, hash_order_key("sample", seed, id_col))
    cut = kth_by_hash(h, _H, id_col, k)
    picked = h.where(within_first(_H, id_col, cut))
    return hash_positions(picked, _H, id_col).withColumnRenamed("pos", "draw").drop(_H)


def union_samples(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union all of two disjoint samples with the same columns."""
    return a.unionByName(b)


def _hashed_below(share: float, hash_col: str) -> Column:
    """True for about this share of all hashes, those that come first."""
    return F.lit(True) if share >= 1 else F.col(hash_col) < F.lit(f"{int(share * 16 ** 12):012x}")


def balance_classes(df: DataFrame, label: str = "isFraud", seed: int = 0, id_col: str = "txn_id",
                    persist: bool = True, like: DataFrame | None = None) -> DataFrame:
    """All fraud rows plus the first n_fraud legitimate rows in H('balance', seed)
    (all legitimate rows when they are fewer).  Persisted for reuse.

    Only fraud rows and the legitimate rows of the lowest hashes are stored, a few
    more than needed, then cut to the exact number.  How low follows from the class
    counts of `like`, rows of about the same class shares that are cheaper to read
    than df; if that keeps too few, the limit is raised and df read again.
    """
    counts = {r[label]: r["count"] for r in (df if like is None else like).groupBy(label).count().collect()}
    share = (1.2 * counts.get(1, 0) + 1000) / max(counts.get(0, 0), 1)
    hashed = df.withColumn(_H, hash_order_key("balance", seed, id_col))
    while True:
        src = hashed.where((F.col(label) == 1) | (F.col(label) == 0) & _hashed_below(share, _H)).drop(_H).persist(StorageLevel.MEMORY_AND_DISK)
        kept = {r[label]: r["count"] for r in src.groupBy(label).count().collect()}
        n_fraud, n_legit = kept.get(1, 0), kept.get(0, 0)
        if share >= 1 or n_legit >= n_fraud:
            break
        src.unpersist()
        share *= 4
    legit = src.where(F.col(label) == 0)
    chosen = first_in_hash_order(legit, min(n_fraud, n_legit), "balance", seed, id_col, total=n_legit)
    out = union_samples(src.where(F.col(label) == 1), chosen.where("_first").drop("_first"))
    if persist:
        # Materialise the subset, then release the rows it was cut from.
        out = out.persist(StorageLevel.MEMORY_AND_DISK)
        out.count()
        src.unpersist()
    return out


def train_test_split(df: DataFrame, test_size: float = 0.3, seed: int = 1,
                     id_col: str = "txn_id", total: int | None = None) -> DataFrame:
    """Adds `split`: the first ceil(test_size * n) rows in H('split', seed) are
    'test', the rest 'train'.  Shuffled, not stratified."""
    n = df.count() if total is None else total
    k = _ceil_share(test_size, n)
    marked = first_in_hash_order(df, k, "split", seed, id_col, total=n)
    return marked.withColumn("split", F.when(F.col("_first"), "test").otherwise("train")).drop("_first")


def train_test_validation_split(df: DataFrame, test_size: float = 0.3, seed: int = 1,
                                id_col: str = "txn_id") -> DataFrame:
    """Adds `split` in train/test/validation: the holdout of train_test_split,
    whose first ceil(h / 2) rows in H('holdout', seed) are validation.

    Both cuts are found first; the labels are then one column expression, so
    no join is needed.
    """
    n = df.count()
    h = _ceil_share(test_size, n)
    hs = df.withColumn("_hs", hash_order_key("split", seed, id_col)).withColumn(
        "_hh", hash_order_key("holdout", seed, id_col))
    cut1 = kth_by_hash(hs, "_hs", id_col, h, n)
    in_hold = within_first("_hs", id_col, cut1)
    cut2 = kth_by_hash(hs.where(in_hold), "_hh", id_col, math.ceil(h / 2), h)
    label = (F.when(~in_hold, F.lit("train"))
             .when(within_first("_hh", id_col, cut2), F.lit("validation")).otherwise(F.lit("test")))
    return hs.withColumn("split", label).drop("_hs", "_hh")


def shuffle_split(df: DataFrame, n_splits: int = 5, test_share: float = 0.2, seed: int = 0,
                  id_col: str = "txn_id") -> DataFrame:
    """Adds `repeat` and `role`: for each repeat r, the first ceil(test_share * n)
    rows in H('cv<r>', seed) are 'test'.  One row per (repeat, input row);
    test sets of different repeats may overlap."""
    n = df.count()
    k = _ceil_share(test_share, n)
    parts = []
    for r in range(n_splits):
        marked = first_in_hash_order(df, k, f"cv{r}", seed, id_col, total=n)
        parts.append(marked.select(F.lit(r).alias("repeat"), "*")
                     .withColumn("role", F.when(F.col("_first"), "test").otherwise("train"))
                     .drop("_first"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
