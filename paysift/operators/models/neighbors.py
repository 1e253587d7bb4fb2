"""Exact k-nearest neighbours by a blocked join.

Query rows and reference rows are cut into blocks of bounded size; every
(query block, reference block) pair is one cogroup task that computes the
distances in NumPy, sorts only those that can be among the least, and emits
the k nearest of each query row.  A window over each query row's candidates (k per reference block) keeps the
overall k nearest, equal distances broken by the smaller id.  No pair of
rows is materialised, and no task holds more than two blocks.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import ship_package

from paysift.operators.models.base import Classifier, FittedModel, dot, n_features

BLOCK_ROWS = 20_000


_FAR = 2.0 ** 600
GROUP = 64  # reference rows of which the nearest one counts for the bound on distances
ROUNDING = 1e-13


def _may_be_nearest(q: np.ndarray, r: np.ndarray, k: int) -> np.ndarray:
    """Which rows of r may be among the k nearest of each row of q.

    Distances come from |r|^2 - 2 q.r first, which rounds off at most ROUNDING of
    |q|^2 + |r|^2.  The k-th of the least distances of groups of rows is no less than
    the k-th distance of all."""
    with np.errstate(over="ignore", invalid="ignore"):
        qq, rr = (q ** 2).sum(axis=1), (r ** 2).sum(axis=1)
        most = q @ (-2 * r.T) + (1 + ROUNDING) * rr
        least = np.minimum.reduceat(most, np.arange(0, len(r), GROUP), axis=1)
        if least.shape[1] < k:
            return np.ones(most.shape, bool)
        first = np.partition(least, k - 1, axis=1)[:, :k]
        bound = first[:, k - 1] + 2 * ROUNDING * qq
        most -= 2 * ROUNDING * rr
        near = most <= bound[:, None]
    near[~(np.isfinite(first).all(axis=1) & np.isfinite(bound))] = True
    return near


def _sq_dist(q: np.ndarray, r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared Euclidean distances between equal rows of q and r, and which are far:
    their squares exceed a double, so their distance is in units of _FAR."""
    apart = q - r
    with np.errstate(over="ignore"):
        d = (apart ** 2).sum(axis=1)
    far = np.isinf(d)
    d[far] = ((apart[far] / _FAR) ** 2).sum(axis=1)
    return d, far


_NEAREST = "qid long, rid long, far boolean, dist double, rlabel int"


def _local_topk(k: int):
    def run(qpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty or rpdf.empty:
            return pd.DataFrame({"qid": [], "rid": [], "far": [], "dist": [], "rlabel": []})
        q = np.stack(qpdf["features"].to_numpy())
        r = np.stack(rpdf["features"].to_numpy())
        qid, rid, rlab = qpdf["qid"].to_numpy(), rpdf["rid"].to_numpy(), rpdf["rlabel"].to_numpy()
        out = []
        for start in range(0, len(q), 16):
            at, ref = np.nonzero(_may_be_nearest(q[start:start + 16], r, k))
            d2, far = _sq_dist(q[start + at], r[ref])
            # Order by (distance, id); ids break ties exactly.  Squared distances
            # keep ties that sqrt would merge.
            order = np.lexsort((rid[ref], d2, far, at))
            place = np.arange(len(at)) - np.searchsorted(at, at)  # at is in order, also when sorted
            best = order[place < k]
            out.append(pd.DataFrame({"qid": qid[start + at[best]], "rid": rid[ref[best]], "far": far[best],
                                     "dist": d2[best], "rlabel": rlab[ref[best]]}))
        return pd.concat(out, ignore_index=True)
    return run


def nearest_neighbours(query: DataFrame, reference: DataFrame, k: int = 5,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(qid, rid, far, dist, rlabel, rank) of the k nearest reference rows per
    query row, dist being the squared Euclidean distance (of far pairs in units
    of _FAR, as it exceeds a double).
    query: (qid, features); reference: (rid, features, rlabel)."""
    nq, nr = query.count(), reference.count()
    bq, br = max(1, math.ceil(nq / block_rows)), max(1, math.ceil(nr / block_rows))
    qb = query.withColumn("qb", F.pmod(F.xxhash64("qid"), F.lit(bq)))
    rb = reference.withColumn("rb", F.pmod(F.xxhash64("rid"), F.lit(br)))
    # Each query block meets each reference block once.
    q_rep = qb.withColumn("rb", F.explode(F.sequence(F.lit(0), F.lit(br - 1)))).withColumn(
        "rb", F.col("rb").cast("long"))
    r_rep = rb.withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1)))).withColumn(
        "qb", F.col("qb").cast("long"))
    ship_package(q_rep.sparkSession)
    cand = (q_rep.groupBy("qb", "rb").cogroup(r_rep.groupBy("qb", "rb"))
            .applyInPandas(_local_topk(k), _NEAREST))
    w = Window.partitionBy("qid").orderBy("far", "dist", "rid")
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


class KNNModel(FittedModel):
    def __init__(self, reference: DataFrame, k: int):
        self.reference, self.k = reference, k

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        q = df.select(F.col("txn_id").alias("qid"), F.col(features).alias("features"))
        nn = nearest_neighbours(q, self.reference, self.k)
        votes = nn.groupBy("qid").agg((F.sum("rlabel") / F.count(F.lit(1))).alias("score"))
        return (df.join(votes.withColumnRenamed("qid", "txn_id"), "txn_id", "left")
                .withColumn("prediction", (F.col("score") > 0.5).cast("int")))

    def score_column(self, x: Column) -> Column:
        raise NotImplementedError("neighbour scores need a join; use transform")


class KNeighbors(Classifier):
    """Majority vote of the k nearest training rows by Euclidean distance."""
    name = "knn"

    def __init__(self, k: int = 5):
        self.k = k

    def fit(self, df: DataFrame) -> KNNModel:
        ref = df.select(F.col("txn_id").alias("rid"), "features",
                        F.col("label").cast("int").alias("rlabel")).persist()
        return KNNModel(ref, self.k)


class ApproxKNNModel(FittedModel):
    def __init__(self, reference: DataFrame, planes: np.ndarray, edges: list[list[float]], k: int, block_rows: int):
        self.reference, self.planes, self.edges, self.k, self.block_rows = reference, planes, edges, k, block_rows

    def cells(self, df: DataFrame) -> DataFrame:
        """df once for each table `tbl`, with its `cell` there."""
        places = [f"_p{t}" for t in range(len(self.planes))]
        cells = [f"_c{t}" for t in range(len(self.planes))]
        df = df.select("*", *[_along(F.col("features"), plane).alias(p) for plane, p in zip(self.planes, places)])
        df = Bucketizer(splitsArray=self.edges, inputCols=places, outputCols=cells, handleInvalid="keep").transform(df)
        each = F.array(*[F.struct(F.lit(t).alias("tbl"), F.col(c).cast("int").alias("cell")) for t, c in enumerate(cells)])
        return df.withColumn("_k", F.explode(each)).select("*", "_k.tbl", "_k.cell").drop("_k", *places, *cells)

    def _parts(self, df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("tbl", "cell").agg(F.ceil(F.count(F.lit(1)) / self.block_rows).cast("int").alias(name))

    def neighbours(self, q: DataFrame) -> DataFrame:
        """As nearest_neighbours, among the reference rows that share a cell."""
        ref, asked = self.cells(self.reference), self.cells(q)
        # Cells of equal rows can be large: blocks of their rows meet in tasks of their own.
        sizes = self._parts(ref, "_rs").join(self._parts(asked, "_qs"), ["tbl", "cell"]).persist()
        block = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
        each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        ref = ref.join(sizes, ["tbl", "cell"]).withColumn("rb", block("rid", "_rs")).withColumn("qb", each("_qs"))
        asked = asked.join(sizes, ["tbl", "cell"]).withColumn("qb", block("qid", "_qs")).withColumn("rb", each("_rs"))
        keys = ["tbl", "cell", "qb", "rb"]
        ship_package(q.sparkSession)
        cand = (asked.select(*keys, "qid", "features").groupBy(*keys)
                .cogroup(ref.select(*keys, "rid", "features", "rlabel").groupBy(*keys))
                .applyInPandas(_local_topk(self.k), _NEAREST))
        cand = cand.dropDuplicates(["qid", "rid"])
        w = Window.partitionBy("qid").orderBy("far", "dist", "rid")
        top = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= self.k).persist()
        full = top.groupBy("qid").count().where(F.col("count") >= self.k).select("qid").persist()
        found = top.join(full, "qid", "left_semi")
        # Query rows with fewer than k candidates get the exact search.
        rest = q.join(full, "qid", "left_anti").persist()
        if rest.count() == 0:
            return found
        exact = nearest_neighbours(rest, self.reference, self.k, self.block_rows)
        return found.unionByName(exact.select(*top.columns))

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        q = df.select(F.col("txn_id").alias("qid"), F.col(features).alias("features"))
        votes = self.neighbours(q).groupBy("qid").agg((F.sum("rlabel") / F.count(F.lit(1))).alias("score"))
        return (df.join(votes.withColumnRenamed("qid", "txn_id"), "txn_id", "left")
                .withColumn("prediction", (F.col("score") > 0.5).cast("int")))

    def score_column(self, x: Column) -> Column:
        raise NotImplementedError("neighbour scores need a join; use transform")


def _along(x: Column, direction: np.ndarray) -> Column:
    """The features' place along a direction."""
    return dot([x[j] for j in range(len(direction))], direction)


class ApproxKNeighbors(Classifier):
    """k nearest neighbours among rows that lie close along a random direction.

    Each of several tables has a direction, cut at quantiles of the training rows
    into cells of about cell_rows, so a cell stays as small when the training set
    grows.  Rows left with fewer than k candidates are searched exactly.
    Distances are Euclidean on the raw features, as in KNeighbors."""
    name = "knn_approx"

    def __init__(self, k: int = 5, n_tables: int = 4, cell_rows: int = 1000, seed: int = 0, block_rows: int = BLOCK_ROWS):
        self.k, self.n_tables, self.cell_rows = k, n_tables, cell_rows
        self.seed, self.block_rows = seed, block_rows

    def fit(self, df: DataFrame) -> ApproxKNNModel:
        planes = np.random.default_rng(self.seed).normal(size=(self.n_tables, n_features(df)))
        ref = df.select(F.col("txn_id").alias("rid"), "features", F.col("label").cast("int").alias("rlabel")).persist()
        n_cells = math.ceil(ref.count() / self.cell_rows)
        names = [f"p{t}" for t in range(self.n_tables)]
        places = ref.select(*[_along(F.col("features"), plane).alias(p) for plane, p in zip(planes, names)])
        inner = [i / n_cells for i in range(1, n_cells)]
        cuts = places.approxQuantile(names, inner, 1 / (4 * n_cells)) if inner else [[]] * self.n_tables
        edges = [[-math.inf, *sorted(set(c) - {-math.inf, math.inf}), math.inf] for c in cuts]
        # A table of one cell needs a cut for Bucketizer: everything lies below it.
        edges = [e if len(e) > 2 else [-math.inf, sys.float_info.max, math.inf] for e in edges]
        return ApproxKNNModel(ref, planes, edges, self.k, self.block_rows)
