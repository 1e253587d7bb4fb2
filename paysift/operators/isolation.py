"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Fit: each tree gets psi = min(max_samples, n) rows drawn without
replacement: a seeded hash per (row, tree) gives a uniform draw, rows under
a cut of about 4 psi / n pass a filter, and each tree keeps its psi lowest
draws.  Every tree's rows form one bounded group (about 4 psi rows) that
`applyInPandas` isolates with random axis-parallel splits to height
ceil(log2 psi).  Score: the node tables (at most 2 psi nodes per tree) are
broadcast and every row is routed in `mapInPandas`; the anomaly score is
2^(-mean path length / c(psi)), c(m) the mean unsuccessful-search path of a
binary search tree on m keys.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.session import ship_package

EULER = 0.5772156649015329

NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "size long, depth int")


def c_factor(m: float) -> float:
    """Average path length of an unsuccessful search in a BST of m keys."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER) - 2.0 * (m - 1.0) / m


def _build_fn(seed: int, height: int):
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iat[0])
        x = np.stack(pdf["features"].to_numpy())
        rng = np.random.default_rng([seed, t])
        rows = []

        def grow(idx, depth):
            node = len(rows)
            rows.append([t, node, -1, 0.0, -1, -1, len(idx), depth])
            if depth >= height or len(idx) <= 1:
                return node
            xs = x[idx]
            lo, hi = xs.min(axis=0), xs.max(axis=0)
            varying = np.nonzero(hi > lo)[0]
            if len(varying) == 0:
                return node
            f = int(rng.choice(varying))
            thr = float(rng.uniform(lo[f], hi[f]))
            go_left = xs[:, f] < thr
            rows[node][2], rows[node][3] = f, thr
            rows[node][4] = grow(idx[go_left], depth + 1)
            rows[node][5] = grow(idx[~go_left], depth + 1)
            return node
        grow(np.arange(len(x)), 0)
        return pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "left", "right",
                                           "size", "depth"])
    return build


class IsolationForestModel:
    def __init__(self, nodes: pd.DataFrame, psi: int):
        self.psi = psi
        self.trees = []
        for _, g in nodes.sort_values(["tree", "node"]).groupby("tree"):
            g = g.sort_values("node")
            size = g["size"].to_numpy(float)
            leaf_path = g["depth"].to_numpy(float) + np.array([c_factor(s) for s in size])
            self.trees.append((g["feature"].to_numpy(), g["threshold"].to_numpy(), g["left"].to_numpy(),
                               g["right"].to_numpy(), leaf_path))
        self.nodes = nodes

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for feat, thr, le, ri, leaf_path in self.trees:
            node = np.zeros(len(x), dtype=np.int64)
            while True:
                f = feat[node]
                inner = f >= 0
                if not inner.any():
                    break
                idx = np.nonzero(inner)[0]
                go = x[idx, f[idx]] < thr[node[idx]]
                node[idx] = np.where(go, le[node[idx]], ri[node[idx]])
            total += leaf_path[node]
        return total / len(self.trees)

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        model = self
        norm = c_factor(self.psi)

        def run(batches):
            for pdf in batches:
                if pdf.empty:
                    yield pdf.assign(score=pd.Series(dtype=float))
                    continue
                h = model.path_lengths(np.stack(pdf[features].to_numpy()))
                yield pdf.assign(score=np.power(2.0, -h / norm) if norm > 0 else 1.0)
        ship_package(df.sparkSession)
        schema = T.StructType([*df.schema.fields, T.StructField("score", T.DoubleType())])
        return df.mapInPandas(run, schema)

    def save(self, path: str, spark) -> None:
        spark.createDataFrame(self.nodes, NODE_SCHEMA).withColumn("psi", F.lit(self.psi)) \
            .coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, path: str, spark) -> "IsolationForestModel":
        pdf = spark.read.parquet(path).toPandas()
        return cls(pdf.drop(columns=["psi"]), int(pdf["psi"].iat[0]))


class IsolationForest:
    def __init__(self, n_trees: int = 100, max_samples: int = 256, seed: int = 42,
                 oversample: float = 4.0):
        self.n_trees, self.max_samples, self.seed, self.oversample = n_trees, max_samples, seed, oversample

    def _draws(self, df: DataFrame, rate: float) -> DataFrame:
        draw = lambda t: (F.pmod(F.xxhash64(F.col("txn_id"), t, F.lit(self.seed)), F.lit(1 << 31))
                          / F.lit(float(1 << 31)))
        tagged = F.filter(F.transform(F.sequence(F.lit(0), F.lit(self.n_trees - 1)),
                                      lambda t: F.struct(t.alias("tree"), draw(t).alias("u"))),
                          lambda s: s["u"] < F.lit(rate))
        return df.select("txn_id", "features", F.explode(tagged).alias("_d")).select(
            F.col("_d.tree").alias("tree"), F.col("_d.u").alias("u"), "txn_id", "features")

    def fit(self, df: DataFrame) -> IsolationForestModel:
        n = df.count()
        if n == 0:
            raise ValueError("cannot fit an isolation forest on an empty table")
        psi = min(self.max_samples, n)
        height = max(1, math.ceil(math.log2(psi))) if psi > 1 else 0
        rate = min(1.0, self.oversample * psi / n + 1e-9)
        while True:
            picked = self._draws(df, rate)
            w = Window.partitionBy("tree").orderBy("u", "txn_id")
            sample = picked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi).drop("_r")
            sizes = sample.groupBy("tree").count().collect()
            if rate >= 1.0 or (len(sizes) == self.n_trees and min(r["count"] for r in sizes) == psi):
                break
            rate = min(1.0, rate * 2)
        ship_package(df.sparkSession)
        nodes = sample.groupBy("tree").applyInPandas(_build_fn(self.seed, height), NODE_SCHEMA).toPandas()
        return IsolationForestModel(nodes, psi)
