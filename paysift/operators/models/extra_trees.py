"""Extremely randomized trees (Geurts et al., 2006), grown where the rows are.

A node is named by its path from the root: "0" for each step to the left, "1" to
the right.  Training rows carry the node they have reached in each tree.  A large
node is split by aggregates: one gives its class counts and feature ranges, from
which hashes draw a few splits, another the best of these.  Nodes small enough
for one task are grown to the end in one step, as a group.  The driver only counts
nodes while a forest grows.
"""

from __future__ import annotations

import math
import zlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.operators.models.base import Classifier, FittedModel, n_features
from paysift.session import ship_package, written

GROUP_ROWS = 20_000  # rows of a node that one task grows to the end
SENT_NODES = 2_000_000  # nodes of a forest that are sent to every task for scoring

NODES = "tree int, path string, feature int, threshold double, value double"  # feature is null for a leaf


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends only on the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _candidates(seed: int, d: int, k: int) -> Column:
    """k random varying features of a node, each with a random threshold within its
    range (low, high), as structs (draw, feature, threshold)."""
    node = [F.lit(seed), F.col("tree"), F.col("path")]

    def one(j: int) -> Column:
        low, high, u = F.col("low")[j], F.col("high")[j], _uniform(*node, F.lit(j), F.lit("threshold"))
        at = low * (1 - u) + high * u
        return F.when(high > low, F.struct(_uniform(*node, F.lit(j)).alias("draw"), F.lit(j).alias("feature"), F.when(at < high, at).otherwise(low).alias("threshold")))
    return F.slice(F.array_sort(F.array_compact(F.array(*map(one, range(d))))), 1, k)


def _impurity(zeros: Column, ones: Column) -> Column:
    """Rows times Gini impurity; null without rows."""
    return F.try_divide(F.lit(2.0) * zeros * ones, zeros + ones)


def _side() -> Column:
    return F.when(F.element_at("features", F.col("feature") + 1) <= F.col("threshold"), "0").otherwise("1")


def grow(x: np.ndarray, y: np.ndarray, k: int, rng: np.random.Generator, path: str = "") -> list[tuple]:
    """The nodes below `path` of a tree on these rows: (path, feature, threshold, value)."""
    out, todo = [], [(path, np.arange(len(y)))]
    while todo:
        path, rows = todo.pop()
        own, ones = x[rows], int(y[rows].sum())
        low, high = own.min(axis=0), own.max(axis=0)
        varying = np.flatnonzero(high > low)
        value = ones / len(rows)
        if ones in (0, len(rows)) or not len(varying):
            out.append((path, None, None, value))
            continue
        best = None
        for f in rng.permutation(varying)[:k].tolist():
            u = rng.random()
            at = low[f] * (1 - u) + high[f] * u
            at = at if at < high[f] else low[f]
            left = own[:, f] <= at
            n, n1 = int(left.sum()), int(y[rows[left]].sum())
            total = 2 * (n1 * (n - n1) / n + (ones - n1) * (len(rows) - n - ones + n1) / (len(rows) - n))
            if best is None or total < best[0]:
                best = total, f, float(at), left
        _, f, at, left = best
        out.append((path, f, at, value))
        todo += [(path + "0", rows[left]), (path + "1", rows[~left])]
    return out


def _grow_group(seed: int, k: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree, path = key
        x, y = np.stack(rows["features"].to_numpy()), rows["label"].to_numpy()
        nodes = grow(x, y, k, np.random.default_rng([seed, tree, zlib.crc32(path.encode())]), path)
        return pd.DataFrame([(tree, *node) for node in nodes], columns=["tree", "path", "feature", "threshold", "value"]).astype({"feature": "Int32"})
    return run


class ExtraTreesModel(FittedModel):
    """A forest as a table of nodes; score is the mean fraud share of the leaves."""

    def __init__(self, nodes: DataFrame, n_trees: int):
        self.nodes, self.n_trees = nodes, n_trees

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        small = self.nodes.limit(SENT_NODES + 1).count() <= SENT_NODES
        scored = self._by_arrays(df, features) if small else self.by_joins(df, features)
        return scored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))

    def _by_arrays(self, df: DataFrame, features: str) -> DataFrame:
        """Scores with all nodes at hand in every task."""
        table = self.nodes.toPandas()
        at = {key: i for i, key in enumerate(zip(table["tree"], table["path"]))}
        feature = table["feature"].fillna(-1).to_numpy(np.int64)
        threshold, value = table["threshold"].to_numpy(float), table["value"].to_numpy(float)
        children = np.array([[at.get((t, p + side), -1) for side in "01"] for t, p in zip(table["tree"], table["path"])])
        roots = [at[t, ""] for t in range(self.n_trees)]
        sent = df.sparkSession.sparkContext.broadcast((feature, threshold, children, value))

        def run(batches):
            feature, threshold, children, value = sent.value
            for rows in batches:
                x, score = np.stack(rows[features].to_numpy()) if len(rows) else np.zeros((0, 1)), np.zeros(len(rows))
                for root in roots:
                    node = np.full(len(rows), root)
                    while len(moving := np.flatnonzero(feature[node] >= 0)):
                        here = node[moving]
                        node[moving] = children[here, (x[moving, feature[here]] > threshold[here]).astype(int)]
                    score += value[node]
                yield rows.assign(score=score / len(roots))

        ship_package(df.sparkSession)
        return df.mapInPandas(run, T.StructType([*df.schema.fields, T.StructField("score", T.DoubleType())]))

    def by_joins(self, df: DataFrame, features: str = "features") -> DataFrame:
        """Scores by joining rows and nodes level by level, for forests of any size."""
        rows = written(df.withColumn("_row", F.monotonically_increasing_id()), "rows")
        trees = F.explode(F.sequence(F.lit(0), F.lit(self.n_trees - 1)))
        moving, leaves = rows.select("_row", F.col(features).alias("features"), trees.alias("tree"), F.lit("").alias("path")), []
        while True:
            met = written(moving.join(self.nodes, ["tree", "path"]), "met-nodes")
            leaves.append(met.where("feature is null").select("_row", "value"))
            if met.where("feature is not null").isEmpty():
                break
            moving = met.where("feature is not null").select("_row", "features", "tree", F.concat("path", _side()).alias("path"))
        scores = reduce(DataFrame.unionByName, leaves).groupBy("_row").agg((F.sum("value") / self.n_trees).alias("score"))
        return rows.join(scores, "_row").drop("_row")


class ExtraTrees(Classifier):
    """n_trees trees on all rows, floor(sqrt(d)) random features per node with one
    random threshold each, best Gini kept, grown until pure."""
    name = "extra_trees"

    def __init__(self, n_trees: int = 10, seed: int = 0, group_rows: int = GROUP_ROWS):
        self.n_trees, self.seed, self.group_rows = n_trees, seed, group_rows

    def fit(self, df: DataFrame) -> ExtraTreesModel:
        ship_package(df.sparkSession)
        d = n_features(df)
        k, x, node = math.isqrt(d), F.col("features"), ["tree", "path"]
        small, nodes = [], []
        rows = df.select("features", "label", F.explode(F.sequence(F.lit(0), F.lit(self.n_trees - 1))).alias("tree"), F.lit("").alias("path"))
        while True:
            stats = rows.groupBy(node).agg(
                F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1"),
                F.array(*[F.min(x[j]) for j in range(d)]).alias("low"), F.array(*[F.max(x[j]) for j in range(d)]).alias("high"))
            value = F.col("n1") / (F.col("n0") + F.col("n1"))
            stats = written(stats.select(*node, "n0", "n1", value.alias("value"), _candidates(self.seed, d, k).alias("candidates")), "open-nodes")
            large = F.col("n0") + F.col("n1") > self.group_rows
            ends = (F.col("n0") == 0) | (F.col("n1") == 0) | (F.size("candidates") == 0)
            small.append(rows.join(stats.where(~large).select(node), node))
            nodes.append(stats.where(large & ends).select(*node, F.lit(None).cast("int").alias("feature"), F.lit(None).cast("double").alias("threshold"), "value"))
            open_ = stats.where(large & ~ends)
            if open_.isEmpty():
                break
            tried = rows.join(open_.select(*node, "n0", "n1", "value", F.inline("candidates")), node).where(_side() == "0")
            zeros, ones = F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
            sides = tried.groupBy(*node, "n0", "n1", "value", "feature", "threshold").agg(zeros.alias("zeros"), ones.alias("ones"))
            total = _impurity(F.col("zeros"), F.col("ones")) + _impurity(F.col("n0") - F.col("zeros"), F.col("n1") - F.col("ones"))
            best = F.min(F.struct(total.alias("total"), "feature", "threshold", "value"))
            split = written(sides.groupBy(node).agg(best.alias("best")).select(*node, "best.feature", "best.threshold", "best.value"), "splits")
            nodes.append(split)
            rows = written(rows.join(split.drop("value"), node).select("features", "label", "tree", F.concat("path", _side()).alias("path")), "rows-by-node")
        grown = reduce(DataFrame.unionByName, small).groupBy(node).applyInPandas(_grow_group(self.seed, k), NODES)
        return ExtraTreesModel(written(reduce(DataFrame.unionByName, [*nodes, grown]), "forest"), self.n_trees)


class ExtraTree(ExtraTrees):
    """One extremely randomized tree."""
    name = "extra_tree"

    def __init__(self, seed: int = 0, group_rows: int = GROUP_ROWS):
        super().__init__(n_trees=1, seed=seed, group_rows=group_rows)
