"""Boosted trees on binned features: real AdaBoost (SAMME.R) of stumps, and
gradient boosting of log loss.

Features are binned once at training-set quantiles.  Each level of a tree is one
aggregate per (node, feature, bin), so the driver sees histograms of a fixed size.
Rows carry the sum of the trees so far; it is stored anew every STORED_ROUNDS
trees, so a tree costs the same whatever its number.  A training set that fits
into one task is boosted there by the same rules.
"""

from __future__ import annotations

import math

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.operators.models.base import Classifier, FittedModel, n_features, sigmoid
from paysift.session import ship_package, written

STORED_ROUNDS = 10
MAX_BINS = 256
GROUP_ROWS = 50_000  # rows that one task boosts alone


def _gini(n0, n1):
    n = n0 + n1
    return 0.0 if n == 0 else 1.0 - (n0 / n) ** 2 - (n1 / n) ** 2


def bin_edges(df: DataFrame, n_bins: int) -> list[list[float]]:
    """Upper edges of up to n_bins quantile bins of each feature."""
    d, x = n_features(df), F.col("features")
    probs = [i / n_bins for i in range(1, n_bins)]
    q = df.agg(*[F.percentile_approx(x[j], probs, 10_000).alias(f"q{j}") for j in range(d)],
               *[F.max(x[j]).alias(f"m{j}") for j in range(d)]).first()
    return [sorted(set(q[f"q{j}"]) | {q[f"m{j}"]}) for j in range(d)]


def binned(df: DataFrame, n_bins: int) -> tuple[list[list[float]], DataFrame]:
    """The edges of bin_edges, and the rows with their label and, in _b, the bin of
    each feature."""
    edges, x = bin_edges(df, n_bins), F.col("features")

    def below(v):
        return lambda e: e < v
    bins = F.array(*[F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges[j]]), below(x[j]))) for j in range(len(edges))])
    return edges, df.select("label", bins.alias("_b"))


class StumpModel(FittedModel):
    def __init__(self, edges, stumps, n_rounds):
        self.edges, self.stumps, self.n_rounds = edges, stumps, n_rounds

    def decision(self, x: Column) -> Column:
        acc = F.lit(0.0)
        for f, b, a_left, a_right in self.stumps:
            acc = acc + F.when(x[f] <= F.lit(float(self.edges[f][b])), F.lit(a_left)).otherwise(F.lit(a_right))
        return acc

    def score_column(self, x: Column) -> Column:
        return sigmoid(F.lit(2.0 / max(self.n_rounds, 1)) * self.decision(x))


class AdaBoostStumps(Classifier):
    """Real AdaBoost (SAMME.R) of depth-1 trees, learning rate 1: each stump
    adds h = log(p1 / p0) / 2 of its leaf's weighted class shares, and row
    weights are exp(-y D) with y = -1/+1 and D the sum of stumps so far."""
    name = "adaboost"

    def __init__(self, n_rounds: int = 50, n_bins: int = 256):
        self.n_rounds, self.n_bins = n_rounds, n_bins

    def fit(self, df: DataFrame) -> StumpModel:
        edges, data = binned(df, self.n_bins)
        data = written(data.select(F.when(F.col("label") == 1, 1.0).otherwise(-1.0).alias("_y"), "_b", F.lit(0.0).alias("_d")), "margins")
        eps = np.finfo(float).eps
        stumps = []
        decision = F.col("_d")
        for _ in range(self.n_rounds):
            if len(stumps) % STORED_ROUNDS == 0 and stumps:
                data = written(data.select("_y", "_b", decision.alias("_d")), "margins")
                decision = F.col("_d")
            w = F.exp(F.least(-F.col("_y") * decision, F.lit(700.0)))
            rows = (data.select("_y", w.alias("_w"), F.posexplode("_b").alias("f", "bin"))
                    .groupBy("f", "bin")
                    .agg(F.sum(F.when(F.col("_y") > 0, F.col("_w")).otherwise(0.0)).alias("w1"),
                         F.sum(F.when(F.col("_y") < 0, F.col("_w")).otherwise(0.0)).alias("w0"))
                    .collect())
            per: dict = {}
            for r in rows:
                per.setdefault(r["f"], {})[r["bin"]] = (r["w0"], r["w1"])
            best = None
            for f, table in per.items():
                ordered = sorted(table.items())
                t0 = sum(v[0] for _, v in ordered)
                t1 = sum(v[1] for _, v in ordered)
                c0 = c1 = 0.0
                for b, (w0, w1) in ordered[:-1]:
                    c0, c1 = c0 + w0, c1 + w1
                    r0, r1 = t0 - c0, t1 - c1
                    imp = (c0 + c1) * _gini(c0, c1) + (r0 + r1) * _gini(r0, r1)
                    if best is None or imp < best[0] - 1e-12:
                        best = (imp, f, b, (c0, c1), (r0, r1))
            if best is None:
                break
            _, f, b, (l0, l1), (r0, r1) = best
            if l0 + l1 + r0 + r1 <= 0:
                break

            def half_log(w0, w1):
                p1 = min(max(w1 / (w0 + w1), eps), 1 - eps) if w0 + w1 > 0 else 0.5
                return 0.5 * math.log(p1 / (1 - p1))
            stump = (int(f), int(b), half_log(l0, l1), half_log(r0, r1))
            stumps.append(stump)
            if min(l0, l1) + min(r0, r1) <= 0:
                break
            xb = F.col("_b")[stump[0]]
            decision = decision + F.when(xb <= F.lit(stump[1]), F.lit(stump[2])).otherwise(F.lit(stump[3]))
        return StumpModel(edges, stumps, len(stumps))


class Tree:
    """A regression tree: splits (feature, bin) and values of leaves, by the path
    from the root ("0" for bins up to that of the split, "1" for the others)."""

    def __init__(self):
        self.splits: dict[str, tuple[int, int]] = {}
        self.values: dict[str, float] = {}

    def choose(self, at, leaf, path: str = "") -> Column:
        """What `leaf` gives for the leaf that a row reaches; at(feature, bin) says
        whether the row goes to the left."""
        if path not in self.splits:
            return leaf(path)
        return F.when(at(*self.splits[path]), self.choose(at, leaf, path + "0")).otherwise(self.choose(at, leaf, path + "1"))

    def value(self, at) -> Column:
        return self.choose(at, lambda path: F.lit(float(self.values[path])))


def _in_bins(feature: int, bin_: int) -> Column:
    return F.col("_b")[feature] <= bin_


Histograms = dict[str, dict[int, tuple[np.ndarray, np.ndarray]]]


def best_split(histogram: dict[int, tuple[np.ndarray, np.ndarray]]) -> tuple | None:
    """The split of a node that leaves the least squared error of the gradients:
    (feature, bin, left sums, right sums), from the bins of each feature in order
    and their sums (rows, gradient, curvature).  None if no split gains anything."""
    best = None
    for f, (bins, sums) in sorted(histogram.items()):
        left = np.cumsum(sums, axis=0)
        left, total = left[:-1], left[-1]
        right = total - left
        gain = left[:, 1] ** 2 / left[:, 0] + right[:, 1] ** 2 / right[:, 0] - total[1] ** 2 / total[0]
        top = gain.max(initial=0.0)
        if top > 1e-12 and (best is None or top > best[0] * (1 + 1e-9)):
            i = int(np.argmax(gain >= top * (1 - 1e-9)))  # the first of equal ones, whatever the order of summing
            best = top, f, int(bins[i]), left[i], right[i]
    return best and best[1:]


class _Table:
    """Training rows as a table, for any number of them."""

    def __init__(self, data: DataFrame, start: float):
        self.data, self.recent = written(data.withColumn("_m", F.lit(start)), "margins"), []

    def _margin(self) -> Column:
        return reduce(Column.__add__, [t.value(_in_bins) for t in self.recent], F.col("_m"))

    def add(self, tree: Tree) -> None:
        self.recent.append(tree)
        if len(self.recent) == STORED_ROUNDS:
            self.data, self.recent = written(self.data.withColumn("_m", self._margin()), "margins"), []

    def histograms(self, tree: Tree, nodes: list[str]) -> Histograms:
        sums = self.data.mapInArrow(_sum_partition(self.recent, tree, nodes), "node string, f int, bin int, n double, g double, h double")
        rows = sums.groupBy("node", "f", "bin").agg(*[F.sum(c).alias(c) for c in "ngh"]).toPandas().sort_values("bin")
        out: Histograms = {}
        for (node, f), part in rows.groupby(["node", "f"]):
            out.setdefault(node, {})[f] = part["bin"].to_numpy(), part[["n", "g", "h"]].to_numpy(float)
        return out


def _sum_partition(recent: list[Tree], tree: Tree, nodes: list[str]):
    """The histograms of a partition's rows, one row a bin."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            if not len(batch):
                continue
            rows = _Arrays(batch["_b"].flatten().to_numpy().reshape(len(batch), -1), batch["label"].to_numpy(), batch["_m"].to_numpy())
            for t in recent:
                rows.add(t)
            for path, histogram in rows.histograms(tree, nodes).items():
                for f, (bins, part) in histogram.items():
                    own = sums.get((path, f), np.zeros((0, 3)))
                    more = int(bins.max(initial=-1)) + 1 - len(own)
                    sums[path, f] = own = np.pad(own, ((0, max(more, 0)), (0, 0)))
                    own[bins] += part
        for (path, f), own in sums.items():
            held = np.flatnonzero(own[:, 0])
            yield pa.RecordBatch.from_pydict({"node": pa.array([path] * len(held), pa.string()), "f": pa.array([f] * len(held), pa.int32()), "bin": pa.array(held, pa.int32())}
                                             | {c: pa.array(own[held, i]) for i, c in enumerate("ngh")})
    return run


class _Arrays:
    """The same for few rows, in one task."""

    def __init__(self, bins: np.ndarray, label: np.ndarray, start: float | np.ndarray):
        self.bins, self.label, self.margin = bins, label, np.full(len(label), start)

    def _reached(self, tree: Tree) -> dict[str, np.ndarray]:
        """The rows that reach each leaf."""
        out, todo = {}, [("", np.arange(len(self.label)))]
        while todo:
            path, rows = todo.pop()
            if path not in tree.splits:
                out[path] = rows
                continue
            f, b = tree.splits[path]
            left = self.bins[rows, f] <= b
            todo += [(path + "0", rows[left]), (path + "1", rows[~left])]
        return out

    def add(self, tree: Tree) -> None:
        for path, rows in self._reached(tree).items():
            self.margin[rows] += tree.values[path]

    def histograms(self, tree: Tree, nodes: list[str]) -> Histograms:
        p = 1 / (1 + np.exp(-self.margin))
        g, h, reached, out = self.label - p, p * (1 - p), self._reached(tree), {}
        for path in nodes:
            rows, out[path] = reached[path], {}
            for f in range(self.bins.shape[1]):
                own = self.bins[rows, f]
                sums = np.column_stack([np.bincount(own, w) for w in (np.ones(len(rows)), g[rows], h[rows])])
                held = np.flatnonzero(sums[:, 0])
                out[path][f] = held, sums[held]
        return out


def boost(rows: _Table | _Arrays, n_trees: int, depth: int, rate: float) -> list[Tree]:
    """n_trees trees, each fitted to the gradients that those before it leave."""
    trees = []
    for _ in range(n_trees):
        tree, sums, nodes = Tree(), {}, [""]
        for _ in range(depth):
            found, nodes = rows.histograms(tree, nodes), []
            for path, histogram in sorted(found.items()):
                sums.setdefault(path, histogram[0][1].sum(axis=0))
                if best := best_split(histogram):
                    f, b, sums[path + "0"], sums[path + "1"] = best
                    tree.splits[path] = f, b
                    nodes += [path + "0", path + "1"]
            if not nodes:
                break
        tree.values = {path: float(rate * g / max(h, 1e-12)) for path, (_, g, h) in sums.items() if path not in tree.splits}
        trees.append(tree)
        rows.add(tree)
    return trees


_TREES = "tree int, path string, feature int, bin int, value double"


def _boost_group(start: float, n_trees: int, depth: int, rate: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        trees = boost(_Arrays(np.stack(rows["_b"].to_numpy()), rows["label"].to_numpy(float), start), n_trees, depth, rate)
        nodes = [(i, path, f, b, None) for i, t in enumerate(trees) for path, (f, b) in t.splits.items()]
        nodes += [(i, path, None, None, v) for i, t in enumerate(trees) for path, v in t.values.items()]
        return pd.DataFrame(nodes, columns=["tree", "path", "feature", "bin", "value"]).astype({"feature": "Int32", "bin": "Int32", "value": float})
    return run


class BoostedModel(FittedModel):
    def __init__(self, edges: list[list[float]], start: float, trees: list[Tree]):
        self.edges, self.start, self.trees = edges, start, trees

    def score_column(self, x: Column) -> Column:
        def at(feature: int, bin_: int) -> Column:
            return x[feature] <= F.lit(float(self.edges[feature][bin_]))
        return sigmoid(reduce(Column.__add__, [t.value(at) for t in self.trees], F.lit(float(self.start))))


class GradientBoosting(Classifier):
    """n_trees regression trees fitted in turn to the gradients of the log loss,
    starting from the log-odds of the training rows.  The value of a leaf is one
    Newton step, times `rate`."""
    name = "gradient_boosting"

    def __init__(self, n_trees: int = 100, depth: int = 3, rate: float = 0.1, n_bins: int = MAX_BINS, group_rows: int = GROUP_ROWS):
        self.n_trees, self.depth, self.rate, self.n_bins, self.group_rows = n_trees, depth, rate, n_bins, group_rows

    def fit(self, df: DataFrame) -> BoostedModel:
        edges, data = binned(df, self.n_bins)
        n, ones = df.agg(F.count("*"), F.sum("label")).first()
        if ones in (0, n):
            raise ValueError("boosting needs both classes in the training rows")
        start = math.log(ones / (n - ones))
        ship_package(df.sparkSession)
        if n > self.group_rows:
            return BoostedModel(edges, start, boost(_Table(data, start), self.n_trees, self.depth, self.rate))
        # Few rows: one task grows all trees, and their nodes come back.
        trees = [Tree() for _ in range(self.n_trees)]
        for r in data.groupBy().applyInPandas(_boost_group(start, self.n_trees, self.depth, self.rate), _TREES).collect():
            if r["feature"] is None:
                trees[r["tree"]].values[r["path"]] = r["value"]
            else:
                trees[r["tree"]].splits[r["path"]] = r["feature"], r["bin"]
        return BoostedModel(edges, start, trees)
