"""Random forests (Breiman, 2001), grown where the rows are.

Features are binned once at training-set quantiles.  Each partition counts the
classes by bin in the nodes that are still large, and the best split follows from
the sums.  Nodes small enough for one task are grown to the end there, each as a
group.  How often a tree draws a row depends on the row's id only, so a seed gives
the same forest however the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.models.base import Classifier, FittedModel
from paysift.operators.models.boosting import MAX_BINS, bin_edges
from paysift.session import ship_package

GROUP_ROWS = 200_000  # rows of a node that one task grows to the end

# Chances of being drawn at most 0, 1, 2... times in a bootstrap sample of many rows.
_DRAWN = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(15)])
_KINDS = {"feature": np.int8, "cut": np.uint8, "left": np.int32, "value": np.float64}
_GROWN = "tree int, node int, feature binary, cut binary, left binary, value binary"


class Tree:
    """Nodes as arrays: a row goes from a node to `left`, or to the next node if its bin
    of `feature` lies above `cut`.  Leaves have feature -1 and a fraud share as value."""

    def __init__(self, feature=(-1,), cut=(0,), left=(0,), value=(0.0,)):
        self.feature, self.cut, self.left, self.value = (np.array(x, k) for x, k in zip((feature, cut, left, value), _KINDS.values()))

    def reached(self, bins: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches."""
        at, moving = np.zeros(len(bins), np.int32), np.arange(len(bins))
        while len(moving := moving[self.feature[at[moving]] >= 0]):
            here = at[moving]
            at[moving] = self.left[here] + (bins[moving, self.feature[here]] > self.cut[here])
        return at

    def graft(self, parts: dict[int, Tree]) -> Tree:
        """This tree with other trees in place of some of its leaves."""
        arrays = [[getattr(self, k)] for k in _KINDS]
        size = len(self.feature)
        for node, part in parts.items():
            left = np.where(part.feature >= 0, part.left + size - 1, 0)
            for own, new in zip(arrays, (part.feature, part.cut, left, part.value)):
                own[0][node] = new[0]
                own.append(new[1:])
            size += len(part.feature) - 1
        return Tree(*map(np.concatenate, arrays))

    def depth(self) -> int:
        depth, level = 0, np.zeros(1, np.int32)
        while len(inner := level[self.feature[level] >= 0]):
            depth, level = depth + 1, np.concatenate([self.left[inner], self.left[inner] + 1])
        return depth

    def to_bytes(self) -> list[bytes]:
        return [getattr(self, k).tobytes() for k in _KINDS]

    @classmethod
    def from_row(cls, row) -> Tree:
        return cls(*(np.frombuffer(row[k], kind) for k, kind in _KINDS.items()))


def to_bins(features: pa.Array, edges: list[list[float]]) -> np.ndarray:
    """The bin of each feature, one row per row."""
    x = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), len(edges))
    return np.column_stack([np.minimum(np.searchsorted(e, x[:, j]), MAX_BINS - 1) for j, e in enumerate(edges)]).astype(np.uint8)


def drawn(keys: np.ndarray, tree: int) -> np.ndarray:
    """How often a tree draws each row."""
    h = keys.astype(np.uint64) + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_DRAWN, ((h ^ (h >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53), "right").astype(np.uint8)


def best_cut(counts: Callable[[int], np.ndarray], order: Iterable[int], k: int) -> tuple[int, int] | None:
    """The split (feature, bin) of least Gini impurity among the first k features in this
    order that vary; counts(feature) has the rows of either class in each bin."""
    best = None
    for f in order:
        zeros, ones = np.cumsum(counts(f), axis=1)
        n = zeros + ones
        at = np.flatnonzero((n > 0) & (n < n[-1]))
        if not len(at):
            continue
        z, o, m = zeros[at], ones[at], n[at]
        impurity = z * o / m + (zeros[-1] - z) * (ones[-1] - o) / (n[-1] - m)
        i = int(np.argmin(impurity))
        if best is None or impurity[i] < best[0]:
            best = impurity[i], int(f), int(at[i])
        k -= 1
        if not k:
            break
    return best and best[1:]


def grow(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, k: int, rng: np.random.Generator) -> Tree:
    """A tree on these rows, grown until its leaves are pure or their rows equal."""
    codes = np.ascontiguousarray(bins.T).astype(np.int16) + label.astype(np.int16) * MAX_BINS
    low, weight = np.ascontiguousarray(bins.T), weight.astype(float)
    feature, cut, left, value, todo = [-1], [0], [0], [0.0], [(0, np.arange(len(label)))]
    while todo:
        node, rows = todo.pop()
        w = weight[rows]
        value[node] = float(w @ label[rows] / w.sum())
        if value[node] in (0.0, 1.0):
            continue
        split = best_cut(lambda f: np.bincount(codes[f, rows], w, 2 * MAX_BINS).reshape(2, -1), rng.permutation(len(codes)).tolist(), k)
        if split:
            feature[node], cut[node], left[node] = *split, len(feature)
            below = low[split[0], rows] <= split[1]
            todo += [(len(feature), rows[below]), (len(feature) + 1, rows[~below])]
            for own, blank in ((feature, -1), (cut, 0), (left, 0), (value, 0.0)):
                own += [blank, blank]
    return Tree(feature, cut, left, value)


def _count_classes(trees: list[Tree], open_: dict[int, list[int]], edges: list[list[float]]):
    """For each open node, a partition's rows of either class by feature and bin."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = len(edges), 2, MAX_BINS
        sums = {(t, node): np.zeros(shape, np.int64) for t, nodes in open_.items() for node in nodes}
        for batch in batches:
            bins, keys, label = to_bins(batch["features"], edges), batch["key"].to_numpy(), batch["label"].to_numpy()
            for t, nodes in open_.items():
                weight, at = drawn(keys, t), trees[t].reached(bins)
                for node in nodes:
                    here = np.flatnonzero((at == node) & (weight > 0))
                    for f in range(len(edges)):
                        code = bins[here, f] + label[here].astype(np.int64) * MAX_BINS
                        sums[t, node][f] += np.bincount(code, weight[here], 2 * MAX_BINS).astype(np.int64).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"tree": pa.array([t for t, _ in sums], pa.int32()), "node": pa.array([n for _, n in sums], pa.int32()), "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})
    return run


def _split_node(seed: int, d: int, k: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(c, np.int64) for c in rows["counts"]).reshape(d, 2, MAX_BINS)
        zeros, ones = counts[0].sum(axis=1).tolist()
        split = best_cut(lambda f: counts[f], np.random.default_rng([seed, *key, 0]).permutation(d).tolist(), k) if zeros and ones else None
        f, b = split or (-1, 0)
        return pd.DataFrame([(*key, f, b, int(counts[f, :, :b + 1].sum()), zeros + ones, ones / max(zeros + ones, 1))], columns=["tree", "node", "feature", "cut", "below", "n", "value"])
    return run


def _deal_rows(trees: list[Tree], closed: set[tuple[int, int]], edges: list[list[float]]):
    """The drawn rows of each tree by the leaf that they have reached: bins, label, weight."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, keys, label = to_bins(batch["features"], edges), batch["key"].to_numpy(), batch["label"].to_numpy()
            out = []
            for t, tree in enumerate(trees):
                weight, at = drawn(keys, t), tree.reached(bins)
                rows = np.column_stack([bins, label.astype(np.uint8), weight])
                out += [(t, node, rows[(at == node) & (weight > 0)].tobytes()) for node in np.unique(at[weight > 0]).tolist() if (t, node) not in closed]
            yield pa.RecordBatch.from_pydict({"tree": pa.array([x[0] for x in out], pa.int32()), "node": pa.array([x[1] for x in out], pa.int32()), "rows": pa.array([x[2] for x in out], pa.binary())})
    return run


def _grow_group(seed: int, d: int, k: int):
    def run(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        rows = np.frombuffer(b"".join(table["rows"]), np.uint8).reshape(-1, d + 2)
        rows = rows[np.lexsort(rows.T)]  # in the same order each time
        tree = grow(rows[:, :d], rows[:, d], rows[:, d + 1], k, np.random.default_rng([seed, *key, 1]))
        return pd.DataFrame([(*key, *tree.to_bytes())], columns=["tree", "node", *_KINDS])
    return run


class ForestModel(FittedModel):
    """Score is the mean fraud share of the leaves that a row reaches."""

    def __init__(self, edges: list[list[float]], trees: list[Tree]):
        self.edges, self.trees, self._sent = edges, trees, None

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        ship_package(df.sparkSession)
        if self._sent is None:
            self._sent = df.sparkSession.sparkContext.broadcast((self.edges, self.trees))
        return super().transform(df, features)

    def score_column(self, x: Column) -> Column:
        sent = self._sent

        @F.arrow_udf("double")
        def score(x: pa.Array) -> pa.Array:
            edges, trees = sent.value
            bins = to_bins(x, edges)
            return pa.array(sum(tree.value[tree.reached(bins)] for tree in trees) / len(trees))
        return score(x)

    def shapes(self) -> list[tuple[int, int, int]]:
        """(tree, nodes, depth) of each tree."""
        return [(i, len(t.feature), t.depth()) for i, t in enumerate(self.trees)]

    def save(self, path: str, spark: SparkSession) -> None:
        rows = [(i, self.edges, *map(bytearray, t.to_bytes())) for i, t in enumerate(self.trees)]
        spark.createDataFrame(rows, "tree int, edges array<array<double>>, feature binary, cut binary, left binary, value binary").write.parquet(path)

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> ForestModel:
        rows = spark.read.parquet(path).orderBy("tree").collect()
        return cls(rows[0]["edges"], [Tree.from_row(r) for r in rows])


class RandomForest(Classifier):
    """n_trees Gini trees on bootstrap samples, grown until pure, each split the best of
    floor(sqrt(d)) random features."""
    name = "random_forest"

    def __init__(self, n_trees: int = 100, seed: int = 0, group_rows: int = GROUP_ROWS):
        self.n_trees, self.seed, self.group_rows = n_trees, seed, group_rows

    def tried(self, d: int) -> int:
        """Features tried at a split."""
        return math.isqrt(d)

    def fit(self, df: DataFrame) -> ForestModel:
        ship_package(df.sparkSession)
        edges = bin_edges(df, MAX_BINS)
        d, k = len(edges), self.tried(len(edges))
        row = F.col("txn_id") if "txn_id" in df.columns else F.monotonically_increasing_id()
        data = df.select(F.xxhash64(row, F.lit(self.seed)).alias("key"), F.col("label").cast("int").alias("label"), "features")
        n, share = data.agg(F.count("*"), F.avg("label")).first()
        trees, closed = [Tree(value=[share]) for _ in range(self.n_trees)], set()  # a tree may draw none of very few rows
        open_ = {t: [0] for t in range(self.n_trees)} if n > self.group_rows else {}
        while open_:
            counts = data.mapInArrow(_count_classes(trees, open_, edges), "tree int, node int, counts binary")
            splits = counts.groupBy("tree", "node").applyInPandas(_split_node(self.seed, d, k), "tree int, node int, feature int, cut int, below long, n long, value double").collect()
            open_ = {}
            for r in sorted(splits):
                tree = trees[r.tree]
                if r.feature < 0:
                    closed.add((r.tree, r.node))
                    tree.value[r.node] = r.value
                    continue
                first = len(tree.feature)
                trees[r.tree] = tree.graft({r.node: Tree([r.feature, -1, -1], [r.cut, 0, 0], [1, 0, 0], [r.value, 0, 0])})
                large = [first + i for i, n in enumerate((r.below, r.n - r.below)) if n > self.group_rows]
                if large:
                    open_.setdefault(r.tree, []).extend(large)
        groups = sum(int((t.feature < 0).sum()) for t in trees)
        dealt = data.mapInArrow(_deal_rows(trees, closed, edges), "tree int, node int, rows binary").repartition(groups, "tree", "node")
        parts: dict[int, dict[int, Tree]] = {}
        for r in dealt.groupBy("tree", "node").applyInPandas(_grow_group(self.seed, d, k), _GROWN).collect():
            parts.setdefault(r.tree, {})[r.node] = Tree.from_row(r)
        return ForestModel(edges, [t.graft(dict(sorted(parts.get(i, {}).items()))) for i, t in enumerate(trees)])


class Bagging(RandomForest):
    """As RandomForest, but 10 trees, and all features are tried at each split."""
    name = "bagging"

    def __init__(self, n_trees: int = 10, seed: int = 0, group_rows: int = GROUP_ROWS):
        super().__init__(n_trees, seed, group_rows)

    def tried(self, d: int) -> int:
        return d
