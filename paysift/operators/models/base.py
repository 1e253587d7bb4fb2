"""Shared pieces of the classifiers.

Every classifier has `fit(df) -> model`, where df holds `features` (array of
doubles) and `label` (0/1), and `model.transform(df)` adds `score` and
`prediction`.  score is the probability of class 1, or a signed margin for
the margin classifiers; prediction is 1 when score > 0.5 (probabilities)
or > 0 (margins).

Fits never collect the training rows: the driver sees only aggregates
(moments, counts, coefficients, tree nodes) whose size is fixed by the
number of features, bins or nodes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class FittedModel:
    margin = False

    def score_column(self, x: Column) -> Column:
        raise NotImplementedError

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        s = self.score_column(F.col(features))
        out = df.withColumn("score", s.cast("double"))
        cut = 0.0 if self.margin else 0.5
        return out.withColumn("prediction", (F.col("score") > F.lit(cut)).cast("int"))


class Classifier:
    name = "classifier"

    def fit(self, df: DataFrame) -> FittedModel:
        raise NotImplementedError


def n_features(df: DataFrame, features: str = "features") -> int:
    r = df.select(F.size(features).alias("d")).first()
    if r is None:
        raise ValueError("cannot fit on an empty table")
    return int(r["d"])


class Scaler:
    """Centre and scale features for numerically stable fits.

    Values are first divided by the largest magnitude per feature, so that
    squares of very large inputs (such as account numbers with hundreds of
    digits) stay finite; then centred and divided by the population std.
    Constant features map to 0.
    """

    def __init__(self, maxabs, mean, std):
        self.maxabs = np.asarray(maxabs, float)
        self.mean = np.asarray(mean, float)
        self.std = np.asarray(std, float)

    @classmethod
    def fit(cls, df: DataFrame, d: int, features: str = "features") -> "Scaler":
        x = F.col(features)
        r = df.agg(*[F.max(F.abs(x[j])).alias(f"a{j}") for j in range(d)]).first()
        maxabs = [float(r[f"a{j}"] or 0.0) or 1.0 for j in range(d)]
        m = df.agg(*[F.avg(x[j] / F.lit(maxabs[j])).alias(f"m{j}") for j in range(d)],
                   *[F.stddev_pop(x[j] / F.lit(maxabs[j])).alias(f"s{j}") for j in range(d)]).first()
        mean = [float(m[f"m{j}"] or 0.0) for j in range(d)]
        std = [float(m[f"s{j}"] or 0.0) for j in range(d)]
        return cls(maxabs, mean, std)

    def penalties(self) -> np.ndarray:
        """What to multiply the square of each scaled weight with, so that it counts
        as the weight of the feature as it was.  For very large features it is 0."""
        scale = np.where(self.std > 0, self.std, 1.0)
        return (1.0 / scale / self.maxabs) ** 2

    def columns(self, x: Column) -> list[Column]:
        out = []
        for j in range(len(self.mean)):
            if self.std[j] > 0:
                out.append((x[j] / F.lit(float(self.maxabs[j])) - F.lit(float(self.mean[j])))
                           / F.lit(float(self.std[j])))
            else:
                out.append(F.lit(0.0))
        return out

    def array(self, x: Column) -> Column:
        return F.array(*self.columns(x))

    def apply(self, df: DataFrame, features: str = "features") -> DataFrame:
        return df.withColumn(features, self.array(F.col(features)))

    def numpy(self, x: np.ndarray) -> np.ndarray:
        safe = np.where(self.std > 0, self.std, 1.0)
        z = (x / self.maxabs - self.mean) / safe
        return np.where(self.std > 0, z, 0.0)


def dot(cols: list[Column], w) -> Column:
    """Sum of w_j * col_j as one expression."""
    acc = F.lit(0.0)
    for c, wj in zip(cols, w):
        if wj:
            acc = acc + c * F.lit(float(wj))
    return acc


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def moment_matrix(df: DataFrame, cols: list[Column], label: str = "label",
                  group: str | None = None) -> dict:
    """Counts, sums, cross products and label cross products in one aggregate,
    optionally per group value: {g: (n, s, S, sy, yy)} or (n, s, S, sy, yy)."""
    d = len(cols)
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy0"), F.sum(y * y).alias("yy")]
    aggs += [F.sum(c).alias(f"s{j}") for j, c in enumerate(cols)]
    aggs += [F.sum(c * y).alias(f"xy{j}") for j, c in enumerate(cols)]
    aggs += [F.sum(cols[i] * cols[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]
    rows = (df.groupBy(group).agg(*aggs) if group else df.agg(*aggs)).collect()

    def unpack(r):
        S = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                S[i, j] = S[j, i] = r[f"c{i}_{j}"] or 0.0
        s = np.array([r[f"s{j}"] or 0.0 for j in range(d)])
        sy = np.array([r[f"xy{j}"] or 0.0 for j in range(d)])
        return int(r["n"]), s, S, sy, float(r["yy"] or 0.0)
    if group:
        return {r[group]: unpack(r) for r in rows}
    return unpack(rows[0])
