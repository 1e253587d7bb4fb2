"""Naive Bayes classifiers fitted by one grouped aggregate and applied as
column expressions (log space, so posteriors do not underflow)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.operators.models.base import Classifier, FittedModel, n_features, sigmoid


class _NBModel(FittedModel):
    def __init__(self, log_joint):
        self.log_joint = log_joint   # class -> function(x Column) -> Column

    def score_column(self, x: Column) -> Column:
        # Posterior of class 1 = sigmoid(log joint 1 - log joint 0).
        return sigmoid(self.log_joint(1, x) - self.log_joint(0, x))


class GaussianNB(Classifier):
    """Per class: prior, feature means and population variances, each
    variance plus var_smoothing times the largest feature variance.

    If the square of a value would exceed a double, all features are divided by
    one power of two, which changes no posterior.
    """
    name = "gaussian_nb"

    def __init__(self, var_smoothing: float = 1e-9):
        self.var_smoothing = var_smoothing

    def fit(self, df: DataFrame) -> _NBModel:
        d = n_features(df)
        largest = df.agg(F.max(F.array_max(F.transform("features", F.abs)))).first()[0] or 0.0
        unit = 1.0 if largest < 1e150 else 2.0 ** math.frexp(largest)[1]
        x = [F.col("features")[j] / F.lit(unit) for j in range(d)]
        total = df.agg(F.count(F.lit(1)).alias("n"),
                       *[F.var_pop(x[j]).alias(f"v{j}") for j in range(d)]).first()
        eps = self.var_smoothing * max(float(total[f"v{j}"] or 0.0) for j in range(d))
        stats = {r["label"]: r for r in df.groupBy("label").agg(
            F.count(F.lit(1)).alias("n"), *[F.avg(x[j]).alias(f"m{j}") for j in range(d)],
            *[F.var_pop(x[j]).alias(f"v{j}") for j in range(d)]).collect()}
        n = total["n"]
        params = {}
        for c in (0, 1):
            if c not in stats:
                params[c] = None
                continue
            r = stats[c]
            params[c] = (math.log(r["n"] / n), [r[f"m{j}"] for j in range(d)],
                         [float(r[f"v{j}"]) + eps for j in range(d)])

        def log_joint(c, xc):
            p = params[c]
            if p is None:
                return F.lit(float("-inf"))
            prior, mu, var = p
            acc = F.lit(prior)
            for j in range(d):
                acc = acc - F.lit(0.5 * math.log(2 * math.pi * var[j])) \
                    - F.pow(xc[j] / F.lit(unit) - F.lit(mu[j]), 2) / F.lit(2 * var[j])
            return acc
        return _NBModel(log_joint)


class BernoulliNB(Classifier):
    """Features binarised at > 0; Laplace-smoothed per-class frequencies."""
    name = "bernoulli_nb"

    def __init__(self, alpha: float = 1.0):
        self.alpha = alpha

    def fit(self, df: DataFrame) -> _NBModel:
        d = n_features(df)
        x = F.col("features")
        stats = {r["label"]: r for r in df.groupBy("label").agg(
            F.count(F.lit(1)).alias("n"), *[F.count_if(x[j] > 0).alias(f"k{j}") for j in range(d)]).collect()}
        n = sum(r["n"] for r in stats.values())
        params = {}
        for c in (0, 1):
            if c not in stats:
                params[c] = None
                continue
            r = stats[c]
            p = [(r[f"k{j}"] + self.alpha) / (r["n"] + 2 * self.alpha) for j in range(d)]
            params[c] = (math.log(r["n"] / n), p)

        def log_joint(c, xc):
            if params[c] is None:
                return F.lit(float("-inf"))
            prior, p = params[c]
            acc = F.lit(prior)
            for j in range(d):
                acc = acc + F.when(xc[j] > 0, F.lit(math.log(p[j]))).otherwise(F.lit(math.log(1 - p[j])))
            return acc
        return _NBModel(log_joint)
