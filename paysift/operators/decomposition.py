"""Principal components from one covariance aggregate."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.models.base import dot, moment_matrix


def principal_components(df: DataFrame, d: int, k: int = 3, features: str = "features"):
    """(components k x d, eigenvalues k) of the population covariance; each
    component signed so its largest-magnitude loading is positive."""
    cols = [F.col(features)[j] for j in range(d)]
    n, s, S, _, _ = moment_matrix(df.withColumn("label", F.lit(0)), cols)
    mu = s / n
    cov = S / n - np.outer(mu, mu)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = vecs[:, order].T
    for i in range(len(comps)):
        if comps[i, np.argmax(np.abs(comps[i]))] < 0:
            comps[i] = -comps[i]
    return comps, vals[order]


def project(df: DataFrame, comps, d: int, features: str = "features", prefix: str = "pc") -> DataFrame:
    cols = [F.col(features)[j] for j in range(d)]
    return df.select("*", *[dot(cols, comps[i]).alias(f"{prefix}{i + 1}") for i in range(len(comps))])
