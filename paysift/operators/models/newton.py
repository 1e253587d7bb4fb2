"""Batched Newton fits of L2-penalised logistic regression.

Many models (for example every penalty and fold of a cross-validation) are
fitted together: each Newton step is one pass in which every partition
computes, with NumPy, the gradient and Hessian contributions of its rows
for every model, and Spark sums them per model.  The driver solves the
small (d+1) x (d+1) systems.  Rows carry a `fold` column; model m trains on
rows whose fold differs from its held-out fold (-1 holds out nothing).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import ship_package


def _partials(models: np.ndarray, holdout: np.ndarray, penalty_weight: np.ndarray):
    d1 = models.shape[1]

    def run(batches):
        g = np.zeros((len(models), d1))
        h = np.zeros((len(models), d1, d1))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy())
            x = np.hstack([x, np.ones((len(x), 1))])
            y = pdf["label"].to_numpy(float)
            fold = pdf["fold"].to_numpy()
            for m in range(len(models)):
                use = fold != holdout[m]
                if not use.any():
                    continue
                xm, ym = x[use], y[use]
                p = 1.0 / (1.0 + np.exp(-np.clip(xm @ models[m], -500, 500)))
                g[m] += penalty_weight[m] * (xm.T @ (p - ym))
                h[m] += penalty_weight[m] * ((xm * (p * (1 - p))[:, None]).T @ xm)
        rows = [(m, np.concatenate([g[m], h[m].ravel()]).tolist()) for m in range(len(models))]
        yield pd.DataFrame(rows, columns=["model", "v"])
    return run


def fit_logistic(df: DataFrame, d: int, cs: list[float], holdouts: list[int],
                 max_iter: int = 30, tol: float = 1e-6, init: np.ndarray | None = None, penalties: np.ndarray | None = None) -> np.ndarray:
    """Weights (len(cs) x (d+1), intercept last) minimising
    |w|^2 / 2 + C * sum of log losses for each (C, held-out fold) pair.
    penalties, if given, multiply the squares of the single weights.

    df holds `features` (already scaled), `label` and `fold`.
    """
    k = len(cs)
    W = np.zeros((k, d + 1)) if init is None else np.array(init, float).reshape(k, d + 1)
    C = np.asarray(cs, float)
    hold = np.asarray(holdouts)
    pen = np.diag(np.append(np.ones(d) if penalties is None else penalties, 0.0))
    data = df.select("features", "label", "fold")
    for _ in range(max_iter):
        fn = _partials(W.copy(), hold, C)
        ship_package(data.sparkSession)
        part = data.mapInPandas(fn, "model int, v array<double>")
        sums = (part.select("model", F.posexplode("v").alias("i", "x"))
                .groupBy("model", "i").agg(F.sum("x").alias("x")).collect())
        vec = np.zeros((k, (d + 1) + (d + 1) ** 2))
        for r in sums:
            vec[r["model"], r["i"]] = r["x"]
        biggest = 0.0
        for m in range(k):
            g = vec[m, :d + 1] + pen @ W[m]
            H = vec[m, d + 1:].reshape(d + 1, d + 1) + pen
            step = np.linalg.lstsq(H, g, rcond=None)[0]
            norm = np.abs(step).max()
            if norm > 10.0:
                step *= 10.0 / norm
            W[m] -= step
            biggest = max(biggest, float(np.abs(step).max()) / (1.0 + float(np.abs(W[m]).max())))
        if biggest < tol:
            break
    return W


def _sum_partials(part: DataFrame, k: int, width: int) -> np.ndarray:
    sums = (part.select("model", F.posexplode("v").alias("i", "x"))
            .groupBy("model", "i").agg(F.sum("x").alias("x")).collect())
    vec = np.zeros((k, width))
    for r in sums:
        vec[r["model"], r["i"]] = r["x"]
    return vec


def logistic_hessian(df: DataFrame, d: int, w: np.ndarray, C: float) -> np.ndarray:
    """The penalised Hessian I' + C X'SX at w (intercept unpenalised)."""
    data = df.select("features", "label", F.lit(0).alias("fold"))
    fn = _partials(w[None, :].copy(), np.array([-1]), np.array([C]))
    ship_package(data.sparkSession)
    vec = _sum_partials(data.mapInPandas(fn, "model int, v array<double>"), 1, (d + 1) + (d + 1) ** 2)
    pen = np.eye(d + 1)
    pen[d, d] = 0.0
    return vec[0, d + 1:].reshape(d + 1, d + 1) + pen


def _hinge_partials(w: np.ndarray, target: float):
    def run(batches):
        d1 = len(w)
        acc = np.zeros(d1 + d1 * d1 + 1)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy())
            x = np.hstack([x, np.ones((len(x), 1))])
            y = np.where(pdf["label"].to_numpy() == 1, 1.0, -1.0)
            act = y * (x @ w) < target
            xa, ya = x[act], y[act]
            acc[:d1] += xa.T @ ya
            acc[d1:d1 + d1 * d1] += (xa.T @ xa).ravel()
            acc[-1] += act.sum()
        yield pd.DataFrame({"model": [0], "v": [acc.tolist()]})
    return run


def fit_squared_hinge(df: DataFrame, d: int, C: float, target: float = 1.0,
                      max_iter: int = 30, tol: float = 1e-8) -> np.ndarray:
    """Minimise |w|^2 / 2 + C sum of max(0, target - y f)^2 by generalised
    Newton steps; each step sums X'X and X'y over the rows inside the margin
    with NumPy per partition.  Returns w with the intercept last."""
    pen = np.eye(d + 1)
    pen[d, d] = 0.0
    w = np.zeros(d + 1)
    data = df.select("features", "label")
    ship_package(data.sparkSession)
    width = (d + 1) + (d + 1) ** 2 + 1
    for _ in range(max_iter):
        vec = _sum_partials(data.mapInPandas(_hinge_partials(w.copy(), target), "model int, v array<double>"),
                            1, width)[0]
        xy = vec[:d + 1]
        A = vec[d + 1:d + 1 + (d + 1) ** 2].reshape(d + 1, d + 1)
        H = pen + 2 * C * A
        g = pen @ w + 2 * C * (A @ w - target * xy)
        step = np.linalg.lstsq(H, g, rcond=None)[0]
        w = w - step
        if float(np.abs(step).max()) < tol * (1.0 + float(np.abs(w).max())):
            break
    return w
