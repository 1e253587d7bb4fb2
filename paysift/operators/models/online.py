"""Online linear classifiers trained by iterative parameter mixing.

Each epoch, every partition runs the online update over its rows (in a
seeded order, a batch at a time) starting from the same weights, and the new
weights are averaged, weighted by row count (McDonald et al., 2010).  Rows are
dealt to partitions by txn_id, so a fit doesn't depend on how the input was
partitioned.  Features are scaled first; labels are -1/+1; score is the margin w . z + b.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import ship_package

from paysift.operators.models.base import Classifier, Scaler, n_features
from paysift.operators.models.moments import LinearModel
from paysift.operators.partitioning import stable_layout


def _epoch_fn(update, w0: np.ndarray, t0: int, epoch: int, seed: int):
    def run(batches):
        w, t = w0.copy(), t0
        for number, pdf in enumerate(batches):
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy())
            x = np.hstack([x, np.ones((len(x), 1))])
            y = np.where(pdf["label"].to_numpy() == 1, 1.0, -1.0)
            for i in np.random.default_rng([seed, epoch, number]).permutation(len(x)):
                t += 1
                w = update(w, x[i], y[i], t)
        if t > t0:
            yield pd.DataFrame({"n": [t - t0], "w": [w.tolist()]})
    return run


class _Online(Classifier):
    epochs = 5
    seed = 0

    def update(self, w, x, y, t):
        raise NotImplementedError

    def fit(self, df: DataFrame) -> LinearModel:
        d = n_features(df)
        sc = Scaler.fit(df, d)
        data = stable_layout(sc.apply(df).select("txn_id", "features", "label"), order=F.xxhash64("txn_id")).persist()
        n_total = data.count()
        w = np.zeros(d + 1)
        seen = 0
        for e in range(self.epochs):
            fn = _epoch_fn(self.update, w, seen, e, self.seed)
            ship_package(data.sparkSession)
            parts = data.mapInPandas(fn, "n long, w array<double>").collect()
            if not parts:
                break
            tot = sum(p["n"] for p in parts)
            w = sum(np.asarray(p["w"]) * p["n"] for p in parts) / tot
            seen += n_total
        data.unpersist()
        return LinearModel(sc, w[:d], w[d])


class Perceptron(_Online):
    """On each mistake w += y x (rate 1, no penalty)."""
    name = "perceptron"

    def update(self, w, x, y, t):
        return w + y * x if y * (w @ x) <= 0 else w


class PassiveAggressive(_Online):
    """PA-I: after a row with hinge loss l > 0, w += y x min(C, l / |x|^2)."""
    name = "passive_aggressive"

    def __init__(self, C: float = 1.0):
        self.C = C

    def update(self, w, x, y, t):
        loss = 1.0 - y * (w @ x)
        if loss <= 0:
            return w
        return w + y * x * min(self.C, loss / max(x @ x, 1e-12))


class SGDHinge(_Online):
    """Hinge loss plus alpha |w|^2 / 2 with the decaying step
    1 / (alpha (t0 + t)), the intercept unpenalised."""
    name = "sgd_classifier"

    def __init__(self, alpha: float = 1e-4):
        self.alpha = alpha
        self.t0 = 1.0 / (alpha * 1.0)

    def update(self, w, x, y, t):
        eta = 1.0 / (self.alpha * (self.t0 + t))
        g = -y * x if y * (w @ x) < 1 else np.zeros_like(w)
        reg = self.alpha * w
        reg[-1] = 0.0
        return w - eta * (g + reg)
