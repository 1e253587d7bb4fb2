"""Kernel classifiers through a Nystrom feature map (Williams and Seeger,
2001).

A bounded set of landmark rows (the first m training rows in a seeded hash
order) defines phi(x) = k(x, L) U diag(lambda)^(-1/2), where k(L, L) =
U diag(lambda) U'.  Linear fits on phi approximate the kernel machines:

* Gaussian process: Laplace mode of the logistic-likelihood posterior
  (penalised logistic regression, C = 1) and the probit-corrected
  predictive probability.
* RBF SVC: squared-hinge SVM on phi, C = 1, with a Platt sigmoid.
* Nu-SVC: the margin target rho is re-set, between fits, to the
  nu-quantile of the training margins, so about nu of rows fall inside it
  (Schoelkopf et al., 2000); Platt sigmoid as above.

Features are scaled (see base.Scaler) before the kernel; on raw features
the RBF kernel between rows vanishes.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.functions.columns import hash_order_key
from paysift.operators.models.base import Classifier, FittedModel, Scaler, n_features
from paysift.operators.models.newton import fit_logistic, fit_squared_hinge, logistic_hessian
from paysift.operators.partitioning import stored_rows
from paysift.operators.ranking import kth_by_hash, within_first
from paysift.session import ship_package


class FeatureMap:
    def __init__(self, scaler: Scaler, landmarks: np.ndarray, proj: np.ndarray, gamma: float):
        self.scaler, self.landmarks, self.proj, self.gamma = scaler, landmarks, proj, gamma

    def numpy(self, x: np.ndarray) -> np.ndarray:
        z = self.scaler.numpy(x)
        d2 = ((z[:, None, :] - self.landmarks[None, :, :]) ** 2).sum(axis=2)
        return np.exp(-self.gamma * d2) @ self.proj

    def apply(self, df: DataFrame, features: str = "features") -> DataFrame:
        fm = self

        def run(batches):
            for pdf in batches:
                if pdf.empty:
                    yield pdf
                    continue
                phi = fm.numpy(np.stack(pdf[features].to_numpy()))
                yield pdf.assign(**{features: list(phi)})
        ship_package(df.sparkSession)
        return df.mapInPandas(run, df.schema)


def fit_feature_map(df: DataFrame, d: int, gamma: float, m: int, seed: int) -> FeatureMap:
    sc = Scaler.fit(df, d)
    h = df.withColumn("_h", hash_order_key("landmark", seed))
    n = h.count()
    cut = kth_by_hash(h, "_h", "txn_id", min(m, n), n)
    rows = h.where(within_first("_h", "txn_id", cut)).select("features").collect()
    land = sc.numpy(np.array([r["features"] for r in rows], float))
    K = np.exp(-gamma * ((land[:, None, :] - land[None, :, :]) ** 2).sum(axis=2))
    vals, vecs = np.linalg.eigh(K)
    keep = vals > 1e-8 * vals.max()
    proj = vecs[:, keep] / np.sqrt(vals[keep])
    return FeatureMap(sc, land, proj, gamma)


class _MappedModel(FittedModel):
    """Scores rows in mapInPandas: phi(x), then a probability."""

    def __init__(self, fmap: FeatureMap, prob_fn):
        self.fmap, self.prob_fn = fmap, prob_fn

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        fm, prob = self.fmap, self.prob_fn

        def run(batches):
            for pdf in batches:
                if pdf.empty:
                    yield pdf.assign(score=pd.Series(dtype=float))
                    continue
                phi = fm.numpy(np.stack(pdf[features].to_numpy()))
                yield pdf.assign(score=prob(np.hstack([phi, np.ones((len(phi), 1))])))
        ship_package(df.sparkSession)
        schema = T.StructType([*df.schema.fields, T.StructField("score", T.DoubleType())])
        return df.mapInPandas(run, schema).withColumn("prediction", (F.col("score") > 0.5).cast("int"))

    def score_column(self, x: Column) -> Column:
        raise NotImplementedError("kernel scores run in mapInPandas; use transform")


def _mapped_train(df: DataFrame, fmap: FeatureMap) -> DataFrame:
    return stored_rows(fmap.apply(df.select("txn_id", "features", "label")).withColumn("fold", F.lit(0)))


class GaussianProcess(Classifier):
    """Binary GP classification, kernel exp(-|x - y|^2 / 2), Laplace
    approximation, through m landmark rows."""
    name = "gaussian_process"

    def __init__(self, length_scale: float = 1.0, n_landmarks: int = 100, seed: int = 0):
        self.gamma = 1.0 / (2.0 * length_scale ** 2)
        self.m, self.seed = n_landmarks, seed

    def fit(self, df: DataFrame) -> _MappedModel:
        d = n_features(df)
        fmap = fit_feature_map(df, d, self.gamma, self.m, self.seed)
        data = _mapped_train(df, fmap)
        r = fmap.proj.shape[1]
        w = fit_logistic(data, r, [1.0], [-1])[0]
        cov = np.linalg.pinv(logistic_hessian(data, r, w, 1.0))
        data.unpersist()

        def prob(phi1):
            mean = phi1 @ w
            var = np.einsum("ij,jk,ik->i", phi1, cov, phi1)
            return 1.0 / (1.0 + np.exp(-mean / np.sqrt(1.0 + math.pi * var / 8.0)))
        return _MappedModel(fmap, prob)


def _platt(data: DataFrame, w: np.ndarray) -> tuple[float, float]:
    """Sigmoid a * margin + b fitted to the labels by logistic regression."""
    def margins(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy())
            m = np.hstack([x, np.ones((len(x), 1))]) @ w
            yield pd.DataFrame({"features": [[float(v)] for v in m], "label": pdf["label"].to_numpy(),
                                "fold": 0})
    ship_package(data.sparkSession)
    md = data.mapInPandas(margins, "features array<double>, label int, fold int")
    ab = fit_logistic(md, 1, [1e4], [-1])[0]
    return float(ab[0]), float(ab[1])


class RBFSVC(Classifier):
    """Soft-margin SVM, kernel exp(-gamma |x - y|^2), gamma = 1 / d, C = 1,
    squared hinge on the Nystrom features; Platt probabilities."""
    name = "rbf_svc"

    def __init__(self, C: float = 1.0, gamma: float | None = None, n_landmarks: int = 100, seed: int = 0):
        self.C, self.gamma, self.m, self.seed = C, gamma, n_landmarks, seed

    def _fit_margin(self, data: DataFrame, r: int) -> np.ndarray:
        return fit_squared_hinge(data, r, self.C)

    def fit(self, df: DataFrame) -> _MappedModel:
        d = n_features(df)
        gamma = self.gamma or 1.0 / d
        fmap = fit_feature_map(df, d, gamma, self.m, self.seed)
        data = _mapped_train(df, fmap)
        w = self._fit_margin(data, fmap.proj.shape[1])
        a, b = _platt(data, w)
        data.unpersist()

        def prob(phi1):
            return 1.0 / (1.0 + np.exp(-np.clip(a * (phi1 @ w) + b, -500, 500)))
        return _MappedModel(fmap, prob)


class NuSVC(RBFSVC):
    """Nu-SVM with an RBF kernel, nu = 0.5 bounding the share of margin
    errors; Platt probabilities."""
    name = "nu_svc"

    def __init__(self, nu: float = 0.5, gamma: float | None = None, n_landmarks: int = 100,
                 seed: int = 0, rounds: int = 3):
        super().__init__(1.0, gamma, n_landmarks, seed)
        self.nu, self.rounds = nu, rounds

    def _fit_margin(self, data: DataFrame, r: int) -> np.ndarray:
        n = data.count()
        rho = 1.0
        C = 1.0 / (self.nu * max(n, 1)) * n
        w = fit_squared_hinge(data, r, C, rho)
        for _ in range(self.rounds - 1):
            def ym(batches, w=w):
                for pdf in batches:
                    if pdf.empty:
                        continue
                    x = np.stack(pdf["features"].to_numpy())
                    y = np.where(pdf["label"].to_numpy() == 1, 1.0, -1.0)
                    yield pd.DataFrame({"m": y * (np.hstack([x, np.ones((len(x), 1))]) @ w)})
            ship_package(data.sparkSession)
            q = data.mapInPandas(ym, "m double").agg(F.percentile_approx("m", self.nu, 10_000)).first()[0]
            if q is None or q <= 1e-6:
                break
            rho = float(q)
            w = fit_squared_hinge(data, r, C, rho) / rho
        return w
