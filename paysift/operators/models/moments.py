"""Linear and quadratic classifiers fitted from moment aggregates.

One pass (or one per Newton step) computes counts, sums and cross products
of the scaled features; the d x d algebra runs on the driver with NumPy.
Scoring is a column expression of the raw features.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.operators.models.base import (Classifier, FittedModel, Scaler, dot, moment_matrix,
                                           n_features, sigmoid)


class LinearModel(FittedModel):
    """score = b + w . z(x) on scaled features z; a margin or, with
    `probability`, sigmoid of it."""

    def __init__(self, scaler: Scaler, w, b: float, probability: bool = False):
        self.scaler, self.w, self.b = scaler, np.asarray(w, float), float(b)
        self.probability = probability
        self.margin = not probability

    def score_column(self, x: Column) -> Column:
        m = dot(self.scaler.columns(x), self.w) + F.lit(self.b)
        return sigmoid(m) if self.probability else m


def _signed(df: DataFrame) -> DataFrame:
    return df.withColumn("_y", F.when(F.col("label") == 1, 1.0).otherwise(-1.0))


class RidgeClassifierCV(Classifier):
    """Least squares on -1/+1 labels with an unpenalised intercept and L2
    penalty alpha, chosen by the leave-one-out squared error, which has the
    closed form sum((e_i / (1 - h_ii))^2) for a linear smoother.  The fit runs on
    scaled features, the penalty is on the weights of the features as they are."""
    name = "ridge_classifier_cv"

    def __init__(self, alphas=(0.1, 1.0, 10.0)):
        self.alphas = list(alphas)

    def fit(self, df: DataFrame) -> LinearModel:
        d = n_features(df)
        sc = Scaler.fit(df, d)
        data = _signed(df).withColumn("features", sc.array(F.col("features")))
        z = [F.col("features")[j] for j in range(d)]
        n, s, S, sy, _ = moment_matrix(data, z, "_y")
        ybar = float(data.agg(F.avg("_y")).first()[0])
        mu = s / n
        C = S - n * np.outer(mu, mu)
        Cy = sy - mu * ybar * n
        fits = []
        for a in self.alphas:
            M = np.linalg.pinv(C + a * np.diag(sc.penalties()), rcond=1e-13, hermitian=True)
            w = M @ Cy
            b = ybar - mu @ w
            fits.append((a, w, b, M))
        aggs = []
        for k, (a, w, b, M) in enumerate(fits):
            pred = dot(z, w) + F.lit(float(b))
            cz = [z[j] - F.lit(float(mu[j])) for j in range(d)]
            quad = F.lit(1.0 / n)
            for i in range(d):
                for j in range(d):
                    if M[i, j]:
                        quad = quad + cz[i] * cz[j] * F.lit(float(M[i, j]))
            aggs.append(F.sum(F.pow((F.col("_y") - pred) / (F.lit(1.0) - quad), 2)).alias(f"e{k}"))
        errs = data.agg(*aggs).first()
        best = min(range(len(fits)), key=lambda k: (errs[f"e{k}"], k))
        _, w, b, _ = fits[best]
        self.alpha_ = fits[best][0]
        return LinearModel(sc, w, b)


class SquaredHingeSVC(Classifier):
    """Linear SVM with squared hinge loss: minimise |w|^2 / 2 + C sum of
    max(0, 1 - y f)^2, by Newton steps whose Hessian is a moment aggregate
    over the rows inside the margin (Keerthi and DeCoste, 2005), halved while they
    do not lower the loss.  Features are scaled, but |w|^2 is of the weights of the
    features as they are."""
    name = "linear_svc"

    def __init__(self, C: float = 1.0, max_iter: int = 30, tol: float = 1e-8):
        self.C, self.max_iter, self.tol = C, max_iter, tol

    def fit(self, df: DataFrame) -> LinearModel:
        d = n_features(df)
        sc = Scaler.fit(df, d)
        data = _signed(df).withColumn("features", sc.array(F.col("features"))).persist()
        z = [F.col("features")[j] for j in range(d)]
        zt = z + [F.lit(1.0)]
        D = np.diag(np.append(sc.penalties(), 0.0))
        wt, last, step = np.zeros(d + 1), math.inf, np.zeros(d + 1)
        for _ in range(self.max_iter):
            f = dot(z, wt[:d]) + F.lit(float(wt[d]))
            active = data.where(F.col("_y") * f < 1.0)
            n, s, S, sy, _ = moment_matrix(active, z, "_y")
            labels, missed = active.agg(F.sum("_y"), F.sum(F.pow(F.lit(1.0) - F.col("_y") * f, 2))).first()
            loss = wt @ D @ wt / 2 + self.C * (missed or 0.0)
            if loss > last * (1 + 1e-12):
                step = step / 2
                wt = wt + step
                continue
            last = loss
            A = np.zeros((d + 1, d + 1))
            A[:d, :d], A[:d, d], A[d, :d], A[d, d] = S, s, s, n
            g = D @ wt + 2 * self.C * (A @ wt - np.append(sy, labels or 0.0))
            step = np.linalg.lstsq(D + 2 * self.C * A, g, rcond=None)[0]
            wt = wt - step
            if float(np.abs(step).max()) < self.tol * (1.0 + float(np.abs(wt).max())):
                break
        data.unpersist()
        return LinearModel(sc, wt[:d], wt[d])


def _class_moments(df: DataFrame, d: int):
    sc = Scaler.fit(df, d)
    data = df.withColumn("features", sc.array(F.col("features")))
    z = [F.col("features")[j] for j in range(d)]
    per = moment_matrix(data, z, "label", group="label")
    if set(per) != {0, 1}:
        raise ValueError("discriminant analysis needs both classes in the training rows")
    out = {}
    for c, (n, s, S, _, _) in per.items():
        mu = s / n
        out[c] = (n, mu, S - n * np.outer(mu, mu))
    return sc, out


class LDA(Classifier):
    """Class means and priors with one pooled within-class covariance;
    pseudo-inverse where it is singular."""
    name = "lda"

    def fit(self, df: DataFrame) -> LinearModel:
        d = n_features(df)
        sc, m = _class_moments(df, d)
        (n0, mu0, W0), (n1, mu1, W1) = m[0], m[1]
        n = n0 + n1
        cov = (W0 + W1) / max(n - 2, 1)
        P = np.linalg.pinv(cov, rcond=1e-10, hermitian=True)
        w = P @ (mu1 - mu0)
        b = -0.5 * (mu1 @ P @ mu1 - mu0 @ P @ mu0) + np.log(n1 / n0)
        return LinearModel(sc, w, b, probability=True)


class QDAModel(FittedModel):
    def __init__(self, scaler: Scaler, params):
        self.scaler, self.params = scaler, params

    def score_column(self, x: Column) -> Column:
        z = self.scaler.columns(x)
        ll = {}
        for c, (const, mu, A) in self.params.items():
            dz = [z[j] - F.lit(float(mu[j])) for j in range(len(mu))]
            q = F.lit(0.0)
            for i in range(len(mu)):
                for j in range(i, len(mu)):
                    coef = A[i, j] if i == j else 2 * A[i, j]
                    if coef:
                        q = q + dz[i] * dz[j] * F.lit(float(coef))
            ll[c] = F.lit(float(const)) - F.lit(0.5) * q
        return sigmoid(ll[1] - ll[0])


class QDA(Classifier):
    """One covariance per class, unregularised, except that eigenvalues
    below floor x the largest are raised to it, so rank-deficient classes
    do not fail."""
    name = "qda"

    def __init__(self, floor: float = 1e-6):
        self.floor = floor

    def fit(self, df: DataFrame) -> QDAModel:
        d = n_features(df)
        sc, m = _class_moments(df, d)
        n = m[0][0] + m[1][0]
        params = {}
        for c, (nc, mu, W) in m.items():
            cov = W / max(nc - 1, 1)
            vals, vecs = np.linalg.eigh(cov)
            top = max(vals.max(), 1e-12)
            vals = np.maximum(vals, self.floor * top)
            A = (vecs / vals) @ vecs.T
            const = np.log(nc / n) - 0.5 * np.sum(np.log(vals))
            params[c] = (const, mu, A)
        return QDAModel(sc, params)
