"""Linear models on scaled features have the solution of the unscaled problem."""

import numpy as np
import pytest

from paysift.operators.models.mllib import LogisticRegressionCV
from paysift.operators.models.moments import RidgeClassifierCV, SquaredHingeSVC

SCALES = np.array([0.05, 1.0, 20.0])


@pytest.fixture(scope="module")
def problem(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 3)) * SCALES + 2 * SCALES
    y = (x @ (1 / SCALES) + rng.normal(size=300) > 6).astype(int)
    table = spark.createDataFrame([(i, a.tolist(), int(b)) for i, (a, b) in enumerate(zip(x, y))], "txn_id long, features array<double>, label int").cache()
    return table, x, y


def weights(model) -> np.ndarray:
    """The weights of the features as they are, and the intercept."""
    sc = model.scaler
    w = model.w / sc.std / sc.maxabs
    return np.append(w, model.b - (model.w * sc.mean / sc.std).sum())


def test_ridge(problem):
    table, x, y = problem
    one, target = np.column_stack([x, np.ones(len(x))]), 2 * y - 1
    clf = RidgeClassifierCV()
    got = weights(clf.fit(table))
    fits = []
    for a in clf.alphas:
        inverse = np.linalg.inv(one.T @ one + np.diag([a, a, a, 0]))
        w = inverse @ one.T @ target
        left_out = (target - one @ w) / (1 - np.einsum("ij,jk,ik->i", one, inverse, one))
        fits.append((float((left_out ** 2).sum()), a, w))
    _, alpha, want = min(fits, key=lambda f: f[0])
    assert clf.alpha_ == alpha and np.allclose(got, want, rtol=1e-6)


def test_squared_hinge(problem):
    table, x, y = problem
    one, target = np.column_stack([x, np.ones(len(x))]), 2 * y - 1
    w = weights(SquaredHingeSVC().fit(table))
    missed = np.maximum(0, 1 - target * (one @ w))
    gradient = np.append(w[:3], 0) - 2 * one.T @ (target * missed)
    assert np.abs(gradient / np.append(SCALES, 1)).max() < 1e-5


def test_logistic_regression(problem):
    table, x, y = problem
    one = np.column_stack([x, np.ones(len(x))])
    clf = LogisticRegressionCV(cs=[0.01])
    w = weights(clf.fit(table))
    gradient = np.append(w[:3], 0) + 0.01 * one.T @ (1 / (1 + np.exp(-one @ w)) - y)
    assert np.abs(gradient / np.append(SCALES, 1)).max() < 1e-5
