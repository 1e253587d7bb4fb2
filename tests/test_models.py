"""Model invariants on generated inputs, and NumPy cross-checks of the
closed-form models."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.operators import features
from paysift.operators.isolation import IsolationForest
from paysift.operators.metrics import ranking_metrics
from paysift.operators.models import bayes, moments, neighbors
from paysift.operators.models.registry import classifier_factories


def frame(spark, x, y, start=0):
    return spark.createDataFrame([(start + i, [float(v) for v in row], int(t)) for i, (row, t) in enumerate(zip(x, y))],
                                 "txn_id long, features array<double>, label int")


def blobs(n, seed, d=4):
    rng = np.random.default_rng(seed)
    y = rng.integers(0, 2, n)
    x = rng.normal(0, 1, (n, d)) + np.where(y[:, None] == 1, 4.0, -4.0)
    return x, y


def ring(n, seed):
    rng = np.random.default_rng(seed)
    y = rng.integers(0, 2, n)
    r = np.where(y == 1, rng.uniform(0, 1, n), rng.uniform(2, 3, n))
    a = rng.uniform(0, 2 * np.pi, n)
    return np.c_[r * np.cos(a), r * np.sin(a)], y


def accuracy(model, test):
    return model.transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


@pytest.fixture(scope="module")
def blob_sets(spark):
    x, y = blobs(400, 1)
    xt, yt = blobs(200, 2)
    return frame(spark, x, y).persist(), frame(spark, xt, yt, 10_000).persist()


@pytest.mark.parametrize("name", sorted(classifier_factories()))
def test_every_classifier_separates_blobs(blob_sets, name):
    train, test = blob_sets
    model = classifier_factories()[name]().fit(train)
    out = model.transform(test)
    assert out.count() == test.count()
    assert accuracy(model, test) >= 0.95
    if not getattr(model, "margin", False):
        lo, hi = out.agg(F.min("score"), F.max("score")).first()
        assert 0.0 <= lo and hi <= 1.0


@pytest.mark.parametrize("name,ok", [("knn", True), ("random_forest", True), ("rbf_svc", True),
                                     ("gaussian_process", True), ("lda", False), ("linear_svc", False)])
def test_ring_needs_nonlinear_models(spark, name, ok):
    x, y = ring(600, 3)
    xt, yt = ring(300, 4)
    model = classifier_factories()[name]().fit(frame(spark, x, y))
    acc = accuracy(model, frame(spark, xt, yt, 10_000))
    assert (acc >= 0.9) if ok else (acc < 0.8)


def test_ridge_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3)) * [1, 10, 100] + [0, 5, -50]
    y = (x @ [1, 0.1, 0.01] + rng.normal(size=300) > 0).astype(int)
    clf = moments.RidgeClassifierCV()
    out = {r["txn_id"]: r["score"] for r in clf.fit(frame(spark, x, y)).transform(frame(spark, x, y)).collect()}
    z = x  # the penalty is on the weights of the features as they are
    t = np.where(y == 1, 1.0, -1.0)
    a = clf.alpha_
    zc = z - z.mean(0)
    w = np.linalg.solve(zc.T @ zc + a * np.eye(3), zc.T @ (t - t.mean()))
    want = z @ w + t.mean() - z.mean(0) @ w
    assert np.allclose([out[i] for i in range(300)], want, atol=1e-6)
    errs = []
    for alpha in (0.1, 1.0, 10.0):
        X1 = np.c_[zc, np.ones(300)]
        P = np.diag([1, 1, 1, 0.0]) * alpha
        H = X1 @ np.linalg.solve(X1.T @ X1 + P, X1.T)
        e = (t - H @ t) / (1 - np.diag(H))
        errs.append((e ** 2).sum())
    assert a == (0.1, 1.0, 10.0)[int(np.argmin(errs))]


def test_gaussian_nb_matches_formula(spark):
    x, y = blobs(200, 9, d=3)
    model = bayes.GaussianNB().fit(frame(spark, x, y))
    got = np.array([r["score"] for r in model.transform(frame(spark, x, y)).orderBy("txn_id").collect()])
    eps = 1e-9 * x.var(0).max()
    ll = []
    for c in (0, 1):
        xc = x[y == c]
        mu, var = xc.mean(0), xc.var(0) + eps
        ll.append(np.log(len(xc) / len(x)) - 0.5 * (np.log(2 * np.pi * var) + (x - mu) ** 2 / var).sum(1))
    assert np.allclose(got, 1 / (1 + np.exp(ll[0] - ll[1])))


def test_bernoulli_nb_matches_formula(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(300, 4))
    y = (x[:, 0] + x[:, 1] > 0).astype(int)
    model = bayes.BernoulliNB().fit(frame(spark, x, y))
    got = np.array([r["score"] for r in model.transform(frame(spark, x, y)).orderBy("txn_id").collect()])
    b = (x > 0).astype(float)
    ll = []
    for c in (0, 1):
        bc = b[y == c]
        p = (bc.sum(0) + 1) / (len(bc) + 2)
        ll.append(np.log(len(bc) / len(b)) + (b * np.log(p) + (1 - b) * np.log(1 - p)).sum(1))
    assert np.allclose(got, 1 / (1 + np.exp(ll[0] - ll[1])))


def test_lda_matches_numpy(spark):
    x, y = blobs(300, 13, d=3)
    x[:, 2] = x[:, 0] * 2 - x[:, 1]
    model = moments.LDA().fit(frame(spark, x, y))
    got = np.array([r["score"] for r in model.transform(frame(spark, x, y)).orderBy("txn_id").collect()])
    mu = [x[y == c].mean(0) for c in (0, 1)]
    cov = sum(((x[y == c] - mu[c]).T @ (x[y == c] - mu[c])) for c in (0, 1)) / (len(x) - 2)
    P = np.linalg.pinv(cov)
    n1, n0 = (y == 1).sum(), (y == 0).sum()
    m = x @ P @ (mu[1] - mu[0]) - 0.5 * (mu[1] @ P @ mu[1] - mu[0] @ P @ mu[0]) + np.log(n1 / n0)
    assert np.mean(np.abs(got - 1 / (1 + np.exp(-m))) < 1e-4) > 0.99


def test_qda_survives_rank_deficient_class(spark):
    x, y = blobs(300, 17, d=3)
    x[y == 1, 2] = x[y == 1, 0]
    model = moments.QDA().fit(frame(spark, x, y))
    out = model.transform(frame(spark, x, y))
    assert out.where(F.col("score").isNull() | F.isnan("score")).count() == 0


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(21)
    x = np.round(rng.normal(size=(150, 3)), 1)
    y = rng.integers(0, 2, 150)
    q = np.round(rng.normal(size=(40, 3)), 1)
    nn = neighbors.nearest_neighbours(
        spark.createDataFrame([(1000 + i, [float(v) for v in r]) for i, r in enumerate(q)], "qid long, features array<double>"),
        spark.createDataFrame([(i, [float(v) for v in r], int(t)) for i, (r, t) in enumerate(zip(x, y))],
                              "rid long, features array<double>, rlabel int"), 5, block_rows=37)
    got = {}
    for r in nn.collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["rid"]))
    for i, row in enumerate(q):
        d = ((x - row) ** 2).sum(1)
        want = sorted(range(len(x)), key=lambda j: (d[j], j))[:5]
        assert [rid for _, rid in sorted(got[1000 + i])] == want


def test_isolation_forest_ranks_planted_outliers(spark):
    rng = np.random.default_rng(5)
    # Made-up points: a tight cluster and ten far away.
    x = np.r_[rng.normal(0, 1, (500, 3)), rng.normal(0, 1, (10, 3)) + 12]
    df = frame(spark, x, np.zeros(len(x), int))
    model = IsolationForest(100, 256, 42).fit(df)
    scores = model.transform(df).orderBy(F.col("score").desc()).limit(10).collect()
    assert {r["txn_id"] for r in scores} == set(range(500, 510))
    assert all(0 < r["score"] <= 1 for r in scores)


def test_auc_unchanged_by_increasing_transform(spark):
    rng = np.random.default_rng(2)
    y = rng.integers(0, 2, 500)
    s = rng.normal(y, 1.0)
    a = spark.createDataFrame([("m", i, int(t), float(v)) for i, (t, v) in enumerate(zip(y, s))],
                              "model string, txn_id long, label int, score double")
    b = a.withColumn("score", F.exp("score") * 3 + 1)
    ra, rb = ranking_metrics(a, ["model"]).first(), ranking_metrics(b, ["model"]).first()
    assert math.isclose(ra["roc_auc"], rb["roc_auc"]) and math.isclose(ra["average_precision"], rb["average_precision"])


def test_forest_does_not_depend_on_input_partitioning(spark, blob_sets):
    from paysift.operators.models.mllib import RandomForest
    train, test = blob_sets
    a = RandomForest(n_trees=10).fit(train).transform(test).select("txn_id", "score").orderBy("txn_id").collect()
    b = RandomForest(n_trees=10).fit(train.repartition(5)).transform(test).select("txn_id", "score") \
        .orderBy("txn_id").collect()
    assert a == b


HUGE = 1.5e248  # what an account number of 249 digits reads as


def test_standardize_beside_a_very_long_number(spark):
    x = [[float(i), 1000.0 + i] for i in range(20)] + [[HUGE, 7.0]]
    rows = features.standardize(frame(spark, x, [0] * 21), 2).collect()
    z = np.array([r["features"] for r in rows])
    assert np.allclose(z.mean(axis=0), 0) and np.allclose(z.var(axis=0), 1)


def test_gaussian_nb_beside_a_very_long_number(spark):
    x = [[float(i), 5.0 * i] for i in range(20)] + [[HUGE, 7.0]]
    train = frame(spark, x, [i % 2 for i in range(20)] + [1])
    scores = [r["score"] for r in bayes.GaussianNB().fit(train).transform(train).collect()]
    assert np.isfinite(scores).all() and scores[-1] > 0.99 and max(scores[:-1]) < 0.5


def test_neighbours_beside_a_very_long_number(spark):
    ref = spark.createDataFrame([(i, [float(i)], 0) for i in range(1, 2001)] + [(9001, [HUGE], 1), (9002, [2 * HUGE], 1)],
                                "rid long, features array<double>, rlabel int")
    query = spark.createDataFrame([(1, [1000.0]), (2, [HUGE])], "qid long, features array<double>")
    nearest = {}
    for r in neighbors.nearest_neighbours(query, ref, 5).orderBy("qid", "rank").collect():
        nearest.setdefault(r["qid"], []).append(r["rid"])
    assert nearest[1] == [1000, 999, 1001, 998, 1002]
    assert nearest[2] == [9001, 1, 2, 3, 4]


def test_approximate_neighbours_of_small_cells(spark):
    """Most true neighbours are found, cells stay small beside one huge value, and
    equal rows are split among tasks."""
    from paysift.operators.models.neighbors import ApproxKNeighbors, nearest_neighbours
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 1e9, (3000, 3))
    x[0, 0] = 1e249
    x[:300] = np.where(np.arange(300)[:, None] == 0, x[0], x[1])
    df = spark.createDataFrame([(i, r.tolist(), i % 2) for i, r in enumerate(x)], "txn_id long, features array<double>, label int").persist()
    model = ApproxKNeighbors(cell_rows=200, block_rows=100).fit(df)
    assert model.cells(model.reference).groupBy("tbl", "cell").count().agg(F.max("count")).first()[0] <= 299 + 400
    q = df.where("txn_id % 10 = 0").select(F.col("txn_id").alias("qid"), F.col("features").alias("features"))
    found = {(r["qid"], r["rid"]) for r in model.neighbours(q).collect()}
    true = {(r["qid"], r["rid"]) for r in nearest_neighbours(q, model.reference).collect()}
    assert len(found) == len(true) and len(found & true) >= 0.95 * len(true)


def test_few_rows_can_be_among_the_nearest():
    rng = np.random.default_rng(3)
    scale = np.array([1, 1, 1e5, 1e9])  # the last one as large as account numbers
    q, r = rng.normal(size=(20, 4)) * scale, rng.normal(size=(5000, 4)) * scale
    r[7], r[100] = 1e200, q[3]
    near = neighbors._may_be_nearest(q, r, 5)
    nearest = np.argsort(((q[:, None] - r) ** 2).sum(axis=2), axis=1, kind="stable")[:, :5]
    assert np.take_along_axis(near, nearest, axis=1).all()
    assert near.sum() < 20 * 50
