"""Boosted trees against a row-by-row version in NumPy."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paysift.operators.models import boosting


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(400, 3)), 1)
    y = (x[:, 0] * x[:, 1] + rng.normal(size=400) / 3 > 0.2).astype(int)
    return spark.createDataFrame([(i, a.tolist(), int(b)) for i, (a, b) in enumerate(zip(x, y))], "txn_id long, features array<double>, label int").cache()


def grown(x, r, h, depth, rate):
    """Values of a tree that splits at the least squared error of r."""
    best = None
    for f in range(x.shape[1]) if depth else []:
        for cut in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= cut
            gain = r[left].sum() ** 2 / left.sum() + r[~left].sum() ** 2 / (~left).sum() - r.sum() ** 2 / len(r)
            if gain > 1e-12 and (best is None or gain > best[0] * (1 + 1e-9)):
                best = gain, left
    out = np.full(len(r), rate * r.sum() / h.sum())
    if best:
        for side in (best[1], ~best[1]):
            out[side] = grown(x[side], r[side], h[side], depth - 1, rate)
    return out


def test_starts_from_the_log_odds(rows):
    ones = rows.where("label = 1").count()
    model = boosting.GradientBoosting(n_trees=0).fit(rows)
    assert model.start == pytest.approx(math.log(ones / (400 - ones)))
    assert {round(r.score, 9) for r in model.transform(rows).collect()} == {round(ones / 400, 9)}


@pytest.mark.parametrize("group_rows", [0, 1000])
def test_trees_match_numpy(rows, monkeypatch, group_rows):
    monkeypatch.setattr(boosting, "STORED_ROUNDS", 2)  # so that margins are stored and read again
    table = rows.orderBy("txn_id").toPandas()
    x, y = np.stack(table["features"]), table["label"].to_numpy()
    margin = np.full(len(y), math.log(y.mean() / (1 - y.mean())))
    for _ in range(5):
        p = 1 / (1 + np.exp(-margin))
        margin += grown(x, y - p, p * (1 - p), 3, 0.5)
    got = boosting.GradientBoosting(n_trees=5, rate=0.5, group_rows=group_rows).fit(rows).transform(rows).orderBy("txn_id").toPandas()
    assert np.allclose(got["score"], 1 / (1 + np.exp(-margin)), atol=1e-6)


def test_one_class_is_refused(rows):
    with pytest.raises(ValueError, match="both classes"):
        boosting.GradientBoosting().fit(rows.where("label = 1"))


def test_stored_margins_do_not_change_adaboost(rows, monkeypatch):
    scores = []
    for stored in (1, 100):
        monkeypatch.setattr(boosting, "STORED_ROUNDS", stored)
        scores.append([r.score for r in boosting.AdaBoostStumps(n_rounds=6).fit(rows).transform(rows).orderBy("txn_id").collect()])
    assert np.allclose(*scores)
    assert rows.count() == len(scores[0]) and rows.agg(F.countDistinct("label")).first()[0] == 2


def test_a_partition_sends_one_row_a_bin():
    batch = pa.RecordBatch.from_pydict({"label": [0, 1, 1], "_b": [[0, 2], [1, 2], [1, 0]], "_m": [0.0, 0.0, 0.0]})
    sums = pa.Table.from_batches(boosting._sum_partition([], boosting.Tree(), [""])(iter([batch, batch.slice(0, 0), batch]))).to_pylist()
    assert [(r["f"], r["bin"], r["n"], r["g"], r["h"]) for r in sums] == [(0, 0, 2, -1, 0.5), (0, 1, 4, 2, 1), (1, 0, 2, 1, 0.5), (1, 2, 4, 0, 1)]
