"""Extremely randomized trees: laws of the grown nodes and quality."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.operators.models.extra_trees import ExtraTree, ExtraTrees


@pytest.fixture(scope="module")
def rings(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 4))
    x[:, 3] = 1e200  # constant, and far from the others in size
    x[:20] = x[0]  # equal rows that no split can part
    y = (x[:, 0] ** 2 + x[:, 1] ** 2 > 1.2).astype(int)
    y[:20] = np.arange(20) % 2
    return spark.createDataFrame([(i, a.tolist(), int(b)) for i, (a, b) in enumerate(zip(x, y))], "txn_id long, features array<double>, label int").cache()


def reached(nodes: dict, tree: int, x: list) -> float:
    path = ""
    while nodes[tree, path].feature is not None:
        node = nodes[tree, path]
        path += "0" if x[node.feature] <= node.threshold else "1"
    return nodes[tree, path].value


@pytest.mark.parametrize("group_rows", [20_000, 250])
def test_leaves_hold_the_share_of_their_rows(rings, group_rows):
    model = ExtraTrees(n_trees=3, group_rows=group_rows).fit(rings)
    nodes = {(n.tree, n.path): n for n in model.nodes.collect()}
    assert len(nodes) == model.nodes.count()
    for (tree, path), n in nodes.items():
        assert (n.feature is None) == ((tree, path + "0") not in nodes) == ((tree, path + "1") not in nodes)
        assert n.feature is not None or n.value in (0.0, 0.5, 1.0)  # pure, but for the equal rows
    rows = rings.collect()
    got = {r.txn_id: r for r in model.transform(rings).collect()}
    for r in rows:
        want = np.mean([reached(nodes, t, r.features) for t in range(3)])
        assert got[r.txn_id].score == pytest.approx(want) and got[r.txn_id].prediction == int(want > 0.5)
        assert r.txn_id < 20 or got[r.txn_id].score == r.label
    joined = {r.txn_id: r.score for r in model.by_joins(rings.drop("label")).collect()}
    assert joined == pytest.approx({i: r.score for i, r in got.items()})


def test_forest_does_not_depend_on_partitions(rings):
    a, b = (sorted(map(repr, ExtraTree(seed=3, group_rows=350).fit(rings.repartition(n)).nodes.collect())) for n in (1, 7))
    assert a == b


def test_unseen_rows(rings):
    train, test = rings.where("txn_id % 3 > 0"), rings.where("txn_id % 3 = 0 and txn_id >= 20")
    scored = ExtraTrees().fit(train).transform(test)
    assert scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] > 0.85
