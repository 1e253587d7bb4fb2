"""Random forests: laws of the grown trees, spread over tasks, saving."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.operators.models.forest import ForestModel
from paysift.operators.models.mllib import Bagging, RandomForest


@pytest.fixture(scope="module")
def rings(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 4))
    x[:, 3] = 1e200  # constant, and far from the others in size
    y = (x[:, 0] ** 2 + x[:, 1] ** 2 > 1.2).astype(int)
    return spark.createDataFrame([(i, a.tolist(), int(b)) for i, (a, b) in enumerate(zip(x, y))], "txn_id long, features array<double>, label int").coalesce(1).cache()


def test_trees_grow_in_tasks_of_their_own(spark, rings):
    sc = spark.sparkContext
    sc.setJobGroup("forest-fit", "fit")
    try:
        RandomForest(n_trees=20).fit(rings)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("forest-fit") for s in tracker.getJobInfo(j).stageIds]
    assert max(info.numTasks for s in stages if (info := tracker.getStageInfo(s))) >= 20


@pytest.mark.parametrize("group_rows", [200_000, 300])
def test_nodes_and_quality(rings, group_rows):
    train, test = rings.where("txn_id % 3 > 0"), rings.where("txn_id % 3 = 0")
    model = RandomForest(n_trees=30, group_rows=group_rows).fit(train)
    for tree, (_, n, depth) in zip(model.trees, model.shapes()):
        inner = tree.feature >= 0
        assert n == 2 * inner.sum() + 1 and 0 < depth < n
        assert sorted(np.concatenate([[0], tree.left[inner], tree.left[inner] + 1])) == list(range(n))
        assert set(tree.value[~inner]) == {0.0, 1.0}  # pure
    assert model.transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0] > 0.9
    again = RandomForest(n_trees=30, group_rows=group_rows).fit(train.repartition(7))
    assert [t.to_bytes() for t in again.trees] == [t.to_bytes() for t in model.trees]


def test_a_saved_forest_scores_alike(spark, rings):
    model, path = Bagging(n_trees=3).fit(rings), tempfile.mkdtemp(prefix="paysift-saved-") + "/forest"
    model.save(path, spark)
    a, b = (m.transform(rings).orderBy("txn_id").collect() for m in (model, ForestModel.load(path, spark)))
    assert a == b


def test_one_class_and_null_ids(spark):
    rows = spark.createDataFrame([(None, [1.0, 2.0], 1), (None, [2.0, 2.0], 1)], "txn_id long, features array<double>, label int")
    assert {r.score for r in RandomForest(n_trees=3).fit(rows).transform(rows).collect()} <= {0.0, 1.0}
