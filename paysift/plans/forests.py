"""Jobs around the fitted random forest, the decision tree, the isolation
forest and principal components, all trained on the train split of the
70/15/15 split of the balanced subset.

Fitted models are saved under the session's shared folder and reused while the
files of the transaction log stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import anomaly, decomposition, features, metrics
from paysift.operators.isolation import IsolationForest, IsolationForestModel
from paysift.operators.models import mllib
from paysift.operators.models.forest import ForestModel
from paysift.plans import common
from paysift.schema import FEATURE_COLUMNS
from paysift.session import output_dir, run_output_dir, saved_once

_FITTED: dict = {}


def _train(spark, data_dir):
    return common.model_input(spark, data_dir).where(F.col("split") == "train")


def forest_model(spark: SparkSession, data_dir: str, n_trees: int = 100, seed: int = 0) -> ForestModel:
    """The random forest fitted on the train split; saved once, then loaded."""
    version = common.log_version(spark, data_dir)
    key = (id(spark.sparkContext._jsc), data_dir, version, n_trees, seed)
    if key in _FITTED:
        return _FITTED[key]

    def fit(path: str) -> ForestModel:
        model = mllib.RandomForest(n_trees=n_trees, seed=seed).fit(_train(spark, data_dir))
        model.save(path, spark)
        return model

    base = output_dir(spark, data_dir, "models", version, f"binned_forest_{n_trees}_{seed}")
    model = saved_once(spark, base, lambda path: ForestModel.load(path, spark), fit)
    _FITTED[key] = model
    return model


def kept_forest(spark: SparkSession, data_dir: str, folder: str) -> ForestModel:
    """The forest of forest_model as it was when folder first asked for it.

    The folder keeps a copy, so what is scored over many runs has one model, also
    when the log has grown and forest_model would fit anew.
    """
    def copy(path: str) -> ForestModel:
        model = forest_model(spark, data_dir)
        model.save(path, spark)
        return model

    return saved_once(spark, folder, lambda path: ForestModel.load(path, spark), copy)


def _scored_splits(spark, data_dir, model=None) -> DataFrame:
    model = model or forest_model(spark, data_dir)
    return model.transform(common.model_input(spark, data_dir))


def forest_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: n, n_pos, ROC AUC, average precision, precision and recall
    of the 100-tree forest fitted on train; written as a table."""
    s = _scored_splits(spark, data_dir).persist()
    rank = metrics.ranking_metrics(s, ["split"])
    conf = metrics.confusion(s, ["split"]).select("split", "precision", "recall")
    rep = rank.join(conf, "split").select("split", "n", "n_pos", "roc_auc", "average_precision",
                                          "precision", "recall")
    out = run_output_dir(spark, data_dir, "forest_holdout_evaluation")
    rep.write.parquet(out)
    s.unpersist()
    return spark.read.parquet(out)


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest label for each test transaction."""
    s = _scored_splits(spark, data_dir).where(F.col("split") == "test")
    return s.select("txn_id", F.col("label").alias("isFraud"), "prediction")


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability of a 10-tree forest for each test transaction."""
    model = forest_model(spark, data_dir, n_trees=10, seed=0)
    s = model.transform(common.model_input(spark, data_dir).where(F.col("split") == "test"))
    return s.select("txn_id", F.col("label").alias("isFraud"), F.col("score").alias("probability"))


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every clean transaction with a full feature row using the saved
    forest; written as a table."""
    model = forest_model(spark, data_dir)
    feats, _ = features.assemble(common.clean(spark, data_dir))
    s = model.transform(feats).select("txn_id", F.col("label").alias("isFraud"), "score", "prediction")
    out = run_output_dir(spark, data_dir, "score_transactions")
    s.write.parquet(out)
    return spark.read.parquet(out)


def forest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes and depth per tree, and their means truncated to integers."""
    shapes = forest_model(spark, data_dir).shapes()
    mean_nodes = int(sum(s[1] for s in shapes) / len(shapes))
    mean_depth = int(sum(s[2] for s in shapes) / len(shapes))
    return spark.createDataFrame([(i, n, d, mean_nodes, mean_depth) for i, n, d in shapes],
                                 "tree int, n_nodes int, depth int, mean_nodes bigint, mean_depth bigint")


def tree_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision tree fitted on train as one row per node; class counts
    are the training rows reaching each node (MLlib keeps them per node)."""
    model = mllib.DecisionTree().fit(_train(spark, data_dir)).model
    rows = []
    stack = [(model._call_java("rootNode"), None, 0)]
    while stack:
        node, parent, depth = stack.pop()
        nid = len(rows)
        stats = list(node.impurityStats().stats())
        n0, n1 = (stats + [0.0, 0.0])[:2]
        internal = node.getClass().getSimpleName() == "InternalNode"
        feat = thr = None
        if internal:
            split = node.split()
            feat = FEATURE_COLUMNS[split.featureIndex()]
            thr = float(split.threshold())
        n = n0 + n1
        gini = 1.0 - (n0 / n) ** 2 - (n1 / n) ** 2 if n else 0.0
        rows.append([nid, parent, depth, feat, thr, gini, int(round(n)), int(round(n0)), int(round(n1)),
                     1 if n1 >= n0 else 0])
        if internal:
            stack.append((node.rightChild(), nid, depth + 1))
            stack.append((node.leftChild(), nid, depth + 1))
    return spark.createDataFrame(rows, "node_id int, parent_id int, depth int, feature string, "
                                       "threshold double, gini double, n_samples bigint, n_legit bigint, "
                                       "n_fraud bigint, predicted int")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, precision and ROC AUC of the forest on test and train, and of
    an always-fraud baseline on test, rounded to 2 decimals."""
    s = _scored_splits(spark, data_dir).where(F.col("split").isin("train", "test")).persist()
    conf = {r["split"]: r for r in metrics.confusion(s, ["split"]).collect()}
    rank = {r["split"]: r for r in metrics.ranking_metrics(s, ["split"]).collect()}
    base = metrics.baseline_metrics(s.where(F.col("split") == "test"), ["split"]).first()
    rows = [("baseline", "recall", base["recall"]), ("baseline", "precision", base["precision"]),
            ("baseline", "roc_auc", 0.5)]
    for src in ("test", "train"):
        rows += [(src, "recall", conf[src]["recall"]), (src, "precision", conf[src]["precision"]),
                 (src, "roc_auc", rank[src]["roc_auc"])]
    s.unpersist()
    return spark.createDataFrame([(a, b, None if v is None else round(float(v), 2)) for a, b, v in rows],
                                 "source string, metric string, value double")


def split_pr_report(spark: SparkSession, data_dir: str, refit_per_split: bool = False) -> DataFrame:
    """Per split: PR curve points and average precision of the forest's hard
    labels, with its mean tree size and depth (truncated).  With one forest
    all three splits are measured in one grouped pass; refit_per_split fits
    a forest on each split's own rows instead."""
    data = common.model_input(spark, data_dir)
    if refit_per_split:
        fits = [(mllib.RandomForest(n_trees=100, seed=0).fit(data.where(F.col("split") == s)), [s])
                for s in ("train", "validation", "test")]
    else:
        fits = [(forest_model(spark, data_dir), ["train", "validation", "test"])]
    parts = []
    for model, names in fits:
        shapes = model.shapes()
        mean_nodes = int(sum(s[1] for s in shapes) / len(shapes))
        mean_depth = int(sum(s[2] for s in shapes) / len(shapes))
        rows = data.where(F.col("split").isin(*names))
        hard = model.transform(rows).withColumn("score", F.col("prediction").cast("double")).persist()
        curve = metrics.pr_curve(hard, ["split"])
        ap = metrics.ranking_metrics(hard, ["split"]).select("split", "average_precision")
        parts.append(curve.join(ap, "split").withColumn("mean_nodes", F.lit(mean_nodes).cast("bigint"))
                     .withColumn("mean_depth", F.lit(mean_depth).cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("split", "point_no", "threshold", "precision", "recall", "average_precision",
                      "mean_nodes", "mean_depth")


def isolation_model(spark: SparkSession, data_dir: str) -> IsolationForestModel:
    """The 100-tree isolation forest fitted on the train split; saved once."""
    version = common.log_version(spark, data_dir)
    key = (id(spark.sparkContext._jsc), data_dir, version, "iforest")
    if key in _FITTED:
        return _FITTED[key]

    def fit(path: str) -> IsolationForestModel:
        model = IsolationForest(100, 256, 42).fit(_train(spark, data_dir))
        model.save(path, spark)
        return model

    base = output_dir(spark, data_dir, "models", version, "isolation_trees")
    model = saved_once(spark, base, lambda path: IsolationForestModel.load(path, spark), fit)
    _FITTED[key] = model
    return model


def isolation_forest_flagging(spark: SparkSession, data_dir: str, contamination: float = 0.12) -> DataFrame:
    """Score the training rows with the isolation forest and flag those above
    the 88th percentile of their scores; (txn_id, anomaly) is written."""
    model = isolation_model(spark, data_dir)
    s = model.transform(_train(spark, data_dir)).select("txn_id", F.col("label").alias("isFraud"),
                                                        "score").persist()
    flagged = anomaly.flag_above_quantile(s, "score", contamination)
    out = run_output_dir(spark, data_dir, "isolation_forest_flagging")
    flagged.select("txn_id", "isFraud", "score", "anomaly").write.parquet(out)
    s.unpersist()
    return spark.read.parquet(out)


def isolation_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation score of every clean transaction with a full feature row."""
    model = isolation_model(spark, data_dir)
    feats, _ = features.assemble(common.clean(spark, data_dir))
    return model.transform(feats).select("txn_id", F.col("label").alias("isFraud"), "score")


def pca_project(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Train rows projected on the first k principal components of their
    standardized features."""
    d = len(FEATURE_COLUMNS)
    train = _train(spark, data_dir).persist()
    z = features.standardize(train, d)
    comps, _ = decomposition.principal_components(z, d, k)
    return decomposition.project(z, comps, d).select("txn_id", *[f"pc{i + 1}" for i in range(k)])


def pca_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal-component coordinates with the isolation flag and label."""
    pcs = pca_project(spark, data_dir)
    flags = isolation_forest_flagging(spark, data_dir).select("txn_id", "anomaly", "isFraud")
    return pcs.join(flags, "txn_id").select("txn_id", "pc1", "pc2", "pc3", "anomaly", "isFraud")
