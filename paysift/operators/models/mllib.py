"""A CART tree on MLlib and cross-validated logistic regression.  Depth is capped
at MLlib's limit of 30; split candidates come from up to 256 quantile bins per
feature."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.models.base import Classifier, FittedModel
from paysift.operators.models.forest import Bagging, RandomForest
from paysift.operators.partitioning import stable_layout, stored_rows

__all__ = ["Bagging", "DecisionTree", "LogisticRegressionCV", "MLlibModel", "RandomForest", "as_vectors"]

MAX_DEPTH = 30
MAX_BINS = 256


def as_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn("_vec", array_to_vector(F.col(features))).withColumn(
        "label_d", F.col("label").cast("double"))


class MLlibModel(FittedModel):
    def __init__(self, model, margin: bool = False):
        self.model = model
        self.margin = margin

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        out = self.model.transform(as_vectors(df, features))
        out = out.withColumn("score", vector_to_array("probability")[1])
        cols = [c for c in df.columns] + ["score"]
        return out.select(*cols).withColumn("prediction", (F.col("score") > 0.5).cast("int"))


class _Spec(Classifier):
    def estimator(self):
        raise NotImplementedError

    def fit(self, df: DataFrame) -> MLlibModel:
        est = self.estimator().setFeaturesCol("_vec").setLabelCol("label_d")
        data = stable_layout(df) if "txn_id" in df.columns else df
        return MLlibModel(est.fit(as_vectors(data)))


class DecisionTree(_Spec):
    """One CART tree, Gini impurity, grown to purity or depth 30."""
    name = "decision_tree"

    def __init__(self, seed: int = 0):
        self.seed = seed

    def estimator(self):
        return DecisionTreeClassifier(impurity="gini", maxDepth=MAX_DEPTH, maxBins=MAX_BINS,
                                      seed=self.seed)


class LogisticRegressionCV(Classifier):
    """L2 logistic regression; C from 10 log-spaced values in [1e-4, 1e4]
    by mean accuracy over 3 stratified folds, then refitted on all rows.

    Minimises |w|^2 / 2 + C * sum(log loss), with w the weights of the features as
    they are; the fit itself runs on scaled features.  All 30
    (C, fold) fits share each Newton pass (see newton.fit_logistic).
    """
    name = "logistic_regression_cv"

    def __init__(self, cs=None, folds: int = 3, seed: int = 0):
        self.cs = cs or [10 ** (-4 + 8 * i / 9) for i in range(10)]
        self.folds, self.seed = folds, seed

    def fit(self, df: DataFrame):
        import numpy as np

        from paysift.functions.columns import hash_order_key
        from paysift.operators.models.base import Scaler, n_features
        from paysift.operators.models.moments import LinearModel
        from paysift.operators.models.newton import fit_logistic
        from paysift.operators.ranking import hash_positions
        d = n_features(df)
        sc = Scaler.fit(df, d)
        h = sc.apply(df).withColumn("_h", hash_order_key("fold", self.seed))
        parts = [hash_positions(h.where(F.col("label") == c), "_h", "txn_id") for c in (0, 1)]
        folded = parts[0].unionByName(parts[1]).withColumn(
            "fold", ((F.col("pos") - 1) % self.folds).cast("int")).drop("_h", "pos")
        folded = stored_rows(folded)
        cs = [c for c in self.cs for _ in range(self.folds)]
        holds = [f for _ in self.cs for f in range(self.folds)]
        W = fit_logistic(folded, d, cs, holds, penalties=sc.penalties())
        x = F.col("features")
        z = [x[j] for j in range(d)]
        accs = []
        aggs = []
        for m, (c, f) in enumerate(zip(cs, holds)):
            margin = sum((z[j] * F.lit(float(W[m, j])) for j in range(d)), F.lit(float(W[m, d])))
            hit = ((margin > 0).cast("int") == F.col("label")).cast("double")
            aggs.append(F.sum(F.when(F.col("fold") == f, hit)).alias(f"h{m}"))
            aggs.append(F.count_if(F.col("fold") == f).alias(f"n{m}"))
        r = folded.agg(*aggs).first()
        for i, c in enumerate(self.cs):
            ms = [i * self.folds + f for f in range(self.folds)]
            accs.append(np.mean([(r[f"h{m}"] or 0.0) / max(r[f"n{m}"], 1) for m in ms]))
        best = int(np.argmax(accs))
        self.C_ = self.cs[best]
        start = W[best * self.folds:(best + 1) * self.folds].mean(axis=0)
        Wf = fit_logistic(folded, d, [self.C_], [-1], init=start, penalties=sc.penalties())
        folded.unpersist()
        return LinearModel(sc, Wf[0, :d], Wf[0, d], probability=True)
