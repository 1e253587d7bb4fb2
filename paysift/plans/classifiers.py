"""One job per classifier: fit on the train split of the 70/15/15 split of
the balanced subset, score its test split.  Output per test transaction:
txn_id, isFraud, prediction, score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.models.base import Classifier
from paysift.operators.models.registry import classifier_factories
from paysift.plans import common


def fit_train_score_test(spark: SparkSession, data_dir: str, clf: Classifier) -> DataFrame:
    data = common.model_input(spark, data_dir)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    model = clf.fit(train)
    return (model.transform(test).select("txn_id", F.col("label").alias("isFraud"), "prediction", "score"))


def _job(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fit_train_score_test(spark, data_dir, classifier_factories()[name]())
    run.__name__ = name
    run.__doc__ = f"Fit {name} on the train split and score the test split."
    return run


def adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real AdaBoost of 50 stumps, learning rate 1."""
    return _job("adaboost")(spark, data_dir)

def bagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unpruned Gini trees on bootstrap samples, all features."""
    return _job("bagging")(spark, data_dir)

def extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten extremely randomized trees on all rows."""
    return _job("extra_trees")(spark, data_dir)

def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 depth-3 trees on log-loss gradients, rate 0.1."""
    return _job("gradient_boosting")(spark, data_dir)

def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved 100-tree forest (fitted on train once) applied to test."""
    from paysift.plans.forests import forest_model
    test = common.model_input(spark, data_dir).where(F.col("split") == "test")
    return (forest_model(spark, data_dir).transform(test)
            .select("txn_id", F.col("label").alias("isFraud"), "prediction", "score"))
def gaussian_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """GP classification, unit RBF kernel, Laplace approximation."""
    return _job("gaussian_process")(spark, data_dir)

def logistic_regression_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression, C chosen by 3-fold stratified accuracy."""
    return _job("logistic_regression_cv")(spark, data_dir)

def passive_aggressive(spark: SparkSession, data_dir: str) -> DataFrame:
    """PA-I online linear classifier (margin score)."""
    return _job("passive_aggressive")(spark, data_dir)

def ridge_classifier_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge least squares on -1/+1, alpha by leave-one-out error (margin score)."""
    return _job("ridge_classifier_cv")(spark, data_dir)

def sgd_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge loss plus L2 by stochastic gradient descent (margin score)."""
    return _job("sgd_classifier")(spark, data_dir)

def perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron (margin score)."""
    return _job("perceptron")(spark, data_dir)

def bernoulli_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bernoulli naive Bayes on features binarised at zero."""
    return _job("bernoulli_nb")(spark, data_dir)

def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes."""
    return _job("gaussian_nb")(spark, data_dir)

def knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority of the five nearest training rows (exact blocked search)."""
    return _job("knn")(spark, data_dir)

def rbf_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """RBF-kernel SVM, C = 1, gamma = 1/d, Platt probabilities."""
    return _job("rbf_svc")(spark, data_dir)

def nu_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nu-SVM (nu = 0.5) with an RBF kernel, Platt probabilities."""
    return _job("nu_svc")(spark, data_dir)

def linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM with squared hinge loss, C = 1 (margin score)."""
    return _job("linear_svc")(spark, data_dir)

def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One CART tree, Gini, grown to purity or depth 30."""
    return _job("decision_tree")(spark, data_dir)

def extra_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One extremely randomized tree."""
    return _job("extra_tree")(spark, data_dir)

def lda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear discriminant analysis."""
    return _job("lda")(spark, data_dir)

def qda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quadratic discriminant analysis with an eigenvalue floor."""
    return _job("qda")(spark, data_dir)


def knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest neighbours from random-projection buckets (exact search
    for rows with too few candidates); fit on train, score test."""
    from paysift.operators.models.neighbors import ApproxKNeighbors
    return fit_train_score_test(spark, data_dir, ApproxKNeighbors())
