"""The classifiers compared on the leaderboard, by name, with defaults."""

from __future__ import annotations

from collections.abc import Callable

from paysift.operators.models import bayes, boosting, extra_trees, kernel, mllib, moments, neighbors, online
from paysift.operators.models.base import Classifier


def classifier_factories() -> dict[str, Callable[[], Classifier]]:
    return {
        "random_forest": mllib.RandomForest,
        "bagging": mllib.Bagging,
        "gradient_boosting": boosting.GradientBoosting,
        "decision_tree": mllib.DecisionTree,
        "logistic_regression_cv": mllib.LogisticRegressionCV,
        "gaussian_nb": bayes.GaussianNB,
        "bernoulli_nb": bayes.BernoulliNB,
        "ridge_classifier_cv": moments.RidgeClassifierCV,
        "linear_svc": moments.SquaredHingeSVC,
        "lda": moments.LDA,
        "qda": moments.QDA,
        "passive_aggressive": online.PassiveAggressive,
        "sgd_classifier": online.SGDHinge,
        "perceptron": online.Perceptron,
        "knn": neighbors.KNeighbors,
        "extra_trees": extra_trees.ExtraTrees,
        "extra_tree": extra_trees.ExtraTree,
        "adaboost": boosting.AdaBoostStumps,
        "gaussian_process": kernel.GaussianProcess,
        "rbf_svc": kernel.RBFSVC,
        "nu_svc": kernel.NuSVC,
    }
