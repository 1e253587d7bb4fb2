"""paysift: fraud analytics on Spark.

Profiles, cleans and encodes mobile-money transaction logs, balances and
splits them reproducibly, trains and compares classifiers, measures them with
ROC and precision-recall metrics, and flags anomalies with an isolation
forest.  Every operator is a DataFrame -> DataFrame function or a small
estimator whose heavy work runs as Spark jobs.
"""

__version__ = "0.1.0"
