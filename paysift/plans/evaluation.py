"""Jobs that evaluate the deployed models' scores, and rule-score flagging.

The scored set of a model is its latest score per transaction, null scores
and transactions outside the clean table dropped, labelled with isFraud.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import anomaly, metrics
from paysift.plans import common
from paysift.plans.sql_clean import CLEAN_CTE, SCORED_CTE
from paysift.session import run_output_dir

G = ["model"]


def model_score_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: counts, ROC AUC, average precision and metrics of the hard
    label score > 0.5; written as a report table."""
    s = common.scored(spark, data_dir).persist()
    rank = metrics.ranking_metrics(s, G)
    hard = metrics.confusion(metrics.hard_labels(s), G).select(
        "model", F.col("precision").alias("precision_05"), F.col("recall").alias("recall_05"),
        F.col("accuracy").alias("accuracy_05"))
    rep = rank.join(hard, "model").select("model", "n", "n_pos", "roc_auc", "average_precision",
                                          "precision_05", "recall_05", "accuracy_05")
    out = run_output_dir(spark, data_dir, "model_score_evaluation")
    rep.write.parquet(out)
    s.unpersist()
    return spark.read.parquet(out)


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of score > 0.5 per model."""
    return metrics.confusion(metrics.hard_labels(common.scored(spark, data_dir)), G).drop("accuracy")


def confusion_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of score > 0.5 per model and transaction type: where each
    model errs."""
    s = common.scored(spark, data_dir, keep=["type"])
    return metrics.confusion(metrics.hard_labels(s), ["model", "type"]).select("model", "type", "tp", "fp", "fn", "tn")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct hard labels per model."""
    s = metrics.hard_labels(common.scored(spark, data_dir))
    return s.groupBy("model").agg(F.count(F.lit(1)).alias("n"),
                                  F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, precision and AUC of an always-fraud predictor per model."""
    return metrics.baseline_metrics(common.scored(spark, data_dir), G)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per model at every distinct score."""
    return metrics.roc_curve(common.scored(spark, data_dir).persist(), G)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per model, ties counting half."""
    return metrics.ranking_metrics(common.scored(spark, data_dir).persist(), G).select("model", "roc_auc")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per model at every distinct score."""
    return metrics.pr_curve(common.scored(spark, data_dir).persist(), G)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision per model."""
    return metrics.ranking_metrics(common.scored(spark, data_dir).persist(), G).select(
        "model", "average_precision")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per model from class counts in equal-width score bins."""
    return metrics.approx_roc_auc(common.scored(spark, data_dir).persist(), G).where(
        F.col("roc_auc_approx").isNotNull())


# Per-threshold counts of the scored set: the base of the curve and area SQL.
_COUNTS_SQL = CLEAN_CTE + SCORED_CTE + """,
per AS (SELECT model, score AS threshold, count_if(label = 1) AS pos, count_if(label = 0) AS neg
        FROM scored GROUP BY model, score),
cum AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
               row_number() OVER w AS point_no,
               sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
        FROM per WINDOW w AS (PARTITION BY model ORDER BY threshold DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

ROC_AUC_SQL = _COUNTS_SQL + """
SELECT model, CASE WHEN max(P) > 0 AND max(N) > 0
                   THEN sum(neg * (tp - pos + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc
FROM cum GROUP BY model"""

AVERAGE_PRECISION_SQL = _COUNTS_SQL + """
SELECT model, CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS average_precision
FROM cum GROUP BY model"""

ROC_CURVE_SQL = _COUNTS_SQL + """
SELECT model, 0 AS point_no, CAST(NULL AS DOUBLE) AS threshold,
       CAST(0 AS DOUBLE) AS fpr, CAST(0 AS DOUBLE) AS tpr
FROM cum GROUP BY model
UNION ALL
SELECT model, CAST(point_no AS INTEGER), threshold, CASE WHEN N > 0 THEN fp / N END,
       CASE WHEN P > 0 THEN tp / P END FROM cum"""

PR_CURVE_SQL = _COUNTS_SQL + """
SELECT model, 0 AS point_no, CAST(NULL AS DOUBLE) AS threshold, 1.0 AS precision,
       CAST(0 AS DOUBLE) AS recall
FROM cum GROUP BY model
UNION ALL
SELECT model, CAST(point_no AS INTEGER), threshold, tp / (tp + fp), CASE WHEN P > 0 THEN tp / P END FROM cum"""

_HARD_SQL = CLEAN_CTE + SCORED_CTE + """,
hard AS (SELECT model, label, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction FROM scored),
conf AS (SELECT model, count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 0 AND prediction = 1) AS fp,
                count_if(label = 1 AND prediction = 0) AS fn, count_if(label = 0 AND prediction = 0) AS tn
         FROM hard GROUP BY model)
"""

PRECISION_RECALL_SQL = _HARD_SQL + """
SELECT model, tp, fp, fn, tn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM conf"""

CONFUSION_BY_TYPE_SQL = CLEAN_CTE + SCORED_CTE + """
SELECT s.model, c.type, count_if(label = 1 AND s.score > 0.5) AS tp, count_if(label = 0 AND s.score > 0.5) AS fp,
       count_if(label = 1 AND s.score <= 0.5) AS fn, count_if(label = 0 AND s.score <= 0.5) AS tn
FROM scored s JOIN clean c USING (txn_id) GROUP BY s.model, c.type"""

ACCURACY_SQL = _HARD_SQL + """
SELECT model, tp + fp + fn + tn AS n, (tp + tn) / (tp + fp + fn + tn) AS accuracy FROM conf"""

BASELINE_METRICS_SQL = CLEAN_CTE + SCORED_CTE + """
SELECT model, CAST(CASE WHEN count_if(label = 1) > 0 THEN 1 ELSE 0 END AS DOUBLE) AS recall,
       count_if(label = 1) / count(*) AS precision, CAST(0.5 AS DOUBLE) AS roc_auc FROM scored GROUP BY model"""

MODEL_SCORE_EVALUATION_SQL = _COUNTS_SQL + """,
rank AS (
  SELECT model, CAST(max(P) + max(N) AS BIGINT) AS n, CAST(max(P) AS BIGINT) AS n_pos,
         CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc,
         CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS average_precision
  FROM cum GROUP BY model),
hard AS (SELECT model, label, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction FROM scored),
conf AS (SELECT model, count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 0 AND prediction = 1) AS fp,
                count_if(label = 1 AND prediction = 0) AS fn, count_if(label = 0 AND prediction = 0) AS tn
         FROM hard GROUP BY model)
SELECT r.model, r.n, r.n_pos, r.roc_auc, r.average_precision,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision_05,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall_05,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy_05
FROM rank r JOIN conf c USING (model)"""


def flag_anomalies(spark: SparkSession, data_dir: str, contamination: float = 0.12) -> DataFrame:
    """Rule score of every clean transaction; -1 above its (1 - contamination)
    quantile, else +1."""
    s = common.rule_scored(spark, data_dir).select("txn_id", "score", "isFraud",
                                                   "amount", "oldbalanceOrg").persist()
    return anomaly.flag_above_quantile(s, "score", contamination).select(
        "txn_id", "score", "anomaly", "isFraud")


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged transactions with score, amount, sender balance and label."""
    s = common.rule_scored(spark, data_dir).select("txn_id", "score", "isFraud",
                                                   "amount", "oldbalanceOrg").persist()
    flagged = anomaly.flag_above_quantile(s, "score", 0.12)
    return anomaly.outliers(flagged).select("txn_id", "score", "amount", "oldbalanceOrg", "isFraud")


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and fraud rows per anomaly flag, largest first."""
    s = common.rule_scored(spark, data_dir).select("txn_id", "score", "isFraud").persist()
    return anomaly.flag_counts(anomaly.flag_above_quantile(s, "score", 0.12))


_RULE_FLAG_SQL = CLEAN_CTE + """,
rs AS (SELECT txn_id, floor(100 * least(amount, oldbalanceOrg) / greatest(amount, oldbalanceOrg, 1)) / 100 AS score,
              amount, oldbalanceOrg, isFraud FROM clean),
cut AS (SELECT quantile_cont(score, 0.88) AS c FROM rs),
flagged AS (SELECT rs.*, CASE WHEN score > (SELECT c FROM cut) THEN -1 ELSE 1 END AS anomaly FROM rs)
"""

FLAG_ANOMALIES_SQL = _RULE_FLAG_SQL + "SELECT txn_id, score, anomaly, isFraud FROM flagged"
OUTLIER_ROWS_SQL = _RULE_FLAG_SQL + """
SELECT txn_id, score, amount, oldbalanceOrg, isFraud FROM flagged WHERE anomaly = -1"""
ANOMALY_COUNTS_SQL = _RULE_FLAG_SQL + """
SELECT anomaly, count(*) AS n, count_if(isFraud = 1) AS n_fraud FROM flagged GROUP BY anomaly"""
