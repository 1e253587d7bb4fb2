"""Binary classification metrics over scored tables.

Input is any table with a group column (for example the model name), a 0/1
label and a score.  Curves and areas share one base: class counts per
distinct score, accumulated in descending score order with
`ranking.running_totals`, so no window spans a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.columns import safe_ratio
from paysift.operators.ranking import running_totals, small_side


def latest_scores(scores: DataFrame, keys: tuple[str, str] = ("txn_id", "model"),
                  time_col: str = "scored_at") -> DataFrame:
    """Per (txn_id, model): the score of the latest scoring event (maybe null).

    The aggregate combines rows map-side first, so a pair scored very many
    times does not send all its rows to one task.
    """
    tid, model = keys
    return (scores.groupBy(tid, model)
            .agg(F.max_by("score", time_col).alias("score"), F.max(time_col).alias(time_col)))


def scored_set(scores: DataFrame, clean: DataFrame, label_col: str = "isFraud",
               keep: list[str] | None = None) -> DataFrame:
    """(model, txn_id, label, score): latest non-null scores of clean
    transactions, labelled with isFraud; and any columns of clean to keep."""
    keep = keep or []
    latest = latest_scores(scores).where(F.col("score").isNotNull())
    labels = clean.select("txn_id", F.col(label_col).alias("label"), *keep)
    return latest.join(labels, "txn_id").select("model", "txn_id", "label", "score", *keep)


def confusion(df: DataFrame, group: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, fp, fn, tn per group, with precision and recall (0 on a zero
    denominator) and accuracy."""
    y, p = F.col(label), F.col(prediction)
    c = df.groupBy(*group).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select(*group, "tp", "fp", "fn", "tn",
                    safe_ratio(tp, tp + fp, 0.0).alias("precision"),
                    safe_ratio(tp, tp + fn, 0.0).alias("recall"),
                    safe_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"))


def hard_labels(df: DataFrame, score: str = "score", cut: float = 0.5) -> DataFrame:
    return df.withColumn("prediction", (F.col(score) > F.lit(cut)).cast("int"))


def score_counts(df: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Per group and distinct score: pos and neg counts, with the running
    totals tp and fp of rows scoring at or above it, the 1-based threshold
    position (descending) and the group totals P and N."""
    per = df.groupBy(*group, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")).persist()
    cum = running_totals(per, group, "threshold", ["pos", "neg"], descending=True, position_col="rank")
    totals = per.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return (cum.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
            .join(small_side(totals), group))


def roc_curve(df: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """(group..., point_no, threshold, fpr, tpr): the start point (0, 0) with a
    null threshold, then one point per distinct score, descending."""
    c = score_counts(df, group, label, score)
    pts = c.select(*group, F.col("rank").alias("point_no"), "threshold",
                   safe_ratio(F.col("fp"), F.col("N")).alias("fpr"),
                   safe_ratio(F.col("tp"), F.col("P")).alias("tpr"))
    start = c.groupBy(*group).agg(F.first("P").alias("P"), F.first("N").alias("N")).select(
        *group, F.lit(0).alias("point_no"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(pts).withColumn("point_no", F.col("point_no").cast("int"))


def pr_curve(df: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """(group..., point_no, threshold, precision, recall): the start point with
    recall 0 and precision 1, then one point per distinct score, descending."""
    c = score_counts(df, group, label, score)
    pts = c.select(*group, F.col("rank").alias("point_no"), "threshold",
                   safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                   safe_ratio(F.col("tp"), F.col("P")).alias("recall"))
    start = c.groupBy(*group).agg(F.first("P").alias("P")).select(
        *group, F.lit(0).alias("point_no"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return start.unionByName(pts).withColumn("point_no", F.col("point_no").cast("int"))


def ranking_metrics(df: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Per group: n, n_pos, roc_auc (ties count half; null for one class) and
    average_precision (step sum of recall change times precision; null with
    no positives)."""
    c = score_counts(df, group, label, score)
    above = F.col("tp") - F.col("pos")
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    agg = c.groupBy(*group).agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(F.col("neg") * (above + F.col("pos") / F.lit(2.0))).alias("_auc_num"),
        F.sum(F.col("pos") * prec).alias("_ap_num"))
    P, N = F.col("P"), F.col("N")
    return agg.select(*group, (P + N).cast("bigint").alias("n"), P.cast("bigint").alias("n_pos"),
                      F.when((P > 0) & (N > 0), F.col("_auc_num") / (P * N)).alias("roc_auc"),
                      F.when(P > 0, F.col("_ap_num") / P).alias("average_precision"))


def approx_roc_auc(df: DataFrame, group: list[str], label: str = "label", score: str = "score",
                   n_bins: int = 256) -> DataFrame:
    """ROC AUC from class counts in score bins cut at quantiles of the negatives.

    Pairs inside one bin count half.  A bin holds about 1 / n_bins of the
    negatives however skewed the scores are, and a score at a cut has a bin of its
    own, so the error is about half of 1 / n_bins at most.  One pass for the cuts,
    one for the counts; no sort of the scores.
    """
    s = F.col(score).cast("double")
    shares = [i / n_bins for i in range(n_bins + 1)]
    cuts = df.groupBy(*group).agg(F.sort_array(F.array_distinct(F.percentile_approx(
        F.when(F.col(label) == 0, s), shares, 40 * n_bins))).alias("_cuts"))
    # Every 16th cut first, then the 16 from there on.
    cuts = cuts.withColumn("_coarse", F.filter("_cuts", lambda c, i: i % 16 == 0))
    block = F.greatest(F.size(F.filter("_coarse", lambda c: c <= s)) - 1, F.lit(0)) * 16
    placed = df.join(small_side(cuts), group).withColumn("_block", block)
    near = F.slice("_cuts", F.col("_block") + 1, F.lit(16))
    reached = F.size(F.filter(near, lambda c: c <= s))
    on_cut = F.coalesce(F.array_contains(near, s), F.lit(False)).cast("int")
    per = (placed.withColumn("_bucket", 2 * (F.col("_block") + reached) - on_cut)
           .groupBy(*group, "_bucket").agg(F.count_if(F.col(label) == 1).alias("pos"),
                                           F.count_if(F.col(label) == 0).alias("neg")))
    w = Window.partitionBy(*group).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_above", F.coalesce(F.sum("pos").over(w), F.lit(0)))
    agg = per.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                  F.sum(F.col("neg") * (F.col("_above") + F.col("pos") / 2.0)).alias("_num"))
    P, N = F.col("P"), F.col("N")
    return agg.select(*group, (P + N).cast("bigint").alias("n"),
                      F.when((P > 0) & (N > 0), F.col("_num") / (P * N)).alias("roc_auc_approx"))


def baseline_metrics(df: DataFrame, group: list[str], label: str = "label") -> DataFrame:
    """An always-fraud predictor: recall 1 (0 with no positives), precision the
    positive share, roc_auc 0.5."""
    c = df.groupBy(*group).agg(F.count_if(F.col(label) == 1).alias("P"), F.count(F.lit(1)).alias("n"))
    return c.select(*group, F.when(F.col("P") > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("recall"),
                    (F.col("P") / F.col("n")).alias("precision"), F.lit(0.5).alias("roc_auc"))
