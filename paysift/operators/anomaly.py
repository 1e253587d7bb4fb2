"""Anomaly flags from a score column, and flag summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.ranking import interpolated_quantiles


def quantile_cut(df: DataFrame, score: str, q: float) -> float | None:
    """The exact q-quantile of score, interpolated between order statistics."""
    long = df.select(F.lit("s").alias("g"), F.col(score).cast("double").alias("v")).where(
        F.col("v").isNotNull()).persist()
    n = long.count()
    cut = interpolated_quantiles(long, "g", "v", {"s": n}, [q])[("s", q)] if n else None
    long.unpersist()
    return cut


def flag_above_quantile(df: DataFrame, score: str = "score", contamination: float = 0.12) -> DataFrame:
    """anomaly -1 where score exceeds its (1 - contamination) quantile, else +1;
    ties at the cut stay +1, so at most `contamination` of rows are -1."""
    cut = quantile_cut(df, score, 1.0 - contamination)
    flag = F.when(F.col(score) > F.lit(cut), F.lit(-1)).otherwise(F.lit(1)) if cut is not None else F.lit(1)
    return df.withColumn("anomaly", flag.cast("int"))


def outliers(df: DataFrame) -> DataFrame:
    return df.where(F.col("anomaly") == -1)


def flag_counts(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Rows and label-1 rows per flag, largest count first (ties by flag)."""
    return (df.groupBy("anomaly").agg(F.count(F.lit(1)).alias("n"),
                                      F.count_if(F.col(label) == 1).alias("n_fraud"))
            .orderBy(F.col("n").desc(), F.col("anomaly").asc()))
