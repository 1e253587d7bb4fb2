"""Distributions: kernel density, histograms and approximate quantiles.

Histogram bins follow the equal-width rule: k bins split [lo, hi]; bin i
covers [lo + i w, lo + (i+1) w) and the last bin also holds hi.  A constant
column uses [v - 0.5, v + 0.5].  Empty bins are reported with count 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.operators.profile import unpivot_values
from paysift.operators.ranking import interpolated_quantiles


def bin_range(lo: float, hi: float) -> tuple[float, float]:
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def bin_index(x: Column, lo: Column, hi: Column, k: int | Column) -> Column:
    """Bin of x among k equal bins over [lo, hi], consistent with the edges
    lo + i (hi - lo) / k; values at hi go to the last bin."""
    k = F.lit(k) if isinstance(k, int) else k
    step = (hi - lo) / k
    raw = F.floor((x - lo) * k / (hi - lo))
    fixed = (F.when(x < lo + raw * step, raw - 1)
             .when((x >= lo + (raw + 1) * step) & (raw != k - 1), raw + 1)
             .otherwise(raw))
    return F.least(F.greatest(fixed, F.lit(0)), k - 1).cast("int")


def _edges(lo: float, hi: float, k: int) -> list[tuple[int, float, float]]:
    step = (hi - lo) / k
    return [(i, lo + i * step, hi if i == k - 1 else lo + (i + 1) * step) for i in range(k)]


def fixed_histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """(bin, lo, hi, n) over [min, max] of col, empty bins included."""
    spark = df.sparkSession
    r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).collect()[0]
    if r["n"] == 0:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    lo, hi = bin_range(float(r["lo"]), float(r["hi"]))
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(bin_index(F.col(col), F.lit(lo), F.lit(hi), bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    edges = spark.createDataFrame(_edges(lo, hi, bins), "bin int, lo double, hi double")
    # `edges` has one row per bin: a fixed, small table.
    return (F.broadcast(edges).join(counts, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def freedman_diaconis_bins(n: int, lo: float, hi: float, iqr: float, max_bins: int = 50) -> int:
    if iqr > 0:
        width = 2.0 * iqr * n ** (-1.0 / 3.0)
        k = math.ceil((hi - lo) / width)
    else:
        k = math.floor(math.sqrt(n))
    return max(1, min(max_bins, k))


def density_histogram(df: DataFrame, col: str, max_bins: int = 50) -> DataFrame:
    """Unit-area histogram with Freedman-Diaconis bins, at most max_bins:
    (bin, lo, hi, n, density)."""
    spark = df.sparkSession
    long = unpivot_values(df, [col]).persist()
    r = long.agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"),
                 F.max("value").alias("hi")).collect()[0]
    n = r["n"]
    if n == 0:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint, density double")
    q = interpolated_quantiles(long, "column_name", "value", {col: n}, [0.25, 0.75])
    iqr = q[(col, 0.75)] - q[(col, 0.25)]
    long.unpersist()
    k = freedman_diaconis_bins(n, r["lo"], r["hi"], iqr, max_bins)
    h = fixed_histogram(df, col, k)
    return h.withColumn("density", F.col("n") / (F.lit(float(n)) * (F.col("hi") - F.col("lo"))))


def gaussian_kde(df: DataFrame, col: str, grid: int = 100, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density on `grid` points from min - cut h to max + cut h,
    with Scott's bandwidth h = sample std * n^(-1/5): (point_no, x, density).

    Rows are first grouped by distinct value, then each distinct value adds
    its weighted kernel to every grid point; no pairs of rows are formed.
    """
    spark = df.sparkSession
    empty = spark.createDataFrame([], "point_no int, x double, density double")
    r = df.agg(F.count(col).alias("n"), F.stddev_samp(col).alias("sd"),
               F.min(col).alias("lo"), F.max(col).alias("hi")).collect()[0]
    n = r["n"]
    if n < 2 or not r["sd"]:
        return empty
    h = r["sd"] * n ** (-0.2)
    start, stop = r["lo"] - cut * h, r["hi"] + cut * h
    step = (stop - start) / (grid - 1)
    xs = [start + i * step for i in range(grid - 1)] + [stop]
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    per_value = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("s")).agg(
        F.count(F.lit(1)).alias("w"))
    grid_col = F.array(*[F.lit(float(x)) for x in xs])
    contrib = per_value.select(F.posexplode(F.transform(
        grid_col, lambda x: F.col("w") * F.exp(-0.5 * F.pow((x - F.col("s")) / F.lit(h), 2)))
    ).alias("point_no", "k"))
    dens = contrib.groupBy("point_no").agg((F.sum("k") * F.lit(norm)).alias("density"))
    pts = spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], "point_no int, x double")
    return (F.broadcast(pts).join(dens, "point_no", "left")
            .select(F.col("point_no").cast("int"), "x", F.coalesce("density", F.lit(0.0)).alias("density")))


def class_feature_histograms(df: DataFrame, cols: list[str], label: str = "isFraud",
                             bins: int = 50) -> DataFrame:
    """Per feature, `bins` equal bins over its range across both classes,
    with counts per class: (feature, bin, lo, hi, n_legit, n_fraud)."""
    spark = df.sparkSession
    long = df.select(F.col(label).alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in cols]))
        .alias("_kv")).select("_y", "_kv.*").where(F.col("v").isNotNull())
    rng = {r["feature"]: (r["lo"], r["hi"]) for r in
           long.groupBy("feature").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
    edge_rows, range_rows = [], []
    for c in cols:
        if c not in rng:
            continue
        lo, hi = bin_range(float(rng[c][0]), float(rng[c][1]))
        range_rows.append((c, lo, hi))
        edge_rows += [(c, *e) for e in _edges(lo, hi, bins)]
    ranges = spark.createDataFrame(range_rows, "feature string, lo double, hi double")
    edges = spark.createDataFrame(edge_rows, "feature string, bin int, lo double, hi double")
    # Both tables hold one row per feature (or feature and bin): fixed sizes.
    counts = (long.join(F.broadcast(ranges), "feature")
              .withColumn("bin", bin_index(F.col("v"), F.col("lo"), F.col("hi"), bins))
              .groupBy("feature", "bin")
              .agg(F.count_if(F.col("_y") == 0).alias("n_legit"),
                   F.count_if(F.col("_y") == 1).alias("n_fraud")))
    return (F.broadcast(edges).join(counts, ["feature", "bin"], "left")
            .select("feature", "bin", "lo", "hi",
                    F.coalesce("n_legit", F.lit(0)).cast("bigint").alias("n_legit"),
                    F.coalesce("n_fraud", F.lit(0)).cast("bigint").alias("n_fraud")))


def approx_quantiles(df: DataFrame, col: str, probs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """(q, value, n): values whose rank is within n / accuracy of q n, from a
    bounded summary (Greenwald-Khanna in percentile_approx)."""
    spark = df.sparkSession
    r = df.agg(F.percentile_approx(col, probs, accuracy).alias("v"), F.count(col).alias("n")).collect()[0]
    vals = r["v"] or [None] * len(probs)
    return spark.createDataFrame([(float(q), v, r["n"]) for q, v in zip(probs, vals)],
                                 f"q double, {col} double, n bigint")
