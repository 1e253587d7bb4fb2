"""Table profile: shape, summary statistics, non-null counts, class shares.

Each statistic is one fused aggregate; exact quartiles come from
`order_bits`, whose memory does not grow with the data (the
built-in `percentile` buffers every value of a group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.functions.columns import safe_ratio
from paysift.operators.order_bits import column_order_statistics
from paysift.operators.ranking import interpolated

QUARTILES = [0.25, 0.5, 0.75]


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def simple_type_name(dt: T.DataType) -> str:
    return {T.LongType: "bigint", T.IntegerType: "int", T.DoubleType: "double",
            T.StringType: "string", T.TimestampType: "timestamp",
            T.TimestampNTZType: "timestamp_ntz", T.FloatType: "float",
            T.ShortType: "smallint", T.ByteType: "tinyint", T.BooleanType: "boolean",
            T.DateType: "date"}.get(type(dt), dt.simpleString())


def column_info(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, type name, non-null and null counts."""
    spark = df.sparkSession
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"nn{i}") for i, c in enumerate(df.columns)])
    meta = spark.createDataFrame(
        [(i, f.name, simple_type_name(f.dataType)) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string")
    stacked = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"nn{i}").alias("non_null"))
        for i in range(len(df.columns))])).alias("c")).select("_rows", "c.*")
    # One row per column, so the metadata side is as small as the schema.
    return (stacked.join(F.broadcast(meta), "position")
            .select("position", "column_name", "data_type", "non_null",
                    (F.col("_rows") - F.col("non_null")).alias("n_null")))


def unpivot_values(df: DataFrame, cols: list[str], name: str = "column_name",
                   value: str = "value") -> DataFrame:
    """Long (name, value) rows of the given numeric columns, nulls dropped."""
    return (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols]))
        .alias("_kv")).select("_kv.*").where(F.col(value).isNotNull()))


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: count, mean, sample std (null below 2 values), min,
    interpolated quartiles and max."""
    spark = df.sparkSession
    wide = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in cols]).persist()
    measures = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    found = wide.agg(*[F.struct(*[f(F.col(f"`{c}`")).alias(m) for m, f in measures.items()]) for c in cols]).first()
    stats = dict(zip(cols, found))
    quart = interpolated({c: s["count"] for c, s in stats.items()}, QUARTILES, lambda targets: column_order_statistics(wide, targets))
    wide.unpersist()
    rows = [(c, s["count"], s["mean"], s["std"] if s["count"] >= 2 else None, s["min"],
             *[quart[(c, q)] for q in QUARTILES], s["max"]) for c, s in stats.items()]
    return spark.createDataFrame(rows, "column_name string, count bigint, mean double, std double, "
                                       "min double, p25 double, p50 double, p75 double, max double")


def mean_of(df: DataFrame, col: str, alias: str = "mean_amount") -> DataFrame:
    """One row: the mean of col and the row count."""
    return df.agg(F.avg(col).alias(alias), F.count(F.lit(1)).alias("n"))


def class_share(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of col and their percentage of all rows."""
    total = F.sum("n").over(Window.partitionBy())
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    # The counts table has one row per class value, so this window is tiny.
    return counts.select(col, "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def class_imbalance(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Fraud and legitimate counts, fraud / legitimate, and the fraud rate."""
    c = df.agg(F.count_if(F.col(label) == 1).alias("n_fraud"),
               F.count_if(F.col(label) == 0).alias("n_legit"))
    return c.select("n_fraud", "n_legit",
                    safe_ratio(F.col("n_fraud"), F.col("n_legit")).alias("fraud_to_legit"),
                    safe_ratio(F.col("n_fraud"), F.col("n_fraud") + F.col("n_legit")).alias("fraud_rate"))


def class_counts(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Rows per class as column NB."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("NB"))


def profile_report(df: DataFrame, spark: SparkSession, numeric_cols: list[str],
                   info_cols: list[str], label: str = "isFraud",
                   flag: str = "isFlaggedFraud") -> DataFrame:
    """The whole profile as long (section, column_name, metric, value) rows."""
    rows: list[tuple[str, str, str, float | None]] = []
    info = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(c)).alias(c) for c in info_cols],
                  F.count_if(F.col(label) == 0).alias("_l0"), F.count_if(F.col(label) == 1).alias("_l1"),
                  F.count_if(F.col(flag) == 0).alias("_f0"), F.count_if(F.col(flag) == 1).alias("_f1")
                  ).collect()[0]
    n = info["_rows"]
    rows.append(("shape", "*", "rows", float(n)))
    rows.append(("shape", "*", "columns", float(len(info_cols))))
    for d in describe_numeric(df, numeric_cols).collect():
        for m in ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]:
            v = d[m]
            rows.append(("describe", d["column_name"], m, None if v is None else float(v)))
    for c in info_cols:
        rows.append(("info", c, "non_null", float(info[c])))

    def pct(x):
        return 100.0 * x / n if n else None
    for section, col, a, b in [("fraud_share", label, "_l0", "_l1"), ("flagged_share", flag, "_f0", "_f1")]:
        rows += [(section, col, "count_0", float(info[a])), (section, col, "count_1", float(info[b])),
                 (section, col, "pct_0", pct(info[a])), (section, col, "pct_1", pct(info[b]))]
    rows.append(("imbalance", label, "fraud_to_legit", info["_l1"] / info["_l0"] if info["_l0"] else None))
    rows.append(("imbalance", label, "fraud_rate", info["_l1"] / n if n else None))
    return spark.createDataFrame(rows, "section string, column_name string, metric string, value double")
