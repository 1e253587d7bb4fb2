"""Load-and-profile jobs and distribution jobs over the transaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import distributions, profile
from paysift.plans import common
from paysift.plans.sql_clean import CLEAN_CTE
from paysift.schema import NUMERIC_COLUMNS, PROFILE_COLUMNS, SOURCE_COLUMNS
from paysift.session import run_output_dir
from paysift.sources.tables import read_txn_log


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (repeats and invalid rows included) and columns of the log."""
    return profile.table_shape(read_txn_log(spark, data_dir))


TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 13 AS n_columns FROM txn_log"


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type, non-null and null counts per column of the log."""
    return profile.column_info(read_txn_log(spark, data_dir))


def column_info_sql() -> str:
    from paysift.schema import TXN_LOG_SCHEMA
    parts = []
    for i, f in enumerate(TXN_LOG_SCHEMA.fields):
        parts.append(f"SELECT {i} AS position, '{f.name}' AS column_name, "
                     f"'{profile.simple_type_name(f.dataType)}' AS data_type, "
                     f"count({f.name}) AS non_null, count(*) - count({f.name}) AS n_null FROM txn_log")
    return "\nUNION ALL\n".join(parts)


COLUMN_INFO_SQL = column_info_sql()


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per numeric column."""
    return profile.describe_numeric(common.clean(spark, data_dir), NUMERIC_COLUMNS)


DESCRIBE_NUMERIC_SQL = CLEAN_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM clean" for c in NUMERIC_COLUMNS)


def amount_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount of all clean transactions, and their count."""
    return profile.mean_of(common.clean(spark, data_dir), "amount")


AMOUNT_MEAN_SQL = CLEAN_CTE + "SELECT avg(amount) AS mean_amount, count(*) AS n FROM clean"


def fraud_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud and legitimate counts and their percentages."""
    return profile.class_share(common.clean(spark, data_dir), "isFraud")


FRAUD_SHARE_SQL = CLEAN_CTE + """
SELECT isFraud, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM clean GROUP BY isFraud"""


def flagged_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged and unflagged counts and their percentages."""
    return profile.class_share(common.clean(spark, data_dir), "isFlaggedFraud")


FLAGGED_SHARE_SQL = CLEAN_CTE + """
SELECT isFlaggedFraud, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM clean GROUP BY isFlaggedFraud"""


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts, fraud / legitimate and the fraud rate."""
    return profile.class_imbalance(common.clean(spark, data_dir))


CLASS_IMBALANCE_SQL = CLEAN_CTE + """
SELECT count_if(isFraud = 1) AS n_fraud, count_if(isFraud = 0) AS n_legit,
       CASE WHEN count_if(isFraud = 0) > 0 THEN count_if(isFraud = 1) / count_if(isFraud = 0) END AS fraud_to_legit,
       CASE WHEN count(*) > 0 THEN count_if(isFraud = 1) / (count_if(isFraud = 1) + count_if(isFraud = 0)) END AS fraud_rate
FROM clean"""


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, statistics, non-null counts and class shares as one long
    report; written as a table and returned."""
    c = common.clean(spark, data_dir).select(*SOURCE_COLUMNS).persist()
    rep = profile.profile_report(c, spark, NUMERIC_COLUMNS, SOURCE_COLUMNS)
    out = run_output_dir(spark, data_dir, "profile_transactions")
    rep.coalesce(1).write.parquet(out)
    return spark.read.parquet(out)


def step_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of step on 100 grid points."""
    return distributions.gaussian_kde(common.clean(spark, data_dir), "step", 100, 3.0)


def step_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-area histogram of step, Freedman-Diaconis bins (at most 50)."""
    steps = common.clean(spark, data_dir).select("step").persist()
    return distributions.density_histogram(steps, "step", 50)


def amount_histogram(spark: SparkSession, data_dir: str, limit: float = 1_000_000, bins: int = 10) -> DataFrame:
    """Ten bins of amounts below limit, with the unfiltered mean on each row."""
    c = common.clean(spark, data_dir).select("amount").persist()
    mean = c.agg(F.avg("amount")).collect()[0][0]
    h = distributions.fixed_histogram(c.where(F.col("amount") < F.lit(limit)), "amount", bins)
    return h.withColumn("mean_amount", F.lit(mean).cast("double"))


def class_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile column of the balanced subset, 50 shared bins per class."""
    return distributions.class_feature_histograms(common.encoded_balanced(spark, data_dir),
                                                  PROFILE_COLUMNS, "isFraud", 50)


AMOUNT_QUANTILE_LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount quantiles with rank error at most n / 10,000."""
    return distributions.approx_quantiles(common.clean(spark, data_dir), "amount", AMOUNT_QUANTILE_LEVELS)


def _histogram_sql(values: str, k: int, extra: str = "") -> str:
    """Equal-width bins over [min, max] (constant: [v - 0.5, v + 0.5]), the
    last bin closed, every bin listed; `values` yields column x."""
    return f"""
vals AS ({values}),
rng AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM vals),
raw AS (SELECT x, lo, hi, (hi - lo) / {k} AS step, floor((x - lo) * {k} / (hi - lo)) AS r FROM vals, rng),
fixed AS (SELECT least(greatest(CASE WHEN x < lo + r * step THEN r - 1
                                     WHEN x >= lo + (r + 1) * step AND r <> {k - 1} THEN r + 1
                                     ELSE r END, 0), {k - 1}) AS bin FROM raw),
counts AS (SELECT bin, count(*) AS n FROM fixed GROUP BY bin),
edges AS (SELECT i AS bin, lo + i * ((hi - lo) / {k}) AS elo,
                 CASE WHEN i = {k - 1} THEN hi ELSE lo + (i + 1) * ((hi - lo) / {k}) END AS ehi
          FROM rng, range({k}) t(i))
SELECT CAST(e.bin AS INTEGER) AS bin, e.elo AS lo, e.ehi AS hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n{extra}
FROM edges e LEFT JOIN counts c ON c.bin = e.bin"""


AMOUNT_HISTOGRAM_SQL = CLEAN_CTE + "," + _histogram_sql(
    "SELECT amount AS x FROM clean WHERE amount < 1000000", 10,
    ", (SELECT avg(amount) FROM clean) AS mean_amount")


def _class_histograms_sql() -> str:
    from paysift.plans.sql_clean import BALANCED_CTE, ENCODED_CTE
    parts = []
    for c in PROFILE_COLUMNS:
        parts.append(f"""SELECT * FROM (WITH
vals AS (SELECT CAST({c} AS DOUBLE) AS x, isFraud AS y FROM encoded WHERE {c} IS NOT NULL),
rng AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM vals),
raw AS (SELECT x, y, lo, hi, (hi - lo) / 50 AS step, floor((x - lo) * 50 / (hi - lo)) AS r FROM vals, rng),
fixed AS (SELECT y, least(greatest(CASE WHEN x < lo + r * step THEN r - 1
                                        WHEN x >= lo + (r + 1) * step AND r <> 49 THEN r + 1
                                        ELSE r END, 0), 49) AS bin FROM raw),
counts AS (SELECT bin, count_if(y = 0) AS n_legit, count_if(y = 1) AS n_fraud FROM fixed GROUP BY bin),
edges AS (SELECT i AS bin, lo + i * ((hi - lo) / 50) AS elo,
                 CASE WHEN i = 49 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 50) END AS ehi FROM rng, range(50) t(i))
SELECT '{c}' AS feature, CAST(e.bin AS INTEGER) AS bin, e.elo AS lo, e.ehi AS hi,
       CAST(coalesce(n_legit, 0) AS BIGINT) AS n_legit, CAST(coalesce(n_fraud, 0) AS BIGINT) AS n_fraud
FROM edges e LEFT JOIN counts c ON c.bin = e.bin)""")
    return CLEAN_CTE + BALANCED_CTE + ENCODED_CTE + "\n" + "\nUNION ALL\n".join(parts)


CLASS_FEATURE_HISTOGRAMS_SQL = _class_histograms_sql()


STEP_DENSITY_HISTOGRAM_SQL = CLEAN_CTE + """,
st AS (SELECT count(step) AS n, min(step) AS mn, max(step) AS mx,
              quantile_cont(step, 0.75) - quantile_cont(step, 0.25) AS iqr FROM clean),
k AS (SELECT CAST(greatest(1, least(50, CASE WHEN iqr > 0
                  THEN ceil((mx - mn) / (2.0 * iqr * pow(n, -1.0 / 3.0)))
                  ELSE floor(sqrt(n)) END)) AS INTEGER) AS k, n FROM st),
vals AS (SELECT CAST(step AS DOUBLE) AS x FROM clean WHERE step IS NOT NULL),
rng AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, (SELECT k FROM k) AS k FROM vals),
raw AS (SELECT x, lo, hi, k, (hi - lo) / k AS step, floor((x - lo) * k / (hi - lo)) AS r FROM vals, rng),
fixed AS (SELECT least(greatest(CASE WHEN x < lo + r * step THEN r - 1
                                     WHEN x >= lo + (r + 1) * step AND r <> k - 1 THEN r + 1
                                     ELSE r END, 0), k - 1) AS bin FROM raw),
counts AS (SELECT bin, count(*) AS n FROM fixed GROUP BY bin),
edges AS (SELECT i AS bin, lo + i * ((hi - lo) / k) AS elo,
                 CASE WHEN i = k - 1 THEN hi ELSE lo + (i + 1) * ((hi - lo) / k) END AS ehi
          FROM rng, range(50) t(i) WHERE i < k)
SELECT CAST(e.bin AS INTEGER) AS bin, e.elo AS lo, e.ehi AS hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       coalesce(c.n, 0) / ((SELECT n FROM k) * (e.ehi - e.elo)) AS density
FROM edges e LEFT JOIN counts c ON c.bin = e.bin"""

STEP_KDE_SQL = CLEAN_CTE + """,
st AS (SELECT count(step) AS n, stddev_samp(step) * pow(count(step), -0.2) AS h,
              min(step) AS mn, max(step) AS mx FROM clean),
grid AS (SELECT i AS point_no,
                CASE WHEN i = 99 THEN mx + 3 * h ELSE (mn - 3 * h) + i * (((mx + 3 * h) - (mn - 3 * h)) / 99) END AS x,
                n, h FROM st, range(100) t(i) WHERE n >= 2 AND h > 0),
per AS (SELECT CAST(step AS DOUBLE) AS s, count(*) AS w FROM clean WHERE step IS NOT NULL GROUP BY step)
SELECT CAST(point_no AS INTEGER) AS point_no, x,
       sum(w * exp(-0.5 * ((x - s) / h) ^ 2)) / (n * h * sqrt(2 * pi())) AS density
FROM grid, per GROUP BY point_no, x, n, h"""


def _profile_sql() -> str:
    from paysift.schema import SOURCE_COLUMNS
    parts = ["SELECT 'shape' AS section, '*' AS column_name, 'rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM clean",
             f"SELECT 'shape', '*', 'columns', CAST({len(SOURCE_COLUMNS)} AS DOUBLE)"]
    for c in NUMERIC_COLUMNS:
        for metric, expr in [("count", f"count({c})"), ("mean", f"avg({c})"),
                             ("std", f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END"),
                             ("min", f"min({c})"), ("p25", f"quantile_cont({c}, 0.25)"),
                             ("p50", f"quantile_cont({c}, 0.5)"), ("p75", f"quantile_cont({c}, 0.75)"),
                             ("max", f"max({c})")]:
            parts.append(f"SELECT 'describe', '{c}', '{metric}', CAST({expr} AS DOUBLE) FROM clean")
    for c in SOURCE_COLUMNS:
        parts.append(f"SELECT 'info', '{c}', 'non_null', CAST(count({c}) AS DOUBLE) FROM clean")
    for section, col in (("fraud_share", "isFraud"), ("flagged_share", "isFlaggedFraud")):
        for v in (0, 1):
            parts.append(f"SELECT '{section}', '{col}', 'count_{v}', CAST(count_if({col} = {v}) AS DOUBLE) FROM clean")
            parts.append(f"SELECT '{section}', '{col}', 'pct_{v}', 100.0 * count_if({col} = {v}) / count(*) FROM clean")
    parts.append("SELECT 'imbalance', 'isFraud', 'fraud_to_legit', "
                 "CASE WHEN count_if(isFraud = 0) > 0 THEN count_if(isFraud = 1) / count_if(isFraud = 0) END FROM clean")
    parts.append("SELECT 'imbalance', 'isFraud', 'fraud_rate', "
                 "CASE WHEN count(*) > 0 THEN count_if(isFraud = 1) / count(*) END FROM clean")
    return CLEAN_CTE + "\n" + "\nUNION ALL\n".join(parts)


PROFILE_TRANSACTIONS_SQL = _profile_sql()
