"""Jobs that clean, encode, sample and split the transaction log.

Each job takes (spark, data_dir), reads the tables of data_dir and returns a
DataFrame.  Jobs that publish tables write them under the session's shared
folder, each run to a new one (see session.run_output_dir).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.columns import strip_prefix, type_code
from paysift.operators import cleaning, features, sampling
from paysift.plans import common
from paysift.plans.sql_clean import BALANCED_CTE, CLEAN_CTE, ENCODED_CTE
from paysift.schema import SOURCE_COLUMNS
from paysift.session import run_output_dir
from paysift.sources.csv_files import read_csv_folder, write_csv_folder
from paysift.sources.tables import read_txn_log, read_txn_scores


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate the log; write the clean table and the
    quarantine (txn_id, reason); return the clean table as written."""
    out = run_output_dir(spark, data_dir, "clean_transactions")
    v = cleaning.validated(read_txn_log(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        v.where(F.col("reason").isNull()).select(*cleaning.CLEAN_COLUMNS) \
            .write.parquet(f"{out}/clean")
        v.where(F.col("reason").isNotNull()).select("txn_id", "reason") \
            .write.parquet(f"{out}/quarantine")
    finally:
        v.unpersist()
    return spark.read.parquet(f"{out}/clean")


CLEAN_TRANSACTIONS_SQL = CLEAN_CTE + "SELECT * FROM clean"


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected transactions and their log rows per reason."""
    return cleaning.quarantine_counts(read_txn_log(spark, data_dir))


QUARANTINE_SUMMARY_SQL = CLEAN_CTE + """
SELECT reason, count(*) AS n_txns, CAST(sum(n_rows) AS BIGINT) AS n_rows
FROM validated WHERE reason IS NOT NULL GROUP BY reason"""


def _distinct_received(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """One row per txn_id of the log as received (its rows agree in these
    columns; the first arrival is taken)."""
    log = read_txn_log(spark, data_dir)
    return log.groupBy("txn_id").agg(
        F.min_by(F.struct(*cols), "arrived_at").alias("_r")).select("txn_id", "_r.*")


def encode_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type text as received and its integer code (exact match, else null)."""
    d = _distinct_received(spark, data_dir, ["type"])
    return d.select("txn_id", F.col("type").alias("type_raw"), type_code("type").alias("type_code"))


ENCODE_TYPE_SQL = """
SELECT txn_id, type_raw,
       CASE type_raw WHEN 'CASH_IN' THEN 0 WHEN 'CASH_OUT' THEN 1 WHEN 'DEBIT' THEN 2
                     WHEN 'PAYMENT' THEN 3 WHEN 'TRANSFER' THEN 4 END AS type_code
FROM (SELECT txn_id, arg_min(type, arrived_at) AS type_raw FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY arrived_at) AS rn FROM txn_log)
      WHERE rn = 1 GROUP BY txn_id)"""


def strip_account_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account names without their leading run of m, M, c, C."""
    d = _distinct_received(spark, data_dir, ["nameOrig", "nameDest"])
    return d.select("txn_id", strip_prefix("nameOrig").alias("orig_id"),
                    strip_prefix("nameDest").alias("dest_id"))


STRIP_ACCOUNT_PREFIX_SQL = """
SELECT txn_id, ltrim(nameOrig, 'mMcC') AS orig_id, ltrim(nameDest, 'mMcC') AS dest_id
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY arrived_at) AS rn FROM txn_log)
WHERE rn = 1"""


def filter_amount_below(spark: SparkSession, data_dir: str, limit: float = 1_000_000) -> DataFrame:
    """Clean transactions with amount strictly below limit."""
    return (common.clean(spark, data_dir).where(F.col("amount") < F.lit(limit))
            .select("txn_id", "type", "amount", "isFraud"))


FILTER_AMOUNT_BELOW_SQL = CLEAN_CTE + """
SELECT txn_id, type, amount, isFraud FROM clean WHERE amount < 1000000"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(txn_id, features, label) of clean transactions; rows with a null
    feature are written to a rejection table instead."""
    feats, rejected = features.assemble(common.clean(spark, data_dir))
    out = run_output_dir(spark, data_dir, "assemble_features")
    rejected.write.parquet(f"{out}/rejected")
    return feats


def select_rows_by_id(spark: SparkSession, data_dir: str, model: str = "rules_v2") -> DataFrame:
    """Clean transactions whose txn_id occurs in the id list (here the ids the
    given model scored), once each.  The list is made distinct first (combined
    map-side, so an id repeated very often costs one row per task), then a
    left semi join keeps the matching rows; AQE broadcasts a small list."""
    ids = read_txn_scores(spark, data_dir).where(F.col("model") == model).select("txn_id").distinct()
    return (common.clean(spark, data_dir).join(ids, "txn_id", "left_semi")
            .select("txn_id", *SOURCE_COLUMNS))


SELECT_ROWS_BY_ID_SQL = CLEAN_CTE + """
SELECT * EXCLUDE (arrived_at) FROM clean
WHERE txn_id IN (SELECT txn_id FROM txn_scores WHERE model = 'rules_v2')"""


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n clean transactions with the smallest txn_id (a top-n)."""
    return common.clean(spark, data_dir).orderBy("txn_id").limit(n).select("txn_id", *SOURCE_COLUMNS)


PREVIEW_SQL = CLEAN_CTE + "SELECT * EXCLUDE (arrived_at) FROM clean ORDER BY txn_id LIMIT 5"


def balance_classes(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """All fraud rows and an equal hash-ordered sample of legitimate rows."""
    return common.balanced(spark, data_dir, seed)


BALANCE_CLASSES_SQL = CLEAN_CTE + BALANCED_CTE + "SELECT * FROM balanced"


def balanced_type_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and money per (type code, fraud class) of the balanced subset."""
    return (common.encoded_balanced(spark, data_dir)
            .groupBy("type", "isFraud")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount_sum")))


BALANCED_TYPE_CLASS_TOTALS_SQL = CLEAN_CTE + BALANCED_CTE + ENCODED_CTE + """
SELECT type, isFraud, count(*) AS n, sum(amount) AS amount_sum FROM encoded GROUP BY type, isFraud"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class of the balanced subset (NB)."""
    return common.balanced(spark, data_dir).groupBy("isFraud").agg(F.count(F.lit(1)).alias("NB"))


CLASS_COUNTS_SQL = CLEAN_CTE + BALANCED_CTE + "SELECT isFraud, count(*) AS NB FROM balanced GROUP BY isFraud"


def balanced_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encoded balanced subset as a new headered CSV folder and
    return it read back with the extract schema."""
    out = run_output_dir(spark, data_dir, "balanced_extract")
    rows = common.encoded_balanced(spark, data_dir)
    write_csv_folder(rows, out)
    return read_csv_folder(spark, out)


BALANCED_EXTRACT_SQL = CLEAN_CTE + BALANCED_CTE + ENCODED_CTE + "SELECT * FROM encoded"


def sample_exact(spark: SparkSession, data_dir: str, k: int = 1000, seed: int = 0) -> DataFrame:
    """Exactly k clean transactions, first in H('sample', seed), with draw."""
    s = sampling.sample_exact(common.clean(spark, data_dir).select("txn_id", "type", "amount", "isFraud"),
                              k, seed)
    return s.select("txn_id", "type", "amount", "isFraud", "draw")


SAMPLE_EXACT_SQL = CLEAN_CTE + """
SELECT txn_id, type, amount, isFraud, CAST(draw AS INTEGER) AS draw FROM (
  SELECT *, row_number() OVER (ORDER BY md5('sample:0:' || CAST(txn_id AS VARCHAR)), txn_id) AS draw
  FROM clean) WHERE draw <= 1000"""


def train_test_split(spark: SparkSession, data_dir: str, test_size: float = 0.3, seed: int = 1) -> DataFrame:
    """70/30 train-test assignment of the balanced subset."""
    return sampling.train_test_split(common.balanced(spark, data_dir).select("txn_id", "isFraud"),
                                     test_size, seed)


TRAIN_TEST_SPLIT_SQL = CLEAN_CTE + BALANCED_CTE + """,
ordered AS (
  SELECT txn_id, isFraud,
         row_number() OVER (ORDER BY md5('split:1:' || CAST(txn_id AS VARCHAR)), txn_id) AS rn
  FROM balanced)
SELECT txn_id, isFraud, CASE WHEN rn <= ceil(0.3 * (SELECT count(*) FROM balanced)) THEN 'test' ELSE 'train' END AS split
FROM ordered"""


def train_test_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/15/15 train-test-validation assignment of the balanced subset."""
    return common.splits(spark, data_dir)


TRAIN_TEST_VALIDATION_SPLIT_SQL = CLEAN_CTE + BALANCED_CTE + """,
ordered AS (
  SELECT txn_id, isFraud,
         row_number() OVER (ORDER BY md5('split:1:' || CAST(txn_id AS VARCHAR)), txn_id) AS rn
  FROM balanced),
first_split AS (
  SELECT txn_id, isFraud, rn <= ceil(0.3 * (SELECT count(*) FROM balanced)) AS holdout FROM ordered),
hold AS (
  SELECT txn_id, row_number() OVER (ORDER BY md5('holdout:1:' || CAST(txn_id AS VARCHAR)), txn_id) AS hn
  FROM first_split WHERE holdout)
SELECT f.txn_id, f.isFraud,
       CASE WHEN NOT f.holdout THEN 'train'
            WHEN h.hn <= ceil((SELECT count(*) FROM hold) / 2.0) THEN 'validation' ELSE 'test' END AS split
FROM first_split f LEFT JOIN hold h USING (txn_id)"""


def shuffle_split(spark: SparkSession, data_dir: str, n_splits: int = 5, seed: int = 0) -> DataFrame:
    """Five independent 80/20 train-test assignments of the balanced subset."""
    s = sampling.shuffle_split(common.balanced(spark, data_dir).select("txn_id", "isFraud"),
                               n_splits, 0.2, seed)
    return s.select(F.col("repeat").cast("int"), "txn_id", "isFraud", "role")


SHUFFLE_SPLIT_SQL = CLEAN_CTE + BALANCED_CTE + """,
reps AS (SELECT range AS r FROM range(5)),
ordered AS (
  SELECT r, txn_id, isFraud,
         row_number() OVER (PARTITION BY r ORDER BY md5('cv' || CAST(r AS VARCHAR) || ':0:' || CAST(txn_id AS VARCHAR)), txn_id) AS rn
  FROM balanced, reps)
SELECT CAST(r AS INTEGER) AS repeat, txn_id, isFraud,
       CASE WHEN rn <= ceil(0.2 * (SELECT count(*) FROM balanced)) THEN 'test' ELSE 'train' END AS role
FROM ordered"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine features of assemble_features, z-scored per position."""
    feats, _ = features.assemble(common.clean(spark, data_dir))
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    return features.standardize(feats).select("txn_id", "features", "label")


ASSEMBLE_FEATURES_SQL = CLEAN_CTE + r""",
enc AS (
  SELECT txn_id, isFraud, step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
         CASE type WHEN 'CASH_IN' THEN 0 WHEN 'CASH_OUT' THEN 1 WHEN 'DEBIT' THEN 2
                   WHEN 'PAYMENT' THEN 3 WHEN 'TRANSFER' THEN 4 END AS tcode,
         ltrim(nameOrig, 'mMcC') AS o, ltrim(nameDest, 'mMcC') AS d FROM clean),
feats AS (
  SELECT txn_id, isFraud AS label,
         [CAST(step AS DOUBLE), CAST(tcode AS DOUBLE), amount,
          CASE WHEN regexp_full_match(o, '^[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(o AS DOUBLE) END,
          oldbalanceOrg, newbalanceOrig,
          CASE WHEN regexp_full_match(d, '^[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(d AS DOUBLE) END,
          oldbalanceDest, newbalanceDest] AS features
  FROM enc)
SELECT txn_id, features, label FROM feats WHERE list_bool_and([v IS NOT NULL FOR v IN features])"""
