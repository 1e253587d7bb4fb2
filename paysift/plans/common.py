"""Inputs shared by the jobs: clean transactions, the balanced subset and
its splits, built from the tables in a data folder.

The balanced subset and its split assignment are persisted and reused
within a session, as later jobs all start from them, until the files of the
transaction log change.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from paysift.operators import cleaning, features, sampling
from paysift.operators.partitioning import right_sized, stored_rows
from paysift.schema import SOURCE_COLUMNS
from paysift.session import data_version
from paysift.sources.tables import read_txn_log, read_txn_scores

_CACHE: dict[tuple, tuple[str, DataFrame]] = {}


def log_version(spark: SparkSession, data_dir: str) -> str:
    """A name for the present files of the transaction log."""
    return data_version(spark, data_dir, "txn_log")


def _cached(spark: SparkSession, data_dir: str, key: tuple, build) -> DataFrame:
    full, version = (id(spark.sparkContext._jsc), data_dir, *key), log_version(spark, data_dir)
    held, df = _CACHE.get(full, (None, None))
    if held != version or not df.sparkSession.sparkContext._jsc:
        if df is not None and df.sparkSession.sparkContext._jsc:
            df.unpersist()  # of files that have changed since
        df = build()
        _CACHE[full] = version, df
    return df


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean transactions (lazy; one dedupe shuffle of the log)."""
    return cleaning.clean_rows(read_txn_log(spark, data_dir))


def balanced(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The balanced subset: all fraud rows and as many legitimate ones,
    columns of the clean table without arrived_at.  Persisted."""
    return _cached(spark, data_dir, ("balanced", seed), lambda: right_sized(sampling.balance_classes(
        clean(spark, data_dir).drop("arrived_at"), "isFraud", seed, like=read_txn_log(spark, data_dir))))


def encoded_balanced(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The balanced subset with type as its code and names without prefix."""
    return features.encode_for_model(balanced(spark, data_dir, seed)).select("txn_id", *SOURCE_COLUMNS)


def split_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balanced subset with `split` (train, test or validation) of the
    70/15/15 split.  Persisted."""
    return _cached(spark, data_dir, ("split_balanced",), lambda: sampling.train_test_validation_split(
        balanced(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK))


def splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """(txn_id, isFraud, split) of the 70/15/15 split of the balanced subset."""
    return split_balanced(spark, data_dir).select("txn_id", "isFraud", "split")


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """(txn_id, features, label, split): the nine features of every split row
    with no null feature.  Persisted; the models fit on its train rows."""
    def build():
        feats, _ = features.assemble(split_balanced(spark, data_dir), keep=["split"])
        return stored_rows(feats)
    return _cached(spark, data_dir, ("model_input",), build)


def scored(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """(model, txn_id, label, score) of the deployed models' latest scores, and
    any columns of the clean transactions to keep."""
    from paysift.operators.metrics import scored_set
    return scored_set(read_txn_scores(spark, data_dir), clean(spark, data_dir), keep=keep)


def rule_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions with the rule score (see functions.rule_score)."""
    from paysift.functions.columns import rule_score
    return clean(spark, data_dir).withColumn("score", rule_score())
