"""Readers of the transaction tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.schema import CSV_LINES_SCHEMA, TXN_LOG_SCHEMA, TXN_SCORES_SCHEMA
from paysift.session import table_path


def read_txn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction log as received: one row per delivery."""
    return spark.read.schema(TXN_LOG_SCHEMA).parquet(table_path(data_dir, "txn_log"))


def read_txn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring events of deployed fraud models."""
    return spark.read.schema(TXN_SCORES_SCHEMA).parquet(table_path(data_dir, "txn_scores"))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the landed CSV extracts."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(table_path(data_dir, "txn_csv_lines"))
