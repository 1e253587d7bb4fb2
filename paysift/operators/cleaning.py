"""Deduplication and validation of the transaction log.

Rows of the log with one txn_id are deliveries of one transaction.  The
first arrival wins: its values are kept and its arrival time is the
transaction's.  Validation then sends each transaction either to the clean
table or to the quarantine with the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.columns import TYPE_CODES, trim_space
from paysift.schema import BALANCE_COLUMNS, SOURCE_COLUMNS

# Quarantine reasons, in the order the rules are checked.
REASONS = ["bad_type", "bad_amount", "missing_account", "missing_balance"]

CLEAN_COLUMNS = ["txn_id", *SOURCE_COLUMNS, "arrived_at"]


def first_arrivals(log: DataFrame) -> DataFrame:
    """One row per txn_id: the values of its earliest delivery, the arrival
    time of that delivery and n_rows, the number of deliveries.

    One shuffle and one sort on txn_id: the first row is the one with none
    before it, so a txn_id delivered very often is never held as a whole, unless
    n_rows is used.  Rows that share txn_id and arrival time are copies, so the
    pick is deterministic.
    """
    deliveries = Window.partitionBy("txn_id")
    earlier = F.lag(F.lit(1)).over(deliveries.orderBy(F.col("arrived_at").asc_nulls_last()))
    return (log.select("txn_id", *SOURCE_COLUMNS, "arrived_at", F.count(F.lit(1)).over(deliveries).alias("n_rows"), earlier.alias("_earlier"))
            .where(F.col("_earlier").isNull()).drop("_earlier"))


def normalise(df: DataFrame) -> DataFrame:
    """Trim and upper-case type; trim the account names."""
    return (df.withColumn("type", F.upper(trim_space("type")))
              .withColumn("nameOrig", trim_space("nameOrig"))
              .withColumn("nameDest", trim_space("nameDest")))


def reject_reason(type_col: str = "type") -> Column:
    """The first broken rule, or null for a valid transaction."""
    balance_missing = None
    for c in BALANCE_COLUMNS:
        cond = F.col(c).isNull()
        balance_missing = cond if balance_missing is None else balance_missing | cond
    return (F.when(F.col(type_col).isNull() | ~F.col(type_col).isin(*TYPE_CODES), F.lit("bad_type"))
            .when(F.col("amount").isNull() | (F.col("amount") < 0), F.lit("bad_amount"))
            .when(F.col("nameOrig").isNull() | F.col("nameDest").isNull(), F.lit("missing_account"))
            .when(balance_missing, F.lit("missing_balance")))


def validated(log: DataFrame) -> DataFrame:
    """First arrivals, normalised, with a `reason` column (null when valid)."""
    return normalise(first_arrivals(log)).withColumn("reason", reject_reason())


def clean_rows(log: DataFrame) -> DataFrame:
    """The clean transactions: valid first arrivals, one row per txn_id."""
    return validated(log).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantine_rows(log: DataFrame) -> DataFrame:
    """(txn_id, reason) of every invalid transaction."""
    return validated(log).where(F.col("reason").isNotNull()).select("txn_id", "reason")


def quarantine_counts(log: DataFrame) -> DataFrame:
    """Per reason: distinct failing txn_ids and their rows in the log."""
    return (validated(log).where(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_txns"), F.sum("n_rows").cast("bigint").alias("n_rows")))
