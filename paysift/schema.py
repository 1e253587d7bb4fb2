"""Declared schemas and column lists of the transaction tables."""

from pyspark.sql import types as T

# The eleven columns of the source extract, in source order.
SOURCE_COLUMNS = [
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
]

BALANCE_COLUMNS = ["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]

# Numeric source columns, as profiled by describe.
NUMERIC_COLUMNS = [
    "step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
    "newbalanceDest", "isFraud", "isFlaggedFraud",
]

# Columns of the per-class histograms: every source column but the two names.
PROFILE_COLUMNS = [
    "step", "type", "amount", "oldbalanceOrg", "newbalanceOrig",
    "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
]

# The nine model features, in order.
FEATURE_COLUMNS = [
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest",
]

TRANSACTION_FIELDS = [
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("isFraud", T.IntegerType()),
    T.StructField("isFlaggedFraud", T.IntegerType()),
]

TXN_LOG_SCHEMA = T.StructType(
    [T.StructField("txn_id", T.LongType())]
    + TRANSACTION_FIELDS
    + [T.StructField("arrived_at", T.TimestampType())]
)

TXN_SCORES_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# The balanced extract: txn_id, then the source columns with type as its code.
EXTRACT_SCHEMA = T.StructType(
    [T.StructField("txn_id", T.LongType())]
    + [T.StructField("type", T.IntegerType()) if f.name == "type" else f for f in TRANSACTION_FIELDS]
)
