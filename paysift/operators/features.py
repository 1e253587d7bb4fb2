"""Model input: the nine numeric features and the label, and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.columns import parse_decimal, strip_prefix, type_code
from paysift.operators.models.base import Scaler
from paysift.schema import FEATURE_COLUMNS


def encode_for_model(df: DataFrame) -> DataFrame:
    """Type as its code and account names without their letter prefix."""
    return (df.withColumn("type", type_code("type"))
              .withColumn("nameOrig", strip_prefix("nameOrig"))
              .withColumn("nameDest", strip_prefix("nameDest")))


def feature_values(df: DataFrame, cols: list[str] = FEATURE_COLUMNS):
    """Double expressions of the feature columns of an encoded frame: names
    read as plain decimal numbers (anything else is null)."""
    out = []
    for c in cols:
        if c in ("nameOrig", "nameDest") and dict(df.dtypes)[c] == "string":
            out.append(parse_decimal(c))
        else:
            out.append(F.col(c).cast("double"))
    return out


def assemble(df: DataFrame, cols: list[str] = FEATURE_COLUMNS, label: str = "isFraud",
             keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(features, rejected): `features` holds txn_id, features (array of
    doubles in the order of cols), label and any `keep` columns, for rows with
    no null feature; `rejected` lists the txn_ids of the others."""
    enc = df if dict(df.dtypes).get("type") == "int" else encode_for_model(df)
    arr = F.array(*feature_values(enc, cols))
    keep = keep or []
    full = enc.select("txn_id", arr.alias("features"), F.col(label).cast("int").alias("label"), *keep)
    ok = F.forall("features", lambda x: x.isNotNull())
    return full.where(ok), full.where(~ok).select("txn_id")


def standardize(df: DataFrame, d: int = len(FEATURE_COLUMNS), features: str = "features") -> DataFrame:
    """Zero mean and unit population variance per position (0 for a constant),
    also beside account numbers whose squares exceed a double."""
    return Scaler.fit(df, d, features).apply(df, features)
