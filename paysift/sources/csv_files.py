"""Headered transaction CSV files: reading with the fixed schema, and
writing and reading CSV folders of the balanced extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.schema import EXTRACT_SCHEMA, TRANSACTION_FIELDS
from paysift.sources.csv_records import read_records

SOURCE_CSV_SCHEMA = T.StructType(TRANSACTION_FIELDS)


# Quotes inside text are doubled, so any text reads back as written: quotes,
# backslashes and line breaks too.  Null is an empty field and the empty string a
# quoted one; readers need a null value that text doesn't have to tell them apart.
_EXACT_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_NULL = "\0"


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV of the eleven source columns, parsed with the fixed schema (no
    inference; malformed values become null), with `row_id`: the record's
    position in the whole extract from 0, its files in the order of their names.

    Quotes open a field only at its start and are doubled inside it; a record may
    span lines.  Tasks read byte ranges, so one large file is read by many.
    """
    options = {k: str(v).lower() if isinstance(v, bool) else v for k, v in _EXACT_TEXT.items() if k != "header"}
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SOURCE_CSV_SCHEMA)
    parsed = F.from_csv("record", schema, options | {"nullValue": _NULL, "multiLine": "true", "mode": "PERMISSIVE"})
    return read_records(spark, path).select("row_id", parsed.alias("row")).select("row_id", "row.*")


def ingest_transactions_csv(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Read a transaction CSV with the row numbers as txn_id and store the table.
    Returns the stored table."""
    read_transactions(spark, path).withColumnRenamed("row_id", "txn_id").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Headered CSV in a new folder, one header per file; text reads back as written."""
    df.write.options(**_EXACT_TEXT).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType = EXTRACT_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).options(**_EXACT_TEXT, nullValue=_NULL, multiLine=True, mode="FAILFAST").csv(path)
