"""Parsing of landed CSV extract lines with the fixed eleven-column schema.

Everything is a column expression: no schema inference and no Python per
row.  A line is cleaned of one trailing carriage return and a leading
byte-order mark; blank lines and header lines are skipped; other lines are
data, split on commas and checked field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.schema import SOURCE_COLUMNS

# The header line of the extract files.
HEADER = ("step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,"
          "newbalanceDest,isFraud,isFlaggedFraud")

_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_FLAG = r"^[01]$"
_QUOTED = r'^"(.*)"$'

TEXT_FIELDS = {"type", "nameOrig", "nameDest"}
MONEY_FIELDS = {"amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"}
FLAG_FIELDS = {"isFraud", "isFlaggedFraud"}


def cleaned_line(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "\r\\z", ""), "^﻿", "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds `kind` (skip, good or bad) and the eleven typed fields."""
    text = cleaned_line()
    df = lines.withColumn("_text", text)
    skip = (F.trim(F.col("_text")) == "") | (F.col("_text") == F.lit(HEADER))
    df = df.withColumn("_f", F.split(F.col("_text"), ",", -1))
    fields = {name: F.get(F.col("_f"), i) for i, name in enumerate(SOURCE_COLUMNS)}
    checks = [F.size("_f") == len(SOURCE_COLUMNS)]
    typed = {}
    for name, raw in fields.items():
        if name == "step":
            checks.append(raw.rlike(_INT) & raw.try_cast("int").isNotNull())
            typed[name] = raw.try_cast("int")
        elif name in MONEY_FIELDS:
            checks.append((raw == "") | raw.rlike(_DECIMAL))
            typed[name] = F.when(raw != "", raw.try_cast("double"))
        elif name in FLAG_FIELDS:
            checks.append(raw.rlike(_FLAG))
            typed[name] = raw.try_cast("int")
        else:
            typed[name] = F.when(raw.rlike(_QUOTED), F.regexp_extract(raw, _QUOTED, 1)).otherwise(raw)
    good = checks[0]
    for c in checks[1:]:
        good = good & F.coalesce(c, F.lit(False))
    kind = F.when(skip, "skip").when(good, "good").otherwise("bad")
    out = df.withColumn("kind", kind)
    for name in SOURCE_COLUMNS:
        out = out.withColumn(f"_t_{name}", F.when(F.col("kind") == "good", typed[name]))
    return out


def parse_lines(lines: DataFrame) -> DataFrame:
    """(status, file_name, line_no, the eleven typed fields, loaded_at, line)
    for good and bad lines; status 'good' or 'bad'; skipped lines dropped."""
    c = classify_lines(lines).where(F.col("kind") != "skip")
    return c.select(F.col("kind").alias("status"), "file_name", "line_no",
                    *[F.col(f"_t_{n}").alias(n) for n in SOURCE_COLUMNS], "loaded_at", "line")


def line_counts(lines: DataFrame) -> DataFrame:
    """Lines per kind, for the law good + bad + skipped = all."""
    return classify_lines(lines).groupBy("kind").count()
