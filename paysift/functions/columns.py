"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer codes of the transaction types.
TYPE_CODES = {"CASH_IN": 0, "CASH_OUT": 1, "DEBIT": 2, "PAYMENT": 3, "TRANSFER": 4}

# Characters stripped from the start of account names.
ACCOUNT_PREFIX_CHARS = "mMcC"

# Surrounding white space, as trimmed from types and account names.
_EDGE_SPACE = r"^\s+|\s+$"

# A plain decimal number: digits, optionally a fraction.
_PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def type_code(c: str | Column, mapping: dict[str, int] = TYPE_CODES) -> Column:
    """Exact lookup of a type name; unknown spellings and null give null."""
    expr = None
    for name, code in mapping.items():
        cond = col(c) == F.lit(name)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def strip_prefix(c: str | Column, chars: str = ACCOUNT_PREFIX_CHARS) -> Column:
    """Drop the longest leading run of the given characters."""
    return F.ltrim(col(c), F.lit(chars))


def parse_decimal(c: str | Column) -> Column:
    """A plain decimal string as a double, else null."""
    text = col(c)
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def hash_order_key(purpose: str, seed: int | str, id_col: str = "txn_id") -> Column:
    """Lowercase hex MD5 of '<purpose>:<seed>:<id>'; rows are ordered by it,
    ties by id, for reproducible sampling independent of partitioning."""
    return F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), F.col(id_col).cast("string")))


def rule_score(amount: str = "amount", balance: str = "oldbalanceOrg") -> Column:
    """Share of the sender balance a transaction moves, floored to 0.01.

    A fixed stand-in score for the metric and flagging operators.
    """
    a, b = F.col(amount), F.col(balance)
    return F.floor(F.lit(100) * F.least(a, b) / F.greatest(a, b, F.lit(1))) / F.lit(100)


def safe_ratio(num: Column, den: Column, zero: float | None = None) -> Column:
    """num / den; null (or `zero`) when den is 0 or null."""
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return r if zero is None else F.coalesce(r, F.lit(zero))
