"""Jobs on the accounts behind the clean transactions: what they moved recently,
and whether their balances add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.plans import common
from paysift.plans.sql_clean import CLEAN_CTE

MEASURES = ["sent_n", "sent_amount", "received_n", "received_amount"]


def recent_activity(clean: DataFrame, hours: int = 24) -> DataFrame:
    """(account, step, and the MEASURES): what each account sent and received in the
    given hours before each step it takes part in, the step itself left out.

    Transactions are first summed per account and hour, so the window holds a row
    for each hour of an account, however many transactions it has.
    """
    n, none, amount = F.lit(1).cast("long"), F.lit(0).cast("long"), F.col("amount")

    def side(name: str, *values: Column) -> Column:
        return F.struct(F.upper(name).alias("account"), "step", *[v.alias(m) for v, m in zip(values, MEASURES)])

    sides = F.array(side("nameOrig", n, amount, none, F.lit(0.0)), side("nameDest", none, F.lit(0.0), n, amount))
    hourly = clean.select(F.inline(sides)).groupBy("account", "step").agg(*[F.sum(m).alias(m) for m in MEASURES])
    before = Window.partitionBy("account").orderBy("step").rangeBetween(-hours, -1)
    return hourly.select("account", "step", *[F.sum(m).over(before).alias(m) for m in MEASURES])


def account_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction, the counts and amounts that its sender and its recipient
    sent and received in the 24 hours before."""
    clean = common.clean(spark, data_dir)
    activity = recent_activity(clean)
    rows = clean.select("txn_id", "step", F.upper("nameOrig").alias("sender"), F.upper("nameDest").alias("recipient"))
    for party in ("sender", "recipient"):
        theirs = activity.select(F.col("account").alias(party), "step", *[F.col(m).alias(f"{party}_{m}") for m in MEASURES])
        rows = rows.join(theirs, [party, "step"], "left")
    return rows.select("txn_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in (f"{p}_{m}" for p in ("sender", "recipient") for m in MEASURES)])


ACCOUNT_ACTIVITY_FEATURES_SQL = CLEAN_CTE + """,
moved AS (SELECT txn_id, step, amount, upper(nameOrig) AS sender, upper(nameDest) AS recipient FROM clean),
hours AS (SELECT sender AS account, step FROM moved UNION SELECT recipient, step FROM moved),
sent AS (SELECT a.account, a.step, count(*) AS n, sum(amount) AS amount FROM hours a
         JOIN moved m ON m.sender = a.account AND m.step BETWEEN a.step - 24 AND a.step - 1 GROUP BY ALL),
received AS (SELECT a.account, a.step, count(*) AS n, sum(amount) AS amount FROM hours a
             JOIN moved m ON m.recipient = a.account AND m.step BETWEEN a.step - 24 AND a.step - 1 GROUP BY ALL)
SELECT txn_id, coalesce(ss.n, 0), coalesce(ss.amount, 0), coalesce(sr.n, 0), coalesce(sr.amount, 0),
       coalesce(rs.n, 0), coalesce(rs.amount, 0), coalesce(rr.n, 0), coalesce(rr.amount, 0)
FROM moved m
LEFT JOIN sent ss ON ss.account = m.sender AND ss.step = m.step
LEFT JOIN received sr ON sr.account = m.sender AND sr.step = m.step
LEFT JOIN sent rs ON rs.account = m.recipient AND rs.step = m.step
LEFT JOIN received rr ON rr.account = m.recipient AND rr.step = m.step"""


def balance_reconciliation(spark: SparkSession, data_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Per type and fraud class, transactions whose balances afterwards differ from
    what the amount gives, and by how much in sum.

    Money goes from sender to recipient, the other way for CASH_IN; a balance never
    falls below 0.  Merchants, the recipients of payments, have no balance to check.
    """
    received = F.when(F.col("type") == "CASH_IN", F.col("amount")).otherwise(-F.col("amount"))
    gap = lambda new, old, change: F.abs(F.col(new) - F.greatest(F.col(old) + change, F.lit(0.0)))
    rows = common.clean(spark, data_dir).select(
        "type", "isFraud", gap("newbalanceOrig", "oldbalanceOrg", received).alias("sender"),
        F.when(F.col("type") == "PAYMENT", 0.0).otherwise(gap("newbalanceDest", "oldbalanceDest", -received)).alias("recipient"))
    off = {p: F.col(p) > tolerance for p in ("sender", "recipient")}
    return rows.groupBy("type", "isFraud").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(off[p]).alias(f"n_{p}_off") for p in off],
        *[F.sum(F.when(off[p], F.col(p)).otherwise(0.0)).alias(f"{p}_gap") for p in off])


BALANCE_RECONCILIATION_SQL = CLEAN_CTE + """,
gaps AS (
  SELECT type, isFraud,
         abs(newbalanceOrig - greatest(0, CASE type WHEN 'CASH_IN' THEN oldbalanceOrg + amount ELSE oldbalanceOrg - amount END)) AS s,
         CASE type WHEN 'PAYMENT' THEN 0 WHEN 'CASH_IN' THEN abs(newbalanceDest - greatest(0, oldbalanceDest - amount))
                   ELSE abs(newbalanceDest - greatest(0, oldbalanceDest + amount)) END AS r
  FROM clean)
SELECT type, isFraud, count(*) AS n, count_if(s > 0.005) AS n_sender_off, count_if(r > 0.005) AS n_recipient_off,
       coalesce(sum(s) FILTER (s > 0.005), 0) AS sender_gap, coalesce(sum(r) FILTER (r > 0.005), 0) AS recipient_gap
FROM gaps GROUP BY type, isFraud"""
