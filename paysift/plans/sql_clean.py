"""DuckDB SQL for the clean transactions, shared by the SQL statements that
tests compare the jobs with.  Views: txn_log, txn_scores."""

# The clean transactions as a CTE named `clean`.
CLEAN_CTE = r"""
WITH first_arrival AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY arrived_at) AS rn,
           count(*) OVER (PARTITION BY txn_id) AS n_rows
    FROM txn_log) WHERE rn = 1),
normalised AS (
  SELECT txn_id, step, upper(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS type, amount,
         regexp_replace(nameOrig, '^\s+|\s+$', '', 'g') AS nameOrig, oldbalanceOrg, newbalanceOrig,
         regexp_replace(nameDest, '^\s+|\s+$', '', 'g') AS nameDest, oldbalanceDest, newbalanceDest,
         isFraud, isFlaggedFraud, arrived_at, n_rows
  FROM first_arrival),
validated AS (
  SELECT *, CASE
    WHEN type IS NULL OR type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER') THEN 'bad_type'
    WHEN amount IS NULL OR amount < 0 THEN 'bad_amount'
    WHEN nameOrig IS NULL OR nameDest IS NULL THEN 'missing_account'
    WHEN oldbalanceOrg IS NULL OR newbalanceOrig IS NULL OR oldbalanceDest IS NULL
         OR newbalanceDest IS NULL THEN 'missing_balance'
  END AS reason FROM normalised),
clean AS (
  SELECT txn_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
         oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, arrived_at
  FROM validated WHERE reason IS NULL)
"""

# The balanced subset (seed 0) as CTE `balanced`, after CLEAN_CTE.
BALANCED_CTE = r""",
legit_order AS (
  SELECT *, row_number() OVER (ORDER BY md5('balance:0:' || CAST(txn_id AS VARCHAR)), txn_id) AS rn
  FROM clean WHERE isFraud = 0),
balanced AS (
  SELECT * EXCLUDE (arrived_at) FROM clean WHERE isFraud = 1
  UNION ALL
  SELECT * EXCLUDE (arrived_at, rn) FROM legit_order
  WHERE rn <= (SELECT count(*) FROM clean WHERE isFraud = 1))
"""

# Type code and prefix-stripped names of the balanced subset, as `encoded`.
ENCODED_CTE = r""",
encoded AS (
  SELECT txn_id, step,
         CASE type WHEN 'CASH_IN' THEN 0 WHEN 'CASH_OUT' THEN 1 WHEN 'DEBIT' THEN 2
                   WHEN 'PAYMENT' THEN 3 WHEN 'TRANSFER' THEN 4 END AS type,
         amount, ltrim(nameOrig, 'mMcC') AS nameOrig, oldbalanceOrg, newbalanceOrig,
         ltrim(nameDest, 'mMcC') AS nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud
  FROM balanced)
"""

# The latest non-null score per (txn_id, model) of clean transactions, as `scored`.
SCORED_CTE = r""",
latest AS (
  SELECT txn_id, model, score FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id, model ORDER BY scored_at DESC) AS rn
    FROM txn_scores) WHERE rn = 1),
scored AS (
  SELECT l.model, l.txn_id, c.isFraud AS label, l.score
  FROM latest l JOIN clean c USING (txn_id) WHERE l.score IS NOT NULL)
"""
