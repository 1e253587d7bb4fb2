"""DuckDB SQL for the final results of the streaming and ingest jobs."""

from paysift.plans.sql_clean import CLEAN_CTE
from paysift.sources.landed_csv import HEADER

STREAM_CLEAN_TRANSACTIONS_SQL = CLEAN_CTE + "SELECT * FROM clean"

STREAM_LATEST_SCORES_SQL = """
SELECT txn_id, model, score, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id, model ORDER BY scored_at DESC) AS rn FROM txn_scores)
WHERE rn = 1"""

STREAM_HOURLY_FRAUD_COUNTS_SQL = CLEAN_CTE + """,
marked AS (
  SELECT *, arrived_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' + to_hours(step + 24) AS late FROM clean)
SELECT step, count_if(NOT late) AS n_txns, count_if(NOT late AND isFraud = 1) AS n_fraud,
       count_if(NOT late AND isFlaggedFraud = 1) AS n_flagged,
       coalesce(sum(CASE WHEN NOT late THEN amount END), 0.0) AS amount_sum,
       CASE WHEN count_if(NOT late) > 0 THEN count_if(NOT late AND isFraud = 1) / count_if(NOT late) END AS fraud_rate,
       count_if(late) AS n_late
FROM marked GROUP BY step"""

INGEST_LANDED_CSV_SQL = r"""
WITH cleaned AS (
  SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS t FROM txn_csv_lines),
data AS (
  SELECT *, string_split(t, ',') AS f FROM cleaned
  WHERE trim(t) <> '' AND t <> '""" + HEADER + r"""'),
checked AS (
  SELECT *, len(f) = 11
     AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
     AND (f[3] = '' OR regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
     AND (f[5] = '' OR regexp_matches(f[5], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
     AND (f[6] = '' OR regexp_matches(f[6], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
     AND (f[8] = '' OR regexp_matches(f[8], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
     AND (f[9] = '' OR regexp_matches(f[9], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
     AND regexp_matches(f[10], '^[01]$') AND regexp_matches(f[11], '^[01]$') AS good
  FROM data)
SELECT file_name, line_no, CAST(f[1] AS INTEGER) AS step,
       CASE WHEN regexp_matches(f[2], '^"(.*)"$') THEN regexp_extract(f[2], '^"(.*)"$', 1) ELSE f[2] END AS type,
       CAST(NULLIF(f[3], '') AS DOUBLE) AS amount,
       CASE WHEN regexp_matches(f[4], '^"(.*)"$') THEN regexp_extract(f[4], '^"(.*)"$', 1) ELSE f[4] END AS nameOrig,
       CAST(NULLIF(f[5], '') AS DOUBLE) AS oldbalanceOrg, CAST(NULLIF(f[6], '') AS DOUBLE) AS newbalanceOrig,
       CASE WHEN regexp_matches(f[7], '^"(.*)"$') THEN regexp_extract(f[7], '^"(.*)"$', 1) ELSE f[7] END AS nameDest,
       CAST(NULLIF(f[8], '') AS DOUBLE) AS oldbalanceDest, CAST(NULLIF(f[9], '') AS DOUBLE) AS newbalanceDest,
       CAST(f[10] AS INTEGER) AS isFraud, CAST(f[11] AS INTEGER) AS isFlaggedFraud, loaded_at
FROM checked WHERE good"""
