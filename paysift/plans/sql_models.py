"""DuckDB SQL for the classifiers whose output the splits fix completely:
the two naive Bayes models and exact five-nearest neighbours.  Tests compare
the jobs with these statements."""

from paysift.plans.sql_clean import BALANCED_CTE, CLEAN_CTE, ENCODED_CTE

_NUM = r"'^[0-9]+(\.[0-9]+)?$'"

# Nine features and the 70/15/15 split of the balanced subset, as `model_rows`.
MODEL_ROWS_CTE = CLEAN_CTE + BALANCED_CTE + ENCODED_CTE + rf""",
feats AS (
  SELECT txn_id, isFraud AS label,
         [CAST(step AS DOUBLE), CAST(type AS DOUBLE), amount,
          CASE WHEN regexp_full_match(nameOrig, {_NUM}) THEN TRY_CAST(nameOrig AS DOUBLE) END,
          oldbalanceOrg, newbalanceOrig,
          CASE WHEN regexp_full_match(nameDest, {_NUM}) THEN TRY_CAST(nameDest AS DOUBLE) END,
          oldbalanceDest, newbalanceDest] AS f
  FROM encoded),
ordered AS (
  SELECT txn_id, row_number() OVER (ORDER BY md5('split:1:' || CAST(txn_id AS VARCHAR)), txn_id) AS rn
  FROM balanced),
first_split AS (
  SELECT txn_id, rn <= ceil(0.3 * (SELECT count(*) FROM balanced)) AS holdout FROM ordered),
hold AS (
  SELECT txn_id, row_number() OVER (ORDER BY md5('holdout:1:' || CAST(txn_id AS VARCHAR)), txn_id) AS hn
  FROM first_split WHERE holdout),
split AS (
  SELECT f.txn_id, CASE WHEN NOT f.holdout THEN 'train'
                        WHEN h.hn <= ceil((SELECT count(*) FROM hold) / 2.0) THEN 'validation'
                        ELSE 'test' END AS split
  FROM first_split f LEFT JOIN hold h USING (txn_id)),
model_rows AS (
  SELECT feats.*, split.split FROM feats JOIN split USING (txn_id)
  WHERE list_bool_and([v IS NOT NULL FOR v IN f]))
"""


def _unnest() -> str:
    return """,
long_rows AS (
  SELECT txn_id, label, split, unnest(range(1, 10)) AS j, unnest(f) AS x FROM model_rows)
"""


GAUSSIAN_NB_SQL = MODEL_ROWS_CTE + _unnest() + """,
train AS (SELECT * FROM long_rows WHERE split = 'train'),
eps AS (SELECT 1e-9 * max(v) AS e FROM (SELECT j, var_pop(x) AS v FROM train GROUP BY j)),
prior AS (SELECT label, ln(count(*) / (SELECT count(*) FROM model_rows WHERE split = 'train')) AS lp
          FROM model_rows WHERE split = 'train' GROUP BY label),
stats AS (SELECT label, j, avg(x) AS mu, var_pop(x) + (SELECT e FROM eps) AS var FROM train GROUP BY label, j),
ll AS (
  SELECT t.txn_id, s.label, sum(-0.5 * ln(2 * pi() * s.var) - (t.x - s.mu) ^ 2 / (2 * s.var)) AS l
  FROM long_rows t JOIN stats s USING (j) WHERE t.split = 'test' GROUP BY t.txn_id, s.label),
post AS (
  SELECT txn_id, 1.0 / (1.0 + exp(max(CASE WHEN ll.label = 0 THEN l + lp END)
                                  - max(CASE WHEN ll.label = 1 THEN l + lp END))) AS score
  FROM ll JOIN prior USING (label) GROUP BY txn_id)
SELECT m.txn_id, m.label AS isFraud, CAST(p.score > 0.5 AS INTEGER) AS prediction, p.score
FROM model_rows m JOIN post p USING (txn_id) WHERE m.split = 'test'"""

BERNOULLI_NB_SQL = MODEL_ROWS_CTE + _unnest() + """,
train_n AS (SELECT label, count(*) AS n FROM model_rows WHERE split = 'train' GROUP BY label),
prior AS (SELECT label, ln(n / (SELECT sum(n) FROM train_n)) AS lp FROM train_n),
stats AS (
  SELECT l.label, l.j, (count_if(l.x > 0) + 1.0) / (max(t.n) + 2.0) AS p
  FROM long_rows l JOIN train_n t USING (label) WHERE l.split = 'train' GROUP BY l.label, l.j),
ll AS (
  SELECT r.txn_id, s.label, sum(CASE WHEN r.x > 0 THEN ln(s.p) ELSE ln(1 - s.p) END) AS l
  FROM long_rows r JOIN stats s USING (j) WHERE r.split = 'test' GROUP BY r.txn_id, s.label),
post AS (
  SELECT txn_id, 1.0 / (1.0 + exp(max(CASE WHEN ll.label = 0 THEN l + lp END)
                                  - max(CASE WHEN ll.label = 1 THEN l + lp END))) AS score
  FROM ll JOIN prior USING (label) GROUP BY txn_id)
SELECT m.txn_id, m.label AS isFraud, CAST(p.score > 0.5 AS INTEGER) AS prediction, p.score
FROM model_rows m JOIN post p USING (txn_id) WHERE m.split = 'test'"""

KNN_SQL = MODEL_ROWS_CTE + """,
pairs AS (
  SELECT q.txn_id AS qid, r.txn_id AS rid, r.label AS rlabel,
         list_sum(list_transform(range(1, 10), lambda i: (q.f[i] - r.f[i]) ^ 2)) AS d2
  FROM model_rows q, model_rows r WHERE q.split = 'test' AND r.split = 'train'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY d2, rid) AS k FROM pairs)
SELECT m.txn_id, m.label AS isFraud, CAST(avg(rlabel) > 0.5 AS INTEGER) AS prediction, avg(rlabel) AS score
FROM ranked JOIN model_rows m ON m.txn_id = ranked.qid WHERE k <= 5 GROUP BY m.txn_id, m.label"""
