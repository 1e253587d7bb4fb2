"""Jobs against their reference SQL, on the smallest scale and on the table
copy with nulls, repeated rows and repeated keys."""

import pytest

from conftest import duck
from paysift.plans import  profile


def test_approx_quantiles_rank_bound(spark, root):
    import numpy as np

    from paysift.plans.sql_clean import CLEAN_CTE
    data_dir = f"{root}/sf0.001"
    amounts = np.sort(np.array([r[0] for r in duck(data_dir).execute(CLEAN_CTE + "SELECT amount FROM clean").fetchall()]))
    n = len(amounts)
    for r in profile.amount_quantiles_approx(spark, data_dir).collect():
        assert r["n"] == n
        lo = np.searchsorted(amounts, r["amount"], "left") + 1
        hi = np.searchsorted(amounts, r["amount"], "right")
        assert lo <= hi, "value must occur in the input"
        target = r["q"] * n
        assert lo - 1 - 0.001 * n <= target <= hi + 1 + 0.001 * n


def test_profile_report_agrees_with_parts(spark, root):
    data_dir = f"{root}/sf0.001"
    rep = {(r["section"], r["column_name"], r["metric"]): r["value"]
           for r in profile.profile_transactions(spark, data_dir).collect()}
    shares = {r["isFraud"]: r["n"] for r in profile.fraud_share(spark, data_dir).collect()}
    assert rep[("shape", "*", "rows")] == sum(shares.values())
    assert rep[("fraud_share", "isFraud", "count_1")] == shares.get(1, 0)
    d = {r["column_name"]: r for r in profile.describe_numeric(spark, data_dir).collect()}
    assert rep[("describe", "amount", "p50")] == d["amount"]["p50"]
