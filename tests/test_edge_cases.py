"""Hand-sized cases for ties, bin edges, prefixes and nulls."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.functions.columns import strip_prefix, type_code
from paysift.operators import distributions, metrics, order_bits, profile, ranking, sampling
from paysift.plans import common

# Made-up labels and scores with ties.
SCORES = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (0, 0.5), (1, 0.3), (0, 0.3), (0, 0.1)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame([("m", i, y, s) for i, (y, s) in enumerate(SCORES)],
                                 "model string, txn_id long, label int, score double")


def test_curves_and_areas_with_ties(scored):
    roc = {r["point_no"]: r for r in metrics.roc_curve(scored, ["model"]).collect()}
    assert (roc[0]["fpr"], roc[0]["tpr"], roc[0]["threshold"]) == (0.0, 0.0, None)
    assert [(roc[i]["threshold"], roc[i]["tpr"], roc[i]["fpr"]) for i in range(1, 7)] == [
        (0.9, 0.25, 0.0), (0.8, 0.5, 0.25), (0.6, 0.75, 0.25), (0.5, 0.75, 0.5), (0.3, 1.0, 0.75), (0.1, 1.0, 1.0)]
    pr = {r["point_no"]: r for r in metrics.pr_curve(scored, ["model"]).collect()}
    assert pr[0]["precision"] == 1.0 and pr[0]["recall"] == 0.0
    assert math.isclose(pr[2]["precision"], 2 / 3) and math.isclose(pr[5]["precision"], 4 / 7)
    m = metrics.ranking_metrics(scored, ["model"]).first()
    assert math.isclose(m["roc_auc"], 0.75)
    assert round(m["average_precision"], 6) == 0.747024


def test_hard_labels_and_baseline(scored):
    hard = metrics.hard_labels(scored)
    c = metrics.confusion(hard, ["model"]).first()
    assert (c["precision"], c["recall"], c["accuracy"]) == (0.75, 0.75, 0.75)
    ap = metrics.ranking_metrics(hard.withColumn("score", F.col("prediction").cast("double")), ["model"]).first()
    assert math.isclose(ap["average_precision"], 0.6875)
    b = metrics.baseline_metrics(scored, ["model"]).first()
    assert (b["recall"], b["precision"], b["roc_auc"]) == (1.0, 0.5, 0.5)


def test_single_class_areas_are_null(spark):
    df = spark.createDataFrame([("m", 1, 1, 0.2), ("m", 2, 1, 0.4)], "model string, txn_id long, label int, score double")
    m = metrics.ranking_metrics(df, ["model"]).first()
    assert m["roc_auc"] is None and m["average_precision"] == 1.0


def test_approx_auc_close_to_exact(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 5000)
    s = np.round(rng.normal(y * 0.8, 1.0), 3)
    df = spark.createDataFrame([("m", i, int(a), float(b)) for i, (a, b) in enumerate(zip(y, s))],
                               "model string, txn_id long, label int, score double")
    exact = metrics.ranking_metrics(df, ["model"]).first()["roc_auc"]
    approx = metrics.approx_roc_auc(df, ["model"]).first()["roc_auc_approx"]
    assert abs(exact - approx) < 0.005


def test_approx_auc_on_skewed_scores(spark):
    rng = np.random.default_rng(4)
    y = rng.integers(0, 2, 5000)
    s = np.exp(12 * rng.normal(y * 1.5, 1.0))  # nearly all scores lie close to 0
    s[:800] = 1e-3  # and many are equal
    df = spark.createDataFrame([("m", i, int(a), float(b)) for i, (a, b) in enumerate(zip(y, s))],
                               "model string, txn_id long, label int, score double")
    exact = metrics.ranking_metrics(df, ["model"]).first()["roc_auc"]
    approx = metrics.approx_roc_auc(df, ["model"]).first()["roc_auc_approx"]
    assert abs(exact - approx) < 0.005


def test_new_files_replace_derived_results(spark, root, tmp_path):
    folder = str(tmp_path / "data")
    log = spark.read.parquet(f"{root}/sf0.001/txn_log.parquet")
    fraud = log.where("isFraud = 1")
    log.where("txn_id % 2 = 0").write.parquet(f"{folder}/txn_log.parquet")
    before = common.balanced(spark, folder).where("isFraud = 1").count()
    assert common.balanced(spark, folder) is common.balanced(spark, folder)
    fraud.write.mode("append").parquet(f"{folder}/txn_log.parquet")
    assert common.balanced(spark, folder).where("isFraud = 1").count() > before


def test_strings(spark):
    # Made-up account names and type spellings.
    df = spark.createDataFrame([(1, "C123"), (2, "M123"), (3, "cM007"), (4, "X12"), (5, "C1M"), (6, "CM"),
                                (7, None), (8, " C12"), (9, "Ｃ12")], "id long, v string")
    got = {r["id"]: r["s"] for r in df.select("id", strip_prefix("v").alias("s")).collect()}
    assert got == {1: "123", 2: "123", 3: "007", 4: "X12", 5: "1M", 6: "", 7: None, 8: " C12", 9: "Ｃ12"}
    t = spark.createDataFrame([(i, v) for i, v in enumerate(
        ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER", "REFUND", "cash_in", " PAYMENT ", None])],
        "id long, v string")
    codes = [r["c"] for r in t.orderBy("id").select(type_code("v").alias("c")).collect()]
    assert codes == [0, 1, 2, 3, 4, None, None, None, None]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 5, 9, 10]], "x double")
    h = distributions.fixed_histogram(df, "x", 5).orderBy("bin").collect()
    assert [r["n"] for r in h] == [2, 1, 1, 0, 2]
    c = distributions.fixed_histogram(spark.createDataFrame([(3.0,)] * 3, "x double"), "x", 2).orderBy("bin").collect()
    assert [(r["lo"], r["hi"], r["n"]) for r in c] == [(2.5, 3.0, 0), (3.0, 3.5, 3)]


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.gamma(2.0, 3.0, 3000), 2)
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    got = [r["n"] for r in distributions.fixed_histogram(df, "x", 37).orderBy("bin").collect()]
    assert got == np.histogram(x, bins=37)[0].tolist()


def test_describe_kde_and_auto_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]], "step double")
    d = profile.describe_numeric(df, ["step"]).first()
    assert d["mean"] == 4 and round(d["std"], 6) == 3.535534 and (d["p25"], d["p50"], d["p75"]) == (2, 3, 4)
    kde = distributions.gaussian_kde(df, "step", 100, 3.0).collect()
    h = 3.5355339059327378 * 5 ** -0.2
    assert round(h, 6) == 2.562483
    xs = np.linspace(1 - 3 * h, 10 + 3 * h, 100)
    want = [np.exp(-0.5 * ((x - np.array([1, 2, 3, 4, 10])) / h) ** 2).sum() / (5 * h * math.sqrt(2 * math.pi))
            for x in xs]
    assert np.allclose([r["density"] for r in sorted(kde, key=lambda r: r["point_no"])], want)
    assert len(distributions.density_histogram(df, "step").collect()) == 4


@pytest.mark.parametrize("misled", [False, True])
def test_balancing_takes_the_lowest_hashes(spark, misled):
    df = spark.range(20_000).selectExpr("id AS txn_id", "CAST(id % 16 = 0 AS int) AS isFraud")
    like = df.where("isFraud = 0 OR txn_id = 0") if misled else None  # hardly any fraud: the first limit is too low
    got = {(r["txn_id"], r["isFraud"]) for r in sampling.balance_classes(df, like=like).collect()}
    legit = sorted((hashlib.md5(f"balance:0:{i}".encode()).hexdigest(), i) for i in range(20_000) if i % 16)
    assert got == {(i, 1) for i in range(0, 20_000, 16)} | {(i, 0) for _, i in legit[:1250]}


def test_order_statistics_of_columns_match_a_sort(spark):
    rng = np.random.default_rng(8)
    a = [-0.0, 0.0, -1e308, 1e-310, -5e-324, math.inf, -math.inf, 7.0, 7.0, 7.0, *rng.normal(0, 1e6, 200).tolist()]
    b = [None if i % 3 else float(i % 5) for i in range(len(a))]
    df = spark.createDataFrame(list(zip(a, b)), "`a.x` double, b double").repartition(5)
    want = {"a.x": sorted(a), "b": sorted(v for v in b if v is not None)}
    targets = [(c, k) for c, v in want.items() for k in range(1, len(v) + 1, 3)]
    assert order_bits.column_order_statistics(df, targets) == {(c, k): want[c][k - 1] for c, k in targets}
    with pytest.raises(ValueError, match="no value of rank"):
        order_bits.column_order_statistics(df, [("b", len(a))])
    none = profile.describe_numeric(df.where("b > 9"), ["b"]).first()
    assert none["count"] == 0 and none["p50"] is None and none["max"] is None


def test_order_statistics_with_ties(spark):
    vals = [0.0] * 500 + [1.5] * 3 + list(np.linspace(2, 3, 97))
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, v double")
    got = ranking.order_statistics(df, "g", "v", [("g", 1), ("g", 500), ("g", 501), ("g", 503), ("g", 600)])
    s = sorted(vals)
    assert [got[("g", k)] for k in (1, 500, 501, 503, 600)] == [s[0], s[499], s[500], s[502], s[599]]


def test_sampling_sizes_and_partition_independence(spark):
    df = spark.range(1000).withColumnRenamed("id", "txn_id")
    a = {r["txn_id"]: r["draw"] for r in sampling.sample_exact(df, 37, seed=4).collect()}
    b = {r["txn_id"]: r["draw"] for r in sampling.sample_exact(df.repartition(7), 37, seed=4).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 38))
    with pytest.raises(ValueError):
        sampling.sample_exact(df, 1001)
    s = sampling.train_test_validation_split(df.withColumn("isFraud", F.lit(0)))
    counts = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    assert counts == {"train": 700, "test": 150, "validation": 150}
    rep = sampling.shuffle_split(df, 5, 0.2, 0)
    assert {r["count"] for r in rep.where("role = 'test'").groupBy("repeat").count().collect()} == {200}


def test_balance_keeps_all_fraud_when_legit_is_short(spark):
    df = spark.createDataFrame([(i, 1 if i < 7 else 0) for i in range(10)], "txn_id long, isFraud int")
    out = sampling.balance_classes(df, persist=False)
    assert out.where("isFraud = 1").count() == 7 and out.where("isFraud = 0").count() == 3


def test_no_python_in_preparation_plans(spark, root):
    from paysift.plans import prepare
    for job in (prepare.encode_type, prepare.strip_account_prefix, prepare.filter_amount_below,
                prepare.select_rows_by_id):
        plan = job(spark, f"{root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_reach_the_scan(spark, root):
    from paysift.sources.tables import read_txn_scores
    df = read_txn_scores(spark, f"{root}/sf0.001").where(F.col("model") == "rules_v2").select("txn_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(model), EqualTo(model,rules_v2)]" in plan
    assert "ReadSchema: struct<txn_id:bigint,model:string>" in plan


def test_hash_cut_narrows_by_prefix(spark, monkeypatch):
    from paysift.functions.columns import hash_order_key
    monkeypatch.setattr(ranking, "FINAL_CANDIDATES", 5)
    df = spark.range(3000).withColumnRenamed("id", "txn_id").withColumn("_h", hash_order_key("t", 9))
    rows = sorted((r["_h"], r["txn_id"]) for r in df.collect())
    for k in (1, 17, 1500, 3000):
        assert ranking.kth_by_hash(df, "_h", "txn_id", k) == rows[k - 1]


def test_hash_cut_ranks_few_rows_at_the_end(spark, monkeypatch):
    from paysift.functions.columns import hash_order_key
    df = spark.range(20_000).withColumnRenamed("id", "txn_id").withColumn("_h", hash_order_key("t", 9))
    skipped, offset = [], type(df).offset
    monkeypatch.setattr(type(df), "offset", lambda self, n: skipped.append(n) or offset(self, n))
    last = df.agg(F.max(F.struct("_h", "txn_id"))).first()[0]
    assert ranking.kth_by_hash(df, "_h", "txn_id", 20_000) == tuple(last)
    assert max(skipped) < 2_000  # the driver merges the rows skipped


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(8)
    vals = rng.permutation(2000).astype(float)
    df = spark.createDataFrame([("a" if i % 3 else "b", float(v), 1) for i, v in enumerate(vals)],
                               "g string, x double, one int")
    out = ranking.running_totals(df, ["g"], "x", ["one", "x"], descending=True, n_buckets=16).collect()
    for g in ("a", "b"):
        rows = sorted((r for r in out if r["g"] == g), key=lambda r: -r["x"])
        assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1))
        assert [r["cum_x"] for r in rows] == list(np.cumsum([r["x"] for r in rows]))


def test_transaction_csv_round_trip(spark, root):
    import tempfile

    from paysift.schema import SOURCE_COLUMNS
    from paysift.sources.csv_files import ingest_transactions_csv, write_csv_folder
    src = spark.read.parquet(f"{root}/sf0.001/txn_log.parquet").select(*SOURCE_COLUMNS)
    folder = tempfile.mkdtemp(prefix="paysift-csv-")
    write_csv_folder(src, f"{folder}/csv")
    stored = ingest_transactions_csv(spark, f"{folder}/csv", f"{folder}/stored")
    assert stored.select("txn_id").distinct().count() == src.count()
    assert sorted(map(tuple, stored.select(*SOURCE_COLUMNS).collect()), key=repr) == \
        sorted(map(tuple, src.collect()), key=repr)


def test_csv_keeps_text_and_order(spark, tmp_path):
    from paysift.schema import TRANSACTION_FIELDS
    from paysift.sources.csv_files import read_transactions, write_csv_folder
    from pyspark.sql import types as T
    # Made-up account names that CSV could damage.
    names = ['C1', '', None, ' c 2 ', 'a,b', 'say "hi"', 'back\\slash', 'end\\', '"', '\\"', 'two\nlines', 'cr\r\nlf', '\uff23\uff11', "'", '#x', 'C1']
    rows = [(i, "TRANSFER", i / 3, n, 0.1, 1e300, n, 5e-324, None, 1, 0) for i, n in enumerate(names * 3)]
    df = spark.createDataFrame(rows, T.StructType(TRANSACTION_FIELDS)).repartitionByRange(5, "step").sortWithinPartitions("step")
    write_csv_folder(df, f"{tmp_path}/extract")
    got = sorted(map(tuple, read_transactions(spark, f"{tmp_path}/extract").collect()))
    assert got == [(i, *r) for i, r in enumerate(rows)]
