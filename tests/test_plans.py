"""Physical plans keep to one shuffle where one is needed, combine map-side
before shuffling, and right-size what iterative fits scan."""

from pyspark.sql import functions as F

from paysift.operators import cleaning, metrics
from paysift.operators.partitioning import right_sized
from paysift.sources.tables import read_txn_log, read_txn_scores


def plan(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_is_one_shuffle_and_one_sort(spark, root):
    p = plan(cleaning.clean_rows(read_txn_log(spark, f"{root}/sf0.001")))
    assert p.count("Exchange hashpartitioning(txn_id") == 1
    assert p.split("Initial Plan")[0].count(" Sort ") == 1


def test_latest_scores_combine_before_shuffle(spark, root):
    p = plan(metrics.latest_scores(read_txn_scores(spark, f"{root}/sf0.001")))
    assert "partial_max_by" in p and "REPARTITION_BY_COL" not in p


def test_hot_key_collapses_map_side(spark):
    # Made-up scores: one pair repeated in every partition, as a hot key would be.
    rows = [(7, "m", float(i % 10) / 10, i) for i in range(20_000)] + [(i, "m", 0.5, 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "txn_id long, model string, score double, t long").withColumn(
        "scored_at", F.timestamp_seconds("t")).drop("t").repartition(16)
    out = metrics.latest_scores(df)
    assert out.count() == 1000
    assert out.where("txn_id = 7").first()["score"] == 0.9


def test_right_sized_coalesces_small_inputs(spark):
    df = spark.range(1000).repartition(50)
    assert right_sized(df).rdd.getNumPartitions() == 1
    assert right_sized(df, rows_per_partition=100).rdd.getNumPartitions() == 10
