"""Mix sources of documents to target weights, in shuffled output shards.

Every source is cut into blocks by a hash of doc_id.  The number of blocks that
each source gives to the mix is fixed exactly; a splitting tree of multivariate
hypergeometric draws divides these quotas among the output shards, which then
take disjoint runs of each source's permuted blocks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.storage import stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCKS = 4096
SHARDS = 64


def word_count(text: str = "text") -> Column:
    """Words (runs of characters other than ASCII white space); null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source, given their sizes in order.

    Weights repeat over the sources and divide `share` times all words.  No
    source gives more than `most` times its size; what it can't give is divided
    anew among the others.
    """
    size = np.array(sizes, float)
    weight = np.resize(np.array(weights, float), len(size))
    out, left, free = np.zeros(len(size)), share * size.sum(), np.ones(len(size), bool)
    while free.any():
        part = left * weight / weight[free].sum()
        full = free & (part >= most * size)
        if not full.any():
            out[free] = part[free]
            break
        out[full] = most * size[full]
        left -= out[full].sum()
        free &= ~full
    return out.tolist()


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Rows of block counts for each shard that add up to the quotas exactly."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def mix(docs: DataFrame, seed: int = 0, blocks: int = BLOCKS, shards: int = SHARDS) -> DataFrame:
    """docs with size, source_size, target and the shards that take each row.

    `shards` lists one output shard for each time the mix takes the document:
    none, once or twice.  Sources are ordered by code point, a null source
    last.  The same rows always give the same mix, whatever their order or
    partitioning.  A document without words is never taken.

    The plan holds one row for each block, so it is bounded by `blocks` and the
    number of sources.
    """
    spark = docs.sparkSession
    own = ("size", "source_size", "target", "shards")
    docs = docs.drop(*own).withColumn("size", word_count())
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    narrow = stored(docs.select("doc_id", "source", "size"), "mix-sizes")
    totals = narrow.groupBy("source").agg(F.sum("size").alias("n")).collect()  # one row for each source
    totals = sorted(((r["source"] is None, r["source"] or "", int(r["n"])) for r in totals))
    sizes = [n for *_, n in totals]
    wanted = targets(sizes)
    everything = max(1, sum(sizes))
    counts = [max(1, round(blocks * n / everything)) for n in sizes]
    table = spark.createDataFrame(
        [(None if null else name, i, n, t, c) for i, ((null, name, n), t, c) in enumerate(zip(totals, wanted, counts))],
        "__source string, __i int, source_size long, target double, __blocks int")

    def place_of(rows: DataFrame) -> DataFrame:
        rows = rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("__source")), "left")
        return rows.withColumn("__place", place).withColumn("__block", F.floor(F.col("__place") * F.col("__blocks")).cast("int"))

    held = [np.zeros(c, np.int64) for c in counts]
    for i, b, n in place_of(narrow).groupBy("__i", "__block").agg(F.sum("size")).collect():  # one row for each block
        held[i][b] = n
    rng = np.random.default_rng(seed)
    draws, cut = [], []
    for i, (each, goal) in enumerate(zip(held, wanted)):
        order = rng.permutation(len(each))
        passes = int(goal // max(1, sizes[i])) if sizes[i] else 0
        rest = goal - passes * sizes[i]
        ends = np.cumsum(each[order])
        whole = int(np.searchsorted(ends, rest, "right"))
        run = [b for _ in range(passes) for b in order.tolist()] + order[:whole].tolist()
        if whole < len(order) and rest > 0:  # of this block, documents are taken up to the target
            run.append(int(order[whole]))
            cut.append((i, int(order[whole]), passes, float(rest - (ends[whole - 1] if whole else 0))))
        draws.append(run)
    quotas = split_quotas(np.array([len(d) for d in draws], np.int64), shards, rng) if draws else np.zeros((shards, 0), np.int64)
    plan: dict[tuple[int, int], list[int]] = {}
    for i, run in enumerate(draws):
        for b, shard in zip(run, np.repeat(np.arange(shards), quotas[:, i]).tolist()):
            plan.setdefault((i, b), []).append(shard)
    limits = {(i, b): (passes, rest) for i, b, passes, rest in cut}
    plan_table = spark.createDataFrame(
        [(i, b, s, *limits.get((i, b), (None, None))) for (i, b), s in plan.items()],
        "__i int, __block int, __shards array<int>, __passes int, __rest double")

    # In the one block of each source that is taken in part, running sizes say who is in.
    partial = (place_of(narrow).join(F.broadcast(plan_table.where("__passes is not null")), ["__i", "__block"])
               .where("size > 0").groupBy("__i", "__block", "__rest", "__place", "doc_id").agg(F.sum("size").alias("n")))
    upto = F.sum("n").over(Window.partitionBy("__i", "__block").orderBy("__place", "doc_id"))
    ends = (partial.withColumn("upto", upto).groupBy("__i")
            .agg(F.max(F.when(F.col("upto") - F.col("n") / 2 <= F.col("__rest"), F.col("__place")))))
    last = spark.createDataFrame([tuple(r) for r in ends.collect()], "__i int, __last double")  # one row for each source
    placed = (place_of(docs).join(F.broadcast(plan_table), ["__i", "__block"], "left").join(F.broadcast(last), "__i", "left"))
    taken = (F.when(F.col("size") == 0, F.array().cast("array<int>"))
             .when(F.col("__passes").isNull() | (F.col("__place") <= F.col("__last")), F.coalesce("__shards", F.array().cast("array<int>")))
             .otherwise(F.slice("__shards", F.lit(1), F.col("__passes"))))
    return placed.withColumn("shards", taken).drop("__i", "__block", "__blocks", "__source", "__place", "__shards", "__passes", "__rest", "__last")


def drawn(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: a row for each time a document is taken, with its shard.

    Rows of a shard lie together, in random order.
    """
    rows = mixed.withColumn("shard", F.explode("shards")).drop("size", "source_size", "target", "shards")
    return rows.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.col("doc_id"), F.lit(seed + 1)))
