"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, label) for every node in links (a, b); label is the smallest node
    that links reach.

    Every round gives each node the smallest label among its neighbours, then
    that label's own label, so long chains need few rounds.  Labels are stored
    between rounds, and all joins are between stored tables, so that the rows of
    a node with very many links can be split.
    """
    links = links.select("a", "b").where("a <> b")
    links = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        near = links.join(labels, links["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = stored(labels.join(near, labels["node"] == near["a"]).select("node", F.least("label", "near").alias("label"), F.col("label").alias("was")), "labels")
        jump = lower.select(F.col("node").alias("at"), F.col("label").alias("next"))
        after = stored(lower.join(jump, lower["label"] == jump["at"]).select("node", F.least("label", "next").alias("label"), "was"), "labels")
        changed = after.where("label <> was").limit(1).count()
        labels = after.select("node", "label")
        if not changed:
            return labels
