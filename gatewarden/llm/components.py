"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewarden.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of links (a, b) with the smallest node it can reach.

    Returns (node, component) for every node that has a link to another one.
    Each pass takes the smallest label among a node's neighbours and its own
    label's label, so distances halve and few passes are needed. Labels only
    fall, hence an unchanged sum means that all have settled.
    """
    pairs = links.select("a", "b").where("a <> b")
    both = stored(pairs.union(pairs.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    labels = stored(labels.select("node", F.least("node", "low").alias("component")))
    before = None
    while True:
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total
        near = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        above = labels.select(F.col("node").alias("via"), F.col("component").alias("top"))
        jumped = labels.join(above, F.col("component") == F.col("via")).select("node", F.col("top").alias("component"))
        labels = stored(near.union(jumped).groupBy("node").agg(F.min("component").alias("component")))
