"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulae.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: (node, component).

    ``links`` has columns ``a`` and ``b`` of one type.  Every round takes the
    smallest label among a node's neighbours, then the label of that label, so
    long chains halve; rounds go on until no label changes.  Only counts reach
    the driver.  An empty table of links gives an empty table.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("nearest"))
        )
        spread = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "nearest").alias("seen"))
        jump = labels.select(F.col("node").alias("seen"), F.col("component").alias("next"))
        grown = stored(spread.join(jump, "seen").select("node", "old", F.least("seen", "next").alias("component")), "labels")
        labels = grown.select("node", "component")
        if grown.where("old <> component").isEmpty():
            return labels
