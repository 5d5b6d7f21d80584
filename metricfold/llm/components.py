"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricfold.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b): the smallest node it reaches.

    Each round gives a node the smallest label among itself and its
    neighbours, then the label of that label, so long chains halve.  Rounds are
    written to the shared folder; only the number of changes reaches the driver.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = staged(both.filter("a <> b").distinct(), "links")
    labels = staged(both.groupBy("a").agg(F.min("b").alias("b"))
                    .select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels.node == near.a)
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("label")))
        above = labels.select(F.col("node").alias("_node"), F.col("component").alias("_above"))
        # Every label is a node, so it has a label of its own.
        labels = staged(lower.join(above, lower.label == above._node)
                        .select("node", "old", F.least("label", "_above").alias("component")), "labels")
        changed = labels.filter("component < old").limit(1).count()
        labels = labels.select("node", "component")
        if not changed:
            return labels
