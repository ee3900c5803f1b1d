"""Connected components of a graph whose edges do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has two columns, the ends of undirected edges. Returns ``(node, component)``.
    In each step a node takes the smallest label among its neighbours and then the label
    of that label's node, so the steps grow with the logarithm of a group's diameter. A
    node with very many neighbours is reduced before the shuffle and split in the joins.
    """
    a, b = edges.columns
    ends = edges.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node <> other")
    both = materialize(ends.union(ends.select("other", "node")).distinct(), "edges")
    labels = materialize(
        both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("component")),
        "labels",
    )
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(F.min("component").alias("near"))
        )
        lowered = materialize(
            labels.join(near, "node").select(
                "node", F.least("component", "near").alias("component"), F.col("component").alias("before")
            ),
            "labels",
        )
        if lowered.where("component <> before").isEmpty():
            return lowered.select("node", "component")
        roots = lowered.select(F.col("node").alias("component"), F.col("component").alias("root"))
        labels = materialize(lowered.join(roots, "component").select("node", F.col("root").alias("component")), "labels")
