"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """From (a, b) pairs, one row per node: `node` and `component`, the smallest node that it reaches.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so long chains shrink by half or more.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b")
    both = materialize(both, "graph-edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = materialize(labels, "graph-labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
        nearest = labels.join(near.agg(F.min("component").alias("near")), "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = nearest.join(jump, "next").select("node", F.col("further").alias("component"), "old")
        moved = materialize(moved, "graph-labels")
        labels = moved.select("node", "component")
        if not moved.where("component <> old").limit(1).count():
            return labels
