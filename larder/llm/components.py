"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from larder.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    First, every node's smaller neighbours are linked to the smallest of them
    instead, which leaves few different edges in a dense group.

    Each round every node takes the smallest label among its neighbours, and
    then the label of the node that it names. Labels are written after every
    round, until none changes. The second step doubles the distance covered.
    """
    below = edges.where("a <> b").groupBy(F.greatest("a", "b").alias("top")).agg(
        F.min(F.least("a", "b")).alias("b"), F.collect_set(F.least("a", "b")).alias("others"))
    edges = below.select(F.explode(F.array_union("others", F.array("top"))).alias("a"), "b").where("a <> b").distinct()
    both = written(edges.union(edges.select("b", "a")).distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                     .select("node", F.least("node", "low").alias("component")), "labels")
    while True:
        seen = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("low"))
        near = labels.join(seen, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "low").alias("via"))
        named = labels.select(F.col("node").alias("named"), F.col("component").alias("far"))
        after = written(near.join(named, F.col("via") == F.col("named")).select(
            "node", "old", F.least("via", "far").alias("component")), "labels")
        labels = after.select("node", "component")
        if after.where("old <> component").limit(1).count() == 0:
            return labels
