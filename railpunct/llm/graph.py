"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpunct.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the component is its smallest node.

    Each pass lets every node point to its smallest neighbour and merges
    nodes that point to the same one, so the edge table shrinks fast and no
    component is ever gathered in one task. Passes are written to the
    checkpoint folder, which keeps the lineage short.
    """
    edges = materialize(edges.where("a <> b").select("a", "b").distinct())
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("next")))
        if labels is None:
            labels = step.select("node", F.col("next").alias("component"))
        else:
            moved = step.select(F.col("node").alias("component"), "next")
            labels = materialize(
                labels.join(moved, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
            )
        to_a, to_b = (step.select(F.col("node").alias(c), F.col("next").alias(f"new_{c}")) for c in "ab")
        edges = materialize(
            edges.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct()
        )
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
