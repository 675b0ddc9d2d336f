"""Connected components of a graph whose links never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtier.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every end of ``links`` (columns a, b).

    Randomised contraction: in each round every node moves to the neighbour
    (or itself) that a hash of the round ranks lowest, and links between moved
    nodes remain.  The expected number of nodes falls by a constant factor a
    round, whatever the shape of the graph.  ``component`` is one of the
    component's nodes.  Null ends are ignored; no links give no rows.
    """
    links = materialize(links.select("a", "b").filter("a != b").distinct(), "links")
    labels, turn = None, 0
    while labels is None or not links.isEmpty():
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = materialize(
            both.groupBy("a").agg(F.min(rank("b")).alias("lowest"))
            .select(F.col("a").alias("node"), F.least("lowest", rank("a"))["node"].alias("component")), "components")
        if labels is None:
            labels = moved
        else:
            step = moved.select(F.col("node").alias("component"), F.col("component").alias("next"))
            labels = materialize(
                labels.join(step, "component", "left")
                .select("node", F.coalesce("next", "component").alias("component")), "components")
        to = lambda end: moved.select(F.col("node").alias(end), F.col("component").alias(f"new_{end}"))
        links = materialize(
            links.join(to("a"), "a").join(to("b"), "b").filter("new_a != new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
        turn += 1
    return labels
