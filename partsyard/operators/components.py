"""Connected components of large graphs, by alternating star steps.

Each round first links every node's larger neighbours to its smallest one
(large star), then every node and its smaller neighbours to the smallest of
them (small star).  Chains halve in length each round, so the number of rounds
grows with the logarithm of a component's size and not with its diameter.
Minima are aggregated before they are joined back, so a node with very many
neighbours meets them in no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsyard.session import materialize, release_intermediates


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``edges`` (columns ``a, b``, undirected).

    ``component`` is the smallest node reachable.  Loops, repeated edges and
    edges with a null end are ignored; a node with no other edge is left out.
    """

    def towards_smaller(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges = materialize(towards_smaller(edges), "component-edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(towards_smaller(large), "component-edges")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        small = materialize(towards_smaller(small), "component-edges")
        now = small.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        release_intermediates(edges.sparkSession, edges, large)
        edges = small
        if now == state:
            break
        state = now
    # every node now has one edge, to its component's smallest node
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "node", item_col: str = "item") -> DataFrame:
    """Components of nodes that share items: the smallest node id of each node's component, as ``component``.

    ``nodes`` holds distinct node ids; ``edges`` holds (node, item) pairs.  An
    item links its nodes to the smallest of them, never all pairs.
    """
    pairs = edges.select(F.col(node_col).alias("node"), F.col(item_col).alias("item"))
    lowest = pairs.groupBy("item").agg(F.min("node").alias("low"))
    labels = component_labels(pairs.join(lowest, "item").select(F.col("node").alias("a"), F.col("low").alias("b")))
    own = nodes.select(F.col(node_col).alias("node"))
    return own.join(labels, "node", "left").select(
        F.col("node").alias(node_col), F.coalesce("component", "node").alias("component")
    )
