"""Connected components of an undirected graph given as an edge DataFrame.

Minimum labels with hooking and pointer jumping: every node starts labelled with the
smallest node among itself and its neighbours.  Each round a node takes the smallest
label that its neighbours offer, passes its own new minimum on to the node it was
labelled with before, and then jumps to its label's label.  Hooking makes labels travel
against the order of the nodes too, so the number of rounds grows with the logarithm of
the longest chain, whatever way its nodes are numbered.  Labels only decrease, so the
loop always ends: it stops when a round changes nothing.

Every round is checkpointed into the session's checkpoint folder, so lineage stays one
round deep and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docnorm.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component``: each node with an edge and the smallest node of its component.

    Nodes are compared in Spark's order of their type (strings by UTF-8 bytes, i.e. by code point).
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    # A self link keeps nodes whose only edge is to themselves.
    both = pairs.select(F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
        F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b"),
    )).alias("e")).select("e.a", "e.b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).checkpoint()
    links = both.where("a <> b")
    while True:
        offered = links.join(labels.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node")).agg(F.min("label").alias("offer"))
        lower = labels.join(offered, "node", "left").select("node", "label", F.least("label", "offer").alias("least"))
        hooks = lower.where("least < label").select(F.col("label").alias("node"), "least")
        merged = lower.select("node", "least").union(hooks).groupBy("node").agg(F.min("least").alias("label"))
        hop = merged.select(F.col("node").alias("label"), F.col("label").alias("further"))
        # The label of a node is a node itself, so the inner join keeps every row.
        jumped = merged.join(hop, "label").select("node", F.col("further").alias("label")).checkpoint()
        unchanged = jumped.join(labels.withColumnRenamed("label", "old"), "node").where("label <> old").isEmpty()
        labels = jumped
        if unchanged:
            return labels.select("node", F.col("label").alias("component"))


def with_component_sizes(components: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes in each node's component."""
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    return components.join(sizes, "component").select("node", "component", "size")
