"""Connected components of an undirected graph given as an edge table.

Graph contraction with random priorities. Each round every node of the current
edge set takes the name of the node with the lowest priority among itself and
its neighbours, where priorities are hashes that change from round to round.
Edges are rewritten to the new names and self loops dropped. Whatever the shape
of the graph, a constant share of the nodes is expected to disappear in each
round, so their number is logarithmic: a chain of a thousand nodes takes about
ten. Edges and names are checkpointed to the session's checkpoint folder each
round, so lineage stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.session import cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component``: component is the smallest node id connected to node.

    Only nodes that appear in ``edges`` (other than in self loops) are returned.
    """
    e = cut_lineage(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
    )
    names = cut_lineage(e.select(F.col("a").alias("node")).distinct().withColumn("name", F.col("node")))
    turn = 0
    while not e.isEmpty():
        ranked = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("priority"), F.col(c).alias("node"))
        lowest = e.groupBy("a").agg(F.min(ranked("b")).alias("b"))
        renamed = cut_lineage(lowest.select(F.col("a").alias("old"), F.least(ranked("a"), F.col("b"))["node"].alias("new")))
        left = renamed.select(F.col("old").alias("a"), F.col("new").alias("new_a"))
        right = renamed.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        e = cut_lineage(
            e.join(left, "a")
            .join(right, "b")
            .where(F.col("new_a") != F.col("new_b"))
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
            .distinct()
        )
        names = cut_lineage(
            names.join(renamed.withColumnRenamed("old", "name"), "name", "left").select("node", F.coalesce("new", "name").alias("name"))
        )
        turn += 1
    smallest = names.groupBy("name").agg(F.min("node").alias("component"))
    return names.join(smallest, "name").select("node", "component")


def component_sizes(components: DataFrame) -> DataFrame:
    """``node, component, size`` with the number of nodes per component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("node", "component", "size")
