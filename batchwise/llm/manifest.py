"""A Merkle manifest: one hash for a whole dataset, with a proof for every row.

Every row is a leaf. The leaves of a group, in order, form a tree in which each run of
``FANOUT`` nodes has one parent; the roots of all groups form a last tree of the same
kind. A parent's children are spread into ``FANOUT`` columns by conditional aggregates.
Their concatenation, hashed, is the parent; without a child's own column, it is what
proves this child. A proof holds the siblings on each level up to the root. Whoever has a row,
its proof and the root can tell whether the row has changed.

Nodes are placed by two sorts over all rows, so a group of any size is spread over the cluster.
Each level is written to the shared folder and is a sixteenth of the one below; proofs
are handed down from the few nodes at the top and reach the rows in one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 16


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(*values: Column) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    return digest(*[F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values])


class Folder:
    """Intermediate tables in a new folder that all machines share."""

    def __init__(self, path: str):
        self.path = path

    def store(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.path}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{self.path}/{name}")


def number_rows(rows: DataFrame, order: list[str], folder: Folder, name: str) -> DataFrame:
    """``rows`` with ``number``, their place from 0 in the order of ``order``, nulls first.

    The rows are sorted in ranges. A range's rows are counted, and the counts of those before
    it are added to the places inside.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # written with their places, as ranges may be cut otherwise if they are computed again
    at = F.monotonically_increasing_id()
    ranged = folder.store(ranged.withColumn("range", F.shiftright(at, 33)).withColumn("inside", at.bitwiseAND((1 << 33) - 1)), name)
    before = F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ranged.groupBy("range").agg(F.count("*").alias("n")).select("range", before.alias("before"))
    return ranged.join(starts, "range").select(*rows.columns, (F.col("before") + F.col("inside")).alias("number"))


def build_levels(nodes: DataFrame, depth: int, folder: Folder, name: str) -> list[DataFrame]:
    """The levels above ``nodes`` (``tree``, ``place`` from 0, ``size`` of the tree's level, ``hash``), lowest first.

    Each level has ``tree, place, size, hash`` and the ``children`` of its nodes. A node that is alone on
    its level is the tree's root, and goes up unchanged with no children.
    """
    levels = []
    for level in range(depth):
        slot = F.col("place") % FANOUT
        spread = [F.max(F.when(slot == i, F.col("hash"))).alias(f"c{i}") for i in range(FANOUT)]
        parents = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), F.col("size").alias("below")).agg(*spread)
        columns = [F.col(f"c{i}") for i in range(FANOUT)]
        alone = F.col("below") == 1
        parents = parents.select(
            "tree",
            "place",
            F.ceil(F.col("below") / FANOUT).alias("size"),
            F.when(alone, F.col("c0")).otherwise(F.sha2(F.concat_ws("", *columns), 256)).alias("hash"),
            F.when(~alone, F.array(*columns)).alias("children"),
        )
        nodes = folder.store(parents, f"{name}_{level}")
        levels.append(nodes)
    return levels


def hand_down(nodes: DataFrame, parents: DataFrame, *kept: str) -> DataFrame:
    """``nodes`` with ``path`` and the ``kept`` columns of their parents (``path`` among those).

    A path lists, from a node to the root, the concatenated siblings on its ``left`` and ``right``.
    """
    above = parents.select("tree", F.col("place").alias("parent"), F.col("children").alias("family"), F.col("path").alias("upper"), *kept)
    own = (F.col("place") % FANOUT).cast("int")
    left, right = F.slice("family", F.lit(1), own), F.slice("family", own + 2, F.lit(FANOUT))
    step = F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")))
    joined = nodes.withColumn("parent", F.floor(F.col("place") / FANOUT)).join(above, ["tree", "parent"])
    path = F.when(F.col("family").isNull(), F.col("upper")).otherwise(F.concat(step, "upper"))
    return joined.select(*nodes.columns, path.alias("path"), *kept)


def depth_of(size: int) -> int:
    """Levels above ``size`` nodes until one is left."""
    depth = 0
    while size > 1:
        size, depth = -(-size // FANOUT), depth + 1
    return depth


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda h, step: F.sha2(F.concat(step["left"], h, step["right"]), 256))


def build_manifest(rows: DataFrame, path: str) -> DataFrame:
    """The tree over ``rows``: ``group``, ``key``, ``leaf`` and others, of which each group is ordered by ``key``.

    Returns the same columns, with ``subroot``, the root of the row's group; ``root``, that of everything; and the
    row's ``path`` to it: see :func:`hand_down`. Groups are ordered by name, a null group first. Rows without a key
    come first in their group; rows with equal keys are ordered by leaf. An empty table gives no rows. ``path`` names
    a new folder for intermediate tables.
    """
    folder = Folder(path)
    leaves = number_rows(folder.store(rows, "leaves"), ["group", "key", "leaf"], folder, "sorted")
    groups = leaves.groupBy("group").agg(F.count("*").alias("size"), F.min("number").alias("start"))
    groups = folder.store(number_rows(folder.store(groups, "groups"), ["group"], folder, "sorted_groups").withColumnRenamed("number", "tree"), "trees")
    count, largest = groups.agg(F.count("*"), F.max("size")).first()
    if not count:
        return rows.select("*", *[F.lit("").alias(c) for c in ("subroot", "root")], F.array(F.struct(F.lit("").alias("left"), F.lit("").alias("right"))).alias("path"))
    named = groups.withColumnRenamed("group", "name")
    nodes = leaves.join(named, F.col("group").eqNullSafe(F.col("name"))).select(
        *rows.columns, "tree", (F.col("number") - F.col("start")).alias("place"), "size", F.col("leaf").alias("hash")
    )
    own = ["tree", "place", "size", "hash"]
    levels = build_levels(nodes.select(*own), depth_of(largest), folder, "level")
    subroots = (levels[-1] if levels else nodes).select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("size"), "hash")
    tops = build_levels(subroots, depth_of(count), folder, "top")
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    paths = (tops[-1] if tops else subroots.withColumn("children", F.lit(None).cast("array<string>"))).withColumn("path", nothing).withColumn("root", F.col("hash"))
    for lower in [*tops[-2::-1], *([subroots] if tops else [])]:
        paths = hand_down(lower, paths, "root")
    paths = paths.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("hash").alias("subroot"), "root", "path")
    if not levels:
        return nodes.join(paths.drop("place"), "tree").select(*rows.columns, "subroot", "root", "path")
    paths = folder.store(levels[-1].join(paths, ["tree", "place"]), "paths")
    for level, lower in enumerate(levels[-2::-1]):
        paths = folder.store(hand_down(lower, paths, "subroot", "root"), f"paths_{level}")
    return hand_down(nodes, paths, "subroot", "root").select(*rows.columns, "subroot", "root", "path")
