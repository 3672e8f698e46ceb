"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.tables import written

# Steps towards the end of its path that a node takes in one round, as a power of two.
DOUBLINGS = 2


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) for every node of
    ``edges``, which has columns a and b of one sortable type. Null ends, loops and
    repeated edges do no harm; a node seen only in loops is its own component.

    In each round every node joins its neighbour of the smallest hash, if that is smaller
    than its own, then the one which that has joined, and so on. As hashes are in random
    order, such paths are short, and most end within the steps of one round. Edges between
    the joined nodes go on to the next round. Nodes and edges stay in tables; the driver
    only learns whether edges are left."""

    def rank(node: str) -> Column:
        return F.struct(F.xxhash64(node).alias("hash"), F.col(node).alias("node"))

    left = written(edges.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b"), "component-edges")
    found = None
    while found is None or not left.isEmpty():
        both = left.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("edge"))
        nearest = both.select("edge.*").groupBy("a").agg(F.min(rank("b")).alias("b"))
        step = written(nearest.select(F.col("a").alias("node"), F.least("b", rank("a"))["node"].alias("into")), "component-steps")
        for _ in range(DOUBLINGS):
            after = step.select(F.col("node").alias("into"), F.col("into").alias("next"))
            step = step.join(after, "into").select("node", F.col("next").alias("into"))
        step = written(step, "component-steps")
        a = step.select(F.col("node").alias("a"), F.col("into").alias("to_a"))
        b = step.select(F.col("node").alias("b"), F.col("into").alias("to_b"))
        moved = left.join(a, "a").join(b, "b").where("to_a != to_b")
        left = written(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")), "component-edges")
        if found is None:
            found = step.withColumnRenamed("into", "root")
        else:
            step = step.withColumnRenamed("node", "root")
            found = found.join(step, "root", "left").select("node", F.coalesce("into", "root").alias("root"))
    found = written(found, "component-roots")
    names = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(names, "root").select("node", "component")
