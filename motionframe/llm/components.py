"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionframe.llm.tables import written


def _to_smallest(edges: DataFrame, up: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    ``up`` moves the larger neighbours (the node stays as it is), otherwise the
    smaller ones and the node itself.  Edges hold ``a > b``.
    """
    around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if up else edges
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    if up:
        moved = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = around.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionAll(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has two long columns, a and b, in any order, repeats and loops
    allowed.  Each round links neighbours to their smallest neighbour, from
    above and from below, until every node hangs on the smallest one: a number
    of rounds that grows with the logarithm of the longest path.  Only edges
    move, never whole groups.  Returns node and component; a node without an
    edge to another one is absent.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(edges.select("b", "b").distinct())
        state = now
        edges = written(_to_smallest(_to_smallest(edges, up=True), up=False), "edges")
