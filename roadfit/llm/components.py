"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfit.llm.tables import written


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least node around it.

    With ``larger_only``, neighbours above the node move (its least neighbour may be the
    node itself); without, the node and its smaller neighbours do.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger_only else both.where("b < a")
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    linked = around.join(least, "a")
    moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger_only else (
        linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))))
    return moved.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by
    its least node.

    Neighbours are linked to the least node around them, first the larger ones and then
    the smaller ones, until every component is a star. That takes a logarithmic number of
    passes, and each is a grouped minimum and a join, so a node with very many edges is
    never gathered in one row. Edges of a node with itself and repeated edges are ignored.
    """
    state = F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x"))
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    before = edges.select(state).first()[0]
    while before["n"]:
        edges = written(_to_least(_to_least(edges, True), False), "edges")
        now = edges.select(state).first()[0]
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
