"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import materialize


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them.

    With ``larger_only`` only neighbours above the node move, otherwise only
    those below it, and then the node itself moves too. Neither step joins or
    separates components.
    """
    if larger_only:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = sides.join(lowest, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return moved.where("a != b")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node at most, and that one has none."""
    ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("a"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or up = 1 and down = 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable from it.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type; self-loops
    and edges with a null end are ignored, repeated edges count once, and an
    empty graph gives an empty result. Absent are nodes without an edge, and the
    smallest node of each component.

    Every pass shortens paths until each component is a star around its
    smallest node. A pass is written to the shared folder, so a lost executor
    costs that pass only, and no node list or neighbour list is ever gathered.
    """
    current = materialize(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _are_stars(current):
        current = materialize(_hook(_hook(current, True), False).distinct(), "edges")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
