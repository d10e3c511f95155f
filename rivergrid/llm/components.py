"""Connected components of an edge table, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivergrid.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that an edge (a, b) names; a component is called by its
    smallest node.

    Each round ties the larger neighbours of every node to its smallest neighbour, then its smaller
    ones, until all nodes hang on the smallest of their component. Paths shrink fast, so a chain of
    any length takes few rounds. Rounds are stored, and only two numbers of each reach the driver.
    """
    a, b = F.col("a"), F.col("b")
    edges = staged(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a > b).distinct(), "edges")
    mark, seen = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first(), None
    while mark != seen:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(a, F.min("b")).alias("m"))
        large = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b"))
        # Nodes without smaller neighbours keep their ties through the larger ones.
        large = large.where(a > b).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        tied = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(b.alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = staged(tied.select("e.a", "e.b").where(a > b).distinct(), "edges")
        mark, seen = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first(), mark
    return edges.select(a.alias("node"), b.alias("component")).union(edges.select(b, b).distinct())
