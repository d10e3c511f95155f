"""Downstream paths of a river network, found by pointer doubling.

Each segment drains into at most one other (``to_seg_id``). Following those links gives a
segment's downstream path, which ends at a NULL link, a link to an unknown id, or a repeat.
All (segment, path member) pairs are found in O(log depth) rounds of joins: after round k the
table holds every member less than 2^k steps away, and each segment's jump pointer (the
member exactly 2^k steps away) extends it by the members its target already knows. Keeping
the fewest steps per pair makes cycles terminate. Every round is checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivergrid.session import cut_lineage


def links(reaches: DataFrame) -> DataFrame:
    """``(src, nxt, length)``: each segment's link to a known downstream segment."""
    known = reaches.select(F.col("seg_id_nat").alias("nxt"))
    return reaches.select(
        F.col("seg_id_nat").alias("src"), F.col("to_seg_id").alias("nxt"), F.col("seg_length_m").alias("length")
    ).join(known, "nxt", "left_semi")


def downstream_paths(reaches: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(src, node, hops, dist)`` for every segment ``src`` and every ``node`` on its path.

    ``hops`` is the fewest steps from ``src`` to ``node`` (0 for ``src`` itself) and ``dist`` the
    summed ``seg_length_m`` of the segments from ``src`` up to but not including ``node`` (NULL
    if any of them has no length).
    """
    base = reaches.select(F.col("seg_id_nat").alias("src"), "seg_length_m")
    paths = base.select("src", F.col("src").alias("node"), F.lit(0).alias("hops"), F.lit(0.0).alias("dist"))
    jump = links(reaches).select("src", F.col("nxt").alias("node"), F.lit(1).alias("hops"), F.col("length").alias("dist"))
    paths, jump = cut_lineage(paths), cut_lineage(jump)
    n = reaches.count()
    step = 1
    for _ in range(max_rounds):
        if jump.isEmpty():
            break
        ext = jump.alias("j").join(paths.alias("p"), F.col("j.node") == F.col("p.src")).select(
            F.col("j.src").alias("src"), F.col("p.node").alias("node"),
            (F.col("j.hops") + F.col("p.hops")).alias("hops"), (F.col("j.dist") + F.col("p.dist")).alias("dist"))
        merged = paths.unionByName(ext).groupBy("src", "node").agg(F.min(F.struct("hops", "dist")).alias("__b"))
        paths = cut_lineage(merged.select("src", "node", "__b.hops", "__b.dist"))
        if 2 * step >= n:
            break
        jump = cut_lineage(jump.alias("a").join(jump.alias("b"), F.col("a.node") == F.col("b.src")).select(
            F.col("a.src").alias("src"), F.col("b.node").alias("node"),
            (F.col("a.hops") + F.col("b.hops")).alias("hops"), (F.col("a.dist") + F.col("b.dist")).alias("dist")))
        step *= 2
    return paths
