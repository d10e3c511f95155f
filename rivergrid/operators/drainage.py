"""Sums, depths and searches along a river network, with one row per segment and round.

Each segment drains into at most one other, so the network is a set of trees, some of which end in
a cycle. Pointers that reach 1, 2, 4, ... segments ahead carry values down such a tree in as many
rounds as the doubled steps need to pass its depth. No table of all upstream pairs is built.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivergrid.operators.network import links
from rivergrid.session import cut_lineage, spread

#: Rounds of sums that one task runs without storing them.
ROUNDS_AT_ONCE = 3


def cycles(reaches: DataFrame) -> DataFrame:
    """``(seg_id_nat, node)``: every segment on a drainage cycle and the cycle's smallest id.

    Pointers at least as long as the network end on cycles only, and on all of their members.
    """
    ahead = cut_lineage(links(reaches).select("src", "nxt", F.col("src").alias("low")))
    n, step = reaches.count(), 1
    while step < n and not ahead.isEmpty():
        then = ahead.select(F.col("src").alias("nxt"), F.col("nxt").alias("further"), F.col("low").alias("low2"))
        ahead = cut_lineage(ahead.join(then, "nxt").select(
            "src", F.col("further").alias("nxt"), F.least("low", "low2").alias("low")))
        step *= 2
    ends = ahead.select(F.col("nxt").alias("src")).distinct()
    return ahead.join(ends, "src", "left_semi").select(F.col("src").alias("seg_id_nat"), F.col("low").alias("node"))


def tree_nodes(reaches: DataFrame, looped: DataFrame) -> DataFrame:
    """``(seg_id_nat, node)`` of every segment: itself, or its cycle as one node."""
    return reaches.select("seg_id_nat").join(looped, "seg_id_nat", "left").select(
        "seg_id_nat", F.coalesce("node", "seg_id_nat").alias("node"))


def doubled_links(reaches: DataFrame, looped: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """``(steps, pointers)`` for 1, 2, 4, ... steps: from each node to the one so many steps on.

    Cycles are single nodes that drain nowhere, so the pointers run out.
    """
    tree = links(reaches).select("src", "nxt").join(looped.select(F.col("seg_id_nat").alias("src")), "src", "left_anti")
    into = tree_nodes(reaches, looped).select(F.col("seg_id_nat").alias("nxt"), "node")
    jump = cut_lineage(tree.join(into, "nxt").select("src", F.col("node").alias("nxt")))
    steps = 1
    while not jump.isEmpty():
        yield steps, jump
        then = jump.select(F.col("src").alias("nxt"), F.col("nxt").alias("further"))
        jump = cut_lineage(jump.join(then, "nxt").select("src", F.col("further").alias("nxt")))
        steps *= 2


def _passed_on(values: DataFrame, jump: DataFrame) -> DataFrame:
    """Every row twice: at its node, and (``moved``) at the node its pointer leads to, if any."""
    to = F.array(F.struct(F.col("node"), F.lit(False).alias("moved")), F.struct(F.col("nxt").alias("node"), F.lit(True).alias("moved")))
    rest = [c for c in values.columns if c != "node"]
    return (values.join(jump.withColumnRenamed("src", "node"), "node", "left")
            .select(*rest, F.explode(to).alias("to")).select(*rest, "to.*").where("node IS NOT NULL"))


def sum_upstream(values: DataFrame, sums: list[str], pointers: Iterator[tuple[int, DataFrame]], near: str | None = None,
                 rows: int = 0) -> DataFrame:
    """``sums`` of every node plus those of all nodes that drain into it, for equal other columns.

    A node without a row of its own gets one if anything upstream has one. If ``values`` are spread by a
    column ``near``, its rows stay together and rounds need no shuffle; ``rows`` is about how many there
    are. Every few rounds the sums are stored, since a task holds the sums of all rounds that it runs at once.
    """
    keys = [c for c in values.columns if c not in sums]
    for i, (_, jump) in enumerate(pointers):
        if near and i and i % ROUNDS_AT_ONCE == 0:
            values = spread(cut_lineage(values), rows, near)
        values = _passed_on(values, jump).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    return values


def greatest_depth(nodes: DataFrame, pointers: Iterator[tuple[int, DataFrame]]) -> DataFrame:
    """``(node, depth)``: the most steps that any water takes to reach the node."""
    depth = nodes.select("node", F.lit(0).alias("depth"))
    for steps, jump in pointers:
        further = F.col("depth") + F.when(F.col("moved"), steps).otherwise(0)
        depth = _passed_on(depth, jump).groupBy("node").agg(F.max(further).alias("depth"))
    return depth


def next_below(reaches: DataFrame, stops: DataFrame) -> DataFrame:
    """``(seg_id_nat, stop)``: the first other segment of ``stops`` on the way down from each segment.

    Segments with none before the path ends or repeats are left out.
    """
    marks = stops.select(F.col("seg_id_nat").alias("nxt"), F.lit(True).alias("found")).distinct()
    at = cut_lineage(links(reaches).join(marks, "nxt", "left").select("src", "nxt", F.coalesce("found", F.lit(False)).alias("found")))
    n, step = reaches.count(), 1
    while step < n and not at.where("NOT found").isEmpty():
        then = at.select(F.col("src").alias("nxt"), F.col("nxt").alias("further"), F.col("found").alias("found2"))
        moved = at.where("NOT found").join(then, "nxt").select("src", F.col("further").alias("nxt"), F.col("found2").alias("found"))
        at = cut_lineage(at.where("found").unionByName(moved))
        step *= 2
    return at.where("found AND src != nxt").select(F.col("src").alias("seg_id_nat"), F.col("nxt").alias("stop"))


def ways_out(reaches: DataFrame) -> DataFrame:
    """``(seg_id_nat, terminal_seg, hops, length_m)``: the segment that the water of each one leaves by.

    All but the segment's own id are NULL for segments that lead into a cycle. ``length_m`` is the length
    passed before the terminal segment, NULL if any segment passed has none.
    """
    here = reaches.select(F.col("seg_id_nat").alias("src"))
    onward = here.join(links(reaches), "src", "left")
    at = cut_lineage(onward.select(
        "src", F.coalesce("nxt", "src").alias("nxt"), F.col("nxt").isNull().alias("out"), F.when(F.col("nxt").isNull(), 0).otherwise(1).alias("hops"),
        F.when(F.col("nxt").isNull(), 0.0).otherwise(F.col("length")).alias("length")))
    n, step = reaches.count(), 1
    # A segment is out one round after its pointer reaches the terminal segment.
    while step < 2 * n and not at.where("NOT out").isEmpty():
        then = at.select(F.col("src").alias("nxt"), F.col("nxt").alias("further"), F.col("out").alias("out2"),
                         F.col("hops").alias("hops2"), F.col("length").alias("length2"))
        moved = at.where("NOT out").join(then, "nxt").select(
            "src", F.col("further").alias("nxt"), F.col("out2").alias("out"), (F.col("hops") + F.col("hops2")).alias("hops"),
            (F.col("length") + F.col("length2")).alias("length"))
        at = cut_lineage(at.where("out").unionByName(moved))
        step *= 2
    found = lambda c: F.when(F.col("out"), F.col(c))
    return at.select(F.col("src").alias("seg_id_nat"), found("nxt").alias("terminal_seg"), found("hops").alias("hops"), found("length").alias("length_m"))
