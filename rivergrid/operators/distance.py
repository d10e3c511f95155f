"""Signed along-stream distance matrices as pair tables.

A matrix is held as one row per cell ``(from_seg, to_seg, distance_m)``: positive when ``to_seg``
is downstream of ``from_seg``, negative when upstream, 0 on the diagonal, +Infinity when neither
drains into the other. The downstream and upstream views blank the other direction with
+Infinity. Axis labels carry an explicit position, so every matrix can be rebuilt in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.functions.columns import downstream_view, upstream_view, whole_id
from rivergrid.operators.grid import global_index
from rivergrid.operators.subsets import FULL, member_segments


def matrix_to_pairs(wide: DataFrame, from_col: str = "from") -> DataFrame:
    """A wide matrix (first column names the row, other headers name columns) as pairs.

    Null cells are kept; a header like ``1002.0`` names segment 1002, and one with a
    fraction fails the job, naming it. A row is taken apart as one list, so a task compiles one
    expression and not one per column.
    """
    heads = [c for c in wide.columns if c != from_col]
    row = F.array(*[F.col(f"`{c}`").cast("double") for c in heads])
    cells = wide.select(F.col(f"`{from_col}`").alias("__from"), F.posexplode(row).alias("__pos", "distance_m"))
    head = F.get(F.array(*[F.lit(c) for c in heads]), F.col("__pos"))
    return cells.select(whole_id("__from", "matrix row").alias("from_seg"), whole_id(head, "matrix column").alias("to_seg"), "distance_m")


def matrix_exclude(pairs: DataFrame, ids) -> DataFrame:
    """Remove the listed segments from both axes."""
    ids = list(ids)
    if not ids:
        return pairs
    return pairs.where(~F.col("from_seg").isin(ids) & ~F.col("to_seg").isin(ids))


def directions(pairs: DataFrame, d: str = "distance_m") -> DataFrame:
    """Add ``downstream``, ``upstream`` and ``updown`` (the signed distance unchanged)."""
    return pairs.withColumns({
        "downstream": downstream_view(d),
        "upstream": upstream_view(d),
        "updown": F.col(d),
    })


def full_axis(pairs: DataFrame) -> DataFrame:
    """Every segment in either axis, ascending, with its position from 0."""
    ids = pairs.select(F.col("from_seg").alias("seg")).union(pairs.select(F.col("to_seg").alias("seg"))).distinct()
    return global_index(ids, "seg", "pos").select(F.lit(FULL).alias("subset"), "seg", F.col("pos").cast("int"))


def subset_axes(members: DataFrame, axis: DataFrame) -> DataFrame:
    """Each list's values that lie on ``axis``, in list order, each id at its first position.

    Positions are renumbered from 0 within the list.
    """
    listed = (
        members.select("subset", F.col("seg_id_nat").alias("__v"), "pos")
        .where(F.col("__v") == F.floor(F.col("__v")))
        .select("subset", F.col("__v").cast("decimal(38,0)").cast("bigint").alias("seg"), "pos")
        .groupBy("subset", "seg").agg(F.min("pos").alias("__first"))
    )
    on_axis = listed.join(axis.select("seg"), "seg", "left_semi")
    w = Window.partitionBy("subset").orderBy("__first")
    return on_axis.select("subset", "seg", (F.row_number().over(w) - 1).cast("int").alias("pos"))


def matrix_cells(pairs: DataFrame, axes: DataFrame) -> DataFrame:
    """One row per subset and cell whose two ends are on that subset's axis."""
    rows = axes.select("subset", F.col("seg").alias("from_seg"), F.col("pos").alias("row_pos"))
    cols = axes.select("subset", F.col("seg").alias("to_seg"), F.col("pos").alias("col_pos"))
    cells = directions(pairs).join(rows, "from_seg").join(cols, ["subset", "to_seg"])
    return cells.select("subset", "row_pos", "col_pos", "from_seg", "to_seg", "downstream", "upstream", "updown")


VIEWS = ("downstream", "upstream", "updown")


def laid_out(cells: Column, size: Column) -> Column:
    """An array of ``size`` structs of the three views from (``at``, views) structs in ascending order;
    places that no cell names are NULL. Takes one step per place."""
    gap = lambda n: F.array_repeat(F.lit(None).cast("struct<downstream: double, upstream: double, updown: double>"), n.cast("int"))
    before = lambda i: F.coalesce(F.get(cells, i - 1)["at"], F.lit(-1))
    filled = F.flatten(F.transform(cells, lambda c, i: F.concat(gap(c["at"] - before(i) - 1), F.array(F.struct(*[c[v].alias(v) for v in VIEWS])))))
    return F.concat(filled, gap(size - F.size(filled)))


def _in_order(at: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(at.alias("at"), *VIEWS)))


def pack_matrix(cells: DataFrame, axes: DataFrame) -> DataFrame:
    """Per subset and row: the row's label and the three matrix rows as arrays in axis order.

    Absent cells are NULL. Each array has the length of the subset's axis.
    """
    size = axes.groupBy("subset").agg(F.count(F.lit(1)).alias("__n"))
    labels = axes.select("subset", F.col("pos").alias("row_pos"), F.col("seg").cast("string").alias("label"))
    per_row = cells.groupBy("subset", "row_pos").agg(_in_order(F.col("col_pos")).alias("__cells"))
    rows = labels.join(size, "subset").join(per_row, ["subset", "row_pos"], "left")
    none = F.array().cast("array<struct<at: int, downstream: double, upstream: double, updown: double>>")
    rows = rows.withColumn("__cells", F.coalesce("__cells", none))
    return rows.withColumn("__row", laid_out(F.col("__cells"), F.col("__n"))).select(
        "subset", "row_pos", "label", *[F.col(f"__row.{v}").alias(v) for v in VIEWS])


def matrix_tiles(cells: DataFrame, axes: DataFrame, side: int = 50) -> DataFrame:
    """The matrices cut into square tiles: one row per subset and pair of axis blocks with a cell.

    Position p of an axis lies in block p / ``side``, rounded down. ``from_segs`` and ``to_segs`` list
    the segments of a tile's rows and columns; the three views list its cells row by row, NULL where the
    matrix has none. No row grows with the network.
    """
    block = lambda pos: F.floor(F.col(pos) / side).cast("int")
    blocks = axes.groupBy("subset", block("pos").alias("block")).agg(F.sort_array(F.collect_list(F.struct("pos", "seg")))["seg"].alias("segs"))
    rows = blocks.select("subset", F.col("block").alias("row_block"), F.col("segs").alias("from_segs"))
    columns = blocks.select("subset", F.col("block").alias("col_block"), F.col("segs").alias("to_segs"))
    at = F.struct((F.col("row_pos") % side).alias("row"), (F.col("col_pos") % side).alias("col"))
    tiles = cells.groupBy("subset", block("row_pos").alias("row_block"), block("col_pos").alias("col_block")).agg(_in_order(at).alias("cells"))
    tiles = tiles.join(rows, ["subset", "row_block"]).join(columns, ["subset", "col_block"])
    n = F.size("to_segs")
    placed = F.transform("cells", lambda c: F.struct((c["at"]["row"] * n + c["at"]["col"]).alias("at"), *[c[v].alias(v) for v in VIEWS]))
    return tiles.withColumn("placed", placed).withColumn("tile", laid_out(F.col("placed"), F.size("from_segs") * n)).select(
        "subset", "row_block", "col_block", "from_segs", "to_segs", *[F.col(f"tile.{v}").alias(v) for v in VIEWS])


def all_axes(pairs: DataFrame, members: DataFrame) -> DataFrame:
    axis = full_axis(pairs)
    return axis.unionByName(subset_axes(members, axis))


__all__ = ["matrix_to_pairs", "matrix_exclude", "directions", "full_axis", "subset_axes", "matrix_cells",
           "pack_matrix", "matrix_tiles", "all_axes", "member_segments"]
