"""Distance-matrix jobs: split the signed matrix into directional views per subset, and check it.

The matrix stays a pair table throughout; a dense square layout is only produced when the
bundle is written, one array row per matrix row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivergrid.operators.distance import (
    VIEWS, all_axes, directions, matrix_cells, matrix_exclude, matrix_tiles, matrix_to_pairs, pack_matrix,
)
from rivergrid.operators.subsets import FULL
from rivergrid.session import cut_lineage, scratch_path
from rivergrid.sources.matrices import read_matrix_files
from rivergrid.sources.tables import Tables
from rivergrid.spec import OUTLET_SEGMENT

INF = float("inf")


def distance_cells(pairs: DataFrame, members: DataFrame, exclude=(OUTLET_SEGMENT,)) -> tuple[DataFrame, DataFrame]:
    """(cells of every subset's matrix, the axes) after removing ``exclude`` from both axes."""
    kept = matrix_exclude(pairs, exclude)
    axes = all_axes(kept, members)
    return matrix_cells(kept, axes), axes


def distance_matrix_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Downstream, upstream and signed views of the matrix for ``full`` and every subset."""
    t = Tables(spark, base_dir)
    cells, _ = distance_cells(t.reach_distances(), t.subset_members())
    return cells


def bundle_rows(pairs: DataFrame, members: DataFrame, exclude=(OUTLET_SEGMENT,)) -> DataFrame:
    """Per subset and axis position: the label and the downstream, upstream and signed matrix rows
    as arrays in axis order, NULL where the matrix has no cell."""
    cells, axes = distance_cells(pairs, members, exclude)
    return pack_matrix(cells, axes)


def distance_bundle_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The square matrix bundles of ``full`` and every subset, one array row per matrix row."""
    t = Tables(spark, base_dir)
    return bundle_rows(t.reach_distances(), t.subset_members())


def write_distance_bundles(pairs: DataFrame, members: DataFrame, out_dir: str, name: str = "distance_matrix",
                           suffix: str = "", exclude=(OUTLET_SEGMENT,)) -> str:
    """Write per subset the axis labels and the three square matrices (absent cells NULL),
    partitioned by subset and overwriting earlier outputs."""
    path = f"{out_dir.rstrip('/')}/{name}{suffix}"
    bundle_rows(pairs, members, exclude).write.mode("overwrite").partitionBy("subset").parquet(path)
    return path


def distance_matrix_tiles(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The matrices of ``full`` and every subset as square tiles, written by subset and read back, so
    that a network of any size can be stored and loaded piece by piece.

    They go to ``out_path``, or to a new folder under the shared checkpoint folder.
    """
    t, path = Tables(spark, base_dir), out_path or scratch_path(spark, "distance_tiles")
    tiles = matrix_tiles(*distance_cells(t.reach_distances(), t.subset_members()))
    tiles.write.mode("overwrite").partitionBy("subset").parquet(path)
    return spark.read.schema(tiles.schema).parquet(path).select(*tiles.columns)


def bundle_delivered_matrices(spark: SparkSession, paths: str | list[str], name: Column, members: DataFrame,
                              out_dir: str, exclude=(OUTLET_SEGMENT,)) -> DataFrame:
    """Split wide CSV matrices into directional ones for the whole network and every subset, and write them.

    ``name`` calls each matrix by its ``file`` (see :func:`rivergrid.sources.matrices.read_matrix_files`).
    The full axis follows the header; a subset's axis is its ids on the full axis in list order, each
    once. Rows and columns share an axis. Per matrix and subset the labels (``labels``) and the rows of the
    three matrices (``rows``) are written to ``out_dir``, overwriting. Returns the written cells.
    """
    headers, cells = read_matrix_files(spark, paths, name)
    own = Window.partitionBy("matrix", "subset").orderBy("pos")
    number = lambda df: df.select("matrix", "subset", "seg", (F.row_number().over(own) - 1).alias("pos"))
    full = headers.where(~F.col("seg").isin(list(exclude))).select("matrix", F.lit(FULL).alias("subset"), "seg", "pos")
    listed = full.drop("subset", "pos").join(members.select("subset", F.col("seg_id_nat").cast("long").alias("seg"), "pos"), "seg")
    axes = cut_lineage(number(full.unionByName(listed.groupBy("matrix", "subset", "seg").agg(F.min("pos").alias("pos")))))
    ends = [axes.select("matrix", "subset", F.col("seg").alias(f"{end}_seg"), F.col("pos").alias(f"{at}_pos")) for end, at in (("from", "row"), ("to", "col"))]
    views = directions(cells).drop("distance_m").join(ends[0], ["matrix", "from_seg"]).join(ends[1], ["matrix", "subset", "to_seg"])
    packed = views.groupBy("matrix", "subset", "row_pos", "from_seg").agg(F.sort_array(F.collect_list(F.struct("col_pos", *VIEWS))).alias("cells"))
    packed = packed.select("matrix", "subset", "row_pos", "from_seg", *[F.col(f"cells.{v}").alias(v) for v in VIEWS])
    for what, table in (("labels", axes), ("rows", packed)):
        table.write.mode("overwrite").partitionBy("matrix", "subset").parquet(f"{out_dir}/{what}")
    labels, rows = (spark.read.schema(df.schema).parquet(f"{out_dir}/{what}") for what, df in (("labels", axes), ("rows", packed)))
    columns = labels.select("matrix", "subset", F.col("seg").alias("to_seg"), F.col("pos").alias("col_pos"))
    flat = rows.select("matrix", "subset", "row_pos", "from_seg", F.posexplode(F.arrays_zip(*VIEWS)).alias("col_pos", "cell"))
    return flat.join(columns, ["matrix", "subset", "col_pos"]).select(
        "matrix", "subset", "row_pos", "col_pos", "from_seg", "to_seg", *[F.col(f"cell.{v}").alias(v) for v in VIEWS])


def pairs_from_wide(wide: DataFrame, from_col: str = "from") -> DataFrame:
    """A wide matrix (one column per destination) read back into one row per cell."""
    return matrix_to_pairs(wide, from_col)


def upstream_segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per destination segment: distinct segments draining into it and the longest such distance."""
    d = Tables(spark, base_dir).reach_distances()
    up = (F.col("distance_m") > 0) & (F.col("distance_m") < F.lit(INF))
    return d.groupBy(F.col("to_seg").alias("seg_id_nat")).agg(
        F.count_distinct(F.when(up, F.col("from_seg"))).alias("n_upstream"),
        F.max(F.when(up, F.col("distance_m"))).alias("max_upstream_m"),
    )


def matrix_antisymmetry_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs whose cells are not each other's negative, lack a mirror, are null, or a non-zero diagonal."""
    d = Tables(spark, base_dir).reach_distances()
    off = d.where(F.col("from_seg") != F.col("to_seg"))
    ab = off.where(F.col("from_seg") < F.col("to_seg")).select(
        F.col("from_seg").alias("seg_a"), F.col("to_seg").alias("seg_b"), F.col("distance_m").alias("d_ab"),
        F.lit(True).alias("__has_ab"))
    ba = off.where(F.col("from_seg") > F.col("to_seg")).select(
        F.col("to_seg").alias("seg_a"), F.col("from_seg").alias("seg_b"), F.col("distance_m").alias("d_ba"),
        F.lit(True).alias("__has_ba"))
    j = ab.join(ba, ["seg_a", "seg_b"], "full")
    a, b = F.col("d_ab"), F.col("d_ba")
    fin_a, fin_b = F.abs(a) < F.lit(INF), F.abs(b) < F.lit(INF)
    tol = F.lit(1e-6) * F.greatest(F.abs(a), F.abs(b))
    mismatch = (
        (fin_a & fin_b & (F.abs(a + b) > tol))
        | (fin_a != fin_b)
        | (~fin_a & ~fin_b & (F.signum(a) != F.signum(b)))
    )
    problem = (
        F.when(F.col("__has_ab").isNull() | F.col("__has_ba").isNull(), F.lit("missing_mirror"))
        .when(a.isNull() | b.isNull(), F.lit("null"))
        .when(mismatch, F.lit("mismatch"))
    )
    pairs = j.select("seg_a", "seg_b", "d_ab", "d_ba", problem.alias("problem"))
    diag = d.where(F.col("from_seg") == F.col("to_seg")).select(
        F.col("from_seg").alias("seg_a"), F.col("to_seg").alias("seg_b"), F.col("distance_m").alias("d_ab"),
        F.col("distance_m").alias("d_ba"),
        F.when(F.col("distance_m").isNull() | (F.col("distance_m") != 0), F.lit("diagonal")).alias("problem"))
    return pairs.unionByName(diag).where(F.col("problem").isNotNull())


def nearest_downstream_gauge(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each surveyed segment, the nearest gauged segment at or below it and the distance."""
    t = Tables(spark, base_dir)
    gauged = t.flow_obs().where(F.col("seg_id_nat").isNotNull()).select(F.col("seg_id_nat").alias("g")).distinct()
    reaches = t.reaches().select("seg_id_nat")
    d = t.reach_distances()
    down = d.where((F.col("distance_m") > 0) & (F.col("distance_m") < F.lit(INF))).select(
        F.col("from_seg").alias("seg_id_nat"), F.col("to_seg").alias("g"), "distance_m")
    self_ = reaches.select("seg_id_nat", F.col("seg_id_nat").alias("g"), F.lit(0.0).alias("distance_m"))
    cand = self_.unionByName(down).join(gauged, "g", "left_semi")
    best = cand.groupBy("seg_id_nat").agg(F.min(F.struct("distance_m", "g")).alias("__b"))
    return reaches.join(best, "seg_id_nat", "left").select(
        "seg_id_nat", F.col("__b.g").alias("gauge_seg_id"), F.col("__b.distance_m").alias("distance_m"))
