"""Network jobs over the survey's drainage links: topology checks, upstream sets, routing
order, outlets, and the signed distance matrix derived from segment lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivergrid.operators.drainage import cycles, doubled_links, greatest_depth, sum_upstream, tree_nodes, ways_out
from rivergrid.operators.network import downstream_paths
from rivergrid.session import cut_lineage
from rivergrid.sources.tables import Tables

INF = float("inf")


def _reaches(spark, base_dir) -> DataFrame:
    return Tables(spark, base_dir).reaches()


def reach_topology_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments on drainage cycles, draining into unknown ids, or being outlets."""
    r = _reaches(spark, base_dir)
    cyc = cycles(r).select("seg_id_nat", F.lit(True).alias("__cyc"))
    known = r.select(F.col("seg_id_nat").alias("to_seg_id"), F.lit(True).alias("__known"))
    j = r.select("seg_id_nat", "to_seg_id").join(cyc, "seg_id_nat", "left").join(known, "to_seg_id", "left")
    finding = (
        F.when(F.col("__cyc").isNotNull(), F.lit("cycle"))
        .when(F.col("to_seg_id").isNotNull() & F.col("__known").isNull(), F.lit("dangling"))
        .when(F.col("to_seg_id").isNull(), F.lit("outlet"))
    )
    return j.select("seg_id_nat", "to_seg_id", finding.alias("finding")).where(F.col("finding").isNotNull())


def network_distance_from_reaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed along-stream distances: +d from a segment to each segment on its path, -d back."""
    paths = downstream_paths(_reaches(spark, base_dir))
    fwd = paths.select(F.col("src").alias("from_seg"), F.col("node").alias("to_seg"),
                       F.col("dist").alias("distance_m"), F.lit(0).alias("__pri"))
    back = paths.where(F.col("src") != F.col("node")).select(
        F.col("node").alias("from_seg"), F.col("src").alias("to_seg"), (-F.col("dist")).alias("distance_m"),
        F.lit(1).alias("__pri"))
    both = fwd.unionByName(back)
    # On a cycle both directions are on a path; the downstream (positive) reading wins.
    return both.groupBy("from_seg", "to_seg").agg(
        F.min_by("distance_m", "__pri").alias("distance_m"))


def upstream_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every segment draining into each segment, directly or not, with the fewest steps."""
    paths = downstream_paths(_reaches(spark, base_dir))
    return paths.where((F.col("hops") >= 1) & (F.col("src") != F.col("node"))).select(
        F.col("node").alias("seg_id_nat"), F.col("src").alias("upstream_seg_id"), F.col("hops").cast("int"))


def upstream_network_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment: number of upstream segments and channel length of itself plus all of them."""
    r = _reaches(spark, base_dir)
    looped = cut_lineage(cycles(r))
    rows = r.join(tree_nodes(r, looped), "seg_id_nat")
    own = rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.sum("seg_length_m").alias("length"))
    total = sum_upstream(own, ["n", "length"], doubled_links(r, looped))
    return rows.join(total, "node").select(
        "seg_id_nat", (F.col("n") - 1).alias("n_upstream"),
        F.when(F.col("seg_length_m").isNotNull(), F.col("length")).alias("upstream_length_m"))


def hops_to_outlet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment: the terminal segment its water leaves by, steps and length to get there."""
    return ways_out(_reaches(spark, base_dir))


def topological_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routing order: level 0 for headwaters, else 1 + the greatest level draining in; NULL on
    or below a cycle."""
    r = _reaches(spark, base_dir)
    looped = cut_lineage(cycles(r))
    depth = greatest_depth(tree_nodes(r, looped).select("node").distinct(), doubled_links(r, looped))
    direct = r.groupBy(F.col("to_seg_id").alias("seg_id_nat")).agg(F.count(F.lit(1)).alias("k"))
    return (
        r.select("seg_id_nat").join(depth.withColumnRenamed("node", "seg_id_nat"), "seg_id_nat", "left")
        .join(looped, "seg_id_nat", "left").join(direct, "seg_id_nat", "left")
        .select("seg_id_nat", F.when(F.col("node").isNull(), F.col("depth")).cast("int").alias("level"),
                F.coalesce("k", F.lit(0)).cast("int").alias("n_direct_upstream")))


def matrix_vs_topology_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered matrix cells that disagree with the distances derived from the survey."""
    m = Tables(spark, base_dir).reach_distances()
    net = network_distance_from_reaches(spark, base_dir).select(
        "from_seg", "to_seg", F.col("distance_m").alias("network_m"), F.lit(True).alias("__path"))
    j = m.join(net, ["from_seg", "to_seg"], "left")
    d, nm = F.col("distance_m"), F.col("network_m")
    finite = F.abs(d) < F.lit(INF)
    has_net = F.col("__path").isNotNull()
    tol = F.lit(1e-6) * F.greatest(F.abs(d), F.abs(nm))
    problem = (
        F.when(d.isNull(), F.lit("null"))
        .when(finite & ~has_net, F.lit("no_path"))
        .when(~finite & has_net, F.lit("unreachable"))
        .when(finite & has_net & (F.abs(d - nm) > tol), F.lit("differs"))
    )
    return j.select("from_seg", "to_seg", d.alias("matrix_m"), "network_m", problem.alias("problem")).where(
        F.col("problem").isNotNull())
