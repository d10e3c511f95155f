"""Approximate summaries that stay cheap at scale: mergeable sketches instead of exact sorts
or exact distinct sets. Each is a partial (map-side) aggregate, so a hot segment is summarised
in every task holding its rows and only the small sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivergrid.operators.profile import approx_quartiles
from rivergrid.plans.panels import model_panel
from rivergrid.sources.tables import Tables

# HLL sketch size (log2 of buckets): relative standard error about 1.04 / sqrt(2^14) = 0.8%.
HLL_LG_K = 14
# Rank accuracy of percentile sketches: the rank error is at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10000


def approx_distinct(c) -> F.Column:
    """Distinct count from an HLL sketch; small counts are held exactly by the sketch's list mode."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K))


def approx_sites_per_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment: exact rows and approximate distinct monitoring sites."""
    temp = Tables(spark, base_dir).temp_obs().where(F.col("seg_id_nat").isNotNull())
    return temp.groupBy("seg_id_nat").agg(
        F.count(F.lit(1)).alias("n_rows"),
        approx_distinct(F.col("site_id")).cast("bigint").alias("n_sites"),
    )


def approx_dimension_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered table: exact rows; approximate distinct segments, dates and segment-date keys."""
    t = Tables(spark, base_dir)
    frames = {"model_daily": t.model_daily(), "temp_obs": t.temp_obs(), "flow_obs": t.flow_obs()}
    out = None
    for name, df in frames.items():
        key = F.when(F.col("seg_id_nat").isNotNull() & F.col("date").isNotNull(),
                     F.concat_ws("|", F.col("seg_id_nat").cast("string"), F.col("date").cast("string")))
        stats = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            approx_distinct(F.col("seg_id_nat")).cast("bigint").alias("n_segments"),
            approx_distinct(F.col("date").cast("string")).cast("bigint").alias("n_dates"),
            approx_distinct(key).cast("bigint").alias("n_keys"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = stats if out is None else out.unionByName(stats)
    return out


def approx_panel_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of each measure of the cleaned model panel within a bounded rank error."""
    return approx_quartiles(model_panel(spark, base_dir).clean, accuracy=PERCENTILE_ACCURACY)


def segment_median_temperature_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment: count and approximate median of present observed temperatures."""
    temp = Tables(spark, base_dir).temp_obs()
    rows = temp.where(F.col("seg_id_nat").isNotNull() & F.col("mean_temp_c").isNotNull())
    return rows.groupBy("seg_id_nat").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("mean_temp_c", 0.5, PERCENTILE_ACCURACY).alias("median_temp_c"),
    )
