"""Observation jobs: segment-day aggregates, record summaries, coverage and model comparisons.

Exact re-delivered copies are collapsed with ``distinct`` before anything is counted where a
job says copies count once. Aggregations are keyed by segment *and* day, or use partial
(map-side) aggregation, so the heavily monitored main-stem segment never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivergrid.functions.columns import mask_range, present, water_year
from rivergrid.operators.combine import merge_outer, normalise
from rivergrid.operators.keys import exclude_segments, split_quarantine
from rivergrid.plans.panels import MODEL_SPEC, model_panel, prepare, read_grids, run_panel_job
from rivergrid.session import scratch_path
from rivergrid.sources.tables import Tables
from rivergrid.spec import OUTLET_SEGMENT, PanelSpec

RECORD_DAYS = 3653  # days from 2011-10-01 to 2021-09-30, the length of the delivered record


def segment_day_temperature_from(temp: DataFrame) -> DataFrame:
    rows = temp.where(F.col("seg_id_nat").isNotNull()).distinct()
    return rows.groupBy("seg_id_nat", "date").agg(
        F.avg("mean_temp_c").alias("mean_temp_c"),
        F.min("min_temp_c").alias("min_temp_c"),
        F.max("max_temp_c").alias("max_temp_c"),
        F.count_distinct("site_id").alias("n_sites"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def segment_day_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """One temperature record per segment and day over all its loggers, copies counted once."""
    return segment_day_temperature_from(Tables(spark, base_dir).temp_obs())


def segment_day_discharge_from(flow: DataFrame) -> DataFrame:
    rows = flow.where(F.col("seg_id_nat").isNotNull()).distinct().withColumn(
        "discharge_cms", mask_range("discharge_cms", 0.0, None))
    return rows.groupBy("seg_id_nat", "date").agg(
        F.avg("discharge_cms").alias("discharge_cms"),
        F.count_distinct("site_id").alias("n_gauges"),
        F.count("discharge_cms").alias("n_present"),
    )


def segment_day_discharge(spark: SparkSession, base_dir: str) -> DataFrame:
    """One discharge value per segment and day over its gauges, negatives blanked, copies once."""
    return segment_day_discharge_from(Tables(spark, base_dir).flow_obs())


def aggregated_combined_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    temp = segment_day_temperature_from(t.temp_obs()).select("seg_id_nat", "date", "mean_temp_c")
    flow = segment_day_discharge_from(t.flow_obs()).select("seg_id_nat", "date", "discharge_cms")
    temp, flow = exclude_segments(temp, (OUTLET_SEGMENT,)), exclude_segments(flow, (OUTLET_SEGMENT,))
    return merge_outer([temp, flow])


def aggregated_combined_panel(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Combined grids from segment-day aggregates, so busy segments are kept, not quarantined.

    The whole panel job is written, to ``out_dir`` or a new folder under the shared checkpoint folder,
    and the stored grids are returned.
    """
    panel = prepare(aggregated_combined_frame(spark, base_dir), PanelSpec("aggregated_combined"))
    paths = run_panel_job(panel, Tables(spark, base_dir).subset_members(), out_dir or scratch_path(spark, "aggregated_combined"))
    return read_grids(spark, paths["grid"])


def _record_summary(df: DataFrame, value: str | None) -> DataFrame:
    # Collapse copies first: per site, each distinct row once with its multiplicity.
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__k"))
    aggs = [
        F.min("seg_id_nat").alias("seg_id_nat"),
        F.count_distinct("seg_id_nat").alias("n_segments"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_days"),
        F.sum("__k").alias("n_rows"),
        (F.sum("__k") - F.count(F.lit(1))).alias("n_copies"),
    ]
    if value is not None:
        ok = present(value) & (F.col(value) >= 0)
        aggs.append(F.sum(F.when(ok, F.col("__k")).otherwise(0)).alias("n_present"))
    return distinct_rows.groupBy("site_id").agg(*aggs)


def site_record_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per monitoring site: segment, first and last day, days reported, rows and copies."""
    temp = Tables(spark, base_dir).temp_obs()
    return _record_summary(temp, None).select(
        "site_id", "seg_id_nat", "n_segments", "first_date", "last_date", "n_days",
        F.col("n_rows").cast("bigint"), F.col("n_copies").cast("bigint"))


def gauge_record_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gauge: segment, first and last day, days reported, rows, copies and usable values."""
    flow = Tables(spark, base_dir).flow_obs(nan_as_null=False)
    return _record_summary(flow, "discharge_cms").select(
        "site_id", "seg_id_nat", "n_segments", "first_date", "last_date", "n_days",
        F.col("n_rows").cast("bigint"), F.col("n_copies").cast("bigint"), F.col("n_present").cast("bigint"))


def site_water_year_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and water year: days with a usable daily mean, their mean and warmest value."""
    temp = Tables(spark, base_dir).temp_obs().distinct()
    usable = temp.where(present("mean_temp_c") & F.col("mean_temp_c").between(-50.0, 50.0))
    return usable.groupBy("site_id", water_year("date").alias("water_year")).agg(
        F.count_distinct("date").alias("n_days"),
        F.avg("mean_temp_c").alias("mean_temp_c"),
        F.max("mean_temp_c").alias("max_temp_c"),
    )


def water_checked_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model rows as the model panel prepares them, up to the water-temperature range check."""
    df = exclude_segments(normalise(Tables(spark, base_dir).model_daily(), MODEL_SPEC.drop), MODEL_SPEC.exclude)
    clean, _ = split_quarantine(df)
    return clean.withColumn("seg_tave_water", mask_range("seg_tave_water", -50.0, 50.0))


def basin_daily_water_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean modelled water temperature per basin, after the range check."""
    model = water_checked_model(spark, base_dir)
    basins = Tables(spark, base_dir).reaches().select("seg_id_nat", "basin")
    rows = model.join(basins, "seg_id_nat", "left")
    return rows.groupBy("basin", "date").agg(
        F.count_distinct(F.when(F.col("seg_tave_water").isNotNull(), F.col("seg_id_nat"))).alias("n_segments"),
        F.avg("seg_tave_water").alias("mean_water"),
    )


def segment_monthly_climatology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment and calendar month, the mean checked water temperature across all years."""
    model = water_checked_model(spark, base_dir)
    return model.groupBy("seg_id_nat", F.month("date").cast("int").alias("month")).agg(
        F.count("seg_tave_water").alias("n_days"),
        F.avg("seg_tave_water").alias("mean_water"),
    )


def _model_side(model: DataFrame, value: str) -> DataFrame:
    """Model value per segment and day, copies once; keys whose rows differ are left out."""
    rows = model.distinct()
    keyed = rows.groupBy("seg_id_nat", "date").agg(F.count(F.lit(1)).alias("__n"), F.first(value).alias("model"))
    return keyed.where((F.col("__n") == 1) & F.col("model").isNotNull()).select("seg_id_nat", "date", "model")


def _compare(model_side: DataFrame, obs_side: DataFrame) -> DataFrame:
    pairs = model_side.join(obs_side, ["seg_id_nat", "date"], "inner")
    diff = F.col("model") - F.col("observed")
    return pairs.groupBy("seg_id_nat").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(diff).alias("bias"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
    )


def model_vs_observed_discharge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment: matched days, mean bias and RMSE of modelled outflow against gauged discharge."""
    t = Tables(spark, base_dir)
    model = _model_side(t.model_daily(), "seg_outflow")
    flow = t.flow_obs().where(F.col("seg_id_nat").isNotNull()).distinct()
    obs = flow.where(present("discharge_cms") & (F.col("discharge_cms") >= 0)).groupBy("seg_id_nat", "date").agg(
        F.avg("discharge_cms").alias("observed"))
    return _compare(model, obs)


def model_vs_observed_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment: matched days, mean bias and RMSE of modelled against observed water temperature."""
    t = Tables(spark, base_dir)
    model_rows = t.model_daily().withColumn("seg_tave_water", mask_range("seg_tave_water", -50.0, 50.0))
    model = _model_side(model_rows, "seg_tave_water")
    temp = t.temp_obs().where(F.col("seg_id_nat").isNotNull()).distinct()
    obs = temp.where(present("mean_temp_c") & F.col("mean_temp_c").between(-50.0, 50.0)).groupBy(
        "seg_id_nat", "date").agg(F.avg("mean_temp_c").alias("observed"))
    return _compare(model, obs)


def _days_with(df: DataFrame, value: str) -> DataFrame:
    return df.where(F.col("seg_id_nat").isNotNull() & present(value)).select("seg_id_nat", "date").distinct()


def observation_coverage_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per surveyed segment: days with a temperature and with a discharge value, and their shares."""
    t = Tables(spark, base_dir)
    td = _days_with(t.temp_obs(), "mean_temp_c").groupBy("seg_id_nat").agg(F.count(F.lit(1)).alias("temp_days"))
    fd = _days_with(t.flow_obs(), "discharge_cms").groupBy("seg_id_nat").agg(F.count(F.lit(1)).alias("flow_days"))
    out = t.reaches().select("seg_id_nat").join(td, "seg_id_nat", "left").join(fd, "seg_id_nat", "left")
    out = out.na.fill(0, ["temp_days", "flow_days"])
    return out.select(
        "seg_id_nat", F.col("temp_days").cast("bigint"), F.col("flow_days").cast("bigint"),
        (F.col("temp_days") / F.lit(float(RECORD_DAYS))).alias("temp_share"),
        (F.col("flow_days") / F.lit(float(RECORD_DAYS))).alias("flow_share"),
    )


def flow_temperature_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment: days with both temperature and discharge, or only one of them."""
    t = Tables(spark, base_dir)
    td = _days_with(t.temp_obs(), "mean_temp_c").withColumn("__t", F.lit(True))
    fd = _days_with(t.flow_obs(), "discharge_cms").withColumn("__f", F.lit(True))
    j = td.join(fd, ["seg_id_nat", "date"], "full")
    return j.groupBy("seg_id_nat").agg(
        F.count_if(F.col("__t").isNotNull() & F.col("__f").isNotNull()).alias("both_days"),
        F.count_if(F.col("__t").isNotNull() & F.col("__f").isNull()).alias("temp_only_days"),
        F.count_if(F.col("__t").isNull() & F.col("__f").isNotNull()).alias("flow_only_days"),
    )


def attach_reach_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned model panel with each segment's surveyed length, slope, elevation and width."""
    panel = model_panel(spark, base_dir).clean
    attrs = Tables(spark, base_dir).reaches().select("seg_id_nat", "seg_length_m", "seg_slope", "seg_elev_m", "seg_width_m")
    return panel.join(attrs, "seg_id_nat", "left").select(*panel.columns, "seg_length_m", "seg_slope", "seg_elev_m", "seg_width_m")


def busiest_segments(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The segments with the most temperature rows, ranked, with their share of all rows."""
    temp = Tables(spark, base_dir).temp_obs().where(F.col("seg_id_nat").isNotNull())
    counts = temp.groupBy("seg_id_nat").agg(F.count(F.lit(1)).alias("n_rows"))
    total = temp.select(F.count(F.lit(1))).scalar()
    ranked = counts.orderBy(F.col("n_rows").desc(), F.col("seg_id_nat").asc()).limit(top)
    w = Window.orderBy(F.col("n_rows").desc(), F.col("seg_id_nat").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "seg_id_nat", "n_rows",
        (F.col("n_rows") / total).alias("share"),
    )


def basin_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per basin: segments, channel length, sites, gauges and observation rows."""
    t = Tables(spark, base_dir)
    reaches = t.reaches()
    seg_basin = reaches.select("seg_id_nat", "basin")
    base = reaches.groupBy("basin").agg(
        F.count(F.lit(1)).alias("n_segments"), F.sum("seg_length_m").alias("length_m"))
    temp = t.temp_obs().join(seg_basin, "seg_id_nat", "inner").groupBy("basin").agg(
        F.count_distinct("site_id").alias("n_sites"), F.count(F.lit(1)).alias("n_temp_rows"))
    flow = t.flow_obs().join(seg_basin, "seg_id_nat", "inner").groupBy("basin").agg(
        F.count_distinct("site_id").alias("n_gauges"), F.count(F.lit(1)).alias("n_flow_rows"))
    out = base.join(temp, "basin", "left").join(flow, "basin", "left").na.fill(
        0, ["n_sites", "n_temp_rows", "n_gauges", "n_flow_rows"])
    return out.select("basin", "n_segments", "length_m", "n_sites", "n_temp_rows", "n_gauges", "n_flow_rows")


def observed_gap_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's runs of consecutive missing days between its first and last reported day."""
    temp = Tables(spark, base_dir).temp_obs()
    days = temp.select("site_id", F.to_date("date").alias("day")).distinct()
    w = Window.partitionBy("site_id").orderBy("day")
    prev = days.withColumn("__prev", F.lag("day").over(w))
    gaps = prev.where(F.datediff("day", "__prev") > 1)
    return gaps.select(
        "site_id",
        F.date_add("__prev", 1).cast("timestamp_ntz").alias("gap_start"),
        F.date_sub("day", 1).cast("timestamp_ntz").alias("gap_end"),
        (F.datediff("day", "__prev") - 1).cast("int").alias("n_days"),
    )


def delivery_copy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered table: rows, distinct rows, copies and keys held by more than one distinct row."""
    t = Tables(spark, base_dir)
    frames = {
        "model_daily": spark.read.parquet(t.path("model_daily")).withColumnRenamed("time", "date"),
        "temp_obs": spark.read.parquet(t.path("temp_obs")),
        "flow_obs": spark.read.parquet(t.path("flow_obs")),
    }
    out = None
    for name, df in frames.items():
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__k"))
        keyed = distinct_rows.where(F.col("seg_id_nat").isNotNull() & F.col("date").isNotNull()).groupBy(
            "seg_id_nat", "date").agg(F.count(F.lit(1)).alias("__d"))
        repeated = keyed.where(F.col("__d") > 1).select(F.count(F.lit(1))).scalar()
        stats = distinct_rows.agg(
            F.sum("__k").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
        ).select(
            F.lit(name).alias("table_name"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            "n_distinct_rows",
            (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct_rows")).cast("bigint").alias("n_copies"),
            repeated.cast("bigint").alias("n_repeated_keys"),
        )
        out = stats if out is None else out.unionByName(stats)
    return out
