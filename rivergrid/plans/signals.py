"""Hydrological jobs: yearly temperature waves, warm weeks, catchment rain, and gauges against the
network, plus the repair of observations that arrived without a segment."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivergrid.functions.columns import mask_range
from rivergrid.operators.drainage import cycles, doubled_links, next_below, sum_upstream, tree_nodes
from rivergrid.plans.observations import segment_day_discharge_from
from rivergrid.session import cut_lineage, spread
from rivergrid.sources.tables import Tables

YEAR_DAYS = 365.25
#: Days with both temperatures that a segment needs for a fitted wave.
LEAST_DAYS = 365
#: Weeks this close to the warmest count as equally warm.
SAME_WARMTH = 1e-9


def _wave(value: str) -> tuple[Column, Column]:
    """Least-squares factors of ``sin`` and ``cos`` for ``value``, whatever its mean."""
    det = F.var_pop("sin") * F.var_pop("cos") - F.covar_pop("sin", "cos") ** 2
    fit = lambda own, other: F.try_divide(
        F.covar_pop(own, value) * F.var_pop(other) - F.covar_pop(other, value) * F.covar_pop("sin", "cos"), det)
    return fit("sin", "cos"), fit("cos", "sin")


def annual_temperature_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment, how much smaller and later the yearly wave of water temperature is than that of air."""
    t = Tables(spark, base_dir)
    water = (
        t.temp_obs().where(F.col("seg_id_nat").isNotNull() & F.col("mean_temp_c").between(-50.0, 50.0)).distinct()
        .groupBy("seg_id_nat", "date").agg(F.avg("mean_temp_c").alias("water")))
    air = t.model_daily().where(F.col("seg_tave_air").isNotNull()).groupBy("seg_id_nat", "date").agg(
        F.max("seg_tave_air").alias("air"))
    turn = 2 * math.pi / YEAR_DAYS
    angle = F.unix_date(F.to_date("date")) * F.lit(turn)
    days = water.join(air, ["seg_id_nat", "date"]).select(
        "seg_id_nat", "water", "air", F.sin(angle).alias("sin"), F.cos(angle).alias("cos"))
    (ws, wc), (as_, ac) = _wave("water"), _wave("air")
    fits = days.groupBy("seg_id_nat").agg(
        F.count(F.lit(1)).alias("n_days"), ws.alias("ws"), wc.alias("wc"), as_.alias("as"), ac.alias("ac")
    ).where(F.col("n_days") >= LEAST_DAYS)
    late = F.atan2("ws", "wc") - F.atan2("as", "ac")
    return fits.select(
        "seg_id_nat", "n_days", F.hypot("as", "ac").alias("air_amplitude"), F.hypot("ws", "wc").alias("water_amplitude"),
        F.try_divide(F.hypot("ws", "wc"), F.hypot("as", "ac")).alias("amplitude_ratio"),
        ((late - F.round(late / (2 * math.pi)) * (2 * math.pi)) / turn).alias("lag_days"))


def warmest_week_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment and year, the highest mean of daily maximum water temperature over seven days in a row."""
    temp = Tables(spark, base_dir).temp_obs()
    days = (
        temp.where(F.col("seg_id_nat").isNotNull() & F.col("max_temp_c").between(-50.0, 50.0))
        .groupBy("seg_id_nat", F.year("date").alias("year"), F.to_date("date").alias("day"))
        .agg(F.max("max_temp_c").alias("top")))
    year = Window.partitionBy("seg_id_nat", "year")
    week = year.orderBy("day").rowsBetween(0, 6)
    weeks = days.select(
        "seg_id_nat", "year", "day", F.avg("top").over(week).alias("week_c"), F.count("top").over(week).alias("n"),
        F.max("day").over(week).alias("last")).where((F.col("n") == 7) & (F.datediff("last", "day") == 6))
    best = weeks.withColumn("best", F.max("week_c").over(year))
    return best.groupBy("seg_id_nat", "year").agg(
        F.count(F.lit(1)).alias("n_weeks"), F.max("week_c").alias("max_week_c"),
        F.min(F.when(F.col("week_c") >= F.col("best") - SAME_WARMTH, F.col("day"))).cast("timestamp_ntz").alias("first_day"))


def upstream_daily_rain(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every segment and day, mean rain over the segment and all that drain into it."""
    t = Tables(spark, base_dir)
    reaches = t.reaches()
    looped = cut_lineage(cycles(reaches))
    daily = t.model_daily().select("date", "seg_id_nat", "seg_rain")
    n = daily.count()
    # Rows of a date stay together, so that sums need few further shuffles.
    own = spread(daily, n, "date").groupBy("date", "seg_id_nat").agg(
        F.max("seg_rain").alias("rain"))
    own = own.join(tree_nodes(reaches, looped), "seg_id_nat", "left").withColumn("node", F.coalesce("node", "seg_id_nat"))
    own = cut_lineage(own)
    sums = spread(own.where("rain IS NOT NULL"), n, "date").groupBy("date", "node").agg(
        F.sum("rain").alias("total"), F.count("rain").alias("n_present"))
    catchment = cut_lineage(sum_upstream(sums, ["total", "n_present"], doubled_links(reaches, looped), "date", n))
    return spread(own, n, "date", "node").join(spread(catchment, n, "date", "node"), ["date", "node"], "left").select(
        "seg_id_nat", "date", F.coalesce("n_present", F.lit(0)).cast("bigint").alias("n_present"),
        (F.col("total") / F.col("n_present")).alias("rain_mean"))


def gauge_to_gauge_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gauged segment's discharge against that of the next gauged segment downstream."""
    t = Tables(spark, base_dir)
    flow = t.flow_obs()
    gauged = flow.where(F.col("seg_id_nat").isNotNull()).select("seg_id_nat").distinct()
    pairs = cut_lineage(next_below(t.reaches(), gauged).join(gauged, "seg_id_nat", "left_semi"))
    daily = segment_day_discharge_from(flow).where(F.col("discharge_cms").isNotNull())
    upper = daily.select("seg_id_nat", "date", F.col("discharge_cms").alias("upper"))
    lower = daily.select(F.col("seg_id_nat").alias("stop"), "date", F.col("discharge_cms").alias("lower"))
    both = upper.join(pairs, "seg_id_nat").join(lower, ["stop", "date"]).groupBy("seg_id_nat").agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("lower") < F.col("upper")).alias("n_lower"),
        F.try_divide(F.sum("lower"), F.sum("upper")).alias("flow_ratio"))
    return pairs.join(both, "seg_id_nat", "left").select(
        "seg_id_nat", F.col("stop").alias("next_gauge_seg"), F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
        F.coalesce("n_lower", F.lit(0)).cast("bigint").alias("n_lower"), "flow_ratio")


def with_known_segments(rows: DataFrame) -> DataFrame:
    """``rows`` with null segments filled from their site's other rows, if those name just one.

    Column ``recovered`` tells which rows were filled.
    """
    sites = rows.groupBy("site_id").agg(F.min("seg_id_nat").alias("known"), F.max("seg_id_nat").alias("other"))
    sites = sites.where("known = other").select("site_id", "known")
    return rows.join(sites, "site_id", "left").withColumns({
        "recovered": F.col("seg_id_nat").isNull() & F.col("known").isNotNull(),
        "seg_id_nat": F.coalesce("seg_id_nat", "known"),
    }).drop("known")


def recovered_observation_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """All observation rows, those without a segment given the one that their site is known to be on."""
    t = Tables(spark, base_dir)
    parts = [
        with_known_segments(rows).select(
            F.lit(name).alias("source"), "site_id", "date", "seg_id_nat", F.col(value).alias("value"), "recovered")
        for name, rows, value in (("temp_obs", t.temp_obs(), "mean_temp_c"), ("flow_obs", t.flow_obs(), "discharge_cms"))]
    return parts[0].unionByName(parts[1])


def inflow_from_upstream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discharge and mixed temperature of the water that each segment gets from those directly above it."""
    t = Tables(spark, base_dir)
    feeders = t.reaches().where("to_seg_id != seg_id_nat").select(F.col("seg_id_nat").alias("feeder"), F.col("to_seg_id").alias("seg_id_nat"))
    known = feeders.groupBy("seg_id_nat").agg(F.count(F.lit(1)).alias("n_known"))
    days = t.model_daily().dropDuplicates(["seg_id_nat", "date"])
    flow, water = F.col("seg_outflow"), F.col("seg_tave_water")
    above = days.where((flow >= 0) & (flow < float("inf")) & water.between(-50.0, 50.0)).select(
        F.col("seg_id_nat").alias("feeder"), "date", flow.alias("flow"), water.alias("water"))
    mixed = above.join(feeders, "feeder").groupBy("seg_id_nat", "date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("flow").alias("inflow_cms"),
        # Water from one feeder keeps its temperature to the last digit.
        F.when(F.count_if(F.col("flow") > 0) == 1, F.max(F.when(F.col("flow") > 0, F.col("water"))))
        .otherwise(F.try_divide(F.sum(F.col("flow") * F.col("water")), F.sum("flow"))).alias("inflow_temp_c"))
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return days.join(known, "seg_id_nat").join(mixed, ["seg_id_nat", "date"], "left").select(
        "seg_id_nat", "date", n.alias("n_feeders"), (F.col("n_known") - n).alias("n_missing"), "inflow_cms", "inflow_temp_c",
        mask_range("seg_tave_upstream", -10.0, 50.0).alias("delivered_temp_c"))
