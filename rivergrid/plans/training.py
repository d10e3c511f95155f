"""Tables for training and testing river models: inputs with observed targets, the mark a model must
beat on held-out temperatures, and temperature records whose gaps are filled along the river."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivergrid.functions.columns import mask_range
from rivergrid.operators.grid import axis_product
from rivergrid.plans.panels import model_panel
from rivergrid.session import cut_lineage, scratch_path
from rivergrid.sources.tables import Tables

REACH_ATTRIBUTES = ("seg_length_m", "seg_slope", "seg_elev_m", "seg_width_m")
YEAR_DAYS = 365.25
#: An offset learned from n observations counts n / (n + STEADY).
STEADY = 20.0


def _held_out() -> Column:
    return F.coalesce("in_time_holdout", F.lit(False)) | F.coalesce("in_space_holdout", F.lit(False))


def _usable_temperatures(t: Tables) -> DataFrame:
    """Plausible observed temperatures on a known segment, exact copies once.

    Rows are dealt by segment and date, so grouping them by these moves them no second time.
    """
    usable = t.temp_obs().where(F.col("seg_id_nat").isNotNull() & F.col("mean_temp_c").between(-50.0, 50.0))
    return usable.repartition("seg_id_nat", "date").distinct()


def model_ready_table(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The cleaned model panel with survey attributes, observed discharge, and observed temperatures
    for training apart from those held out.

    The table is written to ``out_path``, overwriting it, or to a new folder under the shared checkpoint
    folder. Observations are reduced to one row per segment and date first, so the panel keeps its rows.
    """
    t, keys = Tables(spark, base_dir), ["seg_id_nat", "date"]
    temperature = _usable_temperatures(t).groupBy(*keys).agg(
        F.avg(F.when(~_held_out(), F.col("mean_temp_c"))).alias("train_temp_c"),
        F.avg(F.when(_held_out(), F.col("mean_temp_c"))).alias("held_out_temp_c"))
    discharge = t.flow_obs().where("discharge_cms >= 0").distinct().groupBy(*keys).agg(F.avg("discharge_cms").alias("discharge_cms"))
    reaches = t.reaches().select("seg_id_nat", *REACH_ATTRIBUTES)
    path = out_path or scratch_path(spark, "model_ready")
    (model_panel(spark, base_dir).clean.join(reaches, "seg_id_nat", "left").join(temperature, keys, "left").join(discharge, keys, "left")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def predict_held_out(observed: DataFrame, model: DataFrame) -> DataFrame:
    """The held-out rows of ``observed`` with ``predicted_c``, learned from its other rows.

    A linear model of modelled water and air temperature and the time of year is fitted first. What it
    misses on average on a segment, and then at a site, is added as far as there are observations to
    tell. Missing model values count as their mean. Without a row to learn from, predictions are NULL.
    """
    angle = F.dayofyear("date") * F.lit(2 * math.pi / YEAR_DAYS)
    inputs = model.groupBy("seg_id_nat", "date").agg(
        F.max(mask_range("seg_tave_water", -50.0, 50.0)).alias("water"), F.max(mask_range("seg_tave_air", -100.0, 100.0)).alias("air"))
    rows = cut_lineage(observed.join(inputs, ["seg_id_nat", "date"], "left").withColumns({
        "held_out": _held_out(), "sin": F.sin(angle), "cos": F.cos(angle)}))
    known = rows.where("NOT held_out")
    if known.isEmpty():
        return rows.where("held_out").withColumn("predicted_c", F.lit(None).cast("double"))
    means = known.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in ("water", "air")]).first()
    ready = VectorAssembler(inputCols=["water", "air", "sin", "cos"], outputCol="features").transform(rows.na.fill(means.asDict()))
    # A little regularisation keeps the fit defined for a handful of rows.
    line = LinearRegression(labelCol="mean_temp_c", predictionCol="line", solver="normal", regParam=1e-4)
    fitted = line.fit(ready.where("NOT held_out")).transform(ready).drop("features")
    return _add_offset(_add_offset(fitted, "seg_id_nat"), "site_id").where("held_out").withColumnRenamed("line", "predicted_c")


def _add_offset(fitted: DataFrame, by: str) -> DataFrame:
    """``line`` moved by what it misses on average in the training rows of the same ``by``."""
    missed = fitted.where("NOT held_out").groupBy(by).agg(
        (F.sum(F.col("mean_temp_c") - F.col("line")) / (F.count(F.lit(1)) + F.lit(STEADY))).alias("missed"))
    return fitted.join(cut_lineage(missed), by, "left").withColumn("line", F.col("line") + F.coalesce("missed", F.lit(0.0))).drop("missed")


def holdout_temperature_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every held-out temperature with a prediction that a river model should beat."""
    t = Tables(spark, base_dir)
    return predict_held_out(_usable_temperatures(t), t.model_daily()).select(
        "site_id", "date", "seg_id_nat", F.col("mean_temp_c").alias("observed_c"), "predicted_c").distinct()


def nearest_values(cells: DataFrame, observed: DataFrame, distances: DataFrame, value: str, first: int = 4) -> DataFrame:
    """``cells`` (segment and date) with the ``value`` of the nearest segment that has one on that date.

    Each segment's neighbours are numbered by distance, ties by id. The nearest ``first`` are tried for
    all cells, and four times as many in every further round for cells still open, so a cell meets few
    more neighbours than it needs. Columns ``source_seg`` and ``distance_m`` name the source.
    """
    sources = observed.select(F.col("seg_id_nat").alias("source_seg"), "date", value)
    own = cells.join(observed, ["seg_id_nat", "date"], "left")
    done = [own.where(F.col(value).isNotNull()).select("seg_id_nat", "date", value, F.col("seg_id_nat").alias("source_seg"), F.lit(0.0).alias("distance_m"))]
    ever = sources.select(F.col("source_seg").alias("to_seg")).distinct()
    away = F.abs("distance_m")
    near = distances.where((F.col("from_seg") != F.col("to_seg")) & (away < float("inf"))).join(ever, "to_seg", "left_semi")
    near = cut_lineage(near.select(
        F.col("from_seg").alias("seg_id_nat"), F.col("to_seg").alias("source_seg"), away.alias("distance_m"),
        F.row_number().over(Window.partitionBy("from_seg").orderBy(away, "to_seg")).alias("nth")))
    most = near.agg(F.max("nth")).first()[0] or 0
    open_cells = cut_lineage(own.where(F.col(value).isNull()).select("seg_id_nat", "date"))
    start, width = 1, first
    while start <= most:
        tried = open_cells.join(near.where(F.col("nth").between(start, start + width - 1)), "seg_id_nat").join(sources, ["source_seg", "date"])
        found = cut_lineage(tried.groupBy("seg_id_nat", "date").agg(
            F.min_by(F.struct(value, "source_seg", "distance_m"), "nth").alias("best")).select("seg_id_nat", "date", "best.*"))
        done.append(found)
        open_cells = cut_lineage(open_cells.join(found, ["seg_id_nat", "date"], "left_anti"))
        start, width = start + width, 4 * width
    out = open_cells
    for part in done:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def temperature_gaps_from_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every surveyed segment on every observed day, with its own temperature or the nearest observed one."""
    t = Tables(spark, base_dir)
    observed = cut_lineage(_usable_temperatures(t).groupBy("seg_id_nat", "date").agg(F.avg("mean_temp_c").alias("temp_c"))
                           .where(F.col("date").isNotNull()))
    axis = lambda df, c: df.select(F.lit("full").alias("subset"), c).distinct()
    cells = axis_product(axis(t.reaches(), "seg_id_nat"), axis(observed, "date")).drop("subset")
    return nearest_values(cells, observed, t.reach_distances(), "temp_c").select("seg_id_nat", "date", "temp_c", "source_seg", "distance_m")
