"""Predictions of held-out temperatures, and values taken from the nearest observed segment."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from rivergrid.plans.training import _usable_temperatures, holdout_temperature_prediction, nearest_values, predict_held_out
from rivergrid.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_predictions_beat_the_model_output(spark, folder):
    d = data_dir(folder)
    out = holdout_temperature_prediction(spark, d)
    assert out.where("predicted_c IS NULL OR isnan(predicted_c)").isEmpty()
    assert out.count() == out.select("site_id", "date").distinct().count() > 1000
    water = Tables(spark, d).model_daily().where("seg_tave_water BETWEEN -50 AND 50").groupBy("seg_id_nat", "date").agg(F.max("seg_tave_water").alias("w"))
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("observed_c")) ** 2))
    ours, plain = out.join(water, ["seg_id_nat", "date"]).agg(error("predicted_c"), error("w")).first()
    assert ours <= 0.55 * plain


def test_held_out_temperatures_are_never_learned_from(spark):
    t = Tables(spark, data_dir("sf0.01"))
    rows = _usable_temperatures(t)
    other = rows.withColumn("mean_temp_c", F.when(F.col("in_time_holdout") | F.col("in_space_holdout"), 1.0).otherwise(F.col("mean_temp_c")))
    total = lambda df: predict_held_out(df, t.model_daily()).agg(F.sum("predicted_c"), F.sum(F.col("predicted_c") ** 2)).first()
    assert tuple(total(rows)) == pytest.approx(tuple(total(other)))


def test_temperatures_are_shuffled_once_per_segment_and_date(spark):
    rows = spark.createDataFrame([(1, dt.datetime(2012, 1, 1), "a", 5.0), (1, dt.datetime(2012, 1, 1), "a", 5.0), (1, dt.datetime(2012, 1, 1), "b", 8.0)],
                                 "seg_id_nat long, date timestamp_ntz, site_id string, mean_temp_c double")
    means = _usable_temperatures(SimpleNamespace(temp_obs=lambda: rows)).groupBy("seg_id_nat", "date").agg(F.avg("mean_temp_c").alias("mean"))
    assert means._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [r["mean"] for r in means.collect()] == [6.5]


def test_nothing_to_learn_from(spark):
    t = Tables(spark, data_dir("sf0.01"))
    rows = _usable_temperatures(t).where("in_time_holdout")
    assert predict_held_out(rows, t.model_daily()).where("predicted_c IS NOT NULL").isEmpty()


def test_distant_neighbours_are_found_in_later_rounds(spark):
    # A line of 40 segments one metre apart; only the last has a value on day 2, and none is linked to segment 99.
    first, second = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    observed = spark.createDataFrame([(s, first, float(s)) for s in range(0, 40, 5)] + [(39, second, 39.0)], "seg_id_nat long, date timestamp_ntz, v double")
    distances = spark.createDataFrame([(a, b, float(b - a)) for a in range(40) for b in range(40)], "from_seg long, to_seg long, distance_m double")
    cells = spark.createDataFrame([(s, d) for s in (0, 7, 39, 99) for d in (first, second)], "seg_id_nat long, date timestamp_ntz")
    got = {(r.seg_id_nat, r.date.day): (r.v, r.source_seg, r.distance_m) for r in nearest_values(cells, observed, distances, "v", first=1).collect()}
    assert got == {(0, 1): (0.0, 0, 0.0), (7, 1): (5.0, 5, 2.0), (39, 1): (35.0, 35, 4.0), (99, 1): (None, None, None),
                   (0, 2): (39.0, 39, 39.0), (7, 2): (39.0, 39, 32.0), (39, 2): (39.0, 39, 0.0), (99, 2): (None, None, None)}
