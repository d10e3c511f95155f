"""Approximate summaries stay inside their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from conftest import data_dir
from rivergrid.plans import sketches
from rivergrid.sources.tables import Tables


def test_sites_per_segment_within_bound(spark):
    d = data_dir("sf0.01")
    got = {r.seg_id_nat: r.n_sites for r in sketches.approx_sites_per_segment(spark, d).collect()}
    exact = {r.seg_id_nat: r.n for r in Tables(spark, d).temp_obs().where("seg_id_nat is not null")
             .groupBy("seg_id_nat").agg(F.count_distinct("site_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_median_rank_within_bound(spark):
    d = data_dir("sf0.01")
    got = {r.seg_id_nat: r.median_temp_c for r in sketches.segment_median_temperature_approx(spark, d).collect()}
    temp = Tables(spark, d).temp_obs().where("seg_id_nat is not null and mean_temp_c is not null").toPandas()
    for seg, vals in temp.groupby("seg_id_nat")["mean_temp_c"]:
        v = sorted(vals)
        n, k = len(v), math.ceil(len(v) / 2)
        lo, hi = v.index(got[seg]) + 1, len(v) - v[::-1].index(got[seg])
        assert lo - 0.01 * n <= k <= hi + 0.01 * n


def test_dimension_sizes_within_bound(spark):
    d = data_dir("sf0.01")
    t = Tables(spark, d)
    got = {r.table_name: r for r in sketches.approx_dimension_sizes(spark, d).collect()}
    for name, df in (("model_daily", t.model_daily()), ("temp_obs", t.temp_obs()), ("flow_obs", t.flow_obs())):
        e = df.agg(F.count_distinct("seg_id_nat").alias("s"), F.count_distinct("date").alias("d"),
                   F.count_distinct("seg_id_nat", "date").alias("k")).first()
        for exact, approx in ((e.s, got[name].n_segments), (e.d, got[name].n_dates), (e.k, got[name].n_keys)):
            assert approx == exact if exact < 100 else abs(approx - exact) <= 0.05 * exact
