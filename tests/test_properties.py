"""Properties: masking is idempotent and keeps rows; a dense grid is segments x dates."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivergrid.functions.columns import mask_range
from rivergrid.operators.grid import densify

values = st.lists(st.one_of(st.none(), st.floats(-100, 100, allow_nan=False)), min_size=1, max_size=30)


@settings(max_examples=10, deadline=None)
@given(values)
def test_mask_is_idempotent(spark, vals):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v double")
    once = df.withColumn("v", mask_range("v", -50.0, 50.0))
    twice = once.withColumn("v", mask_range("v", -50.0, 50.0))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == len(vals)
    kept = [v for v in vals if v is not None and -50 <= v <= 50]
    assert sorted(r.v for r in once.collect() if r.v is not None) == sorted(kept)


keys = st.sets(st.tuples(st.integers(1, 6), st.integers(1, 9)), min_size=1, max_size=25)


@settings(max_examples=10, deadline=None)
@given(keys)
def test_dense_grid_is_product_of_axes(spark, cells):
    rows = [(s, dt.datetime(2020, 1, d), float(s * d)) for s, d in cells]
    panel = spark.createDataFrame(rows, "seg_id_nat bigint, date timestamp_ntz, v double")
    members = spark.createDataFrame([("odd", 1.0, 0), ("odd", 3.0, 1), ("odd", 5.0, 2)],
                                    "subset string, seg_id_nat double, pos bigint")
    grid = densify(panel, members, segs_per_bucket=2)
    segs = {s for s, _ in cells}
    days = {d for _, d in cells}
    full = grid.where(F.col("subset") == "full")
    assert full.count() == len(segs) * len(days)
    assert full.where(F.col("v").isNotNull()).count() == len(cells)
    odd = [(s, d) for s, d in cells if s % 2 == 1]
    if odd:
        n = len({s for s, _ in odd}) * len({d for _, d in odd})
        assert grid.where(F.col("subset") == "odd").count() == n
