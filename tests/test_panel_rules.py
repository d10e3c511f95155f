"""Hand-worked panel cases: range checks, fills, aggregates, quarantine, subsets and grids."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivergrid.operators.combine import merge_outer, normalise
from rivergrid.operators.grid import densify, grid_sizes
from rivergrid.plans.panels import prepare
from rivergrid.spec import PanelSpec, QaRule, standard_spec

NAN = float("nan")


def d(day):
    return dt.datetime(2020, 1, day)


MODEL_ROWS = [
    (2005, d(1), 10.0, 8.0, 4.0, 2.0),
    (2005, d(2), -99.0, -1.0, 60.0, 4.0),
    (2005, d(4), 50.0, 0.0, None, 6.0),
    (2006, d(1), -60.0, 16.0, -11.0, 10.0),
    (2006, d(2), 51.0, NAN, 7.0, None),
    (2100, d(1), -50.0, 12.0, 8.0, None),
    (3558, d(1), 20.0, 40.0, 40.0, 99.0),
]
SCHEMA = "seg_id_nat bigint, time timestamp_ntz, seg_tave_water double, seg_tave_gw double, seg_tave_upstream double, seg_width double"


@pytest.fixture(scope="module")
def model(spark):
    return spark.createDataFrame(MODEL_ROWS, SCHEMA)


def test_rules_fill_and_aggregate(spark, model):
    p = prepare(model, standard_spec("model", exclude=(3558,)))
    got = {(r.seg_id_nat, r.date.day): tuple(r)[2:] for r in p.clean.collect()}
    assert got == {
        (2005, 1): (10.0, 8.0, 4.0, 2.0, 4.0),
        (2005, 2): (None, 9.0, 7.0, 4.0, 4.0),
        (2005, 4): (50.0, 0.0, None, 6.0, 4.0),
        (2006, 1): (None, 16.0, 6.0, 10.0, 10.0),
        (2006, 2): (None, 9.0, 7.0, None, 10.0),
        (2100, 1): (-50.0, 12.0, 8.0, None, None),
    }
    assert p.quarantine.count() == 0


def test_dense_grid_keeps_calendar_gaps_and_whole_table_fills(spark, model):
    clean = prepare(model, standard_spec("m", exclude=(3558,))).clean
    members = spark.createDataFrame([("only2006", 2006.0, 0), ("only2006", 2006.0, 1), ("only2006", 9999.0, 2)],
                                    "subset string, seg_id_nat double, pos bigint")
    grid = densify(clean, members)
    full = grid.where("subset = 'full'")
    assert full.count() == 9
    assert full.where(F.col("date") == d(3)).count() == 0
    assert full.where(F.col("seg_tave_gw").isNull()).count() == 3
    sub = {(r.date.day): (r.seg_tave_gw, r.seg_tave_upstream) for r in grid.where("subset = 'only2006'").collect()}
    assert sub == {1: (16.0, 6.0), 2: (9.0, 7.0)}
    sizes = {r.subset: tuple(r)[1:] for r in grid_sizes(clean, members).collect()}
    assert sizes["full"] == (3, 3, 9, 6) and sizes["only2006"] == (1, 2, 2, 2)


def test_bound_zero_is_active_and_bounds_inclusive(spark):
    df = spark.createDataFrame([(1, d(1), -0.5), (1, d(2), 0.0), (1, d(3), 7.0)],
                               "seg_id_nat bigint, date timestamp_ntz, discharge_cms double")
    spec = PanelSpec("f", qa=(QaRule("discharge_cms", 0.0, None),))
    vals = sorted((r.date.day, r.discharge_cms) for r in prepare(df, spec).clean.collect())
    assert vals == [(1, None), (2, 0.0), (3, 7.0)]


def test_repeated_and_null_keys_are_quarantined(spark):
    df = spark.createDataFrame(
        [(1, d(1), 1.0), (1, d(1), 1.0), (None, d(1), 2.0), (None, d(1), 3.0), (2, d(1), 4.0)],
        "seg_id_nat bigint, date timestamp_ntz, v double")
    p = prepare(df, PanelSpec("x"))
    assert [tuple(r) for r in p.clean.collect()] == [(2, d(1), 4.0)]
    q = sorted((r.seg_id_nat or 0, r.reason, r.n_key_rows) for r in p.quarantine.collect())
    assert q == [(0, "null_key", 2), (0, "null_key", 2), (1, "repeated_key", 2), (1, "repeated_key", 2)]


def test_merge_matches_null_keys_and_suffixes_clashes(spark):
    a = spark.createDataFrame([(None, d(1), 1.0, "a"), (5, d(1), 2.0, "b")], "seg_id_nat bigint, date timestamp_ntz, t double, site_id string")
    b = spark.createDataFrame([(None, d(1), 9.0, "c"), (6, d(2), 3.0, "d")], "seg_id_nat bigint, date timestamp_ntz, q double, site_id string")
    m = merge_outer([a, b])
    assert "site_id_x" in m.columns and "site_id_y" in m.columns
    rows = sorted((r.seg_id_nat or 0, r.t, r.q) for r in m.collect())
    assert rows == [(0, 1.0, 9.0), (5, 2.0, None), (6, None, 3.0)]
    assert normalise(m).columns == ["seg_id_nat", "date", "t", "site_id_x", "q", "site_id_y"]


def test_grouped_fill_leaves_empty_groups_missing_and_attach_keeps_zero_sum(spark):
    from rivergrid.operators.quality import apply_qa, attach_group_agg

    df = spark.createDataFrame([(1, d(1), None), (1, d(2), None), (2, d(1), 3.0), (2, d(2), None)],
                               "seg_id_nat bigint, date timestamp_ntz, v double")
    filled = apply_qa(df, (QaRule("v", fill="sum", fill_by=("seg_id_nat",)),))
    assert sorted((r.seg_id_nat, r.date.day, r.v) for r in filled.collect()) == [
        (1, 1, None), (1, 2, None), (2, 1, 3.0), (2, 2, 3.0)]
    att = attach_group_agg(df, "v", "sum", "seg_id_nat")
    assert {r.seg_id_nat: r.v_sum for r in att.collect()} == {1: 0.0, 2: 3.0}


def test_no_value_is_moved_to_find_its_cell(spark):
    panel = spark.createDataFrame([(1, 1, 5.0), (1, 2, 6.0), (2, 2, None)], "seg_id_nat long, date int, v double")
    members = spark.createDataFrame([("s", 2.0, 0)], "subset string, seg_id_nat double, pos long")
    grid = densify(panel, members)
    assert sorted(map(tuple, grid.collect()), key=str) == [("full", 1, 1, 5.0), ("full", 1, 2, 6.0), ("full", 2, 1, None), ("full", 2, 2, None), ("s", 2, 2, None)]
    joins = [line for line in grid._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert joins and not any("date#" in line for line in joins)
