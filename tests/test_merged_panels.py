"""Merged observation panels on invented rows: which keys stay, and that repeated keys don't multiply."""

from datetime import datetime, timedelta

from rivergrid.operators.combine import merge_outer, merge_unique
from rivergrid.operators.keys import split_quarantine
from rivergrid.plans.panels import run_observation_grids_job

DAY = datetime(2012, 1, 1)


def inputs(spark):
    days = [DAY + timedelta(i) for i in range(4)]
    left = [(s, d, float(i)) for i, (s, d) in enumerate([(1, days[0]), (1, days[1]), (1, days[1]), (2, days[0]), (None, days[0]), (3, None), (4, days[2])])]
    right = [(s, d, float(i)) for i, (s, d) in enumerate([(1, days[0]), (1, days[1]), (2, days[0]), (2, days[0]), (None, days[0]), (5, days[3])])]
    return (spark.createDataFrame(left, "seg_id_nat long, date timestamp_ntz, v double"),
            spark.createDataFrame(right, "seg_id_nat long, date timestamp_ntz, v double"))


def test_unique_keys_equal_those_of_the_full_merge(spark):
    left, right = inputs(spark)
    want, _ = split_quarantine(merge_outer([left, right]))
    got = merge_unique(left, right)
    assert got.columns == want.columns == ["seg_id_nat", "date", "v_x", "v_y"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_no_join_pairs_rows_on_the_way_to_the_grid(spark):
    plan = merge_unique(*inputs(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_single_variable_grids_keep_their_own_keys(spark, tmp_path):
    """A segment-day with two gauges has no place in the merged grid, but its temperature stays."""
    obs = [(1, "s", DAY, 4.0), (2, "s", DAY, None)]
    spark.createDataFrame(obs, "seg_id_nat long, site_id string, date timestamp_ntz, mean_temp_c double").selectExpr(
        "*", "cast(null as double) min_temp_c", "cast(null as double) max_temp_c").write.parquet(str(tmp_path / "in/temp_obs.parquet"))
    flow = [(1, "g", DAY, 1.0), (1, "h", DAY, 2.0)]
    spark.createDataFrame(flow, "seg_id_nat long, site_id string, date timestamp_ntz, discharge_cms double").write.parquet(str(tmp_path / "in/flow_obs.parquet"))
    spark.createDataFrame([("a", 1.0, 0)], "subset string, seg_id_nat double, pos long").write.parquet(str(tmp_path / "in/subset_members.parquet"))
    paths = run_observation_grids_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted((r.seg_id_nat, r.temp_c) for r in spark.read.parquet(paths["temp_c"]).collect()) == [(1, [4.0]), (2, [None])]
    assert spark.read.parquet(paths["discharge_cms"]).count() == 0
