"""Panels and matrices from CSV files, on invented rows."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivergrid.plans.deliveries import read_subset_lists, run_delivery
from rivergrid.plans.distances import bundle_delivered_matrices
from rivergrid.plans.panels import read_grids
from rivergrid.sources.matrices import read_matrix_files

RULES = {
    "subsetDict": {"low": "low.csv", "none": "none.csv"},
    "qaDict": {"seg_tave_gw": {"min": 0, "max": 50, "na_action": "mean", "na_by": []}, "discharge_cms": {"min": 0, "max": False, "na_action": False}},
    "aggDict": {"seg_width": {"agg_level": "seg_id_nat", "agg_function": "mean"}},
    "segsToExclude": [3],
    "suffix": "no3",
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "rules.yml").write_text(json.dumps(RULES))
    (tmp_path / "low.csv").write_text(",seg_id_nat\n0,2.0\n1,2.0\n2,3.0\n")
    (tmp_path / "none.csv").write_text('"seg_id_nat"\n9\n')
    (tmp_path / "model.csv").write_text(
        ",seg_id_nat,time,seg_tave_gw,seg_width\n0,1.0,2012-01-01,4.0,1.5\n1,1.0,2012-01-02,-1.0,2.5\n2,2.0,2012-01-01,8.0,NA\n"
        "3,3.0,2012-01-01,40.0,1.0\n4,2.0,2012-01-03,1.0,7.0\n5,2.0,2012-01-03,1.0,7.0\n")
    (tmp_path / "temp.csv").write_text("seg_id_nat,site_id,date,mean_temp_c\n1.0,a,2012-01-01,5.5\n2.0,b,2012-01-01,6.5\n2.0,c,2012-01-01,7.5\n")
    (tmp_path / "flow.csv").write_text("seg_id_nat,site_id,date,discharge_cms\n1.0,g,2012-01-01,-2.0\n1.0,g,2012-01-02,3.0\n")
    return tmp_path


def test_panels_follow_the_rule_file(spark, folder):
    files = {"model_daily": f"{folder}/model.csv", "temp_obs": f"{folder}/temp.csv", "flow_obs": f"{folder}/flow.csv"}
    report = {(r.panel, r.subset, r.variable): tuple(r)[3:] for r in run_delivery(spark, files, f"{folder}/rules.yml", f"{folder}/out").collect()}
    assert report["model_daily", "full", "seg_tave_gw"] == ("model_daily_full_no3", 2, 2, 3, 4.0, 8.0, 6.0)
    assert report["model_daily", "low", "seg_width_mean"] == ("model_daily_low_no3", 1, 1, 0, None, None, None)
    assert report["model_daily", "none", "seg_width"] == ("model_daily_none_no3", 0, 0, 0, None, None, None)
    assert report["flow_obs", "full", "discharge_cms"] == ("flow_obs_full_no3", 1, 2, 1, 3.0, 3.0, 3.0)
    assert report["combined_obs", "full", "mean_temp_c"] == ("combined_obs_full_no3", 1, 2, 1, 5.5, 5.5, 5.5)
    assert {k[0] for k in report} == {"model_daily", "temp_obs", "flow_obs", "combined_obs"} and len(report) == 3 * (3 + 1 + 1 + 2)
    grid = read_grids(spark, f"{folder}/out/model_daily_no3_grid").where("subset = 'full'")
    assert sorted((r.seg_id_nat, r.date.day, r.seg_tave_gw) for r in grid.collect()) == [(1, 1, 4.0), (1, 2, 6.0), (2, 1, 8.0), (2, 2, None)]
    set_aside = spark.read.parquet(f"{folder}/out/combined_obs_no3_quarantine").collect()
    assert sorted((r.source, r.site_id, r.reason, r.n_merged_rows) for r in set_aside) == [("temp_obs", s, "repeated_key", 1) for s in "bc"]


@pytest.mark.parametrize("file", ["model.csv", "low.csv"])
def test_fractional_ids_fail_by_name(spark, folder, file):
    (folder / file).write_text((folder / file).read_text().replace("2.0", "2.5", 1))
    with pytest.raises(Exception, match="is not a whole number: 2.5"):
        run_delivery(spark, {"model_daily": f"{folder}/model.csv"}, f"{folder}/rules.yml", f"{folder}/out").collect()


def test_subset_lists_keep_their_order(spark, folder):
    lists = read_subset_lists(spark, {"a": f"{folder}/low.csv", "b": f"{folder}/low.csv"})
    assert sorted(tuple(r) for r in lists.collect()) == [(s, i, p) for s in "ab" for i, p in ((2.0, 0), (2.0, 1), (3.0, 2))]
    assert read_subset_lists(spark, {}).count() == 0


def test_very_wide_matrix(spark, tmp_path):
    n = 25_000
    ids = np.arange(n) + 10
    (tmp_path / "m.csv").write_text("\n".join(["from," + ",".join(map(str, ids)), *(f"{i}.0," + ",".join(map(str, ids - i)) for i in (11, 10))]))
    headers, cells = read_matrix_files(spark, str(tmp_path / "m.csv"), F.lit("m"))
    assert headers.count() == n and cells.count() == 2 * n
    assert cells.where("distance_m != to_seg - from_seg").count() == 0


def test_matrix_bundles(spark, tmp_path):
    (tmp_path / "m.csv").write_text("from,2,1,3,4\n4,,,1.0,0\n1,-5.5,0,1.0,inf\n3,1,1,0,1\n2,-0.0,5.5,1.0,-inf\n")
    members = spark.createDataFrame([("s", 4.0, 0), ("s", 1.0, 1), ("s", 4.0, 2), ("s", 8.0, 3)], "subset string, seg_id_nat double, pos long")
    for _ in range(2):
        cells = bundle_delivered_matrices(spark, str(tmp_path / "m.csv"), F.lit("m"), members, str(tmp_path / "out"), exclude=(3,)).collect()
    inf = math.inf
    found = {(c.subset, c.from_seg, c.to_seg): (c.row_pos, c.col_pos, c.downstream, c.upstream, c.updown) for c in cells}
    assert len(found) == len(cells) == 9 + 4
    assert found["full", 1, 2] == (1, 0, inf, 5.5, -5.5)
    assert found["full", 2, 1] == (0, 1, 5.5, inf, 5.5)
    assert found["full", 2, 4] == (0, 2, inf, inf, -inf)
    assert found["s", 4, 1] == (0, 1, None, None, None)
    assert found["s", 1, 4] == (1, 0, inf, inf, inf)
    assert str(found["full", 2, 2][2:4]) == "(0.0, 0.0)"


@pytest.mark.parametrize("text, error", [("from,1,2.5\n1,0,0\n", "matrix column is not a whole number: 2.5"),
                                         ("from,1,2\n1.5,0,0\n", "matrix row is not a whole number: 1.5"),
                                         ("from,1,2\n1,0\n", "has a line of 2 fields instead of 3")])
def test_broken_matrices_fail(spark, tmp_path, text, error):
    (tmp_path / "m.csv").write_text(text)
    with pytest.raises(Exception, match=error):
        read_matrix_files(spark, str(tmp_path / "m.csv"), F.lit("m"))[1].collect()
