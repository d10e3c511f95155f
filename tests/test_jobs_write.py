"""Writing jobs produce their outputs, overwrite on rerun, and read back to the lazy results."""

import os
import tempfile

import pytest

from conftest import data_dir, spark_rows
from rivergrid.operators.grid import densify
from rivergrid.plans import distances, panels
from rivergrid.plans.observations import aggregated_combined_frame, aggregated_combined_panel
from rivergrid.sources.tables import Tables


def test_panel_job_writes_everything(spark):
    d = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="rivergrid-job-")
    panel = panels.model_panel(spark, d)
    members = Tables(spark, d).subset_members()
    for _ in range(2):
        paths = panels.run_panel_job(panel, members, out)
    grid = spark.read.parquet(paths["grid"])
    lazy = panels.model_panel_build(spark, d)
    assert grid.count() == lazy.count()
    assert set(r.subset for r in grid.select("subset").distinct().collect()) == set(
        r.subset for r in lazy.select("subset").distinct().collect())
    log = spark.read.text(paths["log"]).collect()
    text = "\n".join(r.value for r in log)
    assert text.startswith(f"model, {spark.read.parquet(paths['panel']).count()} segment-days\n")
    assert "\nseg_tave_gw: 100.0% filled, from " in text
    assert os.path.basename(paths["log"]).startswith("log_model_")
    assert spark.read.parquet(paths["quarantine"]).count() == panels.model_panel_quarantine(spark, d).count()


def test_distance_bundles_are_square(spark):
    d = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="rivergrid-mat-")
    t = Tables(spark, d)
    path = distances.write_distance_bundles(t.reach_distances(), t.subset_members(), out)
    rows = spark.read.parquet(path).collect()
    by_subset = {}
    for r in rows:
        by_subset.setdefault(r.subset, []).append(r)
    for subset, rs in by_subset.items():
        n = len(rs)
        assert sorted(r.row_pos for r in rs) == list(range(n))
        assert all(len(r.updown) == n and len(r.downstream) == n for r in rs)


def test_observation_grids_job(spark):
    d = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="rivergrid-obs-")
    paths = panels.run_observation_grids_job(spark, d, out)
    packed = spark.read.parquet(paths["grid"])
    assert {"subset", "seg_id_nat", "chunk", "dates", "temp_c", "discharge_cms"} <= set(packed.columns)
    row = packed.first()
    assert len(row.dates) == len(row.temp_c) == len(row.discharge_cms)
    assert spark.read.parquet(paths["temp_c"]).count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_written_temperature_grids_read_back_to_the_lazy_grid(spark, folder):
    from conftest import assert_same, duck_views
    from rivergrid.plans import reference_sql

    d = data_dir(folder)
    back = panels.temperature_panel_written_grids(spark, d)
    assert back.columns == panels.temperature_panel_build(spark, d).columns
    assert dict(back.dtypes)["subset"] == "string"
    assert_same(back, duck_views(d), reference_sql.load("temperature_panel_build"))


def test_numeric_looking_subset_names_stay_text(spark):
    out = tempfile.mkdtemp(prefix="rivergrid-grids-")
    rows = [("007", 1, 2.0), ("full", 1, 3.0)]
    spark.createDataFrame(rows, "subset string, seg_id_nat bigint, v double") \
        .write.mode("overwrite").partitionBy("subset").parquet(out + "/g")
    got = panels.read_grids(spark, out + "/g")
    assert got.columns == ["subset", "seg_id_nat", "v"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(rows)


def test_aggregated_panel_writes_its_grids(spark, tmp_path):
    d = data_dir("odd")
    frame = aggregated_combined_frame(spark, d)
    got = aggregated_combined_panel(spark, d, str(tmp_path))
    want = densify(frame, Tables(spark, d).subset_members())
    assert spark_rows(got) == spark_rows(want)
    assert {p.name.split("_2")[0] for p in tmp_path.iterdir()} == {
        "aggregated_combined_quarantine", "aggregated_combined_panel", "aggregated_combined_grid", "log_aggregated_combined"}
