"""Streaming jobs over small invented deliveries: rows that move between tables, late rows,
deliveries without unusable rows, and restarts."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rivergrid.sources.tables import FLOW_OBS, MODEL_DAILY, TEMP_OBS
from rivergrid.streaming import jobs, upsert
from rivergrid.streaming.upsert import MonthStore

D1, D2, D3 = datetime(2012, 1, 5), datetime(2012, 2, 5), datetime(2012, 2, 6)


@pytest.fixture
def stream(spark, tmp_path):
    """Deliver rows as a file and run a job on what is new; returns its rows as tuples."""
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")

    def run(job, schema, rows=None):
        if rows is not None:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        return job(spark, landing, root)

    return run


def temp(seg, site, date, value):
    return (seg, None, site, date, value, None, None, False, False, False)


def test_repeated_key_leaves_the_panel(spark, stream, tmp_path):
    panel = stream(jobs.temperature_panel_stream, TEMP_OBS, [temp(1, "a", D1, 4.0), temp(1, "a", D2, 5.0), temp(None, "c", None, 1.0)])
    assert sorted(tuple(r) for r in panel.collect()) == [(1, D1, 4.0), (1, D2, 5.0)]
    panel = stream(jobs.temperature_panel_stream, TEMP_OBS, [temp(1, "b", D1, 6.0)])
    assert [tuple(r) for r in panel.collect()] == [(1, D2, 5.0)]
    quarantine = spark.read.parquet(str(tmp_path / "state" / "quarantine")).where("not __marker")
    assert sorted(r.site_id for r in quarantine.collect()) == ["a", "b", "c"]
    assert not any((tmp_path / "state" / "_staging").iterdir())


@pytest.fixture
def staged(monkeypatch):
    """The optimized plans of what jobs stage, as text."""
    plans, stage = [], MonthStore.stage

    def noted(self, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stage(self, df)

    monkeypatch.setattr(MonthStore, "stage", noted)
    return plans


def test_temperature_keys_are_counted_once_a_batch(spark, stream, staged, tmp_path):
    rows = [temp(1, "a", D1, 4.0), temp(1, "a", D1, 4.0), temp(None, "b", D2, 1.0), temp(None, "c", D2, None), temp(2, "d", None, 2.0),
            temp(2, "e", D3, float("nan")), temp(1003, "f", D3, 3.0)]
    panel = stream(jobs.temperature_panel_stream, TEMP_OBS, rows)
    assert [plan.count("Window [") for plan in staged] == [1]
    assert [tuple(r) for r in panel.collect()] == [(2, D3, None)]
    quarantine = spark.read.parquet(str(tmp_path / "state" / "quarantine")).where("not __marker")
    assert sorted((r.site_id, r.reason, r.n_key_rows) for r in quarantine.collect()) == [
        ("a", "repeated_key", 2), ("a", "repeated_key", 2), ("b", "null_key", 2), ("c", "null_key", 2), ("d", "null_key", 1)]


def test_copies_count_once_over_deliveries(stream):
    job = jobs.segment_day_temperature_stream
    stream(job, TEMP_OBS, [temp(1, "a", D1, 4.0)])
    again = stream(job, TEMP_OBS, [temp(1, "a", D1, 4.0), temp(1, "b", D1, 6.0)]).collect()
    assert len(again) == 1 and again[0].mean_temp_c == 5.0
    assert stream(job, TEMP_OBS).collect() == again


def test_segment_days_are_written_from_one_scan(spark, stream, monkeypatch):
    plans, overwrite = [], upsert.overwrite_months

    def noted(df, path, *within, **how):
        if path.endswith("/segment_day"):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        overwrite(df, path, *within, **how)

    monkeypatch.setattr(upsert, "overwrite_months", noted)
    rows = [temp(1, "a", D1, 4.0), temp(None, "b", D2, 5.0), temp(2, "c", None, float("nan")), temp(2, "c", None, float("nan"))]
    got = stream(jobs.segment_day_temperature_stream, TEMP_OBS, rows)
    assert [plan.count("Relation [") for plan in plans] == [1]
    assert {(r.seg_id_nat, r.date, r.mean_temp_c, r.n_rows) for r in got.collect()} == {(1, D1, 4.0, 1), (2, None, None, 1)}


def test_daily_counts_keep_undated_rows(stream):
    job = jobs.flow_daily_stream_counts
    stream(job, FLOW_OBS, [(1, "g", None, 1.0), (1, "g", D1, 1.0)])
    got = stream(job, FLOW_OBS, [(2, "h", None, None), (2, "h", D3, float("nan"))])
    assert {tuple(r) for r in got.collect()} == {(None, 2, 2, 1), (D1, 1, 1, 1), (D3, 1, 1, 0)}


def test_delivery_of_valid_rows_only(stream):
    got = stream(jobs.flow_stream_validation, FLOW_OBS, [(1, "g", D1, 1.0)])
    assert [(r.accepted, r.reason) for r in got.collect()] == [(True, None)]
    got = stream(jobs.flow_stream_validation, FLOW_OBS, [(None, "g", D1, 1.0), (2, "g", D1, -1.0)])
    assert sorted(str(r.reason) for r in got.collect()) == ["None", "negative", "no_segment"]


def test_redelivered_gauge_rows_replace_stored_ones(stream):
    stream(jobs.flow_table_upsert, FLOW_OBS, [(1, "g", D2, 1.0), (1, "g", D3, 2.0)])
    got = stream(jobs.flow_table_upsert, FLOW_OBS, [(1, "g", D3, 9.0)])
    assert sorted((r.date, r.discharge_cms) for r in got.collect()) == [(D2, 1.0), (D3, 9.0)]


def test_model_panel_in_any_order(spark, stream):
    row = lambda seg, day, gw, width: (seg, day, 1.0, 0.0, 1.0, gw, 5.0, 5.0, width)
    first, second = [row(1, D3, None, 2.0), row(2, D1, 4.0, 3.0)], [row(1, D1, 8.0, 4.0), row(2, D1, 4.0, 3.0)]
    stream(jobs.model_panel_stream, MODEL_DAILY, first)
    got = stream(jobs.model_panel_stream, MODEL_DAILY, second).select("seg_id_nat", "date", "seg_tave_gw", "seg_width_mean")
    # Segment 2's only row was delivered twice; the gap is filled by what is left.
    assert sorted(tuple(r) for r in got.collect()) == [(1, D1, 8.0, 3.0), (1, D3, 8.0, 3.0)]


def test_model_keys_are_counted_once_a_batch(spark, stream, staged, tmp_path):
    row = lambda seg, day, gw: (seg, day, 1.0, 0.0, 1.0, gw, 5.0, 5.0, 2.0)
    rows = [row(1, D1, 4.0), row(2, D1, None), row(2, D2, 1.0), row(2, D2, 1.0), row(None, D3, 9.0), row(1003, D3, 9.0)]
    panel = stream(jobs.model_panel_stream, MODEL_DAILY, rows).select("seg_id_nat", "date", "seg_tave_gw")
    assert [plan.count("Window [") for plan in staged] == [1]
    assert sorted(tuple(r) for r in panel.collect()) == [(1, D1, 4.0), (2, D1, 4.0)]
    quarantine = spark.read.parquet(str(tmp_path / "state" / "checked")).where("reason is not null")
    assert sorted((r.reason, r.seg_id_nat, r.n_key_rows) for r in quarantine.collect()) == [
        ("null_key", None, 1), ("repeated_key", 2, 2), ("repeated_key", 2, 2)]


def test_empty_delivery(stream):
    assert stream(jobs.temperature_panel_stream, TEMP_OBS, []).count() == 0


@pytest.mark.parametrize("job", [jobs.segment_day_temperature_stream, jobs.temperature_panel_stream])
def test_stored_rows_are_not_written_again(stream, tmp_path, job):
    files = lambda: {str(p): p.stat().st_mtime_ns for p in (tmp_path / "state" / "rows").rglob("*.parquet")}
    stream(job, TEMP_OBS, [temp(1, "a", D1, 4.0)])
    first = files()
    stream(job, TEMP_OBS, [temp(1, "b", D1, 6.0)])
    assert first and first.items() < files().items()
