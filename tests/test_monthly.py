"""Panels kept by month against panels made from all rows at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck_views, spark_rows
from rivergrid.operators.monthly import MonthlyRules
from rivergrid.operators.quantiles import running_quantiles
from rivergrid.plans import panels, reference_sql
from rivergrid.spec import AggRule, PanelSpec, QaRule, standard_spec
from rivergrid.streaming.monthly_panel import MonthlyPanel

SCHEMA = "seg_id_nat bigint, date timestamp_ntz, seg_tave_gw double, seg_tave_upstream double, seg_width double"


def day(month, d):
    return dt.datetime(2020, month, d)


# Rows made up for the test: gaps, values out of range, a repeated key, an excluded segment and null keys.
FIRST = [
    (1, day(1, 1), 4.0, None, 10.0), (2, day(1, 1), None, 6.0, 20.0), (1, day(1, 2), 99.0, 7.0, None),
    (1, day(2, 1), 8.0, -20.0, 12.0), (2, day(2, 1), 6.0, 3.0, None), (3, day(2, 1), 1.0, 1.0, 1.0), (3, day(2, 1), 1.0, 1.0, 1.0),
    (None, day(2, 2), 5.0, 5.0, 5.0), (1, None, 5.0, 5.0, 5.0), (1003, day(3, 1), 5.0, 5.0, 5.0)]
SECOND = [(2, day(2, 1), 2.0, None, 40.0), (3, day(2, 1), None, 2.0, 3.0), (1, day(4, 1), 9.0, None, 14.0)]


def test_deliveries_replace_whole_months(spark, tmp_path):
    spec, kept = standard_spec("model"), MonthlyPanel(str(tmp_path), standard_spec("model"))
    assert kept.panel(spark) is None
    kept.deliver(spark.createDataFrame(FIRST, SCHEMA))
    whole = panels.prepare(spark.createDataFrame(FIRST, SCHEMA), spec)
    assert spark_rows(kept.panel(spark)) == spark_rows(whole.clean)
    assert spark_rows(kept.quarantine(spark)) == spark_rows(whole.quarantine)
    left = [r for r in FIRST if r[1] is None or r[1].month != 2] + SECOND
    for _ in range(2):  # The same delivery again changes nothing.
        kept.deliver(spark.createDataFrame(SECOND, SCHEMA))
        whole = panels.prepare(spark.createDataFrame(left, SCHEMA), spec)
        assert kept.panel(spark).columns == whole.clean.columns
        assert spark_rows(kept.panel(spark)) == spark_rows(whole.clean)
        assert spark_rows(kept.quarantine(spark)) == spark_rows(whole.quarantine)


@pytest.mark.parametrize("spec", [
    PanelSpec("p", qa=(QaRule("x", fill="median"),)),
    PanelSpec("p", qa=(QaRule("x", fill="mean"), QaRule("x", 0.0, 1.0))),
    PanelSpec("p", qa=(QaRule("x", fill="mean"),), aggs=(AggRule("x", "mean"),)),
    PanelSpec("p", aggs=(AggRule("x", "max"),)),
])
def test_rules_that_sums_cannot_carry_are_refused(spec):
    with pytest.raises(ValueError, match="x: "):
        MonthlyRules.of(spec, ["seg_id_nat", "date", "x"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_history_equals_profiles_of_shorter_records(spark, folder):
    d = data_dir(folder)
    history = panels.panel_profile_history(spark, d).cache()
    months = sorted({r.month for r in history.select("month").distinct().collect()})
    for month in (months[0], months[5], months[60], months[-1]):
        con = duck_views(d)
        con.execute(f"CREATE OR REPLACE TEMP VIEW shorter AS SELECT * FROM model_daily WHERE date_trunc('month', time) <= '{month}'")
        sql = reference_sql.load("model_panel_profile").replace("FROM model_daily", "FROM shorter")
        want = f"SELECT column_name, n_rows, q0, q25, q50, q75, q100, n_missing, pct_missing FROM ({sql}) WHERE column_name <> 'date'"
        assert_same(history.where(F.col("month") == month).drop("month"), con, want)


def test_running_quantiles_with_values_that_leave(spark):
    # "a" has 1, 2, 3 at first; then 2 leaves and two of 9 come; then all leave.
    rows = [("a", 1, 1.0, 1), ("a", 1, 2.0, 1), ("a", 1, 3.0, 1), ("a", 2, 2.0, -1), ("a", 2, 9.0, 2),
            ("a", 4, 1.0, -1), ("a", 4, 3.0, -1), ("a", 4, 9.0, -2), ("b", 3, 5.0, 4)]
    changes = spark.createDataFrame(rows, "g string, step int, value double, change long")
    got = running_quantiles(changes, ["g"], "step", spark.range(1, 5).select(F.col("id").cast("int").alias("step")), [0.0, 0.5, 1.0], ["lo", "mid", "hi"])
    assert {tuple(r) for r in got.collect()} == {
        ("a", 1, 3, 1.0, 2.0, 3.0), ("a", 2, 4, 1.0, 6.0, 9.0), ("a", 3, 4, 1.0, 6.0, 9.0), ("b", 3, 4, 5.0, 5.0, 5.0), ("b", 4, 4, 5.0, 5.0, 5.0)}
