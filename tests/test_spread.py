"""Large tables are dealt to more tasks."""

from rivergrid import session
from rivergrid.operators.combine import merge_unique


def test_tasks_grow_with_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    days = spark.range(300).selectExpr("id seg_id_nat", "timestamp_ntz'2012-01-05' date")
    merged = merge_unique(days, days, rows=600)
    assert merged.rdd.getNumPartitions() == 60 and merged.count() == 300
