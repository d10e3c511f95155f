"""Sums along a river that takes more rounds than a task runs at once."""

from rivergrid.operators.drainage import doubled_links, sum_upstream
from rivergrid.session import spread


def test_sums_down_a_long_river(spark):
    n = 20
    reaches = spark.range(n).selectExpr("id seg_id_nat", "nullif(id + 1, 20) to_seg_id", "1.0D seg_length_m")
    looped = spark.createDataFrame([], "seg_id_nat bigint, node bigint")
    values = spread(spark.range(n).selectExpr("'a' day", "id node", "id total"), n, "day")
    got = sum_upstream(values, ["total"], doubled_links(reaches, looped), "day", n)
    assert {r.node: r.total for r in got.collect()} == {k: k * (k + 1) // 2 for k in range(n)}
