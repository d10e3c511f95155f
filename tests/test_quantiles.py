"""Exact quantiles against numpy on groups of very different sizes, ties and infinities included."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivergrid.operators.grid import global_index
from rivergrid.operators.quantiles import _sliced, column_quantiles, exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def test_matches_numpy_linear(spark):
    rng = np.random.default_rng(5)
    groups = {
        "big": list(rng.normal(size=3000).round(2)),
        "ties": [1.0] * 7 + [2.0] * 3,
        "one": [4.5],
        "two": [1.0, 10.0],
        "gaps": [None, 3.0, None, -1.0],
        "none": [None, None],
    }
    rows = [(g, float(v) if v is not None else None) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: [r[f"q{i}"] for i in range(5)] for r in exact_quantiles(df, ["g"], "v", PROBS, partitions=7).collect()}
    assert "none" not in got
    for g, vs in groups.items():
        vals = [v for v in vs if v is not None]
        if not vals:
            continue
        want = np.percentile(vals, [p * 100 for p in PROBS])
        assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(got[g], want)), (g, got[g], want)


def test_whole_table_group(spark):
    df = spark.createDataFrame([(float(x),) for x in [5, 1, 4, 2, 3, float("inf")]], "v double")
    r = exact_quantiles(df, [], "v", [0.0, 0.5, 0.9], partitions=3).collect()[0]
    assert (r.q0, r.q1) == (1.0, 3.5) and r.q2 == float("inf")


@pytest.mark.parametrize("slices", [1, 8, 64])
def test_result_does_not_depend_on_the_plan(spark, slices):
    """Caching the input, or running an exchange again instead of reusing it, changes nothing."""
    df = spark.range(20000).select((F.col("id") % 3).alias("g"), (F.hash("id") % 5000 / 7.0).alias("v")).repartition(5)
    want = {r.g: r.p for r in df.groupBy("g").agg(F.percentile("v", F.array(*map(F.lit, PROBS))).alias("p")).collect()}
    cached = df.cache()
    try:
        for reuse in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            for rows in (cached, df.select("g", "v")):
                got = {r[0]: list(r[1:]) for r in exact_quantiles(rows, ["g"], "v", PROBS, partitions=slices).collect()}
                assert all(math.isclose(a, b, rel_tol=1e-12) for g in want for a, b in zip(got[g], want[g]))
            index = {r.v: r.idx for r in global_index(cached, "v", partitions=slices).collect()}
            assert [index[v] for v in sorted(index)] == list(range(len(index)))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
        cached.unpersist()


def test_slices_are_found_once(spark):
    rows = [(g, float(v), 1) for g, n in (("a", 100), ("b", 3)) for v in range(n)]
    found = _sliced(spark.createDataFrame(rows, "g string, __v double, __c long"), ["g"], 4)
    # Read from stored rows, so that no later step looks for them again.
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    slices = {g: [r["__slice"] for r in found.where(F.col("g") == g).orderBy("__v").collect()] for g in "ab"}
    assert slices["a"] == sorted(slices["a"]) and [slices["a"].count(i) for i in range(4)] == pytest.approx([25] * 4, abs=3)
    assert slices["b"] == sorted(slices["b"]) and max(slices["b"]) <= 3


def test_whole_columns_without_moving_their_values(spark):
    values = np.random.default_rng(3).lognormal(0, 2, 4000).round(2)
    rows = [(float(v), None, int(v) if v > 1 else None, 0.0 if i % 3 else -float(i)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "a double, nothing double, whole int, `mostly zero` double")
    got = {r.column_name: list(r)[1:] for r in column_quantiles(df, df.columns, PROBS, ["a", "b", "c", "d", "e"]).collect()}
    assert set(got) == {"a", "whole", "mostly zero"}
    for at, name in ((0, "a"), (2, "whole"), (3, "mostly zero")):
        assert got[name] == pytest.approx(list(np.quantile([r[at] for r in rows if r[at] is not None], PROBS)))
