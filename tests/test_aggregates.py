"""Named aggregate functions against pandas on small groups, odd ones included."""

import math

import pandas as pd
from pyspark.sql import functions as F

from rivergrid.functions.aggregates import AGG_NAMES, agg_expr

GROUPS = {
    1: [1.0, 2.0, 4.0, 10.0],
    2: [5.0, 5.0, 5.0],
    3: [None, None],
    4: [3.0, None, 8.0],
    5: [7.0],
}


def test_names_match_pandas(spark):
    rows = [(g, i, v) for g, vs in GROUPS.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "g int, i int, v double")
    names = [n for n in AGG_NAMES if n != "prod"]
    out = df.groupBy("g").agg(*[agg_expr(n, F.col("v"), F.col("i")).alias(n) for n in names])
    got = {r.g: r.asDict() for r in out.collect()}
    for g, vs in GROUPS.items():
        s = pd.Series(vs, dtype="float64")
        present = s.dropna()
        want = {
            "mean": s.mean(), "median": s.median(), "min": s.min(), "max": s.max(), "sum": s.sum(),
            "count": s.count(), "nunique": s.nunique(), "std": s.std(), "var": s.var(), "sem": s.sem(),
            "skew": s.skew(), "first": present.iloc[0] if len(present) else None,
            "last": present.iloc[-1] if len(present) else None,
        }
        for n in names:
            w, v = want[n], got[g][n]
            if w is None or (isinstance(w, float) and math.isnan(w)):
                assert v is None, (g, n, v)
            else:
                assert v is not None and math.isclose(v, w, rel_tol=1e-9, abs_tol=1e-12), (g, n, v, w)


def test_median_fills_and_attach_match_pandas(spark):
    from rivergrid.operators.quality import attach_group_agg, impute_global, impute_grouped

    rows = [(g, i, v) for g, vs in GROUPS.items() for i, v in enumerate(vs)] + [(None, 9, 6.0), (None, 10, None)]
    df = spark.createDataFrame(rows, "g int, i int, v double")
    pdf = pd.DataFrame(rows, columns=["g", "i", "v"])
    whole = pdf["v"].median()

    got = {r.i if r.g is None else (r.g, r.i): r.v for r in impute_global(df, "v", "median").collect()}
    assert got[10] == whole and got[(3, 0)] == whole and got[(1, 3)] == 10.0

    per = pdf.dropna(subset=["g"]).groupby("g")["v"].median()
    filled = {(r.g, r.i): r.v for r in impute_grouped(df, "v", "median", by=("g",)).collect()}
    assert filled[(4, 1)] == per[4] == 5.5
    assert filled[(3, 0)] is None and filled[(3, 1)] is None  # no present value in the group
    assert filled[(None, 10)] is None  # a NULL group key gets no fill

    att = {(r.g, r.i): r.v_median for r in attach_group_agg(df, "v", "median", level="g").collect()}
    for (g, i), m in att.items():
        if g is None or g == 3:
            assert m is None
        else:
            assert math.isclose(m, per[g]), (g, m)
