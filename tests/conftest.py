import math
import os
from collections import Counter

import duckdb
import pandas as pd
import pytest

from rivergrid.session import local_session

TABLES = ["model_daily", "temp_obs", "flow_obs", "reaches", "reach_distances", "subset_members"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = local_session("rivergrid-tests", shuffle_partitions=8)
    yield s


def duck_views(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(records):
    return Counter(tuple(_norm(x) for x in r) for r in records)


def spark_rows(df):
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    res = con.execute(sql)
    return rows_of(res.fetchall()), [d[0] for d in res.description]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, repr(x) if not isinstance(x, float) else f"{x:.3f}") for x in row)


def assert_same(df, con, sql):
    got = spark_rows(df)
    want, cols = duck_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    if got == want:
        return
    g = sorted(got.elements(), key=_sort_key)
    w = sorted(want.elements(), key=_sort_key)
    if len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)):
        return
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum((got - want).values())} extra, {sum((want - got).values())} "
                             f"missing\nextra: {extra}\nmissing: {missing}")
