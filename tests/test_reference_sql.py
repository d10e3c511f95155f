"""Each query with reference SQL gives the same rows as the SQL run by DuckDB."""

import pytest

from conftest import assert_same, data_dir, duck_views
from rivergrid import catalog
from rivergrid.plans import reference_sql

NAMES = reference_sql.available()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name, folder):
    d = data_dir(folder)
    con = duck_views(d)
    df = catalog.QUERIES[name](spark, d)
    assert_same(df, con, reference_sql.load(name))
