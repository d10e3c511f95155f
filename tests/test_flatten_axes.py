"""Grids with several axes become the rows that NumPy's indexing gives, on random values."""

from itertools import permutations, product

import numpy as np
import pytest

from rivergrid.operators.grid import flatten_axes, flatten_grid, pack_arrays

AXES = {"seg": [7, 5], "year": [2011, 2012, 2013], "day": [1, 2, 3, 4]}
SCHEMA = "seg array<long>, year array<int>, day array<int>, " + ", ".join(f"{v} struct<axes: array<string>, values: array<double>>" for v in "vwxy")


def test_any_order_of_axes(spark):
    rng = np.random.default_rng(1)
    v, w = rng.random((2, 3, 4)), rng.random((3,))
    v[0, 1, 2] = np.nan
    want = sorted((AXES["seg"][i], AXES["year"][j], AXES["day"][k], None if np.isnan(v[i, j, k]) else v[i, j, k], w[j], 0.5, None)
                  for i, j, k in product(range(2), range(3), range(4)))
    for order in permutations(range(3)):
        names = [list(AXES)[i] for i in order]
        grid = (*AXES.values(), (names, v.transpose(order).ravel().tolist()), (["year"], w.tolist()), ([], [0.5]), None)
        got = flatten_axes(spark.createDataFrame([grid], SCHEMA), list(AXES), list("vwxy"))
        assert sorted(map(tuple, got.collect()), key=lambda r: r[:3]) == want


def test_cells_are_plain_columns(spark):
    # A function called per cell and variable would be many times slower than an expression over columns.
    flat = flatten_axes(spark.createDataFrame([], SCHEMA), list(AXES), list("vwxy"))
    assert "lambdafunction" not in flat._jdf.queryExecution().analyzed().toString()


def test_empty_axes_have_no_rows(spark):
    grid = ([], [1], None, (["seg"], []), None, None, None)
    assert flatten_axes(spark.createDataFrame([grid], SCHEMA), list(AXES), list("vwxy")).count() == 0


@pytest.mark.parametrize("variable, error", [((["seg"], [1.0]), "more or fewer values"), ((["depth"], [1.0]), "lies on an axis")])
def test_wrong_lists_fail(spark, variable, error):
    grid = (*AXES.values(), variable, None, None, None)
    with pytest.raises(Exception, match=error):
        flatten_axes(spark.createDataFrame([grid], SCHEMA), list(AXES), list("vwxy")).collect()


def test_flattening_undoes_packing(spark):
    rows = [(s, d, float(s * d) if d != 3 else None) for s in (1, 2) for d in range(5)]
    packed = pack_arrays(spark.createDataFrame(rows, "s long, d int, v double"), "s", "d", 2, ["v"])
    assert sorted(map(tuple, flatten_grid(packed, ["s"], "d", ["v"]).collect())) == rows
