"""Directional views of a signed matrix, subset axes in list order, and packed bundles."""

import pytest

from rivergrid.operators.distance import all_axes, matrix_cells, matrix_exclude, matrix_to_pairs, pack_matrix

INF = float("inf")


@pytest.fixture(scope="module")
def wide(spark):
    # 2005 and 2006 drain into 2007, which drains into 3558.
    rows = [
        (2005.0, 0.0, INF, 100.0, 150.0),
        (2006.0, INF, 0.0, 250.0, 300.0),
        (2007.0, -100.0, -250.0, 0.0, 50.0),
        (3558.0, -150.0, -300.0, -50.0, 0.0),
    ]
    return spark.createDataFrame(rows, "`from` double, `2005` double, `2006` double, `2007.0` double, `3558` double")


def test_full_matrix_views(spark, wide):
    pairs = matrix_exclude(matrix_to_pairs(wide), [3558])
    members = spark.createDataFrame([], "subset string, seg_id_nat double, pos bigint")
    cells = matrix_cells(pairs, all_axes(pairs, members))
    got = {(r.from_seg, r.to_seg): (r.downstream, r.upstream, r.updown) for r in cells.collect()}
    assert got == {
        (2005, 2005): (0.0, 0.0, 0.0), (2005, 2006): (INF, INF, INF), (2005, 2007): (100.0, INF, 100.0),
        (2006, 2005): (INF, INF, INF), (2006, 2006): (0.0, 0.0, 0.0), (2006, 2007): (250.0, INF, 250.0),
        (2007, 2005): (INF, 100.0, -100.0), (2007, 2006): (INF, 250.0, -250.0), (2007, 2007): (0.0, 0.0, 0.0),
    }


def test_wide_rows_are_taken_apart_as_lists(wide):
    # One expression per column would be compiled anew in every task.
    assert "Expand" not in matrix_to_pairs(wide)._jdf.queryExecution().optimizedPlan().toString()


def test_subset_axes_follow_list_order(spark, wide):
    pairs = matrix_exclude(matrix_to_pairs(wide), [3558])
    members = spark.createDataFrame([("s", 2007.0, 0), ("s", 2005.0, 1), ("s", 2007.0, 2), ("s", 3558.0, 3)],
                                    "subset string, seg_id_nat double, pos bigint")
    axes = all_axes(pairs, members)
    packed = {r.label: r for r in pack_matrix(matrix_cells(pairs, axes), axes).where("subset = 's'").collect()}
    assert set(packed) == {"2007", "2005"}
    assert packed["2007"].row_pos == 0 and packed["2007"].updown == [0.0, -100.0]
    assert packed["2005"].updown == [100.0, 0.0]


def test_negative_zero_infinities_and_nulls(spark):
    from rivergrid.operators.distance import directions

    df = spark.createDataFrame([(1, 2, -0.0), (1, 3, -INF), (1, 4, None), (1, 5, INF)],
                               "from_seg bigint, to_seg bigint, distance_m double")
    got = {r.to_seg: (r.downstream, r.upstream) for r in directions(df).collect()}
    assert got[2] == (0.0, 0.0) and str(got[2][1]) == "0.0"
    assert got[3] == (INF, INF) and got[5] == (INF, INF) and got[4] == (None, None)


def test_packed_rows_match_dense_assembly(spark):
    import random

    from rivergrid.plans.distances import bundle_rows

    # A made-up sparse matrix: some cells absent, some NULL, the outlet 1003 listed but excluded.
    rnd = random.Random(7)
    segs = [11, 4, 25, 1003, 9, 30]
    rows = []
    for a in segs:
        for b in segs:
            if rnd.random() < 0.2:
                continue
            rows.append((a, b, None if rnd.random() < 0.1 else rnd.choice([-1.0, 1.0]) * rnd.randint(0, 500)))
    pairs = spark.createDataFrame(rows, "from_seg bigint, to_seg bigint, distance_m double")
    members = spark.createDataFrame([("s", 25.0, 0), ("s", 1003.0, 1), ("s", 4.0, 2), ("s", 25.0, 3), ("s", 9.0, 4)],
                                    "subset string, seg_id_nat double, pos bigint")
    got = {(r.subset, r.row_pos): r for r in bundle_rows(pairs, members).collect()}

    cell = {(a, b): d for a, b, d in rows if 1003 not in (a, b)}
    on_axis = sorted({a for a, _ in cell} | {b for _, b in cell})
    axes = {"full": on_axis, "s": [s for s in (25, 4, 9) if s in on_axis]}

    def views(d):
        if d is None:
            return None, None, None
        return (float("inf") if d < 0 else d), (float("inf") if d > 0 else abs(d)), d

    assert len(got) == sum(len(a) for a in axes.values())
    for subset, axis in axes.items():
        for i, a in enumerate(axis):
            r = got[(subset, i)]
            assert r.label == str(a)
            want = [views(cell[(a, b)]) if (a, b) in cell else (None, None, None) for b in axis]
            assert r.downstream == [w[0] for w in want]
            assert r.upstream == [w[1] for w in want]
            assert r.updown == [w[2] for w in want]
