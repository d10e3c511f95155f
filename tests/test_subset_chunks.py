"""Per-subset chunked arrays against a pandas rebuild from the dense grids."""

import pandas as pd
import pytest

from conftest import data_dir
from rivergrid.plans import panels


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chunks_follow_each_subset_axis(spark, folder):
    d = data_dir(folder)
    grid = panels.model_panel_build(spark, d).toPandas()
    got = panels.model_panel_chunked_by_subset(spark, d).collect()
    values = [c for c in grid.columns if c not in ("subset", "seg_id_nat", "date")]

    want = {}
    for subset, g in grid.groupby("subset"):
        pos = {t: i for i, t in enumerate(sorted(g["date"].unique()))}
        for seg, s in g.groupby("seg_id_nat"):
            s = s.assign(__i=s["date"].map(pos)).sort_values("__i")
            for chunk, c in s.groupby(s["__i"] // 365):
                want[(subset, seg, int(chunk))] = c
    assert len(got) == len(want)
    for r in got:
        c = want[(r.subset, r.seg_id_nat, r.chunk)]
        assert len(r.dates) <= 365
        assert [t.to_pydatetime() for t in c["date"]] == list(r.dates)
        for v in values:
            # toPandas turns NULL doubles into NaN.
            assert [None if pd.isna(x) else x for x in c[v]] == list(getattr(r, v)), (r.subset, r.seg_id_nat, v)
