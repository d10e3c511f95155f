"""Jobs along the network against a plain walk, and yearly waves against a least-squares solver."""

import numpy as np
import pytest

from conftest import data_dir, duck_views
from rivergrid.operators.drainage import next_below
from rivergrid.plans import network, signals
from test_network import LENGTH, LINKS, brute_paths

LOOP = {20, 21, 22}


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(k, v, LENGTH[k]) for k, v in LINKS.items()]
    spark.createDataFrame(rows, "seg_id_nat bigint, to_seg_id bigint, seg_length_m double").write.parquet(f"{tmp_path}/reaches.parquet")
    return str(tmp_path)


def test_upstream_lengths(spark, folder):
    above = {k: [a for a, b in brute_paths() if b == k and a != k] for k in LINKS}
    want = {k: (len(up), None if LENGTH[k] is None else LENGTH[k] + sum(LENGTH[a] or 0 for a in up)) for k, up in above.items()}
    got = {r.seg_id_nat: (r.n_upstream, r.upstream_length_m) for r in network.upstream_network_length(spark, folder).collect()}
    assert got == want


def test_levels(spark, folder):
    deepest = {k: max(hops for (_, b), (hops, _) in brute_paths().items() if b == k) for k in LINKS}
    want = {k: (None if k in LOOP else deepest[k], list(LINKS.values()).count(k)) for k in LINKS}
    got = {r.seg_id_nat: (r.level, r.n_direct_upstream) for r in network.topological_levels(spark, folder).collect()}
    assert got == want


def test_ways_out(spark, folder):
    lead_nowhere = {a for (a, b) in brute_paths() if b in LOOP}
    want = {k: (None, None, None) for k in lead_nowhere}
    for (a, b), (hops, length) in brute_paths().items():
        if a not in lead_nowhere and LINKS[b] not in LINKS:
            want[a] = (b, hops, length)
    assert {r[0]: tuple(r[1:]) for r in network.hops_to_outlet(spark, folder).collect()} == want


def test_pairs_of_segments(spark, folder):
    pairs = {(b, a): hops for (a, b), (hops, _) in brute_paths().items() if a != b}
    assert {(r[0], r[1]): r[2] for r in network.upstream_closure(spark, folder).collect()} == pairs
    signed = {(b, a): None if d is None else -d for (a, b), (_, d) in brute_paths().items()} | {k: d for k, (_, d) in brute_paths().items()}
    assert {(r[0], r[1]): r[2] for r in network.network_distance_from_reaches(spark, folder).collect()} == signed


def test_topology_findings(spark, folder):
    got = {r.seg_id_nat: r.finding for r in network.reach_topology_check(spark, folder).collect()}
    assert got == {**dict.fromkeys(LOOP, "cycle"), 30: "dangling", 1: "outlet"}


def test_next_stop_below(spark, folder):
    reaches = spark.read.parquet(f"{folder}/reaches.parquet")
    stops = {1, 5, 21}
    want = {}
    for a in LINKS:
        below = sorted((hops, b) for (src, b), (hops, _) in brute_paths().items() if src == a and b != a and b in stops)
        if below:
            want[a] = below[0][1]
    marked = spark.createDataFrame([(s,) for s in stops], "seg_id_nat bigint")
    assert {r.seg_id_nat: r.stop for r in next_below(reaches, marked).collect()} == want


def test_yearly_waves_match_a_solver(spark):
    d = data_dir("sf0.01")
    days = duck_views(d).execute("""
        SELECT seg_id_nat, date, water, air
        FROM (SELECT seg_id_nat, date, avg(mean_temp_c) AS water FROM (SELECT DISTINCT * FROM temp_obs)
              WHERE seg_id_nat IS NOT NULL AND mean_temp_c BETWEEN -50 AND 50 GROUP BY 1, 2)
        JOIN (SELECT seg_id_nat, "time" AS date, max(seg_tave_air) AS air FROM model_daily
              WHERE CAST(seg_tave_air AS VARCHAR) NOT IN ('nan', '-nan') GROUP BY 1, 2) USING (seg_id_nat, date)""").df()
    want = {}
    for seg, g in days.groupby("seg_id_nat"):
        if len(g) >= 365:
            turn = 2 * np.pi / 365.25
            t = (g["date"] - np.datetime64("1970-01-01")).dt.days.to_numpy() * turn
            fit = np.linalg.lstsq(np.column_stack([np.ones(len(g)), np.sin(t), np.cos(t)]), g[["water", "air"]].to_numpy(), rcond=None)[0]
            water, air = fit[2] + 1j * fit[1]
            want[seg] = (len(g), abs(air), abs(water), abs(water) / abs(air), np.angle(water / air) / turn)
    got = {r[0]: tuple(r[1:]) for r in signals.annual_temperature_signal(spark, d).collect()}
    assert got.keys() == want.keys() and got
    for seg in got:
        assert got[seg] == pytest.approx(want[seg], abs=1e-6)
