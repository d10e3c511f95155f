"""Downstream paths by pointer doubling against a brute-force walk, cycles and dangling links included."""

from rivergrid.operators.drainage import cycles
from rivergrid.operators.network import downstream_paths

# A made-up network: a tree draining to 1, a 3-cycle (20 -> 21 -> 22 -> 20) with a tributary,
# a segment draining into an unknown id, and a segment without length.
LINKS = {
    1: None, 2: 1, 3: 1, 4: 2, 5: 4, 6: 5, 7: 6, 8: 7, 9: 3,
    20: 21, 21: 22, 22: 20, 23: 20,
    30: 999, 31: 30, 40: 1,
}
LENGTH = {k: float(k) for k in LINKS}
LENGTH[40] = None


def brute_paths():
    out = {}
    for a in LINKS:
        node, hops, dist, seen = a, 0, 0.0, set()
        while node in LINKS and node not in seen:
            seen.add(node)
            out[(a, node)] = (hops, dist)
            dist = None if dist is None or LENGTH[node] is None else dist + LENGTH[node]
            node, hops = LINKS[node], hops + 1
    return out


def test_paths_match_brute_force(spark):
    reaches = spark.createDataFrame(
        [(k, v, LENGTH[k]) for k, v in LINKS.items()], "seg_id_nat bigint, to_seg_id bigint, seg_length_m double")
    got = {(r.src, r.node): (r.hops, r.dist) for r in downstream_paths(reaches).collect()}
    assert got == brute_paths()
    assert sorted(tuple(r) for r in cycles(reaches).collect()) == [(20, 20), (21, 20), (22, 20)]
