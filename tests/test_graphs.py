"""Graph jobs checked against plain-Python versions of their definitions."""

from __future__ import annotations

import itertools

import numpy as np

from tracksmith.plans import graphs as G


def test_components_match_union_find(spark):
    # Made-up memberships: a chain a-b-c-d through groups, an isolated e, and a pair x-y.
    mem = [("d", "g1"), ("c", "g1"), ("c", "g2"), ("b", "g2"), ("b", "g3"), ("a", "g3"), ("e", "g4"), ("y", "g5"), ("x", "g5")]
    got = {r.artist: (r.component_id, r.size) for r in G.connected_components(spark.createDataFrame(mem, "artist string, group string")).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1), "x": ("x", 2), "y": ("x", 2)}


def test_pagerank_matches_dense_power_iteration(spark):
    mem = [("a", "p1"), ("b", "p1"), ("c", "p1"), ("c", "p2"), ("d", "p2"), ("a", "p3"), ("b", "p3"), ("e", "p4"), ("f", "p5"), ("d", "p5")]
    got = {r.artist: r["rank"] for r in G.co_membership_pagerank(spark.createDataFrame(mem, "artist string, group string")).collect()}
    nodes = sorted(got)
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    groups = {}
    for a, g in mem:
        groups.setdefault(g, set()).add(a)
    for members in groups.values():
        for a, b in itertools.permutations(members, 2):
            w[idx[a], idx[b]] += 1
    n = len(nodes)
    r = np.full(n, 1 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n)
        for b in range(n):
            total = w[b].sum()
            new += 0.85 * r[b] * (w[b] / total if total else np.full(n, 1 / n))
        r = new
    assert abs(sum(got.values()) - 1) < 1e-8
    assert all(abs(got[k] - r[idx[k]]) < 1e-8 for k in nodes)


def test_alias_chains(spark):
    # Made-up catalog: X Band -> X -> Xavier, a cycle p <-> q, and an ambiguous credit.
    rows = [("X Band", "X"), ("X", "Xavier"), ("Xavier", "Xavier"), ("p", "q"), ("q", "p"), ("m", "n1"), ("m", "n2"), ("k", None)]
    cat = spark.createDataFrame(rows, "credit string, artist string")
    got = {(r.credit, r.artist): (r.resolved, r.hops) for r in G.resolve_aliases(cat).collect()}
    assert got[("X Band", "X")] == ("Xavier", 1)
    assert got[("X", "Xavier")] == ("Xavier", 0)
    assert got[("p", "q")] == ("p", 1)
    assert got[("q", "p")] == ("q", 1)
    assert got[("m", "n1")] == ("n1", 0)
    assert ("k", None) not in got
