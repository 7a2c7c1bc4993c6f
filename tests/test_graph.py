"""Graph algorithms against plain-Python versions on small made-up graphs."""

from __future__ import annotations

from collections import deque

import pytest

from showbill.operators.reuse import materialize
from showbill.plans import graph as G

EDGES = [
    ("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("a", "a"), ("a", "b"),
    ("x", "y"), ("z", "y"), ("m", "m"), ("e", "f"), ("q", "p"),
]


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "src string, dst string")


def test_reach_within_three_hops(spark, edges):
    got = {r.artist_id: r.hops for r in G.reach_within(spark.createDataFrame([("a",)], "id string"), edges).collect()}
    assert got == {"b": 1, "c": 2, "d": 3}


def test_components_take_smallest_id(edges):
    got = {r.id: r.label for r in G.connected_components(edges).collect()}
    neighbours: dict[str, set] = {}
    for s, d in EDGES:
        neighbours.setdefault(s, set()).add(d)
        neighbours.setdefault(d, set()).add(s)
    expected = {}
    for start in neighbours:
        seen, todo = {start}, deque([start])
        while todo:
            for n in neighbours[todo.popleft()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        expected[start] = min(seen)
    assert got == expected


def test_link_rank_matches_power_iteration(edges):
    links = {(s, d) for s, d in EDGES if s != d}
    vertices = sorted({v for e in EDGES for v in e})
    n = len(vertices)
    out = {v: [d for s, d in links if s == v] for v in vertices}
    score = {v: 1.0 / n for v in vertices}
    for _ in range(20):
        dangling = sum(score[v] for v in vertices if not out[v])
        new = {v: 0.15 / n + 0.85 * dangling / n for v in vertices}
        for s, d in links:
            new[d] += 0.85 * score[s] / len(out[s])
        score = new
    got = {r.id: r.score for r in G.link_rank(edges).collect()}
    assert set(got) == set(vertices)
    for v in vertices:
        assert got[v] == pytest.approx(score[v], rel=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_link_rank_brings_no_table_to_the_driver(edges, monkeypatch, capsys):
    stored = []

    def recorded(df):
        stored.append(df)
        return materialize(df)

    monkeypatch.setattr(G, "materialize", recorded)
    G.link_rank(edges, iterations=2)
    capsys.readouterr()
    for df in stored:
        df.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
