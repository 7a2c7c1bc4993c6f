"""Global positions, previous-row pairing and k-th row per group, with a hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from showbill.operators.sequence import nth_in_group, pair_with_previous, with_global_position


def _data(spark):
    rng = random.Random(7)
    # One key holds most rows; a few small keys and a NULL value are mixed in.
    rows = [("hot", i, rng.choice([1.0, 2.0, None])) for i in range(3000)]
    rows += [(f"k{j}", i, float(i % 2)) for j in range(5) for i in range(3)]
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, "key string, t int, v double").repartition(6)


def test_positions_are_gap_free_and_ordered(spark):
    rows, df = _data(spark)
    got = [(r.key, r.t, r._position) for r in with_global_position(df, ["key", "t"]).collect()]
    assert sorted(p for _, _, p in got) == list(range(len(rows)))
    by_position = [k for k in sorted(got, key=lambda x: x[2])]
    assert [(k, t) for k, t, _ in by_position] == sorted((k, t) for k, t, _ in rows)


def test_pair_with_previous_matches_python(spark):
    rows, df = _data(spark)
    got = {(r.key, r.t): (r.prev_v, r.has_prev) for r in pair_with_previous(df, ["key"], ["t"], ["v"]).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    expected = {}
    for i, (k, t, _) in enumerate(ordered):
        prev = ordered[i - 1] if i and ordered[i - 1][0] == k else None
        expected[(k, t)] = (prev[2] if prev else None, prev is not None)
    assert got == expected


def test_lower_median_per_group(spark):
    rows, df = _data(spark)
    got = {r.key: r.t for r in nth_in_group(df, "key", ["t"], lambda n: F.floor((n - 1) / 2)).collect()}
    groups: dict = {}
    for k, t, _ in rows:
        groups.setdefault(k, []).append(t)
    assert got == {k: sorted(ts)[(len(ts) - 1) // 2] for k, ts in groups.items()}
