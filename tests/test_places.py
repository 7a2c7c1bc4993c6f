"""Concerts nearby against the distances of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from showbill.plans import places

COLUMNS = "event_id long, show_date date, lat double, lon double"


def kilometres(a, b):
    """By the angle between the two directions from the earth's centre."""
    point = lambda lat, lon: (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
    p, q = (point(*map(math.radians, x)) for x in (a, b))
    cross = (p[1] * q[2] - p[2] * q[1], p[2] * q[0] - p[0] * q[2], p[0] * q[1] - p[1] * q[0])
    return 6371 * math.atan2(math.hypot(*cross), sum(x * y for x, y in zip(p, q, strict=True)))


@pytest.mark.parametrize("radius", [0.5, 50.0, 3_000.0, 30_000.0])
def test_nearby_concerts_equal_brute_force(spark, radius):
    """At poles, across the date line, and several at one place."""
    pick = random.Random(3)
    centres = [(38.9, -77.0), (89.9, 10.0), (-90.0, 0.0), (0.0, 180.0), (0.1, -179.9), (51.5, 0.0)]
    rows = []
    for k in range(300):
        lat, lon = pick.choice(centres)
        shift = pick.choice([0, 0, 0.004, 0.3])
        lat = max(-90.0, min(90.0, lat + pick.uniform(-shift, shift)))
        lon = (lon + pick.uniform(-shift, shift) + 180) % 360 - 180
        rows.append((k, dt.date(2023, 5, 1 + k % 2), lat, lon))
    found = {r.event_id: r for r in places.nearby_concerts(spark.createDataFrame(rows, COLUMNS), radius).collect()}
    assert len(found) == len(rows)
    for k, day, *place in rows:
        near = [d for j, other, *there in rows if j != k and other == day and (d := kilometres(place, there)) <= radius]
        assert found[k].nearby == len(near)
        assert found[k].nearest_km == (pytest.approx(min(near), abs=1e-5) if near else None)


def test_only_plain_coordinates_count(spark):
    texts = {"12.5": 12.5, " -7 ": -7.0, "+90": 90.0, "-0": 0.0, "90.01": None, "1e1": None, "12,5": None, "NaN": None, "": None, ".5": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", places.degrees("t", 90).alias("d")).collect()
    assert {r.t: r.d for r in rows} == texts


def test_query_over_the_catalog(spark, small_dir):
    rows = places.same_night_concerts(spark, small_dir)
    wide = places.same_night_concerts(spark, small_dir, 500.0)
    assert rows.count() == wide.count() > 0
    total = lambda df: df.agg(F.sum("nearby")).first()[0]
    assert total(wide) > total(rows)
