"""Merged sketches of act names against exact counts."""

from __future__ import annotations

import random

from showbill.plans import sketches
from showbill.plans.analytics import keyed_listings
from showbill.plans.listings import ListingBuild
from showbill.sources.tables import Inputs


def near(found: float, true: int) -> bool:
    return abs(found - true) <= 0.03 * true


def test_any_range_of_crawls_is_counted_from_stored_sketches(spark, tmp_path):
    """Made-up acts; a crawl that is stored twice counts once, and one is replaced."""
    pick = random.Random(8)
    rows = [(s, v, f"act {pick.randint(0, 3_000 * v)}") for s in (1, 2, 3, 5, 9) for v in (1, 2) for _ in range(2_000)]
    listings = spark.createDataFrame(rows, "snapshot_id long, venue_id long, name_key string")
    folder = str(tmp_path / "acts")
    outdated = spark.createDataFrame([(9, 1, f"old {k}") for k in range(5_000)], listings.schema)
    for part in (outdated, listings.where("snapshot_id < 4"), listings.where("snapshot_id > 2")):
        sketches.store_act_sketches(part, folder)
    stored = sketches.read_act_sketches(spark, folder)

    def exact(first, last, venue=None):
        return len({n for s, v, n in rows if first <= s <= last and venue in (None, v)})

    for first, last in ((1, 1), (2, 5), (1, 9)):
        found = {r.venue_id: r.acts for r in sketches.acts_between(stored, first, last).collect()}
        assert all(near(found[v], exact(first, last, v)) for v in (1, 2))
        assert near(sketches.acts_between(stored, first, last, by=()).first().acts, exact(first, last))
    recent = sketches.recent_acts(stored, crawls=3).collect()
    assert sorted((r.snapshot_id, r.venue_id) for r in recent) == [(s, v) for s in (1, 2, 3, 5, 9) for v in (1, 2)]
    for r in recent:
        assert near(r.acts, exact(r.snapshot_id, r.snapshot_id, r.venue_id))
        assert near(r.recent_acts, exact(r.snapshot_id - 2, r.snapshot_id, r.venue_id))


def test_acts_of_the_crawled_pages(spark, mid_dir):
    listed = keyed_listings(ListingBuild(Inputs(spark, mid_dir), with_cost=False)).select("snapshot_id", "venue_id", "name_key").collect()
    found = sketches.recent_act_counts(spark, mid_dir).collect()
    assert {(r.snapshot_id, r.venue_id) for r in found} == {(r.snapshot_id, r.venue_id) for r in listed}
    for r in found:
        names = {x.name_key for x in listed if x.venue_id == r.venue_id and r.snapshot_id - 5 < x.snapshot_id <= r.snapshot_id}
        assert near(r.recent_acts, len(names))


def test_no_listings_give_no_counts(spark, tmp_path):
    none = spark.createDataFrame([], "snapshot_id long, venue_id long, name_key string")
    sketches.store_act_sketches(none, str(tmp_path / "acts"))
    assert sketches.recent_acts(sketches.read_act_sketches(spark, str(tmp_path / "acts"))).count() == 0
