"""Prices seen before a crawl and inferred genres, against plain loops and a made-up crawl."""

from __future__ import annotations

import datetime as dt
import random

import test_listings as crawl
from pyspark.sql import functions as F

from showbill.operators.sequence import latest_before
from showbill.plans import graph, prices, shows
from showbill.plans.listings import ListingBuild
from showbill.sources import responses as rs
from showbill.sources.tables import Inputs


def test_latest_event_before_a_moment_equals_brute_force(spark):
    """One key holds most rows."""
    pick = random.Random(4)
    key = lambda: pick.choice(["hot"] * 8 + ["a", "b", "none"])
    events = {(k, t): pick.randint(0, 99) for k, t in ((key(), pick.randint(0, 500)) for _ in range(600)) if k != "none"}
    moments = [(key(), pick.randint(-5, 510)) for _ in range(800)]
    known = spark.createDataFrame([(*k, v) for k, v in events.items()], "k string, t int, v int").repartition(5)
    found = latest_before(spark.createDataFrame(moments, "k string, t int"), known, ["k"], "t", ["v"]).collect()
    wanted = {}
    for k, t in moments:
        before = [at for own, at in events if own == k and at <= t]
        if before:
            wanted[k, t] = events[k, max(before)]
    assert {(r.k, r.t): r.v for r in found} == wanted and len(found) == len(wanted)


def test_listing_prices_over_the_tables(spark, odd_dir):
    """Every row is kept once, and its price is the latest that a loop over all offers finds."""
    inputs = Inputs(spark, odd_dir)
    build = ListingBuild(inputs)
    fetched = {(p.snapshot_id, p.venue_id): p.fetched_at for p in build.pages.select("snapshot_id", "venue_id", "fetched_at").collect()}
    states = {v.venue_id: v.state_code for v in inputs.venues.collect()}
    offers: dict = {}
    times = inputs.event_responses.select("request_id", "fetched_at")
    events = prices.ev.ticketed_events_df(inputs.event_responses).join(times, "request_id").where("low_price is not null")
    for e in events.collect():
        offers.setdefault(((e.name or "").strip().lower(), e.state_code, e.date), []).append((e.fetched_at, e.request_id, -e.event_pos, e.low_price, e.high_price))
    rows = prices.with_ticket_prices(build).collect()
    assert len(rows) == len({(r.snapshot_id, r.venue_id, r.card_pos) for r in rows}) == build.listings().count()
    for r in rows:
        own = offers.get(((r.name or "").strip().lower(), states[r.venue_id], str(r.show_date)), []) if r.name else []
        best = max((o for o in own if o[0] <= fetched[r.snapshot_id, r.venue_id]), default=None)
        assert (r.seen_at, r.low_price, r.high_price) == ((best[0], *best[3:]) if best else (None, None, None))
        assert r.price == (r.low_price if r.clean_cost is None else r.clean_cost)


def test_genres_spread_round_by_round(spark):
    """Random links against a loop that decides all artists of a round at once."""
    pick = random.Random(5)
    artists = [f"a{k}" for k in range(80)]
    links = [(pick.choice(artists), pick.choice(artists)) for _ in range(90)] + [("far", "away"), ("a1", "a1")]
    known = {(pick.choice(artists), pick.choice(["rock", "folk", "indie"])) for _ in range(12)}
    genres = {a: {g for own, g in known if own == a} for a, _ in known}
    wanted, turn = [], 0
    while True:
        turn, fresh = turn + 1, {}
        for artist in {a for link in links for a in link} - set(genres):
            near = {b for link in links for a, b in (link, link[::-1]) if a == artist and b != artist} & set(genres)
            votes = [(-sum(g in genres[n] for n in near), g) for g in {g for n in near for g in genres[n]}]
            if votes:
                fresh[artist] = min(votes)
        if not fresh:
            break
        wanted += [(a, turn, g, -v) for a, (v, g) in fresh.items()]
        genres |= {a: {g} for a, (_, g) in fresh.items()}
    found = graph.spread_genres(spark.createDataFrame(list(known), "artist_id string, genre string"), spark.createDataFrame(links, "src string, dst string"))
    assert sorted(map(tuple, found.collect())) == sorted(wanted) and turn > 2


def test_overlooked_shows_are_top_shows_once_filled(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        inputs = Inputs(spark, folder)
        found = prices.overlooked_shows(spark, folder)
        top = shows.top_shows(spark, folder)
        assert found.join(top, shows.KEY).count() == 0
        metro = shows.metro_shows(spark, folder).select(*shows.KEY, "clean_cost", F.col("genres").alias("own"), "weekday")
        rows = found.join(metro, shows.KEY).collect()
        assert len(rows) == found.count()
        known = {r.genre for r in rs.listed_genres(inputs.search_responses, inputs.related_responses).collect()}
        for r in rows:
            assert r.price <= shows.TOP_MAX_COST and r.weekday != "Tue" and any("indie" in g or "alt" in g for g in r.genres)
            assert r.price_filled == (r.clean_cost is None) and r.genres_filled == (not r.own) and (r.price_filled or r.genres_filled)
            assert r.genres_filled <= (r.genres == sorted(set(r.genres) & known))


def test_prices_known_after_the_fetch_do_not_count(spark, tmp_path):
    """A made-up concert whose price was answered an hour before and an hour after the crawl."""
    event = '{"_embedded": {"events": [{"name": " LOW ORBIT", "dates": {"start": {"localDate": "2023-02-03"}}, "classifications": [{"genre": {"name": "Rock"}}], "priceRanges": [{"min": %d, "max": 90}], "_embedded": {"venues": [{"name": "V", "city": {}, "state": {}, "address": {}, "location": {}}]}}]}}'
    hour = dt.timedelta(hours=1)
    requests = [(k, crawl.VENUES[0][5], "", "", crawl.T0 + k * hour, event % (10 + k)) for k in (-1, 1)]
    offers = prices.price_offers(spark.createDataFrame(requests, "request_id long, state_code string, start_param string, end_param string, fetched_at timestamp, body string"))
    moments = spark.createDataFrame([("low orbit", crawl.VENUES[0][5], dt.date(2023, 2, 3), crawl.T0)], "name_key string, state_code string, show_date date, fetched_at timestamp")
    assert [r.low_price for r in latest_before(moments, offers, prices.CONCERT, "fetched_at", ["low_price"]).collect()] == [9.0]
