"""Listing reports checked against plain-Python versions over the odd tables."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from showbill.functions import text as tx
from showbill.plans import analytics as an
from showbill.plans.listings import METRO_LAYOUTS, ListingBuild, latest_snapshot_shows_df
from showbill.sources.tables import Inputs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def rows(spark, folder):
    build = ListingBuild(Inputs(spark, folder))
    df = build.listings().select(
        "snapshot_id",
        "venue_id",
        "card_pos",
        "layout",
        "name",
        "date",
        "cost",
        tx.clean_cost("cost").alias("clean_cost"),
        tx.clean_date("date", "layout").alias("clean_date"),
    )
    return df.collect()


@pytest.fixture(scope="module")
def page_snapshots(spark, folder):
    pages = ListingBuild(Inputs(spark, folder)).pages.select("venue_id", "snapshot_id", "layout").collect()
    out: dict[int, list] = {}
    for p in pages:
        out.setdefault(p.venue_id, []).append(p.snapshot_id)
    return {v: sorted(s) for v, s in out.items()}


def key(name):
    k = (name or "").strip().lower()
    return k or None


def latest_per_show(rows):
    shows: dict = {}
    for r in rows:
        k = key(r.name)
        if k is None:
            continue
        sk = (r.venue_id, k, r.date)
        best = shows.get(sk)
        if best is None or (r.snapshot_id, -r.card_pos) > (best.snapshot_id, -best.card_pos):
            shows[sk] = r
    return shows


def test_venue_price_stats(spark, folder, rows):
    expected: dict = {}
    for (venue, _, _), r in latest_per_show(rows).items():
        expected.setdefault(venue, []).append(r.clean_cost)
    got = {r.venue_id: r for r in an.venue_price_stats(spark, folder).collect()}
    assert set(got) == set(expected)
    for venue, prices in expected.items():
        known = [p for p in prices if p is not None]
        g = got[venue]
        assert (g.shows, g.priced) == (len(prices), len(known))
        assert g.min_cost == (min(known) if known else None)
        assert g.max_cost == (max(known) if known else None)
        assert g.avg_cost == (pytest.approx(statistics.fmean(known)) if known else None)


def _snapshot_keys(rows, layouts=None):
    keys: dict = {}
    for r in rows:
        k = key(r.name)
        if k is None or (layouts and r.layout not in layouts):
            continue
        keys.setdefault((r.venue_id, r.snapshot_id), set()).add((k, r.date))
    return keys


def test_listing_changes(spark, folder, rows, page_snapshots):
    keys = _snapshot_keys(rows)
    expected = set()
    for venue, snaps in page_snapshots.items():
        for prev, cur in zip(snaps, snaps[1:]):
            a, b = keys.get((venue, prev), set()), keys.get((venue, cur), set())
            expected |= {(venue, cur, prev, k, d, "added") for k, d in b - a}
            expected |= {(venue, cur, prev, k, d, "removed") for k, d in a - b}
    got = {tuple(r) for r in an.listing_changes(spark, folder).collect()}
    assert got == expected


def test_price_changes(spark, folder, rows, page_snapshots):
    first: dict = {}
    for r in rows:
        k = key(r.name)
        if k is None or r.layout not in METRO_LAYOUTS:
            continue
        sk = (r.venue_id, r.snapshot_id, k, r.date)
        if sk not in first or r.card_pos < first[sk].card_pos:
            first[sk] = r
    expected = set()
    for venue, snaps in page_snapshots.items():
        for prev, cur in zip(snaps, snaps[1:]):
            for (v, s, k, d), r in first.items():
                if v == venue and s == cur and (v, prev, k, d) in first:
                    old = first[(v, prev, k, d)].clean_cost
                    if old != r.clean_cost:
                        expected.add((venue, cur, prev, k, d, old, r.clean_cost))
    got = {tuple(r) for r in an.price_changes(spark, folder).collect()}
    assert got == expected


def test_weekday_show_counts(spark, folder, rows):
    shows = {
        (r.layout, r.venue_id, key(r.name), r.clean_date)
        for r in rows
        if r.layout in METRO_LAYOUTS and key(r.name) and r.clean_date is not None
    }
    expected: dict = {}
    for layout, _, _, day in shows:
        dow = day.strftime("%a")
        expected[(layout, dow)] = expected.get((layout, dow), 0) + 1
    got = {(r.layout, r.dow): r.shows for r in an.weekday_show_counts(spark, folder).collect()}
    assert got == expected


def test_approx_distinct_acts_within_bound(spark, folder, rows):
    exact: dict = {}
    for r in rows:
        if key(r.name):
            exact.setdefault(r.venue_id, set()).add(key(r.name))
    got = {r.venue_id: r.acts for r in an.approx_distinct_acts(spark, folder).collect()}
    assert set(got) == set(exact)
    for venue, names in exact.items():
        assert abs(got[venue] - len(names)) <= 0.05 * len(names)


def test_approx_price_quantiles_rank_bound(spark, folder, rows):
    prices: dict = {}
    for r in rows:
        if r.clean_cost is not None:
            prices.setdefault(r.venue_id, []).append(r.clean_cost)
    got = {r.venue_id: r for r in an.approx_price_quantiles(spark, folder).collect()}
    assert set(got) == set(prices)
    for venue, values in prices.items():
        values.sort()
        n = len(values)
        g = got[venue]
        assert g.n == n
        for q, value in ((0.5, g.p50), (0.9, g.p90)):
            lo = sum(v < value for v in values)
            hi = sum(v <= value for v in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_latest_snapshot_shows(spark, folder, rows, page_snapshots):
    newest = {venue: snaps[-1] for venue, snaps in page_snapshots.items()}
    expected = {(r.snapshot_id, r.venue_id, r.card_pos) for r in rows if newest[r.venue_id] == r.snapshot_id}
    build = ListingBuild(Inputs(spark, folder))
    got = {(r.snapshot_id, r.venue_id, r.card_pos) for r in latest_snapshot_shows_df(build).collect()}
    assert got == expected


def test_cross_source_matches(spark, folder, rows):
    catalog = Inputs(spark, folder).event_catalog.select(
        F.col("event.name").alias("name"), F.col("event.dates.start.localDate").alias("date")
    ).collect()
    counts: dict = {}
    for c in catalog:
        k = key(c.name)
        try:
            day = dt.date.fromisoformat(c.date) if c.date and len(c.date) == 10 else None
        except ValueError:
            day = None
        if k and day:
            counts[(k, day)] = counts.get((k, day), 0) + 1
    shows = {
        (r.venue_id, key(r.name), r.clean_date)
        for r in rows
        if r.layout in METRO_LAYOUTS and key(r.name) and r.clean_date is not None
    }
    expected = {(v, k, d, counts[(k, d)]) for v, k, d in shows if (k, d) in counts}
    got = {tuple(r) for r in an.cross_source_matches(spark, folder).collect()}
    assert got == expected


def test_crawl_snapshot_summary(spark, folder):
    pages = Inputs(spark, folder).site_pages.collect()
    venues = Inputs(spark, folder).venues.collect()
    listing_urls = {}
    for v in venues:
        if v.layout in ("dc9", "nine_thirty", "black_cat", "songbyrd", "cats_cradle"):
            listing_urls.setdefault(v.url, set()).add(v.venue_id)
    n_venues = sum(len(ids) for ids in listing_urls.values())
    got = {r.snapshot_id: r for r in an.crawl_snapshot_summary(spark, folder).collect()}
    by_snapshot: dict = {}
    for p in pages:
        by_snapshot.setdefault(p.snapshot_id, []).append(p)
    assert set(got) == set(by_snapshot)
    for snap, items in by_snapshot.items():
        ok = {p.url for p in items if p.http_status == 200 and p.html}
        urls = {p.url for p in items}
        distinct = sorted({(p.url, p.fetched_at) for p in items}, key=lambda x: x[1])
        median = distinct[(len(distinct) - 1) // 2][1]
        times: dict = {}
        for url, at in distinct:
            times.setdefault(url, set()).add(at)
        covered = set().union(*[listing_urls.get(u, set()) for u in ok]) if ok else set()
        g = got[snap]
        assert g.rows == len(items)
        assert (g.first_fetch, g.last_fetch) == (min(p.fetched_at for p in items), max(p.fetched_at for p in items))
        assert (g.urls, g.failed_urls) == (len(urls), len(urls - ok))
        assert g.refetched_urls == sum(1 for t in times.values() if len(t) > 1)
        assert g.venues_missing == n_venues - len(covered)
        assert g.late_rows == sum(1 for p in items if p.fetched_at > median + dt.timedelta(hours=24))


@pytest.fixture(scope="module")
def enriched(spark, folder):
    inputs = Inputs(spark, folder)
    from showbill.operators.enrich import artist_profiles, attach_artists

    profiles = artist_profiles(inputs.search_responses, inputs.related_responses)
    rows = attach_artists(ListingBuild(inputs).listings(), profiles, "ci")
    return rows.select("snapshot_id", "venue_id", "card_pos", "name", "date", "cost", "artist_id", "matched", "genres").collect()


@pytest.fixture(scope="module")
def related_names(spark, folder):
    from showbill.sources import responses as rs

    return {r.artist_id: r.rel_names for r in rs.collect_related(Inputs(spark, folder).related_responses).collect()}


def test_venue_snapshot_health(spark, folder, enriched):
    build = ListingBuild(Inputs(spark, folder))
    pages = {(p.venue_id, p.snapshot_id): p for p in build.pages.collect()}
    rejects: dict = {}
    for r in build.rejects().collect():
        rejects[(r.venue_id, r.snapshot_id)] = rejects.get((r.venue_id, r.snapshot_id), 0) + 1
    fetches: dict = {}
    for p in Inputs(spark, folder).site_pages.select("snapshot_id", "url").collect():
        fetches[(p.snapshot_id, p.url)] = fetches.get((p.snapshot_id, p.url), 0) + 1
    priced = {
        (r.snapshot_id, r.venue_id, r.card_pos): v
        for r, v in zip(enriched, spark.createDataFrame([(e.cost,) for e in enriched], "c string").select(tx.clean_cost("c")).collect())
    }
    got = {(r.venue_id, r.snapshot_id): r for r in an.venue_snapshot_health(spark, folder).collect()}
    assert set(got) == set(pages)
    for key, page in pages.items():
        rows = [e for e in enriched if (e.venue_id, e.snapshot_id) == key]
        g = got[key]
        assert (g.layout, g.cards) == (page.layout, page.n_cards)
        assert (g.kept, g.rejects) == (len(rows), rejects.get(key, 0))
        assert g.matched == sum(1 for e in rows if e.matched)
        assert g.priced == sum(1 for e in rows if priced[(e.snapshot_id, e.venue_id, e.card_pos)][0] is not None)
        assert g.fetches == fetches[(page.snapshot_id, page.url)]


def test_genre_mix_by_venue(spark, folder, enriched):
    shows: dict = {}
    for r in enriched:
        k = key(r.name)
        if k is None:
            continue
        sk = (r.venue_id, k, r.date)
        if sk not in shows or (r.snapshot_id, -r.card_pos) > (shows[sk].snapshot_id, -shows[sk].card_pos):
            shows[sk] = r
    expected: dict = {}
    for (venue, _, _), r in shows.items():
        for genre in set(r.genres or []):
            expected[(venue, genre)] = expected.get((venue, genre), 0) + 1
    got = {(r.venue_id, r.genre): r.shows for r in an.genre_mix_by_venue(spark, folder).collect()}
    assert got == expected


def test_top_related_artists(spark, folder, enriched, related_names):
    acts = {r.artist_id for r in enriched if r.matched}
    counts: dict = {}
    for act in acts:
        for name in set(related_names.get(act) or []):
            counts[name] = counts.get(name, 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.rank, r.rel_name, r.acts) for r in an.top_related_artists(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, name, n) for i, (name, n) in enumerate(ranked)]


def test_shows_by_related(spark, folder, enriched, related_names, page_snapshots):
    per_artist: dict = {}
    for r in enriched:
        if r.matched:
            per_artist[r.artist_id] = per_artist.get(r.artist_id, 0) + 1
    seed = sorted(per_artist.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    wanted: dict = {}
    for pos, name in enumerate(related_names.get(seed) or []):
        k = key(name)
        if k is not None and k not in wanted:
            wanted[k] = pos
    newest = {venue: snaps[-1] for venue, snaps in page_snapshots.items()}
    expected = {
        (r.snapshot_id, r.venue_id, r.card_pos, r.name, wanted[key(r.name)])
        for r in enriched
        if newest[r.venue_id] == r.snapshot_id and key(r.name) in wanted
    }
    got = {tuple(r) for r in an.shows_by_related(spark, folder).collect()}
    assert got == expected
