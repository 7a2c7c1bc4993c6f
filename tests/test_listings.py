"""Listing extraction, union, index, rejects and enrichment on a hand-built crawl.

All venues, pages, artists and API bodies below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from showbill.operators.enrich import artist_profiles, attach_artists
from showbill.plans import shows as sh
from showbill.plans.listings import ListingBuild, union_listings_df
from showbill.sources import tables as tb
from showbill.sources.tables import Inputs

T0 = dt.datetime(2023, 1, 1, 10, 0, 0)

VENUES = [
    (1, "Club Nine", "https://nine.example/", "nine_thirty", "Washington", "DC", 1),
    (2, "Black Room", "https://black.example/schedule.html", "black_cat", "Washington", "DC", 2),
    (3, "Dock Nine", "https://dock.example/", "dc9", "Washington", "DC", 0),
    (4, "Byrd Hall", "https://byrd.example/events/", "songbyrd", "Washington", "DC", 3),
    (5, "Cradle", "https://cradle.example/events/", "cats_cradle", "Durham", "NC", 4),
    (6, "Grid Bar", "https://grid.example/cal", "legacy_grid", None, "VA", 9),
]


def nine_card(name, date="Fri 03 Feb", cost="$20.00", doors="Doors 7"):
    cost_html = f'<span class="price-range">{cost}</span>' if cost is not None else ""
    doors_html = f'<span class="doors">{doors}</span>' if doors is not None else ""
    return (
        '<article class="list-view-item card event-status-live">'
        f'<h3 class="h1 event-name headliners">{name}</h3><span class="dates">{date}</span>{doors_html}{cost_html}</article>'
    )


def black_card(name, show_text=None, date="Tuesday February 7"):
    text = f'<p class="show-text">{show_text}</p>' if show_text is not None else ""
    return f'<div class="show-details"><h1 class="headline">{name}</h1><h2 class="date">{date}</h2>{text}</div>'


def dc9_card(name, openers, date="Fri FEB 3", cost="$15"):
    return (
        '<article class="wfea-venue__event status-live city-washington region-dc country-us event__available">'
        f'<h2 class="wfea-venue__title wfea-header__title entry-title">{name}</h2>'
        f'<div class="wfea-venue__excerpt excerpt">{openers}</div><time class="eaw-time published">{date}</time>'
        f'<div class="wfea-venue__door-time door-time">Doors: 8</div><div class="wfea-venue__prices price">{cost}</div></article>'
    )


def byrd_card(name, href):
    return (
        '<div class="wpem-event-box-col wpem-col wpem-col-12 wpem-col-md-6 wpem-col-lg-4">'
        f'<div class="wpem-event-title">{name}</div><div class="wpem-from-date">Sat\n04\nFeb</div>'
        f'<div class="wpem-event-ticket-type"><a href="{href}">T</a></div></div>'
    )


def cradle_card(name, cost):
    span = f'<span class="">{cost}</span>' if cost is not None else ""
    return (
        '<div class="col-12 eventWrapper rhpSingleEvent py-4 px-0">'
        f'<h2 class="font1by25 font1By5remMD marginBottom3PX lineHeight12 font1By75RemSM font1By5RemXS mt-md-0 mb-md-2">{name}</h2>'
        '<div class="mb-0 eventMonth singleEventDate text-uppercase">Fri, Oct 28</div>'
        f'<div class="col-12 d-inline-block eventsColor eventCost pt-md-0 mt-md-0 mb-md-2">{span}</div>'
        '<div class="d-inline-block eventVenue"><a class="venueLink" href="/r">Back Room</a></div></div>'
    )


def ticket_page(price):
    return (
        '<html><body><div id="root"><div><div><div>h</div><div><div><div>w</div><div><div>a</div><div>b</div>'
        f"<div><div><div><span>{price}</span></div></div></div></div></div></div></div></div></div></body></html>"
    )


def page(snapshot, url, html, minutes=0, status=200):
    return (snapshot, url, T0 + dt.timedelta(minutes=minutes), status, html)


SITE_PAGES = [
    # snapshot 1
    page(1, "https://nine.example/", nine_card("Featured") + nine_card("Low Orbit") + nine_card("Nameless", doors=None)),
    page(1, "https://nine.example/", nine_card("Featured") + nine_card("Low Orbit"), minutes=-5),  # older fetch
    page(1, "https://black.example/schedule.html",
         black_card("PAPER &amp; TWINE", "$20 Adv / $25 DOS / Doors at 7:30") + black_card("second act") + black_card("third", "Doors at 8")),
    page(1, "https://dock.example/", dc9_card("DC9 Residency: Velvet Harbor", "with Zoë ✰ ✰ ✰ More info")),
    page(1, "https://byrd.example/events/",
         '<div id="event-listing-view">' + byrd_card("low orbit | tour", "https://tix.dice.example/a") + byrd_card("Solo", "https://other.example/b") + "</div>"),
    page(1, "https://tix.dice.example/a", ticket_page("$28.50")),
    page(1, "https://cradle.example/events/", cradle_card("Low Orbit", "$20 adv / $25 day of") + cradle_card("Sold Out Act", None) + cradle_card("Adv Act", "Adv: $15, Day of: $25")),
    page(1, "https://grid.example/cal", "<div>unsupported</div>"),
    page(1, "https://nine.example/about", "<p>not a listing</p>"),
    # snapshot 2: nine_thirty fetch failed, then a later valid refetch
    page(2, "https://nine.example/", None, status=500),
    page(2, "https://nine.example/", nine_card("Featured") + nine_card("LOW ORBIT", date="Sat 04 Feb"), minutes=30),
    page(2, "https://black.example/schedule.html", black_card("Only Act", "$10 / Doors 9")),
    page(2, "https://black.example/schedule.html", black_card("Only Act", "$10 / Doors 9")),  # exact copy
]


def search_body(*hits):
    return json.dumps({"artists": {"items": [{"id": i, "name": n, "genres": g} for i, n, g in hits]}})


SEARCH = [
    ("Low Orbit", T0, search_body(("A1", "Low Orbit", ["indie rock"]))),
    ("Low Orbit", T0 - dt.timedelta(days=1), search_body(("AX", "Old Answer", []))),
    ("LOW ORBIT", T0, search_body(("A1", "Low Orbit", ["indie rock"]))),
    ("Paper & Twine", T0, search_body(("A2", "Paper & Twine", ["baltimore club"]))),
    ("Low Orbit ", T0, search_body(("A1", "Low Orbit", ["indie rock"]))),
    ("Only Act", T0, search_body(("A9", "Somebody Else", ["pop"]), ("A3", "Only Act", ["jazz"]))),
    ("Adv Act", T0, '{"artists": {"items": [{"id": "A4", "na'),  # truncated body, made up for the test
]

RELATED = [
    ("A1", T0, json.dumps({"artists": [{"id": f"R{i}", "name": f"Rel {i}"} for i in range(7)]})),
    ("A1", T0 + dt.timedelta(days=1), '{"error": {"status": 500}}'),
    ("A2", T0, json.dumps({"artists": [{"id": "R1", "name": "Rel 1"}]})),
]


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    base = Inputs(spark, small_dir)
    return base.replace(
        venues=spark.createDataFrame(VENUES, tb.VENUES),
        site_pages=spark.createDataFrame(SITE_PAGES, tb.SITE_PAGES),
        search_responses=spark.createDataFrame(SEARCH, tb.SEARCH_RESPONSES),
        related_responses=spark.createDataFrame(RELATED, tb.RELATED_RESPONSES),
    )


@pytest.fixture(scope="module")
def union_rows(inputs):
    rows = union_listings_df(ListingBuild(inputs)).collect()
    return {(r.snapshot_id, r.venue_id, r.card_pos): r for r in rows}


def test_union_keeps_latest_valid_version_and_skips_featured_card(union_rows):
    nine = {k: r.name for k, r in union_rows.items() if k[1] == 1}
    assert nine == {(1, 1, 1): "Low Orbit", (2, 1, 1): "LOW ORBIT"}


def test_black_cat_title_case_and_show_text_carry(union_rows):
    first, second, third = (union_rows[(1, 2, i)] for i in range(3))
    assert first.name == "Paper & Twine" and (first.cost, first.doors) == ("$20 Adv ", " Doors at 7:30")
    assert second.name == "Second Act" and (second.cost, second.doors) == ("$20 Adv ", " Doors at 7:30")
    assert (third.cost, third.doors) == (None, "Doors at 8")
    assert union_rows[(2, 2, 0)].cost == "$10 "


def test_dc9_cleaning(union_rows):
    row = union_rows[(1, 3, 0)]
    assert row.name == ": Velvet Harbor"
    assert row.openers == "with Zo"


def test_songbyrd_cost_from_dice_ticket_page_only(union_rows):
    assert union_rows[(1, 4, 0)].name == "Low Orbit "
    assert union_rows[(1, 4, 0)].cost == "$28.50"
    assert union_rows[(1, 4, 1)].cost is None


def test_cats_cradle_rows_and_unsupported_layout(union_rows):
    cradle = {k[2]: r.cost for k, r in union_rows.items() if k[1] == 5}
    assert cradle == {0: "$20 adv / $25 day of", 1: None, 2: "Adv: $15, Day of: $25"}
    assert not any(k[1] == 6 for k in union_rows)


def test_rejects_report_missing_fields(inputs):
    rejects = ListingBuild(inputs).rejects().collect()
    assert [(r.snapshot_id, r.venue_id, r.card_pos, r.errors) for r in rejects] == [(1, 1, 2, ["missing:doors"])]


def test_snapshot_index_is_dense_and_ordered(inputs):
    rows = ListingBuild(inputs).listings(index="snapshot").collect()
    by_snapshot: dict[int, list] = {}
    for r in rows:
        by_snapshot.setdefault(r.snapshot_id, []).append(r)
    for snapshot, items in by_snapshot.items():
        ordered = sorted(items, key=lambda r: (r.venue_order, r.venue_id, r.card_pos))
        assert [r.row_index for r in ordered] == list(range(len(items))), snapshot


def test_match_rules(inputs):
    build = ListingBuild(inputs)
    profiles = artist_profiles(inputs.search_responses, inputs.related_responses)
    exact = {(r.snapshot_id, r.venue_id, r.card_pos): r for r in attach_artists(build.listings(), profiles, "exact").collect()}
    ci = {(r.snapshot_id, r.venue_id, r.card_pos): r for r in attach_artists(build.listings(), profiles, "ci").collect()}
    # "LOW ORBIT" is its own query; its first hit differs in case only.
    assert exact[(2, 1, 1)].artist_id is None and ci[(2, 1, 1)].artist_id == "A1"
    # A trailing space makes a different query, answered by the same artist but not equal.
    assert exact[(1, 4, 0)].artist_id is None and ci[(1, 4, 0)].artist_id is None
    # Only the second hit has the right name: never tried.
    assert ci[(2, 2, 0)].matched is False
    # Truncated latest answer: no match.
    assert ci[(1, 5, 2)].matched is False
    low = ci[(1, 1, 1)]
    assert low.genres == ["indie rock"]
    assert low.rel_top == [f"Rel {i}" for i in range(5)]
    assert low.rel_all == [f"Rel {i}" for i in range(7)]
    paper = ci[(1, 2, 0)]
    assert paper.rel_top == [] and paper.rel_all == ["Rel 1"]
    assert ci[(1, 3, 0)].genres is None and ci[(1, 3, 0)].rel_top is None


def test_metro_and_top_shows(inputs):
    build = ListingBuild(inputs, ("dc9", "nine_thirty", "black_cat", "songbyrd"))
    shows = {(r.snapshot_id, r.venue_id, r.card_pos): r for r in sh.metro_shows_df(build).collect()}
    paper = shows[(1, 2, 0)]
    assert paper.clean_cost == 20.0 and paper.weekday == "Tu" and paper.alt and not paper.indie
    assert paper.clean_date == dt.date(2023, 2, 7)
    low = shows[(1, 1, 1)]
    assert low.indie and low.clean_cost == 20.0 and low.weekday == "Fri"
    top = {(r.snapshot_id, r.venue_id, r.card_pos) for r in sh.top_shows_of(sh.metro_shows_df(build)).collect()}
    assert (1, 2, 0) in top and (1, 1, 1) in top
    assert (1, 2, 1) not in top  # unmatched, no genre flag
    assert all(shows[k].row_index == r for k, r in [((1, 3, 0), 0), ((1, 1, 1), 1)])


def test_cradle_shows_drop_sold_out_and_renumber(inputs):
    rows = sh.cradle_shows_df(ListingBuild(inputs, ("cats_cradle",))).collect()
    got = {r.card_pos: (r.row_index, r.advanced_cost, r.dayof_cost, r.rel_artists) for r in rows}
    assert got == {0: (0, "$20", "$25", [f"Rel {i}" for i in range(7)]), 2: (1, ":", "$25", None)}


def test_opt_in_corrections_through_the_show_table(inputs):
    from showbill.functions.text import Corrections

    fix = Corrections(
        skip_show_text_carry=True, plain_related_slice=True, strip_before_match=True, three_letter_weekdays=True
    )
    build = ListingBuild(inputs, ("dc9", "nine_thirty", "black_cat", "songbyrd"), fix=fix)
    shows = {(r.snapshot_id, r.venue_id, r.card_pos): r for r in sh.metro_shows_df(build).collect()}
    assert (shows[(1, 2, 1)].cost, shows[(1, 2, 1)].doors) == (None, None)
    assert shows[(1, 2, 0)].weekday == "Tue" and shows[(1, 2, 0)].rel_artists == ["Rel 1"]
    assert shows[(1, 4, 0)].genres == ["indie rock"]
    top = {(r.snapshot_id, r.venue_id, r.card_pos) for r in sh.top_shows_of(sh.metro_shows_df(build)).collect()}
    assert (1, 2, 0) not in top
