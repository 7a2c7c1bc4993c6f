"""Every show filter and listing report on the hand-built crawl, with expected rows worked out by hand."""

from __future__ import annotations

import pytest
import test_listings as crawl
from pyspark.sql import functions as F

from showbill.plans import jobs, listings, shows
from showbill.sources import tables as tb
from showbill.sources.tables import Inputs
from showbill.streaming import jobs as streams

# Made-up acts for the price and genre limits: a price at the cap, one beyond it, none, and a leading term.
EXTRA_PAGES = [
    crawl.page(3, "https://nine.example/", "".join(
        crawl.nine_card(name, cost=cost)
        for name, cost in (("Featured", "$1"), ("Low Orbit", "$20.00"), ("Indie Act", "$20.01"), ("Low Orbit", None), ("Unknown", "$25"))
    )),
    crawl.page(3, "https://cradle.example/events/", "".join(
        crawl.cradle_card(name, cost).replace("Fri, Oct", day)
        for name, cost, day in (
            ("Low Orbit", "$20 adv", "Fri, Oct"), ("Low Orbit", "$21 adv", "Fri, Oct"), ("Low Orbit", "$5 adv", "Sat, Oct"),
            ("Indie Act", "$5 adv", "Fri, Oct"), ("Alt Act", "$5 adv", "Fri, Oct"), ("Alt Act", None, "Fri, Oct"),
        )
    )),
]
EXTRA_SEARCH = [
    ("Indie Act", crawl.T0, crawl.search_body(("I1", "Indie Act", ["indie pop"]))),
    ("Alt Act", crawl.T0, crawl.search_body(("L1", "Alt Act", ["dream pop", "indie rock"]))),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("crawl"))
    tables = {
        "venues": crawl.VENUES,
        "site_pages": crawl.SITE_PAGES + EXTRA_PAGES,
        "search_responses": crawl.SEARCH + EXTRA_SEARCH,
        "related_responses": crawl.RELATED,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, tb.SCHEMAS[name]).write.parquet(tb.table_path(folder, name))
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_price_and_genre_filters_at_their_limits(spark, data_dir):
    newest = "snapshot_id = 3"
    cheap = shows.cheap_shows(spark, data_dir).where(newest)
    assert rows(cheap, "card_pos", "row_index", "clean_cost") == [(1, 0, 20.0), (3, 2, None)]
    indie = shows.indie_shows(spark, data_dir).where(newest)
    assert rows(indie, "card_pos", "name") == [(1, "Low Orbit"), (2, "Indie Act"), (3, "Low Orbit")]
    budget = shows.budget_shows(spark, data_dir).where(newest)
    assert rows(budget, "card_pos", "advanced_num") == [(0, 20.0), (2, 5.0), (3, 5.0), (4, 5.0)]
    # The term must stand later in the genre text, and the date text begin with Fri.
    assert rows(shows.budget_genre_day(spark, data_dir), "snapshot_id", "card_pos") == [(3, 4)]
    strict = shows.genre_flags_strict(spark, data_dir).where("indie")
    assert rows(strict, "snapshot_id", "venue_id", "card_pos") == [(3, 5, 4), (3, 5, 5)]


def test_chosen_filters_and_year(spark, data_dir):
    metro = shows.metro_shows_df(shows.metro_build(spark, data_dir), year=2027).where("snapshot_id = 3")
    assert {str(r.clean_date) for r in metro.collect()} == {"2027-02-03"}
    chosen = shows.top_shows_of(metro, max_cost=20.0, skip_weekday=None, terms=("rock",))
    assert rows(chosen, "card_pos") == [(1,)]
    assert rows(shows.top_shows_of(metro, skip_weekday="Fri"), "card_pos") == []


def test_club_and_cradle_exports(spark, data_dir):
    related = [f"Rel {k}" for k in range(7)]
    club = rows(shows.club930_shows(spark, data_dir).where("snapshot_id < 3"), "snapshot_id", "row_index", "name", "genres", "rel_artists")
    assert club == [(1, 0, "Low Orbit", ["indie rock"], related[:5]), (2, 0, "LOW ORBIT", None, None)]
    exported = rows(jobs.club930_csv_export(spark, data_dir), "row_index", "name", "cost", "genres", "rel_artists")
    assert ("1", "Indie Act", "$20.01", '["indie pop"]', "[]") in exported and len(exported) == 6
    cradle = rows(jobs.cradle_csv_export(spark, data_dir), "row_index", "name", "advanced_cost", "dayof_cost", "rel_artists")
    assert ("0", "Low Orbit", "$20", "$25", "[" + ",".join(f'"{r}"' for r in related) + "]") in cradle
    assert ("1", "Adv Act", ":", "$25", None) in cradle and len(cradle) == 7


def test_pending_lookups(spark, data_dir):
    names = [": Velvet Harbor", "Adv Act", "Second Act", "Sold Out Act", "Solo", "Third", "Unknown"]
    assert rows(shows.pending_searches(spark, data_dir), "name", "listings") == [(n, 1) for n in names]
    assert rows(shows.pending_related(spark, data_dir), "artist_id", "listings") == [("I1", 2), ("L1", 2)]


def test_page_reports(spark, data_dir):
    cards = rows(listings.explode_cards(spark, data_dir), "snapshot_id", "venue_id", "cards")
    assert cards == [(1, 1, 3), (1, 2, 3), (1, 3, 1), (1, 4, 2), (1, 5, 3), (2, 1, 2), (2, 2, 1), (3, 1, 5), (3, 5, 6)]
    assert rows(listings.ticket_page_prices(spark, data_dir), "snapshot_id", "url", "price") == [
        (1, "https://tix.dice.example/a", "$28.50")
    ]
    names = dict(rows(listings.act_names_cleaned(spark, data_dir).where("snapshot_id = 1"), "raw_name", "name"))
    assert names["DC9 Residency: Velvet Harbor"] == ": Velvet Harbor"
    assert names["PAPER & TWINE"] == "Paper & Twine" and names["low orbit | tour"] == "Low Orbit "
    assert rows(listings.doors_cost_split(spark, data_dir), "snapshot_id", "card_pos", "cost", "doors") == [
        (1, 0, "$20 Adv ", " Doors at 7:30"),
        (1, 2, None, "Doors at 8"),
        (2, 0, "$10 ", " Doors 9"),
    ]


def test_progress_counts_every_window(spark, data_dir):
    found = rows(streams.crawl_progress_stream(spark, data_dir), "venue_id", "window_start", "pages")
    fetched = [p for p in crawl.SITE_PAGES + EXTRA_PAGES if any(v[2] == p[1] for v in crawl.VENUES)]
    assert sum(r[2] for r in found) == len(fetched)
    assert {r[1].hour for r in found} == {9, 10}


def test_distinct_catalog_names_are_about_right(spark, mid_dir):
    from showbill.plans import events

    names = Inputs(spark, mid_dir).event_catalog.selectExpr("state_code", "nullif(lower(trim(event.name)), '') AS name").distinct()
    true = {r.state_code: r.n for r in names.groupBy("state_code").agg(F.count("name").alias("n")).collect()}
    found = {r.state_code: r.names for r in events.approx_catalog_names(spark, mid_dir).collect()}
    assert found.keys() == true.keys() and max(true.values()) > 50
    assert all(abs(found[state] - n) <= 0.05 * n for state, n in true.items())
