"""Queries with a plain-SQL statement of their result, compared through DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from showbill.plans import analytics, events, jobs, listings, reviews, shows
from showbill.sources import pages, responses

TABLES = ["venues", "site_pages", "search_responses", "related_responses", "event_responses", "event_catalog", "url_reviews"]

CASES = {
    "scan_pages": (listings.scan_pages, pages.SCAN_PAGES_SQL),
    "fetch_rejects": (listings.fetch_rejects, pages.FETCH_REJECTS_SQL),
    "route_venues": (listings.route_venues, pages.ROUTE_VENUES_SQL),
    "artist_search_hits": (shows.artist_search_hits, responses.ARTIST_SEARCH_HITS_SQL),
    "artist_related_edges": (shows.artist_related_edges, responses.ARTIST_RELATED_EDGES_SQL),
    "collect_related": (shows.collect_related, responses.COLLECT_RELATED_SQL),
    "flatten_catalog_events": (events.flatten_catalog_events, events.FLATTEN_CATALOG_EVENTS_SQL),
    "search_events": (events.search_events, events.SEARCH_EVENTS_SQL),
    "earliest_events": (events.earliest_events, events.EARLIEST_EVENTS_SQL),
    "catalog_state_events": (events.catalog_state_events, events.CATALOG_STATE_EVENTS_SQL),
    "catalog_daily_counts": (events.catalog_daily_counts, events.CATALOG_DAILY_COUNTS_SQL),
    "catalog_venue_counts": (events.catalog_venue_counts, events.CATALOG_VENUE_COUNTS_SQL),
    "catalog_price_bands": (events.catalog_price_bands, events.CATALOG_PRICE_BANDS_SQL),
    "scan_event_responses": (events.scan_event_responses, events.SCAN_EVENT_RESPONSES_SQL),
    "ticketed_events": (events.ticketed_events, events.TICKETED_EVENTS_SQL),
    "ticketed_events_upsert": (jobs.ticketed_events_upsert, events.TICKETED_EVENTS_UPSERT_SQL),
    "ticketed_price_changes": (events.ticketed_price_changes, events.TICKETED_PRICE_CHANGES_SQL),
    "crawl_snapshot_summary": (analytics.crawl_snapshot_summary, analytics.CRAWL_SNAPSHOT_SUMMARY_SQL),
    "url_block_list": (reviews.url_block_list, reviews.URL_BLOCK_LIST_SQL),
}


def _value(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_value(v) for v in row) for row in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql_statement(spark, folder, duck, name):
    query, sql = CASES[name]
    got = query(spark, folder)
    result = duck.execute(sql)
    assert got.columns == [d[0] for d in result.description]
    assert _rows(got.collect()) == _rows(result.fetchall())
