"""Ticketing API bodies: decode status, flattening, rejects, upserts, price changes.

Every response body below is made up for the test, including the corrupt ones.
"""

from __future__ import annotations

import datetime as dt
import json

from showbill.plans import events as ev
from showbill.sources import tables as tb

T0 = dt.datetime(2023, 2, 1, 12, 0, 0)


def event(eid, name="Low Orbit", prices=((20, 35), (90, 120)), city=True, start=True, genre=True, venue=True):
    venue_obj = {
        "name": "Example Hall",
        "state": {"name": "North Carolina"},
        "address": {"line1": "1 Example St"},
        "location": {"latitude": "35.99", "longitude": "-78.90"},
    }
    if city:
        venue_obj["city"] = {"name": "Durham"}
    body = {"id": eid, "name": name, "dates": {"start": {"localDate": "2023-02-03"}} if start else {}}
    body["classifications"] = [{"genre": {"name": "Rock"}}] if genre else []
    if prices is not None:
        body["priceRanges"] = [{"min": lo, "max": hi} for lo, hi in prices]
    body["_embedded"] = {"venues": [venue_obj] if venue else []}
    return body


def response(*events):
    return json.dumps({"_embedded": {"events": list(events)}, "page": {"size": 100}})


RESPONSES = [
    (1, "NC", "2022-10-24T00:00:00Z", "2023-10-24T00:00:00Z", T0, response(event("E1"), event("E2", prices=None))),
    (2, "NC", "2022-10-24T00:00:00Z", "2023-10-24T00:00:00Z", T0 + dt.timedelta(hours=1),
     response(event("E1", prices=((25, 35),)), event("E3", city=False), event("E4", start=False, genre=False))),
    (3, "DC", "2022-10-24T00:00:00Z", "2023-10-24T00:00:00Z", T0, '{"_embedded": {"events": [{"name": "cut'),
    (4, "DC", "2022-10-24T00:00:00Z", "2023-10-24T00:00:00Z", T0, None),
    (5, "DC", "2022-10-24T00:00:00Z", "2023-10-24T00:00:00Z", T0, '{"page": {"size": 0}}'),
    (6, "NC", "2022-10-24T00:00:00Z", "2023-10-24T00:00:00Z", T0 + dt.timedelta(hours=2), response(event("E1"))),
]


def _responses(spark):
    return spark.createDataFrame(RESPONSES, tb.EVENT_RESPONSES)


def test_scan_status_and_counts(spark):
    got = {r.request_id: (r.status, r.n_events) for r in ev.scan_event_responses_df(_responses(spark)).collect()}
    assert got == {1: ("ok", 2), 2: ("ok", 3), 3: ("corrupt", 0), 4: ("null", 0), 5: ("empty", 0), 6: ("ok", 1)}


def test_flatten_first_price_and_rejects(spark):
    rows = {(r.request_id, r.event_pos): r for r in ev.ticketed_events_df(_responses(spark)).collect()}
    assert set(rows) == {(1, 0), (1, 1), (2, 0), (6, 0)}
    first = rows[(1, 0)]
    assert (first.low_price, first.high_price, first.genre, first.city, first.lat) == (20.0, 35.0, "Rock", "Durham", "35.99")
    assert (rows[(1, 1)].low_price, rows[(1, 1)].high_price) == (None, None)
    rejects = {(r.request_id, r.event_pos): r.errors for r in ev.ticketed_event_rejects(_responses(spark)).collect()}
    assert rejects == {
        (2, 1): ["missing:venues[0].city"],
        (2, 2): ["missing:dates.start", "missing:classifications[0].genre"],
    }


def test_upsert_keeps_latest_fetch(spark):
    events = ev.response_events(_responses(spark))
    latest = {r.id: (r.request_id, r.low_price) for r in ev.latest_event_versions(events.where("size(errors) = 0")).collect()}
    assert latest == {"E1": (6, 20.0), "E2": (1, None)}


def test_price_changes_between_sightings(spark):
    responses = _responses(spark)
    events = ev.response_events(responses).where("size(errors) = 0 AND id IS NOT NULL")
    # Brute force: order sightings per id and compare neighbours.
    sightings: dict[str, list] = {}
    for r in events.collect():
        sightings.setdefault(r.id, []).append(r)
    expected = set()
    for eid, items in sightings.items():
        items.sort(key=lambda r: (r.fetched_at, r.request_id, r.event_pos))
        for a, b in zip(items, items[1:]):
            if (a.low_price, a.high_price) != (b.low_price, b.high_price):
                expected.add((eid, b.request_id, b.event_pos, a.low_price, a.high_price, b.low_price, b.high_price))
    assert expected == {("E1", 2, 0, 20.0, 35.0, 25.0, 35.0), ("E1", 6, 0, 25.0, 35.0, 20.0, 35.0)}
    got = {
        (r.id, r.request_id, r.event_pos, r.old_low, r.old_high, r.new_low, r.new_high)
        for r in ev.event_price_changes(responses).collect()
    }
    assert got == expected
