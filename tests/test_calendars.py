"""Calendar reports on made-up listings, requests and catalog rows, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
import random

import pytest
import test_listings as crawl
from pyspark.sql import functions as F

from showbill.functions import text as tx
from showbill.plans import calendars, shows
from showbill.sources import tables as tb

DAY = dt.date


@pytest.fixture(scope="module")
def data_dir(spark, small_dir, tmp_path_factory):
    """Low Orbit plays three nights at two venues; answers to requests are cut off or missing."""
    folder = str(tmp_path_factory.mktemp("calendar"))
    nine = "".join(crawl.nine_card(n, date=d) for n, d in (("Featured", ""), ("Low Orbit", "Fri 03 Feb"), ("Low Orbit ", "Mon 06 Feb"), ("X", "soon")))
    pages = [
        crawl.page(1, "https://nine.example/", nine),
        crawl.page(1, "https://dock.example/", crawl.dc9_card("LOW ORBIT", "", date="Sat FEB 4") + crawl.dc9_card("low orbit", "", date="Mon FEB 20")),
    ]
    body = '{"_embedded": {"events": [{"dates": {"start": {"localDate": "2023-01-04"}}}]}, "page": {"totalElements": %d}}'
    at = lambda day: f"2023-01-{day:02d}T00:00:00Z"
    requests = [
        (1, "DC", at(1), at(8), crawl.T0, body % 5),
        (2, "DC", at(6), at(8), crawl.T0, body % 1),
        (3, "DC", "2023-01-09T12:00:00Z", at(12), crawl.T0, None),
        (4, "DC", "later", at(30), crawl.T0, None),
    ]
    tables = {
        "venues": crawl.VENUES, "site_pages": pages, "search_responses": crawl.SEARCH, "related_responses": crawl.RELATED, "event_responses": requests,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, tb.SCHEMAS[name]).write.parquet(tb.table_path(folder, name))
    tb.read_table(spark, small_dir, "event_catalog").write.parquet(tb.table_path(folder, "event_catalog"))
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_dates_take_their_year_from_the_fetch(spark):
    texts = {
        ("Tue, Jan 3", DAY(2022, 12, 20)): DAY(2023, 1, 3),
        ("Sat DEC 31", DAY(2023, 1, 2)): DAY(2022, 12, 31),
        ("Friday February 29", DAY(2023, 6, 1)): DAY(2024, 2, 29),
        ("5 May 2021", DAY(2023, 6, 1)): DAY(2021, 5, 5),
        ("Marching 5", DAY(2023, 6, 1)): None,
        ("Feb 31", DAY(2023, 6, 1)): None,
        ("Sat\n04\nFeb", DAY(2023, 1, 1)): DAY(2023, 2, 4),
    }
    df = spark.createDataFrame([(*k, v) for k, v in texts.items()], "t string, f date, want date")
    assert [r.t for r in df.where(~tx.dated_near("t", "f").eqNullSafe(df["want"])).collect()] == []
    assert {str(r[0]) for r in df.where("t like 'Tue%'").select(tx.dated_near("t", "f", 2030)).collect()} == {"2030-01-03"}


def test_tours_and_gaps(spark, data_dir):
    dated = calendars.dated_listings(spark, data_dir)
    assert rows(dated.where("venue_id = 1"), "card_pos", "weekday_agrees") == [(1, True), (2, True), (3, None)]
    routes = rows(calendars.act_tour_routes(spark, data_dir), "name_key", "route_start", "stop_no", "stops", "show_date", "venue_id")
    start = DAY(2023, 2, 3)
    assert routes == [("low orbit", start, k + 1, 3, d, v) for k, (d, v) in enumerate([(start, 1), (DAY(2023, 2, 4), 3), (DAY(2023, 2, 6), 1)])]
    gaps = calendars.catalog_listing_gaps(spark, data_dir).collect()
    assert all(DAY(2023, 1, 1) <= g.day <= DAY(2023, 1, 31) and g.events > 0 for g in gaps)
    assert {(g.venue_id, g.last_listed) for g in gaps} <= {(1, DAY(2023, 2, 6)), (3, DAY(2023, 2, 20))}


def test_requests_that_stay_open(spark, data_dir):
    gaps = rows(calendars.event_request_gaps(spark, data_dir))
    assert gaps == [("DC", DAY(2023, 1, 10), DAY(2023, 1, 11), 2), ("DC", DAY(2023, 1, 4), DAY(2023, 1, 5), 2)]
    found = rows(calendars.state_period_events(spark, data_dir), "event_id")
    catalog = tb.read_table(spark, data_dir, "event_catalog").where("country_code = 'US' and lower(classification) = 'music' and state_code = 'DC'")
    asked = "(start_ts >= '2023-01-01' and start_ts < '2023-01-08') or (start_ts >= '2023-01-09 12:00:00' and start_ts < '2023-01-12')"
    assert found == rows(catalog.where(asked), "event_id")


def test_missed_artists_and_alerts(spark, data_dir):
    missed = rows(calendars.missed_artist_matches(spark, data_dir))
    assert missed == [("low orbit", "A1", 1, 1)]
    told = rows(calendars.show_alerts(spark, data_dir), "venue_id", "name_key", "show_date", "card_pos")
    assert told == [(1, "low orbit", DAY(2023, 2, 3), 1), (3, "low orbit", DAY(2023, 2, 4), 0)]


def test_calendar_holds_both_sources(spark, data_dir):
    calendar = calendars.concert_calendar(spark, data_dir)
    assert calendar.groupBy("state_code", "name_key", "show_date").count().where("count > 1").isEmpty()
    site = rows(calendar.where("site_venues > 0 and name_key = 'low orbit'"), "show_date", "venues", "low_price")
    assert (DAY(2023, 2, 3), ["Club Nine"], 20.0) in site and len(site) == 4
    assert calendar.agg({"catalog_events": "sum"}).first()[0] > 0


def test_one_calendar_file_for_each_venue(spark, data_dir, tmp_path):
    folder = str(tmp_path / "csv")
    for _ in range(2):
        calendars.export_venue_calendars(shows.metro_build(spark, data_dir), folder)
    files = glob.glob(f"{folder}/*/*/*.csv")
    assert len(files) == 2 == len({f.rpartition("/")[0] for f in files})
    back = rows(calendars.venue_calendar_export(spark, data_dir).where("venue_id = 1"), "row_index", "show_date", "name")
    assert back == [("0", "2023-02-03", "Low Orbit"), ("1", "2023-02-06", "Low Orbit"), ("2", None, "X")]


def test_a_page_without_shows_loses_its_earlier_file(spark, data_dir, tmp_path):
    """The page of venue 1 is exported again after all its made-up shows are gone."""
    folder = str(tmp_path / "csv")
    calendars.export_venue_calendars(shows.metro_build(spark, data_dir), folder)
    inputs = tb.Inputs(spark, data_dir)
    emptied = inputs.site_pages.withColumn("html", F.when(F.col("url") == "https://nine.example/", "<html><body>soon</body></html>").otherwise(F.col("html")))
    calendars.export_venue_calendars(calendars.ListingBuild(inputs.replace(site_pages=emptied), calendars.METRO_LAYOUTS), folder)
    files = {f.split("venue_id=")[1].split("/")[0]: open(f, encoding="utf-8").read().splitlines() for f in glob.glob(f"{folder}/*/*/*.csv")}
    assert files["1"] == [",".join(calendars.CALENDAR_FILE_COLUMNS)] and sorted(len(f) for f in files.values()) == [1, 3]


def test_joined_periods_equal_brute_force(spark):
    pick, start = random.Random(4), dt.datetime(2023, 1, 1)
    hours = [(pick.choice(["DC", "NC"]), a := pick.randint(0, 2000), a + pick.choice([1, 3, 30, 100])) for _ in range(120)]
    hours += hours[:20] + [("NC", 5000, 5024), ("NC", 5024, 5025)]
    at = lambda hour: start + dt.timedelta(hours=hour)
    table = spark.createDataFrame([(s, at(a), at(b)) for s, a, b in hours], "state_code string, start timestamp, end timestamp")
    wanted = []
    for state in ("DC", "NC"):
        covered = {h for s, a, b in hours if s == state for h in range(a, b)}
        firsts, lasts = (sorted(h for h in covered if h + step not in covered) for step in (-1, 1))
        wanted += [(state, at(a), at(b + 1)) for a, b in zip(firsts, lasts, strict=True)]
    assert rows(calendars.covered_periods(table)) == sorted(wanted, key=repr) and len(wanted) > 10
