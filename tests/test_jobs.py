"""Table-writing jobs: CSV round trip, history merge, incremental rebuild."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from showbill.plans import jobs, shows
from showbill.plans.events import decode_responses
from showbill.plans.listings import METRO_LAYOUTS, ListingBuild
from showbill.plans.sinks import SHOW_EXPORT_COLUMNS, export_csv, read_csv_export
from showbill.session import shared_folder
from showbill.sources import pages
from showbill.sources.tables import EVENT_RESPONSES, Inputs


def _scratch(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"showbill-{name}-")


@pytest.fixture(scope="module")
def metro(spark, small_dir):
    return shows.metro_shows(spark, small_dir).cache()


def test_csv_round_trip_keeps_nulls_empties_quotes_and_lists(spark):
    rows = [
        (0, None, "", 'say "hi"', "Sat\n12\nNov", ["a", 'b"c'], None, 12.5, True),
        (1, "  padded  ", "x,y", "plain", None, [], ["z"], None, False),
    ]
    df = spark.createDataFrame(
        rows,
        "row_index int, name string, openers string, date string, doors string, genres array<string>, "
        "rel_artists array<string>, clean_cost double, indie boolean",
    )
    path = os.path.join(_scratch("csv"), "out")
    export_csv(df, path)
    back = {r.row_index: r for r in read_csv_export(spark, path, df.columns).collect()}
    assert back["0"].name is None and back["0"].openers == "" and back["0"].date == 'say "hi"'
    assert back["0"].doors == "Sat\n12\nNov"
    assert back["0"].genres == '["a","b\\"c"]' and back["0"].rel_artists is None
    assert back["0"].clean_cost == "12.5" and back["0"].indie == "true"
    assert back["1"].name == "  padded  " and back["1"].openers == "x,y"
    assert back["1"].genres == "[]" and back["1"].clean_cost is None


def test_metro_job_writes_tables_and_exports(spark, small_dir, metro):
    paths = jobs.run_metro_job(Inputs(spark, small_dir), _scratch("metro"))
    written = spark.read.parquet(paths["shows"])
    assert written.count() == metro.count()
    exported = read_csv_export(spark, paths["shows_csv"], SHOW_EXPORT_COLUMNS)
    got = sorted(((r.row_index, r.name, r.cost, r.clean_date, r.indie) for r in exported.collect()), key=repr)
    want = sorted((
        (str(r.row_index), r.name, r.cost, r.clean_date and r.clean_date.isoformat(), str(r.indie).lower())
        for r in metro.collect()
    ), key=repr)
    assert got == want
    top = read_csv_export(spark, paths["top_shows_csv"], SHOW_EXPORT_COLUMNS)
    assert top.count() == shows.top_shows_of(metro).count()


def _history_rows(spark, path):
    return sorted((tuple(r) for r in jobs.show_history(spark, path).collect()), key=repr)


def test_history_merge_is_idempotent_and_order_free(spark, metro):
    snapshots = sorted(r.snapshot_id for r in metro.select("snapshot_id").distinct().collect())
    assert len(snapshots) >= 2
    all_at_once = os.path.join(_scratch("hist-a"), "sightings")
    jobs.merge_show_history(metro, all_at_once, metro)
    one_by_one = os.path.join(_scratch("hist-b"), "sightings")
    for snapshot in reversed(snapshots):
        jobs.merge_show_history(metro, one_by_one, metro.where(F.col("snapshot_id") == snapshot))
    jobs.merge_show_history(metro, one_by_one, metro.where(F.col("snapshot_id") == snapshots[0]))
    assert _history_rows(spark, all_at_once) == _history_rows(spark, one_by_one)
    # A merge of snapshots that have no shows any more takes their sightings away.
    jobs.merge_show_history(metro.limit(0), one_by_one, metro)
    assert _history_rows(spark, one_by_one) == []


def test_history_summary_matches_brute_force(spark, metro):
    path = os.path.join(_scratch("hist-c"), "sightings")
    jobs.merge_show_history(metro, path, metro)
    expected: dict = {}
    for r in metro.collect():
        key = (r.name or "").strip().lower()
        if not key or r.clean_date is None:
            continue
        k = (r.venue_id, key, r.clean_date)
        expected.setdefault(k, []).append(r)
    summary = {(r.venue_id, r.name_key, r.clean_date): r for r in jobs.show_history(spark, path).collect()}
    assert set(summary) == set(expected)
    for k, items in expected.items():
        snaps = {i.snapshot_id for i in items}
        latest = min((i for i in items if i.snapshot_id == max(snaps)), key=lambda i: i.card_pos)
        got = summary[k]
        assert (got.first_snapshot, got.last_snapshot, got.times_seen) == (min(snaps), max(snaps), len(snaps))
        assert (got.cost, got.clean_cost) == (latest.cost, latest.clean_cost)


def test_incremental_runs_over_growing_prefixes_equal_full_rebuild(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    pages = inputs.site_pages
    cut_times = sorted(r.fetched_at for r in pages.select("fetched_at").distinct().collect())
    state = _scratch("incr")
    for run, cut in enumerate([cut_times[len(cut_times) // 3], cut_times[2 * len(cut_times) // 3], cut_times[-1]]):
        prefix = inputs.replace(site_pages=pages.where(F.col("fetched_at") <= F.lit(cut)))
        jobs.run_incremental_metro(prefix, state, run_id=run + 1)
    # A repeated run with nothing new changes nothing.
    jobs.run_incremental_metro(inputs, state, run_id=10)
    got = sorted((tuple(r) for r in jobs.incremental_shows(spark, state).collect()), key=repr)
    full = shows.metro_shows_df(ListingBuild(inputs, METRO_LAYOUTS)).select(*jobs.INCREMENTAL_COLUMNS)
    assert got == sorted((tuple(r) for r in full.collect()), key=repr)


def test_incremental_resumes_after_a_stop_before_commit(spark, small_dir):
    import shutil

    inputs = Inputs(spark, small_dir)
    pages = inputs.site_pages
    cut_times = sorted(r.fetched_at for r in pages.select("fetched_at").distinct().collect())
    state = _scratch("incr-stop")
    first = inputs.replace(site_pages=pages.where(F.col("fetched_at") <= F.lit(cut_times[len(cut_times) // 2])))
    jobs.run_incremental_metro(first, state, run_id=1)
    before = sorted((tuple(r) for r in jobs.incremental_shows(spark, state).collect()), key=repr)
    jobs.run_incremental_metro(inputs, state, run_id=2)
    # Simulate a stop after the rows were written but before the marks (the
    # commit) were: drop this test's own marks of run 2.  The table is as before.
    shutil.rmtree(os.path.join(state, "marks", "run=2"))
    assert before and sorted((tuple(r) for r in jobs.incremental_shows(spark, state).collect()), key=repr) == before
    jobs.run_incremental_metro(inputs, state, run_id=3)
    got = sorted((tuple(r) for r in jobs.incremental_shows(spark, state).collect()), key=repr)
    full = shows.metro_shows_df(ListingBuild(inputs, METRO_LAYOUTS)).select(*jobs.INCREMENTAL_COLUMNS)
    assert got == sorted((tuple(r) for r in full.collect()), key=repr)


EVENT = {
    "name": "Show", "dates": {"start": {"localDate": "2023-05-01"}}, "classifications": [{"genre": {"name": "Rock"}}],
    "_embedded": {"venues": [{"name": "Hall", "city": {"name": "A"}, "state": {"name": "B"}, "address": {}, "location": {}}]},
}


def _response(spark, rows):
    """Made-up ticketing answers: (request, minute of the fetch, body or events)."""
    body = lambda b: b if b is None or isinstance(b, str) else json.dumps({"_embedded": {"events": b}})
    at = lambda minute: dt.datetime(2023, 1, 1, 10, minute)
    return spark.createDataFrame([(r, "DC", "", "", at(m), body(b)) for r, m, b in rows], EVENT_RESPONSES)


def test_events_table_is_the_same_for_any_order_and_replay_of_batches(spark, small_dir):
    Inputs(spark, small_dir)
    events = [EVENT | {"id": i, "priceRanges": [{"min": p, "max": p}]} for i, p in (("a", 1), ("a", 2), ("b", 3))]
    batches = [_response(spark, [(1, 1, [events[0], events[2]])]), _response(spark, [(2, 2, [events[1]])])]
    tables = []
    for order in ([0, 1], [1, 0, 0, 1]):
        table = os.path.join(_scratch("events"), "table")
        for run, batch in enumerate(order):
            jobs.merge_ticketed_events(batches[batch], table, run)
        tables.append(sorted((r.id, r.request_id, r.low_price) for r in jobs.current_events(spark, table).collect()))
    assert tables == [[("a", 2, 2.0), ("b", 1, 3.0)]] * 2


def test_only_bodies_of_one_valid_json_value_parse(spark, small_dir):
    Inputs(spark, small_dir)
    good = '{"_embedded": {"events": [{"id": "x", "id": "y"}]}}'
    bodies = {good: "ok", good + " left over": "corrupt", good + "]": "corrupt", good + "," + good: "corrupt", "": "corrupt",
              good[:-1]: "corrupt", "{}": "empty", "null": "empty", None: "null"}
    decoded = decode_responses(_response(spark, [(k, 0, b) for k, b in enumerate(bodies)]))
    assert {r.request_id: r.status for r in decoded.collect()} == dict(enumerate(bodies.values()))


def test_quarantine_keeps_corrupt_bodies_as_received(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    responses = _response(spark, [(1, 0, "{broken"), (2, 0, "{}"), (3, 0, None), (4, 0, [EVENT | {"id": "x"}]), (5, 0, [{"id": "y"}])])
    paths = jobs.run_quarantine_job(inputs.replace(event_responses=responses), _scratch("quarantine"))
    rows = {name: spark.read.parquet(path).collect() for name, path in paths.items()}
    assert [(r.request_id, r.body) for r in rows["corrupt_responses"]] == [(1, "{broken")]
    assert sorted((r.request_id, r.status) for r in rows["empty_responses"]) == [(2, "empty"), (3, "null")]
    assert [r.request_id for r in rows["event_rejects"]] == [5]
    assert len(rows["fetch_rejects"]) == pages.fetch_rejects(inputs.site_pages).count()


def test_events_of_a_chosen_state_and_period(spark, small_dir):
    inputs, out = Inputs(spark, small_dir), _scratch("chosen") + "/events"
    jobs.run_events_job(inputs, out, ["NC"], "2023-03-01", "2023-09-01")
    for _ in range(2):  # a second state joins the first, and asking again adds nothing
        jobs.run_events_job(inputs, out, ["VA"], "2023-03-01", "2023-09-01")
    wanted = inputs.event_catalog.where(
        "state_code in ('NC', 'VA') and country_code = 'US' and lower(classification) = 'music'"
        " and start_ts >= '2023-03-01' and start_ts < '2023-09-01'"
    )
    got = jobs.requested_events(spark, out)
    assert sorted(r.event_id for r in got.collect()) == sorted(r.event_id for r in wanted.collect()) != []


def test_a_cluster_must_name_a_shared_folder():
    unset = SimpleNamespace(get=lambda key, default: default)
    for master in ("spark://host:7077", "local-cluster[2,1,1024]"):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_folder(SimpleNamespace(conf=unset, sparkContext=context))
