"""Streaming jobs: results equal the batch queries across stops and restarts."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from showbill.plans import events as ev
from showbill.plans.listings import ListingBuild, union_listings_df
from showbill.sources import responses as rs
from showbill.sources.tables import Inputs
from showbill.streaming import jobs as st


def _land(table: str, source_dir: str, folder: str, parts: int, sort_by: str, descending: bool = False) -> list[str]:
    """Split one landed table into ``parts`` files (not yet visible to the stream)."""
    data = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    order = "descending" if descending else "ascending"
    data = data.sort_by([(sort_by, order)])
    step = -(-data.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"{table}_{i:03d}.parquet.pending")
        pq.write_table(data.slice(i * step, step), name)
        names.append(name)
    return names


def _publish(pending: list[str]) -> None:
    for name in pending:
        os.rename(name, name.removesuffix(".pending"))


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="showbill-landing-")


def test_listings_stream_survives_restart_and_duplicates(spark, small_dir, landing):
    inputs = Inputs(spark, small_dir)
    files = _land("site_pages", small_dir, landing, 4, "fetched_at")
    out = tempfile.mkdtemp(prefix="showbill-listings-stream-")
    _publish(files[:2])
    st.start_listings_stream(spark, landing, inputs.venues, out, files_per_batch=1)
    _publish(files[2:])
    # The same rows landing again as a new file must not add or change cards.
    dup = os.path.join(landing, "site_pages_dup.parquet.pending")
    pq.write_table(pq.read_table(files[0].removesuffix(".pending")), dup)
    _publish([dup])
    st.start_listings_stream(spark, landing, inputs.venues, out, files_per_batch=1)
    got = _sorted(st.streamed_listings(spark, inputs, out).collect())
    want = union_listings_df(ListingBuild(inputs)).select(
        "snapshot_id", "venue_id", "card_pos", "layout", "name", "openers", "date", "doors", "cost", "location"
    )
    assert got == _sorted(want.collect())


def test_search_cache_ignores_older_late_answers(spark, small_dir, landing):
    # Newest answers land first, older ones later: the older must never win.
    files = _land("search_responses", small_dir, landing, 3, "searched_at", descending=True)
    out = tempfile.mkdtemp(prefix="showbill-search-stream-")
    _publish(files[:1])
    st.start_search_cache_stream(spark, landing, out, files_per_batch=1)
    _publish(files[1:])
    st.start_search_cache_stream(spark, landing, out, files_per_batch=1)
    got = _sorted(st.cached_search_hits(spark, out).collect())
    answers = Inputs(spark, small_dir).search_responses
    assert got == _sorted(rs.search_hits(answers).collect())
    tables = glob.glob(f"{out}/answers/*")
    assert len(tables) == 2 and spark.read.parquet(max(tables, key=os.path.getmtime)).count() <= answers.select("query").distinct().count()


def test_ticketed_events_stream_each_response_once(spark, mid_dir, landing):
    files = _land("event_responses", mid_dir, landing, 3, "request_id")
    out = tempfile.mkdtemp(prefix="showbill-events-stream-")
    _publish(files[:1])
    st.start_ticketed_events_stream(spark, landing, out, files_per_batch=1)
    st.start_ticketed_events_stream(spark, landing, out, files_per_batch=1)
    _publish(files[1:])
    st.start_ticketed_events_stream(spark, landing, out, files_per_batch=1)
    got = _sorted(st.streamed_events(spark, out).collect())
    want = ev.ticketed_events_df(Inputs(spark, mid_dir).event_responses)
    assert got == _sorted(want.collect())


def test_listings_stream_without_ticket_pages_uses_no_batch_prices(spark, small_dir, landing):
    import pyarrow.compute as pc

    inputs = Inputs(spark, small_dir)
    data = pq.read_table(os.path.join(small_dir, "site_pages.parquet"))
    no_tickets = data.filter(pc.invert(pc.match_substring(data["url"], "dice")))
    pq.write_table(no_tickets, os.path.join(landing, "site_pages_000.parquet"))
    out = tempfile.mkdtemp(prefix="showbill-listings-nodice-")
    st.start_listings_stream(spark, landing, inputs.venues, out)
    rows = st.streamed_listings(spark, inputs, out).where("layout = 'songbyrd'").collect()
    assert rows and all(r.cost is None for r in rows)


def test_streamed_listings_before_any_page(spark, small_dir):
    out = tempfile.mkdtemp(prefix="showbill-listings-empty-")
    assert st.streamed_listings(spark, Inputs(spark, small_dir), out).count() == 0
