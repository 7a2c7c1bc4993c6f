"""Plan checks: one Python stage at most, no cartesian products, no global windows."""

from __future__ import annotations

import re

import pytest

from showbill.plans import analytics, events, listings, shows

QUERIES = {
    "union_listings": listings.union_listings,
    "metro_shows": shows.metro_shows,
    "cradle_shows": shows.cradle_shows,
    "listing_changes": analytics.listing_changes,
    "venue_snapshot_health": analytics.venue_snapshot_health,
    "catalog_state_events": events.catalog_state_events,
    "ticketed_events": events.ticketed_events,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_discipline(spark, small_dir, name):
    plan = _plan(QUERIES[name](spark, small_dir))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, banned
    assert plan.count("MapInArrow") <= 1
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        first = spec.split(",")[0].strip()
        assert " ASC" not in first and " DESC" not in first, f"window without partition: {spec}"


def test_catalog_selection_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(events.catalog_state_events(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "country_code" in scan and "start_ts" in scan
