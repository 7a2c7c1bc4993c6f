"""Session settings that hold while pages are parsed."""

from __future__ import annotations

from showbill.plans import listings
from showbill.session import ARROW_BATCH_ROWS
from showbill.sources import tables

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_pages_reach_python_in_small_batches_on_any_session(spark, monkeypatch):
    empty = {name: spark.createDataFrame([], tables.SCHEMAS[name]) for name in ("site_pages", "venues")}
    build = listings.ListingBuild(tables.Inputs(spark, "").replace(**empty))
    seen, before = [], spark.conf.get(SETTING)

    def recorded(df):
        seen.append(int(spark.conf.get(SETTING)))
        return df

    monkeypatch.setattr(listings, "materialize", recorded)
    spark.conf.set(SETTING, "10000")
    try:
        assert build.parsed.columns
        assert seen == [ARROW_BATCH_ROWS]
        assert spark.conf.get(SETTING) == "10000"
    finally:
        spark.conf.set(SETTING, before)
