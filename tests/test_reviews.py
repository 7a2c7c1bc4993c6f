"""Labelled URLs from made-up reviews."""

from __future__ import annotations

import datetime as dt

from showbill.plans import reviews
from showbill.sources.tables import URL_REVIEWS


def test_hosts_stay_on_one_side_and_the_latest_review_counts(spark):
    at = lambda month: dt.datetime(2023, month, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, "http://WWW.A.example:80/x", "unwanted", at(7)),
        (2, "http://WWW.A.example:80/x", " Ordinary\n", at(9)),
        (3, "https://me:pw@a.example?y", "ordinary", at(9)),
        (4, "http://late.example", "ORDINARY", at(8)),
        (5, "http://late.example", "unwanted", at(8)),
        (6, "http://late.example", "unsure", at(1)),
        (7, "late.example/none", "unwanted", at(1)),
        (8, "http:///path", "unwanted", at(1)),
        (9, "http://x.example", None, at(1)),
    ]
    found = reviews.labelled_urls(spark.createDataFrame(rows, URL_REVIEWS)).collect()
    assert {r.url: tuple(r)[1:] for r in found} == {
        "http://WWW.A.example:80/x": ("a.example", False, False),
        "https://me:pw@a.example?y": ("a.example", False, False),
        "http://late.example": ("late.example", True, True),
    }
