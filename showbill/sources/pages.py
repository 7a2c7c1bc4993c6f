"""Landed venue pages: valid-fetch selection, rejects and routing to venues.

A crawl may fetch one URL several times within a snapshot (retries, late
refetches, exact duplicate rows).  The usable version of a page is its latest
valid fetch (HTTP 200 with non-empty markup); fetches of one page at the same
time are copies.

The choice is made after parsing, among small rows, by an aggregate that Spark
computes partially on the map side.  So markup is neither sorted nor shuffled,
and many copies of one hot page collapse before they meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showbill.operators.html import LAYOUTS

SUPPORTED_LAYOUTS = tuple(LAYOUTS)


def is_valid_fetch() -> Column:
    """HTTP 200 with markup that is neither NULL nor empty."""
    return (F.col("http_status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0)


def newest_versions(rows: DataFrame, keys: list[str], time: str = "fetched_at") -> DataFrame:
    """For every combination of ``keys`` the row of the latest ``time``."""
    rest = [name for name in rows.columns if name not in (*keys, time)]
    return rows.groupBy(*keys).agg(F.max(time).alias(time), F.max_by(F.struct(*rest), time).alias("v")).select(*keys, time, "v.*")


def scan_pages(site_pages: DataFrame) -> DataFrame:
    """One row per (snapshot_id, url) that has a valid fetch.

    Columns: snapshot_id, url, fetched_at (of the kept version), html_chars
    (its length in characters) and fetches (all rows of the key, duplicates
    and failed fetches included).
    """
    stats = site_pages.groupBy("snapshot_id", "url").agg(
        F.count(F.lit(1)).cast("int").alias("fetches"),
        F.max(F.when(is_valid_fetch(), F.struct("fetched_at", F.length("html").alias("chars")))).alias("v"),
    )
    return stats.where(F.col("v").isNotNull()).select(
        "snapshot_id",
        "url",
        F.col("v.fetched_at").alias("fetched_at"),
        F.col("v.chars").cast("int").alias("html_chars"),
        "fetches",
    )


def fetch_rejects(site_pages: DataFrame) -> DataFrame:
    """Fetches that cannot be used, one row per (snapshot_id, url, fetched_at).

    reason is ``status`` for a non-200 answer, else ``empty`` for missing
    markup; recovered tells whether the same page has a valid fetch at all.
    """
    flagged = site_pages.select("snapshot_id", "url", "fetched_at", "http_status", is_valid_fetch().alias("ok"))
    recovered = flagged.groupBy("snapshot_id", "url").agg(F.max("ok").alias("recovered"))
    bad = (
        flagged.where(~F.col("ok"))
        .groupBy("snapshot_id", "url", "fetched_at")
        .agg(F.min("http_status").alias("http_status"))
    )
    return bad.join(recovered, ["snapshot_id", "url"], "left").select(
        "snapshot_id",
        "url",
        "fetched_at",
        "http_status",
        F.when(F.col("http_status") != 200, "status").otherwise("empty").alias("reason"),
        F.coalesce("recovered", F.lit(False)).alias("recovered"),
    )


def route_venues(pages: DataFrame, venues: DataFrame, layout: str | None = None) -> DataFrame:
    """Tie pages to venues by exact URL; pages at other URLs are left out.

    The venue table is a crawl configuration (one row per venue site), so the
    join is planned as a broadcast whenever its measured size is under the
    session's broadcast threshold and as a shuffle join otherwise.  Asking for
    a layout no venue has gives an empty result.
    """
    venue_cols = venues.select("url", "venue_id", "venue", "layout", "venue_order")
    if layout is not None:
        venue_cols = venue_cols.where(F.col("layout") == layout)
    return pages.join(venue_cols, "url")


def route_for_parse(
    pages: DataFrame, venues: DataFrame, layouts=SUPPORTED_LAYOUTS, with_tickets: bool = True
) -> DataFrame:
    """Tie pages (snapshot_id, url, fetched_at, html) to their role for parsing.

    Adds venue_id, layout and venue_order (NULL for pages that are no
    venue's URL) and is_ticket (URL contains ``dice``); pages that are
    neither a listing nor a ticket page are dropped.  A URL shared by several
    venues is a ticket page on its lowest venue id only, so each ticket page
    appears once.  The venue table is a crawl configuration, so the join is
    planned as a broadcast whenever its measured size allows.
    """
    by_url = Window.partitionBy("url")
    venue_cols = (
        venues.where(F.col("layout").isin(*layouts))
        .select("url", "venue_id", "layout", "venue_order")
        .withColumn("_first", F.col("venue_id") == F.min("venue_id").over(by_url))
    )
    routed = pages.join(venue_cols, "url", "left")
    ticket = F.col("url").contains("dice") & F.coalesce(F.col("_first"), F.lit(True)) if with_tickets else F.lit(False)
    keep = routed.withColumn("is_ticket", ticket).where(F.col("venue_id").isNotNull() | F.col("is_ticket"))
    return keep.drop("_first")


def crawl_pages(
    site_pages: DataFrame, venues: DataFrame, layouts=SUPPORTED_LAYOUTS, with_tickets: bool = True
) -> DataFrame:
    """Valid fetches of every listing page and (optionally) ticket page.

    One scan of the landed pages serves both kinds, so the markup column is
    read once.  Columns as :func:`route_for_parse`, with fetched_at and html.
    """
    valid = site_pages.where(is_valid_fetch()).select("snapshot_id", "url", "fetched_at", "html")
    return route_for_parse(valid, venues, layouts, with_tickets)


def ticket_pages(site_pages: DataFrame) -> DataFrame:
    """Valid fetches of URLs that contain ``dice`` (ticket pages linked from cards)."""
    rows = site_pages.where(is_valid_fetch() & F.col("url").contains("dice"))
    return rows.select("snapshot_id", "url", "fetched_at", "html")


# The same results stated in plain SQL (DuckDB dialect) over the landed tables
# registered as views under their names; each states what the function of the
# same name returns.

SCAN_PAGES_SQL = """
WITH ranked AS (
    SELECT snapshot_id, url, fetched_at, html,
           row_number() OVER (PARTITION BY snapshot_id, url ORDER BY fetched_at DESC, html DESC) AS rn
    FROM site_pages
    WHERE http_status = 200 AND html IS NOT NULL AND length(html) > 0
), counts AS (
    SELECT snapshot_id, url, count(*) AS fetches FROM site_pages GROUP BY snapshot_id, url
)
SELECT r.snapshot_id, r.url, r.fetched_at, length(r.html) AS html_chars, c.fetches
FROM ranked r JOIN counts c USING (snapshot_id, url)
WHERE r.rn = 1
"""

FETCH_REJECTS_SQL = """
WITH flagged AS (
    SELECT snapshot_id, url, fetched_at, http_status,
           (http_status = 200 AND html IS NOT NULL AND length(html) > 0) AS ok
    FROM site_pages
), recovered AS (
    SELECT snapshot_id, url, bool_or(ok) AS recovered FROM flagged GROUP BY snapshot_id, url
)
SELECT DISTINCT f.snapshot_id, f.url, f.fetched_at, f.http_status,
       CASE WHEN f.http_status <> 200 THEN 'status' ELSE 'empty' END AS reason,
       r.recovered
FROM flagged f JOIN recovered r USING (snapshot_id, url)
WHERE NOT f.ok
"""

ROUTE_VENUES_SQL = """
SELECT DISTINCT p.snapshot_id, p.url, v.venue_id, v.venue, v.layout, v.venue_order
FROM site_pages p JOIN venues v ON p.url = v.url
WHERE p.http_status = 200 AND p.html IS NOT NULL AND length(p.html) > 0
"""
