"""Reports over listings and crawls: schedules over time, prices, genres, health.

A *show* is identified per venue by its name key (lower-cased name without
surrounding white space) and its date; rows with an empty key are ignored.
Where a show appears in several snapshots, its values come from the row of
the largest snapshot (ties: smallest card_pos), picked with a
``max(struct(...))`` aggregate that Spark partially computes before the
shuffle, so a show listed in every snapshot never concentrates in one task.

Snapshot-to-snapshot comparisons pair each venue's consecutive snapshots
from a table with one row per kept listing page (a venue has at most one page
per snapshot), then compare the shows of the two snapshots with joins on the
venue, snapshot and show key; no window ever spans a venue's listing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showbill.functions import text as tx
from showbill.operators.enrich import artist_profiles, attach_artists
from showbill.operators.sequence import nth_in_group
from showbill.plans.events import flatten_event_struct
from showbill.plans.listings import ALL_LAYOUTS, METRO_LAYOUTS, ListingBuild
from showbill.sources import pages as pg
from showbill.sources import responses as rs
from showbill.sources.tables import Inputs

# Fetches more than this many microseconds (24 hours) after the snapshot's
# median fetch are late.
LATE_AFTER_MICROS = 24 * 3600 * 1_000_000

# Number of related names reported by top_related_artists.
TOP_RELATED_NAMES = 10

# Relative standard deviation of the distinct-count sketches.
SKETCH_RSD = 0.01

# Rank accuracy of the quantile sketch: ranks within n / 10,000 of exact.
QUANTILE_ACCURACY = 10_000


def _build(spark: SparkSession, data_dir: str, layouts=ALL_LAYOUTS) -> ListingBuild:
    return ListingBuild(Inputs(spark, data_dir), layouts)


def keyed_listings(build: ListingBuild, layouts=None) -> DataFrame:
    """Listings with ``name_key``; rows with an empty key dropped."""
    rows = build.listings(layouts).withColumn("name_key", tx.name_key("name"))
    return rows.where(F.col("name_key").isNotNull())


def latest_show_rows(rows: DataFrame, value_cols: list[str], show_cols=("venue_id", "name_key", "date")) -> DataFrame:
    """One row per show with ``value_cols`` from its latest snapshot's row."""
    pick = F.max(F.struct("snapshot_id", (-F.col("card_pos")).alias("neg_pos"), *value_cols)).alias("v")
    latest = rows.groupBy(*show_cols).agg(pick)
    return latest.select(*show_cols, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def consecutive_snapshots(build: ListingBuild, layouts=None) -> DataFrame:
    """Per venue, each snapshot with a kept listing page and the one before it."""
    pages = build.pages
    if layouts is not None:
        pages = pages.where(F.col("layout").isin(*layouts))
    order = Window.partitionBy("venue_id").orderBy("snapshot_id")
    paired = pages.select("venue_id", "snapshot_id").withColumn("prev_snapshot_id", F.lag("snapshot_id").over(order))
    return paired.where(F.col("prev_snapshot_id").isNotNull())


def venue_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shows per venue, how many are priced, and min / max / mean price."""
    rows = keyed_listings(_build(spark, data_dir)).withColumn("clean_cost", tx.clean_cost("cost"))
    shows = latest_show_rows(rows, ["clean_cost"])
    return shows.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("shows"),
        F.count("clean_cost").alias("priced"),
        F.min("clean_cost").alias("min_cost"),
        F.max("clean_cost").alias("max_cost"),
        F.avg("clean_cost").alias("avg_cost"),
    )


def genre_mix_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shows per venue and artist genre."""
    build = _build(spark, data_dir)
    profiles = artist_profiles(build.inputs.search_responses, build.inputs.related_responses)
    rows = attach_artists(keyed_listings(build), profiles, "ci")
    shows = latest_show_rows(rows, ["genres"])
    per_genre = shows.select("venue_id", F.explode(F.array_distinct("genres")).alias("genre"))
    return per_genre.groupBy("venue_id", "genre").agg(F.count(F.lit(1)).alias("shows"))


def weekday_show_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct metro shows per layout and calendar weekday of the parsed date."""
    rows = keyed_listings(_build(spark, data_dir, METRO_LAYOUTS)).withColumn(
        "clean_date", tx.clean_date("date", "layout")
    )
    shows = rows.where(F.col("clean_date").isNotNull()).select("layout", "venue_id", "name_key", "clean_date").distinct()
    return shows.groupBy("layout", F.date_format("clean_date", "EEE").alias("dow")).agg(
        F.count(F.lit(1)).alias("shows")
    )


def _matched_acts(build: ListingBuild) -> DataFrame:
    profiles = artist_profiles(build.inputs.search_responses, build.inputs.related_responses)
    return attach_artists(build.listings(), profiles, "ci").where(F.col("matched"))


def top_related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten related names linked from the most distinct listed acts."""
    build = _build(spark, data_dir)
    acts = _matched_acts(build).select("artist_id").distinct()
    edges = rs.related_edges(build.inputs.related_responses).select("artist_id", "rel_name")
    links = acts.join(edges, "artist_id").distinct()
    counted = links.groupBy("rel_name").agg(F.count(F.lit(1)).alias("acts"))
    top = counted.orderBy(F.desc("acts"), F.asc("rel_name")).limit(TOP_RELATED_NAMES)
    # At most ten rows remain, so numbering them needs no partitioning.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("acts"), F.asc("rel_name"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "rel_name", "acts")


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows added to or removed from a venue's schedule between consecutive snapshots."""
    build = _build(spark, data_dir)
    keys = keyed_listings(build).select("venue_id", "snapshot_id", "name_key", "date").distinct()
    pairs = consecutive_snapshots(build)
    cur = keys.join(pairs, ["venue_id", "snapshot_id"])
    prev = keys.withColumnRenamed("snapshot_id", "prev_snapshot_id").join(pairs, ["venue_id", "prev_snapshot_id"])

    def missing_from(rows: DataFrame, other_snapshot: str) -> DataFrame:
        other = keys.select(
            F.col("venue_id").alias("_v"), F.col("snapshot_id").alias("_s"), F.col("name_key").alias("_k"), F.col("date").alias("_d")
        )
        cond = (
            (F.col("venue_id") == F.col("_v"))
            & (F.col(other_snapshot) == F.col("_s"))
            & (F.col("name_key") == F.col("_k"))
            & F.col("date").eqNullSafe(F.col("_d"))
        )
        return rows.join(other, cond, "left_anti")

    added = missing_from(cur, "prev_snapshot_id").withColumn("change", F.lit("added"))
    removed = missing_from(prev, "snapshot_id").withColumn("change", F.lit("removed"))
    cols = ["venue_id", "snapshot_id", "prev_snapshot_id", "name_key", "date", "change"]
    return added.select(*cols).unionByName(removed.select(*cols))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metro shows whose parsed price changed since the venue's previous snapshot."""
    build = _build(spark, data_dir, METRO_LAYOUTS)
    rows = keyed_listings(build).withColumn("clean_cost", tx.clean_cost("cost"))
    first = rows.groupBy("venue_id", "snapshot_id", "name_key", "date").agg(
        F.min(F.struct("card_pos", "clean_cost")).alias("v")
    )
    costs = first.select("venue_id", "snapshot_id", "name_key", "date", F.col("v.clean_cost").alias("cost"))
    pairs = consecutive_snapshots(build)
    cur = costs.join(pairs, ["venue_id", "snapshot_id"]).withColumnRenamed("cost", "new_cost")
    old = costs.select(
        F.col("venue_id").alias("_v"),
        F.col("snapshot_id").alias("_s"),
        F.col("name_key").alias("_k"),
        F.col("date").alias("_d"),
        F.col("cost").alias("old_cost"),
    )
    cond = (
        (F.col("venue_id") == F.col("_v"))
        & (F.col("prev_snapshot_id") == F.col("_s"))
        & (F.col("name_key") == F.col("_k"))
        & F.col("date").eqNullSafe(F.col("_d"))
    )
    both = cur.join(old, cond)
    return both.where(~F.col("old_cost").eqNullSafe(F.col("new_cost"))).select(
        "venue_id", "snapshot_id", "prev_snapshot_id", "name_key", "date", "old_cost", "new_cost"
    )


def crawl_snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl snapshot: fetch window, rows, URLs, failures, refetches, missing venues, late rows."""
    inputs = Inputs(spark, data_dir)
    pages = inputs.site_pages.select("snapshot_id", "url", "fetched_at", pg.is_valid_fetch().alias("ok"))
    distinct_rows = pages.select("snapshot_id", "url", "fetched_at").distinct()
    # Lower median of the distinct rows by fetch time, found by position so a
    # huge snapshot is never gathered into one task.
    median = nth_in_group(distinct_rows, "snapshot_id", ["fetched_at", "url"], lambda n: F.floor((n - 1) / 2)).select(
        "snapshot_id", F.unix_micros("fetched_at").alias("_median")
    )
    per_url = pages.groupBy("snapshot_id", "url").agg(F.max("ok").alias("ok"))
    refetched = (
        distinct_rows.groupBy("snapshot_id", "url")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .groupBy("snapshot_id")
        .agg(F.count(F.lit(1)).alias("refetched_urls"))
    )
    url_stats = per_url.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("urls"), F.count(F.when(~F.col("ok"), 1)).alias("failed_urls")
    )
    listing_venues = inputs.venues.where(F.col("layout").isin(*ALL_LAYOUTS)).select("venue_id", "url")
    n_venues = listing_venues.count()
    covered = (
        per_url.where(F.col("ok"))
        .join(listing_venues, "url")
        .groupBy("snapshot_id")
        .agg(F.countDistinct("venue_id").alias("covered"))
    )
    row_stats = (
        inputs.site_pages.select("snapshot_id", "fetched_at")
        .join(median, "snapshot_id")
        .groupBy("snapshot_id")
        .agg(
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
            F.count(F.lit(1)).alias("rows"),
            F.count(
                F.when(F.unix_micros("fetched_at") > F.col("_median") + F.lit(LATE_AFTER_MICROS), 1)
            ).alias("late_rows"),
        )
    )
    out = (
        row_stats.join(url_stats, "snapshot_id")
        .join(refetched, "snapshot_id", "left")
        .join(covered, "snapshot_id", "left")
    )
    return out.select(
        "snapshot_id",
        "first_fetch",
        "last_fetch",
        "rows",
        "urls",
        "failed_urls",
        F.coalesce("refetched_urls", F.lit(0)).alias("refetched_urls"),
        (F.lit(n_venues) - F.coalesce("covered", F.lit(0))).alias("venues_missing"),
        "late_rows",
    )


def venue_snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept listing page: cards matched, rows kept, rejects, priced rows, artist matches, fetches."""
    build = _build(spark, data_dir)
    pages = build.pages.select(
        "venue_id",
        "snapshot_id",
        "url",
        "layout",
        F.col("n_cards").alias("cards"),
        F.size(F.filter("rows", lambda r: F.size(r["errors"]) > 0)).alias("rejects"),
    )
    profiles = artist_profiles(build.inputs.search_responses, build.inputs.related_responses)
    rows = attach_artists(build.listings(), profiles, "ci")
    per_page = rows.groupBy("venue_id", "snapshot_id").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count(tx.clean_cost("cost")).alias("priced"),
        F.count(F.when(F.col("matched"), 1)).alias("matched"),
    )
    fetches = build.inputs.site_pages.groupBy("snapshot_id", "url").agg(F.count(F.lit(1)).alias("fetches"))
    out = pages.join(per_page, ["venue_id", "snapshot_id"], "left").join(fetches, ["snapshot_id", "url"], "left")
    return out.select(
        "venue_id",
        "snapshot_id",
        "layout",
        F.col("cards").cast("int").alias("cards"),
        F.coalesce("kept", F.lit(0)).cast("int").alias("kept"),
        F.col("rejects").cast("int").alias("rejects"),
        F.coalesce("priced", F.lit(0)).cast("int").alias("priced"),
        F.coalesce("matched", F.lit(0)).cast("int").alias("matched"),
        F.coalesce("fetches", F.lit(0)).cast("int").alias("fetches"),
    )


def cross_source_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue-site shows that the ticketing catalog also lists on the same date."""
    build = _build(spark, data_dir, METRO_LAYOUTS)
    shows = (
        keyed_listings(build)
        .withColumn("clean_date", tx.clean_date("date", "layout"))
        .where(F.col("clean_date").isNotNull())
        .select("venue_id", "name_key", "clean_date")
        .distinct()
    )
    flat = build.inputs.event_catalog.select(*flatten_event_struct(F.col("event")))
    catalog = (
        flat.select(
            tx.name_key("name").alias("name_key"), F.try_to_date("date", "yyyy-MM-dd").alias("clean_date")
        )
        .where(F.col("name_key").isNotNull() & F.col("clean_date").isNotNull())
        .groupBy("name_key", "clean_date")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return shows.join(catalog, ["name_key", "clean_date"]).select("venue_id", "name_key", "clean_date", "events")


def approx_distinct_acts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct act names per venue across all snapshots (HyperLogLog++)."""
    rows = keyed_listings(_build(spark, data_dir))
    return rows.groupBy("venue_id").agg(
        F.approx_count_distinct("name_key", rsd=SKETCH_RSD).cast("double").alias("acts")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue: number of priced listings and approximate median and 90th percentile price."""
    rows = _build(spark, data_dir).listings().withColumn("clean_cost", tx.clean_cost("cost"))
    q = F.percentile_approx("clean_cost", [0.5, 0.9], QUANTILE_ACCURACY)
    stats = rows.where(F.col("clean_cost").isNotNull()).groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return stats.select("venue_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def seed_artist(build: ListingBuild) -> DataFrame:
    """The artist matched (case-insensitively) by the most listing rows; one row."""
    counts = _matched_acts(build).groupBy("artist_id").agg(F.count(F.lit(1)).alias("listings"))
    return counts.orderBy(F.desc("listings"), F.asc("artist_id")).limit(1).select("artist_id")


def shows_by_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings by acts related to the most-listed artist."""
    from showbill.plans.listings import latest_snapshot_shows_df

    build = _build(spark, data_dir)
    seed = seed_artist(build)
    edges = rs.related_edges(build.inputs.related_responses).join(seed, "artist_id")
    wanted = (
        edges.select(tx.name_key(F.lower("rel_name")).alias("k"), "rel_pos")
        .where(F.col("k").isNotNull())
        .groupBy("k")
        .agg(F.min("rel_pos").alias("rel_pos"))
    )
    current = latest_snapshot_shows_df(build).withColumn("k", tx.name_key("name"))
    return current.join(wanted, "k").select("snapshot_id", "venue_id", "card_pos", "name", "rel_pos")


# The same results stated in plain SQL (DuckDB dialect) over the landed tables
# registered as views under their names; tests compare the queries with them.

CRAWL_SNAPSHOT_SUMMARY_SQL = """
WITH flagged AS (
    SELECT *, (http_status = 200 AND html IS NOT NULL AND length(html) > 0) AS ok FROM site_pages
), distinct_rows AS (
    SELECT DISTINCT snapshot_id, url, fetched_at FROM site_pages
), numbered AS (
    SELECT snapshot_id, fetched_at,
           row_number() OVER (PARTITION BY snapshot_id ORDER BY fetched_at, url) - 1 AS pos,
           count(*) OVER (PARTITION BY snapshot_id) AS n
    FROM distinct_rows
), medians AS (
    SELECT snapshot_id, fetched_at AS median FROM numbered WHERE pos = (n - 1) // 2
), per_url AS (
    SELECT snapshot_id, url, bool_or(ok) AS ok FROM flagged GROUP BY snapshot_id, url
), refetched AS (
    SELECT snapshot_id, count(*) AS refetched_urls FROM (
        SELECT snapshot_id, url FROM distinct_rows GROUP BY snapshot_id, url HAVING count(*) > 1
    ) GROUP BY snapshot_id
), listing_venues AS (
    SELECT venue_id, url FROM venues
    WHERE layout IN ('dc9', 'nine_thirty', 'black_cat', 'songbyrd', 'cats_cradle')
), covered AS (
    SELECT p.snapshot_id, count(DISTINCT v.venue_id) AS covered
    FROM per_url p JOIN listing_venues v ON p.url = v.url WHERE p.ok GROUP BY p.snapshot_id
), row_stats AS (
    SELECT f.snapshot_id, min(f.fetched_at) AS first_fetch, max(f.fetched_at) AS last_fetch, count(*) AS rows,
           count(*) FILTER (WHERE f.fetched_at > m.median + INTERVAL 24 HOURS) AS late_rows
    FROM flagged f JOIN medians m USING (snapshot_id) GROUP BY f.snapshot_id
), url_stats AS (
    SELECT snapshot_id, count(*) AS urls, count(*) FILTER (WHERE NOT ok) AS failed_urls FROM per_url GROUP BY snapshot_id
)
SELECT r.snapshot_id, r.first_fetch, r.last_fetch, r.rows, u.urls, u.failed_urls,
       coalesce(x.refetched_urls, 0) AS refetched_urls,
       (SELECT count(*) FROM listing_venues) - coalesce(c.covered, 0) AS venues_missing,
       r.late_rows
FROM row_stats r JOIN url_stats u USING (snapshot_id)
LEFT JOIN refetched x USING (snapshot_id) LEFT JOIN covered c USING (snapshot_id)
"""
