"""Show tables: listings enriched with artist data, cleaned and filtered.

* ``metro_shows`` — the dc9, nine_thirty, black_cat and songbyrd venues in
  one table (case-insensitive artist match, five related artists, parsed
  price, date and weekday, genre flags), numbered densely per snapshot.
* ``top_shows`` and the other filters select from it without renumbering.
* ``club930_shows`` and ``cradle_shows`` are the single-layout tables, with
  the exact (case-sensitive) artist match and a per-page row number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.functions import text as tx
from showbill.operators.enrich import artist_profiles, attach_artists
from showbill.plans.listings import METRO_LAYOUTS, ListingBuild, drop_sold_out_df
from showbill.sources import responses as rs
from showbill.sources.tables import Inputs

KEY = ["snapshot_id", "venue_id", "card_pos"]

METRO_COLUMNS = [
    "snapshot_id",
    "venue_id",
    "card_pos",
    "row_index",
    "name",
    "openers",
    "date",
    "doors",
    "cost",
    "venue",
    "genres",
    "rel_artists",
    "clean_cost",
    "clean_date",
    "weekday",
    "indie",
    "alt",
    "alternative",
]

# Shows of interest: known price at most this, not on this weekday label.
TOP_MAX_COST = 25.0
TOP_SKIP_WEEKDAY = "Tue"
CHEAP_MAX_COST = 20.0
BUDGET_MAX_ADVANCE = 20.0
BUDGET_DAY = "Fri"


def profiles_of(inputs: Inputs) -> DataFrame:
    return artist_profiles(inputs.search_responses, inputs.related_responses)


def enriched_listings(build: ListingBuild, rule: str, layouts=None, index: str | None = None) -> DataFrame:
    """Listings of ``layouts`` with artist_id, matched, genres, rel_top, rel_all."""
    rows = build.listings(layouts, index=index)
    return attach_artists(rows, profiles_of(build.inputs), rule, fix=build.fix)


def metro_shows_df(build: ListingBuild, year: int = tx.SHOW_YEAR, **more: Column) -> DataFrame:
    """Metro show table; ``year`` completes the page dates, which carry none.

    ``more`` adds columns computed from the listing rows.
    """
    rows = enriched_listings(build, "ci", METRO_LAYOUTS, index="snapshot")
    venues = build.inputs.venues.select("venue_id", "venue")
    shows = rows.join(venues, "venue_id", "left").select(
        *KEY,
        "row_index",
        "name",
        "openers",
        "date",
        "doors",
        "cost",
        "venue",
        "genres",
        F.col("rel_top").alias("rel_artists"),
        tx.clean_cost("cost", build.fix).alias("clean_cost"),
        tx.clean_date("date", "layout", year).alias("clean_date"),
        tx.weekday_label("date", "layout", build.fix).alias("weekday"),
        *[tx.has_genre("genres", term).alias(term) for term in tx.GENRE_TERMS],
        *[column.alias(name) for name, column in more.items()],
    )
    return shows.select(*METRO_COLUMNS, *more)


def metro_build(spark: SparkSession, data_dir: str, fix: tx.Corrections = tx.AS_PUBLISHED) -> ListingBuild:
    return ListingBuild(Inputs(spark, data_dir), METRO_LAYOUTS, fix=fix)


def metro_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metro venue shows, cleaned, enriched and flagged by genre terms."""
    return metro_shows_df(metro_build(spark, data_dir))


def top_shows_of(
    shows: DataFrame,
    max_cost: float = TOP_MAX_COST,
    skip_weekday: str | None = TOP_SKIP_WEEKDAY,
    terms: tuple[str, ...] = tx.GENRE_TERMS,
) -> DataFrame:
    """Known price at most ``max_cost``, another weekday label, any of the genre ``terms``."""
    flags = F.lit(False)
    for term in terms:
        flags = flags | tx.has_genre("genres", term)
    return shows.where(
        F.col("clean_cost").isNotNull()
        & (F.col("clean_cost") <= max_cost)
        & (F.lit(skip_weekday is None) | ~F.col("weekday").eqNullSafe(skip_weekday))
        & flags
    )


def top_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows of interest, with their metro row_index kept."""
    return top_shows_of(metro_shows(spark, data_dir))


def cheap_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metro shows priced at most 20, or with an unknown price."""
    shows = metro_shows(spark, data_dir)
    cheap = shows.where((F.col("clean_cost") <= CHEAP_MAX_COST) | F.col("clean_cost").isNull())
    return cheap.select(*KEY, "row_index", "name", "clean_cost")


def indie_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metro shows whose genre text contains 'indie'."""
    shows = metro_shows(spark, data_dir)
    return shows.where(F.col("indie")).select(*KEY, "row_index", "name", "genres")


def club930_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """nine_thirty venue shows with the headliner's genres and five related artists."""
    build = ListingBuild(Inputs(spark, data_dir), ("nine_thirty",))
    rows = enriched_listings(build, "exact", ("nine_thirty",), index="page")
    return rows.select(
        *KEY, "row_index", "name", "openers", "date", "doors", "cost", "genres", F.col("rel_top").alias("rel_artists")
    )


def cradle_shows_df(build: ListingBuild) -> DataFrame:
    rows = drop_sold_out_df(build)
    enriched = attach_artists(rows, profiles_of(build.inputs), "exact", fix=build.fix)
    return enriched.select(
        *KEY,
        "row_index",
        "name",
        "date",
        "cost",
        "location",
        tx.advance_cost("cost", build.fix).alias("advanced_cost"),
        tx.dayof_cost("cost", build.fix).alias("dayof_cost"),
        "genres",
        F.col("rel_all").alias("rel_artists"),
    )


def cradle_build(spark: SparkSession, data_dir: str) -> ListingBuild:
    return ListingBuild(Inputs(spark, data_dir), ("cats_cradle",))


def cradle_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """cats_cradle shows: price tokens, sold-out dropped, genres and all related artists."""
    return cradle_shows_df(cradle_build(spark, data_dir))


def budget_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """cats_cradle shows whose advance price is at most 20."""
    shows = cradle_shows(spark, data_dir).withColumn("advanced_num", tx.dollars_to_number("advanced_cost"))
    return shows.where(F.col("advanced_num") <= BUDGET_MAX_ADVANCE).select(
        *KEY, "row_index", "name", "advanced_cost", "advanced_num"
    )


def budget_genre_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget cats_cradle shows with the strict indie flag on a date text starting 'Fri'."""
    shows = cradle_shows(spark, data_dir).select(
        *KEY,
        "row_index",
        "name",
        tx.date_day("date").alias("day"),
        tx.date_month("date").alias("month"),
        tx.dollars_to_number("advanced_cost").alias("advanced_num"),
        tx.has_genre_strict("genres", "indie").alias("indie"),
    )
    return shows.where(
        (F.col("advanced_num") <= BUDGET_MAX_ADVANCE) & F.col("indie") & (F.col("day") == BUDGET_DAY)
    ).select(*KEY, "row_index", "name", "day", "month", "advanced_num")


# Enrichment over the listings of all five layouts.


def _all_enriched(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    return enriched_listings(ListingBuild(Inputs(spark, data_dir), with_cost=False), rule)


def match_artist_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing matched to its first search hit when the names are equal."""
    return _all_enriched(spark, data_dir, "exact").select(*KEY, "name", "artist_id", "matched")


def match_artist_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing matched to its first search hit when the names agree ignoring case."""
    return _all_enriched(spark, data_dir, "ci").select(*KEY, "name", "artist_id", "matched")


def attach_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched artist's genres on every listing; NULL when unmatched."""
    return _all_enriched(spark, data_dir, "ci").select(*KEY, "genres")


def attach_related_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five related artists (empty when fewer exist); NULL when unmatched."""
    return _all_enriched(spark, data_dir, "ci").select(*KEY, F.col("rel_top").alias("rel_artists"))


def attach_related_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All related artists of exactly matched listings; NULL when unmatched."""
    return _all_enriched(spark, data_dir, "exact").select(*KEY, F.col("rel_all").alias("rel_artists"))


def genre_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive indie / alt / alternative flags of every listing's genres."""
    rows = _all_enriched(spark, data_dir, "ci")
    return rows.select(*KEY, *[tx.has_genre("genres", term).alias(term) for term in tx.GENRE_TERMS])


def genre_flags_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indie flag that ignores a match at the very start of the genre text."""
    rows = _all_enriched(spark, data_dir, "exact")
    return rows.select(*KEY, tx.has_genre_strict("genres", "indie").alias("indie"))


def artist_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked hits of every query's current search answer."""
    return rs.search_hits(Inputs(spark, data_dir).search_responses)


def artist_related_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked related-artist rows of every artist's current answer."""
    return rs.related_edges(Inputs(spark, data_dir).related_responses)


def collect_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's ordered list of related artist names."""
    return rs.collect_related(Inputs(spark, data_dir).related_responses)


def pending_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed names that have no usable search answer yet, with their listing count."""
    inputs = Inputs(spark, data_dir)
    names = ListingBuild(inputs, with_cost=False).listings().where(F.col("name").isNotNull() & (F.col("name") != ""))
    counts = names.groupBy("name").agg(F.count(F.lit(1)).alias("listings"))
    answered = rs.with_json_value(inputs.search_responses).where(rs.search_items().isNotNull()).select(F.col("query").alias("name"))
    return counts.join(answered, "name", "left_anti")


def pending_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched artists with no usable related-artist answer, with their listing count."""
    inputs = Inputs(spark, data_dir)
    matched = _all_enriched(spark, data_dir, "ci").where(F.col("matched"))
    counts = matched.groupBy("artist_id").agg(F.count(F.lit(1)).alias("listings"))
    answered = rs.with_json_value(inputs.related_responses).where(rs.related_entries().isNotNull()).select("artist_id")
    return counts.join(answered, "artist_id", "left_anti")
