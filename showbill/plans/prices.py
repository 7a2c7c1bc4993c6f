"""Prices and genres that listings lack, filled from other answers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.functions import text as tx
from showbill.operators.reuse import materialize
from showbill.operators.sequence import latest_before
from showbill.plans import events as ev
from showbill.plans import graph
from showbill.plans import shows as sh
from showbill.plans.calendars import artists_by_name, dated_rows
from showbill.plans.listings import ListingBuild
from showbill.plans.sinks import export_csv, new_run_folder
from showbill.sources import responses as rs
from showbill.sources.tables import Inputs

CONCERT = ["name_key", "state_code", "show_date"]


def price_offers(event_responses: DataFrame) -> DataFrame:
    """Known prices of ticketing answers: concert, fetched_at, seen_at, low_price, high_price; one per concert and time."""
    events = ev.response_events(event_responses).where((F.size("errors") == 0) & F.col("low_price").isNotNull())
    named = events.withColumns({"name_key": tx.name_key("name"), "show_date": F.try_to_date("date", "yyyy-MM-dd")})
    best = F.max_by(F.struct("low_price", "high_price"), F.struct("request_id", -F.col("event_pos")))
    offers = named.dropna(subset=CONCERT).groupBy(*CONCERT, "fetched_at").agg(best.alias("offer"))
    return offers.select(*CONCERT, "fetched_at", F.col("fetched_at").alias("seen_at"), "offer.*")


def with_ticket_prices(build: ListingBuild) -> DataFrame:
    """Listings with the price last seen for the same concert before their page was fetched."""
    rows = dated_rows(build).join(build.inputs.venues.select("venue_id", "state_code"), "venue_id", "left")
    rows = rows.withColumns({"clean_cost": tx.clean_cost("cost"), "name_key": tx.name_key("name")})
    rows = materialize(rows.select(*sh.KEY, "name", *CONCERT, "fetched_at", "clean_cost"))
    offers = price_offers(build.inputs.event_responses)
    found = latest_before(rows.dropna(subset=CONCERT), offers, CONCERT, "fetched_at", ["low_price", "high_price", "seen_at"])
    priced = rows.join(found, [*CONCERT, "fetched_at"], "left")
    price = F.coalesce("clean_cost", "low_price").alias("price")
    return priced.select(*sh.KEY, "name", "show_date", "clean_cost", "low_price", "high_price", "seen_at", price)


def listing_ticket_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with its price, taken from earlier ticketing answers where the page gives none."""
    return with_ticket_prices(ListingBuild(Inputs(spark, data_dir)))


def with_known_genres(shows: DataFrame, inputs: Inputs) -> DataFrame:
    """``shows`` with ``more_genres`` for those without any.

    The artist is the matched one, or the only one of that name in any search
    answer.  Its genres come from all current answers, else from its related artists.
    """
    known = materialize(rs.listed_genres(inputs.search_responses, inputs.related_responses))
    lists = known.union(graph.inferred_genres(inputs, known).select("artist_id", "genre"))
    lists = lists.groupBy("artist_id").agg(F.sort_array(F.collect_set("genre")).alias("more_genres"))
    only = artists_by_name(inputs.search_responses).where("candidates = 1").select("key", F.col("artist_id").alias("only_id"))
    bare = F.coalesce(F.size("genres"), F.lit(0)) <= 0
    named = shows.join(only, F.when(bare & F.col("artist_id").isNull(), tx.name_key("name")) == F.col("key"), "left")
    named = named.withColumn("artist_id", F.coalesce("artist_id", "only_id")).drop("key", "only_id")
    return named.join(lists.withColumnRenamed("artist_id", "of"), F.when(bare, F.col("artist_id")) == F.col("of"), "left").drop("of")


def overlooked(inputs: Inputs) -> DataFrame:
    """Shows of interest once unknown prices and genres are filled, without those that are so already."""
    build = ListingBuild(inputs, sh.METRO_LAYOUTS)
    shows = sh.metro_shows_df(build, artist_id=F.col("artist_id"))
    prices = with_ticket_prices(build).select(*sh.KEY, "price")
    filled = with_known_genres(shows, inputs).join(prices, sh.KEY)
    filled = filled.withColumns(
        {
            "price_filled": F.col("clean_cost").isNull() & F.col("price").isNotNull(),
            "genres_filled": F.col("more_genres").isNotNull(),
            "clean_cost": F.coalesce("clean_cost", "price"),
            "genres": F.coalesce("more_genres", "genres", F.array().cast("array<string>")),
        }
    )
    found = sh.top_shows_of(filled).where("price_filled or genres_filled")
    return found.select(*sh.KEY, "name", "venue", "date", "price", "genres", "price_filled", "genres_filled")


def overlooked_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows of interest that the usual selection misses for want of a price or genres, also written as CSV."""
    shows = materialize(overlooked(Inputs(spark, data_dir)))
    export_csv(shows, os.path.join(new_run_folder(spark, "overlooked-shows"), "csv"))
    return shows
