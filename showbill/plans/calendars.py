"""Reports on real calendar dates: tours, gaps, alerts and one calendar of all concerts.

Page dates carry no year.  These reports take it from the crawl: a listing's
date is the one nearest to the day its page was fetched.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showbill.functions import text as tx
from showbill.operators.enrich import attach_artists
from showbill.operators.reuse import materialize
from showbill.plans import events as ev
from showbill.plans import shows as sh
from showbill.plans.listings import METRO_LAYOUTS, ListingBuild
from showbill.plans.sinks import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, as_text_columns, new_run_folder, path_exists, write_table
from showbill.sources import responses as rs
from showbill.sources.tables import Inputs

# Stops of a tour are at most so many days apart.
TOUR_GAP_DAYS = 3
# Pages list coming shows; gaps are looked for so many days ahead of the fetch.
DAYS_AHEAD = 30


def dated_rows(build: ListingBuild, year: int | None = None) -> DataFrame:
    """Listing rows with ``show_date`` and ``weekday_agrees``; ``year`` fixes the year of dates without one."""
    dated = build.listings().withColumn("show_date", tx.dated_near("date", "fetched_at", year))
    agrees = F.lower(F.left("date", F.lit(3))) == F.lower(F.date_format("show_date", "EEE"))
    return dated.withColumn("weekday_agrees", F.when(F.col("show_date").isNotNull(), agrees))


def dated_listings(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Every listing's real calendar date, and whether the page's weekday agrees with it."""
    rows = dated_rows(ListingBuild(Inputs(spark, data_dir), with_cost=False), year)
    return rows.select(*sh.KEY, "layout", "name", "date", "show_date", "weekday_agrees")


def act_tour_routes(spark: SparkSession, data_dir: str, gap_days: int = TOUR_GAP_DAYS) -> DataFrame:
    """Stops of acts that play at several venues within a few days of each other."""
    inputs = Inputs(spark, data_dir)
    rows = dated_rows(ListingBuild(inputs, with_cost=False)).withColumn("name_key", tx.name_key("name"))
    stops = rows.where("name_key is not null and show_date is not null").select("name_key", "venue_id", "show_date").distinct()
    in_order = Window.partitionBy("name_key").orderBy("show_date", "venue_id")
    starts = F.coalesce(F.datediff("show_date", F.lag("show_date").over(in_order)) > gap_days, F.lit(True))
    routes = stops.withColumn("starts", starts.cast("int")).withColumn("route", F.sum("starts").over(in_order))
    route = Window.partitionBy("name_key", "route")
    numbered = routes.select(
        "name_key",
        F.min("show_date").over(route).alias("route_start"),
        F.row_number().over(route.orderBy("show_date", "venue_id")).alias("stop_no"),
        F.count("*").over(route).cast("int").alias("stops"),
        "show_date",
        "venue_id",
        (F.min("venue_id").over(route) != F.max("venue_id").over(route)).alias("tours"),
    )
    venues = inputs.venues.select("venue_id", "venue", "city", "state_code")
    return numbered.where("tours").drop("tours").join(venues, "venue_id").select(*numbered.drop("tours").columns, "venue", "city", "state_code")


def catalog_listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coming days with catalog concerts in a venue's state on which the venue's page lists no show."""
    inputs = Inputs(spark, data_dir)
    build = ListingBuild(inputs, with_cost=False)
    page = ["snapshot_id", "venue_id"]
    listed = dated_rows(build).where("show_date is not null").select(*page, F.col("show_date").alias("day")).distinct()
    first = F.to_date("fetched_at")
    days = build.pages.select(*page, F.explode(F.sequence(first, F.date_add(first, DAYS_AHEAD))).alias("day"))
    open_days = days.join(inputs.venues.select("venue_id", "state_code"), "venue_id").join(listed, [*page, "day"], "left_anti")
    last = listed.groupBy(*page).agg(F.max("day").alias("last_listed"))
    counts = ev.catalog_daily_counts(spark, data_dir).select("state_code", "day", "events")
    return open_days.join(counts, ["state_code", "day"]).join(last, page, "left").select(*page, "day", "events", "last_listed")


def artists_by_name(search_responses: DataFrame) -> DataFrame:
    """For each name in any search answer its best placed artist: key, artist_id, candidates."""
    hits = rs.search_hits(search_responses).where("artist_id is not null")
    artists = hits.groupBy(tx.name_key("artist_name").alias("key"), "artist_id").agg(F.min("hit_pos").alias("hit_pos"))
    found = artists.groupBy("key").agg(F.min(F.struct("hit_pos", "artist_id")).alias("best"), F.count("*").alias("candidates"))
    return found.select("key", "best.artist_id", "candidates")


def missed_artist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names without an artist although some search answer holds one of that name."""
    inputs = Inputs(spark, data_dir)
    rows = attach_artists(ListingBuild(inputs, with_cost=False).listings(), sh.profiles_of(inputs), "ci")
    missed = rows.where(~F.col("matched")).groupBy("name").agg(F.count("*").alias("listings"))
    found = artists_by_name(inputs.search_responses)
    return missed.join(found, tx.name_key("name") == F.col("key")).select("name", "artist_id", "candidates", "listings")


def concert_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each act, state and date of venue sites and the ticketing catalog once, written as a table and read back."""
    inputs = Inputs(spark, data_dir)
    show = ["state_code", "name_key", "show_date"]
    site = dated_rows(ListingBuild(inputs)).join(inputs.venues.select("venue_id", "venue", "state_code"), "venue_id")
    site = site.withColumns({"name_key": tx.name_key("name"), "price": tx.clean_cost("cost")})
    latest = F.max_by("price", F.struct("snapshot_id", -F.col("card_pos")))
    sites = site.groupBy(*show, "venue_id").agg(F.max("venue").alias("venue"), latest.alias("price"))
    catalog = inputs.event_catalog.where(ev.is_music() & F.col("state_code").isNotNull())
    catalog = catalog.select("state_code", *ev.flatten_event_struct(F.col("event"))).select(
        "state_code",
        tx.name_key("name").alias("name_key"),
        F.try_to_date("date", "yyyy-MM-dd").alias("show_date"),
        F.lit(None).cast("long").alias("venue_id"),
        "venue",
        F.col("low_price").alias("price"),
    )
    both = sites.unionByName(catalog).where("name_key is not null and show_date is not null and state_code is not null")
    calendar = both.groupBy(*show).agg(
        F.count("venue_id").alias("site_venues"),
        F.count(F.when(F.col("venue_id").isNull(), 1)).alias("catalog_events"),
        F.sort_array(F.collect_set("venue")).alias("venues"),
        F.min("price").alias("low_price"),
    )
    folder = os.path.join(new_run_folder(spark, "concert-calendar"), "calendar")
    write_table(calendar, folder)
    return spark.read.parquet(folder)


def alerts(
    shows: DataFrame, max_cost: float = 30.0, skip_weekday: str | None = "Mon", terms: tuple[str, ...] = ("rock", "folk")
) -> DataFrame:
    """The first row of each show that meets a listener's price cap, weekday and genre terms.

    ``shows`` are metro shows with their ``show_date``; ``skip_weekday`` is an
    English three-letter weekday.  Unknown dates pass, unknown prices do not.
    """
    fits = F.lit(False)
    for term in terms:
        fits = fits | tx.has_genre("genres", term)
    if skip_weekday is not None:
        fits = fits & F.coalesce(F.date_format("show_date", "EEE") != skip_weekday, F.lit(True))
    named = shows.withColumn("name_key", tx.name_key("name")).where(fits & (F.col("clean_cost") <= max_cost))
    key, told = ["venue_id", "name_key", "show_date"], ["snapshot_id", "card_pos", "name", "venue", "clean_cost", "genres"]
    first = named.where("name_key is not null").groupBy(*key).agg(F.min_by(F.struct(*told), F.struct("snapshot_id", "card_pos")).alias("v"))
    return first.select(*key, "v.*")


def show_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metro show once, when it first suits a listener of rock and folk who pays up to 30 and skips Mondays."""
    return alerts(sh.metro_shows_df(sh.metro_build(spark, data_dir), show_date=tx.dated_near("date", "fetched_at")))


CALENDAR_FILE_COLUMNS = ["row_index", "show_date", "name", "openers", "date", "doors", "cost", "genres", "rel_artists"]


def export_venue_calendars(build: ListingBuild, folder: str) -> None:
    """Write one CSV file per venue and snapshot, in date order; files of an earlier export are replaced.

    A page that lists no shows any more gets a file with the header alone in
    place of its earlier one.
    """
    page = ["snapshot_id", "venue_id"]
    by_date = Window.partitionBy(*page).orderBy(F.col("show_date").asc_nulls_last(), "card_pos")
    shows = sh.metro_shows_df(build, show_date=tx.dated_near("date", "fetched_at")).withColumn("row_index", F.row_number().over(by_date) - 1)
    shows = materialize(as_text_columns(shows, [*page, *CALENDAR_FILE_COLUMNS]))
    filled = shows.select(*page).distinct()
    if path_exists(build.inputs.spark, os.path.join(folder, "snapshot_id=*")):
        exported = build.inputs.spark.read.text(folder).select(*page).distinct()
        filled = filled.union(build.pages.select(*page).join(exported, page, "left_semi")).distinct()
    # The header is a row of its own, so that a file can consist of it.
    header = filled.select(*page, *[F.lit(c).alias(c) for c in CALENDAR_FILE_COLUMNS])
    lines = header.withColumn("line", F.lit(-1)).union(shows.withColumn("line", F.col("row_index").cast("int")))
    # One task holds all shows of a page, a few dozen, and so writes one file.
    gathered = lines.repartition(*page).sortWithinPartitions(*page, "line").drop("line")
    writer = gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_WRITE_OPTIONS | {"header": "false"})
    writer.partitionBy(*page).csv(folder)


def venue_calendar_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metro schedules published venue by venue as CSV files, read back."""
    folder = os.path.join(new_run_folder(spark, "venue-calendars"), "csv")
    export_venue_calendars(ListingBuild(Inputs(spark, data_dir), METRO_LAYOUTS), folder)
    schema = ", ".join([*(f"{c} string" for c in CALENDAR_FILE_COLUMNS), "snapshot_id bigint", "venue_id bigint"])
    files = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(folder)
    return files.select("snapshot_id", "venue_id", *CALENDAR_FILE_COLUMNS)


def period(name: str) -> Column:
    """A requested time, ISO-8601 text in UTC, as a timestamp; NULL if it is none."""
    return F.when(F.col(name).rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d"), F.try_to_timestamp(name))


def event_request_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of dates that ticketing requests asked for and no answer covers, per state."""
    decoded = ev.decode_responses(Inputs(spark, data_dir).event_responses)
    dates = F.transform("events", lambda e: F.try_to_date(F.try_variant_get(e, "$.dates.start.localDate", "string"), "yyyy-MM-dd"))
    cut_off = F.coalesce(F.col("total") > F.size("events"), F.lit(False))
    start, end = period("start_param"), period("end_param")
    first = F.date_add(F.to_date(start), F.when(start > F.to_date(start).cast("timestamp"), 1).otherwise(0))
    last = F.date_sub(F.to_date(end), 1)
    asked = decoded.select(
        "state_code",
        first.alias("first"),
        last.alias("last"),
        # Dates before this one are answered.
        F.when(F.col("status") != "ok", None).when(cut_off, F.array_max(dates)).otherwise(F.date_add(last, 1)).alias("open_from"),
    )
    asked = asked.where("first <= last").distinct()
    days = asked.select("state_code", "open_from", F.explode(F.sequence("first", "last")).alias("day"))
    answered = F.max(F.coalesce(F.col("day") < F.col("open_from"), F.lit(False)))
    missing = days.groupBy("state_code", "day").agg(answered.alias("answered")).where("not answered")
    # Consecutive dates share their distance from their rank.  Each date of a state is here once, however many requests ask for it.
    rank = F.row_number().over(Window.partitionBy("state_code").orderBy("day"))
    runs = missing.withColumn("run", F.date_sub("day", rank)).groupBy("state_code", "run")
    return runs.agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count("*").cast("int").alias("days")).drop("run")


def joined_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Periods (start, end) with equal ``keys`` joined where they touch or overlap."""
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = periods.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    grouped = marked.withColumn("run", F.sum("opens").over(in_order)).groupBy(*keys, "run")
    return grouped.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def covered_periods(requests: DataFrame) -> DataFrame:
    """Requested periods (state_code, start, end) of a state joined where they touch or overlap.

    Those that begin on one day are joined first, so a state asked for very
    often brings only a few rows a day to the task that joins its days.
    """
    by_day = joined_periods(requests.distinct().withColumn("day", F.to_date("start")), "state_code", "day")
    return joined_periods(by_day.drop("day"), "state_code")


def events_of_periods(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """US music events of the catalog that start in a requested period of their state, each once."""
    music = catalog.where((F.col("country_code") == "US") & ev.is_music())
    periods = covered_periods(requests).withColumnRenamed("state_code", "asked")
    inside = (F.col("state_code") == F.col("asked")) & (F.col("start_ts") >= F.col("start")) & (F.col("start_ts") < F.col("end"))
    return music.join(periods, inside, "left_semi").select("event_id", "state_code", "start_ts", *ev.flatten_event_struct(F.col("event")))


def state_period_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event table of all states and periods that ticketing requests asked for, written and read back."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.event_responses.select("state_code", period("start_param").alias("start"), period("end_param").alias("end"))
    folder = os.path.join(new_run_folder(spark, "state-period-events"), "events")
    write_table(events_of_periods(inputs.event_catalog, requests.where("start < end")), folder)
    return spark.read.parquet(folder)
