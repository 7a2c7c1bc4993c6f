"""Structured Streaming jobs over landed tables that keep receiving files.

Sources are folders that receive Parquet files; a table is the files whose
name matches its glob (``site_pages*.parquet`` by default).  Every job keeps
its progress in a checkpoint folder, and its sink is idempotent per
micro-batch: each batch writes one ``batch_id=<n>`` partition with
overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it.  Stopping and restarting a job with the same
checkpoint therefore never loses or doubles rows.

* ``listings_stream`` — each batch parses its listing and ticket pages in one
  pass and writes their cards with the fetch time.  Reading takes the latest
  version of each page.  No markup is kept between batches.
* ``search_cache_stream`` — merges each batch of search answers into a table
  with one answer per query.
* ``ticketed_events_stream`` — stateless: every response body is flattened
  once, rejects and corrupt bodies go to their own partitions.
* ``crawl_progress_stream`` — pages per venue and hourly event-time window,
  with a watermark bounding lateness; later rows are dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.operators.extract import TICKET_PRICES
from showbill.plans import events as ev
from showbill.plans.listings import ListingBuild, parse_pages_to_rows, union_listings_df
from showbill.plans.sinks import complete_tables, new_run_folder, path_exists
from showbill.sources import pages as pg
from showbill.sources import responses as rs
from showbill.sources.tables import SCHEMAS, Inputs, read_table

# Lateness bound of the crawl progress counts and their window length.
PROGRESS_LATENESS = "6 hours"
PROGRESS_WINDOW = "1 hour"


def read_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files, or folders of such files, of table ``name`` in ``folder``."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # as for the batch inputs
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(os.path.join(folder, glob or f"{name}*.parquet"))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(path)


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, os.path.join(path, "batch_id=*")) else None


# ---------------------------------------------------------------------------
# Listings


def start_listings_stream(
    spark: SparkSession, pages_folder: str, venues: DataFrame, out_dir: str, available_now: bool = True, files_per_batch: int | None = None
):
    """Keep ``out_dir`` up to date with the cards of every landed listing page."""
    pages = read_stream(spark, pages_folder, "site_pages", files_per_batch=files_per_batch)
    wanted = pages.where(pg.is_valid_fetch()).select("snapshot_id", "url", "fetched_at", "html")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_pages_to_rows(pg.route_for_parse(batch, venues)).persist()
        pages_out = parsed.where(F.col("layout").isNotNull()).drop("is_ticket", "price")
        _write_batch(pages_out, os.path.join(out_dir, "pages"), batch_id)
        tickets = parsed.where(F.col("is_ticket")).select("snapshot_id", "url", "fetched_at", "price")
        _write_batch(tickets, os.path.join(out_dir, "tickets"), batch_id)
        parsed.unpersist()

    writer = wanted.writeStream.foreachBatch(write)
    return _run(writer, os.path.join(out_dir, "_checkpoint"), available_now)


STREAMED_LISTING_COLUMNS = [
    "snapshot_id", "venue_id", "card_pos", "layout", "name", "openers", "date", "doors", "cost", "location",
]


def streamed_listings(spark: SparkSession, venues_inputs: Inputs, out_dir: str) -> DataFrame:
    """Current listings kept by :func:`start_listings_stream` (union_listings columns).

    Only what the stream wrote is read: with no listing page yet the result
    is empty, and with no ticket page yet songbyrd costs are NULL.
    """
    pages = _table_or_none(spark, os.path.join(out_dir, "pages"))
    if pages is None:
        schema = "snapshot_id bigint, venue_id bigint, card_pos int, layout string, " + ", ".join(
            f"{c} string" for c in STREAMED_LISTING_COLUMNS[4:]
        )
        return spark.createDataFrame([], schema)
    current = pg.newest_versions(pages.drop("batch_id"), ["snapshot_id", "venue_id"])
    tickets = _table_or_none(spark, os.path.join(out_dir, "tickets"))
    if tickets is None:
        prices = spark.createDataFrame([], TICKET_PRICES)
    else:
        prices = pg.newest_versions(tickets.drop("batch_id"), ["snapshot_id", "url"])
    build = ListingBuild(venues_inputs, parsed_pages=current, prices=prices)
    return union_listings_df(build).select(*STREAMED_LISTING_COLUMNS)


def listings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings extracted from site_pages read as a stream, run to completion."""
    inputs = Inputs(spark, data_dir)
    out = new_run_folder(spark, "listings-stream")
    start_listings_stream(spark, data_dir, inputs.venues, out)
    return streamed_listings(spark, inputs, out)


# ---------------------------------------------------------------------------
# Search answers


def start_search_cache_stream(spark: SparkSession, folder: str, out_dir: str, available_now: bool = True, files_per_batch: int | None = None):
    """Merge every parsable answer into a table in ``out_dir`` with the latest one per exact query text.

    The table has two slots.  A batch writes what the one before it left,
    merged with its own answers, into the other slot, so the last complete
    table stays until the next one is, and a batch that runs again repeats its result.
    """
    responses = read_stream(spark, folder, "search_responses", files_per_batch=files_per_batch)
    parsable = rs.with_json_value(responses).where("value is not null").select("query", "searched_at", "body")

    def write(batch: DataFrame, batch_id: int) -> None:
        for before in complete_tables(batch.sparkSession, _answer_slot(out_dir, batch_id - 1)):
            batch = batch.unionByName(batch.sparkSession.read.parquet(before))
        latest = batch.groupBy("query").agg(F.max(F.struct("searched_at", "body")).alias("v")).select("query", "v.*")
        latest.write.mode("overwrite").parquet(_answer_slot(out_dir, batch_id))

    writer = parsable.writeStream.foreachBatch(write)
    return _run(writer, os.path.join(out_dir, "_checkpoint"), available_now)


def _answer_slot(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, "answers", f"slot-{batch_id % 2}")


def cached_search_hits(spark: SparkSession, out_dir: str) -> DataFrame:
    """Ranked hits of the cached answers (same rows as the batch search hits)."""
    tables = complete_tables(spark, os.path.join(out_dir, "answers", "slot-*"))
    return rs.search_hits(spark.read.parquet(tables[-1]) if tables else spark.createDataFrame([], SCHEMAS["search_responses"]))


def search_cache_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search answers cached from search_responses read as a stream."""
    out = new_run_folder(spark, "search-cache")
    start_search_cache_stream(spark, data_dir, out)
    return cached_search_hits(spark, out)


# ---------------------------------------------------------------------------
# Ticketing events


def start_ticketed_events_stream(spark: SparkSession, folder: str, out_dir: str, available_now: bool = True, files_per_batch: int | None = None):
    """Flatten every arriving response body once into events, rejects and bad bodies."""
    responses = read_stream(spark, folder, "event_responses", files_per_batch=files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        events = ev.response_events(batch)
        _write_batch(
            events.where(F.size("errors") == 0).select("request_id", "event_pos", "state_code", *ev.EVENT_COLUMNS),
            os.path.join(out_dir, "events"),
            batch_id,
        )
        _write_batch(events.where(F.size("errors") > 0), os.path.join(out_dir, "rejects"), batch_id)
        decoded = ev.decode_responses(batch).drop("events", "total")
        _write_batch(decoded.where(F.col("status") == "corrupt"), os.path.join(out_dir, "corrupt_bodies"), batch_id)
        _write_batch(decoded.where(F.col("status").isin("null", "empty")), os.path.join(out_dir, "empty_bodies"), batch_id)
        batch.unpersist()

    writer = responses.writeStream.foreachBatch(write)
    return _run(writer, os.path.join(out_dir, "_checkpoint"), available_now)


def streamed_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Ticketed events written so far by :func:`start_ticketed_events_stream`."""
    events = _table_or_none(spark, os.path.join(out_dir, "events"))
    if events is None:
        return ev.ticketed_events_df(spark.createDataFrame([], SCHEMAS["event_responses"]))
    return events.select("request_id", "event_pos", "state_code", *ev.EVENT_COLUMNS)


def ticketed_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticketed events flattened from event_responses read as a stream."""
    out = new_run_folder(spark, "ticketed-events")
    start_ticketed_events_stream(spark, data_dir, out)
    return streamed_events(spark, out)


# ---------------------------------------------------------------------------
# Crawl progress


def start_crawl_progress_stream(
    spark: SparkSession, folder: str, venues: DataFrame, out_dir: str, available_now: bool = True, files_per_batch: int | None = None
):
    """Landed pages per venue and hourly fetch window; each batch writes the windows it changed.

    Rows later than the watermark are dropped, and their windows' state with them.
    """
    pages = read_stream(spark, folder, "site_pages", files_per_batch=files_per_batch)
    routed = pages.select("url", "fetched_at").join(venues.select("url", "venue_id"), "url")
    counts = (
        routed.withWatermark("fetched_at", PROGRESS_LATENESS)
        .groupBy("venue_id", F.window("fetched_at", PROGRESS_WINDOW).alias("w"))
        .agg(F.count(F.lit(1)).alias("pages"))
        .select("venue_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pages")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, os.path.join(out_dir, "progress"), batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return _run(writer, os.path.join(out_dir, "_checkpoint"), available_now)


def crawl_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly landed-page counts per venue from site_pages read as a stream."""
    out = new_run_folder(spark, "crawl-progress")
    start_crawl_progress_stream(spark, data_dir, read_table(spark, data_dir, "venues"), out)
    written = _table_or_none(spark, os.path.join(out, "progress"))
    if written is None:
        return spark.createDataFrame([], "venue_id bigint, window_start timestamp, window_end timestamp, pages bigint")
    newest = pg.newest_versions(written, ["venue_id", "window_start", "window_end"], "batch_id")
    return newest.select("venue_id", "window_start", "window_end", "pages")
