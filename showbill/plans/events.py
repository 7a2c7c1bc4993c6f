"""Ticketing events: API responses and the event catalog, flattened to rows.

An event flattens to eleven columns: name, date (local start date as text),
genre (of the first classification), low_price and high_price (of the first
price range), and venue, city, state, address, lat and lon (of the first
venue; coordinates stay text).  A missing leaf gives NULL.

API bodies are decoded with ``with_json_value`` and read per field with
``try_variant_get``, so one malformed event or field never fails the job.  An
event without its ``dates.start`` object, a genre object on its first
classification, a first venue, or that venue's city, state, address or
location object is rejected with its reasons rather than flattened.

Catalog requests are predicates on the catalog table (music, country, state,
a half-open start window) that Catalyst pushes into the Parquet scan; the
first hundred per state use a ranked window that Spark limits per group on
the map side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showbill.functions import text as tx
from showbill.operators.sequence import pair_with_previous
from showbill.sources.responses import with_json_value
from showbill.sources.tables import Inputs

EVENT_COLUMNS = ["name", "date", "genre", "low_price", "high_price", "venue", "city", "state", "address", "lat", "lon"]

# The request the ticketing API was asked: music events in the US, one state,
# start time in [start, end), earliest first, at most one page of 100.
REQUEST_CLASSIFICATION = "music"
REQUEST_COUNTRY = "US"
REQUEST_STATES = ("DC", "NC")
REQUEST_START = dt.datetime(2022, 10, 24, tzinfo=dt.timezone.utc)
REQUEST_END = dt.datetime(2023, 10, 24, tzinfo=dt.timezone.utc)
REQUEST_PAGE_SIZE = 100

# Parent objects an event must have; a missing one rejects the event.
EVENT_REQUIRED_OBJECTS = {
    "dates.start": "$.dates.start",
    "classifications[0].genre": "$.classifications[0].genre",
    "venues[0]": "$._embedded.venues[0]",
    "venues[0].city": "$._embedded.venues[0].city",
    "venues[0].state": "$._embedded.venues[0].state",
    "venues[0].address": "$._embedded.venues[0].address",
    "venues[0].location": "$._embedded.venues[0].location",
}


# Catalog events (a struct column).


def flatten_event_struct(event: Column) -> list[Column]:
    """The eleven event columns from a catalog ``event`` struct."""
    first_venue = F.get(event["_embedded"]["venues"], 0)
    first_price = F.get(event["priceRanges"], 0)
    return [
        event["name"].alias("name"),
        event["dates"]["start"]["localDate"].alias("date"),
        F.get(event["classifications"], 0)["genre"]["name"].alias("genre"),
        first_price["min"].alias("low_price"),
        first_price["max"].alias("high_price"),
        first_venue["name"].alias("venue"),
        first_venue["city"]["name"].alias("city"),
        first_venue["state"]["name"].alias("state"),
        first_venue["address"]["line1"].alias("address"),
        first_venue["location"]["latitude"].alias("lat"),
        first_venue["location"]["longitude"].alias("lon"),
    ]


def is_music(col: str = "classification") -> Column:
    return F.lower(F.col(col)) == REQUEST_CLASSIFICATION


def requested_events(catalog: DataFrame, states=None, start=REQUEST_START, end=REQUEST_END) -> DataFrame:
    """Catalog rows a request would return: music, US, state, start in [start, end)."""
    cond = (
        (F.col("country_code") == REQUEST_COUNTRY)
        & is_music()
        & (F.col("start_ts") >= F.lit(start))
        & (F.col("start_ts") < F.lit(end))
        & F.col("state_code").isNotNull()
    )
    if states is not None:
        cond = cond & F.col("state_code").isin(*states)
    return catalog.where(cond)


def first_per_state(events: DataFrame, n: int = REQUEST_PAGE_SIZE) -> DataFrame:
    """Rank events per state by start time then id and keep ranks 1..n."""
    by_start = Window.partitionBy("state_code").orderBy("start_ts", "event_id")
    ranked = events.withColumn("rank", F.row_number().over(by_start))
    return ranked.where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))


def flatten_catalog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog event as the eleven ticketed-event columns."""
    catalog = Inputs(spark, data_dir).event_catalog
    return catalog.select("event_id", *flatten_event_struct(F.col("event")))


def search_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog events matching the DC request predicates."""
    catalog = Inputs(spark, data_dir).event_catalog
    return requested_events(catalog, ("DC",)).select("event_id", "state_code", "start_ts", "classification")


def earliest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hundred qualifying catalog events of every state."""
    catalog = Inputs(spark, data_dir).event_catalog
    ranked = first_per_state(requested_events(catalog).select("state_code", "start_ts", "event_id"))
    return ranked.select("state_code", "rank", "event_id", "start_ts")


def catalog_state_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest 100 music events for DC and NC in the request window, flattened."""
    catalog = Inputs(spark, data_dir).event_catalog
    ranked = first_per_state(requested_events(catalog, REQUEST_STATES))
    return ranked.select("state_code", "rank", "event_id", *flatten_event_struct(F.col("event")))


def catalog_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Music events per state and local event date, and how many carry a price."""
    catalog = Inputs(spark, data_dir).event_catalog
    rows = catalog.where(is_music() & F.col("state_code").isNotNull()).select(
        "state_code",
        F.try_to_date(F.col("event.dates.start.localDate"), "yyyy-MM-dd").alias("day"),
        F.get(F.col("event.priceRanges"), 0).isNotNull().alias("priced"),
    )
    return (
        rows.where(F.col("day").isNotNull())
        .groupBy("state_code", "day")
        .agg(F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("priced"), 1)).alias("priced"))
    )


def catalog_venue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Music events and price range per state and first venue name."""
    catalog = Inputs(spark, data_dir).event_catalog
    first_price = F.get(F.col("event.priceRanges"), 0)
    rows = catalog.where(is_music()).select(
        "state_code",
        F.get(F.col("event._embedded.venues"), 0)["name"].alias("venue"),
        first_price.isNotNull().alias("priced"),
        first_price["min"].alias("low"),
        first_price["max"].alias("high"),
    )
    return rows.groupBy("state_code", "venue").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("priced"), 1)).alias("priced"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )


def catalog_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average first price range per venue state and first genre of music events."""
    catalog = Inputs(spark, data_dir).event_catalog
    flat = catalog.where(is_music()).select(*flatten_event_struct(F.col("event")))
    return flat.groupBy("state", "genre").agg(
        F.count(F.lit(1)).alias("events"), F.avg("low_price").alias("avg_low"), F.avg("high_price").alias("avg_high")
    )


def approx_catalog_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct event names per state (HyperLogLog++)."""
    catalog = Inputs(spark, data_dir).event_catalog
    rows = catalog.select("state_code", tx.name_key(F.col("event.name")).alias("k"))
    return rows.groupBy("state_code").agg(F.approx_count_distinct("k", rsd=0.01).cast("double").alias("names"))


# API responses (JSON text bodies).


def _field(event: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(event, path, type_)


def _is_object(event: Column, path: str) -> Column:
    return _field(event, path, "map<string,variant>").isNotNull()


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add ``status`` (null / corrupt / empty / ok), ``events`` (array of variants) and ``total``, the events that match the request."""
    parsed = with_json_value(responses)
    events = F.try_variant_get("value", "$._embedded.events", "array<variant>")
    total = F.try_variant_get("value", "$.page.totalElements", "bigint")
    status = (
        F.when(F.col("body").isNull(), "null")
        .when(F.col("value").isNull(), "corrupt")
        .when(events.isNull(), "empty")
        .otherwise("ok")
    )
    return parsed.select(*responses.columns, status.alias("status"), F.when(status == "ok", events).alias("events"), total.alias("total"))


def scan_event_responses_df(responses: DataFrame) -> DataFrame:
    decoded = decode_responses(responses)
    return decoded.select(
        "request_id",
        "state_code",
        "fetched_at",
        "status",
        F.coalesce(F.size("events"), F.lit(0)).cast("int").alias("n_events"),
    )


def scan_event_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each response body parsed, and how many events it holds."""
    return scan_event_responses_df(Inputs(spark, data_dir).event_responses)


def response_events(responses: DataFrame) -> DataFrame:
    """One row per event of every parsed body, flattened, with ``errors``.

    Columns: request_id, event_pos, state_code, fetched_at, id, the eleven
    event columns, and errors (``missing:<object>`` per absent parent object).
    """
    decoded = decode_responses(responses).where(F.col("status") == "ok")
    exploded = decoded.select(
        "request_id", "state_code", "fetched_at", F.posexplode("events").alias("event_pos", "e")
    )
    e = F.col("e")
    venue = "$._embedded.venues[0]"
    errors = F.array_compact(
        F.array(*[F.when(~_is_object(e, path), F.lit(f"missing:{name}")) for name, path in EVENT_REQUIRED_OBJECTS.items()])
    )
    return exploded.select(
        "request_id",
        F.col("event_pos").cast("int").alias("event_pos"),
        "state_code",
        "fetched_at",
        _field(e, "$.id", "string").alias("id"),
        _field(e, "$.name", "string").alias("name"),
        _field(e, "$.dates.start.localDate", "string").alias("date"),
        _field(e, "$.classifications[0].genre.name", "string").alias("genre"),
        _field(e, "$.priceRanges[0].min", "double").alias("low_price"),
        _field(e, "$.priceRanges[0].max", "double").alias("high_price"),
        _field(e, f"{venue}.name", "string").alias("venue"),
        _field(e, f"{venue}.city.name", "string").alias("city"),
        _field(e, f"{venue}.state.name", "string").alias("state"),
        _field(e, f"{venue}.address.line1", "string").alias("address"),
        _field(e, f"{venue}.location.latitude", "string").alias("lat"),
        _field(e, f"{venue}.location.longitude", "string").alias("lon"),
        errors.alias("errors"),
    )


def ticketed_events_df(responses: DataFrame) -> DataFrame:
    events = response_events(responses).where(F.size("errors") == 0)
    return events.select("request_id", "event_pos", "state_code", *EVENT_COLUMNS)


def ticketed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event of every parsable ticketing response body."""
    return ticketed_events_df(Inputs(spark, data_dir).event_responses)


def ticketed_event_rejects(responses: DataFrame) -> DataFrame:
    """Events rejected for a missing parent object, with their reasons."""
    events = response_events(responses).where(F.size("errors") > 0)
    return events.select("request_id", "event_pos", "state_code", "id", "errors")


def latest_event_versions(events: DataFrame) -> DataFrame:
    """One row per event id: the version with the latest fetched_at.

    Ties go to the greater request_id, then the smaller event_pos.  The
    choice is a ``max(struct)`` aggregate, so it is partially computed before
    the shuffle and any batching or order of merges gives the same rows.
    """
    ordered = F.struct(
        "fetched_at",
        "request_id",
        (-F.col("event_pos")).alias("neg_pos"),
        F.struct(*EVENT_COLUMNS).alias("fields"),
    )
    latest = events.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(ordered).alias("v"))
    position = (-F.col("v.neg_pos")).alias("event_pos")
    return latest.select("id", "v.fetched_at", "v.request_id", position, "v.fields.*")


def event_price_changes(responses: DataFrame) -> DataFrame:
    """Consecutive sightings of an event id whose first price range differs.

    Sightings of an id are ordered by fetch time, request and position; a
    NULL price differs from a number and two NULLs are equal.  Each sighting
    meets its predecessor through a global position (see
    :mod:`showbill.operators.sequence`), so an event seen in a very large
    number of responses is spread over many tasks instead of one window.
    """
    events = response_events(responses).where((F.size("errors") == 0) & F.col("id").isNotNull())
    sightings = events.select("id", "fetched_at", "request_id", "event_pos", "low_price", "high_price")
    paired = pair_with_previous(sightings, ["id"], ["fetched_at", "request_id", "event_pos"], ["low_price", "high_price"])
    changed = ~F.col("prev_low_price").eqNullSafe(F.col("low_price")) | ~F.col("prev_high_price").eqNullSafe(
        F.col("high_price")
    )
    return paired.where(F.col("has_prev") & changed).select(
        "id",
        "fetched_at",
        "request_id",
        "event_pos",
        F.col("prev_low_price").alias("old_low"),
        F.col("prev_high_price").alias("old_high"),
        F.col("low_price").alias("new_low"),
        F.col("high_price").alias("new_high"),
    )


def ticketed_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive sightings of an event id whose first price range changed."""
    return event_price_changes(Inputs(spark, data_dir).event_responses)


# The same results stated in plain SQL (DuckDB dialect) over the landed tables
# registered as views under their names; tests compare the queries with them.

_FLAT_EVENT_SQL = """
    event.name AS name,
    event.dates."start".localDate AS date,
    event.classifications[1].genre.name AS genre,
    event.priceRanges[1]."min" AS low_price,
    event.priceRanges[1]."max" AS high_price,
    event._embedded.venues[1].name AS venue,
    event._embedded.venues[1].city.name AS city,
    event._embedded.venues[1].state.name AS state,
    event._embedded.venues[1].address.line1 AS address,
    event._embedded.venues[1].location.latitude AS lat,
    event._embedded.venues[1].location.longitude AS lon"""

_REQUEST_WHERE_SQL = """
    country_code = 'US' AND lower(classification) = 'music' AND state_code IS NOT NULL
    AND start_ts >= TIMESTAMPTZ '2022-10-24 00:00:00+00' AND start_ts < TIMESTAMPTZ '2023-10-24 00:00:00+00'"""

FLATTEN_CATALOG_EVENTS_SQL = f"SELECT event_id,{_FLAT_EVENT_SQL}\nFROM event_catalog"

SEARCH_EVENTS_SQL = f"""
SELECT event_id, state_code, start_ts, classification FROM event_catalog
WHERE {_REQUEST_WHERE_SQL} AND state_code = 'DC'
"""

EARLIEST_EVENTS_SQL = f"""
SELECT state_code, CAST(rank AS INTEGER) AS rank, event_id, start_ts FROM (
    SELECT state_code, event_id, start_ts,
           row_number() OVER (PARTITION BY state_code ORDER BY start_ts, event_id) AS rank
    FROM event_catalog WHERE {_REQUEST_WHERE_SQL}
) WHERE rank <= 100
"""

CATALOG_STATE_EVENTS_SQL = f"""
SELECT state_code, CAST(rank AS INTEGER) AS rank, event_id,{_FLAT_EVENT_SQL}
FROM (
    SELECT *, row_number() OVER (PARTITION BY state_code ORDER BY start_ts, event_id) AS rank
    FROM event_catalog WHERE {_REQUEST_WHERE_SQL} AND state_code IN ('DC', 'NC')
) WHERE rank <= 100
"""

CATALOG_DAILY_COUNTS_SQL = """
SELECT state_code, day, count(*) AS events, count(*) FILTER (WHERE priced) AS priced FROM (
    SELECT state_code,
           CAST(try_strptime(event.dates."start".localDate, '%Y-%m-%d') AS DATE) AS day,
           event.priceRanges[1] IS NOT NULL AS priced
    FROM event_catalog
    WHERE lower(classification) = 'music' AND state_code IS NOT NULL
) WHERE day IS NOT NULL
GROUP BY state_code, day
"""

CATALOG_VENUE_COUNTS_SQL = """
SELECT state_code, venue, count(*) AS events, count(*) FILTER (WHERE priced) AS priced,
       min(low) AS low, max(high) AS high
FROM (
    SELECT state_code, event._embedded.venues[1].name AS venue,
           event.priceRanges[1] IS NOT NULL AS priced,
           event.priceRanges[1]."min" AS low, event.priceRanges[1]."max" AS high
    FROM event_catalog WHERE lower(classification) = 'music'
) GROUP BY state_code, venue
"""

CATALOG_PRICE_BANDS_SQL = f"""
SELECT state, genre, count(*) AS events, avg(low_price) AS avg_low, avg(high_price) AS avg_high
FROM (SELECT{_FLAT_EVENT_SQL} FROM event_catalog WHERE lower(classification) = 'music')
GROUP BY state, genre
"""

SCAN_EVENT_RESPONSES_SQL = """
SELECT request_id, state_code, fetched_at, status,
       CAST(CASE WHEN status = 'ok' THEN json_array_length(body, '$._embedded.events') ELSE 0 END AS INTEGER) AS n_events
FROM (
    SELECT *,
           CASE WHEN body IS NULL THEN 'null'
                WHEN NOT json_valid(body) THEN 'corrupt'
                WHEN coalesce(json_type(body, '$._embedded.events') <> 'ARRAY', true) THEN 'empty'
                ELSE 'ok' END AS status
    FROM event_responses
)
"""

_RESPONSE_EVENTS_SQL = """
WITH ok AS (
    SELECT request_id, state_code, fetched_at, body FROM event_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$._embedded.events') = 'ARRAY'
), ev AS (
    SELECT request_id, state_code, fetched_at, CAST(i - 1 AS INTEGER) AS event_pos,
           json_extract(body, '$._embedded.events[' || (i - 1) || ']') AS e
    FROM ok, range(1, CAST(json_array_length(body, '$._embedded.events') AS BIGINT) + 1) AS t(i)
)
SELECT request_id, event_pos, state_code, fetched_at,
       json_extract_string(e, '$.id') AS id,
       json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.dates.start.localDate') AS date,
       json_extract_string(e, '$.classifications[0].genre.name') AS genre,
       TRY_CAST(json_extract(e, '$.priceRanges[0].min') AS DOUBLE) AS low_price,
       TRY_CAST(json_extract(e, '$.priceRanges[0].max') AS DOUBLE) AS high_price,
       json_extract_string(e, '$._embedded.venues[0].name') AS venue,
       json_extract_string(e, '$._embedded.venues[0].city.name') AS city,
       json_extract_string(e, '$._embedded.venues[0].state.name') AS state,
       json_extract_string(e, '$._embedded.venues[0].address.line1') AS address,
       json_extract_string(e, '$._embedded.venues[0].location.latitude') AS lat,
       json_extract_string(e, '$._embedded.venues[0].location.longitude') AS lon
FROM ev
WHERE coalesce(json_type(e, '$.dates.start') = 'OBJECT', false)
  AND coalesce(json_type(e, '$.classifications[0].genre') = 'OBJECT', false)
  AND coalesce(json_type(e, '$._embedded.venues[0]') = 'OBJECT', false)
  AND coalesce(json_type(e, '$._embedded.venues[0].city') = 'OBJECT', false)
  AND coalesce(json_type(e, '$._embedded.venues[0].state') = 'OBJECT', false)
  AND coalesce(json_type(e, '$._embedded.venues[0].address') = 'OBJECT', false)
  AND coalesce(json_type(e, '$._embedded.venues[0].location') = 'OBJECT', false)
"""

TICKETED_EVENTS_SQL = f"""
SELECT request_id, event_pos, state_code, name, date, genre, low_price, high_price,
       venue, city, state, address, lat, lon
FROM ({_RESPONSE_EVENTS_SQL})
"""

TICKETED_EVENTS_UPSERT_SQL = f"""
SELECT id, fetched_at, request_id, name, date, genre, low_price, high_price, venue, city, state, address, lat, lon
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, event_pos ASC) AS rn
    FROM ({_RESPONSE_EVENTS_SQL}) WHERE id IS NOT NULL
) WHERE rn = 1
"""

TICKETED_PRICE_CHANGES_SQL = f"""
SELECT id, fetched_at, request_id, event_pos, old_low, old_high, new_low, new_high FROM (
    SELECT id, fetched_at, request_id, event_pos,
           lag(low_price) OVER w AS old_low, lag(high_price) OVER w AS old_high,
           low_price AS new_low, high_price AS new_high,
           row_number() OVER w AS rn
    FROM ({_RESPONSE_EVENTS_SQL}) WHERE id IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY fetched_at, request_id, event_pos)
) WHERE rn > 1 AND (old_low IS DISTINCT FROM new_low OR old_high IS DISTINCT FROM new_high)
"""
