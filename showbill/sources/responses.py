"""Artist search and related-artist API responses, decoded into ranked rows.

Each query or artist may have been asked several times.  The answer that
counts is the latest usable response (ties: the greater body), chosen with a
``max(struct(time, body))`` aggregate that Spark pre-aggregates on the map
side, so a query asked very often never concentrates in one task.

Bodies are decoded with :func:`json_value` into a variant and read with
``try_variant_get``: a truncated body, an error object or a body of the wrong
shape yields NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_value(body: str) -> Column:
    """A body's JSON value as a variant; NULL unless the whole body is one valid value.

    The parser stops after a first value.  Put into a list and into an object,
    a body with anything left over no longer parses, or gives several values.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit("]")))
    values = F.try_variant_get(listed, "$", "array<variant>")
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), F.col(body), F.lit("}")))
    return F.when((F.size(values) == 1) & in_object.isNotNull(), F.get(values, 0))


def with_json_value(rows: DataFrame) -> DataFrame:
    """``rows`` with the JSON value of their ``body`` as ``value``.

    As the output of a generator the value is parsed once, not again in every expression and filter on it.
    """
    return rows.select("*", F.explode(F.array(json_value("body"))).alias("value"))


def _field(element: Column, name: str, type_: str = "string") -> Column:
    return F.try_variant_get(element, f"$.{name}", type_)


def search_items(value: str = "value") -> Column:
    """``artists.items`` of a search answer as ranked structs (id, name, genres).

    NULL when the value is NULL or has no ``artists.items`` list; a field of
    the wrong type is NULL on its own without hiding the hit.
    """
    items = F.try_variant_get(value, "$.artists.items", "array<variant>")
    return F.transform(
        items,
        lambda e: F.struct(
            _field(e, "id").alias("id"),
            _field(e, "name").alias("name"),
            _field(e, "genres", "array<string>").alias("genres"),
        ),
    )


def related_entries(value: str = "value") -> Column:
    """``artists`` of a related-artists answer; NULL for error objects and malformed bodies."""
    return F.try_variant_get(value, "$.artists", "array<variant>")


def listed_genres(search_responses: DataFrame, related_responses: DataFrame) -> DataFrame:
    """Each artist's different non-empty genres in all current answers: artist_id, genre."""
    hits = search_hits(search_responses).select("artist_id", "genres")
    related = latest_related(related_responses).select(F.explode(related_entries()).alias("e"))
    related = related.select(_field(F.col("e"), "id").alias("artist_id"), _field(F.col("e"), "genres", "array<string>").alias("genres"))
    each = hits.union(related).select("artist_id", F.explode("genres").alias("genre"))
    return each.where("artist_id is not null and genre != ''").distinct()


def _latest(rows: DataFrame, key: str, time_col: str) -> DataFrame:
    """The latest row of each key: key, time and ``value``."""
    picked = rows.groupBy(key).agg(F.max(F.struct(time_col, "body")).alias("v"))
    return with_json_value(picked.select(key, f"v.{time_col}", "v.body")).drop("body")


def latest_related(related_responses: DataFrame) -> DataFrame:
    """Per artist, its latest response holding an ``artists`` list: artist_id, fetched_at, value."""
    usable = with_json_value(related_responses).where(related_entries().isNotNull())
    return _latest(usable, "artist_id", "fetched_at")


def search_answers(search_responses: DataFrame) -> DataFrame:
    """Per exact query text, its latest parsable answer: query, searched_at, items.

    ``items`` is NULL when the answer parses but has no ``artists.items`` list.
    """
    parsable = with_json_value(search_responses).where("value is not null")
    return _latest(parsable, "query", "searched_at").select("query", "searched_at", search_items().alias("items"))


def search_hits(search_responses: DataFrame) -> DataFrame:
    """One row per hit of each query's answer: query, hit_pos, artist_id, artist_name, genres."""
    answers = search_answers(search_responses)
    return answers.select("query", F.posexplode("items").alias("hit_pos", "hit")).select(
        "query",
        F.col("hit_pos").cast("int").alias("hit_pos"),
        F.col("hit.id").alias("artist_id"),
        F.col("hit.name").alias("artist_name"),
        F.col("hit.genres").alias("genres"),
    )


def related_answers(related_responses: DataFrame) -> DataFrame:
    """Per artist, the (id, name) entries of its latest response holding an ``artists`` list: artist_id, items."""
    entries = F.transform(related_entries(), lambda e: F.struct(_field(e, "id").alias("id"), _field(e, "name").alias("name")))
    return latest_related(related_responses).select("artist_id", entries.alias("items"))


def related_edges(related_responses: DataFrame) -> DataFrame:
    """Ranked related-artist rows: artist_id, rel_pos, rel_id, rel_name."""
    answers = related_answers(related_responses)
    return answers.select("artist_id", F.posexplode("items").alias("rel_pos", "rel")).select(
        "artist_id",
        F.col("rel_pos").cast("int").alias("rel_pos"),
        F.col("rel.id").alias("rel_id"),
        F.col("rel.name").alias("rel_name"),
    )


def collect_related(related_responses: DataFrame) -> DataFrame:
    """Each artist's related names in response order: artist_id, rel_names, n_related."""
    answers = related_answers(related_responses)
    names = F.transform("items", lambda r: r["name"])
    return answers.select("artist_id", names.alias("rel_names"), F.size("items").cast("int").alias("n_related"))


# The same results stated in plain SQL (DuckDB dialect) over the landed tables
# registered as views under their names; tests compare the queries with them.

ARTIST_SEARCH_HITS_SQL = """
WITH parsable AS (
    SELECT query, searched_at, body FROM search_responses WHERE json_valid(body)
), latest AS (
    SELECT query, body,
           row_number() OVER (PARTITION BY query ORDER BY searched_at DESC, body DESC) AS rn
    FROM parsable
), items AS (
    SELECT query,
           CASE WHEN json_type(body, '$.artists.items') = 'ARRAY'
                THEN from_json(json_extract(body, '$.artists.items'),
                               '[{"id": "VARCHAR", "name": "VARCHAR", "genres": ["VARCHAR"]}]') END AS hits
    FROM latest WHERE rn = 1
)
SELECT query, CAST(i - 1 AS INTEGER) AS hit_pos, hits[i].id AS artist_id, hits[i].name AS artist_name,
       hits[i].genres AS genres
FROM items, range(1, len(hits) + 1) AS t(i)
"""

RELATED_LATEST_SQL = """
WITH usable AS (
    SELECT artist_id, fetched_at, body FROM related_responses
    WHERE json_valid(body) AND json_type(body, '$.artists') = 'ARRAY'
), latest AS (
    SELECT artist_id, body,
           row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, body DESC) AS rn
    FROM usable
)
SELECT artist_id,
       from_json(json_extract(body, '$.artists'), '[{"id": "VARCHAR", "name": "VARCHAR"}]') AS rel
FROM latest WHERE rn = 1
"""

ARTIST_RELATED_EDGES_SQL = f"""
WITH answers AS ({RELATED_LATEST_SQL})
SELECT artist_id, CAST(i - 1 AS INTEGER) AS rel_pos, rel[i].id AS rel_id, rel[i].name AS rel_name
FROM answers, range(1, len(rel) + 1) AS t(i)
"""

COLLECT_RELATED_SQL = f"""
WITH answers AS ({RELATED_LATEST_SQL})
SELECT artist_id, list_transform(rel, lambda r: r.name) AS rel_names, CAST(len(rel) AS INTEGER) AS n_related
FROM answers
"""
