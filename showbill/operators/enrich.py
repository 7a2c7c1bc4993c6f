"""Enrich listings with artist data: one profile per query, one join per listing.

An act is looked up by its exact name.  Its *profile* is the first hit of the
query's current search answer together with that artist's current related
names.  Profiles are built once per distinct query (so the related answers
are joined per artist, not per listing), then every listing is left-joined to
its profile on the name.

A few acts appear on a large share of all cards.  Profiles are unique by name,
so adaptive execution can split the listings of such an act over many tasks
and hand each of them the act's one profile.

Two match rules exist.  ``exact``: the first hit's name equals the listing
name.  ``ci``: the names agree ignoring case and the name is not empty.
Later hits are never tried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showbill.functions.text import AS_PUBLISHED, Corrections, strip_text
from showbill.sources.responses import related_answers, search_answers

MATCH_RULES = ("exact", "ci")

# The short list of related artists is this long, or empty.
TOP_RELATED = 5


def artist_profiles(search_responses: DataFrame, related_responses: DataFrame) -> DataFrame:
    """One row per query: query, artist_id, hit_name, genres, rel_names, exact_ok, ci_ok.

    rel_names is NULL when the artist has no usable related answer.
    """
    first = search_answers(search_responses).select("query", F.get("items", 0).alias("hit"))
    first = first.where(F.col("hit").isNotNull()).select(
        "query",
        F.col("hit.id").alias("artist_id"),
        F.col("hit.name").alias("hit_name"),
        F.col("hit.genres").alias("genres"),
    )
    related = related_answers(related_responses).select(
        "artist_id", F.transform("items", lambda r: r["name"]).alias("rel_names")
    )
    profiles = first.join(related, "artist_id", "left")
    return profiles.select(
        "query",
        "artist_id",
        "hit_name",
        "genres",
        "rel_names",
        (F.col("hit_name") == F.col("query")).alias("exact_ok"),
        ((F.lower("hit_name") == F.lower("query")) & (F.col("query") != "")).alias("ci_ok"),
    )


def attach_artists(
    listings: DataFrame,
    profiles: DataFrame,
    rule: str,
    name_col: str = "name",
    fix: Corrections = AS_PUBLISHED,
) -> DataFrame:
    """Left-join listings to profiles and add the enrichment columns.

    Adds artist_id (NULL when unmatched), matched, genres (NULL when
    unmatched), rel_top (first five related names, or empty when fewer than
    five exist; NULL when unmatched) and rel_all (every related name, empty
    when none; NULL when unmatched).  Row count is unchanged: profiles are
    unique per query.  With ``fix.strip_before_match`` the name is stripped
    before the lookup; with ``fix.plain_related_slice`` rel_top holds up to
    five names instead of five or none.
    """
    if rule not in MATCH_RULES:
        raise ValueError(f"unknown match rule {rule!r}; expected one of {MATCH_RULES}")
    ok = "exact_ok" if rule == "exact" else "ci_ok"
    side = profiles.where(F.col(ok)).select(
        F.col("query").alias("_query"),
        F.col("artist_id").alias("_artist_id"),
        F.col("genres").alias("_genres"),
        F.coalesce("rel_names", F.array().cast("array<string>")).alias("_rel"),
    )
    keyed = listings.withColumn("_lookup", strip_text(name_col) if fix.strip_before_match else F.col(name_col))
    joined = keyed.join(side, F.col("_lookup") == F.col("_query"), "left")
    matched = F.col("_artist_id").isNotNull()
    rel = F.col("_rel")
    if fix.plain_related_slice:
        top = F.slice(rel, 1, TOP_RELATED)
    else:
        top = F.when(F.size(rel) >= TOP_RELATED, F.slice(rel, 1, TOP_RELATED)).otherwise(F.array().cast("array<string>"))
    return joined.select(
        *[F.col(c) for c in listings.columns],
        F.col("_artist_id").alias("artist_id"),
        matched.alias("matched"),
        F.when(matched, F.col("_genres")).alias("genres"),
        F.when(matched, top).alias("rel_top"),
        F.when(matched, rel).alias("rel_all"),
    )
