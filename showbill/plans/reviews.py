"""Labelled URLs from moderators' reviews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.functions import text as tx
from showbill.sources.tables import Inputs

#: Hosts first reviewed from this time on are held out.
SPLIT = dt.datetime(2023, 8, 1, tzinfo=dt.timezone.utc)


def labelled_urls(reviews: DataFrame, split: dt.datetime = SPLIT) -> DataFrame:
    """(url, host, unwanted, held_out) by each URL's latest clear review.

    All URLs of a host are held out, or none: the host's first clear review
    decides.  Hosts are compared without user, port, capitals and a leading
    ``www.``.
    """
    named = F.regexp_extract("url", r"^(?s:.*?)://([^/?#]*)", 1)
    host = F.lower(F.regexp_extract(named, r"^(?s:.*@)?([^:]*)", 1))
    clear = reviews.select("url", "review_id", "reviewed_at", F.regexp_replace(host, r"^www\.", "").alias("host"), F.lower(tx.strip_text("verdict")).alias("verdict"))
    clear = clear.where((F.col("host") != "") & F.col("verdict").isin("unwanted", "ordinary"))
    latest = F.max_by("verdict", F.struct("reviewed_at", "review_id")) == "unwanted"
    urls = clear.groupBy("url", "host").agg(latest.alias("unwanted"))
    hosts = clear.groupBy("host").agg((F.min("reviewed_at") >= F.lit(split)).alias("held_out"))
    return urls.join(hosts, "host").select("url", "host", "unwanted", "held_out")


def url_block_list(spark: SparkSession, data_dir: str, split: dt.datetime = SPLIT) -> DataFrame:
    """Unwanted and ordinary URLs, with whole hosts held out to judge a classifier on sites it hasn't seen."""
    return labelled_urls(Inputs(spark, data_dir).table("url_reviews"), split)


# The same in plain SQL (DuckDB dialect) over the landed table.
URL_BLOCK_LIST_SQL = r"""
WITH parts AS (
    SELECT *, regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1) AS named,
           lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) AS said
    FROM url_reviews
), clear AS (
    SELECT *, regexp_replace(lower(split_part(split_part(named, '@', -1), ':', 1)), '^www\.', '') AS host
    FROM parts WHERE said IN ('unwanted', 'ordinary')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY reviewed_at DESC, review_id DESC) AS newest,
           min(reviewed_at) OVER (PARTITION BY host) AS first_review
    FROM clear WHERE host != ''
)
SELECT url, host, said = 'unwanted' AS unwanted,
       first_review >= CAST('2023-08-01 00:00:00' AS TIMESTAMP) AS held_out
FROM ranked WHERE newest = 1
"""
