"""Distinct acts over any range of crawls, from sketches that are stored once and merged.

Distinct counts don't add up: an act listed in two crawls counts once.  Each
crawl therefore leaves one small sketch per venue.  Any range of crawls is
answered by merging its sketches, without reading a page or a listing again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.plans.analytics import keyed_listings
from showbill.plans.listings import ListingBuild
from showbill.plans.sinks import new_run_folder, replace_partitions
from showbill.sources.tables import Inputs

#: A sketch has 2 to this power registers: a standard error below 1 % in at most 16 KB.
PRECISION = 14
#: Crawls that count as recent, the current one included.
RECENT_CRAWLS = 5


def store_act_sketches(listings: DataFrame, folder: str) -> None:
    """Write one sketch of act names per crawl and venue; crawls stored before are replaced, others stay."""
    sketch = F.hll_sketch_agg("name_key", F.lit(PRECISION)).alias("acts")
    replace_partitions(listings.groupBy("snapshot_id", "venue_id").agg(sketch), folder, ["snapshot_id"])


def read_act_sketches(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("venue_id bigint, acts binary, snapshot_id bigint").parquet(folder)


def acts_between(sketches: DataFrame, first: int, last: int, by: tuple[str, ...] = ("venue_id",)) -> DataFrame:
    """About how many different acts the crawls ``first`` to ``last`` list, per venue or, without ``by``, in all."""
    chosen = sketches.where(F.col("snapshot_id").between(first, last))
    return chosen.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("acts")).alias("acts"))


def recent_acts(sketches: DataFrame, crawls: int = RECENT_CRAWLS) -> DataFrame:
    """(snapshot_id, venue_id, acts, recent_acts): acts of each crawl, and of it with those numbered just before it."""
    # A sketch goes to each crawl that counts it as recent, so no window holds a venue's whole history.
    at = F.explode(F.sequence("snapshot_id", F.col("snapshot_id") + (crawls - 1)))
    spread = sketches.select("venue_id", "acts", F.col("snapshot_id").alias("own"), at.alias("snapshot_id"))
    own = F.max(F.when(F.col("own") == F.col("snapshot_id"), F.hll_sketch_estimate("acts")))
    merged = spread.groupBy("snapshot_id", "venue_id").agg(own.alias("acts"), F.hll_sketch_estimate(F.hll_union_agg("acts")).alias("recent_acts"))
    return merged.where("acts is not null")


def recent_act_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different acts that each venue lists in a crawl and in the last five, to see how fast its schedule turns over."""
    folder = os.path.join(new_run_folder(spark, "act-sketches"), "acts")
    store_act_sketches(keyed_listings(ListingBuild(Inputs(spark, data_dir), with_cost=False)), folder)
    return recent_acts(read_act_sketches(spark, folder))
