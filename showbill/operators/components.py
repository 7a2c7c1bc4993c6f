"""Connected components of a large graph, by stars that grow and shrink in turn."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, saved: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Smallest node that each linked node reaches: (node, component), without the smallest nodes themselves.

    ``links`` has two columns of node ids; direction, repeats and self links do
    not matter.  Each round hangs the larger neighbours of a node on its
    smallest one, then the smaller ones.  Rounds end when nothing changes,
    after about the logarithm of the longest path.  Only per-node minima are
    grouped, so a node with very many links is no bottleneck.  ``saved`` stores
    the result of a round.
    """
    a, b = (F.col(c) for c in links.columns)
    links = saved(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = links.groupBy("node").agg(F.min("to").alias("least"))  # a node without smaller neighbours is its own
        grown = both.where("to > node").join(least, "node", "left")
        stars = grown.select(F.col("to").alias("node"), F.coalesce("least", "node").alias("to")).distinct()
        least = stars.groupBy("node").agg(F.min("to").alias("least"))
        shrunk = stars.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = saved(shrunk.union(least.select("node", F.col("least").alias("to"))).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("to").alias("component"))
        before = state
