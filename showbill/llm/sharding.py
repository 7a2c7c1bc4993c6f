"""Shards of near-equal size that keep equal texts together.

Texts are put in the order of a hash, cut into many small ranges.  A range is
never divided, so copies of a text always share a shard.  The smallest shard
capacity for which a greedy pass over the ranges needs no more shards than
asked for is found by binary search, and that pass makes the cuts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of the hash, which bounds what the driver sees at every corpus size.
RANGES = 1 << 16
#: Parts of a shard that are numbered independently of each other.
PARTS = 1 << 12


def greedy_cuts(sizes: list[int], capacity: int) -> list[int]:
    """First index of every shard when each takes what fits; no size exceeds ``capacity``."""
    cuts, filled = [0], 0
    for k, size in enumerate(sizes):
        if filled + size > capacity:
            cuts.append(k)
            filled = 0
        filled += size
    return cuts


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cuts of the ordered ``sizes`` into at most ``shards`` runs whose largest total is as small as can be."""
    low, high = max([0, *sizes, -(-sum(sizes) // shards)]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return greedy_cuts(sizes, low)


def assign_shards(rows: DataFrame, shards: int = 8, size: str = "size", group: str = "group", key: str = "doc_id") -> DataFrame:
    """``rows`` with the columns ``shard`` and ``slot`` in place of any of these names.

    Rows of equal ``group``, an evenly spread 64-bit hash, share a shard, and
    the totals of ``size`` are as equal as that allows.  Slots number a
    shard's rows from 0 without gaps.  ``rows`` is read three times, so a
    costly one should be stored before.
    """
    # The top bits of an evenly spread hash are its ranges in order.
    ranged = rows.withColumn("shard", F.shiftrightunsigned(group, 65 - RANGES.bit_length()).cast("int"))
    totals = {r[0]: int(r[1]) for r in ranged.groupBy("shard").agg(F.sum(size)).collect()}
    order = sorted(totals)
    cuts = [order[k] for k in minimax_cuts([totals[k] for k in order], shards)] if order else [0]
    shard = F.lit(0)
    for k, first in enumerate(cuts[1:], 1):
        shard = F.when(F.col("shard") >= first, k).otherwise(shard)
    # A part holds a small share of a shard, whatever groups are large.
    placed = ranged.withColumn("shard", shard).withColumn("slot", F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int"))
    starts, filled = [], dict.fromkeys(range(shards), 0)
    for at, part, count in sorted(placed.groupBy("shard", "slot").count().collect()):  # at most shards x PARTS rows
        starts.append((at, part, filled[at]))
        filled[at] += count
    offsets = rows.sparkSession.createDataFrame(starts, "shard int, slot int, _start long")
    within = F.row_number().over(Window.partitionBy("shard", "slot").orderBy(key)) - 1
    numbered = placed.withColumn("_within", within).join(F.broadcast(offsets), ["shard", "slot"])
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    return numbered.select(*kept, "shard", (F.col("_start") + F.col("_within")).alias("slot"))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus 1; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_group(text: Column) -> Column:
    """Hash that equal texts share; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def shard_documents(docs: DataFrame, shards: int = 8, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Whole documents with their ``shard`` and ``slot``, equal texts together."""
    sized = docs.withColumns({"_size": text_size(F.col(text)), "_group": text_group(F.col(text))})
    return assign_shards(sized, shards, "_size", "_group", key).drop("_size", "_group")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard's rows to a subfolder shard=N of ``folder``."""
    sharded.write.partitionBy("shard").parquet(folder)
