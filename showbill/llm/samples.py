"""Bounded training samples for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most labelled rows a classifier is fitted on, and most bytes of their texts.
SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 24 * 1024 * 1024
#: A single text may take this share of the bytes; longer ones are not fitted on.
LONGEST_SHARE = 0.02


def fitting_sample(
    docs: DataFrame, keys: DataFrame, max_rows: int = SAMPLE_ROWS, max_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Documents of the ``keys`` (doc_id and any label columns) to fit a model on.

    Keys are taken in the order of a hash of their id, at most ``max_rows`` of
    them, as long as the running total of text bytes stays within
    ``max_bytes``.  Both bounds hold at every corpus size, so the sample fits
    the driver and its ids can be broadcast.  Of rows that repeat a doc_id the
    smallest takes part.
    """
    order = F.xxhash64("doc_id")
    chosen = F.broadcast(keys.orderBy(order, "doc_id").limit(max_rows))
    # Only sizes, one row for each key, meet in the window's single task.
    sizes = docs.join(chosen.select("doc_id"), "doc_id").groupBy("doc_id").agg(F.max(F.coalesce(F.octet_length("text"), F.lit(0))).alias("size"))
    so_far = F.sum("size").over(Window.orderBy(order, "doc_id"))
    fitting = sizes.where(F.col("size") <= LONGEST_SHARE * max_bytes).withColumn("so_far", so_far).where(F.col("so_far") <= max_bytes)
    rows = docs.join(F.broadcast(fitting.select("doc_id")), "doc_id").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return rows.select("row.*").join(chosen, "doc_id")
