"""Dense, gap-free row positions without a window over whole partitions.

A ``row_number()`` window partitioned by snapshot would send every row of a
snapshot to one task, and one crawl snapshot may hold a large share of all
rows.  Listing rows arrive grouped by page (one page per snapshot and venue),
so the position splits into two parts:

* the number of kept rows on earlier pages of the snapshot, computed by a
  running sum over a slim table with one row per page; and
* the row's rank within its page, which is its position in the page's array.

Only the per-page table is windowed; the rows themselves are joined to their
page's offset on the page key, which has at most one page's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def page_offsets(
    pages: DataFrame, count_col: str, partition_cols: list[str], order_cols: list[str], page_cols: list[str]
) -> DataFrame:
    """Per page: ``row_offset``, the sum of ``count_col`` over earlier pages."""
    earlier = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cols = list(dict.fromkeys([*partition_cols, *order_cols, *page_cols]))
    return pages.select(*cols, count_col).select(
        *page_cols, F.coalesce(F.sum(count_col).over(earlier), F.lit(0)).cast("int").alias("row_offset")
    )


def explode_indexed(
    pages: DataFrame,
    array_col: str,
    page_cols: list[str],
    keep: list[str],
    partition_cols: list[str] | None = None,
    order_cols: list[str] | None = None,
) -> DataFrame:
    """One row per element of ``array_col`` with a dense 0-based ``row_index``.

    Without ``partition_cols`` the index restarts on every page.  With them,
    it runs across the pages of each partition in ``order_cols`` order, then
    by position within the page.
    """
    if partition_cols is None:
        joined = pages.withColumn("row_offset", F.lit(0))
    else:
        sized = pages.withColumn("_n", F.size(array_col))
        offsets = page_offsets(sized, "_n", partition_cols, order_cols or [], page_cols)
        joined = pages.join(offsets, page_cols)
    exploded = joined.select(*keep, "row_offset", F.posexplode(array_col).alias("_pos", "_row"))
    return exploded.select(
        *keep, (F.col("row_offset") + F.col("_pos")).cast("int").alias("row_index"), "_row.*"
    )
