"""Order-based operators that stay balanced when one group is huge.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task.  These operators instead give every row a gap-free global position in
a total order:

1. sort globally (range partitioning on the full sort key, so one hot key is
   spread over as many tasks as its rows need);
2. number rows inside each sorted partition (``monotonically_increasing_id``
   is consecutive within a partition) and count each partition's rows;
3. add the partition's offset, a running sum over one row per partition.

With positions in hand, "the previous row of the same key" and "the k-th row
of a group" are equi-joins on a unique position, which have no hot key.
The numbered table is materialised, because it is read more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showbill.operators.reuse import materialize

POSITION = "_position"


def with_global_position(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """``df`` plus ``_position``: 0-based, gap-free rank in ``order_cols`` order.

    ``order_cols`` must order the rows totally (a unique key), so the
    positions do not depend on how the data is partitioned.
    """
    sorted_rows = df.orderBy(*order_cols).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")
    )
    sorted_rows = materialize(sorted_rows)
    parts = sorted_rows.groupBy("_part").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a window over it is tiny.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_mid") - F.col("_first")).alias(POSITION)
    )
    return materialize(numbered)


def pair_with_previous(df: DataFrame, key_cols: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Each row with ``prev_<col>`` for ``value_cols`` from the previous row of its key.

    Rows are ordered by ``key_cols`` then ``order_cols`` (together a unique
    key).  The first row of a key has NULL ``prev_`` columns and
    ``has_prev`` false.
    """
    numbered = with_global_position(df, [*key_cols, *order_cols])
    previous = numbered.select(
        (F.col(POSITION) + 1).alias(POSITION),
        *[F.col(k).alias(f"_prev_key_{k}") for k in key_cols],
        *[F.col(v).alias(f"prev_{v}") for v in value_cols],
    )
    joined = numbered.join(previous, POSITION, "left")
    same_key = F.lit(True)
    for k in key_cols:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_prev_key_{k}"))
    return joined.select(
        *df.columns,
        *[F.when(same_key, F.col(f"prev_{v}")).alias(f"prev_{v}") for v in value_cols],
        F.coalesce(same_key, F.lit(False)).alias("has_prev"),
    )


def latest_before(moments: DataFrame, events: DataFrame, key_cols: list[str], time_col: str, value_cols: list[str]) -> DataFrame:
    """For each moment, ``value_cols`` of the latest event of its key up to that time; moments before any event have no row.

    Keys and times are not null, and a key has one event at a time.  Both
    sides are sorted together and cut into ranges, whatever keys are large.
    Each range knows its own latest event, and the one that earlier ranges hand on.
    """
    event = F.struct(*key_cols, *value_cols)
    both = events.select(*key_cols, time_col, F.lit(0).alias("_asks"), event.alias("_event"))
    both = both.unionByName(moments.select(*key_cols, time_col).distinct().withColumn("_asks", F.lit(1)), allowMissingColumns=True)
    ordered = materialize(
        both.orderBy(*key_cols, time_col, "_asks").select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    )
    last = F.max_by("_event", F.when(F.col("_event").isNotNull(), F.col("_mid")))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    handed_on = ordered.groupBy("_part").agg(last.alias("_last")).select("_part", F.last("_last", True).over(earlier).alias("_before"))
    so_far = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    found = ordered.withColumn("_event", F.last("_event", True).over(so_far)).where("_asks = 1").join(F.broadcast(handed_on), "_part")
    found = found.withColumn("_event", F.coalesce("_event", "_before"))
    same_key = [F.col(k) == F.col(f"_event.{k}") for k in key_cols]
    return found.where(F.array_min(F.array(*same_key))).select(*key_cols, time_col, *[f"_event.{v}" for v in value_cols])


def nth_in_group(df: DataFrame, group_col: str, order_cols: list[str], nth) -> DataFrame:
    """Per group, the row at 0-based position ``nth(count)`` in ``order_cols`` order.

    ``nth`` maps the group's row count (a Column) to a position, e.g.
    ``lambda n: F.floor((n - 1) / 2)`` for the lower median.
    """
    numbered = with_global_position(df, [group_col, *order_cols])
    starts = numbered.groupBy(group_col).agg(F.min(POSITION).alias("_start"), F.count(F.lit(1)).alias("_n"))
    wanted = starts.select(group_col, (F.col("_start") + nth(F.col("_n"))).cast("long").alias(POSITION))
    return numbered.join(wanted, [group_col, POSITION]).drop(POSITION)
