"""Surrogate keys.

Two shapes:

* ``dense_keys`` numbers a small member list (a dimension) with
  ``row_number`` over a window; the list is the distinct output of an
  aggregation, so it is tiny even when the facts are not.
* ``sequential_keys`` numbers a fact-sized table gap-free by a unique
  column without moving all rows into one task: a range-partitioned sort,
  a per-partition count, and the running total of those counts. The sorted
  rows are stored first, so the per-partition positions are fixed even if a
  task is re-run after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.runtime import stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def dense_keys(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int = 1,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: start, start + 1, ... in ``order_by`` order (per partition)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    return df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("int"))


def sequential_keys(
    df: DataFrame,
    order_by: str | Sequence[str],
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name`` = 1 + the number of rows (of the same partition group) ordered before.

    The ``order_by`` columns must be unique (within a group) and non-NULL,
    and group columns non-NULL; keys are then gap-free and independent of
    partitioning, file order or reruns. A large group spans several sorted
    partitions and is numbered by them in parallel.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    groups = list(partition_by)
    sorted_rows = df.orderBy(*[F.col(c).asc() for c in [*groups, *order]]).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    sorted_rows = stored(sorted_rows, "sorted-rows")
    pid = F.shiftright(F.col("_mid"), _ROW_BITS)
    within = F.col("_mid") - F.shiftleft(pid, _ROW_BITS)
    tagged = sorted_rows.withColumn("_pid", pid).withColumn("_pos", within)
    # One row per (sorted partition, group) pair: at most partitions + groups rows.
    counts = tagged.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first")
    )
    w = Window.partitionBy(*groups).orderBy("_pid") if groups else Window.orderBy("_pid")
    running = w.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(running), F.lit(0))).drop("_cnt")
    # Without groups the offsets table has one row per partition, a proven bound.
    keyed = tagged.join(offsets if groups else F.broadcast(offsets), ["_pid", *groups], "inner")
    key = F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    return keyed.withColumn(name, key.cast("long")).drop("_mid", "_pid", "_pos", "_offset", "_first")
