"""Chronological ordering with consecutive positions, and top-k by send time.

Numbering rows 1..n with a window over the whole table would pull every row
into one task. Instead the table is range-partitioned and sorted on the
keys, each row takes its index inside its partition, and a per-partition
offset (one small row per partition, broadcast) turns that into a global
position. Only the range shuffle moves data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from triage.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_positions(df: DataFrame, order_cols: list[str], position: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1..n) in ascending order of ``order_cols`` and sort by it.

    Rows that tie on every key may take their positions in any order among
    themselves. The sorted rows are checkpointed to the shared folder, so that
    counting them and placing them see the same partitions.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order_cols) if partitions else df.repartitionByRange(*order_cols)
    ordered = (ranged.sortWithinPartitions(*order_cols)
                 .withColumn("_row_id", F.monotonically_increasing_id())
                 .withColumn("_part", F.shiftright(F.col("_row_id"), _LOCAL_BITS))
                 .withColumn("_local", F.col("_row_id") - F.shiftleft(F.col("_part"), _LOCAL_BITS))
                 .checkpoint())
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    placed = ordered.join(F.broadcast(offsets), "_part")
    pos = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + F.lit(1)).cast("long")
    cols = [c for c in df.columns]
    return placed.select(pos.alias(position), *cols).sortWithinPartitions(position)


def earliest(df: DataFrame, order_cols: list[str], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ascending order of ``order_cols`` with positions 1..k.

    Planned as a distributed top-k: each task keeps its own best ``k`` rows
    and only those reach the final merge.
    """
    top = df.orderBy(*order_cols).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order_cols)).cast("long").alias(position), *df.columns)
