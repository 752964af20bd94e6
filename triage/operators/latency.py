"""Exact percentiles of durations per group, also where one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

MICROS = 1_000_000


def _first_to_reach(counts: DataFrame, group: list[str], value: str, needed: Column) -> DataFrame:
    """Per group, the smallest ``value`` up to which there are ``needed`` rows, and how many lie ``_below`` it."""
    up_to = F.sum("_rows").over(Window.partitionBy(*group).orderBy(value))
    return (counts.withColumn("_up_to", up_to).where(F.col("_up_to") >= needed)
            .groupBy(*group).agg(F.min_by(F.struct(value, (F.col("_up_to") - F.col("_rows")).alias("_below")), value).alias("_at"))
            .select(*group, f"_at.{value}", "_at._below"))


def exact_percentile(rows: DataFrame, group: str, micros: str, percent: int, out: str) -> DataFrame:
    """``group, out``: the smallest duration that at least ``percent`` % of the group's rows do not exceed.

    Rows are first counted per group and second, which shows the second that
    holds the answer, then by microsecond within that second alone. So a group
    costs one task no more than its seconds and a million counts, however many rows it
    has. Groups may not be null; null durations are left out.
    """
    timed = rows.where(F.col(micros).isNotNull()).select(group, F.col(micros).alias("_micros"),
                                                         F.floor(F.col(micros) / MICROS).alias("_second"))
    seconds = timed.groupBy(group, "_second").agg(F.count("*").alias("_rows"))
    # Whole numbers keep the rank exact: the smallest k with 100 k >= percent n.
    needed = seconds.groupBy(group).agg(F.expr(f"(sum(_rows) * {percent} + 99) div 100").alias("_needed"))
    second = _first_to_reach(seconds.join(needed, group), [group, "_needed"], "_second", F.col("_needed"))
    inside = (timed.join(second, [group, "_second"])
              .groupBy(group, "_needed", "_below", "_micros").agg(F.count("*").alias("_rows"))
              .select(group, "_micros", "_rows", (F.col("_needed") - F.col("_below")).alias("_left")))
    return _first_to_reach(inside, [group, "_left"], "_micros", F.col("_left")).select(group, F.col("_micros").alias(out))
