"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Words are runs of anything but these six ASCII white-space characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a non-null text, in order; an empty array when it has none."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_SPACE_RUN))


def unit_interval(*key: Column) -> Column:
    """A draw from the open interval (0, 1) that depends on ``key`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def with_running_total(rows: DataFrame, group: str, order: list[str], value: str, out: str,
                       slices: int = 256) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group.

    A group's order is that of a hash of the ``order`` columns first, then of
    the columns themselves. That lets a group holding a large share of all
    rows be summed in ``slices`` parts by as many tasks; only one row per
    group and slice is gathered to find where each part starts. Rows equal in
    every ``order`` column follow each other in any order.
    """
    sliced = rows.withColumn("__slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(group, "__slice").agg(F.sum(value).alias("__sum"))
              .select(F.col(group).alias("__group"), F.col("__slice").alias("__of"),
                      F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start")))
    inside = (Window.partitionBy(group, "__slice").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (sliced.withColumn("__inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__slice") == F.col("__of")))
            .withColumn(out, F.col("__start") + F.col("__inside"))
            .drop("__slice", "__group", "__of", "__start", "__inside"))
