"""Small table-shaping operators: helper flags, helper-column removal, flag shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from triage.functions.text import has_second_language

SECOND_LANGUAGE_FLAG = "_is_second_language"


def with_second_language_flag(df: DataFrame, flag: str = SECOND_LANGUAGE_FLAG) -> DataFrame:
    """Add a helper flag: the text holds a character of the second language's script."""
    return df.withColumn(flag, has_second_language("message_text"))


def drop_helper_columns(df: DataFrame, prefix: str = "_") -> DataFrame:
    """Remove every column whose name starts with ``prefix``; order and rows are kept."""
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])


def flag_share(df: DataFrame, flag: str) -> DataFrame:
    """Rows with ``flag`` true, all rows, and their share (null without rows)."""
    agg = df.agg(F.count_if(F.col(flag)).alias("n"), F.count(F.lit(1)).alias("total"))
    return agg.select("n", "total",
                      F.try_divide(F.col("n").cast("double"), F.col("total").cast("double")).alias("share"))
