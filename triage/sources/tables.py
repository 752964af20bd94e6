"""Parquet tables of a message data folder, and size-checked small-table helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from triage.schemas import TABLE_SCHEMAS

# Reference tables (roster, templates, class mix) stay in the tens of rows.
# Above this many rows a table is not treated as small: no broadcast hint and
# no collection to the driver.
SMALL_TABLE_ROWS = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` under its declared schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def is_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Hint a broadcast only for a side whose row count is checked to be small.

    A larger side is returned unhinted so the planner falls back to a
    shuffle join.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def collect_small(df: DataFrame, what: str, max_rows: int = SMALL_TABLE_ROWS) -> list[Row]:
    """Collect a reference table to the driver after checking its size."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is not a reference table")
    return rows
