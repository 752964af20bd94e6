"""Sender ids against the unit roster.

Senders type their call sign with stray case and padding. A sender matches a
roster unit when its id, trimmed, equals the unit id ignoring case. The
roster is a reference table of tens of rows, joined by broadcast after a
size check, so a sender holding a large share of the traffic causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from triage.sources.tables import broadcast_if_small


def _roster_keys(units: DataFrame) -> DataFrame:
    return broadcast_if_small(
        units.select(F.lower(F.col("unit_id")).alias("_roster_key"), F.col("unit_id").alias("_roster_id"))
             .dropDuplicates(["_roster_key"]))


def _match_key(col: str) -> F.Column:
    return F.lower(F.trim(F.col(col)))


def normalize_sender(df: DataFrame, units: DataFrame, col: str = "unit_id") -> DataFrame:
    """Replace ``col`` by the roster spelling it matches, else by its trimmed value."""
    joined = df.join(_roster_keys(units), _match_key(col) == F.col("_roster_key"), "left")
    return (joined.withColumn(col, F.coalesce(F.col("_roster_id"), F.trim(F.col(col))))
                  .drop("_roster_key", "_roster_id"))


def unmatched_senders(df: DataFrame, units: DataFrame, col: str = "unit_id") -> DataFrame:
    """Rows whose sender matches no roster unit; null senders included."""
    return df.join(_roster_keys(units), _match_key(col) == F.col("_roster_key"), "left_anti")
