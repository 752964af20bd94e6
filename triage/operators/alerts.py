"""Alert shaping: placeholder label, alert projection, priority filter, display text."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from triage.schemas import ALERT_COLUMNS

ALERT_MARKER = "[!!! CRITICAL ALERT !!!]"

# Display defaults for missing alert fields.
DEFAULT_TIME = "N/A"
DEFAULT_SENDER = "UNKNOWN"
DEFAULT_TEXT = "<empty>"


def with_placeholder_label(df: DataFrame, col: str = "priority", value: str = "UNKNOWN") -> DataFrame:
    """Set ``col`` to a constant for every row, replacing whatever it held."""
    return df.withColumn(col, F.lit(value))


def project_alert_fields(df: DataFrame, label_col: str = "predicted_priority") -> DataFrame:
    """The four alert fields in alert order: send time, sender, label, text."""
    timestamp, unit, _, text = ALERT_COLUMNS
    return df.select(timestamp, unit, label_col, text)


def filter_priority(df: DataFrame, level: str = "CRITICAL", col: str = "predicted_priority") -> DataFrame:
    """Rows whose label equals ``level`` exactly: case-sensitive, untrimmed, no threshold."""
    return df.where(F.col(col) == F.lit(level))


def fill_alert_defaults(df: DataFrame) -> DataFrame:
    """Replace null time, sender and text with display defaults; nothing else changes."""
    return (df.withColumn("timestamp", F.coalesce(F.col("timestamp"), F.lit(DEFAULT_TIME)))
              .withColumn("unit_id", F.coalesce(F.col("unit_id"), F.lit(DEFAULT_SENDER)))
              .withColumn("message_text", F.coalesce(F.col("message_text"), F.lit(DEFAULT_TEXT))))


def alert_text(level: str = "CRITICAL") -> F.Column:
    """Two-line alert: a marker line with sender and time, then the message.

    Expects the display defaults to be filled in already.
    """
    marker = ALERT_MARKER if level == "CRITICAL" else f"[!!! {level} ALERT !!!]"
    return F.concat(F.lit(f"{marker} Unit: "), F.col("unit_id"), F.lit(" | Time: "), F.col("timestamp"),
                    F.lit("\n  ↳ "), F.col("message_text"))


def format_alerts(df: DataFrame, level: str = "CRITICAL") -> DataFrame:
    """Add ``alert_text`` after filling display defaults; runs on the executors."""
    return fill_alert_defaults(df).withColumn("alert_text", alert_text(level))
