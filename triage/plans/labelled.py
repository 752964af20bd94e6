"""Jobs over the labelled training table: counts, shares, ordering, checks and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from triage.functions.text import canonical_label, has_second_language, is_known_label
from triage.operators.alerts import filter_priority
from triage.operators.ordering import earliest, with_positions
from triage.operators.roster import normalize_sender
from triage.operators.summary import (
    SECOND_LANGUAGE_FLAG, drop_helper_columns, flag_share, with_second_language_flag,
)
from triage.operators.wordings import disagreeing_labels
from triage.plans import models
from triage.schemas import LABELLED, PRIORITIES
from triage.session import use_utc
from triage.sources.files import read_csv, write_csv
from triage.sources.tables import read_table

TIME_ORDER = ["timestamp", "message_id"]


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "training_messages")


def _one_per_message(df: DataFrame) -> DataFrame:
    # Copies of a message are identical rows, so keeping any one is exact.
    return df.dropDuplicates(["message_id"])


def count_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the labelled table as loaded, copies and nulls included."""
    return _labelled(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def second_language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-language rows of the labelled table and their share of all rows."""
    return flag_share(with_second_language_flag(_labelled(spark, data_dir)), SECOND_LANGUAGE_FLAG)


def labelled_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table as exported: helper flag computed, then helper columns removed."""
    return drop_helper_columns(with_second_language_flag(_labelled(spark, data_dir)))


def sort_by_send_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table in send-time order (ties by message id) with positions 1..n."""
    return with_positions(_labelled(spark, data_dir), TIME_ORDER)


def earliest_messages(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The first ``k`` labelled rows by send time, then message id: the inspection sample."""
    return earliest(_labelled(spark, data_dir), TIME_ORDER, k)


def filter_by_priority(spark: SparkSession, data_dir: str, level: str = "CRITICAL") -> DataFrame:
    """Labelled rows whose priority equals ``level`` exactly."""
    return filter_priority(_labelled(spark, data_dir), level, "priority")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per canonical priority (null kept as its own row) and their share."""
    per_label = (_one_per_message(_labelled(spark, data_dir).select("message_id", "priority"))
                 .groupBy(canonical_label("priority").alias("label"))
                 .agg(F.count(F.lit(1)).alias("messages")))
    # A handful of label rows: the total is a window over one tiny partition.
    total = F.sum("messages").over(Window.partitionBy())
    return per_label.select("label", "messages", (F.col("messages") / total).alias("share"))


def type_by_priority_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per (priority, type) with each type's share within its priority."""
    msgs = _one_per_message(_labelled(spark, data_dir).select("message_id", "priority", "message_type"))
    msgs = msgs.withColumn("label", canonical_label("priority")).where(is_known_label("label"))
    pairs = msgs.groupBy("label", "message_type").agg(F.count(F.lit(1)).alias("messages"))
    within = F.sum("messages").over(Window.partitionBy("label"))
    return pairs.select("label", "message_type", "messages", (F.col("messages") / within).alias("share"))


def validate_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages training must skip or repair, with the problems found."""
    msgs = _one_per_message(_labelled(spark, data_dir))
    text = F.col("message_text")
    label = canonical_label("priority")
    known = is_known_label(label)
    flags = msgs.select(
        "message_id",
        text.isNull().alias("null_text"),
        F.coalesce(text.rlike(r"^[ \t\n\x0B\f\r]*\z"), F.lit(False)).alias("blank_text"),
        (~known).alias("unknown_label"),
        (known & (F.col("priority") != label)).alias("noncanonical_label"),
        (F.col("gps_lat").isNull() | F.col("gps_lng").isNull()).alias("missing_position"))
    names = ["null_text", "blank_text", "unknown_label", "noncanonical_label", "missing_position"]
    any_flag = F.col(names[0])
    for n in names[1:]:
        any_flag = any_flag | F.col(n)
    return flags.where(any_flag)


def second_language_share_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and second-language messages per roster-normalised sender."""
    msgs = _one_per_message(_labelled(spark, data_dir).select("message_id", "unit_id", "message_text"))
    msgs = normalize_sender(msgs, read_table(spark, data_dir, "units"))
    agg = msgs.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(has_second_language("message_text")).alias("second_language"))
    return agg.select("unit_id", "messages", "second_language",
                      (F.col("second_language") / F.col("messages")).alias("share"))


def export_training_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the labelled table as headed UTF-8 CSV and return the rows read back."""
    target = path or models.output_location(spark, data_dir, "training-csv")
    write_csv(labelled_for_export(spark, data_dir), target)
    return read_csv(spark, target, LABELLED)


def load_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV export of the labelled table under the declared schema."""
    use_utc(spark)
    return read_csv(spark, path, LABELLED)


_KNOWN = ", ".join(f"'{p}'" for p in PRIORITIES)

def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages to look at before training: their label is missing or unlike most labels of the same wording."""
    return disagreeing_labels(_one_per_message(_labelled(spark, data_dir).select("message_id", "message_text", "priority")))


SUSPECT_LABELS_SQL = """
WITH worded AS (
  SELECT DISTINCT message_id, message_text,
         CASE WHEN upper(trim(priority)) IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW') THEN upper(trim(priority)) END AS label,
         trim(regexp_replace(regexp_replace(lower(message_text), '[0-9]+', '0', 'g'), '[ \\t\\n\\r]+', ' ', 'g')) AS wording
  FROM training_messages
), votes AS (SELECT wording, label, count(*) AS agreeing FROM worded WHERE label IS NOT NULL AND wording <> '' GROUP BY ALL),
totals AS (SELECT wording, CAST(sum(agreeing) AS BIGINT) AS labelled FROM votes GROUP BY wording)
SELECT message_id, message_text, w.label, v.label AS usual_label, labelled, agreeing
FROM worded w JOIN votes v USING (wording) JOIN totals USING (wording)
WHERE 2 * agreeing > labelled AND w.label IS DISTINCT FROM v.label
"""

COUNT_LOADED_ROWS_SQL = "SELECT count(*) AS n FROM training_messages"

SECOND_LANGUAGE_SHARE_SQL = """
SELECT n, total, CASE WHEN total = 0 THEN NULL ELSE n / total END AS share FROM (
  SELECT count(*) FILTER (WHERE regexp_matches(message_text, '[؀-ۿ]')) AS n, count(*) AS total
  FROM training_messages)
"""

FILTER_BY_PRIORITY_SQL = "SELECT * FROM training_messages WHERE priority = 'CRITICAL'"

SORT_BY_SEND_TIME_SQL = """
SELECT row_number() OVER (ORDER BY timestamp, message_id) AS position, * FROM training_messages
"""

EARLIEST_MESSAGES_SQL = """
SELECT row_number() OVER (ORDER BY timestamp, message_id) AS position, *
FROM training_messages ORDER BY timestamp, message_id LIMIT 1000
"""

DROP_HELPER_COLUMNS_SQL = "SELECT * FROM training_messages"

LABEL_DISTRIBUTION_SQL = """
WITH msgs AS (SELECT DISTINCT message_id, upper(trim(priority)) AS label FROM training_messages)
SELECT label, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share FROM msgs GROUP BY label
"""

TYPE_BY_PRIORITY_COUNTS_SQL = f"""
WITH msgs AS (
  SELECT DISTINCT message_id, upper(trim(priority)) AS label, message_type FROM training_messages
  WHERE upper(trim(priority)) IN ({_KNOWN}))
SELECT label, message_type, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM msgs GROUP BY label, message_type
"""

VALIDATE_LABELLED_ROWS_SQL = f"""
WITH msgs AS (SELECT DISTINCT * FROM training_messages),
flags AS (
  SELECT message_id,
         message_text IS NULL AS null_text,
         coalesce(regexp_full_match(message_text, '[ \\t\\n\\x0B\\f\\r]*'), false) AS blank_text,
         coalesce(upper(trim(priority)) NOT IN ({_KNOWN}), true) AS unknown_label,
         coalesce(upper(trim(priority)) IN ({_KNOWN}) AND priority <> upper(trim(priority)), false) AS noncanonical_label,
         gps_lat IS NULL OR gps_lng IS NULL AS missing_position
  FROM msgs)
SELECT * FROM flags WHERE null_text OR blank_text OR unknown_label OR noncanonical_label OR missing_position
"""

SECOND_LANGUAGE_SHARE_BY_UNIT_SQL = """
WITH msgs AS (SELECT DISTINCT message_id, unit_id, message_text FROM training_messages),
named AS (
  SELECT coalesce(u.unit_id, trim(m.unit_id)) AS unit_id,
         coalesce(regexp_matches(m.message_text, '[؀-ۿ]'), false) AS ar
  FROM msgs m LEFT JOIN units u ON lower(trim(m.unit_id)) = lower(u.unit_id))
SELECT unit_id, count(*) AS messages, count(*) FILTER (WHERE ar) AS second_language,
       count(*) FILTER (WHERE ar) / count(*) AS share
FROM named GROUP BY unit_id
"""

EXPORT_TRAINING_CSV_SQL = "SELECT * FROM training_messages"
