"""Jobs over landed messages (the parsed content of the intake folder's files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from triage.functions.text import canonical_label, parse_send_time, send_time_form
from triage.operators import alerts
from triage.operators.deliveries import first_delivery, repeated_deliveries
from triage.operators.roster import normalize_sender, unmatched_senders
from triage.plans import models
from triage.schemas import WIRE_MESSAGE
from triage.session import use_utc
from triage.sources.files import read_ndjson, write_ndjson
from triage.sources.tables import read_table

QUANTILES = (0.5, 0.9, 0.99)


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "stream_messages")


def add_placeholder_label(spark: SparkSession, data_dir: str, value: str = "UNKNOWN") -> DataFrame:
    """Landed rows with a constant placeholder priority in place of the carried one."""
    rows = _landed(spark, data_dir).select("message_id", "timestamp", "unit_id", "message_text")
    return alerts.with_placeholder_label(rows, "priority", value)


def project_alert_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows reduced to the four alert fields, using the carried priority."""
    return alerts.project_alert_fields(_landed(spark, data_dir), label_col="priority")


def fill_alert_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with display defaults for missing time, sender and text."""
    rows = _landed(spark, data_dir).select("message_id", "timestamp", "unit_id", "message_text")
    return alerts.fill_alert_defaults(rows)


def format_alert_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-line alert text for every landed row carrying priority CRITICAL."""
    rows = alerts.filter_priority(_landed(spark, data_dir), "CRITICAL", "priority")
    return alerts.format_alerts(rows).select("message_id", "alert_text")


def messages_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages and deliveries per roster-normalised sender, with message share."""
    landed = _landed(spark, data_dir).select("message_id", "unit_id")
    total = landed.agg(F.count_distinct("message_id")).first()[0]
    named = normalize_sender(landed, read_table(spark, data_dir, "units"))
    agg = named.groupBy("unit_id").agg(F.count_distinct("message_id").alias("messages"),
                                       F.count(F.lit(1)).alias("deliveries"))
    share = F.try_divide(F.col("messages").cast("double"), F.lit(float(total)))
    return agg.select("unit_id", "messages", "deliveries", share.alias("share"))


def hourly_message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages and carried-critical messages per UTC hour of send time."""
    votes = first_delivery(_landed(spark, data_dir).select(
        "message_id", "arrival_ts", "file_name", "timestamp", "priority"))
    hour = F.date_trunc("hour", parse_send_time("timestamp"))
    critical = canonical_label("priority") == F.lit("CRITICAL")
    return votes.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.coalesce(critical, F.lit(False))).alias("critical"))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages landed more than once, with delivery counts, files, span and content check."""
    return repeated_deliveries(_landed(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, threshold_seconds: int = 600) -> DataFrame:
    """Landed rows whose file arrived more than ``threshold_seconds`` after the send time."""
    rows = _landed(spark, data_dir).select("message_id", "file_name", "arrival_ts",
                                           parse_send_time("timestamp").alias("sent"))
    delay_us = F.unix_micros(F.col("arrival_ts")) - F.unix_micros(F.col("sent"))
    late = rows.where(F.col("sent").isNotNull() & (delay_us > F.lit(threshold_seconds * 1_000_000)))
    return late.select("message_id", "file_name", "sent", "arrival_ts",
                       F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"))


def malformed_send_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose send time is not canonical, classified by reason."""
    rows = _landed(spark, data_dir).select("message_id", "file_name", "timestamp",
                                           send_time_form("timestamp").alias("reason"))
    return rows.where(F.col("reason") != F.lit("canonical"))


def unknown_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sender ids matching no roster unit (null senders in one row), with row counts."""
    rows = unmatched_senders(_landed(spark, data_dir).select("unit_id"), read_table(spark, data_dir, "units"))
    return rows.groupBy("unit_id").agg(F.count(F.lit(1)).alias("rows"))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str,
                                 quantiles: tuple[float, ...] = QUANTILES,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate text-length quantiles in code points (rank error about 1/accuracy), exact maximum."""
    lengths = _landed(spark, data_dir).where(F.col("message_text").isNotNull()).select(
        F.char_length("message_text").alias("n"))
    agg = lengths.agg(F.percentile_approx("n", list(quantiles), accuracy).alias("qs"), F.max("n").alias("top"))
    entries = [F.struct(F.lit(q).cast("double").alias("q"), F.col("qs").getItem(i).cast("long").alias("length_q"))
               for i, q in enumerate(quantiles)]
    entries.append(F.struct(F.lit(1.0).alias("q"), F.col("top").cast("long").alias("length_q")))
    return agg.select(F.inline(F.array(*entries)))


def export_stream_ndjson(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write landed messages as NDJSON (replacing earlier output) and return the rows read back."""
    target = path or models.output_location(spark, data_dir, "stream-ndjson")
    write_ndjson(_landed(spark, data_dir).select(*WIRE_MESSAGE.fieldNames()), target)
    return read_ndjson(spark, target, WIRE_MESSAGE)


ADD_PLACEHOLDER_LABEL_SQL = """
SELECT message_id, timestamp, unit_id, message_text, 'UNKNOWN' AS priority FROM stream_messages
"""

PROJECT_ALERT_FIELDS_SQL = "SELECT timestamp, unit_id, priority, message_text FROM stream_messages"

FILL_ALERT_DEFAULTS_SQL = """
SELECT message_id, coalesce(timestamp, 'N/A') AS timestamp, coalesce(unit_id, 'UNKNOWN') AS unit_id,
       coalesce(message_text, '<empty>') AS message_text
FROM stream_messages
"""

FORMAT_ALERT_TEXT_SQL = """
SELECT message_id,
       '[!!! CRITICAL ALERT !!!] Unit: ' || coalesce(unit_id, 'UNKNOWN') || ' | Time: ' || coalesce(timestamp, 'N/A')
       || chr(10) || '  ↳ ' || coalesce(message_text, '<empty>') AS alert_text
FROM stream_messages WHERE priority = 'CRITICAL'
"""

MESSAGES_PER_UNIT_SQL = """
WITH named AS (
  SELECT s.message_id, coalesce(u.unit_id, trim(s.unit_id)) AS unit_id
  FROM stream_messages s LEFT JOIN units u ON lower(trim(s.unit_id)) = lower(u.unit_id))
SELECT unit_id, count(DISTINCT message_id) AS messages, count(*) AS deliveries,
       count(DISTINCT message_id) / (SELECT count(DISTINCT message_id) FROM stream_messages) AS share
FROM named GROUP BY unit_id
"""

_PARSED_SEND_TIME = """
  CASE WHEN regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
         THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')
       WHEN regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
         THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END"""

HOURLY_MESSAGE_VOLUME_SQL = f"""
WITH votes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY arrival_ts, file_name,
                                 timestamp NULLS FIRST, priority NULLS FIRST) AS rn
    FROM stream_messages) WHERE rn = 1),
timed AS (SELECT message_id, priority, {_PARSED_SEND_TIME} AS sent FROM votes)
SELECT date_trunc('hour', sent) AS hour, count(*) AS messages,
       count(*) FILTER (WHERE upper(trim(priority)) = 'CRITICAL') AS critical
FROM timed GROUP BY 1
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT message_id, count(*) AS deliveries, count(DISTINCT file_name) AS files,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       count(DISTINCT (timestamp, unit_id, gps_lat, gps_lng, message_text, priority, message_type)) = 1 AS same_content
FROM stream_messages GROUP BY message_id HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = f"""
WITH timed AS (SELECT message_id, file_name, arrival_ts, {_PARSED_SEND_TIME} AS sent FROM stream_messages)
SELECT message_id, file_name, sent, arrival_ts,
       CAST(floor((epoch_us(arrival_ts) - epoch_us(sent)) / 1000000) AS BIGINT) AS delay_seconds
FROM timed WHERE sent IS NOT NULL AND epoch_us(arrival_ts) - epoch_us(sent) > 600000000
"""

MALFORMED_SEND_TIMES_SQL = """
SELECT message_id, file_name, timestamp,
       CASE WHEN timestamp IS NULL THEN 'missing'
            WHEN regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                 AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'space_form'
            ELSE 'unparseable' END AS reason
FROM stream_messages
WHERE timestamp IS NULL
   OR NOT regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
   OR try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') IS NULL
"""

UNKNOWN_SENDERS_SQL = """
SELECT unit_id, count(*) AS rows FROM stream_messages s
WHERE NOT EXISTS (SELECT 1 FROM units u WHERE lower(trim(s.unit_id)) = lower(u.unit_id))
GROUP BY unit_id
"""

EXPORT_STREAM_NDJSON_SQL = """
SELECT message_id, timestamp, unit_id, gps_lat, gps_lng, message_text, priority, message_type FROM stream_messages
"""
