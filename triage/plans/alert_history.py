"""Jobs over the log of alerts that the live job has written: its latency, alerts it missed, and units nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from triage.functions.text import parse_send_time
from triage.operators import classifier as clf
from triage.operators.latency import MICROS, exact_percentile
from triage.operators.positions import nearest_units, places_at
from triage.operators.roster import normalize_sender
from triage.plans import models
from triage.session import path_exists, use_utc
from triage.sources.tables import read_table


def alert_latency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from a file's arrival to its alerts being written, per hour of arrival.

    An alert is a message in a file; written again after a restart it counts
    once, by its first writing. Alerts on files that never landed are left out.
    Rising figures show that the live job falls behind its intake.
    """
    use_utc(spark)
    arrivals = read_table(spark, data_dir, "stream_messages").groupBy("file_name").agg(F.min("arrival_ts").alias("arrival"))
    alerts = (read_table(spark, data_dir, "alert_log").groupBy("message_id", "file_name")
              .agg(F.min("written_ts").alias("written")).join(arrivals, "file_name")
              .select(F.date_trunc("hour", "arrival").alias("hour"),
                      (F.unix_micros("written") - F.unix_micros("arrival")).alias("micros")))
    totals = alerts.groupBy("hour").agg(F.count("*").alias("alerts"), (F.avg("micros") / MICROS).alias("avg_seconds"),
                                        (F.max("micros") / MICROS).alias("max_seconds"))
    return (totals.join(exact_percentile(alerts, "hour", "micros", 95, "p95"), "hour")
            .select("hour", "alerts", "avg_seconds", (F.col("p95") / MICROS).alias("p95_seconds"), "max_seconds"))


LATE_ALERTS = ("message_id bigint, first_arrival timestamp, timestamp string, unit_id string, "
               "predicted_priority string, message_text string")


def catch_up_missed_alerts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Alerts for landed messages that the saved model finds critical and the live job never alerted on.

    They are appended to a table of their own under ``output_dir``, which is
    returned. Messages in the alert log or in that table are left out before
    anything is scored, so a later run adds only what is new, and a run after one
    that broke off adds what is still missing.
    """
    model = models.priority_model(spark, data_dir)
    target = output_dir or models.output_location(spark, data_dir, "late-alerts")
    alerted = read_table(spark, data_dir, "alert_log").select("message_id")
    if path_exists(spark, target):
        alerted = alerted.unionByName(spark.read.schema(LATE_ALERTS).parquet(target).select("message_id"))
    landed = read_table(spark, data_dir, "stream_messages").select("message_id", "arrival_ts", "timestamp", "unit_id", "message_text")
    open_rows = landed.where(F.col("message_id").isNotNull()).join(alerted, "message_id", "left_anti")
    critical = F.col("predicted_priority") == F.lit("CRITICAL")
    alert = F.struct("timestamp", "unit_id", "predicted_priority", "message_text")
    missed = (clf.score(model, open_rows).groupBy("message_id")
              .agg(F.min("arrival_ts").alias("first_arrival"), F.min(F.when(critical, alert)).alias("alert"))
              .where(F.col("alert").isNotNull()).select("message_id", "first_arrival", "alert.*"))
    missed.write.mode("append").parquet(target)
    return spark.read.schema(LATE_ALERTS).parquet(target)


def nearest_units_to_alerts(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """The units nearest to each alert with a position, by what was known when its file arrived.

    An alert is a message in a file, however often it was written. Its own
    sender is no candidate. Units that have not reported a position yet are at home.
    """
    use_utc(spark)
    units = read_table(spark, data_dir, "units")
    landed = normalize_sender(read_table(spark, data_dir, "stream_messages").select(
        "message_id", "file_name", "arrival_ts", "unit_id", "gps_lat", "gps_lng", parse_send_time("timestamp").alias("sent")), units)
    located = F.col("gps_lat").isNotNull() & F.col("gps_lng").isNotNull()
    logged = read_table(spark, data_dir, "alert_log").select("message_id", "file_name")
    alerts = (landed.join(logged, ["message_id", "file_name"], "left_semi").groupBy("message_id", "file_name")
              .agg(F.min("arrival_ts").alias("at"), F.max(F.when(located, F.struct("gps_lat", "gps_lng"))).alias("place"),
                   F.collect_set("unit_id").alias("senders"))
              .where(F.col("place").isNotNull()).select("message_id", "file_name", "at", "senders", "place.*"))
    reports = landed.where(located & F.col("sent").isNotNull() & F.col("unit_id").isNotNull())
    return nearest_units(alerts, places_at(reports, alerts.select("at").distinct(), units), count)


NEAREST_UNITS_TO_ALERTS_SQL = """
WITH landed AS (
  SELECT s.*, coalesce(u.unit_id, trim(s.unit_id)) AS sender, gps_lat IS NOT NULL AND gps_lng IS NOT NULL AS located,
         coalesce(try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')) AS sent
  FROM stream_messages s LEFT JOIN units u ON lower(trim(s.unit_id)) = lower(u.unit_id)
), alerts AS (
  SELECT message_id, file_name, min(arrival_ts) AS at, list(sender) AS senders,
         max({'lat': gps_lat, 'lng': gps_lng}) FILTER (WHERE located) AS place
  FROM landed SEMI JOIN alert_log USING (message_id, file_name) GROUP BY ALL HAVING bool_or(located)
), known AS (
  SELECT a.message_id, a.file_name, a.place, u.unit_id, coalesce(gps_lat, base_lat) AS lat, coalesce(gps_lng, base_lng) AS lng
  FROM alerts a JOIN units u ON NOT coalesce(list_contains(senders, u.unit_id), false)
  LEFT JOIN landed r ON r.sender = u.unit_id AND r.located AND r.sent IS NOT NULL AND r.arrival_ts <= a.at
  QUALIFY row_number() OVER (PARTITION BY a.message_id, a.file_name, u.unit_id
                             ORDER BY sent DESC, gps_lat DESC, gps_lng DESC) = 1
), measured AS (
  SELECT message_id, file_name, unit_id,
         2 * 6371 * asin(sqrt(least(1, sin(radians(lat - place.lat) / 2) ** 2
           + cos(radians(lat)) * cos(radians(place.lat)) * sin(radians(lng - place.lng) / 2) ** 2))) AS distance_km
  FROM known
)
SELECT message_id, file_name,
       CAST(row_number() OVER (PARTITION BY message_id, file_name ORDER BY distance_km, unit_id) AS INTEGER) AS rank,
       unit_id, distance_km
FROM measured QUALIFY rank <= 3
"""

ALERT_LATENCY_BY_HOUR_SQL = """
WITH arrivals AS (SELECT file_name, min(arrival_ts) AS arrival FROM stream_messages GROUP BY file_name),
alerts AS (
  SELECT message_id, file_name, min(written_ts) AS written FROM alert_log GROUP BY message_id, file_name
), timed AS (
  SELECT date_trunc('hour', arrival) AS hour, epoch_us(written) - epoch_us(arrival) AS micros
  FROM alerts JOIN arrivals USING (file_name)
), ranked AS (
  SELECT hour, micros,
         count(*) OVER (PARTITION BY hour ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS up_to,
         count(*) OVER (PARTITION BY hour) AS alerts
  FROM timed
)
SELECT hour, count(*) AS alerts, avg(micros) / 1e6 AS avg_seconds,
       min(micros) FILTER (WHERE 100 * up_to >= 95 * alerts) / 1e6 AS p95_seconds, max(micros) / 1e6 AS max_seconds
FROM ranked GROUP BY hour
"""
