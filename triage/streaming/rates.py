"""How many of each sender's messages are critical, per quarter hour of sending, while messages arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from triage.functions.text import parse_send_time

RATE = T.StructType([
    T.StructField("unit_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("messages", T.LongType()),
    T.StructField("alerts", T.LongType()),
    T.StructField("alert_rate", T.DoubleType()),
])
LATE = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("unit_id", T.StringType()),
    T.StructField("message_text", T.StringType()),
])


def in_time(delay_seconds: int) -> Column:
    """True for a message that arrived no earlier than it was sent and at most the delay after."""
    sent = parse_send_time("timestamp")
    behind = F.unix_micros("arrival_ts") - F.unix_micros(sent)
    return F.coalesce(behind.between(0, delay_seconds * 1_000_000), F.lit(False))


def alert_rates(scored: DataFrame, delay_seconds: int = 7200, window: str = "15 minutes") -> DataFrame:
    """Messages and alerts per sender and window of send time, for a scored stream in arrival order.

    A late message counts where it belongs. As it may be ``delay_seconds`` behind, a
    window comes out once a message sent that long after its end has arrived.
    """
    counted = (scored.where(in_time(delay_seconds)).withColumn("sent", parse_send_time("timestamp"))
               .withWatermark("sent", f"{delay_seconds} seconds"))
    rates = counted.groupBy("unit_id", F.window("sent", window).alias("span")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("predicted_priority") == F.lit("CRITICAL")).alias("alerts"))
    return rates.select("unit_id", F.col("span.start").alias("window_start"), "messages", "alerts",
                        (F.col("alerts") / F.col("messages")).alias("alert_rate"))


def start_rate_streams(messages: DataFrame, scored: DataFrame, root: str, delay_seconds: int = 7200,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Write finished windows, and the messages that no window counts, to two tables under ``root``.

    ``scored`` is ``messages`` with predictions. The second table holds messages
    that came too late, before they were sent, or without a readable send time. Both
    go on from their checkpoints.
    """
    root = root.rstrip("/")
    uncounted = messages.where(~in_time(delay_seconds)).select(*LATE.fieldNames())
    started = []
    for name, rows in (("rates", alert_rates(scored, delay_seconds)), ("late", uncounted)):
        writer = (rows.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{root}/checkpoint-{name}"))
        started.append((writer.trigger(availableNow=True) if available_now else writer).start(f"{root}/{name}"))
    return started


def read_rates(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RATE).parquet(f"{root.rstrip('/')}/rates")


def read_late(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LATE).parquet(f"{root.rstrip('/')}/late")
