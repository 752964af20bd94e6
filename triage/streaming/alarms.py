"""Alarms for senders that fall silent or suddenly send many messages.

Arrivals are counted per sender and instant before anything else, so a sender
with most of the traffic takes no more room than any other. Each micro-batch
writes its alarms and the few counts that later ones depend on to folders of its
own, which a replay after a failure replaces.

The newest instant stays open, as the next batch may add to it. Its alarms are
worked out when the alarms are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from triage.session import path_exists

SECOND = 1_000_000
COUNTS = "unit_id string, at bigint, messages bigint, busy boolean"
ALARMS = "unit_id string, kind string, raised_at timestamp, messages bigint"


@dataclass(frozen=True)
class AlarmRules:
    """A sender is silent ``silence_seconds`` after its last message, and busy with ``burst`` in ``burst_seconds``."""
    silence_seconds: int = 1800
    burst_seconds: int = 600
    burst: int = 10


def judged(counts: DataFrame, rules: AlarmRules) -> DataFrame:
    """Add the messages of the burst span up to each instant, and the sender's state before and after it.

    ``busy`` is kept where an earlier batch has set it, since its span may reach
    back further than the counts.
    """
    by_sender = Window.partitionBy("unit_id").orderBy("at")
    span = by_sender.rangeBetween(1 - rules.burst_seconds * SECOND, 0)
    return (counts.withColumn("recent", F.sum("messages").over(span))
            .withColumn("busy", F.coalesce("busy", F.col("recent") >= rules.burst))
            .withColumn("was_busy", F.coalesce(F.lag("busy").over(by_sender), F.lit(False)))
            .withColumn("next_at", F.lead("at").over(by_sender)))


def alarms_raised(rows: DataFrame, since: int, until: int, rules: AlarmRules) -> DataFrame:
    """The alarms of ``judged`` rows raised from ``since`` up to but not including ``until``, in microseconds."""
    silent_at = F.col("at") + rules.silence_seconds * SECOND
    burst = F.when(F.col("busy") & ~F.col("was_busy"),
                   F.struct(F.lit("burst").alias("kind"), F.col("at").alias("raised"), F.col("recent").alias("messages")))
    # No message of the burst span before a silence alarm is left if that span is the shorter one.
    silence = F.when(F.col("next_at").isNull() | (F.col("next_at") > silent_at),
                     F.struct(F.lit("silence").alias("kind"), silent_at.alias("raised"), F.lit(0).cast("long").alias("messages")))
    return (rows.where(F.col("unit_id").isNotNull())
            .select("unit_id", F.explode(F.array_compact(F.array(burst, silence))).alias("alarm"))
            .where((F.col("alarm.raised") >= since) & (F.col("alarm.raised") < until))
            .select("unit_id", "alarm.kind", F.timestamp_micros("alarm.raised").alias("raised_at"), "alarm.messages"))


class AlarmWriter:
    """The ``foreachBatch`` function of the alarm job."""

    def __init__(self, root: str, rules: AlarmRules):
        if rules.burst_seconds > rules.silence_seconds:
            raise ValueError("the burst span may not be longer than the silence")
        self.root = root.rstrip("/")
        self.rules = rules

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = (spark.read.schema(COUNTS).parquet(f"{self.root}/counts/batch_id={batch_id - 1}") if batch_id
                  else spark.createDataFrame([], COUNTS))
        arrived = batch.where(F.col("arrival_ts").isNotNull()).select(
            "unit_id", F.unix_micros("arrival_ts").alias("at"), F.lit(1).cast("long").alias("messages"), F.lit(None).cast("boolean").alias("busy"))
        counts = (before.unionByName(arrived).groupBy("unit_id", "at")
                  .agg(F.sum("messages").alias("messages"), F.first("busy", ignorenulls=True).alias("busy"))).persist()
        try:
            since = before.agg(F.max("at")).first()[0]
            until = counts.agg(F.max("at")).first()[0]
            rows = judged(counts, self.rules)
            alarms = alarms_raised(rows, since or 0, until or 0, self.rules)
            alarms.write.mode("overwrite").parquet(f"{self.root}/alarms/batch_id={batch_id}")
            # A sender's last instant before the newest tells whether it was busy, however long ago that was.
            needed = ((F.col("at") > (until or 0) - self.rules.burst_seconds * SECOND) | F.col("next_at").isNull()
                      | (F.col("next_at") == until))
            (rows.where(needed).select("unit_id", "at", "messages", F.when(F.col("at") < until, F.col("busy")).alias("busy"))
             .write.mode("overwrite").parquet(f"{self.root}/counts/batch_id={batch_id}"))
        finally:
            counts.unpersist()


def start_alarm_stream(messages: DataFrame, root: str, rules: AlarmRules = AlarmRules(),
                       available_now: bool = True) -> StreamingQuery:
    """Raise alarms over a stream in arrival order with ``unit_id`` and ``arrival_ts``.

    Any message moves the clock on, so a silent sender is reported while others
    send. Messages without a sender do only that. The job goes on from the checkpoint under ``root``.
    """
    writer = (messages.select("unit_id", "arrival_ts").writeStream.foreachBatch(AlarmWriter(root, rules))
              .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alarms(spark: SparkSession, root: str, rules: AlarmRules = AlarmRules()) -> DataFrame:
    """All alarms up to the newest arrival, that instant included."""
    root = root.rstrip("/")
    if not path_exists(spark, f"{root}/counts"):
        return spark.createDataFrame([], ALARMS)
    counts = spark.read.schema(f"{COUNTS}, batch_id bigint").parquet(f"{root}/counts")
    last = counts.agg(F.max("batch_id")).first()[0]
    counts = counts.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
    now = counts.agg(F.max("at")).first()[0] or 0
    # A batch's counts are written last, so alarms beyond them belong to an unfinished batch.
    written = (spark.read.schema(f"{ALARMS}, batch_id bigint").parquet(f"{root}/alarms")
               .where(F.col("batch_id") <= F.lit(last)).drop("batch_id"))
    return written.unionByName(alarms_raised(judged(counts, rules), now, now + 1, rules))
