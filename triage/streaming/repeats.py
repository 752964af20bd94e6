"""Alerting once on a message that is delivered again and again."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FIRST_ALERT = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("unit_id", T.StringType()),
    T.StructField("predicted_priority", T.StringType()),
    T.StructField("message_text", T.StringType()),
])


# Messages share their state in so many groups: handing a group to Python costs far more than judging a message.
GROUPS = 1024
STATE = "message_ids array<bigint>, last_kept array<bigint>"


def first_alerts(alerts: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Those alerts of a stream that come more than the window after the last one kept for their message.

    ``alerts`` holds the columns of ``FIRST_ALERT`` and arrives in the order of
    ``arrival_ts``; rows of one micro-batch may be mixed. An alert exactly one window later
    is left out, and those left out don't extend the window. Of alerts on one
    message that arrive at the same time one is kept. The last kept arrival is all that is stored of a message, and
    it is forgotten once the window behind it has passed.
    """
    window = window_seconds * 1_000_000

    def keep_first(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = dict(zip(*state.get)) if state.exists else {}
        if not state.hasTimedOut:
            # One row per message and arrival time is enough, so a message delivered very often takes little room.
            rows = pd.concat([b.drop_duplicates(["message_id", "arrival_ts"]) for b in batches]).sort_values("arrival_ts", kind="stable")
            # Messages without an id have a group of their own.
            ids = rows["message_id"].fillna(0).astype("int64").tolist()
            kept = []
            for message, at in zip(ids, rows["arrival_ts"].dt.as_unit("us").astype("int64").tolist()):
                kept.append(message not in last or at > last[message] + window)
                if kept[-1]:
                    last[message] = at
            yield rows.loc[kept, FIRST_ALERT.fieldNames()]
        passed = state.getCurrentWatermarkMs()
        ends = {message: (at + window) // 1000 + 1 for message, at in last.items()}
        last = {message: at for message, at in last.items() if ends[message] > passed}
        if last:
            state.update((list(last), list(last.values())))
            state.setTimeoutTimestamp(min(ends[message] for message in last))
        elif state.exists:
            state.remove()

    # Rows up to a window older than the newest are still taken in, so none of an ordered intake is late.
    group = F.when(F.col("message_id").isNotNull(), F.pmod(F.hash("message_id"), F.lit(GROUPS))).otherwise(F.lit(-1))
    return (alerts.select(*FIRST_ALERT.fieldNames(), group.alias("group")).withWatermark("arrival_ts", f"{window_seconds} seconds")
            .groupBy("group")
            .applyInPandasWithState(keep_first, FIRST_ALERT, STATE, "append", GroupStateTimeout.EventTimeTimeout))


def start_first_alert_stream(alerts: DataFrame, root: str, window_seconds: int = 3600,
                             available_now: bool = True) -> StreamingQuery:
    """Write the first alerts to a table under ``root``, resuming from the checkpoint there."""
    root = root.rstrip("/")
    writer = (first_alerts(alerts, window_seconds).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{root}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start(f"{root}/alerts")


def read_first_alerts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(FIRST_ALERT).parquet(f"{root.rstrip('/')}/alerts")
