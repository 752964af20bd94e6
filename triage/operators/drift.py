"""Drift of a sender's predicted priorities against its own history.

A unit whose traffic changes character (suddenly many messages predicted
CRITICAL, or none where there used to be many) shows up as a day whose share
of predictions at a level departs from the share over all its earlier days.

Messages are first reduced to one row per sender and day, an aggregate that
combines map-side, so a sender holding a large share of the traffic is split
across tasks before the shuffle. The running history is then a window per
sender over its days: a window partition holds one row per day, not one per
message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def priority_drift(scored: DataFrame, level: str = "CRITICAL", sender: str = "unit_id",
                   time_col: str = "arrival_ts", prediction: str = "predicted_priority") -> DataFrame:
    """Per sender and day of ``time_col``: the share of messages predicted ``level``
    against the sender's share over all its earlier days.

    Output columns: unit_id, day, messages, predicted (rows predicted at
    ``level``), share, history_messages, history_predicted, history_share
    (null on a sender's first day) and drift = share - history_share.
    """
    daily = scored.groupBy(F.col(sender).alias("unit_id"), F.to_date(F.col(time_col)).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.coalesce(F.col(prediction) == F.lit(level), F.lit(False))).alias("predicted"))
    earlier = Window.partitionBy("unit_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history_messages = F.coalesce(F.sum("messages").over(earlier), F.lit(0)).cast("long")
    history_predicted = F.coalesce(F.sum("predicted").over(earlier), F.lit(0)).cast("long")
    with_history = daily.select("unit_id", "day", "messages", "predicted",
                                history_messages.alias("history_messages"),
                                history_predicted.alias("history_predicted"))
    share = F.try_divide(F.col("predicted").cast("double"), F.col("messages").cast("double"))
    history_share = F.try_divide(F.col("history_predicted").cast("double"),
                                 F.col("history_messages").cast("double"))
    return with_history.select("unit_id", "day", "messages", "predicted", share.alias("share"),
                               "history_messages", "history_predicted", history_share.alias("history_share"),
                               (share - history_share).alias("drift"))
