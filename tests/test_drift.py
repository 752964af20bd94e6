"""Per-sender priority drift against brute-force Python, and its laws on the landed table."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from helpers import multiset
from triage.operators.drift import priority_drift
from triage.plans import evaluation


def brute_drift(rows, level="CRITICAL"):
    daily = defaultdict(lambda: [0, 0])
    for unit, ts, pred in rows:
        d = daily[(unit, ts.date())]
        d[0] += 1
        d[1] += pred == level
    out = []
    for (unit, day), (n, k) in daily.items():
        earlier = [v for (u, dd), v in daily.items() if u == unit and dd < day]
        hn, hk = sum(v[0] for v in earlier), sum(v[1] for v in earlier)
        share = k / n
        hshare = hk / hn if hn else None
        out.append((unit, day.isoformat(), n, k, share, hn, hk, hshare,
                    None if hshare is None else share - hshare))
    return out


def test_drift_matches_brute_force(spark):
    t = dt.datetime
    # Made-up scored rows: a busy sender over three days, a one-day sender,
    # a null sender, and rows without a prediction.
    rows = [
        ("A", t(2024, 1, 1, 0, 5), "CRITICAL"), ("A", t(2024, 1, 1, 23, 59), "LOW"),
        ("A", t(2024, 1, 2, 8, 0), "LOW"), ("A", t(2024, 1, 2, 9, 0), "LOW"),
        ("A", t(2024, 1, 2, 10, 0), None), ("A", t(2024, 1, 4, 0, 0), "CRITICAL"),
        ("B", t(2024, 1, 3, 12, 0), "HIGH"),
        (None, t(2024, 1, 1, 1, 0), "CRITICAL"), (None, t(2024, 1, 2, 1, 0), "MEDIUM"),
    ]
    df = spark.createDataFrame(rows, "unit_id string, arrival_ts timestamp, predicted_priority string")
    got = priority_drift(df).withColumn("day", F.col("day").cast("string")).collect()
    assert multiset(got) == multiset(brute_drift(rows))


def test_drift_over_landed_table(spark, small_dir):
    got = evaluation.sender_priority_drift(spark, small_dir).cache()
    landed = spark.read.parquet(f"{small_dir}/stream_messages.parquet")
    voted = landed.where(F.col("message_text").isNotNull()).select("message_id").distinct().count()
    assert got.agg(F.sum("messages")).first()[0] == voted
    firsts = got.where(F.col("history_messages") == 0)
    assert firsts.where(F.col("history_share").isNotNull() | F.col("drift").isNotNull()).count() == 0
    assert got.where((F.col("predicted") > F.col("messages")) | (F.col("share") > 1.0)).count() == 0
    assert got.groupBy("unit_id", "day").count().where(F.col("count") > 1).count() == 0
    got.unpersist()
