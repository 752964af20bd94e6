"""Alerts that the live job missed, delivered late and only once."""

from pyspark.sql import functions as F

from helpers import multiset
from triage.plans import alert_history, evaluation


def test_missed_alerts_are_written_once(spark, small_dir, scratch):
    late = alert_history.catch_up_missed_alerts(spark, small_dir, f"{scratch}/late").collect()
    logged = {r[0] for r in spark.read.parquet(f"{small_dir}/alert_log.parquet").select("message_id").collect()}
    critical = {r["message_id"] for r in evaluation.batch_critical_alerts(spark, small_dir).collect()}
    assert {r["message_id"] for r in late} == critical - logged and len(late) == len(critical - logged) > 0
    arrivals = dict(spark.read.parquet(f"{small_dir}/stream_messages.parquet").groupBy("message_id").agg(F.min("arrival_ts")).collect())
    assert all(r["first_arrival"] == arrivals[r["message_id"]] and r["predicted_priority"] == "CRITICAL" for r in late)
    again = alert_history.catch_up_missed_alerts(spark, small_dir, f"{scratch}/late").collect()
    assert multiset(again) == multiset(late)
