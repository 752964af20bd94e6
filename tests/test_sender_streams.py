"""Alarms and alert rates per sender over small files that the test lands."""

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from triage.streaming.alarms import read_alarms, start_alarm_stream
from triage.streaming.rates import LATE, read_late, read_rates, start_rate_streams

START = 1_700_000_100  # a quarter hour begins here
MINUTE = 60


def _time(second):
    return datetime.fromtimestamp(START + second, timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def _land(folder, first, files):
    os.makedirs(folder, exist_ok=True)
    for number, rows in enumerate(files, first):
        path = os.path.join(folder, f"{number:03d}.json")
        with open(path, "w", encoding="utf-8") as file:
            file.writelines(json.dumps(row) + "\n" for row in rows)
        os.utime(path, (START + number, START + number))


def _stream(spark, folder, per_batch):
    return (spark.readStream.schema(LATE).option("maxFilesPerTrigger", per_batch)
            .option("maxFileAge", "9999d").json(folder))


@pytest.mark.parametrize("per_batch", [1, 2, 9])
def test_alarms_for_silence_and_bursts(spark, scratch, per_batch):
    def sent(sender, second, times=1):
        return [{"unit_id": sender, "arrival_ts": _time(second)}] * times

    # Made-up arrivals. The burst's instant is split over two files, and a message after exactly half an hour breaks the silence.
    files = [sent("a", 0) + sent("b", 0, 9), sent("c", 60, 6), sent("c", 60, 5) + sent("b", 61), sent("b", 600, 8),
             sent("a", 30 * MINUTE), sent(None, 45 * MINUTE), sent(None, 60 * MINUTE)]
    folder, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for first, last in ((0, 3), (3, 7)):
        _land(folder, first, files[first:last])
        start_alarm_stream(_stream(spark, folder, per_batch), root).awaitTermination()
    found = {(r["unit_id"], r["kind"], int(r["raised_at"].timestamp()) - START, r["messages"]) for r in read_alarms(spark, root).collect()}
    assert found == {("b", "burst", 61, 10), ("c", "burst", 60, 11), ("c", "silence", 31 * MINUTE, 0),
                     ("b", "silence", 40 * MINUTE, 0), ("a", "silence", 60 * MINUTE, 0)}
    assert read_alarms(spark, root).count() == len(found)


def test_no_arrivals_raise_no_alarm(spark, scratch):
    folder, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    assert read_alarms(spark, root).count() == 0
    _land(folder, 0, [[{"unit_id": "a"}]])
    start_alarm_stream(_stream(spark, folder, 1), root).awaitTermination()
    assert read_alarms(spark, root).count() == 0


@pytest.mark.parametrize("per_batch", [1, 9])
def test_late_messages_count_in_their_window(spark, scratch, per_batch):
    def message(number, sender, sent, arrived, text="calm"):
        return {"message_id": number, "unit_id": sender, "timestamp": sent if isinstance(sent, str) else _time(sent),
                "arrival_ts": _time(arrived), "message_text": text}

    # Made-up messages; 4 is exactly two hours late, 5 a second more, 6 arrives before it was sent, 7 has no date.
    files = [[message(1, "a", 0, 10, "help"), message(2, None, 899, 900)], [message(3, "a", 900, 7000)],
             [message(4, "a", 1, 7201), message(5, "a", 1, 7202), message(6, "a", 8000, 7203), message(7, "a", "soon", 7204)],
             [message(8, "z", 90_000, 90_000)]]
    folder, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for first, last in ((0, 2), (2, 4)):
        _land(folder, first, files[first:last])
        messages = _stream(spark, folder, per_batch)
        scored = messages.withColumn("predicted_priority", F.when(F.col("message_text") == "help", "CRITICAL").otherwise("LOW"))
        for query in start_rate_streams(messages, scored, root):
            query.awaitTermination()
    found = {(r["unit_id"], int(r["window_start"].timestamp()) - START, r["messages"], r["alerts"], r["alert_rate"])
             for r in read_rates(spark, root).collect()}
    # The last window is still open.
    assert found == {("a", 0, 2, 1, 0.5), (None, 0, 1, 0, 0.0), ("a", 900, 1, 0, 0.0)}
    assert sorted(r["message_id"] for r in read_late(spark, root).collect()) == [5, 6, 7]
