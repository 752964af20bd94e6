"""Suppression of repeated alerts over files the test lands, against a plain version."""

import json
import os
import random
from datetime import datetime, timezone

import pytest

from triage.streaming.repeats import FIRST_ALERT, read_first_alerts, start_first_alert_stream

START = 1_700_000_000
HOUR = 3600


def _arrivals():
    """Made-up deliveries: file by file, the ids in it; many come again after about an hour."""
    rng = random.Random(2)
    second, files = 0, []
    for _ in range(40):
        second += rng.choice([0, 600, 1200, 1800, HOUR])
        files.append((second, [rng.randrange(6) for _ in range(rng.randint(1, 4))]))
    return files


def _kept(files):
    last, kept = {}, []
    for second, ids in files:
        for message in ids:
            if message not in last or second > last[message] + HOUR:
                last[message] = second
                kept.append((message, START + second))
    return sorted(kept)


@pytest.mark.parametrize("per_batch,stop_after", [(3, None), (7, 20), (40, None)])
def test_one_alert_per_window_however_batched(spark, scratch, per_batch, stop_after):
    files = _arrivals()
    folder, root = os.path.join(scratch, "alerts"), os.path.join(scratch, "out")
    os.makedirs(folder)

    def land(part):
        for number, (second, ids) in part:
            path = os.path.join(folder, f"{number:03d}.json")
            at = datetime.fromtimestamp(START + second, timezone.utc).isoformat()
            with open(path, "w", encoding="utf-8") as file:
                file.writelines(json.dumps({"message_id": m, "arrival_ts": at, "message_text": f"text {m}"}) + "\n" for m in ids)
            os.utime(path, (START + number, START + number))

    def run():
        stream = spark.readStream.schema(FIRST_ALERT).option("maxFilesPerTrigger", per_batch).option("maxFileAge", "9999d").json(folder)
        start_first_alert_stream(stream, root).awaitTermination()

    numbered = list(enumerate(files))
    if stop_after:
        land(numbered[:stop_after])
        run()
        land(numbered[stop_after:])
    else:
        land(numbered)
    run()
    rows = read_first_alerts(spark, root).collect()
    assert sorted((r["message_id"], int(r["arrival_ts"].timestamp())) for r in rows) == _kept(files)
    assert all(r["message_text"] == f"text {r['message_id']}" for r in rows)
