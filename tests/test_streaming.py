"""The alert stream over a small landing folder the test builds itself."""

import json
import os

import pytest
from pyspark.sql import functions as F

from triage.operators import classifier as clf
from triage.plans import models
from triage.streaming import alerts as live

# Made-up radio traffic: (file, arrival second, rows); None text is a textless message.
FILES = [
    ("f00.json", 100, [(1, "Under heavy fire at the east gate, send reinforcements now"),
                       (2, "Comms test, reading you five by five")]),
    ("f01.json", 200, [(3, None), (4, "Casualty losing blood fast, medic requests priority lift")]),
    ("f02.json", 300, [(5, "Stores count finished, list sent to quartermaster"),
                       (1, "Under heavy fire at the east gate, send reinforcements now")]),
    ("f03.json", 400, [(6, ""), (7, "Hostile force overrunning the gate! Falling back"), (8, "   ")]),
    ("f04.json", 500, [(9, "Patrol back inside the wire, area quiet")]),
]


def _land(folder, files=FILES):
    os.makedirs(folder, exist_ok=True)
    for name, second, rows in files:
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as f:
            for mid, text in rows:
                obj = {"message_id": mid, "timestamp": "2026-03-09T00:00:00Z", "unit_id": "Oryx-1",
                       "gps_lat": 1.0, "gps_lng": 2.0, "priority": "HIGH"}
                if text is not None:
                    obj["message_text"] = text
                f.write(json.dumps(obj, ensure_ascii=False) + "\n")
        os.utime(path, (1_700_000_000 + second, 1_700_000_000 + second))
    return folder


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return models.priority_model(spark, small_dir)


def _expected_alerts(spark, model, folder):
    rows = [(mid, n, text) for n, _, rs in FILES for mid, text in rs]
    df = spark.createDataFrame(rows, "message_id long, file_name string, message_text string")
    scored = clf.score(model, df)
    return sorted((r["message_id"], r["message_text"]) for r in
                  scored.where(F.col("predicted_priority") == "CRITICAL").collect())


def _alerts(spark, outputs):
    return sorted((r["message_id"], r["message_text"]) for r in live.read_alerts(spark, outputs).collect())


def test_stream_equals_batch_and_rejects_textless(spark, model, scratch):
    intake = _land(os.path.join(scratch, "landing"))
    outputs = live.AlertOutputs(os.path.join(scratch, "out"))
    live.run_alert_stream(spark, model, intake, outputs, keep_scored=True)
    assert _alerts(spark, outputs) == _expected_alerts(spark, model, intake)
    rejects = live.read_rejects(spark, outputs).collect()
    assert [(r["message_id"], r["reason"], r["file_name"]) for r in rejects] == [(3, "missing_text", "landing/f01.json")]
    scored = live.read_scored(spark, outputs)
    assert scored.count() == sum(1 for _, _, rs in FILES for _, t in rs if t is not None)
    assert all(r["predicted_priority"] == "CRITICAL" for r in live.read_alerts(spark, outputs).collect())


def test_one_file_per_batch_in_arrival_order(spark, model, scratch):
    intake = _land(os.path.join(scratch, "landing"))
    outputs = live.AlertOutputs(os.path.join(scratch, "out"))
    live.run_alert_stream(spark, model, intake, outputs, max_files=1)
    intake_log = sorted((r["batch_id"], r["file_name"], r["rows"]) for r in live.read_intake(spark, outputs).collect())
    assert intake_log == [(i, f"landing/{name}", len(rows)) for i, (name, _, rows) in enumerate(FILES)]
    by_file = {f"landing/{n}": i for i, (n, _, _) in enumerate(FILES)}
    for r in live.read_alerts(spark, outputs).collect():
        assert r["batch_id"] == by_file[r["file_name"]]
    live.run_alert_stream(spark, model, intake, outputs, max_files=1)
    assert live.read_intake(spark, outputs).count() == len(FILES)
    assert sum(r["alerts"] for r in live.read_intake(spark, outputs).collect()) == live.read_alerts(spark, outputs).count() > 0


def test_restart_after_crash_is_exactly_once(spark, model, scratch):
    intake = _land(os.path.join(scratch, "landing"))
    reference = live.AlertOutputs(os.path.join(scratch, "reference"))
    live.run_alert_stream(spark, model, intake, reference, max_files=2)

    seen = []

    def crash_once(batch_id):
        seen.append(batch_id)
        if batch_id == 1 and seen.count(1) == 1:
            # A made-up failure after batch 1 has written its output.
            raise RuntimeError("simulated crash")

    outputs = live.AlertOutputs(os.path.join(scratch, "out"))
    with pytest.raises(Exception):
        live.run_alert_stream(spark, model, intake, outputs, max_files=2, after_batch=crash_once)
    live.run_alert_stream(spark, model, intake, outputs, max_files=2, after_batch=crash_once)
    assert seen == [0, 1, 1, 2]
    assert _alerts(spark, outputs) == _alerts(spark, reference)
    assert live.read_rejects(spark, outputs).count() == live.read_rejects(spark, reference).count() == 1


def test_skip_mode_logs_and_continues(spark, model, scratch):
    intake = _land(os.path.join(scratch, "landing"))

    def fail_f01(batch, batch_id):
        # A made-up processing error for one file.
        boom = F.when(F.col("file_name") == "landing/f01.json", F.raise_error(F.lit("cannot process f01")))
        return batch.where(boom.isNull())

    outputs = live.AlertOutputs(os.path.join(scratch, "out"))
    live.run_alert_stream(spark, model, intake, outputs, max_files=1, on_error="skip", prepare_batch=fail_f01)
    errors = live.read_errors(spark, outputs).collect()
    assert [r["batch_id"] for r in errors] == [1] and "cannot process f01" in errors[0]["error"]
    expected = [a for a in _expected_alerts(spark, model, intake) if a[0] not in (3, 4)]
    assert _alerts(spark, outputs) == expected

    strict = live.AlertOutputs(os.path.join(scratch, "strict"))
    with pytest.raises(Exception):
        live.run_alert_stream(spark, model, intake, strict, max_files=1, prepare_batch=fail_f01)
    live.run_alert_stream(spark, model, intake, strict, max_files=1)
    assert _alerts(spark, strict) == _expected_alerts(spark, model, intake)


def test_skip_mode_covers_preparation_and_forgets_errors_of_replayed_batches(spark, model, scratch):
    intake = _land(os.path.join(scratch, "landing"))
    outputs = live.AlertOutputs(os.path.join(scratch, "out"))
    attempts = []

    def fail_first(batch, batch_id):
        attempts.append(batch_id)
        if attempts == [0]:
            # A made-up error that is gone when the batch runs again.
            raise ValueError("no connection")
        return batch

    def stop_once(batch_id):
        if attempts == [0]:
            raise RuntimeError("simulated crash")

    with pytest.raises(Exception):
        live.run_alert_stream(spark, model, intake, outputs, on_error="skip", prepare_batch=fail_first, after_batch=stop_once)
    assert [r["error"] for r in live.read_errors(spark, outputs).collect()] == ["no connection"]
    live.run_alert_stream(spark, model, intake, outputs, on_error="skip", prepare_batch=fail_first)
    assert attempts == [0, 0] and live.read_errors(spark, outputs).count() == 0
    assert _alerts(spark, outputs) == _expected_alerts(spark, model, intake)


def test_line_stream_routes_alerts_and_rejects(spark, model, scratch):
    folder = os.path.join(scratch, "inbound")
    os.makedirs(folder)
    # Made-up raw intake lines, including a cut-off object and an HTML error page.
    lines = ['{"message_id": 1, "message_text": "Under heavy fire at the east gate, send reinforcements now"}',
             '{"message_id": 2, "message_text": "Comms test, reading you five by five", "gps_lat": "north"}',
             '{"message_id": 3, "message_text": "cut of', "", "<html>502</html>", '{"message_id": 4}']
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    outputs = live.AlertOutputs(os.path.join(scratch, "out"))
    live.start_line_alert_stream(spark, model, folder, outputs).awaitTermination()
    rejects = sorted((r["reason"], r["line"]) for r in live.read_rejects(spark, outputs).collect())
    assert rejects == sorted([("missing_text", lines[5]), ("unparseable", lines[2]), ("unparseable", lines[4])])
    scored = {r["message_id"] for r in live.read_scored(spark, outputs).collect()}
    assert scored == {1, 2}


def test_unreadable_lines_keep_their_text(spark, model, scratch):
    intake = _land(os.path.join(scratch, "landing"))
    # Made-up damage: a cut-off object, and a position of the wrong type in a readable one.
    cut, odd = '{"message_id": 70, "message_text": "cut of', '{"message_id": 71, "gps_lat": "north", "message_text": "All quiet"}'
    with open(os.path.join(intake, "f05.json"), "w", encoding="utf-8") as f:
        f.write(f"{cut}\n{odd}\n")
    outputs = live.AlertOutputs(os.path.join(scratch, "out"))
    live.run_alert_stream(spark, model, intake, outputs)
    rejects = {(r["message_id"], r["reason"], r["line"]) for r in live.read_rejects(spark, outputs).collect()}
    assert rejects == {(3, "missing_text", None), (None, "unparseable", cut)}
    assert 71 in {r["message_id"] for r in live.read_scored(spark, outputs).collect()}


def test_packed_files_give_the_same_alerts_and_rejects(spark, model, scratch):
    plain, packed = os.path.join(scratch, "landing"), os.path.join(scratch, "packed")
    _land(plain)
    cut = '{"message_id": 70, "message_text": "cut of'  # made-up damage
    with open(os.path.join(plain, "f05.json"), "w", encoding="utf-8") as f:
        f.write(f"{cut}\n")
    os.utime(os.path.join(plain, "f05.json"), (1_700_000_600, 1_700_000_600))
    files = spark.read.text(plain).select(live.landed_file_name().alias("file_name"), "value",
                                          F.col("_metadata.file_modification_time").alias("arrival_ts")).collect()
    os.makedirs(packed)
    for kind in ("messages", "lines"):
        os.makedirs(os.path.join(packed, kind))
        with open(os.path.join(packed, kind, "all.json"), "w", encoding="utf-8") as f:
            for row in files:
                at = {"file_name": row["file_name"], "arrival_ts": row["arrival_ts"].isoformat() + "Z"}
                if kind == "lines":
                    f.write(json.dumps(at | {"line": row["value"]}) + "\n")
                else:
                    f.write((row["value"] if row["value"] == cut else json.dumps(at | json.loads(row["value"]))) + "\n")

    def run(start, intake, name, **options):
        outputs = live.AlertOutputs(os.path.join(scratch, name))
        start(spark, model, intake, outputs, **options).awaitTermination()
        rows = [live.read_alerts(spark, outputs), live.read_rejects(spark, outputs)]
        return [sorted(map(str, df.drop("batch_id").collect())) for df in rows]

    alerts, rejects = run(live.start_alert_stream, plain, "a")
    packed_alerts, packed_rejects = run(live.start_alert_stream, os.path.join(packed, "messages"), "b", packed=True)
    assert alerts and packed_alerts == alerts
    # A line that can't be read doesn't say where it landed.
    assert packed_rejects == [r.replace("landing/f05.json", "messages/all.json") for r in rejects] and len(rejects) == 2
    assert run(live.start_line_alert_stream, os.path.join(packed, "lines"), "d", packed=True) == run(live.start_line_alert_stream, plain, "c")


def test_replay_that_decides_otherwise_replaces_the_whole_batch(spark, model, scratch):
    intake = _land(os.path.join(scratch, "landing"))
    outputs = live.AlertOutputs(os.path.join(scratch, "out"))

    def crash(batch_id):
        if batch_id == 1:
            raise RuntimeError("made-up crash")

    with pytest.raises(Exception, match="made-up crash"):
        live.run_alert_stream(spark, model, intake, outputs, max_files=2, after_batch=crash)
    # Another alert level stands for a model that judges the same rows differently.
    live.run_alert_stream(spark, model, intake, outputs, max_files=2, level="MEDIUM")
    routed = [live.read_outcome(spark, outputs, o).select("message_id", "file_name") for o in ("alert", "reject", "scored")]
    seen = sorted((r["message_id"], r["file_name"].split("/")[-1]) for df in routed for r in df.collect())
    assert seen == sorted((mid, name) for name, _, rows in FILES for mid, _ in rows)
