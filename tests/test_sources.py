import datetime as dt
import json
import os

import pytest

from triage.schemas import LABELLED, WIRE_MESSAGE
from triage.sources.files import read_csv, read_ndjson, write_csv, write_ndjson
from triage.sources.json_lines import IS_OBJECT, parse_json_lines, reject_reason
from triage.sources.tables import broadcast_if_small, collect_small

T0 = dt.datetime(2026, 3, 9, 1, 2, 3)

# Made-up messages with the awkward text a round trip must keep.
ODD_ROWS = [
    (1, T0, "Oryx-2", 47.1, 8.2, 'Quote "inside", comma', "HIGH", "INTEL"),
    (2, T0, " Lynx-4 ", None, None, "line one\nline two\ttab", "critical ", "CONTACT"),
    (3, T0, None, 47.123456, 8.654321, "", None, "ROUTINE"),
    (4, T0, "Ibex-1", 47.0, 8.0, None, "LOW", "ROUTINE"),
    (5, T0, "Ibex-1", 47.0, 8.0, "  padded  ", "LOW", "ROUTINE"),
    (6, T0, "Oryx-1", 47.0, 8.0, "نتعرض لإطلاق نار كثيف، نحتاج دعما فوريا", "CRITICAL", "CONTACT"),
    (6, T0, "Oryx-1", 47.0, 8.0, "نتعرض لإطلاق نار كثيف، نحتاج دعما فوريا", "CRITICAL", "CONTACT"),
    (7, T0, "Heron-1", 47.0, 8.0, "crlf\r\nend,\"\"", "MEDIUM", "LOGISTICS"),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, LABELLED)
    path = os.path.join(scratch, "labelled_csv")
    write_csv(df, path)
    back = read_csv(spark, path, LABELLED)
    assert back.schema == LABELLED
    assert _rows(back) == _rows(df)
    write_csv(df.limit(2), path)
    assert read_csv(spark, path, LABELLED).count() == 2


def test_csv_with_byte_order_mark(spark, scratch):
    path = os.path.join(scratch, "bom.csv")
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write("message_id,timestamp,unit_id,gps_lat,gps_lng,message_text,priority,message_type\n")
        f.write('1,2026-03-09T01:02:03Z,Oryx-2,47.1,8.2,"say ""hi""",HIGH,INTEL\n')
        f.write('2,2026-03-09T01:02:03Z,,47.1,8.2,"",HIGH,INTEL\n')
    rows = _rows(read_csv(spark, path, LABELLED))
    assert rows[0][0] == 1 and rows[0][5] == 'say "hi"' and rows[0][1] == T0
    assert rows[1][2] is None and rows[1][5] == ""


def test_missing_csv_path_fails(spark, scratch):
    with pytest.raises(Exception):
        read_csv(spark, os.path.join(scratch, "nothing-here"), LABELLED).count()


def test_ndjson_round_trip(spark, scratch):
    rows = [(r[0], "2026-03-09T01:02:03Z" if r[0] % 2 else None) + r[2:] for r in ODD_ROWS]
    df = spark.createDataFrame(rows, WIRE_MESSAGE)
    path = os.path.join(scratch, "stream_ndjson")
    write_ndjson(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".json"))
    assert "نتعرض" in text and "\\u06" not in text
    assert all(json.loads(line) for line in text.splitlines())
    assert _rows(read_ndjson(spark, path, WIRE_MESSAGE)) == _rows(df)


# Made-up intake lines: good, wrong-typed, cut off, HTML error page, blanks.
LINES = [
    ("f1", '{"message_id": 1, "message_text": "disk full", "gps_lat": 1.5, "extra": "y"}'),
    ("f1", '{"message_id": 2, "message_text": "bad number", "gps_lat": "north"}'),
    ("f1", '{"message_id": 3, "message_text": "cut of'),
    ("f2", "<html><body>502 Bad Gateway</body></html>"),
    ("f2", '{"message_id": 4, "gps_lat": 2.0}'),
    ("f2", '{"message_id": 5, "message_text": null}'),
    ("f2", '{"message_id": 6, "message_text": 17}'),
    ("f2", "   "),
    ("f3", '{"gps_lng": 8.5, "message_text": "ترتيب مختلف", "message_id": 7}'),
]


def test_permissive_json_lines(spark):
    df = spark.createDataFrame(LINES, "file_name string, line string")
    parsed = parse_json_lines(df).withColumn("reason", reject_reason())
    got = {i: r for i, r in enumerate(parsed.collect())}
    assert got[0]["message_text"] == "disk full" and got[0]["gps_lat"] == 1.5 and got[0]["corrupt_record"] is None
    assert got[1]["message_text"] == "bad number" and got[1]["gps_lat"] is None
    assert got[1]["corrupt_record"] == LINES[1][1] and got[1]["reason"] is None
    assert got[2]["message_id"] is None and got[2]["corrupt_record"] == LINES[2][1]
    assert got[2]["reason"] == "unparseable" and got[3]["reason"] == "unparseable"
    assert got[4]["reason"] == "missing_text" and got[4]["corrupt_record"] is None
    assert got[5]["reason"] == "missing_text"
    assert got[6]["reason"] == "missing_text" and got[6]["message_text"] is None and got[6]["corrupt_record"]
    assert got[7]["reason"] == "unparseable"
    assert got[8]["message_text"] == "ترتيب مختلف" and got[8]["gps_lng"] == 8.5 and got[8][IS_OBJECT]


def test_small_table_helpers(spark):
    small = spark.range(10)
    assert broadcast_if_small(small, max_rows=10).join(spark.range(100), "id").count() == 10
    assert broadcast_if_small(spark.range(11), max_rows=10).join(spark.range(100), "id").count() == 11
    assert len(collect_small(small, "ids", max_rows=10)) == 10
    with pytest.raises(ValueError):
        collect_small(spark.range(11), "ids", max_rows=10)


def test_json_lines_must_be_one_object_with_text_in_text_fields(spark):
    lines = ['{"message_text": "a"} junk', '{"message_text": "a"}{"message_text": "b"}', '{"message_text": "a"},{}',
             '{"message_text": "a", "unit_id": 7}', '{"message_text": "a", "gps_lat": "NaN"}', '{"message_text": "a"} ']
    df = spark.createDataFrame([(str(i), line) for i, line in enumerate(lines)], "file_name string, line string")
    rows = {int(r["file_name"]): r for r in parse_json_lines(df).collect()}
    assert [rows[i]["_is_object"] for i in range(6)] == [False, False, False, True, True, True]
    assert [rows[i]["corrupt_record"] is None for i in range(6)] == [False] * 5 + [True]
    assert rows[3]["unit_id"] is None and rows[4]["gps_lat"] is None and rows[5]["message_text"] == "a"


def test_rejected_lines_by_reason(spark, scratch):
    from triage.plans import inbound
    # Made-up intake lines, two of them damaged.
    lines = [("a", '{"message_id": 1, "message_text": "fine"}'), ("a", '{"message_id": 2}'), ("b", "<html>"), ("b", "{cut"), ("c", "")]
    spark.createDataFrame([(name, None, line) for name, line in lines],
                          "file_name string, arrival_ts timestamp, line string").write.parquet(f"{scratch}/inbound_json.parquet")
    rows = inbound.rejects_by_reason(spark, scratch).collect()
    assert sorted(map(tuple, rows)) == [("missing_text", 1, 1), ("unparseable", 2, 1)]
