import hashlib

import pytest
from pyspark.sql import functions as F

from helpers import murmur3_32
from triage.functions.keyed import keyed_hash, keyed_uniform, pick_by_uniform
from triage.functions.text import canonical_label, has_second_language, parse_send_time, send_time_form
from triage.operators import features as ft

TOKEN_CASES = [
    ("Disk  FULL now!", ["disk", "", "full", "now!"], ["disk", "", "full", "now!"]),
    (" lead", ["", "lead"], ["", "lead"]),
    ("trail  ", ["trail"], ["trail"]),
    ("", [""], [""]),
    ("   ", [], []),
    ("a\tb\nc", ["a", "b", "c"], ["b", "c"]),
    ("Pump is not down", ["pump", "is", "not", "down"], ["pump"]),
    ("مرحبا بالعالم", ["مرحبا", "بالعالم"], ["مرحبا", "بالعالم"]),
    ("THE The the", ["the", "the", "the"], []),
]


def test_tokens_and_stop_words(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TOKEN_CASES)], "id int, message_text string")
    out = {r["id"]: (r["tokens"], r["filtered"]) for r in ft.remove_stop_words(ft.tokenize(df)).collect()}
    for i, (_, tokens, filtered) in enumerate(TOKEN_CASES):
        assert out[i] == (tokens, filtered)


def test_stop_list_is_the_default_english_list():
    words = ft.default_stop_words()
    assert len(words) == 181
    assert {"a", "the", "is", "not", "no", "down", "all", "to"} <= set(words)


def test_hash_buckets_match_reference_murmur3(spark):
    terms = ["disk", "full", "network", "", "now!", "grid", "مرحبا", "abcd", "abcde", "ab", "a"]
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {r["term"]: r["bucket"] for r in ft.with_term_bucket(df).collect()}
    for t in terms:
        assert got[t] == murmur3_32(t.encode("utf-8"), 42) % 4096
    assert got["disk"] == 1578 and got["full"] == 3937 and got["network"] == 1728


def test_tfidf_three_row_corpus(spark):
    from pyspark.ml.feature import IDF
    df = spark.createDataFrame([(1, "disk full disk"), (2, "disk pump"), (3, "network")], "id int, message_text string")
    hashed = ft.hashed_term_counts(ft.remove_stop_words(ft.tokenize(df)))
    weighted = IDF(inputCol="raw_features", outputCol="features").fit(hashed).transform(hashed)
    rows = ft.sparse_entries(weighted, "features", "bucket", "weight", keep=("id",)).collect()
    got = {(r["id"], r["bucket"]): round(r["weight"], 4) for r in rows}
    assert got == {(1, 1578): 0.5754, (1, 3937): 0.6931, (2, 1578): 0.2877, (2, 1596): 0.6931, (3, 1728): 0.6931}


def test_keyed_draw_matches_md5(spark):
    df = spark.range(0, 50).withColumnRenamed("id", "message_id")
    rows = df.select("message_id", keyed_hash("message_id", "split").alias("h"),
                     keyed_uniform("message_id", "unit").alias("u")).collect()
    for r in rows:
        h = int(hashlib.md5(f"42:split:{r['message_id']}".encode()).hexdigest()[:8], 16)
        u = int(hashlib.md5(f"42:unit:{r['message_id']}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert r["h"] == h
        assert r["u"] == pytest.approx(u, abs=1e-15)


def test_keyed_draw_ignores_partitioning(spark):
    a = spark.range(0, 2000, numPartitions=1).select(keyed_hash("id", "x").alias("h"), "id")
    b = spark.range(0, 2000, numPartitions=13).select(keyed_hash("id", "x").alias("h"), "id")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_pick_by_uniform_skips_zero_weights(spark):
    df = spark.createDataFrame([(0.0,), (0.49,), (0.5,), (0.99,), (0.9999999,)], "u double")
    out = [r[0] for r in df.select(pick_by_uniform(F.col("u"), ["a", "b", "c"], [0.5, 0.0, 0.5])).collect()]
    assert out == ["a", "a", "c", "c", "c"]


def test_text_expressions(spark):
    rows = [("2026-03-09T01:02:03Z",), ("2026-03-09 01:02:03",), (None,), ("unknown",),
            (" 2026-03-09T01:02:03Z",), ("2026-02-30T01:02:03Z",), ("2026-13-01 00:00:00",)]
    df = spark.createDataFrame(rows, "t string")
    out = [(r[0], r[1]) for r in df.select(send_time_form("t"), parse_send_time("t").cast("string")).collect()]
    assert out == [("canonical", "2026-03-09 01:02:03"), ("space_form", "2026-03-09 01:02:03"), ("missing", None),
                   ("unparseable", None), ("unparseable", None), ("unparseable", None), ("unparseable", None)]
    labels = spark.createDataFrame([(" critical ",), ("LOW",), (None,), ("urgent",)], "p string")
    assert [r[0] for r in labels.select(canonical_label("p")).collect()] == ["CRITICAL", "LOW", None, "URGENT"]
    texts = spark.createDataFrame([("نحتاج دعما",), ("all quiet",), (None,), ("mixed ب text",)], "message_text string")
    assert [r[0] for r in texts.select(has_second_language()).collect()] == [True, False, False, True]
