"""Threshold curve, unseen wordings, published models and latency percentiles against plain versions."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from triage.functions.text import opening_words
from triage.operators import classifier as clf
from triage.operators import evaluation as ev
from triage.operators.latency import exact_percentile
from triage.plans import evaluation, models


def test_threshold_curve_equals_counting_per_threshold(spark):
    rng = random.Random(4)
    rows = [(rng.choice([k / 100 for k in range(0, 101, 5)] + [rng.random()]), rng.choice(["CRITICAL", "LOW"])) for _ in range(400)]
    rows.append((None, "CRITICAL"))
    found = ev.threshold_curve(spark.createDataFrame(rows, "p double, label string"), "p", (5, 30, 55, 95)).collect()
    total = sum(label == "CRITICAL" for _, label in rows)
    for pct, row in zip((5, 30, 55, 95), sorted(found, key=lambda r: r["threshold_pct"]), strict=True):
        alerted = [label for p, label in rows if p is not None and p >= pct / 100]
        hits = alerted.count("CRITICAL")
        assert tuple(row) == (pct, len(alerted), hits, hits / len(alerted), hits / total)
    empty = ev.threshold_curve(spark.createDataFrame([(0.2, "LOW")], "p double, label string"), "p", (5, 95)).collect()
    assert {tuple(r) for r in empty} == {(5, 1, 0, 0.0, None), (95, 0, 0, None, None)}


def test_threshold_curve_of_the_model(spark, small_dir):
    rows = sorted(evaluation.critical_threshold_curve(spark, small_dir).collect())
    assert [r["threshold_pct"] for r in rows] == list(range(5, 100, 5))
    assert all(a["alerts"] >= b["alerts"] and a["true_critical"] >= b["true_critical"] for a, b in zip(rows, rows[1:]))


def test_openings(spark):
    texts = ["Grid 42: ÉCOLE, now or never", "one", "12 !", "", None, "نار على البوابة الشرقية"]
    rows = spark.createDataFrame([(t,) for t in texts], "message_text string").select(opening_words().alias("o")).collect()
    assert [r["o"] for r in rows] == ["grid école now", "one", "", "", None, "نار على البوابة"]


def test_one_opening_cannot_be_judged(spark):
    rows = spark.createDataFrame([(1, "same", "LOW", 0)], "message_id long, message_text string, label string, fold int")
    assert clf.cross_predicted(rows, "fold").first()["predicted_priority"] is None


@pytest.fixture(scope="module")
def small_models(spark):
    rows = [(k, text, label) for k, (text, label) in enumerate([("gate under fire", "CRITICAL"), ("stores counted", "LOW")] * 20)]
    train = spark.createDataFrame(rows, "message_id long, message_text string, label string")
    flipped = train.withColumn("label", F.when(F.col("label") == "LOW", "CRITICAL").otherwise("LOW"))
    return [clf.fit_classifier(t, clf.ForestSettings(64, 3, 2)) for t in (train, flipped)]


def _says(model, spark):
    return clf.score(model, spark.createDataFrame([("gate under fire",)], "message_text string")).first()["predicted_priority"]


@pytest.mark.parametrize("percent", [50, 95, 100])
def test_percentile_equals_a_sorted_list(spark, percent):
    rng = random.Random(percent)
    rows = [("busy" if rng.random() < 0.8 else f"g{rng.randrange(30)}", rng.choice([rng.randrange(-3_000_000, 9_000_000), 5_000_000]))
            for _ in range(3000)] + [("busy", None)]
    groups = defaultdict(list)
    for group, micros in rows:
        if micros is not None:
            groups[group].append(micros)
    found = exact_percentile(spark.createDataFrame(rows, "g string, m long"), "g", "m", percent, "p").collect()
    assert {r["g"]: r["p"] for r in found} == {g: sorted(v)[-(-percent * len(v) // 100) - 1] for g, v in groups.items()}
