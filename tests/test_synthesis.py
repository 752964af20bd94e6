"""Synthesis checked against a brute-force Python draw of the same keyed rules."""

import hashlib
import math
import os
from collections import Counter

import pytest

from triage.operators import synthesis as syn
from triage.plans import synthesis
from triage.schemas import MESSAGE_TYPES, PRIORITIES

N = 3000


def u(salt, mid):
    return int(hashlib.md5(f"42:{salt}:{mid}".encode()).hexdigest()[:8], 16) / 2 ** 32


def pick(x, values, weights):
    cum = 0.0
    last = None
    for v, w in zip(values, weights):
        if w <= 0:
            continue
        cum += w
        last = v
        if x < cum:
            return v
    return last


def brute_force(spec, mid):
    unit = spec.senders[math.floor(u("unit", mid) * len(spec.senders))]
    priority = pick(u("priority", mid), PRIORITIES, [spec.priority_weights.get(p, 0) for p in PRIORITIES])
    mtype = pick(u("type", mid), MESSAGE_TYPES, [spec.type_weights[priority].get(t, 0) for t in MESSAGE_TYPES])
    key = (priority, mtype)
    if key not in spec.templates:
        types = sorted(t for p, t in spec.templates if p == priority)
        key = (priority, types[math.floor(u("pair", mid) * len(types))])
    cands = spec.templates[key]
    tid, text = cands[math.floor(u("template", mid) * len(cands))]
    grid = f"{1000 + math.floor(u('grid1', mid) * 9000)} {1000 + math.floor(u('grid2', mid) * 9000)}"
    text = text.replace("{grid}", grid)
    second = spec.second_templates.get(priority, [])
    switched = spec.second_language_of[unit] == "ar" and u("lang", mid) < 0.15 and bool(second)
    if switched:
        tid, text = second[math.floor(u("template", mid) * len(second))]
    return unit, priority, mtype, tid, text, switched


@pytest.fixture(scope="module")
def spec(spark, small_dir):
    return synthesis.load_spec(spark, small_dir)


def test_rows_follow_the_keyed_rules(spark, small_dir, spec):
    rows = synthesis.synthesized_table(spark, small_dir, N).collect()
    assert [r["message_id"] for r in sorted(rows, key=lambda r: r["message_id"])] == list(range(N))
    for r in rows:
        want = brute_force(spec, r["message_id"])
        got = (r["unit_id"], r["priority"], r["message_type"], r["template_id"], r["message_text"],
               r["is_second_language"])
        assert got == want
        assert "2024-02-27T00:00:00Z" <= r["timestamp"] <= "2024-02-29T00:00:00Z"
        assert 52.85 <= r["gps_lat"] <= 53.04 and -1.30 <= r["gps_lng"] <= -1.10


def test_same_rows_at_any_partition_count(spark, spec):
    a = syn.synthesize_messages(spark, 500, spec, partitions=1).collect()
    b = syn.synthesize_messages(spark, 500, spec, partitions=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_mix_and_fallback(spark, small_dir):
    n = 20000
    check = synthesis.synthesized_mix_check(spark, small_dir, n).collect()
    assert sum(r["rows"] for r in check) == n
    for r in check:
        e = r["expected"]
        assert abs(r["observed"] - e) <= 3 * math.sqrt(e * (1 - e) / n) + 0.002
    fallback = {r["priority"]: r for r in synthesis.template_fallback_share(spark, small_dir, n).collect()}
    assert all(fallback[p]["fallback_rows"] == 0 for p in ("CRITICAL", "HIGH", "MEDIUM"))
    assert fallback["LOW"]["fallback_rows"] > 0


def test_export_writes_all_outputs(spark, small_dir, scratch):
    out = os.path.join(scratch, "synthetic")
    table = synthesis.synthesize_training_messages(spark, small_dir, 2500, out)
    assert table.count() == 2500 and "is_second_language" not in table.columns
    for sub in ("training_csv", "stream_ndjson", "sample_csv", "second_language_share_csv"):
        assert any(f.startswith("part-") for f in os.listdir(os.path.join(out, sub)))
    from triage.schemas import WIRE_MESSAGE
    from triage.sources.files import read_csv, read_ndjson
    assert read_ndjson(spark, os.path.join(out, "stream_ndjson"), WIRE_MESSAGE).count() == 2500
    sample = read_csv(spark, os.path.join(out, "sample_csv"), WIRE_MESSAGE).collect()
    assert len(sample) == 1000
    keys = sorted((r["timestamp"], r["message_id"]) for r in table.collect())[:1000]
    assert sorted((r["timestamp"], r["message_id"]) for r in sample) == keys
    shares = Counter(r["priority"] for r in table.collect())
    assert set(shares) <= set(PRIORITIES)


def test_class_mix_validation(spark, small_dir):
    rows = {r["priority"]: r for r in synthesis.validate_class_mix(spark, small_dir).collect()}
    assert all(rows[p]["ok"] for p in PRIORITIES) and rows["ALL"]["ok"]
    assert rows["ALL"]["types"] == 20 and rows["ALL"]["priority_weight"] == pytest.approx(1.0)
