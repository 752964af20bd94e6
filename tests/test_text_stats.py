"""Text-feature jobs checked against brute-force Python over the same rows."""

import math
import re
from collections import Counter, defaultdict

import pytest

from helpers import murmur3_32
from triage.operators import features as ft
from triage.plans import landed, text_stats
from triage.schemas import PRIORITIES

_WS = re.compile(r"[ \t\n\x0b\f\r]")


def py_tokens(text: str) -> list[str]:
    parts = _WS.split(text.lower())
    if text == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.fixture(scope="module")
def corpus(spark, odd_dir):
    """Cleaned messages of the odd-rows table, brute-forced in Python."""
    stop = set(ft.default_stop_words())
    rows = spark.read.parquet(f"{odd_dir}/training_messages.parquet").collect()
    seen, cleaned, with_text = set(), [], {}
    for r in rows:
        if r["message_text"] is not None:
            with_text[r["message_id"]] = r["message_text"]
        label = r["priority"].strip(" ").upper() if r["priority"] is not None else None
        if r["message_id"] in seen or r["message_text"] is None or label not in PRIORITIES:
            continue
        seen.add(r["message_id"])
        filtered = [t for t in py_tokens(r["message_text"]) if t not in stop]
        cleaned.append((r["message_id"], label, r["message_text"], filtered))
    return cleaned, with_text, stop


def test_tokenizer_matches_python(spark, odd_dir, corpus):
    _, with_text, _ = corpus
    got = {r["message_id"]: r["tokens"] for r in text_stats.tokenize_messages(spark, odd_dir).collect()}
    assert got == {k: py_tokens(v) for k, v in with_text.items()}


def test_hashed_counts_match_python(spark, odd_dir, corpus):
    _, with_text, stop = corpus
    want = Counter()
    for mid, text in with_text.items():
        for t in py_tokens(text):
            if t not in stop:
                want[(mid, murmur3_32(t.encode("utf-8")) % 4096)] += 1
    got = {(r["message_id"], r["bucket"]): r["count"] for r in text_stats.hashed_term_counts(spark, odd_dir).collect()}
    assert got == dict(want)


def test_term_counts_and_estimates(spark, odd_dir, corpus):
    cleaned, _, _ = corpus
    terms, tokens, messages = defaultdict(set), Counter(), Counter()
    for _, label, _, filtered in cleaned:
        for key in (label, "ALL"):
            messages[key] += 1
            for t in filtered:
                if t:
                    terms[key].add(t)
                    tokens[key] += 1
    exact = {r["label"]: r for r in text_stats.distinct_term_count(spark, odd_dir).collect()}
    for key in list(PRIORITIES) + ["ALL"]:
        assert (exact[key]["terms"], exact[key]["tokens"], exact[key]["messages"]) == \
            (len(terms[key]), tokens[key], messages[key])
    approx = {r["label"]: r["approx_terms"] for r in text_stats.approx_distinct_terms(spark, odd_dir).collect()}
    for key in list(PRIORITIES) + ["ALL"]:
        assert abs(approx[key] - len(terms[key])) <= 0.05 * len(terms[key])


def test_top_terms(spark, odd_dir, corpus):
    cleaned, _, _ = corpus
    per = defaultdict(Counter)
    for _, label, _, filtered in cleaned:
        for t in set(filtered) - {""}:
            per[label][t] += 1
    got = defaultdict(list)
    for r in text_stats.top_terms_per_priority(spark, odd_dir).orderBy("label", "rank").collect():
        got[r["label"]].append((r["term"], r["messages"]))
    for label, counts in per.items():
        want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        assert got[label] == want


def test_bucket_collisions(spark, odd_dir, corpus):
    _, with_text, stop = corpus
    buckets = defaultdict(set)
    for text in with_text.values():
        for t in py_tokens(text):
            if t not in stop:
                buckets[murmur3_32(t.encode("utf-8")) % 4096].add(t)
    want = {b: (len(ts), min(ts, key=lambda s: s.encode()), max(ts, key=lambda s: s.encode()))
            for b, ts in buckets.items() if len(ts) > 1}
    got = {r["bucket"]: (r["terms"], r["first_term"], r["last_term"])
           for r in text_stats.bucket_collisions(spark, odd_dir).collect()}
    assert got == want


def test_document_frequency_and_tfidf(spark, odd_dir, corpus):
    import hashlib
    cleaned, _, _ = corpus
    train = [c for c in cleaned if int(hashlib.md5(f"42:split:{c[0]}".encode()).hexdigest()[:8], 16) % 100 < 80]
    df = Counter()
    for _, _, _, filtered in train:
        for b in {murmur3_32(t.encode("utf-8")) % 4096 for t in filtered}:
            df[b] += 1
    n = len(train)
    got = {r["bucket"]: (r["df"], r["idf"]) for r in text_stats.document_frequency_by_bucket(spark, odd_dir).collect()}
    assert {b: v[0] for b, v in got.items()} == dict(df)
    for b, (d, idf) in got.items():
        assert idf == pytest.approx(math.log((n + 1) / (d + 1)))
    weights = {(r["message_id"], r["bucket"]): r["weight"] for r in text_stats.tfidf_features(spark, odd_dir).collect()}
    for mid, _, _, filtered in cleaned[:200]:
        counts = Counter(murmur3_32(t.encode("utf-8")) % 4096 for t in filtered)
        for b, c in counts.items():
            assert weights[(mid, b)] == pytest.approx(c * math.log((n + 1) / (df.get(b, 0) + 1)))


def test_length_quantiles_within_rank_error(spark, odd_dir):
    texts = [r[0] for r in spark.read.parquet(f"{odd_dir}/stream_messages.parquet").select("message_text").collect()
             if r[0] is not None]
    lengths = sorted(len(t) for t in texts)
    n = len(lengths)
    got = {r["q"]: r["length_q"] for r in landed.approx_text_length_quantiles(spark, odd_dir).collect()}
    assert got[1.0] == lengths[-1]
    for q in (0.5, 0.9, 0.99):
        lo = sum(1 for x in lengths if x < got[q])
        hi = sum(1 for x in lengths if x <= got[q])
        assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n
