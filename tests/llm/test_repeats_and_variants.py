"""Vector codes, spelling variants and repeated passages against plain versions."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from triage.llm.repeated_passages import window_lengths, without_repeats
from triage.llm.spelling import spelling_variants, word_counts
from triage.llm.vector_codes import compress_vectors


def _plain_codes(vectors, parts, entries, rounds, scale):
    """Lloyd's k-means with every entry compared."""
    whole = np.floor(np.array(vectors, dtype=np.float64) * scale).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = np.square(whole.transpose(1, 0, 2)[:, :, None] - books[:, None]).sum(axis=3)
        codes = distance.argmin(axis=2)
        if turn < rounds:
            for part in range(parts):
                for entry in set(codes[part].tolist()):
                    books[part, entry] = whole[codes[part] == entry, part].sum(axis=0) // (codes[part] == entry).sum()
    return [bytes(c) for c in codes.T.astype(np.uint8)], distance.min(axis=2).sum(axis=0).tolist(), books


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_codes_equal_comparing_all_entries(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = (centres[rng.integers(0, 12, 900)] + spread * rng.normal(size=(900, 8))).astype(np.float32)
    vectors[20:40] = vectors[0:20]
    rows = [(k, v.tolist(), k % 3) for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    codes, books = compress_vectors(table, parts=4, entries=30, rounds=2, scale=256)
    expected, errors, expected_books = _plain_codes(vectors, 4, 30, 2, 256)
    found = sorted((r["id"], bytes(r["code"]), r["error"], r["label"]) for r in codes.collect())
    assert found == [(k, c, e, str(k % 3)) for k, (c, e) in enumerate(zip(expected, errors))]
    assert (books == expected_books).all()


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.001], 7), (1, [0.5, -0.001], None), (None, [1.0, 2.0], 7), (2, None, 7), (3, [1.0, None], 7),
            (4, [float("nan"), 1.0], 7), (5, [float("inf"), 1.0], 7), (6, [1.0], 7), (7, [1e30, 1.0], None), (8, [], 7)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, code string")
    codes, books = compress_vectors(table, parts=2, entries=4, rounds=1, scale=256)
    kept = [(r["id"], r["error"]) for r in codes.collect()]
    assert Counter(kept) == Counter({(1, 0): 2, (None, 0): 1, (6, None): 1, (7, None): 1, (8, None): 1})
    assert books[:, 0].ravel().tolist() == [128, -1]
    empty, books = compress_vectors(table.limit(0), parts=2, entries=4, rounds=1, scale=256)
    assert empty.count() == 0 and books.size == 0


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(3, 6))): rng.choice([1, 2, 3, 25, 300]) for _ in range(150)}
    words["a" * 20_000] = words["a" * 20_001] = 2
    table = spark.createDataFrame([*words.items(), (None, 9)], "word string, n long").repartition(4)
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(table, least_count=2, times_as_frequent=10).collect()}
    known = {w: n for w, n in words.items() if n >= 2}
    near = {w: [o for o in known if abs(len(o) - len(w)) < 2 and (len(w) < 99 or o != w) and _near(w, o)] for w in known if len(w) < 99}
    near |= {"a" * 20_000: ["a" * 20_001], "a" * 20_001: ["a" * 20_000]}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-known[o], o), default=None)
        forms[word] = best if best and known[best] >= 10 * known[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    assert found == {w: (forms[w], root(w), known[w], len(near[w]), known.get(forms[w])) for w in known}
    assert any(forms[f] for f in forms.values() if f), "some chain has two steps"
    assert spelling_variants(table.limit(0), 2, 10).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([("Straße ÉCOLE-école Ωμέγα x2yz",), (None,), ("",), ("yzKelvin",)], "text string")
    counts = {r["word"]: r["n"] for r in word_counts(docs, 2).collect()}
    assert counts == {"straße": 1, "École": 1, "école": 1, "yz": 2, "elvin": 1}


def _plain_kept(texts, length):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[k:k + length]) for w in split for k in range(len(w) - length + 1))
    kept = []
    for words in split:
        gone = {j for k in range(len(words) - length + 1) if seen[tuple(words[k:k + length])] > 1 for j in range(k, k + length)}
        kept.append((len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return kept


@pytest.mark.parametrize("length", [1, 9, 35])
def test_kept_words_equal_counting_all_windows(spark, length):
    rng = random.Random(length)
    shared = [[rng.choice("abcdefgh") for _ in range(rng.randint(length, 3 * length))] for _ in range(4)]
    texts = []
    for _ in range(120):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randint(0, 120))]
        for passage in rng.sample(shared, rng.randint(0, 2)):
            at, cut = rng.randint(0, len(words)), rng.randint(0, 3)
            words[at:at] = passage[cut:]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += [None, "", " \n", texts[0], "same " * 200, "nb sp   x"]
    rows = [(None if k == 3 else k // 2, t, "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string").repartition(7)
    found = Counter(tuple(r) for r in without_repeats(docs, length).collect())
    assert found == Counter((row[0], *kept) for row, kept in zip(rows, _plain_kept(texts, length)))
    assert without_repeats(docs.limit(0), length).count() == 0


def test_lengths_double_up_to_the_full_one():
    assert window_lengths(70) == [18, 35, 70] and window_lengths(5) == [5]
