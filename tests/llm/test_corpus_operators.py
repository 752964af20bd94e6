"""URL filter, shards, mixing, decontamination and near-duplicates against plain versions."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from triage.llm import simhash
from triage.llm.components import connected_components
from triage.llm.decontaminate import find_benchmark_text
from triage.llm.mixing import copies_to_keep, mix_sources, permuted, words_taken
from triage.llm.shards import Node, shard_listing, shard_of, shard_tree
from triage.llm.url_filter import SiteRule, judge_urls, mine_block_rules


def _groups(nodes, linked):
    """Smallest reachable node of each, by repeated merging."""
    root = {n: n for n in nodes}
    for a, b in linked:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_site_rules_and_mined_rules(spark):
    labelled = spark.createDataFrame(
        [(f"http://casino{i}.bad.com/win/{i}", True) for i in range(20)]
        + [(f"http://site{i}.good.com/news/{i}", False) for i in range(20)] + [(None, True), ("http://x.com", None)],
        "url string, bad boolean")
    mined = mine_block_rules(labelled, min_support=0.1, min_confidence=0.8)
    pages = spark.createDataFrame(
        [(1, "HTTP://Sub.Example.ORG/es/1?q"), (2, "http://example.org/en/12"), (3, "http://notexample.org/es/"),
         (4, None), (5, "no scheme"), (6, "http://x.net/win/7"), (7, "http://x.net/news"), (7, "http://x.net/news")],
        "page_id long, url string")
    rules = (SiteRule("org", "/", "allow"), SiteRule("example.org", "/es/", "block"), SiteRule("example.org", "/en/1", "block"))
    rows = sorted((r["page_id"], r["host"], r["path"], r["rule"] or "", r["verdict"]) for r in judge_urls(pages, rules, mined).collect())
    assert rows == [
        (1, "sub.example.org", "/es/1", "example.org/es/", "block"), (2, "example.org", "/en/12", "example.org/en/1", "block"),
        (3, "notexample.org", "/es/", "org/", "allow"), (4, "", "", "", "allow"), (5, "", "", "", "allow"),
        (6, "x.net", "/win/7", "", "block"), (7, "x.net", "/news", "", "allow"), (7, "x.net", "/news", "", "allow")]
    assert mine_block_rules(labelled.limit(0), 0.1, 0.8).count() == 0


def test_pages_are_judged_by_their_url_alone(spark):
    mined = mine_block_rules(spark.createDataFrame(
        [(f"http://a{i}.com/win", True) for i in range(9)] + [(f"http://a{i}.com/news", False) for i in range(9)],
        "url string, bad boolean"), 0.1, 0.8)
    urls = [(7, "http://x.net/win"), (7, "http://x.net/news"), (None, "http://x.net/win"), (None, None), (8, "http://x.net/win")]
    found = judge_urls(spark.createDataFrame(urls, "page_id long, url string"), (), mined).collect()
    assert Counter((r["page_id"], r["path"], r["verdict"]) for r in found) == Counter(
        [(7, "/win", "block"), (7, "/news", "allow"), (None, "/win", "block"), (None, "", "allow"), (8, "/win", "block")])


def test_shards_are_even_numbered_and_grow_into_the_new_one(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("shard"))
    docs = docs.unionByName(spark.createDataFrame([(None, None, 1), (5, "é", 1)], "doc_id long, text string, shard int"))
    rows = shard_listing(docs, 16).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 16)
        assert r["size"] == (1 if r["doc_id"] is None else 3)
    assert len(rows) == 4002 and set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) and 150 < len(s) < 350 for s in slots.values())
    assert 120 < sum(r["grown_shard"] == 16 for r in rows) < 360


def test_every_further_shard_takes_rows_into_itself_alone(spark):
    keys = spark.range(3000)
    found = {n: [r["s"] for r in keys.select(shard_of(F.col("id"), shard_tree(n)).alias("s")).collect()] for n in range(1, 41)}
    for n in range(1, 40):
        assert all(after in (before, n) for before, after in zip(found[n], found[n + 1]))
    sizes = Counter(found[40])
    assert set(sizes) == set(range(40)) and all(40 < size < 115 for size in sizes.values())
    heavier = Node("root", (Node("a", (Node("shard0", weight=3.0, shard=0), Node("shard1", shard=1))), Node("shard2", shard=2)))
    moved = keys.select(shard_of(F.col("id"), heavier).alias("now"), shard_of(F.col("id"), shard_tree(3)).alias("before")).collect()
    assert all(r["now"] in (r["before"], 0) for r in moved) and 1700 < sum(r["now"] == 0 for r in moved) < 1900


def test_mix_meets_targets_without_a_third_repeat(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("w" * rng.randint(0, 400)) or None, rng.choice(["a", "b", None, "c"])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed, pieces = mix_sources(docs, shards=4)
    taken = words_taken(placed, pieces).collect()
    sums = defaultdict(Counter)
    for r in taken:
        assert r["taken"] <= 2 * r["size"]
        sums[r["source_no"]].update(size=r["size"], taken=r["taken"])
        sums[r["source_no"]]["target"] = r["target"]
    assert len(taken) == 300 and len(sums) == 4
    total = sum(s["size"] for s in sums.values())
    assert abs(sum(s["target"] for s in sums.values()) - 1.5 * total) < 1e-3
    assert all(abs(s["taken"] - s["target"]) < 0.01 * s["target"] + 5 and s["target"] <= 2 * s["size"] for s in sums.values())
    assert words_taken(*mix_sources(docs, shards=4)).exceptAll(words_taken(placed, pieces)).count() == 0
    assert {r["copies"] for r in copies_to_keep(words_taken(placed, pieces)).collect()} <= {0, 1, 2}
    assert words_taken(*mix_sources(docs.limit(0))).count() == 0
    for n in (1, 2, 3, 7, 64, 1000):
        assert sorted(permuted(np.arange(n), n, [1, n])) == list(range(n))


def test_benchmark_text_with_other_names_and_numbers(spark):
    item = "On Monday our Alice has 5 apples and gives Bob 20 apples. How many apples are left to her Alice after 3 days?"
    other = item.replace("Alice", "Carol").replace("Bob", "Dan").replace("20", "31")
    texts = ["Intro text. " + item, other, item.upper(), other.replace("Carol after", "Eve after"),
             " ".join(item.split()[:9]), None, "", item + " " + item, "apples " * 50, item.lower().replace("20", "31")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = {r["doc_id"]: r["reworded"] for r in find_benchmark_text(docs, benchmark).collect()}
    # Document 3 gives Alice two names, but 13 tokens in a row have only one. Document 4 holds too little of the question.
    assert found == {0: False, 1: True, 2: False, 3: True, 7: False, 9: True}
    assert find_benchmark_text(docs, benchmark.limit(0)).count() == 0


def test_benchmark_names_that_open_sentences(spark):
    item = ("Alice has 5 apples and 3 pears. Alice gives 2 apples to Bob. Alice then buys 3 more pears. "
            "How many pears and apples does she have now?")
    copy = item.replace("Alice", "Carol").replace("Bob", "Dan")
    mixed = "Carol has 5 apples and 3 pears. Eve gives 2 apples to Dan. Grace then buys 3 more pears."
    clean = "Carol has a garden with apples and pears. Dan gives them water. Then both of them sit down and rest for an hour."
    docs = spark.createDataFrame(list(enumerate([item, copy, copy.replace("5", "7"), mixed, clean])), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r["doc_id"]: r["reworded"] for r in find_benchmark_text(docs, benchmark).collect()}
    assert found == {0: False, 1: True, 2: True}


def test_benchmark_text_replaced_in_part_or_without_pattern(spark):
    roles = "We put 2 red balls into each of the bags and then carry 2 bags up to the old house"
    names = "So then Alice saw Bob before Alice met Bob and our Alice told Bob that Alice owed Bob much"
    mixed = names
    for name in ("Carol", "Eve", "Grace", "Heidi"):
        mixed = mixed.replace("Alice", name, 1)
    texts = [roles.replace("2 red", "3 red").replace("2 bags", "5 bags"), roles.replace("2 red", "3 red"),
             names.replace("Alice", "Carol"), mixed]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, roles), (2, names)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_text(docs, benchmark).collect()}
    # The last text gives Alice another name each time.
    assert found == {(0, 1), (1, 1), (2, 2)}


def test_near_duplicates_equal_pairwise_comparison(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices("alpha beta gamma delta eps zeta".split(), k=60)) for _ in range(15)]
    texts = [t if rng.random() < 0.5 else t + " end" for t in base * 6] + [None, "", " ", "One two", "one  TWO"]
    docs = spark.createDataFrame([(i + 10, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs, 4, 4).collect()}
    prints = {i: int(r["fingerprint"], 16) for i, r in rows.items()}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r["component_id"] for i, r in rows.items()} == _groups(prints, linked)
    assert prints[100] == prints[101] == prints[102] == 0 and prints[103] == prints[104] != 0


@pytest.mark.parametrize("radius,shared", [(0, 1), (4, 1), (4, 2), (7, 3)])
def test_close_fingerprints_share_a_pile(radius, shared):
    rng = random.Random(3)
    masks = simhash._shared_bits(radius, shared)
    for _ in range(2000):
        differing = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(differing & mask == 0 for mask in masks)


def test_links_survive_tiles_and_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    monkeypatch.setattr(simhash, "PART_ROWS", 40)
    rng = random.Random(9)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(50)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "print long"), 4)
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = _groups(signed, [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4])
    assert {v: found.get(v, v) for v in signed} == expected
