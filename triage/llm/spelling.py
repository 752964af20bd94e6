"""Grouping spelling variants: words one letter apart, found through pairs of trie nodes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from triage.llm.columns import text_or_empty
from triage.llm.tables import written

# Letters of words whose A-Z are lower-cased.
LETTERS = "[a-zÀ-ÿ]"
MODULUS = (1 << 61) - 1
FORWARD, REVERSED = 0x1F0A6D2C4B5E9731, 0x0B8F3C5D7E912A64
SLOTS_AT_ONCE = 500_000


def word_counts(docs: DataFrame, least_letters: int, text: str = "text", key: str = "doc_id",
                edit: Callable[[str, str], str] | None = None) -> DataFrame:
    """``word, n``: how often each word of ``least_letters`` letters or more occurs in whole texts.

    Words are runs of Latin letters, with only A-Z lower-cased. Null texts have none.
    ``edit(key, text)`` may change each lower-cased text before its words are counted; a
    Python function over the texts beforehand would take a second worker for every task.
    """
    runs = re.compile(LETTERS + "{%d,}" % least_letters)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            totals: Counter[str] = Counter()
            for number, content in zip(rows["key"], rows["content"]):
                # Lower-casing bytes leaves letters beyond ASCII alone.
                lowered = content.lower().decode("utf-8", "replace")
                totals.update(runs.findall(edit(number or "", lowered) if edit else lowered))
            yield pd.DataFrame({"word": pd.Series(list(totals), dtype=object),
                                "n": np.fromiter(totals.values(), np.int64, len(totals))})

    named = F.col(key).cast("string") if edit else F.lit(None).cast("string")
    return (docs.select(named.alias("key"), text_or_empty(text).cast("binary").alias("content"))
            .mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")))


def node_numbers(letters: np.ndarray, step: int) -> list[int]:
    """The numbers of the trie nodes passed on the way down ``letters``, the root's 0 first.

    A node's number follows from its parent's and the letter between them, so
    equal paths have equal numbers in every task.
    """
    numbers, node = [0], 0
    for letter in letters.tolist():
        node = (node * step + letter + 1) % MODULUS
        numbers.append(node)
    return numbers


def trie_slots(words: DataFrame) -> DataFrame:
    """The places in each word where a letter may be missing or differ: ``id, before, after, gap, first``.

    ``before`` is the node of the forward trie that the letters up to the place
    lead to, ``after`` that of the reversed trie for the letters behind it.
    Between them lies one letter, or none in a ``gap``. ``first`` marks the first of
    equal letters in a row, as leaving out any of these gives the same word.
    """
    def table(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        columns = map(np.concatenate, zip(*found))
        return pd.DataFrame(dict(zip(("id", "before", "after", "gap", "first"), columns)))

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found, size = [], 0
            for number, word in zip(rows["id"], rows["word"]):
                letters = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
                down, up = node_numbers(letters, FORWARD), node_numbers(letters[::-1], REVERSED)[::-1]
                gap = np.arange(2 * len(letters) + 1) >= len(letters)
                first = np.append(np.diff(letters, prepend=-1) != 0, np.zeros(len(down), dtype=bool))
                found.append((np.full(len(gap), number), np.append(down[:-1], down), np.append(up[1:], up), gap, first))
                size += len(gap)
                if size > SLOTS_AT_ONCE:
                    yield table(found)
                    found, size = [], 0
            if found:
                yield table(found)

    return (words.select("id", "word")
            .mapInPandas(slots, "id bigint, before bigint, after bigint, gap boolean, first boolean"))


def near_words(words: DataFrame) -> DataFrame:
    """``id, other`` in both directions for words that differ by one inserted, deleted or replaced letter.

    Words that share a pair of nodes around one letter differ in that letter
    alone, so no more share a pair than there are letters.
    """
    slots = written(trie_slots(words), "trie-slots")
    skipped = slots.where(~F.col("gap"))
    other = slots.select(F.col("id").alias("other"), "before", "after", F.col("gap").alias("inserted"))
    pairs = skipped.join(other, ["before", "after"]).where("id != other and (first or not inserted)")
    # Replaced letters are met from both sides, inserted ones only from the longer word.
    back = F.struct(F.col("other").alias("id"), F.col("id").alias("other"))
    return pairs.select(F.inline(F.when(F.col("inserted"), F.array(F.struct("id", "other"), back))
                                 .otherwise(F.array(F.struct("id", "other")))))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``id, root`` for each row of ``id, form``: the last word reached from form to form.

    Every round doubles the steps taken, so their number grows with the logarithm of the longest chain.
    """
    reached = forms.select("id", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("id").alias("root"), F.col("root").alias("next"))
        reached = written(reached.join(onward, "root", "left")
                          .select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                          "word-forms")
        if reached.where("moved").isEmpty():
            return reached.select("id", "root")
        reached = reached.select("id", "root")


def spelling_variants(counts: DataFrame, least_count: int, times_as_frequent: int) -> DataFrame:
    """One row per word of ``counts`` (``word, n``) with at least ``least_count`` occurrences.

    ``n_near`` counts the words one letter away. The most frequent of these,
    of equals the first in code-point order, is the word's ``form`` if it occurs
    ``times_as_frequent`` as often or more; ``form_n`` is its count. ``root`` is the last word
    reached from form to form, or the word itself. Without words the result is empty.
    """
    if times_as_frequent <= 1:
        raise ValueError("a form must be more frequent than its word, or chains of forms may not end")
    words = written(counts.where((F.col("n") >= least_count) & F.col("word").isNotNull())
                    .select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    other = words.select(F.col("id").alias("other"), F.col("word").alias("other_word"), F.col("n").alias("other_n"))
    # Numbers of different nodes may agree by chance; the words themselves decide.
    near = (near_words(words).join(other, "other").join(words, "id")
            .where(F.levenshtein("word", "other_word", 1) == 1))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other_word", "other"))
    judged = near.groupBy("id", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= times_as_frequent * F.col("n")
    judged = written(judged.select("id", "n_near", F.when(is_form, F.col("best")).alias("form"))
                     .select("id", "n_near", F.col("form.other").alias("form"), F.col("form.other_word").alias("form_word"),
                             (-F.col("form.rank")).alias("form_n")), "near-words")
    roots = (follow_forms(judged.where("form is not null")).join(other, F.col("root") == F.col("other"))
             .select("id", F.col("other_word").alias("root")))
    return (words.join(judged, "id", "left").join(roots, "id", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
