"""Mixing sources to target weights from fixed-length blocks of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from triage.llm.columns import text_or_empty, unit_interval, with_running_total, words_of
from triage.session import shared_dir

WEIGHT_CYCLE = (3, 1, 2)
SLOTS_AT_ONCE = 65_536
FEISTEL_ROUNDS = 6

SLOT_SCHEMA = "source_no int, shard int, slot bigint, block bigint, share double"


def permuted(index: np.ndarray, n: int, seed: list[int]) -> np.ndarray:
    """Where a pseudorandom permutation of 0..n-1 sends each index.

    A keyed Feistel network permutes the next even power of two. Results
    beyond n are sent through it again until they fall inside, so any part of
    the permutation can be worked out on its own.
    """
    half = max(1, (int(n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(seed).integers(1, 1 << 63, size=FEISTEL_ROUNDS, dtype=np.uint64)

    def shuffle(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for key in keys:
            mixed = (right ^ key) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << np.uint64(half)) | right

    out = shuffle(index.astype(np.uint64))
    while (outside := out >= n).any():
        out[outside] = shuffle(out[outside])
    return out.astype(np.int64)


def source_targets(sizes: DataFrame, total_share: float, most_repeats: float) -> DataFrame:
    """Per source: ``source_no, source_size, weight`` and the words the mix should take from it.

    ``sizes`` has a row per document with ``source`` and ``size``. Sources in
    code-point order, null last, weigh 3, 1, 2 and so on in turn. They share
    ``total_share`` times all words by weight, but none takes more than
    ``most_repeats`` times its own; what it can't take goes to the others by
    weight. Sorted by how soon they fill, all sources before the first that can
    take its share of the rest are full, which settles them in one pass.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = (by_source.withColumn("source_no", F.row_number().over(every) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHT_CYCLE)),
                                                  F.col("source_no") % len(WEIGHT_CYCLE) + 1).cast("double"))
               .withColumn("most", most_repeats * F.col("source_size")))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (total_share * F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    return (weighed.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(whole))
            .select("source", "source_no", "source_size", "weight",
                    F.least("most", F.col("level") * F.col("weight")).alias("target")))


def draw_slots(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """The mix as a list of slots: each takes one block, or ``share`` of it.

    A source fills as many slots as its target holds blocks, the last one in
    part. How many fall into each output shard is a multinomial draw, so every
    shard gets its own counts while the source's total stays on target. Slot i of a source reads
    the block that the permutation of its current pass over the source names,
    so no block comes a third time before all have come twice.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                filled = row.target * row.blocks / row.source_size
                counts = np.random.default_rng([seed, row.source_no]).multinomial(int(np.ceil(filled)), [1 / shards] * shards)
                yield pd.DataFrame({"source_no": row.source_no, "blocks": row.blocks, "filled": filled,
                                    "shard": range(shards), "first": np.cumsum(counts) - counts, "n": counts})

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                for start in range(row.first, row.first + row.n, SLOTS_AT_ONCE):
                    slot = np.arange(start, min(start + SLOTS_AT_ONCE, row.first + row.n))
                    block = np.empty_like(slot)
                    for turn in np.unique(slot // row.blocks):
                        own = slot // row.blocks == turn
                        block[own] = permuted(slot[own] % row.blocks, row.blocks, [seed, row.source_no, int(turn)])
                    yield pd.DataFrame({"source_no": row.source_no, "shard": row.shard, "slot": slot, "block": block,
                                        "share": np.minimum(1.0, row.filled - slot)})

    counts = (sources.where("source_size > 0").select("source_no", "source_size", "blocks", "target")
              .mapInPandas(count, "source_no int, blocks bigint, filled double, shard int, first bigint, n bigint"))
    return counts.where("n > 0").repartition(shards, "shard").mapInPandas(fill, SLOT_SCHEMA)


def mix_sources(docs: DataFrame, block_words: int = 64, shards: int = 256, total_share: float = 1.5,
                most_repeats: float = 2.0, seed: int = 7, key: str = "doc_id", source: str = "source",
                text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The mix of all documents, as ``(placed, pieces)``.

    ``placed`` has a row per document: its key, ``size`` in words, its source's
    ``source_no, source_size, target``, and ``start``, its place in the
    source's stream of words. ``pieces`` lists what the mix reads: output
    ``shard`` and ``slot``, ``source_no``, and the document, by ``start``, with
    the ``first`` word and the number of ``words`` to take from it.

    A source's documents are laid end to end in hashed order and cut into the
    fewest blocks of at most ``block_words`` words; their lengths differ by one
    word at most, so that none is a stump. Documents without words, null texts
    included, have no pieces. Null sources form one source.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select(F.col(key), F.col(source).alias("source"),
                        F.size(words_of(text_or_empty(text))).cast("long").alias("size")).checkpoint()
    sources = (source_targets(sizes, total_share, most_repeats)
               .withColumn("blocks", F.ceil(F.col("source_size") / block_words).cast("long")).checkpoint())
    numbered = sources.select(F.col("source").alias("__source"), "source_no", "source_size", "blocks", "target")
    placed = (with_running_total(sizes, "source", [key, "size"], "size", "start")
              .join(numbered, F.col("source").eqNullSafe(F.col("__source")))
              .select(key, "size", "source_no", "source_size", "blocks", "target", "start").checkpoint())

    return placed, _pieces(placed, draw_slots(sources, shards, seed))


def _pieces(placed: DataFrame, slots: DataFrame) -> DataFrame:
    """Join each slot with the parts of documents that make up its block."""
    # A source's first ``longer`` blocks hold one word more than the others.
    spans = (placed.where("size > 0")
             .withColumns({"length": F.expr("source_size div blocks"), "longer": F.expr("source_size % blocks")})
             .withColumn("block", F.explode(F.sequence(_block_at(F.col("start")),
                                                       _block_at(F.col("start") + F.col("size") - 1))))
             .withColumn("block_start", F.col("block") * F.col("length") + F.least("block", "longer"))
             .withColumn("block_words", F.col("length") + (F.col("block") < F.col("longer")).cast("long"))
             .select("source_no", "block", "start", "block_start", "block_words",
                     F.greatest("start", "block_start").alias("from"),
                     F.least(F.col("start") + F.col("size"), F.col("block_start") + F.col("block_words")).alias("to")))
    upto = F.least(F.col("to"), F.col("block_start") + F.round(F.col("share") * F.col("block_words")).cast("long"))
    # Spark can't tell how many slots a few counts become and would broadcast them.
    return (spans.join(slots.hint("merge"), ["source_no", "block"])
            .select("shard", "slot", "source_no", "start", (F.col("from") - F.col("start")).alias("first"),
                    (upto - F.col("from")).alias("words"))
            .where("words > 0"))


def _block_at(word: Column) -> Column:
    """The block that holds a word of a source's stream."""
    length, longer = F.col("length"), F.col("longer")
    in_longer = longer * (length + 1)
    return F.when(word < in_longer, F.call_function("div", word, length + 1)).otherwise(
        longer + F.call_function("div", word - in_longer, length))


def words_taken(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """``placed`` with ``taken``: the words the mix reads from each document, repeats counted."""
    sums = (pieces.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
            .select(F.col("source_no").alias("__no"), F.col("start").alias("__start"), "taken"))
    # An empty document starts where the next one does, so it must not match.
    return (placed.join(sums, (F.col("source_no") == F.col("__no")) & (F.col("start") == F.col("__start"))
                        & (F.col("size") > 0), "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0).cast("long"))).drop("__no", "__start"))


def copies_to_keep(taken: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, copies``: how often to repeat whole documents to follow the mix.

    That is the words taken over the document's size, rounded up or down by a
    draw from the key, up as often as the remainder says. Sources so keep their
    share of words while texts stay whole. Rows that repeat a key count as one
    document; documents without words get no copy.
    """
    times = F.sum("taken") / F.sum("size")
    return (taken.where("size > 0").groupBy(key).agg(times.alias("times"))
            .select(key, F.floor(F.col("times") + unit_interval(F.col(key), F.lit("copies"))).cast("int").alias("copies")))
