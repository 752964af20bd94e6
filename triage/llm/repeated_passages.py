"""Removing passages that occur more than once, found by windows that double in length."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_128_digest

from triage.llm.columns import text_or_empty

# Shorter windows recur by chance too often to rule much out.
SHORTEST = 16
BYTES_AT_ONCE = 1 << 21
ODD = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(31)


def window_lengths(length: int) -> list[int]:
    """``length`` and its halves, rounded up, down to the shortest of use; shortest first."""
    lengths = [length]
    while (half := -(-lengths[-1] // 2)) >= SHORTEST:
        lengths.append(half)
    return lengths[::-1]


def windows(hashes: np.ndarray, length: int, have: int = 1) -> np.ndarray:
    """Hashes of all runs of ``length`` words from those of ``have`` words.

    Each is made from those of its two halves, which may overlap.
    """
    if length == have:
        return hashes
    half = -(-length // 2)
    halves = windows(hashes, half, have)
    joined = halves[:len(halves) - length + half] * ODD
    joined += halves[length - half:]
    joined ^= joined >> SHIFT
    joined *= ODD
    joined ^= joined >> SHIFT
    return joined


def sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or greatest of each ``width`` values in a row, from spans that double."""
    size, places = 1, len(values) - width + 1
    while 2 * size <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[:places], values[width - size:])


class Passage:
    """Some documents' words in a row, and the full windows in them that may occur elsewhere.

    A shorter window stands for all full ones in which its hash is the smallest.
    Equal windows have equal ones there, so where that was found once, so was the full window.
    """

    def __init__(self, texts: list[list[bytes]], lengths: list[int]):
        sizes = np.array([len(words) for words in texts])
        self.lengths, self.ends = lengths, np.cumsum(sizes)
        self.starts = self.ends - sizes
        digests = b"".join(map(xxh3_128_digest, (word for words in texts for word in words)))
        self.words = np.frombuffer(digests, dtype="<u8").reshape(-1, 2).T
        self.hashes, self.have = np.ascontiguousarray(self.words[0]), 1
        to_end = np.repeat(self.ends, sizes) - np.arange(sizes.sum())
        self.candidates = to_end[:max(len(to_end) - lengths[-1] + 1, 0)] >= lengths[-1]

    def _grown(self, length: int) -> tuple[np.ndarray, int]:
        """Hashes of all windows of ``length``, and how many of them a full window holds."""
        self.hashes, self.have = windows(self.hashes, length, self.have), length
        return self.hashes, self.lengths[-1] - length + 1

    def drop_single(self, length: int, single: list[np.ndarray | None]) -> None:
        """Rule out the full windows for which a window of this length stands that was found once."""
        hashes, places = self._grown(length)
        others = hashes.copy()
        for start, positions in zip(self.starts, single):
            if positions is not None:
                others[start + positions] = np.iinfo(np.uint64).max
        self.candidates &= sliding(np.minimum, hashes, places) == sliding(np.minimum, others, places)

    def places(self, length: int) -> np.ndarray:
        """Where the windows of this length begin that stand for a candidate."""
        hashes, places = self._grown(length)
        least = np.where(self.candidates, sliding(np.minimum, hashes, places), 0)
        around = np.zeros(places - 1, dtype=np.uint64)
        covered = sliding(np.maximum, np.concatenate([around, self.candidates, around]), places) > 0
        return np.flatnonzero(covered & (sliding(np.maximum, np.concatenate([around, least, around]), places) == hashes))

    def checks(self, places: np.ndarray) -> np.ndarray:
        """A second hash of the full windows at ``places``."""
        return windows(np.ascontiguousarray(self.words[1]), self.lengths[-1])[places]

    def kept(self) -> np.ndarray:
        """Which words lie in no candidate."""
        change = np.zeros(self.words.shape[1] + 1, dtype=np.int64)
        first = np.flatnonzero(self.candidates)
        change[first] += 1
        change[first + self.lengths[-1]] -= 1
        return np.cumsum(change[:-1]) == 0


def _passages(batches: Iterator[pd.DataFrame], lengths: list[int],
              known: int) -> Iterator[tuple[pd.DataFrame, list[list[bytes]], Passage | None]]:
    """Some rows at a time with their words, judged by what is known of the shorter lengths.

    The passage is None where no text is long enough to hold a full window.
    """
    for batch in batches:
        for _, rows in batch.groupby(batch["content"].map(len).cumsum() // BYTES_AT_ONCE):
            words = [content.split() for content in rows["content"]]
            passage = None
            if max(map(len, words)) >= lengths[-1]:
                passage = Passage(words, lengths)
                for length in lengths[:known]:
                    passage.drop_single(length, list(rows[f"single_{length}"]))
            yield rows, words, passage


def _candidate_places(lengths: list[int], known: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Lists where the windows of the next length begin that stand for a candidate."""
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, _, passage in _passages(batches, lengths, known):
            if passage is None:
                continue
            at = passage.places(lengths[known])
            row = np.searchsorted(passage.ends, at, side="right")
            # Shorter windows only rule out; two that agree by chance do no harm there.
            check = passage.checks(at) if known == len(lengths) - 1 else np.zeros(len(at), dtype=np.uint64)
            yield pd.DataFrame({"doc": rows["doc"].to_numpy()[row], "copy": rows["copy"].to_numpy()[row],
                                "position": (at - passage.starts[row]).astype(np.int32),
                                "hash": passage.hashes[at].astype(np.int64), "check": check.astype(np.int64)})
    return places


def without_repeats(docs: DataFrame, length: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word inside a run of ``length`` words that also begins anywhere else in ``docs``.

    One row per document: its key, ``n_words``, ``n_removed`` and ``kept``, the other words
    joined by one space. Runs are judged on the texts as given, and no copy is
    spared. Keys are whole numbers. A null text has no words. Rows that repeat a
    key are judged each by its own text, and equal rows remove each other's words.

    Windows are first compared at a fraction of the length. Those with a part that
    stands alone are out, and the rest are compared at twice that length, until the
    full one. Each comparison counts hashes and lists only the places of those found once,
    so a passage shared by many documents is added up before it is shuffled.
    """
    lengths = window_lengths(length)
    content = text_or_empty(text)
    # Keys pass through Python as text, which keeps large ones exact beside nulls.
    rows = docs.select(F.col(key).cast("string").alias("key"), content.cast("binary").alias("content"),
                       F.coalesce(F.col(key).cast("long"), F.xxhash64(content)).alias("doc"),
                       F.hash(content).alias("copy"))
    # Every step reads the same columns, so that the texts are shuffled once for all.
    for known, length in enumerate(lengths):
        places = rows.mapInPandas(_candidate_places(lengths, known),
                                  "doc bigint, copy int, position int, hash bigint, check bigint")
        # Where a hash was found once, each minimum is that place's own value.
        single = (places.groupBy("hash", "check")
                  .agg(F.count("*").alias("places"), F.min("doc").alias("doc"), F.min("copy").alias("copy"),
                       F.min("position").alias("position"))
                  .where("places = 1").groupBy("doc", "copy").agg(F.collect_list("position").alias(f"single_{length}")))
        rows = rows.join(single.hint("shuffle_hash"), ["doc", "copy"], "left")

    def removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, texts, passage in _passages(batches, lengths, len(lengths)):
            kept = texts
            if passage is not None:
                stays = passage.kept()
                kept = [list(compress(words, stays[start:end]))
                        for words, start, end in zip(texts, passage.starts, passage.ends)]
            sizes = np.array([[len(words), len(words) - len(rest)] for words, rest in zip(texts, kept)])
            yield pd.DataFrame({"key": part["key"].to_numpy(dtype=object), "n_words": sizes[:, 0], "n_removed": sizes[:, 1],
                                "kept": [b" ".join(words) for words in kept]})

    return (rows.mapInPandas(removed, "key string, n_words bigint, n_removed bigint, kept binary")
            .select(F.col("key").cast("long").alias(key), "n_words", "n_removed", F.decode("kept", "UTF-8").alias("kept")))
