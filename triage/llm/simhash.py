"""Near-duplicate texts by SimHash fingerprints compared exactly, tile against tile."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from triage.llm.columns import text_or_empty
from triage.llm.components import connected_components
from triage.session import shared_dir

HASH_SEED = 42
# Rows compared at once by one exclusive-or; a tile pair takes 8 MB.
TILE = 1024
# Fingerprints of one pile that a task compares; more are split into parts.
PART_ROWS = 16_384
# Fingerprints that one unit of work takes on average, from many small piles.
UNIT_ROWS = 65_536
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Each bit is set if over half of the shingles' hashes have it; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    n = len(words) - shingle_words + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + shingle_words - 1]
        hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in
                           map(b" ".join, zip(*(part[k:] for k in range(shingle_words))))], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a non-null text as a signed 64-bit number."""
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).astype(np.int64))

    return F.pandas_udf(of_batches, "bigint")(text.cast("binary"))


def _close(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Tile pairs of two arrays sorted by population count, each with its matrix of close fingerprints.

    Bits set in one fingerprint and not in the other number at least the
    difference of their counts, so tiles further apart than the radius are skipped.
    """
    count_a, count_b = np.bitwise_count(a).astype(np.int16), np.bitwise_count(b).astype(np.int16)
    for i in range(0, len(a), TILE):
        low, high = count_a[i] - radius, count_a[min(i + TILE, len(a)) - 1] + radius
        for j in range(i if a is b else 0, len(b), TILE):
            if count_b[j] > high:
                break
            if count_b[min(j + TILE, len(b)) - 1] < low:
                continue
            near = np.bitwise_count(a[i:i + TILE, None] ^ b[None, j:j + TILE]) <= radius
            if near.any():
                yield i, j, near


def tile_links(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever lies within the radius: at most one per row and tile pair.

    In each tile pair the close fingerprints form groups. A group's members are
    tied to one of them instead of to each other.
    """
    a = a[np.argsort(np.bitwise_count(a), kind="stable")]
    b = a if b is None else b[np.argsort(np.bitwise_count(b), kind="stable")]
    for i, j, near in _close(a, b, radius):
        rows, columns = np.nonzero(near.any(axis=1))[0], np.nonzero(near.any(axis=0))[0]
        near = near[np.ix_(rows, columns)]
        own, other = np.arange(len(rows)), None
        while True:
            other = np.where(near, own[:, None], len(rows)).min(axis=0)
            lower = np.where(near, other[None, :], len(rows)).min(axis=1)
            if (lower == own).all():
                break
            own = lower
        tile_a, tile_b = a[i + rows], b[j + columns]
        for members, group in ((tile_a, own), (tile_b, other)):
            linked = members != tile_a[group]
            yield members[linked], tile_a[group][linked]


def _shared_bits(radius: int, shared: int) -> list[int]:
    """Bit masks of which two fingerprints within ``radius`` bits agree on at least one.

    The 64 bits are cut into ``radius + shared`` bands. Differing bits spoil at
    most ``radius`` of them, so some ``shared`` bands are equal; each mask holds one choice.
    """
    bands = radius + shared
    if radius < 0 or shared < 1 or bands > 64:
        raise ValueError("the radius and the shared bands must fit into 64 bits")
    cuts = [64 * k // bands for k in range(bands + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [sum(chosen) - (1 << 64 if sum(chosen) >> 63 else 0) for chosen in combinations(masks, shared)]


def near_links(prints: DataFrame, radius: int, shared: int = 2) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect all within ``radius`` bits.

    ``prints`` has one distinct bigint column. Two close fingerprints agree on
    ``shared`` bands of bits, so those with equal bands form a pile, which is
    compared exactly. With two shared bands and a radius of 4 there are 15 piles
    for each fingerprint, keyed by 20 bits or more, which stay small as rows
    grow. A pile too large for one task is dealt into parts, and each pair of
    parts is one unit of work.
    """
    column = prints.columns[0]
    # Piles that fall together by their hash only add comparisons.
    piles = [F.xxhash64(F.lit(k), F.col(column).bitwiseAND(F.lit(mask).cast("bigint")))
             for k, mask in enumerate(_shared_bits(radius, shared))]
    units = -(-prints.count() * len(piles) // UNIT_ROWS) or 1
    banded = prints.select(F.col(column).alias("print"), F.explode(F.array(*piles)).alias("pile"))
    sizes = (banded.groupBy("pile").agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
             .select("pile", F.ceil(F.col("rows") / PART_ROWS).cast("int").alias("parts")))
    dealt = (banded.join(sizes, "pile")
             .withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
             .select("print", "pile", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with"))
             .select("print", "pile", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"),
                     (F.col("part") > F.col("with")).alias("upper")))

    def compare(unit: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.uint64), np.empty(0, np.uint64))]
        unit = unit.sort_values("pile")
        ends = np.flatnonzero(np.diff(unit["pile"].to_numpy())) + 1
        values, upper = unit["print"].to_numpy().astype(np.uint64), unit["upper"].to_numpy()
        across = unit["low"].iat[0] != unit["high"].iat[0]
        for start, end in zip([0, *ends], [*ends, len(unit)]):
            if end - start > 1:
                pile, side = values[start:end], upper[start:end]
                found += tile_links(pile[~side], pile[side], radius) if across else tile_links(pile, None, radius)
        a, b = map(np.concatenate, zip(*found))
        return pd.DataFrame({"a": a.astype(np.int64), "b": b.astype(np.int64)}).drop_duplicates()

    # Small piles share a unit of work, which spares starting one for each.
    return (dealt.groupBy(F.pmod("pile", F.lit(units)).alias("unit"), "low", "high")
            .applyInPandas(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: its ``fingerprint`` and ``component_id``.

    A component holds the documents whose fingerprints are connected by steps
    of at most ``radius`` differing bits, and is named by its smallest key.
    Texts without words, null ones included, have the fingerprint zero and
    link like any other. A null key is kept and names no component unless all
    keys of the component are null.
    """
    shared_dir(docs.sparkSession)
    printed = docs.select(F.col(key), fingerprints(text_or_empty(text), shingle_words).alias("print")).checkpoint()
    distinct = printed.groupBy("print").agg(F.min(key).alias("least")).checkpoint()
    roots = connected_components(near_links(distinct.select("print"), radius))
    rooted = (distinct.join(roots, F.col("print") == F.col("node"), "left")
              .select("print", "least", F.coalesce("root", "print").alias("root")))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = rooted.join(named, "root").select(F.col("print").alias("of"), "component_id")
    return (printed.join(labels, F.col("print") == F.col("of"))
            .select(key, F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))
