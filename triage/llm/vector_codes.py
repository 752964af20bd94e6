"""Compressing vectors to one byte per part, with codebooks learnt by ball k-means in whole numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from triage.llm.tables import written

# Scaled components at or beyond this could overflow the squared distances.
LARGEST = 1 << 24
CODED_SCHEMA = "id bigint, label string, vector array<int>, code binary, error bigint"


class Compressed(NamedTuple):
    """``codes`` is a table, ``codebooks`` an array of whole numbers by part, entry and position."""

    codes: DataFrame
    codebooks: np.ndarray


def nearest_entries(points: np.ndarray, owners: np.ndarray, entries: np.ndarray,
                    radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry, of equals the first, and its squared distance to that.

    ``owners`` are the entries in whose balls the points lie, ``radii`` no less
    than the balls' radii. An entry can be nearer to a point than its owner, or
    as near, only if it lies no further from the owner than twice the point's
    distance. So a ball's neighbours are the entries within twice its radius.
    Points in its core have none within reach, and those further out, ring by
    ring, one more each.
    """
    between = np.square(entries[:, None] - entries[None]).sum(axis=2)
    order = np.argsort(between, axis=1, kind="stable")
    sorted_between = np.take_along_axis(between, order, axis=1)
    neighbours = (sorted_between <= np.square(2 * radii)[:, None]).sum(axis=1)
    best, found = np.square(points - entries[owners]).sum(axis=1), owners.copy()
    reach = np.zeros(len(points), dtype=np.int64)
    by_owner = np.argsort(owners, kind="stable")
    bounds = np.searchsorted(owners[by_owner], np.arange(len(entries) + 1))
    for ball, (start, end) in enumerate(zip(bounds, bounds[1:])):
        members = by_owner[start:end]
        reach[members] = np.searchsorted(sorted_between[ball, :neighbours[ball]], 4 * best[members], side="right")
    ringed = np.flatnonzero(reach > 1)
    ringed = ringed[np.argsort(-reach[ringed], kind="stable")]
    for rank in range(int(reach.max(initial=0))):
        ringed = ringed[:np.searchsorted(-reach[ringed], -rank, side="left")]
        candidate = order[owners[ringed], rank]
        distance = np.square(points[ringed] - entries[candidate]).sum(axis=1)
        nearer = (distance < best[ringed]) | ((distance == best[ringed]) & (candidate < found[ringed]))
        best[ringed[nearer]], found[ringed[nearer]] = distance[nearer], candidate[nearer]
    return found, best


def _parts_of(rows: pd.DataFrame, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows' vectors by row, part and position, and their codes."""
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.int64).reshape(len(rows), len(codebooks), -1)
    codes = np.frombuffer(b"".join(rows["code"]), dtype=np.uint8).reshape(len(rows), -1)
    return vectors, codes.astype(np.int64)


def _assignment(codebooks: np.ndarray, radii: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if rows.empty:
                continue
            vectors, codes = _parts_of(rows, codebooks)
            error = np.zeros(len(rows), dtype=np.int64)
            for part, (entries, radius) in enumerate(zip(codebooks, radii)):
                codes[:, part], distance = nearest_entries(vectors[:, part], codes[:, part], entries, radius)
                error += distance
            yield rows.assign(code=[code.tobytes() for code in codes.astype(np.uint8)], error=error)
    return assign


def _ball_statistics(codebooks: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Members, component sums and greatest squared distance by part and entry, one row each per batch."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if rows.empty:
                continue
            vectors, codes = _parts_of(rows, codebooks)
            for part, entries in enumerate(codebooks):
                used, member = np.unique(codes[:, part], return_inverse=True)
                sums = np.zeros((len(used), entries.shape[1]), dtype=np.int64)
                np.add.at(sums, member, vectors[:, part])
                farthest = np.zeros(len(used), dtype=np.int64)
                np.maximum.at(farthest, member, np.square(vectors[:, part] - entries[codes[:, part]]).sum(axis=1))
                yield pd.DataFrame({"part": part, "entry": used, "members": np.bincount(member),
                                    "sums": list(sums), "farthest": farthest})
    return summarise


def _moved(coded: DataFrame, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codebooks with each used entry at its members' mean, rounded down, and bounds for its ball's radius there.

    One row per part and entry reaches the driver.
    """
    statistics = coded.mapInPandas(_ball_statistics(codebooks),
                                   "part int, entry int, members bigint, sums array<bigint>, farthest bigint")
    balls = (statistics.groupBy("part", "entry")
             .agg(F.sum("members").alias("members"), F.max("farthest").alias("farthest"),
                  F.array(*[F.sum(F.col("sums")[k]) for k in range(codebooks.shape[2])]).alias("sums"))).collect()
    moved, radii = codebooks.copy(), np.zeros(codebooks.shape[:2])
    for ball in balls:
        place = ball["part"], ball["entry"]
        moved[place] = np.array(ball["sums"], dtype=np.int64) // ball["members"]
        shift = np.sqrt(np.square(moved[place] - codebooks[place]).sum())
        radii[place] = np.sqrt(ball["farthest"]) + shift + 1
    return moved, radii


def _is_codable(vector: Column, width: int) -> Column:
    return (F.size(vector) == width) & F.forall(vector, lambda x: F.abs(x) < LARGEST)


def compress_vectors(vectors: DataFrame, parts: int, entries: int, rounds: int, scale: int, key: str = "vec_id",
                     vector: str = "embedding", label: str = "label") -> Compressed:
    """Code each vector by the nearest codebook entry of each of its equal parts.

    Components are scaled and rounded down to whole numbers. The codebooks begin
    as the parts of the vectors with the smallest keys, repeated keys included,
    and are improved in ``rounds`` rounds of k-means. ``codes`` holds ``id, label, code``, with one byte
    per part, and ``error``, the squared distance to the coded vector.

    Vectors that are null or hold a null or a component that is not finite are
    left out. Those of another length than most, or with components of
    2**24 or more after scaling, stay with null for code and error.
    """
    if entries > 256:
        raise ValueError("a code byte tells at most 256 entries apart")
    raw = F.col(vector)
    whole = F.transform(raw, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))),
                                                         F.lit(-float(LARGEST)))).cast("int"))
    finite = F.forall(raw, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.where(raw.isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), whole.alias("vector"))
    commonest = kept.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = commonest["width"] if commonest else 0
    if width % parts:
        raise ValueError(f"vectors of length {width} cannot be cut into {parts} equal parts")
    codable = F.col("vector").isNotNull() & _is_codable(F.col("vector"), width)
    seeds = kept.where(codable).orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    codebooks = np.array([row["vector"] for row in seeds], dtype=np.int64).reshape(len(seeds), parts, width // parts)
    codebooks = codebooks.transpose(1, 0, 2)
    # At first all parts lie in one ball around the first entry.
    coded = kept.where(codable).select("*", F.lit(bytes(parts)).alias("code"), F.lit(0).cast("long").alias("error"))
    radii = np.full(codebooks.shape[:2], np.inf)
    if seeds:
        for _ in range(rounds):
            coded = written(coded.mapInPandas(_assignment(codebooks, radii), CODED_SCHEMA), "vector-codes")
            codebooks, radii = _moved(coded, codebooks)
        coded = written(coded.mapInPandas(_assignment(codebooks, radii), CODED_SCHEMA), "vector-codes")
    uncoded = kept.where(~codable).select("id", "label", F.lit(None).cast("binary").alias("code"),
                                          F.lit(None).cast("long").alias("error"))
    return Compressed(coded.select("id", "label", "code", "error").unionByName(uncoded), codebooks)
