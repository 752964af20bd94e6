"""Keyed pseudo-random draws.

A draw is a pure function of (seed, salt, key): the first 8 hex digits of
MD5("<seed>:<salt>:<key>") read as an unsigned 32-bit integer ``h``, and
``u = h / 2^32``. Unlike ``rand`` or ``randomSplit`` it does not depend on
partitioning or row order, so splits and synthetic tables are reproducible
on any cluster, and a row's copies always land on the same side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

TWO_POW_32 = float(2 ** 32)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_hash(key: Column | str, salt: str, seed: int = 42) -> Column:
    """Unsigned 32-bit integer from the first 8 hex digits of MD5('<seed>:<salt>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def keyed_uniform(key: Column | str, salt: str, seed: int = 42) -> Column:
    """Uniform draw in [0, 1) from ``keyed_hash``."""
    return keyed_hash(key, salt, seed) / F.lit(TWO_POW_32)


def pick_by_uniform(u: Column, values: Sequence[str], weights: Sequence[float]) -> Column:
    """The first value whose cumulative weight exceeds ``u``.

    Values with zero weight are never chosen. If rounding leaves ``u`` above
    the total, the last value with positive weight is used.
    """
    expr = None
    cumulative = 0.0
    last_positive = None
    for value, weight in zip(values, weights):
        if weight <= 0:
            continue
        cumulative += weight
        last_positive = value
        cond = u < F.lit(cumulative)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(None).cast("string")
    return expr.otherwise(F.lit(last_positive))
