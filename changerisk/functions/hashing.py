"""Seeded, repeatable pseudo-random draws as column expressions.

Every draw is a hash of a seed and the identity of the draw, so a rerun or a
retried task gives the same sample, whatever the partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)
_PRIMES = [np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def _hash(seed: int, *cols) -> Column:
    return F.xxhash64(F.lit(int(seed)), *cols)


def uniform(seed: int, *cols) -> Column:
    """A uniform double in [0, 1) from the seed and the given columns."""
    h = F.shiftright(_hash(seed, *cols), 11)  # top 53 bits, sign-extended
    return F.pmod(h, F.lit(2**53)).cast("double") / _TWO_53


def index_below(seed: int, n: str | Column, *cols) -> Column:
    """A uniform integer in [0, n) from the seed and the given columns."""
    n = F.col(n) if isinstance(n, str) else n
    return F.floor(uniform(seed, *cols) * n).cast("long")


def order_key(seed: int, *cols) -> Column:
    """A random but repeatable sort key (a 64-bit hash)."""
    return _hash(seed, *cols)


def hash_after(before: int | np.ndarray, number: int | np.ndarray) -> np.ndarray:
    """The hash of some columns and one more int, from the hash ``before`` of those columns.

    The same as ``order_key`` with that int as its last column, for use within tasks.
    """
    p1, p2, p3, p5 = _PRIMES
    h = np.atleast_1d(np.asarray(before, np.int64)).view(np.uint64) + (p5 + np.uint64(4))
    h = h ^ np.atleast_1d(np.asarray(number, np.uint32)).astype(np.uint64) * p1
    h = (h << np.uint64(23) | h >> np.uint64(41)) * p2 + p3
    h = (h ^ h >> np.uint64(33)) * p2
    h = (h ^ h >> np.uint64(29)) * p3
    return (h ^ h >> np.uint64(32)).view(np.int64)


def uniform_after(before: int | np.ndarray, number: int | np.ndarray) -> np.ndarray:
    """As ``uniform`` with one more int as its last column."""
    return (hash_after(before, number).view(np.uint64) >> np.uint64(11)) / _TWO_53
