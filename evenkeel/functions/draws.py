"""Deterministic pseudorandom numbers derived from row values, so task retries produce the same results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def seeded_hash(seed: int | str, *columns: Column | str) -> Column:
    """Return a 64-bit hash of the columns. Different seeds give independent hashes."""
    return F.xxhash64(F.lit(str(seed)), *columns)


def uniform(seed: int | str, *columns: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1). Unlike ``rand(seed)``, it is independent of partitioning."""
    return F.shiftrightunsigned(
        seeded_hash(seed, *columns), 64 - _MANTISSA_BITS
    ) / float(2**_MANTISSA_BITS)
