"""Deterministic pseudo-random values derived only from a row's key and a seed.

Unlike ``rand`` and ``randomSplit``, they are stable across repartitioning, task retries and
new data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def hash_uniform(seed: int, *keys: str) -> Column:
    """Return a uniform value in [0, 1) from the top 53 bits of the hash of the seed and keys."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), *keys), 11
    ) / float(2**53)


def hash_bucket(count: int | Column, *keys: str) -> Column:
    """Hash ``keys`` to a uniformly distributed bucket index in [0, ``count``)."""
    return F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")
