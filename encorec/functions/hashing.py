"""Seeded, partition-independent pseudo-random keys.

A row's random position is a function of (seed, key) only, so the same seed gives the
same order however the data is split into files or partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int | str, *keys: str | Column) -> Column:
    """64-bit hash of ``seed`` and the key columns (signed bigint)."""
    return F.xxhash64(F.lit(str(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])


def hash_bucket(h: Column, bits: int) -> Column:
    """The ``bits`` leading bits of a hash as a non-negative bucket number.

    Ordering rows by (bucket, hash) is the unsigned order of the hash, so buckets are
    contiguous ranges of the random order.
    """
    return F.shiftrightunsigned(h, 64 - bits)
