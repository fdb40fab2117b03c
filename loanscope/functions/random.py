"""Seeded pseudo-random draws that depend only on the seed and the row.

A draw is a hash of the seed and some key columns, so it is the same
however the data is partitioned or re-executed after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def seeded_hash(seed: int, *keys: Column) -> Column:
    """A 64-bit hash of the seed and the keys."""
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), *keys)


def seeded_uniform(seed: int, *keys: Column) -> Column:
    """A draw in [0, 1) from the top 53 bits of the seeded hash."""
    bits = F.shiftrightunsigned(seeded_hash(seed, *keys), 11)
    return bits.cast("double") / F.lit(_TWO_POW_53)
