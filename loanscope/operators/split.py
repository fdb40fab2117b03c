"""Seeded train/test splits that keep class shares.

Draws come from a hash of the seed and each row's key, so a row's side does
not depend on partitioning or re-execution. The exact split needs one hash per
class: the largest that still belongs to the class's quota. Counts by leading bits
of the hash narrow it down until few rows are left to look at, so the rows
themselves are never sorted or moved.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.random import seeded_hash, seeded_uniform

# Leading bits of the hash that one count tells apart, and rows that may be left in the end.
STEP_BITS = 12
FEW_ROWS = 4096


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Row count per class, collected (one row per class)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def holdout_quotas(counts: dict[int, int], test_size: float | Fraction) -> dict[int, int]:
    """Exact per-class test counts summing to ceil(test_size * n).

    Each class gets floor(test_size * n_c); the remaining rows go one each
    to the classes with the largest fractional parts, ties to the smaller
    class value. Arithmetic is exact on the decimal value of test_size.
    """
    share = test_size if isinstance(test_size, Fraction) else Fraction(str(test_size))
    total = math.ceil(share * sum(counts.values()))
    base = {c: math.floor(share * n) for c, n in counts.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(share * counts[c] - base[c]), c))
    for c in order[:left]:
        base[c] += 1
    return base


def _any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def quota_boundaries(df: DataFrame, key: str, label: str, seed: int, quotas: dict[int, int]) -> dict[int, tuple[int, int]]:
    """For every class with a quota, hash and key of the quota's last row by seeded hash, then key."""
    rows = df.select(F.col(label).alias("c"), seeded_hash(seed, F.col(key)).alias("h"), F.col(key).cast("bigint").alias("k"))
    # Of each class: the leading bits of its boundary known so far, and its place among the rows that share them.
    place = {c: (0, q) for c, q in quotas.items() if q}
    bits, left = 0, FEW_ROWS + 1
    while place and left > FEW_ROWS and bits + STEP_BITS <= 64:
        inside = rows if not bits else rows.where(_any_of(
            [(F.col("c") == c) & (F.shiftright("h", 64 - bits) == head) for c, (head, _) in place.items()]))
        bits += STEP_BITS
        counts = sorted(inside.where(F.col("c").isin(list(place))).groupBy("c", F.shiftright("h", 64 - bits).alias("head"))
                        .count().collect())
        left = 0
        for c, (_, rank) in place.items():
            for _, head, n in (r for r in counts if r["c"] == c):
                if rank <= n:
                    place[c], left = (head, rank), max(left, n)
                    break
                rank -= n
    near = rows.where(_any_of([(F.col("c") == c) & (F.shiftright("h", 64 - bits) == head) for c, (head, _) in place.items()]))
    found = sorted((r["c"], r["h"], r["k"]) for r in near.collect()) if place else []
    return {c: [r[1:] for r in found if r[0] == c][rank - 1] for c, (_, rank) in place.items()}


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.3,
                     seed: int = 123, counts: dict[int, int] | None = None) -> DataFrame:
    """Add ``split`` ('train'/'test') with exact per-class test quotas.

    ``df`` is read a few times to find the quotas' boundaries; write or checkpoint
    it first if it is costly. The split itself is a filter, without a shuffle.
    """
    counts = counts or class_counts(df, label)
    return df.withColumn("split", F.when(_in_quota(df, key, label, seed, holdout_quotas(counts, test_size)), F.lit("test"))
                         .otherwise(F.lit("train")))


def sample_by_class(df: DataFrame, key: str, label: str, most: int, seed: int = 123) -> DataFrame:
    """At most ``most`` rows of ``df``, each class with its share (exactly ``most`` where there are more)."""
    counts = class_counts(df, label)
    total = sum(counts.values())
    if total <= most:
        return df
    return df.where(_in_quota(df, key, label, seed, holdout_quotas(counts, Fraction(most, total))))


def _in_quota(df: DataFrame, key: str, label: str, seed: int, quotas: dict[int, int]) -> Column:
    """Whether a row is among the first of its class, up to the class's quota, by seeded hash, then key."""
    h, k = seeded_hash(seed, F.col(key)), F.col(key)
    return _any_of([(F.col(label) == c) & ((h < last) | (h == last) & (k <= last_key))
                    for c, (last, last_key) in quota_boundaries(df, key, label, seed, quotas).items()])


def approx_split(df: DataFrame, key: str, test_size: float = 0.3, seed: int = 123) -> DataFrame:
    """Add ``split`` by an independent seeded draw per row; no shuffle at all."""
    side = F.when(seeded_uniform(seed, F.col(key)) < F.lit(float(test_size)), F.lit("test"))
    return df.withColumn("split", side.otherwise(F.lit("train")))
