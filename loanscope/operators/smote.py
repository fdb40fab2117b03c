"""Synthetic minority oversampling (SMOTE; Chawla et al., JAIR 16, 2002).

Every class smaller than the largest grows by exactly its deficit. Draw j
of class c picks a class member x uniformly, one of x's k nearest
classmates m uniformly, and a gap u in [0, 1), and emits x + u (m - x) on
all features at once. The three choices are seeded hashes of (seed, c, j),
so the output is the same however the data is partitioned. Members are
numbered densely within their class by the two-level running count; the
draws are a distributed ``range`` joined to that numbering and to the
neighbour graph, so no class is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.functions.random import seeded_uniform
from loanscope.operators.neighbours import exact_neighbours
from loanscope.operators.scan import running_totals
from loanscope.operators.split import class_counts


def deficits(counts: dict[int, int]) -> dict[int, int]:
    largest = max(counts.values()) if counts else 0
    return {c: largest - n for c, n in sorted(counts.items())}


def smote(spark: SparkSession, df: DataFrame, key: str, label: str, cols: list[str],
          k: int = 5, seed: int = 123, neighbours: DataFrame | None = None,
          counts: dict[int, int] | None = None, first_new_key: int | None = None) -> DataFrame:
    """All input rows (synthetic false) plus the new rows (synthetic true).

    ``key`` must be a unique non-negative bigint; new rows are keyed from
    the largest key plus one (n, n+1, ... for keys 0..n-1), or from
    ``first_new_key``, lower classes first. Features come
    out as doubles. A class needing rows but holding k rows or fewer is an
    error.
    """
    counts = counts or class_counts(df, label)
    need = {c: d for c, d in deficits(counts).items() if d > 0}
    rows = df.select(F.col(key).cast("bigint").alias(key), F.col(label).cast("int").alias(label),
                     *[F.col(c).cast("double").alias(c) for c in cols])
    originals = rows.withColumn("synthetic", F.lit(False))
    if not need:
        return originals
    small = {c: counts[c] for c in need if counts[c] <= k}
    if small:
        raise ValueError(f"classes need more than {k} rows to oversample: {small}")

    members = rows.where(F.col(label).isin(list(need)))
    if neighbours is None:
        neighbours = exact_neighbours(members, key, label, cols, k)
    numbered = running_totals(members.withColumn("__chunk", F.shiftright(key, 16)),
                              [label], ["__chunk"], [key], {"__i": F.lit(1).cast("bigint")})
    numbered = numbered.select(label, (F.col("__i") - 1).alias("__pick"),
                               F.col(key).alias("__x"), *[F.col(c).alias(f"x_{c}") for c in cols])

    if first_new_key is None:
        # Right after the largest key: n for keys 0..n-1, and never a taken key.
        first_new_key = (rows.agg(F.max(key)).first()[0] or -1) + 1
    start = first_new_key
    parts = []
    for c, d in sorted(need.items()):
        j = F.col("id")
        part = spark.range(d).select(
            F.lit(c).cast("int").alias(label), j.alias("__j"),
            (F.lit(start) + j).alias("__new_key"),
            F.floor(seeded_uniform(seed, F.lit(c), j, F.lit(1)) * F.lit(counts[c]))
            .cast("bigint").alias("__pick"),
            (F.floor(seeded_uniform(seed, F.lit(c), j, F.lit(2)) * F.lit(k)) + 1)
            .cast("int").alias("__rank"),
            seeded_uniform(seed, F.lit(c), j, F.lit(3)).alias("__gap"))
        parts.append(part)
        start += d
    draws = parts[0]
    for p in parts[1:]:
        draws = draws.unionByName(p)

    with_x = draws.join(numbered, [label, "__pick"])
    nb = neighbours.select(F.col("row_key").alias("__x"), F.col("rank").alias("__rank"),
                           F.col("neighbour_key").alias("__m"))
    with_m = with_x.join(nb, ["__x", "__rank"]).join(
        members.select(F.col(key).alias("__m"), *[F.col(c).alias(f"m_{c}") for c in cols]), "__m")
    synthetic = with_m.select(
        F.col("__new_key").alias(key), label,
        *[(F.col(f"x_{c}") + F.col("__gap") * (F.col(f"m_{c}") - F.col(f"x_{c}"))).alias(c)
          for c in cols],
        F.lit(True).alias("synthetic"))
    return originals.unionByName(synthetic)
