"""Vectors as exact integers, in blocks of rows, and sums over all blocks.

Integer arithmetic makes clustering independent of the order in which tasks
finish: sums, distances and ties come out the same on every run.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024


def finite_vectors(vectors: DataFrame, keep: str | None = None) -> DataFrame:
    """``vec_id``, ``vector`` and, if asked for, column ``keep`` (null where it is missing).

    Rows whose vector is null or holds null, NaN or infinite components are left out.
    """
    columns = [F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")]
    if keep:
        columns.append(F.col(keep) if keep in vectors.columns else F.lit(None).cast("int").alias(keep))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    return vectors.select(*columns).filter(F.col("vector").isNotNull() & ~odd)


def whole(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down, one row per vector.

    Values are held within the square root of 2**60 / width (134,217,728 for 64
    components), so that squared distances fit 64 bits.
    """
    most = math.isqrt(2**60 // max(width, 1))
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
    return np.clip(np.floor(values * scale), -most, most).astype(np.int64)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the integer rows of ``a`` and of ``b``."""
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)), np.int64)
    most = int(max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)))
    if a.shape[1] * most * most < 2**52:
        dot = (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    else:
        dot = a @ b.T
    return (a * a).sum(1)[:, None] - 2 * dot + (b * b).sum(1)


def summed(blocks: DataFrame, measure: Callable[[dict], np.ndarray], kind: str = "bigint") -> list:
    """The sum over all rows of ``blocks`` of the arrays that ``measure`` returns for each.

    All arrays have one fixed length, so what tasks send and what arrives at the
    driver depend on that length only. Whole numbers are summed exactly.
    """

    def run(batches):
        total = None
        for batch in batches:
            for row in batch.to_pylist():
                found = measure(row)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "total"])

    exact = F.col("total").cast("decimal(38,0)") if kind == "bigint" else F.col("total")
    found = blocks.mapInArrow(run, f"at int, total {kind}").groupBy("at").agg(F.sum(exact).alias("total"))
    return [r["total"] for r in sorted(found.collect(), key=lambda r: r["at"])]


def means(totals: list, entries: np.ndarray) -> np.ndarray:
    """Each entry's mean, rounded down, from its component sums and count; entries without members stay."""
    width, out = entries.shape[1], entries.copy()
    for i in range(len(entries)):
        *sums, count = (int(t) for t in totals[i * (width + 1):(i + 1) * (width + 1)])
        if count:
            out[i] = [s // count for s in sums]
    return out


def member_sums(points: np.ndarray, labels: np.ndarray, entries: int) -> np.ndarray:
    """Component sums and the number of members of every label, one row each."""
    out = np.zeros((entries, points.shape[1] + 1), np.int64)
    if len(points):
        order = np.argsort(labels, kind="stable")
        found, first = np.unique(labels[order], return_index=True)
        out[found, :-1] = np.add.reduceat(points[order], first)
        out[found, -1] = np.diff(np.append(first, len(order)))
    return out
