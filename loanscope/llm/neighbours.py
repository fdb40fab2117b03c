"""Nearest neighbours by inner product with one vantage-point tree per shard.

Inner products become distances by the usual lift: every vector gets one more
component that brings all to the same length, which queries leave at zero. A
tree then prunes by the triangle inequality, relaxed by a factor: with 1 the
search is exact; smaller factors visit fewer leaves and may miss neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loanscope.llm.storage import saved

SHARD_VECTORS = 16_384
SLAB_QUERIES = 16_384
LEAF = 256


def build_tree(points: np.ndarray, members: np.ndarray | None = None, seed: int = 0):
    """Nested nodes (vantage point, radius, inside, outside); a leaf is an array of rows."""
    members = np.arange(len(points)) if members is None else members
    if len(members) <= LEAF:
        return members
    vantage = points[members[np.random.default_rng(seed).integers(len(members))]]
    away = np.linalg.norm(points[members] - vantage, axis=1)
    order = np.argsort(away, kind="stable")
    half = len(order) // 2
    return (vantage, away[order[half - 1]], away[order[half]],
            build_tree(points, members[order[:half]], seed + 1),
            build_tree(points, members[order[half:]], seed + 2))


class _Best:
    """The ``k`` nearest points found so far for each query of a block."""

    def __init__(self, queries: np.ndarray, points: np.ndarray, k: int):
        self.queries, self.points = queries, points
        self.away = np.full((len(queries), k), np.inf)
        self.rows = np.full((len(queries), k), -1)

    def scan(self, leaf: np.ndarray, who: np.ndarray) -> None:
        q, p = self.queries[who], self.points[leaf]
        square = (q * q).sum(1)[:, None] + (p * p).sum(1) - 2 * q @ p.T
        away = np.concatenate([self.away[who], np.sqrt(np.maximum(square, 0))], axis=1)
        rows = np.concatenate([self.rows[who], np.broadcast_to(leaf, (len(who), len(leaf)))], axis=1)
        k = self.away.shape[1]
        kept = np.argpartition(away, k - 1, axis=1)[:, :k]
        self.away[who] = np.take_along_axis(away, kept, 1)
        self.rows[who] = np.take_along_axis(rows, kept, 1)


def search_tree(tree, best: _Best, factor: float) -> None:
    """Fill ``best``: first each query's own leaf, then every part that its reach may touch."""
    seen: dict[int, np.ndarray] = {}

    def descend(node, who):
        if not len(who):
            return
        if isinstance(node, np.ndarray):
            best.scan(node, who)
            seen[id(node)] = who
            return
        vantage, inner, outer, inside, outside = node
        near = np.linalg.norm(best.queries[who] - vantage, axis=1) <= (inner + outer) / 2
        descend(inside, who[near])
        descend(outside, who[~near])

    def sweep(node, who):
        if not len(who):
            return
        if isinstance(node, np.ndarray):
            best.scan(node, np.setdiff1d(who, seen.get(id(node), who[:0]), assume_unique=True))
            return
        vantage, inner, outer, inside, outside = node
        away = np.linalg.norm(best.queries[who] - vantage, axis=1)
        reach = factor * best.away[who].max(axis=1) + 1e-9
        sweep(inside, who[away - reach <= inner])
        reach = factor * best.away[who].max(axis=1) + 1e-9
        sweep(outside, who[away + reach >= outer])

    everyone = np.arange(len(best.queries))
    descend(tree, everyone)
    sweep(tree, everyone)


def _distinct_vectors(vectors: DataFrame, queries: str, k: int) -> tuple[DataFrame, DataFrame]:
    """Distinct usable vectors with their ``k + 1`` smallest ids, and the queries of each."""

    def gather(batches):
        for batch in batches:
            table = {}
            for i, v, asked in zip(*(batch[c].to_pylist() for c in ("vec_id", "vector", "asked"))):
                v = np.array(v, np.float64) + 0.0
                if np.isfinite(v).all() and v.any():
                    own = table.setdefault(v.tobytes(), ([], []))
                    own[0].append(i)
                    own[1].extend([i] if asked else [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(table), pa.binary()),
                 pa.array([sorted(a)[:k + 1] for a, _ in table.values()], pa.list_(pa.int64())),
                 pa.array([b for _, b in table.values()], pa.list_(pa.int64()))], ["vector", "ids", "asked"])

    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
                            & ~F.exists("vector", F.isnull))
    width = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    part = saved(usable.filter(F.size("vector") == (width[0] if width else 0))
                 .select("vec_id", "vector", F.coalesce(F.expr(queries), F.lit(False)).alias("asked"))
                 .mapInArrow(gather, "vector binary, ids array<bigint>, asked array<bigint>"), "vectors")
    merged = saved(part.groupBy("vector").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids"),
        F.max(F.size("asked") > 0).alias("asked")).withColumn("node", F.col("ids")[0]), "vectors")
    asked = part.select("vector", F.explode("asked").alias("query_id")).join(
        merged.select("vector", "node"), "vector").select("query_id", "node")
    return merged, asked


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is an SQL condition
    on ``vec_id`` that tells which rows ask. Rows are searched in shards of about
    16,000 distinct vectors, queries in slabs of as many, so no task grows with
    the table. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    ties go to the smaller ``vec_id`` and a query never finds its own row. Null,
    zero, non-finite vectors and those of another length than most take no part.
    Equal vectors are searched once, however many rows share them.
    """
    source = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"))
    distinct, asked = _distinct_vectors(source, queries, k)
    total, wanted = distinct.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    shards, slabs = max(1, -(-total // SHARD_VECTORS)), max(1, -(-wanted // SLAB_QUERIES))

    def norm(batches):
        for batch in batches:
            found = [float(np.linalg.norm(np.frombuffer(v))) for v in batch["vector"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([max(found, default=0.0)], pa.float64())], ["norm"])

    longest = distinct.select("vector").mapInArrow(norm, "norm double").agg(F.max("norm")).first()[0] or 1.0
    spread = F.xxhash64("vector")
    points = distinct.select("vector", "ids", F.pmod(spread, F.lit(shards)).alias("shard"),
                             F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slabs - 1).cast("bigint"))).alias("slab"))
    asking = distinct.filter("asked").select(
        "vector", "node", F.pmod(F.shiftright(spread, 20), F.lit(slabs)).alias("slab"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard"))

    def find(rows: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or ask.empty:
            return pd.DataFrame({"node": [], "vec_id": [], "score": []})
        x = np.stack([np.frombuffer(v) for v in rows["vector"]])
        q = np.stack([np.frombuffer(v) for v in ask["vector"]])
        lift = np.sqrt(np.maximum(longest ** 2 - (x * x).sum(1), 0))
        lifted = np.concatenate([q * (longest / np.linalg.norm(q, axis=1))[:, None], np.zeros((len(q), 1))], axis=1)
        best = _Best(lifted, np.concatenate([x, lift[:, None]], axis=1), min(k + 1, len(x)))
        search_tree(build_tree(best.points), best, factor)
        who, slot = np.nonzero(best.rows >= 0)
        row = best.rows[who, slot]
        score = np.concatenate([np.einsum("ij,ij->i", q[who[i:i + 65536]], x[row[i:i + 65536]])
                                for i in range(0, len(who), 65536)])
        ids = rows["ids"].to_numpy()[row]
        times = np.array([len(i) for i in ids])
        found = pd.DataFrame({"node": np.repeat(ask["node"].to_numpy()[who], times), "vec_id": np.concatenate(ids),
                              "score": np.repeat(score, times)})
        found = found.sort_values(["node", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("node").head(k + 1)

    found = (points.groupBy("shard", "slab").cogroup(asking.groupBy("shard", "slab"))
             .applyInPandas(find, "node bigint, vec_id bigint, score double"))
    order = [F.desc("score"), F.asc("vec_id")]
    top = (found.withColumn("place", F.row_number().over(W.partitionBy("node").orderBy(*order)))
           .filter(F.col("place") <= k + 1))
    return (asked.join(top, "node").filter("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(W.partitionBy("query_id").orderBy(*order)))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
