"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds. Every block of about a thousand vectors
gets one cover tree a part, built once and written out; a round sends the
codebooks to the blocks, assigns whole subtrees where the triangle inequality
allows, and brings back only sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.covertree import Tree, assign, build_tree
from loanscope.llm.storage import saved
from loanscope.llm.vectors import BLOCK, finite_vectors, means, squared_distances, summed, whole

_TREE = "array<struct<order: binary, nodes: binary, radius: binary>>"


def _blocks(vectors: DataFrame, width: int, parts: int, scale: int, keep: str) -> DataFrame:
    """Blocks of integer vectors with a cover tree for every part."""
    kind = vectors.schema[keep].dataType.simpleString()
    tree = pa.list_(pa.struct([(n, pa.binary()) for n in ("order", "nodes", "radius")]))

    def build(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                own = batch.slice(first, BLOCK)
                points = whole(own["vector"], width, scale)
                trees = [{n: a.tobytes() for n, a in build_tree(p)._asdict().items()} for p in np.split(points, parts, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own["vec_id"].to_pylist()], pa.list_(pa.int64())),
                     pa.ListArray.from_arrays(pa.array([0, own.num_rows], pa.int32()), own[keep]),
                     pa.array([points.astype(np.int32).tobytes()], pa.binary()), pa.array([trees], tree)],
                    ["ids", "kept", "points", "trees"])

    return vectors.mapInArrow(build, f"ids array<bigint>, kept array<{kind}>, points binary, trees {_TREE}")


def _parts(row: dict, parts: int) -> list[tuple[Tree, np.ndarray]]:
    """Every part's tree and integer points of a stored block."""
    points = np.frombuffer(row["points"], np.int32).astype(np.int64).reshape(len(row["ids"]), -1)
    return [(Tree(np.frombuffer(t["order"], np.int32), np.frombuffer(t["nodes"], np.int32).reshape(-1, 4),
                  np.frombuffer(t["radius"])), p) for t, p in zip(row["trees"], np.split(points, parts, axis=1))]


def product_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                  keep: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks as integers (part, entry, component).

    ``vectors`` has ``vec_id`` and ``embedding``. Components are multiplied by
    ``scale`` and rounded down. Codebooks start as the vectors with the smallest
    ids (equal ids: the smaller vector) and take ``rounds`` rounds of exact means,
    rounded down. The codes table has ``vec_id``, the column ``keep`` (null where the
    table has none), ``codes`` (an entry's number for every part, ties to the lower)
    and ``error`` (squared distances summed over the parts).

    Left out: vectors that are null or hold null or non-finite components, and
    those of another length than most (ties: the shorter) or of a length that
    ``parts`` does not divide. Repeated rows are coded one by one; rows without an
    id are coded, and start a codebook only where others are too few. An empty
    table gives empty codes and codebooks.
    """
    usable = finite_vectors(vectors, keep).filter((F.size("vector") > 0) & (F.size("vector") % parts == 0))
    most = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = most["width"] if most else parts
    usable = usable.filter(F.size("vector") == width)
    start = usable.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").toArrow()["vector"]
    books = np.stack(np.split(whole(start.combine_chunks(), width, scale), parts, axis=1))
    blocks = saved(_blocks(usable, width, parts, scale, keep), "blocks")
    for _ in range(rounds if most else 0):

        def measure(row, books=books):
            return np.concatenate([assign(tree, own, book)[1].ravel() for (tree, own), book in zip(_parts(row, parts), books)])

        totals = summed(blocks, measure)
        size = len(totals) // parts
        books = np.stack([means(totals[i * size:(i + 1) * size], book) for i, book in enumerate(books)])

    def encode(batches):
        for batch in batches:
            for i, row in enumerate(batch.select(["ids", "points", "trees"]).to_pylist()):
                codes, error = [], np.zeros(len(row["ids"]), np.int64)
                for (tree, own), book in zip(_parts(row, parts), books):
                    codes.append(assign(tree, own, book)[0])
                    error += ((own - book[codes[-1]]) ** 2).sum(1)
                flat = pa.array(np.stack(codes, axis=1).ravel().astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), batch["kept"].slice(i, 1).flatten(),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, parts), pa.int32()), flat), pa.array(error)],
                    ["vec_id", keep, "codes", "error"])

    kind = usable.schema[keep].dataType.simpleString()
    return blocks.mapInArrow(encode, f"vec_id bigint, `{keep}` {kind}, codes array<int>, error bigint"), books
