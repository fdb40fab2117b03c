"""Clusters of vectors around centroids, with most centroids ruled out in few dimensions.

Vectors are rotated onto their principal directions. Only the leading
coordinates and the length of the rest are stored for filtering: the distance
in the leading coordinates plus the squared difference of the two lengths never
exceeds the true squared distance. Centroids that this bound cannot rule out are
compared in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.storage import saved
from loanscope.llm.vectors import BLOCK, finite_vectors, means, member_sums, summed, whole


class _Rotation:
    """The directions in which vectors vary most, and their mean."""

    def __init__(self, blocks: DataFrame, width: int, leading: int):
        def moments(row):
            x = _points(row, width).astype(np.float64)
            return np.concatenate([[len(x)], x.sum(0), (x.T @ x).ravel()])

        count, *rest = summed(blocks, moments, "double")
        self.mean = np.array(rest[:width]) / count
        spread = np.array(rest[width:]).reshape(width, width) / count - np.outer(self.mean, self.mean)
        self.axes = np.linalg.eigh(spread)[1][:, ::-1][:, :leading]

    def outline(self, points: np.ndarray) -> np.ndarray:
        """Leading coordinates, and the length of what they leave out, of every row."""
        moved = points - self.mean
        near = moved @ self.axes
        rest = np.sqrt(np.maximum((moved * moved).sum(1) - (near * near).sum(1), 0))
        return np.column_stack([near, rest])


def _points(row: dict, width: int) -> np.ndarray:
    return np.frombuffer(row["points"], np.int32).reshape(-1, width).astype(np.int64)


def nearest_centroids(points: np.ndarray, outlines: np.ndarray, centroids: np.ndarray,
                      centre_outlines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every point (ties: the smaller number) and its exact squared distance."""
    size = (outlines * outlines).sum(1)[:, None] + (centre_outlines * centre_outlines).sum(1)
    bound = size - 2 * outlines @ centre_outlines.T
    first = bound.argmin(axis=1)
    reached = ((points - centroids[first]) ** 2).sum(1)
    who, which = np.nonzero(bound <= reached[:, None] + 1e-9 * (1 + size))
    away = np.full(bound.shape, np.iinfo(np.int64).max)
    away[who, which] = ((points[who] - centroids[which]) ** 2).sum(1)
    labels = away.argmin(axis=1)
    return labels, away[np.arange(len(points)), labels]


def centroid_clusters(vectors: DataFrame, centroids: int = 40, rounds: int = 5, width: int = 64, scale: int = 256,
                      seed: int = 2, leading: int = 16) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every vector of ``width`` components, and the final centroids as integers.

    ``vectors`` has ``vec_id`` and ``embedding``. Components are multiplied by
    ``scale`` and rounded down. Centroids start as the vectors whose ids have the
    smallest SHA-256 under ``seed`` (equal ids: the smaller vector; rows without an id
    only where others are too few) and take ``rounds`` rounds of exact means, rounded
    down; a centroid without members stays. Returns ``vec_id``, ``cluster`` and
    ``distance`` (squared). Vectors that are null, of another length, or hold null
    or non-finite components are left out; repeated rows count each. An empty
    table gives no clusters.
    """
    usable = finite_vectors(vectors).filter(F.size("vector") == width)

    def pack(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                own = batch.slice(first, BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own["vec_id"].to_pylist()], pa.list_(pa.int64())),
                     pa.array([whole(own["vector"], width, scale).astype(np.int32).tobytes()], pa.binary())], ["ids", "points"])

    chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    start = usable.orderBy(F.asc_nulls_last(chosen), "vector").limit(centroids).select("vector").toArrow()["vector"]
    centres = whole(start.combine_chunks(), width, scale)
    found = "vec_id bigint, cluster int, distance bigint"
    if not len(centres):
        return vectors.sparkSession.createDataFrame([], found), centres
    plain = saved(usable.mapInArrow(pack, "ids array<bigint>, points binary"), "blocks")
    rotation = _Rotation(plain, width, leading)

    def outline(batches):
        for batch in batches:
            rows = [rotation.outline(_points(r, width)).tobytes() for r in batch.select(["points"]).to_pylist()]
            yield batch.append_column("outlines", pa.array(rows, pa.binary()))

    blocks = saved(plain.mapInArrow(outline, "ids array<bigint>, points binary, outlines binary"), "blocks")

    def placed(row, centres):
        points = _points(row, width)
        outlines = np.frombuffer(row["outlines"]).reshape(len(points), -1)
        return points, *nearest_centroids(points, outlines, centres, rotation.outline(centres))

    for _ in range(rounds):

        def measure(row, centres=centres):
            points, labels, _ = placed(row, centres)
            return member_sums(points, labels, len(centres)).ravel()

        centres = means(summed(blocks, measure), centres)

    def label(batches):
        for batch in batches:
            for row in batch.to_pylist():
                _, labels, away = placed(row, centres)
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(labels.astype(np.int32)),
                                                  pa.array(away)], ["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(label, found), centres
